"""Keyed merges of incoming rows into a stored table, as DataFrames.

Plain Parquet has no MERGE statement, so a merge is a join that decides
each output column by whether the key was stored, incoming, or both. The
caller publishes the result (see ``caremart.plans.warehouse``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, incoming: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
           insert_values: Mapping[str, Column] | None = None) -> DataFrame:
    """Stored rows updated or kept, plus incoming rows with new keys.

    For a key present on both sides, every stored row with that key takes
    ``update_cols`` from the incoming row (an incoming null overwrites) and
    keeps its other columns. Stored keys absent from the input stay as they
    are; nothing is deleted, and a key stored twice stays twice. Incoming
    keys not stored are added, with ``insert_values`` filling target columns
    the input lacks. Incoming keys must be unique.
    """
    keys = list(keys)
    insert_values = dict(insert_values or {})
    t = target.withColumn("_stored", F.lit(True))
    s = incoming.select(*keys, *[F.col(c).alias(f"_in_{c}") for c in incoming.columns if c not in keys]) \
                .withColumn("_incoming", F.lit(True))
    joined = t.join(s, keys, "full")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
            continue
        in_col = F.col(f"_in_{c}") if c in incoming.columns else insert_values.get(c, F.lit(None))
        if c in update_cols:
            value = F.when(F.col("_incoming").isNotNull(), in_col).otherwise(F.col(c))
        else:
            value = F.when(F.col("_stored").isNotNull(), F.col(c)).otherwise(
                insert_values.get(c, in_col))
        out.append(value.cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)


def insert_if_absent(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                     insert_values: Mapping[str, Column] | None = None) -> DataFrame:
    """Stored rows unchanged, plus incoming rows whose key is not stored."""
    keys = list(keys)
    insert_values = dict(insert_values or {})
    new = incoming.join(target.select(*keys), keys, "left_anti")
    cols = []
    for c in target.columns:
        value = F.col(c) if c in incoming.columns else insert_values.get(c, F.lit(None))
        cols.append(value.cast(target.schema[c].dataType).alias(c))
    return target.unionByName(new.select(*cols))
