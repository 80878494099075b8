"""Schema-generic cleaning operators: ordered dedup, required columns, orphans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_keep_first(df: DataFrame, keys: str | Sequence[str], order_col: str = "src_order") -> DataFrame:
    """Keep the first row of every key, "first" meaning smallest ``order_col``.

    Written as an aggregation (minimum of a struct led by the order column)
    rather than a window: Spark combines it map-side before the shuffle, so
    a key that holds a large share of all rows is reduced to one row per
    input partition instead of being sorted whole in one task. Null keys
    form one group, like any other key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys and c != order_col]
    first = F.min(F.struct(order_col, *others)).alias("_first")
    return (df.groupBy(*keys).agg(first)
              .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order_col, *others]])
              .select(*df.columns))


def drop_required_nulls(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column; nothing is imputed."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def drop_orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Keep child rows whose key exists in the parent; null keys are dropped.

    A semi join never multiplies child rows, even when the parent repeats a
    key. A child key that holds many rows is split by adaptive execution's
    skew handling.
    """
    keys = parent.select(F.col(parent_key).alias("_parent_key"))
    return child.join(keys, child[child_key] == keys["_parent_key"], "left_semi")
