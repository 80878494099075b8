"""Schema-generic data-quality checks.

Column profiles (missing cells, exact bad literals and the kind of value a
text column holds) are fused into one aggregate pass per table. Key checks
share one ledger: every table is read once and says which keys it holds and
which it refers to, and one grouping of all keys finds repeats and orphans.
Checks report; they never stop a run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremart.functions.scalar import is_missing, null_if_missing
from caremart.session import stage

# Kinds of value a column may hold.
INTEGER, FRACTIONAL, STRING, MISSING = "integer", "fractional", "string", "missing"

_INTEGER_TEXT = r"^[+-]?\d+\z"
_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def _type_name(dt: T.DataType) -> str:
    if isinstance(dt, T.StringType):
        return "string"
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return "double"
    return "other"


def _static_kind(dt: T.DataType) -> str | None:
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return INTEGER
    if isinstance(dt, (T.DoubleType, T.FloatType, T.DecimalType)):
        return FRACTIONAL
    if isinstance(dt, T.StringType):
        return None
    return STRING


def profile_columns(df: DataFrame, literals: Mapping[str, str] | None = None,
                    kind_columns: Sequence[str] = ()) -> DataFrame:
    """One-row profile: per column its missing count, plus literal and kind counts.

    Output columns: ``rows``; ``missing__<c>`` for every column;
    ``literal__<c>`` for each column of ``literals`` (cells exactly equal to
    the literal); for each text column of ``kind_columns``, ``present__<c>``,
    ``integer__<c>`` and ``decimal__<c>`` (non-missing cells, and how many
    of them read as integer or decimal text).
    """
    literals = dict(literals or {})
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for c, dt in types.items():
        aggs.append(F.count_if(is_missing(c, _type_name(dt))).alias(f"missing__{c}"))
    for c, literal in literals.items():
        aggs.append(F.count_if(F.col(c).cast("string") == F.lit(literal)).alias(f"literal__{c}"))
    for c in kind_columns:
        if c in types and isinstance(types[c], T.StringType):
            v = null_if_missing(c)
            aggs.append(F.count(v).alias(f"present__{c}"))
            aggs.append(F.count_if(v.rlike(_INTEGER_TEXT)).alias(f"integer__{c}"))
            aggs.append(F.count_if(v.rlike(_DECIMAL_TEXT)).alias(f"decimal__{c}"))
    return df.agg(*aggs)


def column_kind(df_schema: T.StructType, column: str) -> Column:
    """Kind of value in ``column`` of a profile row (see ``profile_columns``)."""
    fields = {f.name: f.dataType for f in df_schema.fields}
    if column not in fields:
        return F.lit(MISSING)
    static = _static_kind(fields[column])
    if static is not None:
        return F.lit(static)
    present, ints, decs = (F.col(f"{p}__{column}") for p in ("present", "integer", "decimal"))
    return (F.when(present == 0, F.lit(FRACTIONAL))
            .when(ints == present, F.lit(INTEGER))
            .when(decs == present, F.lit(FRACTIONAL))
            .otherwise(F.lit(STRING)))


def null_count_rows(profile: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_count) for columns with at least one missing cell."""
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"missing__{c}").cast("bigint").alias("null_count"))
             for c in columns]
    return (profile.select(F.explode(F.array(*items)).alias("r"))
            .select(F.lit(table_name).alias("table_name"), "r.column_name", "r.null_count")
            .filter(F.col("null_count") > 0))


def schema_drift_rows(profile: DataFrame, source_schema: T.StructType, table_name: str,
                      expected: Mapping[str, str]) -> DataFrame:
    """(table_name, column_name, expected, actual) for columns of an unaccepted kind.

    ``expected`` maps a column to its accepted kinds written as
    ``kind|kind``; columns not listed are ignored, absent ones are 'missing'.
    """
    items = []
    for c, accepted in expected.items():
        actual = column_kind(source_schema, c)
        ok = actual.isin(*accepted.split("|"))
        items.append(F.struct(F.lit(c).alias("column_name"), F.lit(accepted).alias("expected"),
                              actual.alias("actual"), ok.alias("ok")))
    return (profile.select(F.explode(F.array(*items)).alias("r"))
            .filter(~F.col("r.ok"))
            .select(F.lit(table_name).alias("table_name"), "r.column_name", "r.expected", "r.actual"))


def duplicate_key_counts(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows sharing their key with another row, and distinct repeated non-null keys.

    Null keys count as duplicates of each other in the row count but add no
    key. Keys are counted map-side first, so a hot key costs one row.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return per_key.agg(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("column_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("duplicate_row_count"),
        F.count(F.col(key)).cast("bigint").alias("unique_duplicate_ids"))


def orphan_key_counts(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                      table_name: str, order_col: str = "src_order", sample_size: int = 10) -> DataFrame:
    """Child rows whose non-null key has no parent, and the first orphan keys.

    The sample holds up to ``sample_size`` distinct orphan keys in order of
    their first appearance by ``order_col``. Child rows are reduced to one
    row per key before the anti join, and only the bounded sample is sorted.
    """
    per_key = (child.filter(F.col(child_key).isNotNull())
               .groupBy(child_key)
               .agg(F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_first")))
    parents = parent.select(F.col(parent_key).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    orphans = per_key.join(parents, per_key[child_key] == parents["_pk"], "left_anti")
    total = orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_row_count"))
    sample = (orphans.orderBy("_first", child_key).limit(sample_size)
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("_first", child_key))),
                               lambda s: s[child_key]).alias("sample_keys")))
    return (total.crossJoin(sample)
            .select(F.lit(table_name).alias("table_name"), F.lit(child_key).alias("column_name"),
                    "orphan_row_count",
                    F.coalesce(F.col("sample_keys"), F.array().cast("array<bigint>")).alias("sample_keys")))


def stage_with_counts(df: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Stage ``df`` and count its ``rows`` and missing cells (``missing__<column>``) while they are written."""
    seen = Observation()
    counts = [F.count_if(is_missing(f.name, _type_name(f.dataType))).alias(f"missing__{f.name}") for f in df.schema]
    staged = stage(df.observe(seen, F.count(F.lit(1)).alias("rows"), *counts), path)
    return staged, seen.get


def missing_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, null_count) over all columns, zero counts included."""
    profile = profile_columns(df)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"missing__{c}").cast("bigint").alias("null_count"))
             for c in df.columns]
    return (profile.select(F.explode(F.array(*items)).alias("r"))
            .select(F.lit(table_name).alias("table_name"), "r.column_name", "r.null_count"))


# Entries that a row makes in a key ledger. ``space`` names a set of keys, such as the patients.

def _entry(space: str, key: Column | None, also: Column | None, held: int, first: Column | None) -> Column:
    number = F.lit(None).cast("bigint")
    return F.struct(F.lit(space).alias("space"), (number if key is None else key.cast("bigint")).alias("key"),
                    (F.lit(None) if also is None else also).cast("date").alias("also"), F.lit(held).alias("held"),
                    (number if first is None else first.cast("bigint")).alias("first"))


def holds(space: str, key: str, also: str | None = None) -> Column:
    """The row is stored under ``key``, or under it and a date ``also``."""
    return _entry(space, F.col(key), also and F.col(also), 1, None)


def refers_to(space: str, key: str, order_col: str | None = None) -> Column:
    """The row refers to ``key``; ``order_col`` tells which rows do so first."""
    return _entry(space, F.col(key), None, 0, order_col and F.col(order_col))


def fails(check: str, condition: Column) -> Column:
    """The row fails a check of its own values, counted under the name of the check."""
    return F.when(condition, _entry(check, None, None, 0, None))


def key_ledger(tables: Sequence[tuple[DataFrame, Sequence[Column]]]) -> DataFrame:
    """Per space and key: how many rows hold it (``held``) and refer to it (``named``), and the ``first`` of these.

    Each table is read once, with the columns that its entries need. Keys are
    counted map-side first, so a hot key costs one row per task.
    """
    rows = None
    for df, entries in tables:
        made = df.select(F.inline(F.filter(F.array(*entries), lambda entry: entry.isNotNull())))
        rows = made if rows is None else rows.unionByName(made)
    return rows.groupBy("space", "key", "also").agg(
        F.sum("held").alias("held"), F.sum(1 - F.col("held")).alias("named"), F.min("first").alias("first"))


def ledger_counts(ledger: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    """One row (name, n) for each of ``counts``, sums over a ledger, zeros included."""
    totals = ledger.agg(*[F.coalesce(F.sum(count), F.lit(0)).cast("bigint").alias(name) for name, count in counts.items()])
    items = [F.struct(F.lit(name).alias("name"), F.col(f"`{name}`").alias("n")) for name in counts]
    return totals.select(F.inline(F.array(*items)))


def repeated_keys(space: str) -> Column:
    """1 for each key that several rows hold; no key counts like any other."""
    return F.when((F.col("space") == space) & (F.col("held") > 1), 1)


def rows_of_bad_keys(space: str, *parts: str) -> Column:
    """Rows that share their key with others or lack a part of it."""
    missing = F.lit(False)
    for part in parts:
        missing = missing | F.col(part).isNull()
    return F.when((F.col("space") == space) & ((F.col("held") > 1) | missing), F.col("held"))


def orphan_rows(space: str, with_nulls: bool) -> Column:
    """Rows that refer to a key which no row holds; rows without a key count if ``with_nulls``."""
    unknown = F.col("key").isNotNull() & (F.col("held") == 0)
    return F.when((F.col("space") == space) & ((unknown | F.col("key").isNull()) if with_nulls else unknown), F.col("named"))


def failing_rows(check: str) -> Column:
    return F.when(F.col("space") == check, F.col("named"))
