"""Data-quality validation of the raw clinic deliveries, and raw-vs-processed
comparison after cleaning.

Findings are rows of one table ``(table_name, check_name, column_name, metric,
value, detail)``; passing checks are listed too, and no finding stops a run.
Per table, the null, type and literal checks share one aggregate pass, and the
duplicate and orphan checks of all tables share one grouping of their keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.scalar import nullable_id, null_if_missing, ratio_rounded
from caremart.operators.quality import (
    column_kind, duplicate_key_counts as key_counts, holds, key_ledger, missing_counts,
    orphan_key_counts as orphan_counts, profile_columns, refers_to,
)
from caremart.plans.parse import MISSING_TOKENS_SQL, PARSE_RAW_APPOINTMENTS_SQL
from caremart.plans.transform import (
    TRANSFORM_APPOINTMENTS_SQL, TRANSFORM_PATIENTS_SQL, TRANSFORM_TREATMENTS_SQL,
)
from caremart.session import scratch_dir, stage
from caremart.sources.tables import RAW_ID_COLUMNS, RAW_SCHEMAS, conform

TABLE_ORDER = ("patients", "appointments", "treatments")

# Accepted kinds of value per raw column, as the source declares them.
EXPECTED_KINDS = {
    "patients": {"patient_id": "integer", "patient_name": "string", "dob": "string", "gender": "string"},
    "appointments": {"appointment_id": "integer", "patient_id": "fractional|integer",
                     "doctor_id": "integer", "start_time": "string", "end_time": "string"},
    "treatments": {"treatment_id": "integer", "appointment_id": "integer", "treatment_type": "string",
                   "duration_minutes": "fractional|integer", "cost": "fractional|integer"},
}

# The source's known bad placeholders: table -> (column, literal).
INVALID_LITERALS = {
    "patients": ("dob", "invalid_date"),
    "appointments": ("end_time", "invalid_timestamp"),
}

# References checked between raw tables: child table -> (child column, parent table, parent column).
REFERENCES = {
    "appointments": ("patient_id", "patients", "patient_id"),
    "treatments": ("appointment_id", "appointments", "appointment_id"),
}

FINDING_COLUMNS = ("table_name", "check_name", "column_name", "metric", "value", "detail")


def _finding(check: str, column, metric: str, value, detail=None) -> Column:
    col = F.lit(column).cast("string") if not isinstance(column, Column) else column
    det = F.lit(detail).cast("string") if not isinstance(detail, Column) else detail
    return F.struct(F.lit(check).alias("check_name"), col.alias("column_name"),
                    F.lit(metric).alias("metric"), value.cast("bigint").alias("value"),
                    det.alias("detail"))


def _or_placeholder(items: Column, check: str, metric: str) -> Column:
    placeholder = F.array(_finding(check, None, metric, F.lit(0)))
    return F.when(F.size(items) > 0, items).otherwise(placeholder)


def _typed(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The deliveries with their declared columns, so that checks of values run on drifted ones too."""
    return {name: conform(raw[name], RAW_SCHEMAS[name]) for name in TABLE_ORDER}


def _orphan_child(raw: dict[str, DataFrame], table: str) -> DataFrame:
    """The child key as the orphan check reads it (float-written ids parsed)."""
    column = REFERENCES[table][0]
    df = raw[table]
    if dict(df.dtypes)[column] == "string":
        df = df.withColumn(column, nullable_id(null_if_missing(column)))
    return df


def source_row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows in per raw table, every row counted; an empty table gives 0."""
    out = None
    for name in TABLE_ORDER:
        part = raw[name].agg(F.lit(name).alias("table_name"),
                             F.count(F.lit(1)).cast("bigint").alias("rows_in"))
        out = part if out is None else out.unionByName(part)
    return out


def _profile(raw: dict[str, DataFrame], name: str) -> DataFrame:
    column, text = INVALID_LITERALS.get(name, (None, None))
    literal = {column: text} if column in raw[name].columns else {}
    return profile_columns(raw[name], literal, list(EXPECTED_KINDS[name]))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Missing cells per column of each raw table; only columns with some."""
    return _union([missing_counts(raw[n], n) for n in TABLE_ORDER]).filter(F.col("null_count") > 0)


def duplicate_key_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table's id: rows sharing an id, and how many ids repeat."""
    typed = _typed(raw)
    return _union([key_counts(typed[n], n, RAW_ID_COLUMNS[n]) for n in TABLE_ORDER])


def orphan_key_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw child rows whose non-null reference has no parent, with first ten keys."""
    parts, typed = [], _typed(raw)
    for child, (column, parent, parent_column) in REFERENCES.items():
        parts.append(orphan_counts(_orphan_child(typed, child), column, typed[parent], parent_column, child))
    return _union(parts)


def invalid_literal_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw cells exactly equal to the known bad placeholders."""
    parts, typed = [], _typed(raw)
    for name, (column, literal) in INVALID_LITERALS.items():
        parts.append(typed[name].agg(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(literal).alias("literal"),
            F.count_if(F.col(column) == F.lit(literal)).cast("bigint").alias("invalid_row_count")))
    return _union(parts)


def schema_drift(raw: dict[str, DataFrame]) -> DataFrame:
    """Listed raw columns that are absent or hold an unaccepted kind of value."""
    parts = []
    for name in TABLE_ORDER:
        profile = _profile(raw, name)
        items = []
        for c, accepted in EXPECTED_KINDS[name].items():
            actual = column_kind(raw[name].schema, c)
            items.append(F.struct(F.lit(c).alias("column_name"), F.lit(accepted).alias("expected"),
                                  actual.alias("actual"), actual.isin(*accepted.split("|")).alias("ok")))
        parts.append(profile.select(F.explode(F.array(*items)).alias("r")).filter(~F.col("r.ok"))
                     .select(F.lit(name).alias("table_name"), "r.column_name", "r.expected", "r.actual"))
    return _union(parts)


def _profile_findings(raw: dict[str, DataFrame], name: str) -> DataFrame:
    """Null, type and literal findings of one table from its single profile row."""
    df = raw[name]
    profile = _profile(raw, name)
    nulls = F.filter(F.array(*[_finding("null_values", c, "null_count", F.col(f"missing__{c}"))
                               for c in df.columns]),
                     lambda x: x["value"] > 0)
    drift_items = []
    for c, accepted in EXPECTED_KINDS[name].items():
        actual = column_kind(df.schema, c)
        detail = F.concat(F.lit(f"expected={accepted};actual="), actual)
        drift_items.append(F.when(~actual.isin(*accepted.split("|")),
                                  _finding("dtype_mismatch", c, "dtype_mismatch", F.lit(1), detail)))
    drift = F.filter(F.array(*drift_items), lambda x: x.isNotNull())
    groups = [_or_placeholder(nulls, "null_values", "null_count"),
              _or_placeholder(drift, "dtype_mismatch", "dtype_mismatch")]
    if name in INVALID_LITERALS:
        column, _ = INVALID_LITERALS[name]
        groups.append(F.array(_finding(f"invalid_literal_{column}", column, "invalid_row_count",
                                       F.col(f"literal__{column}") if column in df.columns else F.lit(0))))
    return (profile.select(F.explode(F.concat(*groups)).alias("f"))
            .select(F.lit(name).alias("table_name"), "f.*"))


def raw_key_ledger(raw: dict[str, DataFrame]) -> DataFrame:
    """Which rows of the deliveries hold each id and refer to it, each table read once; spaces are table names."""
    typed, tables = _typed(raw), []
    for name in TABLE_ORDER:
        entries = [holds(name, RAW_ID_COLUMNS[name])]
        if name in REFERENCES:
            column, parent, _ = REFERENCES[name]
            entries.append(refers_to(parent, column, "src_order"))
        tables.append((_orphan_child(typed, name) if name in REFERENCES else typed[name], entries))
    return key_ledger(tables)


def _key_findings(raw: dict[str, DataFrame], sample_size: int = 10) -> DataFrame:
    """Duplicate and orphan findings. Only repeated and unknown keys are kept of the ledger, and read again."""
    repeated, unknown = F.col("held") > 1, (F.col("held") == 0) & F.col("key").isNotNull()
    spark = raw[TABLE_ORDER[0]].sparkSession
    bad = stage(raw_key_ledger(raw).filter(repeated | unknown), scratch_dir(spark, "keys"))
    first = F.row_number().over(Window.partitionBy("space").orderBy("first", "key"))
    sample = bad.filter(unknown).withColumn("place", first).filter(F.col("place") <= sample_size)

    def total(space: str, which: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when((F.col("space") == space) & which, value)), F.lit(0))

    counts, items = [], []
    for name, key in RAW_ID_COLUMNS.items():
        counts += [total(name, repeated, F.col("held")).alias(f"rows_{name}"),
                   total(name, repeated & F.col("key").isNotNull(), F.lit(1)).alias(f"keys_{name}")]
        items += [(name, _finding(f"duplicate_{key}", key, "duplicate_row_count", F.col(f"rows_{name}"))),
                  (name, _finding(f"duplicate_{key}", key, "unique_duplicate_ids", F.col(f"keys_{name}")))]
    firsts = []
    for child, (column, parent, _) in REFERENCES.items():
        counts.append(total(parent, unknown, F.col("named")).alias(f"orphans_{child}"))
        keys = F.collect_list(F.when(F.col("space") == parent, F.struct("place", "key")))
        firsts.append(F.transform(F.sort_array(keys), lambda one: one["key"].cast("string")).alias(f"first_{child}"))
        items.append((child, _finding(f"orphan_{column}", column, "orphan_row_count", F.col(f"orphans_{child}"),
                                      F.array_join(f"first_{child}", ","))))
    found = bad.agg(*counts).crossJoin(sample.agg(*firsts))
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), item.alias("f")) for table, item in items])
    return found.select(F.inline(rows)).select("table_name", "f.*")


def validate_sources(raw: dict[str, DataFrame]) -> DataFrame:
    """The thirteen checks on the raw deliveries, every finding as a row."""
    return _union([*(_profile_findings(raw, n) for n in TABLE_ORDER), _key_findings(raw)]).select(*FINDING_COLUMNS)


def quality_report(raw: dict[str, DataFrame], findings: DataFrame | None = None) -> DataFrame:
    """Source row counts plus every validation finding, passing checks included."""
    findings = validate_sources(raw) if findings is None else findings
    rows_in = source_row_counts(raw).select(
        "table_name", F.lit("row_count").alias("check_name"), F.lit(None).cast("string").alias("column_name"),
        F.lit("rows_in").alias("metric"), F.col("rows_in").alias("value"),
        F.lit(None).cast("string").alias("detail"))
    return rows_in.unionByName(findings)


# Counted checks of a run, in the order they are logged: (table, check, metric).
COUNTED_CHECKS = (
    ("patients", "duplicate_patient_id", "duplicate_row_count"),
    ("appointments", "duplicate_appointment_id", "duplicate_row_count"),
    ("treatments", "duplicate_treatment_id", "duplicate_row_count"),
    ("appointments", "orphan_patient_id", "orphan_row_count"),
    ("treatments", "orphan_appointment_id", "orphan_row_count"),
    ("patients", "invalid_literal_dob", "invalid_row_count"),
    ("appointments", "invalid_literal_end_time", "invalid_row_count"),
)


def invalid_record_metrics(findings: DataFrame) -> DataFrame:
    """One invalid-row count per duplicate, orphan and literal check (seven rows)."""
    wanted = F.lit(False)
    for t, c, m in COUNTED_CHECKS:
        wanted = wanted | ((F.col("table_name") == t) & (F.col("check_name") == c) & (F.col("metric") == m))
    return (findings.filter(wanted)
            .select("table_name", "check_name", F.col("value").alias("invalid_records")))


def compare_row_counts(raw: dict[str, DataFrame], counts: dict[str, dict[str, int]]) -> DataFrame:
    """Raw vs processed rows per table, rows removed and percent removed (1 decimal).

    ``counts`` are those taken while each cleaned table was written.
    """
    processed = raw[TABLE_ORDER[0]].sparkSession.createDataFrame(
        [(name, counts[name]["rows"]) for name in TABLE_ORDER], "table_name string, processed_rows bigint")
    return (source_row_counts(raw).withColumnRenamed("rows_in", "raw_rows")
            .join(processed, "table_name")
            .withColumn("rows_removed", F.col("raw_rows") - F.col("processed_rows"))
            .withColumn("pct_removed", F.coalesce(
                ratio_rounded(F.col("rows_removed") * 100, F.col("raw_rows"), 1), F.lit(0.0)))
            .select("table_name", "raw_rows", "processed_rows", "rows_removed", "pct_removed"))


def compare_null_counts(raw: dict[str, DataFrame], counts: dict[str, dict[str, int]]) -> DataFrame:
    """Nulls before and after cleaning for every column with nulls on either side; ``counts`` as above."""
    before = _union([missing_counts(raw[n], n) for n in TABLE_ORDER]).withColumnRenamed("null_count", "raw_nulls")
    after = before.sparkSession.createDataFrame(
        [(name, column.removeprefix("missing__"), n) for name in TABLE_ORDER for column, n in counts[name].items()
         if column != "rows"], "table_name string, column_name string, processed_nulls bigint")
    return (before.join(after, ["table_name", "column_name"], "full")
            .select("table_name", "column_name",
                    F.coalesce("raw_nulls", F.lit(0)).cast("bigint").alias("raw_nulls"),
                    F.coalesce("processed_nulls", F.lit(0)).cast("bigint").alias("processed_nulls"))
            .filter((F.col("raw_nulls") > 0) | (F.col("processed_nulls") > 0)))


# The same results as SQL (DuckDB dialect), which the tests compare with the jobs, over the raw tables, generated from the declared
# raw schemas and the check lists above.
def _missing_sql(column: str, data_type: str) -> str:
    if data_type == "string":
        return f"({column} IS NULL OR {column} IN {MISSING_TOKENS_SQL})"
    if data_type == "double":
        return f"({column} IS NULL OR isnan({column}))"
    return f"{column} IS NULL"


_NULL_COUNT_PARTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE {_missing_sql(f.name, f.dataType.typeName())}) AS null_count FROM {t}"
    for t in TABLE_ORDER for f in RAW_SCHEMAS[t].fields)

NULL_COUNTS_SQL = f"SELECT * FROM ({_NULL_COUNT_PARTS_SQL}) WHERE null_count > 0"

SOURCE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_in FROM {t}" for t in TABLE_ORDER)

DUPLICATE_KEY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS column_name, coalesce(sum(n), 0) AS duplicate_row_count, "
    f"count(k) AS unique_duplicate_ids FROM (SELECT {k} AS k, count(*) AS n FROM {t} GROUP BY 1 HAVING count(*) > 1)"
    for t, k in RAW_ID_COLUMNS.items())

_ORPHAN_KEYS_SQL = {
    "appointments": f"SELECT src_order, patient_id AS k FROM ({PARSE_RAW_APPOINTMENTS_SQL})",
    "treatments": "SELECT src_order, appointment_id AS k FROM treatments",
}

ORPHAN_KEY_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS table_name, '{col}' AS column_name,
      (SELECT coalesce(sum(n), 0) FROM o_{child}) AS orphan_row_count,
      coalesce((SELECT list(k ORDER BY f, k) FROM (SELECT k, f FROM o_{child} ORDER BY f, k LIMIT 10)), [])
        AS sample_keys
    FROM (SELECT 1)"""
    for child, (col, _, _) in REFERENCES.items())
ORPHAN_KEY_COUNTS_SQL = "WITH " + ", ".join(
    f"""o_{child} AS (SELECT k, count(*) AS n, min(src_order) AS f FROM ({_ORPHAN_KEYS_SQL[child]})
        WHERE k IS NOT NULL AND k NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) GROUP BY k)"""
    for child, (col, parent, pcol) in REFERENCES.items()) + " " + ORPHAN_KEY_COUNTS_SQL

INVALID_LITERAL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{lit}' AS literal, "
    f"count(*) FILTER (WHERE {c} = '{lit}') AS invalid_row_count FROM {t}"
    for t, (c, lit) in INVALID_LITERALS.items())


def _kind_sql(table: str, column: str) -> str:
    data_type = RAW_SCHEMAS[table][column].dataType.typeName()
    if data_type in ("long", "integer"):
        return "'integer'"
    if data_type == "double":
        return "'fractional'"
    v = f"(CASE WHEN {column} IN {MISSING_TOKENS_SQL} THEN NULL ELSE {column} END)"
    return (f"(SELECT CASE WHEN count({v}) = 0 THEN 'fractional' "
            f"WHEN count(*) FILTER (WHERE regexp_full_match({v}, '[+-]?[0-9]+')) = count({v}) THEN 'integer' "
            f"WHEN count(*) FILTER (WHERE regexp_full_match({v}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) "
            f"= count({v}) THEN 'fractional' ELSE 'string' END FROM {table})")


_KINDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{acc}' AS expected, {_kind_sql(t, c)} AS actual"
    for t in TABLE_ORDER for c, acc in EXPECTED_KINDS[t].items())

SCHEMA_DRIFT_SQL = f"""
SELECT table_name, column_name, expected, actual FROM ({_KINDS_SQL})
WHERE NOT list_contains(string_split(expected, '|'), actual)
"""

VALIDATE_SOURCES_SQL = f"""
WITH nulls AS ({NULL_COUNTS_SQL}), drift AS ({SCHEMA_DRIFT_SQL}),
dups AS ({DUPLICATE_KEY_COUNTS_SQL}), orphans AS ({ORPHAN_KEY_COUNTS_SQL}),
lits AS ({INVALID_LITERAL_COUNTS_SQL}),
tables AS (SELECT unnest(['patients', 'appointments', 'treatments']) AS table_name)
SELECT table_name, 'null_values' AS check_name, column_name, 'null_count' AS metric,
  null_count AS value, CAST(NULL AS VARCHAR) AS detail FROM nulls
UNION ALL SELECT table_name, 'null_values', NULL, 'null_count', 0, NULL FROM tables
  WHERE table_name NOT IN (SELECT table_name FROM nulls)
UNION ALL SELECT table_name, 'dtype_mismatch', column_name, 'dtype_mismatch', 1,
  'expected=' || expected || ';actual=' || actual FROM drift
UNION ALL SELECT table_name, 'dtype_mismatch', NULL, 'dtype_mismatch', 0, NULL FROM tables
  WHERE table_name NOT IN (SELECT table_name FROM drift)
UNION ALL SELECT table_name, 'duplicate_' || column_name, column_name, 'duplicate_row_count',
  duplicate_row_count, NULL FROM dups
UNION ALL SELECT table_name, 'duplicate_' || column_name, column_name, 'unique_duplicate_ids',
  unique_duplicate_ids, NULL FROM dups
UNION ALL SELECT table_name, 'orphan_' || column_name, column_name, 'orphan_row_count', orphan_row_count,
  array_to_string(sample_keys, ',') FROM orphans
UNION ALL SELECT table_name, 'invalid_literal_' || column_name, column_name, 'invalid_row_count',
  invalid_row_count, NULL FROM lits
"""

QUALITY_REPORT_SQL = f"""
SELECT table_name, 'row_count' AS check_name, CAST(NULL AS VARCHAR) AS column_name, 'rows_in' AS metric,
  rows_in AS value, CAST(NULL AS VARCHAR) AS detail FROM ({SOURCE_ROW_COUNTS_SQL})
UNION ALL SELECT * FROM ({VALIDATE_SOURCES_SQL})
"""

INVALID_RECORD_METRICS_SQL = f"""
SELECT table_name, check_name, value AS invalid_records FROM ({VALIDATE_SOURCES_SQL})
WHERE metric IN ('duplicate_row_count', 'orphan_row_count', 'invalid_row_count')
"""

_PROCESSED_SQL = {"patients": TRANSFORM_PATIENTS_SQL, "appointments": TRANSFORM_APPOINTMENTS_SQL,
                  "treatments": TRANSFORM_TREATMENTS_SQL}

COMPARE_ROW_COUNTS_SQL = f"""
SELECT r.table_name, r.rows_in AS raw_rows, p.n AS processed_rows, r.rows_in - p.n AS rows_removed,
  CASE WHEN r.rows_in = 0 THEN 0.0
       ELSE floor((2 * 1000 * (r.rows_in - p.n) + r.rows_in) / (2 * r.rows_in)) / 10.0 END AS pct_removed
FROM ({SOURCE_ROW_COUNTS_SQL}) r JOIN (
  {" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS n FROM ({q})" for t, q in _PROCESSED_SQL.items())}
) p USING (table_name)
"""

_PROCESSED_COLUMNS = {
    "patients": (("patient_id", "long"), ("patient_name", "string"), ("dob", "date"), ("gender", "string")),
    "appointments": (("appointment_id", "long"), ("patient_id", "long"), ("doctor_id", "long"),
                     ("start_time", "timestamp"), ("end_time", "timestamp"), ("duration_minutes", "double"),
                     ("overlaps_previous", "boolean")),
    "treatments": (("treatment_id", "long"), ("appointment_id", "long"), ("treatment_type", "string"),
                   ("duration_minutes", "double"), ("cost", "double"), ("cost_zscore", "double"),
                   ("is_cost_outlier", "boolean")),
}

COMPARE_NULL_COUNTS_SQL = f"""
WITH raw AS ({_NULL_COUNT_PARTS_SQL}),
processed AS ({" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM ({q})"
    for t, q in _PROCESSED_SQL.items() for c, _ in _PROCESSED_COLUMNS[t])})
SELECT table_name, column_name, coalesce(r.null_count, 0) AS raw_nulls, coalesce(p.null_count, 0) AS processed_nulls
FROM raw r FULL JOIN processed p USING (table_name, column_name)
WHERE coalesce(r.null_count, 0) > 0 OR coalesce(p.null_count, 0) > 0
"""
