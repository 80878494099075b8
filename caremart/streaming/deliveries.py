"""Structured Streaming over a landing folder of raw deliveries.

A delivery lands as any number of Parquet files in ``delivery=<name>/``. When
all of them are there, a small marker under ``complete/`` announces it
(``land_delivery`` does both). The stream reads the markers, one per
micro-batch, and each micro-batch reads its whole delivery.

Each micro-batch writes only a partition of its own beside the stream's
checkpoint, and results are resolved over all partitions when read. A write
that fails therefore loses nothing that is stored, and a replay after a crash
rewrites the same partition, so each delivery counts exactly once. Which row of
an id is the first is decided then too, by its place in the source, so results
do not depend on the order in which deliveries arrive, and no delivery is
compared with all before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from caremart.functions.scalar import month_label, month_start_date
from caremart.operators.cleaning import dedup_keep_first, drop_required_nulls
from caremart.plans.parse import (
    PARSE_RAW_APPOINTMENTS_SQL, PARSE_RAW_PATIENTS_SQL, PARSE_RAW_TREATMENTS_SQL, parse_raw_appointments,
    parse_raw_patients, parse_raw_treatments,
)
from caremart.plans.transform import APPOINTMENT_REQUIRED, PATIENT_REQUIRED, TREATMENT_REQUIRED
from caremart.sources.tables import RAW_ID_COLUMNS, RAW_SCHEMAS

APPOINTMENT_COLUMNS = ("appointment_id", "patient_id", "doctor_id", "start_time", "end_time",
                       "duration_minutes", "batch_no")
PATIENT_COLUMNS = ("patient_id", "patient_name", "dob", "gender", "batch_no")
INVALID_LITERALS = {"patients": ("dob", "invalid_date"), "appointments": ("end_time", "invalid_timestamp")}


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def land_delivery(delivery: DataFrame, landing_dir: str, name: str) -> None:
    """Write a delivery, then announce it to the streams. Names must not repeat."""
    delivery.write.parquet(f"{landing_dir}/delivery={name}")
    marker = delivery.sparkSession.createDataFrame([(name,)], "name string")
    marker.coalesce(1).write.text(f"{landing_dir}/complete/{name}")


def _run(spark: SparkSession, landing_dir: str, table: str, checkpoint_dir: str,
         apply: Callable[[DataFrame, int], None]) -> None:
    """Process every complete delivery in ``landing_dir`` that the checkpoint has not committed."""
    def apply_delivery(markers: DataFrame, batch_id: int) -> None:
        folders = [f"{landing_dir}/delivery={row.value}" for row in markers.collect()]  # one marker
        if folders:
            apply(markers.sparkSession.read.schema(RAW_SCHEMAS[table]).parquet(*folders), batch_id)

    stream = spark.readStream.option("maxFilesPerTrigger", 1).text(f"{landing_dir}/complete/*")
    query = (stream.writeStream
             .foreachBatch(apply_delivery)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def latest_surviving(rows: DataFrame, key: str) -> DataFrame:
    """Per key, the row of the latest delivery; within a delivery, the earliest row.

    Rows that come twice change nothing.
    """
    others = [c for c in rows.columns if c != key]
    pick = F.max_by(F.struct(*others), F.struct(F.col("batch_no"), -F.col("src_order")))
    return rows.groupBy(key).agg(pick.alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def _delivery_survivors(parsed: DataFrame, key: str, required: tuple[str, ...]) -> DataFrame:
    """First row per (key, delivery) in file order, kept only when complete."""
    first = dedup_keep_first(parsed, [key, "batch_no"])
    return drop_required_nulls(first, required)


def _upsert_stream(spark: SparkSession, landing_dir: str, state_dir: str, table: str,
                   parse: Callable[[DataFrame], DataFrame], required: tuple[str, ...],
                   columns: tuple[str, ...]) -> DataFrame:
    key = RAW_ID_COLUMNS[table]
    table_path = f"{state_dir}/table"

    def apply(batch: DataFrame, batch_id: int) -> None:
        survivors = _delivery_survivors(parse(batch), key, required)
        _write_partition(survivors.select(*columns, "src_order"), table_path, batch_id)

    _run(spark, landing_dir, table, f"{state_dir}/_checkpoint", apply)
    result = _read_or_none(spark, table_path)
    if result is None:
        return spark.createDataFrame([], parse(spark.createDataFrame([], RAW_SCHEMAS[table])).schema) \
                    .select(*columns)
    return latest_surviving(result.drop("micro_batch"), key).select(*columns)


def stream_appointment_upsert(spark: SparkSession, landing_dir: str, state_dir: str) -> DataFrame:
    """Keyed appointments after every delivery in ``landing_dir``.

    Each delivery on its own: parse, first row per appointment_id, drop rows
    without a duration, upsert replacing every column. No patient check.
    """
    return _upsert_stream(spark, landing_dir, state_dir, "appointments", parse_raw_appointments,
                          APPOINTMENT_REQUIRED, APPOINTMENT_COLUMNS)


def stream_patient_upsert(spark: SparkSession, landing_dir: str, state_dir: str) -> DataFrame:
    """Keyed patients after every delivery: first complete row per delivery, latest wins."""
    return _upsert_stream(spark, landing_dir, state_dir, "patients", parse_raw_patients,
                          PATIENT_REQUIRED, PATIENT_COLUMNS)


def _write_first_rows(batch: DataFrame, key: str, path: str, batch_id: int, extra: list[str]) -> None:
    """Keep the first row of each id in this delivery."""
    _write_partition(dedup_keep_first(batch.select(key, "src_order", "batch_no", *extra), key), path, batch_id)


def _read_first_rows(spark: SparkSession, key: str, path: str) -> DataFrame | None:
    """The first row of each id over all deliveries so far."""
    rows = _read_or_none(spark, path)
    return None if rows is None else dedup_keep_first(rows.drop("micro_batch"), key)


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("micro_batch", F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("micro_batch").parquet(path))


def stream_monthly_visit_counts(spark: SparkSession, landing_dir: str, state_dir: str) -> DataFrame:
    """Distinct appointments per start month over the delivery stream, late rows included.

    An appointment counts once, by its first row over the stream; when that
    row's start does not parse, the appointment is not counted at all.
    """
    seen_path = f"{state_dir}/first_rows"

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_raw_appointments(batch).withColumn("month", month_label("start_time"))
        _write_first_rows(parsed, "appointment_id", seen_path, batch_id, ["month"])

    _run(spark, landing_dir, "appointments", f"{state_dir}/_checkpoint", apply)
    seen = _read_first_rows(spark, "appointment_id", seen_path)
    if seen is None:
        return spark.createDataFrame([], "month string, appointment_count bigint")
    return (seen.filter(F.col("month").isNotNull()).groupBy("month")
            .agg(F.count(F.lit(1)).alias("appointment_count")).orderBy("month"))


def stream_validation_counts(spark: SparkSession, landing_dirs: dict[str, str], state_dir: str) -> DataFrame:
    """Per delivery and raw table: rows, rows repeating an earlier id, bad-placeholder rows."""
    results = []
    for table, landing in landing_dirs.items():
        key = RAW_ID_COLUMNS[table]
        base = f"{state_dir}/{table}"
        seen_path, counts_path = f"{base}/first_rows", f"{base}/counts"

        def apply(batch: DataFrame, batch_id: int, table=table, key=key, seen_path=seen_path,
                  counts_path=counts_path) -> None:
            if table in INVALID_LITERALS:
                column, literal = INVALID_LITERALS[table]
                bad = F.count_if(F.col(column) == F.lit(literal))
            else:
                bad = F.lit(0)
            counts = batch.groupBy("batch_no").agg(F.count(F.lit(1)).alias("row_count"),
                                                   bad.cast("bigint").alias("invalid_literal_rows"))
            _write_first_rows(batch, key, seen_path, batch_id, [])
            _write_partition(counts, counts_path, batch_id)

        _run(spark, landing, table, f"{base}/_checkpoint", apply)
        counts, seen = _read_or_none(spark, counts_path), _read_first_rows(spark, key, seen_path)
        if counts is not None and seen is not None:
            new = seen.groupBy("batch_no").agg(F.count(F.lit(1)).alias("_new"))
            results.append(counts.join(new, "batch_no", "left").select(
                F.lit(table).alias("table_name"), F.col("batch_no").cast("int"), "row_count",
                (F.col("row_count") - F.coalesce(F.col("_new"), F.lit(0))).alias("repeated_key_rows"), "invalid_literal_rows"))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("batch_no", T.IntegerType()),
                           T.StructField("row_count", T.LongType()),
                           T.StructField("repeated_key_rows", T.LongType()),
                           T.StructField("invalid_literal_rows", T.LongType())])
    out = spark.createDataFrame([], schema)
    for r in results:
        out = out.unionByName(r)
    return out.orderBy("table_name", "batch_no")


def stream_treatment_facts(spark: SparkSession, treatment_dir: str, appointment_dir: str, state_dir: str) -> DataFrame:
    """Treatments with the doctor and month of their visit, whichever of the two arrives first.

    Each stream keeps the first row of every id, complete or not. A treatment
    waits among these rows until its visit is there, however late.
    """
    def first_rows(table: str, landing_dir: str, parse: Callable[[DataFrame], DataFrame], columns: list[str]) -> DataFrame:
        path = f"{state_dir}/{table}/first_rows"

        def apply(batch: DataFrame, batch_id: int) -> None:
            _write_first_rows(parse(batch), RAW_ID_COLUMNS[table], path, batch_id, columns)

        _run(spark, landing_dir, table, f"{state_dir}/{table}/_checkpoint", apply)
        seen = _read_first_rows(spark, RAW_ID_COLUMNS[table], path)
        return parse(spark.createDataFrame([], RAW_SCHEMAS[table])) if seen is None else seen

    treatments = first_rows("treatments", treatment_dir, parse_raw_treatments,
                            ["appointment_id", "treatment_type", "duration_minutes", "cost"])
    visits = first_rows("appointments", appointment_dir, parse_raw_appointments,
                        ["doctor_id", "start_time", "duration_minutes"])
    visits = drop_required_nulls(visits, APPOINTMENT_REQUIRED).select(
        "appointment_id", "doctor_id", month_start_date("start_time").alias("treatment_month"))
    return drop_required_nulls(treatments, TREATMENT_REQUIRED).join(visits, "appointment_id").select(
        "treatment_id", "appointment_id", "doctor_id", "treatment_type", "duration_minutes", "cost", "treatment_month")


# The same results as SQL (DuckDB dialect), which the tests compare with the jobs, over the raw tables: the streams' final results.
STREAM_APPOINTMENT_UPSERT_SQL = f"""
WITH parsed AS ({PARSE_RAW_APPOINTMENTS_SQL}),
survivors AS (
  SELECT * FROM (SELECT * FROM parsed
                 QUALIFY row_number() OVER (PARTITION BY appointment_id, batch_no ORDER BY src_order) = 1)
  WHERE duration_minutes IS NOT NULL)
SELECT appointment_id, patient_id, doctor_id, start_time, end_time, duration_minutes, batch_no
FROM survivors
QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY batch_no DESC, src_order) = 1
"""

STREAM_PATIENT_UPSERT_SQL = f"""
WITH parsed AS ({PARSE_RAW_PATIENTS_SQL}),
survivors AS (
  SELECT * FROM (SELECT * FROM parsed
                 QUALIFY row_number() OVER (PARTITION BY patient_id, batch_no ORDER BY src_order) = 1)
  WHERE patient_name IS NOT NULL AND gender IS NOT NULL AND dob IS NOT NULL)
SELECT patient_id, patient_name, dob, gender, batch_no
FROM survivors
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY batch_no DESC, src_order) = 1
"""

STREAM_MONTHLY_VISIT_COUNTS_SQL = f"""
SELECT lpad(CAST(year(start_time) AS VARCHAR), 4, '0') || '-' || lpad(CAST(month(start_time) AS VARCHAR), 2, '0')
  AS month, count(*) AS appointment_count
FROM (SELECT * FROM ({PARSE_RAW_APPOINTMENTS_SQL}) QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY src_order) = 1)
WHERE start_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""

STREAM_VALIDATION_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, batch_no, count(*) AS row_count,
      count(*) FILTER (WHERE rn > 1) AS repeated_key_rows,
      {f"count(*) FILTER (WHERE {INVALID_LITERALS[t][0]} = '{INVALID_LITERALS[t][1]}')" if t in INVALID_LITERALS
       else "0"} AS invalid_literal_rows
    FROM (SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY src_order) AS rn FROM {t})
    GROUP BY batch_no"""
    for t, k in RAW_ID_COLUMNS.items())

STREAM_TREATMENT_FACTS_SQL = f"""
WITH t AS (SELECT * FROM ({PARSE_RAW_TREATMENTS_SQL})
           QUALIFY row_number() OVER (PARTITION BY treatment_id ORDER BY src_order) = 1),
v AS (SELECT * FROM ({PARSE_RAW_APPOINTMENTS_SQL})
      QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY src_order) = 1)
SELECT t.treatment_id, t.appointment_id, v.doctor_id, t.treatment_type, t.duration_minutes, t.cost,
  CAST(date_trunc('month', v.start_time) AS DATE) AS treatment_month
FROM t JOIN v ON t.appointment_id = v.appointment_id
WHERE t.cost IS NOT NULL AND t.duration_minutes IS NOT NULL AND v.duration_minutes IS NOT NULL
"""
