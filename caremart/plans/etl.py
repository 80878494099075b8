"""The batch run: extract, validate, clean, export, compare, load and log.

The cleaned tables feed the export, the comparison, the loads and the run
metrics, so they are staged once as Parquet in the run's folder instead of
being recomputed by each consumer. Findings never stop a run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremart.operators.cleaning import drop_required_nulls
from caremart.operators.quality import stage_with_counts
from caremart.plans import audits, validation
from caremart.plans.transform import (
    TRANSFORM_APPOINTMENTS_SQL, TRANSFORM_PATIENTS_SQL, TRANSFORM_TREATMENTS_SQL, transform_appointments,
    transform_patients, transform_treatments,
)
from caremart.plans.warehouse import (
    RUN_METRICS_SQL, LoadStopped, Warehouse, append_audit_log, audit_rows, load_star_schema,
)
from caremart.session import scratch_dir, stage
from caremart.sources.csv import read_delivery_csv, split_damaged, write_csv
from caremart.sources.tables import RAW_ID_COLUMNS, RAW_SCHEMAS, conform, read_raw, read_raw_as_stored

# Raw columns without which a row has no place in the warehouse.
KEY_COLUMNS = {
    "patients": ("patient_id",),
    "appointments": ("appointment_id", "doctor_id"),
    "treatments": ("treatment_id",),
}


def clean_with_counts(raw: dict[str, DataFrame], folder: str) -> tuple[dict[str, DataFrame], dict[str, dict[str, int]]]:
    """Clean a delivery and stage each cleaned table as Parquet under ``folder``; also its rows and missing cells.

    Tables are staged parent first, so each child is cleaned against the
    staged parent and nothing is computed twice; later consumers (export,
    comparison, loads, metrics) read the staged files.
    """
    folder, counts = folder.rstrip("/"), {}
    patients, counts["patients"] = stage_with_counts(transform_patients(raw["patients"]), f"{folder}/patients")
    appointments, counts["appointments"] = stage_with_counts(
        transform_appointments(raw["appointments"], patients), f"{folder}/appointments")
    treatments, counts["treatments"] = stage_with_counts(
        transform_treatments(raw["treatments"], appointments), f"{folder}/treatments")
    return {"patients": patients, "appointments": appointments, "treatments": treatments}, counts


def clean_delivery(spark: SparkSession, raw: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """The cleaned tables of ``clean_with_counts``."""
    return clean_with_counts(raw, folder)[0]


def export_processed(spark: SparkSession, clean: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each cleaned table to ``<out_dir>/<table>`` as headered CSV, replacing it.

    Returns (table_name, rows_written).
    """
    counts = [(name, write_csv(clean[name], f"{out_dir.rstrip('/')}/{name}"))
              for name in validation.TABLE_ORDER]
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def run_metrics(raw: dict[str, DataFrame], counts: dict[str, dict[str, int]]) -> DataFrame:
    """(table_name, rows_in, rows_out) of a run."""
    return validation.compare_row_counts(raw, counts).select(
        "table_name", F.col("raw_rows").alias("rows_in"), F.col("processed_rows").alias("rows_out"))


def run_clinic_etl(spark: SparkSession, data_dir: str, warehouse: Warehouse, run_dir: str,
                   started_at: dt.datetime, clock: Callable[[], dt.datetime] = dt.datetime.now,
                   stop_after: str | None = None) -> DataFrame:
    """One whole batch run over the deliveries in ``data_dir``, see ``run_batch``."""
    stored = {name: read_raw_as_stored(spark, data_dir, name) for name in RAW_SCHEMAS}
    return run_batch(stored, warehouse, run_dir, started_at, clock, stop_after)


def run_csv_deliveries(spark: SparkSession, delivery_dir: str, warehouse: Warehouse, run_dir: str, started_at: dt.datetime,
                       clock: Callable[[], dt.datetime] = dt.datetime.now, multiline: bool = True) -> DataFrame:
    """One whole batch run over headered CSV deliveries, one folder or file per raw table, see ``run_batch``.

    Cells are validated as the text that was delivered. The files are read once and kept under ``read``.
    """
    stored = {}
    for name, schema in RAW_SCHEMAS.items():
        as_text = T.StructType([T.StructField(field.name, field.dataType if field.name in ("src_order", "batch_no")
                                              else T.StringType()) for field in schema.fields])
        rows = read_delivery_csv(spark, f"{delivery_dir.rstrip('/')}/{name}", as_text, multiline=multiline)
        stored[name] = stage(rows, f"{run_dir.rstrip('/')}/read/{name}")
    return run_batch(stored, warehouse, run_dir, started_at, clock)


def unreadable_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw rows without a readable key, which have no place in the warehouse: (table_name, row as JSON)."""
    return validation._union([
        raw[name].filter(F.exists(F.array(*keys), lambda key: key.isNull()))
        .select(F.lit(name).alias("table_name"), F.to_json(F.struct(*raw[name].columns)).alias("raw_row"))
        for name, keys in KEY_COLUMNS.items()])


def run_batch(stored: dict[str, DataFrame], warehouse: Warehouse, run_dir: str, started_at: dt.datetime,
              clock: Callable[[], dt.datetime] = dt.datetime.now, stop_after: str | None = None) -> DataFrame:
    """One whole batch run over raw tables as they are stored.

    Writes the quality report, the processed CSVs and the comparison under
    ``run_dir``; loads ``warehouse``; appends the run's audit rows only once
    all four tables are loaded. Columns that are absent or of another type
    than declared are reported and converted as far as possible; rows whose
    keys cannot be read stay out of the warehouse and are kept under
    ``rejected``. Returns (table_name, rows_in, rows_out).
    """
    run_dir, spark = run_dir.rstrip("/"), warehouse.spark
    raw = {name: conform(stored[name], schema) for name, schema in RAW_SCHEMAS.items()}
    findings = validation.validate_sources(stored)
    report = stage(validation.quality_report(stored, findings), f"{run_dir}/reports/quality_report")
    findings = report.filter(F.col("check_name") != "row_count")

    unreadable_keys(raw).write.mode("overwrite").parquet(f"{run_dir}/rejected")
    keyed = {name: drop_required_nulls(raw[name], keys) for name, keys in KEY_COLUMNS.items()}
    clean, counts = clean_with_counts(keyed, f"{run_dir}/clean")
    export_processed(spark, clean, f"{run_dir}/processed")
    validation.compare_row_counts(raw, counts).write.mode("overwrite").parquet(
        f"{run_dir}/reports/compare_row_counts")
    validation.compare_null_counts(raw, counts).write.mode("overwrite").parquet(
        f"{run_dir}/reports/compare_null_counts")

    metrics = stage(run_metrics(raw, counts), f"{run_dir}/reports/run_metrics")
    load_star_schema(warehouse, clean, started_at, stop_after=stop_after)
    finished_at = clock()
    rows = audit_rows(metrics, validation.invalid_record_metrics(findings), warehouse.read("etl_audit_log"),
                      started_at, finished_at, clock())
    append_audit_log(warehouse, rows)
    return metrics


def run_after_each_delivery(stored: dict[str, DataFrame], warehouse: Warehouse, run_dir: str, first_start: dt.datetime,
                            every: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """One batch run for each delivery, each over everything delivered by then, on the warehouse left by the last.

    ``stored`` are raw tables with a ``batch_no``. After each run the storage that no table uses any more is freed.
    Returns (batch_no, table_name, run_clock, rows_in, rows_out, stored_rows).
    """
    targets = dict(zip(validation.TABLE_ORDER, ("dim_patient", "dim_appointment", "fact_treatment"), strict=True))
    batches = validation._union([stored[name].select("batch_no") for name in validation.TABLE_ORDER]).distinct()
    rows = []
    for number, batch in enumerate(sorted(row.batch_no for row in batches.filter("batch_no IS NOT NULL").collect())):
        start = first_start + number * every
        extract = {name: df.filter(F.col("batch_no") <= batch) for name, df in stored.items()}
        metrics = run_batch(extract, warehouse, f"{run_dir.rstrip('/')}/{batch}", start, lambda start=start: start)
        warehouse.clean_up()
        rows += [(batch, row.table_name, start, row.rows_in, row.rows_out, warehouse.read(targets[row.table_name]).count())
                 for row in metrics.collect()]
    return warehouse.spark.createDataFrame(rows, "batch_no int, table_name string, run_clock timestamp_ntz, "
                                                 "rows_in bigint, rows_out bigint, stored_rows bigint")


def rebuild_from_csv(spark: SparkSession, delivery_dir: str, warehouse: Warehouse, run_dir: str,
                     run_clock: dt.datetime, multiline: bool = True) -> DataFrame:
    """Empty ``warehouse`` and load it from headered CSV deliveries; returns the treatment fact.

    ``delivery_dir`` has one folder (or file) per raw table, named like the table. ``multiline=False`` declares
    that no cell holds a line break, which saves searching large files for them.
    """
    raw = {name: read_delivery_csv(spark, f"{delivery_dir.rstrip('/')}/{name}", schema, multiline=multiline)
           for name, schema in RAW_SCHEMAS.items()}
    warehouse.reset()
    load_star_schema(warehouse, clean_delivery(spark, raw, run_dir), run_clock)
    return warehouse.read("fact_treatment").drop("loaded_at")


def load_damaged_csv(spark: SparkSession, delivery_dir: str, warehouse: Warehouse, run_dir: str,
                     run_clock: dt.datetime, multiline: bool = True) -> DataFrame:
    """``rebuild_from_csv`` for deliveries with damaged rows: these are left out and kept under ``quarantine``.

    Returns them as (table_name, row_no, reason, raw_text).
    """
    run_dir, raw, damaged = run_dir.rstrip("/"), {}, []
    for name, schema in RAW_SCHEMAS.items():
        read = read_delivery_csv(spark, f"{delivery_dir.rstrip('/')}/{name}", schema, RAW_ID_COLUMNS[name], multiline)
        rows = stage(read, f"{run_dir}/read/{name}")
        raw[name], bad = split_damaged(rows)
        damaged.append(bad.select(F.lit(name).alias("table_name"), "*"))
    quarantine = stage(validation._union(damaged), f"{run_dir}/quarantine")
    warehouse.reset()
    load_star_schema(warehouse, clean_delivery(spark, raw, f"{run_dir}/clean"), run_clock)
    return quarantine


def resume_after_stop(spark: SparkSession, data_dir: str, warehouse: Warehouse, run_dir: str,
                      started_at: dt.datetime, stop_after: str,
                      clock: Callable[[], dt.datetime] = dt.datetime.now) -> DataFrame:
    """A run that stops after committing ``stop_after``, then the same run again.

    Because every load is idempotent and the audit rows are written only
    after the last table, the second attempt ends in the state of one
    uninterrupted run. Returns (table_name, row_count) of the four tables.
    """
    try:
        run_clinic_etl(spark, data_dir, warehouse, run_dir, started_at, clock, stop_after=stop_after)
    except LoadStopped:
        pass
    run_clinic_etl(spark, data_dir, warehouse, run_dir, started_at, clock)
    return table_row_counts(warehouse)


def table_row_counts(warehouse: Warehouse, names=("dim_patient", "dim_doctor", "dim_appointment",
                                                  "fact_treatment")) -> DataFrame:
    out = None
    for name in names:
        part = warehouse.read(name).agg(F.lit(name).alias("table_name"),
                                        F.count(F.lit(1)).cast("bigint").alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def post_load_audit(spark: SparkSession, data_dir: str, warehouse: Warehouse, run_dir: str,
                    run_clock: dt.datetime) -> DataFrame:
    """Load the cleaned delivery, then audit the stored tables read back from disk."""
    clean = clean_delivery(spark, read_raw(spark, data_dir), f"{run_dir.rstrip('/')}/clean")
    load_star_schema(warehouse, clean, run_clock)
    return audits.audit_summary(warehouse.read("dim_patient"), warehouse.read("dim_doctor"),
                                warehouse.read("dim_appointment"), warehouse.read("fact_treatment"))


# The same results as SQL (DuckDB dialect), which the tests compare with the jobs, for the run's own results.
RUN_CLINIC_ETL_SQL = RUN_METRICS_SQL

EXPORT_PROCESSED_SQL = f"""
SELECT 'patients' AS table_name, count(*) AS rows_written FROM ({TRANSFORM_PATIENTS_SQL})
UNION ALL SELECT 'appointments', count(*) FROM ({TRANSFORM_APPOINTMENTS_SQL})
UNION ALL SELECT 'treatments', count(*) FROM ({TRANSFORM_TREATMENTS_SQL})
"""


def _latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest delivery (largest batch_no)."""
    others = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_no").alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))


def _stored_from(stored: DataFrame, survivors: DataFrame, key: str) -> DataFrame:
    """Per key, the first delivery after which it is stored: 0 if already stored."""
    return (stored.select(key, F.lit(0).alias("_from"))
            .unionByName(survivors.select(key, F.col("batch_no").alias("_from")))
            .groupBy(key).agg(F.min("_from").alias("_from")))


def incremental_delivery_load(spark: SparkSession, raw: dict[str, DataFrame], warehouse: Warehouse,
                              run_clock: dt.datetime) -> DataFrame:
    """Load the deliveries one batch_no after another, as one set-based job.

    Each delivery is cleaned on its own: first row per key within it,
    required values, overlap flags per doctor and z-scores within it. Its
    orphan checks run against what is stored by then: an appointment of
    delivery b needs a patient stored before the run or surviving in a
    delivery up to b; a treatment likewise needs its appointment. A
    treatment's month comes from its visit as stored by then. The stored
    tables end as after loading the deliveries in order (latest delivery
    wins per key; keys new to the warehouse get ``run_clock``), but each
    table is merged and published once, with no loop over deliveries.
    Treatments whose visit is stored without a start time have no month; they
    are kept under ``rejected/fact_treatment`` in the warehouse folder.
    Returns (batch_no, table_name, rows_upserted).
    """
    from caremart.operators.cleaning import dedup_keep_first
    from caremart.operators.metrics import flag_overlaps_previous
    from caremart.plans import parse, warehouse as wh_plan
    from caremart.plans.transform import APPOINTMENT_REQUIRED, PATIENT_REQUIRED, TREATMENT_REQUIRED

    stored = {name: warehouse.read(name) for name in wh_plan.LOAD_ORDER}
    work = scratch_dir(spark, "deliveries")

    patients = drop_required_nulls(
        dedup_keep_first(parse.parse_raw_patients(raw["patients"]), ["patient_id", "batch_no"]),
        PATIENT_REQUIRED).select("batch_no", "patient_id", "patient_name", "dob", "gender")
    patients = stage(patients, f"{work}/patients")
    patient_from = _stored_from(stored["dim_patient"], patients, "patient_id")

    visits = drop_required_nulls(
        dedup_keep_first(parse.parse_raw_appointments(raw["appointments"]), ["appointment_id", "batch_no"]),
        APPOINTMENT_REQUIRED)
    visits = (visits.join(patient_from, "patient_id")
              .filter(F.col("_from") <= F.col("batch_no")).drop("_from"))
    visits = flag_overlaps_previous(visits, ["doctor_id", "batch_no"], "start_time", "end_time", "src_order")
    visits = visits.select("batch_no", "appointment_id", "patient_id", "doctor_id", "start_time", "end_time",
                           "duration_minutes", "overlaps_previous")
    visits = stage(visits, f"{work}/appointments")
    visit_from = _stored_from(stored["dim_appointment"], visits, "appointment_id")

    treats = drop_required_nulls(
        dedup_keep_first(parse.parse_raw_treatments(raw["treatments"]), ["treatment_id", "batch_no"]),
        TREATMENT_REQUIRED)
    treats = (treats.join(visit_from, "appointment_id")
              .filter(F.col("_from") <= F.col("batch_no")).drop("_from"))
    stats = treats.groupBy("batch_no").agg(F.avg("cost").alias("_mean"), F.stddev_pop("cost").alias("_sd"))
    sd_usable = F.col("_sd").isNotNull() & (F.col("_sd") != 0)
    treats = (treats.join(F.broadcast(stats), "batch_no")  # one row per delivery
              .withColumn("cost_zscore", F.when(sd_usable, (F.col("cost") - F.col("_mean")) / F.col("_sd"))
                          .otherwise(F.lit(0.0)))
              .withColumn("is_cost_outlier", F.abs("cost_zscore") > F.lit(3.0))
              .drop("_mean", "_sd", "src_order"))
    # The visit as stored when delivery b loads: its latest version up to b, else the stored row.
    pairs = treats.select("appointment_id", F.col("batch_no").alias("_b")).distinct()
    versions = (visits.select("appointment_id", "batch_no", "start_time")
                .unionByName(stored["dim_appointment"].groupBy("appointment_id")
                             .agg(F.min("start_time").alias("start_time"))
                             .withColumn("batch_no", F.lit(0))))
    as_of = (pairs.join(versions, "appointment_id").filter(F.col("batch_no") <= F.col("_b"))
             .groupBy("appointment_id", "_b").agg(F.max_by("start_time", "batch_no").alias("_start")))
    treats = (treats.join(as_of.withColumnRenamed("_b", "batch_no"), ["appointment_id", "batch_no"])
              .select("batch_no", "treatment_id", "appointment_id", "treatment_type",
                      F.col("duration_minutes").cast("decimal(10,2)").alias("duration_minutes"),
                      F.col("cost").cast("decimal(12,2)").alias("cost"), "is_cost_outlier",
                      F.col("cost_zscore").cast("decimal(10,4)").alias("cost_zscore"),
                      F.trunc("_start", "MM").alias("treatment_month")))
    treats = stage(treats, f"{work}/treatments")
    # A visit stored without a start gives no month to file its treatments under.
    rejected = treats.filter(F.col("treatment_month").isNull())
    rejected.write.parquet(f"{warehouse.root}/rejected/fact_treatment/{uuid.uuid4().hex}")
    treats = treats.filter(F.col("treatment_month").isNotNull())

    doctors = visits.select("batch_no", "doctor_id").distinct()
    counts = (patients.groupBy("batch_no").agg(F.count(F.lit(1)).alias("n")).withColumn("t", F.lit("dim_patient"))
              .unionByName(doctors.groupBy("batch_no").agg(F.count(F.lit(1)).alias("n"))
                           .withColumn("t", F.lit("dim_doctor")))
              .unionByName(visits.groupBy("batch_no").agg(F.count(F.lit(1)).alias("n"))
                           .withColumn("t", F.lit("dim_appointment")))
              .unionByName(treats.groupBy("batch_no").agg(F.count(F.lit(1)).alias("n"))
                           .withColumn("t", F.lit("fact_treatment")))
              .select(F.col("batch_no").cast("int"), F.col("t").alias("table_name"),
                      F.col("n").cast("bigint").alias("rows_upserted")))
    counts = stage(counts, f"{work}/counts")

    # All four tables are checked before the first is published.
    new_patients = _latest_per_key(patients, ["patient_id"]).drop("batch_no")
    new_doctors = doctors.select("doctor_id").distinct()
    new_visits = _latest_per_key(visits.withColumn("duration_minutes", F.col("duration_minutes")
                                                   .cast("decimal(10,2)")), ["appointment_id"]).drop("batch_no")
    new_treats = _latest_per_key(treats, ["treatment_id", "treatment_month"]).drop("batch_no")

    def parents(table: str, incoming: DataFrame, key: str) -> DataFrame:
        return stored[table].select(key).unionByName(incoming.select(key))

    wh_plan.check_rows(new_patients, "dim_patient")
    wh_plan.check_rows(new_doctors, "dim_doctor")
    wh_plan.check_rows(new_visits, "dim_appointment",
                       {"dim_patient": parents("dim_patient", new_patients, "patient_id"),
                        "dim_doctor": parents("dim_doctor", new_doctors, "doctor_id")})
    months = wh_plan.check_rows(new_treats, "fact_treatment", {
        "dim_appointment": parents("dim_appointment", new_visits, "appointment_id")})["_months"]
    warehouse.publish("dim_patient", wh_plan.merge_dim_patient(stored["dim_patient"], new_patients, run_clock))
    warehouse.publish("dim_doctor", wh_plan.merge_dim_doctor(stored["dim_doctor"], new_doctors, run_clock))
    warehouse.publish("dim_appointment",
                      wh_plan.merge_dim_appointment(stored["dim_appointment"], new_visits, run_clock))
    touched = stored["fact_treatment"].filter(F.col("treatment_month").isin(months))
    warehouse.publish("fact_treatment", wh_plan.merge_fact_treatment(touched, new_treats, run_clock),
                      months_only=True)
    return counts
