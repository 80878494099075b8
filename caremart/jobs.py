"""Entry points: each job takes a SparkSession and the folder holding the
tables (``<name>.parquet`` per table) and returns a DataFrame.

Jobs that write (loads, exports, streams) write into fresh folders under the
session's shared checkpoint folder and never touch the input folder.

To work on a warehouse of your own, pass it in place of the folder to jobs
that read stored tables, and as ``wh`` to jobs that load, with the time of
the run. Without ``wh``, loads work on a copy of the folder's stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.plans import analytics, audits, etl, feedback, maintenance, warehouse
from caremart.plans import parse as parse_plan
from caremart.plans import transform as transform_plan
from caremart.plans import validation
from caremart.session import scratch_dir
from caremart.sources.tables import WAREHOUSE_SCHEMAS, read_raw, read_raw_as_stored, read_table


def _clean(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return transform_plan.transform_all(read_raw(spark, data_dir))


def _for_sums(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The cleaned delivery, but treatments without their orphan check: sums are joined to visits anyway."""
    raw = read_raw(spark, data_dir)
    patients = transform_plan.transform_patients(raw["patients"])
    return {"patients": patients,
            "appointments": transform_plan.transform_appointments(raw["appointments"], patients),
            "treatments": transform_plan.complete_treatments(raw["treatments"])}


def _clean_once(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The cleaned delivery, staged, as loads read it more than once."""
    return etl.clean_delivery(spark, read_raw(spark, data_dir), scratch_dir(spark, "clean"))


def parse_raw_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw patient row, typed and tidied."""
    return parse_plan.parse_raw_patients(read_table(spark, data_dir, "patients"))


def parse_raw_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw appointment row with parsed ids, times and duration."""
    return parse_plan.parse_raw_appointments(read_table(spark, data_dir, "appointments"))


def parse_raw_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw treatment row with not-a-number and token cells as null."""
    return parse_plan.parse_raw_treatments(read_table(spark, data_dir, "treatments"))


def transform_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned patients of the delivery."""
    return _clean(spark, data_dir)["patients"]


def transform_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned appointments with the overlap flag."""
    return _clean(spark, data_dir)["appointments"]


def transform_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned treatments with cost z-score and outlier flag."""
    return _clean(spark, data_dir)["treatments"]


def cost_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment cost total, count and mean per patient of the cleaned delivery."""
    sums = _for_sums(spark, data_dir)
    return transform_plan.cost_per_patient(sums["appointments"], sums["treatments"])


def frequent_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit count per patient with the frequent-visitor flag."""
    return transform_plan.frequent_visitors(_clean(spark, data_dir)["appointments"])


def monthly_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned appointments per year-month."""
    return transform_plan.monthly_visit_summary(_clean(spark, data_dir)["appointments"])


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median, population stddev and count of cost and durations."""
    clean = _clean(spark, data_dir)
    return transform_plan.summary_statistics(clean["appointments"], clean["treatments"])


def approx_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with a sketch-based median."""
    clean = _clean(spark, data_dir)
    return transform_plan.summary_statistics(clean["appointments"], clean["treatments"],
                                             exact_median=False)


def cost_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned treatments flagged as cost outliers, largest deviation first."""
    clean = _clean(spark, data_dir)
    return transform_plan.cost_outlier_report(clean["appointments"], clean["treatments"])


def patient_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each cleaned patient on the default as-of date."""
    return transform_plan.patient_ages(_clean(spark, data_dir)["patients"])


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each patient's record over the deliveries."""
    return transform_plan.patient_history(read_table(spark, data_dir, "patients"))


def patient_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per cleaned patient."""
    return transform_plan.patient_overview(_clean_once(spark, data_dir))


def cost_per_patient_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per named patient straight from the dirty deliveries."""
    return transform_plan.cost_per_patient_from_raw(_for_sums(spark, data_dir))


# Analytics over the stored star schema.

def _stored(spark: SparkSession, source: str | warehouse.Warehouse, *names: str) -> list[DataFrame]:
    """Stored tables of a folder or of a warehouse."""
    if isinstance(source, warehouse.Warehouse):
        return [source.read(name) for name in names]
    return [read_table(spark, source, name) for name in names]


def treatments_in_months(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    """Stored treatments of the default month range."""
    return analytics.treatments_in_months(*_stored(spark, source, "fact_treatment"))


def common_treatments(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return analytics.common_treatments(*_stored(spark, source, "fact_treatment"))


def avg_visits_per_patient(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return analytics.avg_visits_per_patient(*_stored(spark, source, "dim_appointment"))


def monthly_trends(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return analytics.monthly_trends(*_stored(spark, source, "dim_appointment"))


def total_cost_per_patient(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return analytics.total_cost_per_patient(
        *_stored(spark, source, "dim_patient", "dim_appointment", "fact_treatment"))


def avg_duration_by_type(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return analytics.avg_duration_by_type(*_stored(spark, source, "fact_treatment"))


def overlapping_pairs(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return analytics.overlapping_pairs(*_stored(spark, source, "dim_appointment"))


def frequent_patients(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return analytics.frequent_patients(*_stored(spark, source, "dim_patient", "dim_appointment"))


def treatments_per_doctor(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return analytics.treatments_per_doctor(*_stored(spark, source, "dim_appointment", "fact_treatment"))


def top_percent_cost(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return analytics.top_percent_cost(*_stored(spark, source, "fact_treatment"))


def cohort_analysis(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return analytics.cohort_analysis(*_stored(spark, source, "dim_appointment", "fact_treatment"))


def doctor_daily_load(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return analytics.doctor_daily_load(*_stored(spark, source, "dim_appointment"))


def stored_overlap_flag_check(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return analytics.stored_overlap_flag_check(*_stored(spark, source, "dim_appointment"))


def doctor_monthly_utilisation(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return analytics.doctor_monthly_utilisation(*_stored(spark, source, "dim_appointment"))


def doctor_busy_periods(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    """Unbroken stretches in which a doctor is booked, with the most visits booked at once."""
    return analytics.doctor_busy_periods(*_stored(spark, source, "dim_appointment"))


def quality_trend(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    """Share of invalid rows per check over all logged runs."""
    return analytics.quality_trend(*_stored(spark, source, "etl_audit_log"))


# Warehouse audits.

def audit_orphan_treatments(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return audits.audit_orphan_treatments(*_stored(spark, source, "fact_treatment", "dim_appointment"))


def audit_orphan_appointments(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return audits.audit_orphan_appointments(*_stored(spark, source, "dim_appointment", "dim_patient"))


def audit_orphan_doctors(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return audits.audit_orphan_doctors(*_stored(spark, source, "dim_appointment", "dim_doctor"))


def audit_duplicate_appointments(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return audits.audit_duplicate_appointments(*_stored(spark, source, "dim_appointment"))


def audit_duplicate_treatments(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return audits.audit_duplicate_treatments(*_stored(spark, source, "fact_treatment"))


def audit_duplicate_patients(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return audits.audit_duplicate_patients(*_stored(spark, source, "dim_patient"))


def audit_negative_visit_duration(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return audits.audit_negative_visit_duration(*_stored(spark, source, "dim_appointment"))


def audit_negative_treatment_duration(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return audits.audit_negative_treatment_duration(*_stored(spark, source, "fact_treatment"))


def audit_negative_cost(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return audits.audit_negative_cost(*_stored(spark, source, "fact_treatment"))


def audit_row_reconciliation(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return audits.audit_row_reconciliation(
        spark, *_stored(spark, source, "dim_patient", "dim_appointment", "fact_treatment", "etl_audit_log"))


def audit_summary(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return audits.audit_summary(
        *_stored(spark, source, "dim_patient", "dim_doctor", "dim_appointment", "fact_treatment"))


def constraint_violations(spark: SparkSession, source: str | warehouse.Warehouse) -> DataFrame:
    return audits.constraint_violations(
        *_stored(spark, source, "dim_patient", "dim_doctor", "dim_appointment", "fact_treatment"))


# Validation of the raw deliveries and comparison with the cleaned tables.

def _raw_as_stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: read_raw_as_stored(spark, data_dir, n) for n in validation.TABLE_ORDER}


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in per raw table, read with the declared schemas."""
    return validation.source_row_counts(read_raw(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.null_counts(_raw_as_stored(spark, data_dir))


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.duplicate_key_counts(_raw_as_stored(spark, data_dir))


def orphan_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.orphan_key_counts(_raw_as_stored(spark, data_dir))


def invalid_literal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.invalid_literal_counts(_raw_as_stored(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.schema_drift(_raw_as_stored(spark, data_dir))


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_sources(_raw_as_stored(spark, data_dir))


def invalid_record_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.invalid_record_metrics(validation.validate_sources(_raw_as_stored(spark, data_dir)))


def compare_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir)
    return validation.compare_row_counts(raw, etl.clean_with_counts(raw, scratch_dir(spark, "clean"))[1])


def compare_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir)
    return validation.compare_null_counts(raw, etl.clean_with_counts(raw, scratch_dir(spark, "clean"))[1])


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cleaning removes, with the reason, for the source to correct."""
    return feedback.rejected_rows(read_raw(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per delivery and how many came after the usual delivery of their month."""
    return feedback.delivery_lateness(read_table(spark, data_dir, "appointments"))


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a load of the cleaned delivery would add and change in the stored tables."""
    stored = {name: read_table(spark, data_dir, name) for name in warehouse.LOAD_ORDER}
    return maintenance.load_preview(stored, _clean_once(spark, data_dir))


# Loads into a warehouse. Each job copies the stored tables of ``data_dir``
# into a fresh warehouse folder under the checkpoint folder, then loads it.

def _warehouse(spark: SparkSession, data_dir: str, names=None) -> warehouse.Warehouse:
    wh = warehouse.Warehouse(spark, scratch_dir(spark, "warehouse"))
    wh.seed_from(data_dir, names or tuple(WAREHOUSE_SCHEMAS))
    return wh


def _clock():
    times = iter([warehouse.DEFAULT_RUN_FINISHED, warehouse.DEFAULT_LOGGED_AT])
    return lambda: next(times)


def load_dim_patient(spark: SparkSession, data_dir: str, wh: warehouse.Warehouse | None = None,
                     run_clock: dt.datetime = warehouse.DEFAULT_RUN_CLOCK) -> DataFrame:
    """dim_patient after upserting the cleaned patients."""
    wh = wh or _warehouse(spark, data_dir, ["dim_patient"])
    warehouse.load_dim_patient(wh, _clean_once(spark, data_dir)["patients"], run_clock)
    return wh.read("dim_patient")


def load_dim_doctor(spark: SparkSession, data_dir: str, wh: warehouse.Warehouse | None = None,
                    run_clock: dt.datetime = warehouse.DEFAULT_RUN_CLOCK) -> DataFrame:
    """dim_doctor after adding the doctors of the cleaned appointments."""
    wh = wh or _warehouse(spark, data_dir, ["dim_doctor"])
    warehouse.load_dim_doctor(wh, _clean_once(spark, data_dir)["appointments"], run_clock)
    return wh.read("dim_doctor")


def load_dim_appointment(spark: SparkSession, data_dir: str, wh: warehouse.Warehouse | None = None,
                         run_clock: dt.datetime = warehouse.DEFAULT_RUN_CLOCK) -> DataFrame:
    """dim_appointment after upserting the cleaned appointments."""
    own = wh is not None  # a copy lacks tables, and its references are not checked
    wh = wh or _warehouse(spark, data_dir, ["dim_patient", "dim_doctor", "dim_appointment"])
    warehouse.load_dim_appointment(wh, _clean_once(spark, data_dir)["appointments"],
                                   run_clock, check_references=own)
    return wh.read("dim_appointment")


def load_fact_treatment(spark: SparkSession, data_dir: str, wh: warehouse.Warehouse | None = None,
                        run_clock: dt.datetime = warehouse.DEFAULT_RUN_CLOCK) -> DataFrame:
    """fact_treatment after upserting the cleaned treatments into their months."""
    own = wh is not None  # a copy lacks tables, and its references are not checked
    wh = wh or _warehouse(spark, data_dir, ["dim_appointment", "fact_treatment"])
    clean = _clean_once(spark, data_dir)
    warehouse.load_fact_treatment(wh, clean["treatments"], clean["appointments"],
                                  run_clock, check_references=own)
    return wh.read("fact_treatment")


def load_unscored_treatments(spark: SparkSession, data_dir: str, wh: warehouse.Warehouse | None = None,
                             run_clock: dt.datetime = warehouse.DEFAULT_RUN_CLOCK) -> DataFrame:
    """fact_treatment after upserting treatments that come without outlier columns."""
    own = wh is not None  # a copy lacks tables, and its references are not checked
    wh = wh or _warehouse(spark, data_dir, ["fact_treatment"])
    clean = _clean_once(spark, data_dir)
    unscored = clean["treatments"].drop("cost_zscore", "is_cost_outlier")
    warehouse.load_fact_treatment(wh, unscored, clean["appointments"], run_clock, check_references=own)
    return wh.read("fact_treatment")


def load_unflagged_visits(spark: SparkSession, data_dir: str, wh: warehouse.Warehouse | None = None,
                          run_clock: dt.datetime = warehouse.DEFAULT_RUN_CLOCK) -> DataFrame:
    """dim_appointment after upserting visits that come without an overlap flag."""
    own = wh is not None  # a copy lacks tables, and its references are not checked
    wh = wh or _warehouse(spark, data_dir, ["dim_appointment"])
    unflagged = _clean_once(spark, data_dir)["appointments"].drop("overlaps_previous")
    warehouse.load_dim_appointment(wh, unflagged, run_clock, check_references=own)
    return wh.read("dim_appointment")


def nightly_runs(spark: SparkSession, data_dir: str, wh: warehouse.Warehouse | None = None,
                 first_start: dt.datetime = warehouse.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Rows in, out and stored of one batch run after every delivery.

    The runs work on ``wh``, or on a copy of the stored warehouse.
    """
    return etl.run_after_each_delivery(_raw_as_stored(spark, data_dir), wh or _warehouse(spark, data_dir),
                                       scratch_dir(spark, "nightly"), first_start)


def refresh_derived_columns(spark: SparkSession, data_dir: str, wh: warehouse.Warehouse | None = None) -> DataFrame:
    """fact_treatment after all stored scores and flags were recomputed together."""
    return maintenance.refresh_derived_columns(wh or _warehouse(spark, data_dir, ["dim_appointment", "fact_treatment"]))


def purge_expired_patients(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2025, 1, 1),
                           wh: warehouse.Warehouse | None = None) -> DataFrame:
    """Rows removed per table with the patients who had no visit since ``cutoff``."""
    return maintenance.purge_expired_patients(
        wh or _warehouse(spark, data_dir, ["dim_patient", "dim_appointment", "fact_treatment"]), cutoff)


def withdraw_delivery(spark: SparkSession, data_dir: str, batch_no: int = 1) -> DataFrame:
    """Records that change when one delivery is taken out of a warehouse loaded with all of them."""
    raw, wh = read_raw(spark, data_dir), warehouse.Warehouse(spark, scratch_dir(spark, "warehouse"))
    wh.reset()
    warehouse.load_star_schema(wh, etl.clean_delivery(spark, raw, scratch_dir(spark, "clean")), warehouse.DEFAULT_RUN_CLOCK)
    others = {name: df.filter(F.col("batch_no") != batch_no) for name, df in raw.items()}
    rest = etl.clean_delivery(spark, others, scratch_dir(spark, "clean"))
    return maintenance.withdraw_delivery(wh, rest, warehouse.DEFAULT_RUN_CLOCK)


def repair_warehouse(spark: SparkSession, data_dir: str, wh: warehouse.Warehouse | None = None,
                     run_clock: dt.datetime = warehouse.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Rows added to and removed from each table by a repair of the stored warehouse."""
    return maintenance.repair_warehouse(wh or _warehouse(spark, data_dir, warehouse.LOAD_ORDER), run_clock)


def load_star_schema(spark: SparkSession, data_dir: str, wh: warehouse.Warehouse | None = None,
                     run_clock: dt.datetime = warehouse.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Rows submitted per table by one load of the cleaned delivery."""
    wh = wh or _warehouse(spark, data_dir)
    clean = etl.clean_delivery(spark, read_raw(spark, data_dir), scratch_dir(spark, "clean"))
    return warehouse.load_star_schema(wh, clean, run_clock)


def post_load_audit(spark: SparkSession, data_dir: str, wh: warehouse.Warehouse | None = None,
                    run_clock: dt.datetime = warehouse.DEFAULT_RUN_CLOCK) -> DataFrame:
    """The nine audits on the warehouse after one load."""
    return etl.post_load_audit(spark, data_dir, wh or _warehouse(spark, data_dir), scratch_dir(spark, "run"),
                               run_clock)


def append_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven audit rows one run appends to etl_audit_log."""
    wh = _warehouse(spark, data_dir, ["etl_audit_log"])
    raw = read_raw(spark, data_dir)
    metrics = etl.run_metrics(raw, etl.clean_with_counts(raw, scratch_dir(spark, "clean"))[1])
    invalid = validation.invalid_record_metrics(validation.validate_sources(raw))
    rows = warehouse.audit_rows(metrics, invalid, wh.read("etl_audit_log"), warehouse.DEFAULT_RUN_CLOCK,
                                warehouse.DEFAULT_RUN_FINISHED, warehouse.DEFAULT_LOGGED_AT)
    return warehouse.append_audit_log(wh, rows)


def run_clinic_etl(spark: SparkSession, data_dir: str, wh: warehouse.Warehouse | None = None,
                   run_dir: str | None = None) -> DataFrame:
    """Run metrics of one whole batch run, into ``wh`` by the clock or into a copy of the stored warehouse."""
    run_dir = run_dir or scratch_dir(spark, "run")
    if wh:
        return etl.run_clinic_etl(spark, data_dir, wh, run_dir, dt.datetime.now())
    return etl.run_clinic_etl(spark, data_dir, _warehouse(spark, data_dir), run_dir, warehouse.DEFAULT_RUN_CLOCK, _clock())


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after a run stopped after dim_doctor and was run again."""
    wh = _warehouse(spark, data_dir)
    times = iter([warehouse.DEFAULT_RUN_FINISHED, warehouse.DEFAULT_LOGGED_AT] * 2)
    return etl.resume_after_stop(spark, data_dir, wh, scratch_dir(spark, "run"), warehouse.DEFAULT_RUN_CLOCK,
                                 "dim_doctor", lambda: next(times))


def export_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written per cleaned table to headered CSV folders."""
    clean = etl.clean_delivery(spark, read_raw(spark, data_dir), scratch_dir(spark, "clean"))
    return etl.export_processed(spark, clean, scratch_dir(spark, "processed"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery's quality report, written under a reports folder and returned."""
    report = validation.quality_report(_raw_as_stored(spark, data_dir))
    path = f"{scratch_dir(spark, 'reports')}/quality_report"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reset_warehouse(spark: SparkSession, data_dir: str, wh: warehouse.Warehouse | None = None) -> DataFrame:
    """Reset a copy of the stored warehouse; (table_name, column_count, row_count) after."""
    wh = wh or _warehouse(spark, data_dir)
    wh.reset()
    out = None
    for name in WAREHOUSE_SCHEMAS:
        df = wh.read(name)
        part = df.agg(F.lit(name).alias("table_name"), F.lit(len(df.columns)).alias("column_count"),
                      F.count(F.lit(1)).cast("bigint").alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def incremental_delivery_load(spark: SparkSession, data_dir: str, wh: warehouse.Warehouse | None = None,
                              run_clock: dt.datetime = warehouse.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Rows upserted per delivery and table when loading deliveries one at a time."""
    wh = wh or _warehouse(spark, data_dir)
    return etl.incremental_delivery_load(spark, read_raw(spark, data_dir), wh, run_clock)
