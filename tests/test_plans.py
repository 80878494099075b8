"""Physical-plan checks: the jobs stay JVM-side, never build a Cartesian
product, never run a window over one unpartitioned stream, and push filters
and column selection into the Parquet scan."""

import contextlib
import io
import re

import pytest

from caremart import jobs
from caremart.plans import audits, validation
from caremart.sources.tables import read_raw, read_table
from tests.sql_check import data_dir

READ_ONLY_JOBS = [
    "parse_raw_patients", "transform_patients", "transform_appointments", "transform_treatments",
    "cost_per_patient", "frequent_visitors", "monthly_visit_summary", "patient_ages",
    "cost_per_patient_from_raw", "treatments_in_months", "common_treatments", "avg_visits_per_patient",
    "monthly_trends", "total_cost_per_patient", "avg_duration_by_type", "overlapping_pairs",
    "frequent_patients", "treatments_per_doctor", "cohort_analysis", "doctor_daily_load",
    "stored_overlap_flag_check", "audit_summary", "audit_row_reconciliation", "constraint_violations",
    "validate_sources", "null_counts", "orphan_key_counts", "compare_row_counts", "compare_null_counts",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_shape(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert "CartesianProduct" not in text
    for args in re.findall(r"\) Window\n.*\nArguments: (.*)", text):
        partition_spec = args.rsplit("], [", 2)[1]
        assert partition_spec.strip(), f"unpartitioned window in {name}"


def test_tables_are_read_once_for_all_their_keys(spark):
    stored = [read_table(spark, data_dir("sf0.001"), n) for n in ("dim_patient", "dim_doctor", "dim_appointment", "fact_treatment")]
    raw = read_raw(spark, data_dir("sf0.001"))
    for df, scans in ((audits.audit_summary(*stored), 4), (audits.constraint_violations(*stored), 4),
                      (validation.raw_key_ledger(raw), 3)):
        assert len(re.findall(r"^\(\d+\) Scan parquet", plan_text(df), re.M)) == scans


def test_month_range_is_pushed_to_the_scan(spark):
    text = plan_text(jobs.treatments_in_months(spark, data_dir("sf0.001")))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(treatment_month" in pushed and "LessThanOrEqual(treatment_month" in pushed


def test_scans_read_only_needed_columns(spark):
    text = plan_text(jobs.common_treatments(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<treatment_type:string>" in text
    text = plan_text(jobs.treatments_per_doctor(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", text)
    assert all("cost" not in s and "loaded_at" not in s for s in schemas)


def test_unused_enrichment_is_pruned(spark):
    # The cleaned treatments need the cleaned appointments' ids, not their overlap flags.
    text = plan_text(jobs.transform_treatments(spark, data_dir("sf0.001")))
    assert ") Window" not in text


def test_dedup_combines_map_side_before_the_shuffle(spark):
    text = plan_text(jobs.transform_patients(spark, data_dir("sf0.001")))
    details = text[text.find("(1) Scan"):]
    partial = details.find("partial_min(struct(src_order")
    shuffle = details.find("Arguments: hashpartitioning(patient_id")
    # Node details are listed from the scan upwards: the partial aggregate runs before the shuffle.
    assert 0 <= partial < shuffle


def test_treatments_are_reduced_per_visit_before_joining_visits(spark):
    # A hot appointment must reach the join as one pre-aggregated row.
    for name in ("cost_per_patient_from_raw", "total_cost_per_patient", "treatments_per_doctor",
                 "cohort_analysis", "audit_orphan_treatments"):
        text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
        assert re.search(r"Keys \[1\]: \[appointment_id#\d+L\]\nFunctions \[\d+\]: \[partial_", text), name


def test_hot_key_gives_same_answer_as_plain_join(spark):
    from pyspark.sql import functions as F
    from caremart.plans import transform

    # Made-up visits and treatments: appointment 1 carries a third of all treatments.
    appts = spark.createDataFrame([(i, i % 7, 1, None, None, 30.0, False) for i in range(1, 301)],
                                  "appointment_id long, patient_id long, doctor_id long, start_time timestamp_ntz, "
                                  "end_time timestamp_ntz, duration_minutes double, overlaps_previous boolean")
    treats = spark.createDataFrame(
        [(t, 1 if t % 3 == 0 else (t % 300) + 1, "Therapy", 10.0, float(t % 97), 0.0, False) for t in range(3000)],
        "treatment_id long, appointment_id long, treatment_type string, duration_minutes double, cost double, "
        "cost_zscore double, is_cost_outlier boolean")
    got = sorted(map(tuple, transform.cost_per_patient(appts, treats).collect()))
    plain = (treats.join(appts, "appointment_id").groupBy("patient_id")
             .agg(F.sum("cost").alias("t"), F.count(F.lit(1)).alias("n")).withColumn("a", F.col("t") / F.col("n")))
    want = sorted(map(tuple, plain.collect()))
    assert [(p, n) for p, _, n, _ in got] == [(p, n) for p, _, n, _ in want]
    assert all(abs(a[1] - b[1]) < 1e-6 and abs(a[3] - b[3]) < 1e-9 for a, b in zip(got, want))
