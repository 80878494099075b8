"""Each batch query against the same result stated as SQL, on the smallest sample and on
the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from caremart import jobs
from caremart.plans import analytics, audits, etl, maintenance, parse, transform, validation, warehouse
from tests.sql_check import assert_same_rows, data_dir, duckdb_for, spark_rows, sql_rows

QUERIES = {
    "parse_raw_patients": parse.PARSE_RAW_PATIENTS_SQL,
    "parse_raw_appointments": parse.PARSE_RAW_APPOINTMENTS_SQL,
    "parse_raw_treatments": parse.PARSE_RAW_TREATMENTS_SQL,
    "transform_patients": transform.TRANSFORM_PATIENTS_SQL,
    "transform_appointments": transform.TRANSFORM_APPOINTMENTS_SQL,
    "transform_treatments": transform.TRANSFORM_TREATMENTS_SQL,
    "cost_per_patient": transform.COST_PER_PATIENT_SQL,
    "frequent_visitors": transform.FREQUENT_VISITORS_SQL,
    "monthly_visit_summary": transform.MONTHLY_VISIT_SUMMARY_SQL,
    "summary_statistics": transform.SUMMARY_STATISTICS_SQL,
    "patient_ages": transform.PATIENT_AGES_SQL,
    "patient_history": transform.PATIENT_HISTORY_SQL,
    "patient_overview": transform.PATIENT_OVERVIEW_SQL,
    "quality_trend": analytics.QUALITY_TREND_SQL,
    "refresh_derived_columns": maintenance.REFRESH_DERIVED_COLUMNS_SQL,
    "purge_expired_patients": maintenance.PURGE_EXPIRED_PATIENTS_SQL,
    "cost_outlier_report": transform.COST_OUTLIER_REPORT_SQL,
    "cost_per_patient_from_raw": transform.COST_PER_PATIENT_FROM_RAW_SQL,
    "treatments_in_months": analytics.TREATMENTS_IN_MONTHS_SQL,
    "common_treatments": analytics.COMMON_TREATMENTS_SQL,
    "avg_visits_per_patient": analytics.AVG_VISITS_PER_PATIENT_SQL,
    "monthly_trends": analytics.MONTHLY_TRENDS_SQL,
    "total_cost_per_patient": analytics.TOTAL_COST_PER_PATIENT_SQL,
    "avg_duration_by_type": analytics.AVG_DURATION_BY_TYPE_SQL,
    "overlapping_pairs": analytics.OVERLAPPING_PAIRS_SQL,
    "frequent_patients": analytics.FREQUENT_PATIENTS_SQL,
    "treatments_per_doctor": analytics.TREATMENTS_PER_DOCTOR_SQL,
    "top_percent_cost": analytics.TOP_PERCENT_COST_SQL,
    "cohort_analysis": analytics.COHORT_ANALYSIS_SQL,
    "doctor_daily_load": analytics.DOCTOR_DAILY_LOAD_SQL,
    "stored_overlap_flag_check": analytics.STORED_OVERLAP_FLAG_CHECK_SQL,
    "audit_orphan_treatments": audits.AUDIT_ORPHAN_TREATMENTS_SQL,
    "audit_orphan_appointments": audits.AUDIT_ORPHAN_APPOINTMENTS_SQL,
    "audit_orphan_doctors": audits.AUDIT_ORPHAN_DOCTORS_SQL,
    "audit_duplicate_appointments": audits.AUDIT_DUPLICATE_APPOINTMENTS_SQL,
    "audit_duplicate_treatments": audits.AUDIT_DUPLICATE_TREATMENTS_SQL,
    "audit_duplicate_patients": audits.AUDIT_DUPLICATE_PATIENTS_SQL,
    "audit_negative_visit_duration": audits.AUDIT_NEGATIVE_VISIT_DURATION_SQL,
    "audit_negative_treatment_duration": audits.AUDIT_NEGATIVE_TREATMENT_DURATION_SQL,
    "audit_negative_cost": audits.AUDIT_NEGATIVE_COST_SQL,
    "audit_row_reconciliation": audits.AUDIT_ROW_RECONCILIATION_SQL,
    "audit_summary": audits.AUDIT_SUMMARY_SQL,
    "constraint_violations": audits.CONSTRAINT_VIOLATIONS_SQL,
    "source_row_counts": validation.SOURCE_ROW_COUNTS_SQL,
    "null_counts": validation.NULL_COUNTS_SQL,
    "duplicate_key_counts": validation.DUPLICATE_KEY_COUNTS_SQL,
    "orphan_key_counts": validation.ORPHAN_KEY_COUNTS_SQL,
    "invalid_literal_counts": validation.INVALID_LITERAL_COUNTS_SQL,
    "schema_drift": validation.SCHEMA_DRIFT_SQL,
    "validate_sources": validation.VALIDATE_SOURCES_SQL,
    "quality_report": validation.QUALITY_REPORT_SQL,
    "invalid_record_metrics": validation.INVALID_RECORD_METRICS_SQL,
    "compare_row_counts": validation.COMPARE_ROW_COUNTS_SQL,
    "compare_null_counts": validation.COMPARE_NULL_COUNTS_SQL,
    "export_processed": etl.EXPORT_PROCESSED_SQL,
    "run_clinic_etl": etl.RUN_CLINIC_ETL_SQL,
}

WRITING_QUERIES = {
    "load_dim_patient": warehouse.LOAD_DIM_PATIENT_SQL,
    "load_dim_doctor": warehouse.LOAD_DIM_DOCTOR_SQL,
    "load_dim_appointment": warehouse.LOAD_DIM_APPOINTMENT_SQL,
    "load_fact_treatment": warehouse.LOAD_FACT_TREATMENT_SQL,
    "load_star_schema": warehouse.LOAD_STAR_SCHEMA_SQL,
    "post_load_audit": warehouse.POST_LOAD_AUDIT_SQL,
    "append_audit_log": warehouse.APPEND_AUDIT_LOG_SQL,
    "resume_after_stop": warehouse.RESUME_AFTER_STOP_SQL,
}

ORDERED = {"common_treatments", "monthly_trends", "monthly_visit_summary", "avg_duration_by_type",
           "treatments_per_doctor", "cohort_analysis", "audit_summary", "cost_per_patient_from_raw",
           "total_cost_per_patient", "frequent_patients", "post_load_audit"}


def check(spark, name, sql, scale):
    folder = data_dir(scale)
    actual = spark_rows(getattr(jobs, name)(spark, folder))
    expected = sql_rows(duckdb_for(folder), sql)
    assert_same_rows(actual, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_on_sample(spark, name):
    check(spark, name, QUERIES[name], "sf0.001")


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_on_odd_tables(spark, name):
    check(spark, name, QUERIES[name], "odd")


@pytest.mark.parametrize("name", sorted(WRITING_QUERIES))
def test_writing_query_on_odd_tables(spark, name):
    check(spark, name, WRITING_QUERIES[name], "odd")


def test_approximate_median_within_rank_bound(spark):
    folder = data_dir("odd")
    exact = {r.metric: r for r in jobs.summary_statistics(spark, folder).collect()}
    approx = {r.metric: r for r in jobs.approx_summary_statistics(spark, folder).collect()}
    clean = transform.transform_all(jobs.read_raw(spark, folder))
    values = {"cost": [r.cost for r in clean["treatments"].collect()],
              "treatment_duration_minutes": [r.duration_minutes for r in clean["treatments"].collect()],
              "appointment_duration_minutes": [r.duration_minutes for r in clean["appointments"].collect()]}
    for metric, vals in values.items():
        vals = sorted(v for v in vals if v is not None)
        n = len(vals)
        assert approx[metric]["count"] == exact[metric]["count"] == n
        assert abs(approx[metric].mean - exact[metric].mean) <= 1e-9 * max(1.0, abs(exact[metric].mean))
        ranks = [i + 1 for i, v in enumerate(vals) if v == approx[metric].median]
        assert any(abs(r - n / 2) <= 0.01 * n for r in ranks)
