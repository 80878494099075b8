"""Reports and audits over a small stored warehouse, with results worked out by hand.

All rows are made up for the tests. They hold a repeated patient and visit, a treatment id in two months,
rows without a parent, nulls and negative values.
"""

import datetime as dt
from decimal import Decimal

import pytest

from caremart.plans import analytics, audits
from caremart.sources.tables import WAREHOUSE_SCHEMAS

LOADED = dt.datetime(2025, 4, 1)
JAN, FEB, MAR = (dt.date(2025, month, 1) for month in (1, 2, 3))


def visit(key, patient, doctor, start=None, end=None, minutes=None):
    return key, patient, doctor, start, end, Decimal(minutes), False, LOADED


def treatment(key, visit_id, kind, minutes, cost, month):
    minutes, cost = (None if value is None else Decimal(value) for value in (minutes, cost))
    return key, visit_id, kind, minutes, cost, False, Decimal(0), month, LOADED


BO = visit(12, 2, 7, dt.datetime(2025, 2, 1, 10), dt.datetime(2025, 2, 1, 10, 30), 30)
ROWS = {
    "dim_patient": [(key, name, None, "F", LOADED) for key, name in ((1, "Ann"), (2, "Bo"), (2, "Bo"), (3, "Cy"))],
    "dim_doctor": [(7, LOADED), (8, LOADED)],
    "dim_appointment": [
        visit(10, 1, 7, dt.datetime(2025, 1, 5, 9), dt.datetime(2025, 1, 5, 9, 30), 30),
        visit(11, 1, 7, dt.datetime(2025, 1, 5, 9, 15), dt.datetime(2025, 1, 5, 10), 45),
        BO, BO,
        visit(13, 9, 9, minutes=-5),
    ],
    "fact_treatment": [
        treatment(100, 10, "Therapy", 10, 50, JAN),
        treatment(101, 10, "Therapy", 15, 25, JAN),
        treatment(101, 12, "X-Ray", 5, -1, FEB),
        treatment(102, 99, "X-Ray", -2, 100, FEB),
        treatment(103, 13, None, None, None, MAR),
    ],
}


@pytest.fixture(scope="module")
def stored(spark):
    return {name: spark.createDataFrame(rows, WAREHOUSE_SCHEMAS[name]) for name, rows in ROWS.items()}


def tuples(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def test_treatment_reports(stored):
    fact = stored["fact_treatment"]
    assert tuples(analytics.common_treatments(fact)) == [("Therapy", 2), ("X-Ray", 2), (None, 1)]
    assert tuples(analytics.avg_duration_by_type(fact)) == [("Therapy", 12.5), ("X-Ray", 1.5)]
    assert tuples(analytics.top_percent_cost(fact), "treatment_id") == [(102,)]
    assert sorted(tuples(analytics.treatments_in_months(fact, FEB, FEB), "treatment_id")) == [(101,), (102,)]


def test_visit_reports(stored):
    visits = stored["dim_appointment"]
    assert tuples(analytics.avg_visits_per_patient(visits)) == [(1.67,)]  # 5 visits of 3 patients
    assert tuples(analytics.monthly_trends(visits)) == [(dt.datetime(2025, 1, 1), 2), (dt.datetime(2025, 2, 1), 2)]
    assert tuples(analytics.overlapping_pairs(visits), "appointment_1", "appointment_2") == [(10, 11)]


def test_joined_reports_count_every_stored_row(stored):
    patients, visits, fact = (stored[name] for name in ("dim_patient", "dim_appointment", "fact_treatment"))
    # Bo is stored twice with a visit stored twice, so its one treatment counts four times.
    assert tuples(analytics.total_cost_per_patient(patients, visits, fact)) == [(1, "Ann", 75, 2), (2, "Bo", -4, 4)]
    assert tuples(analytics.frequent_patients(patients, visits, 2)) == [(2, "Bo", 4)]
    assert tuples(analytics.treatments_per_doctor(visits, fact)) == [(7, 4), (9, 1)]
    assert tuples(analytics.cohort_analysis(visits, fact)) == [
        (dt.datetime(2025, 1, 1), 1, 2.0), (dt.datetime(2025, 2, 1), 1, 2.0)]


def test_audits(stored):
    patients, doctors, visits, fact = stored.values()
    assert tuples(audits.audit_orphan_treatments(fact, visits)) == [(1,)]
    assert tuples(audits.audit_orphan_appointments(visits, patients)) == [(1,)]
    assert tuples(audits.audit_orphan_doctors(visits, doctors)) == [(1,)]
    assert tuples(audits.audit_duplicate_appointments(visits)) == [(12, 2)]
    assert tuples(audits.audit_duplicate_treatments(fact)) == [(101, 2)]
    assert tuples(audits.audit_duplicate_patients(patients)) == [(2, 2)]
    assert tuples(audits.audit_negative_visit_duration(visits)) == [(1,)]
    assert tuples(audits.audit_negative_treatment_duration(fact)) == [(1,)]
    assert tuples(audits.audit_negative_cost(fact)) == [(1,)]
    summary = tuples(audits.audit_summary(patients, doctors, visits, fact))
    assert len(summary) == 9 and summary == sorted(summary) and {count for _, count in summary} == {1}


def test_constraint_violations(stored):
    found = {row[1]: row[2] for row in tuples(audits.constraint_violations(*stored.values())) if row[2]}
    assert found == {"dim_patient.pk": 2, "dim_appointment.pk": 2, "dim_appointment.fk_patient_id": 1,
                     "dim_appointment.fk_doctor_id": 1, "fact_treatment.fk_appointment_id": 1}


def test_row_reconciliation_takes_the_latest_log_row(spark, stored):
    log = spark.createDataFrame(
        [(key, LOADED, LOADED, "patients", 9, out, 0, "duplicate_patient_id", LOADED + dt.timedelta(days=days))
         for key, out, days in ((1, 5, 2), (2, 4, 2), (3, 9, 0))], WAREHOUSE_SCHEMAS["etl_audit_log"])
    found = audits.audit_row_reconciliation(spark, stored["dim_patient"], stored["dim_appointment"], stored["fact_treatment"], log)
    assert set(tuples(found)) == {("patients", 4, 4), ("appointments", 5, None), ("treatments", 5, None)}
