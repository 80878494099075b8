"""Validation checks on hand-built deliveries whose columns drift from what
the source declares (all values are made up for the tests)."""

import datetime as dt

from caremart.plans import etl, validation
from caremart.plans.warehouse import Warehouse
from caremart.sources.tables import RAW_PATIENTS, conform


def raw(spark, patients_schema, patients_rows):
    appointments = spark.createDataFrame(
        [(1, 1, 10, "1.0", 3, "2025-01-01 09:00:00", "invalid_timestamp")],
        "src_order long, batch_no int, appointment_id long, patient_id string, doctor_id long, "
        "start_time string, end_time string")
    treatments = spark.createDataFrame(
        [(1, 1, 100, 10, "Therapy", float("nan"), 10.0)],
        "src_order long, batch_no int, treatment_id long, appointment_id long, treatment_type string, "
        "duration_minutes double, cost double")
    return {"patients": spark.createDataFrame(patients_rows, patients_schema),
            "appointments": appointments, "treatments": treatments}


def test_schema_drift_reports_missing_and_wrong_kinds(spark):
    # patient_id arrives as text with a non-number; dob as numbers; gender all missing tokens;
    # patient_name absent.
    data = raw(spark, "src_order long, batch_no int, patient_id string, dob string, gender string",
               [(1, 1, "7", "19900101", "NA"), (2, 1, "x8", "20000101", "")])
    got = {(r.table_name, r.column_name): (r.expected, r.actual)
           for r in validation.schema_drift(data).collect()}
    assert got == {("patients", "patient_id"): ("integer", "string"),
                   ("patients", "patient_name"): ("string", "missing"),
                   ("patients", "dob"): ("string", "integer"),
                   ("patients", "gender"): ("string", "fractional")}


def test_integer_text_is_accepted_where_fractional_is_expected(spark):
    data = raw(spark, "src_order long, batch_no int, patient_id long, patient_name string, dob string, gender string",
               [(1, 1, 7, "Ann", "1990-01-01", "F")])
    data["appointments"] = spark.createDataFrame(
        [(1, 1, 10, "1", 3, "2025-01-01 09:00:00", "2025-01-01 09:30:00"), (2, 1, 11, "-4", 3, None, None)],
        data["appointments"].schema)
    assert validation.schema_drift(data).count() == 0


def test_findings_list_passing_checks_with_zero(spark):
    data = raw(spark, "src_order long, batch_no int, patient_id long, patient_name string, dob string, gender string",
               [(1, 1, 7, "Ann", "1990-01-01", "F"), (2, 1, 8, "Bo", "invalid_date", "M")])
    rows = validation.validate_sources(data).collect()
    by_key = {(r.table_name, r.check_name, r.metric): r for r in rows}
    placeholder = by_key[("patients", "null_values", "null_count")]
    assert (placeholder.column_name, placeholder.value, placeholder.detail) == (None, 0, None)
    assert by_key[("patients", "dtype_mismatch", "dtype_mismatch")].value == 0
    assert by_key[("patients", "invalid_literal_dob", "invalid_row_count")].value == 1
    assert by_key[("appointments", "invalid_literal_end_time", "invalid_row_count")].value == 1
    assert by_key[("treatments", "null_values", "null_count")].column_name == "duration_minutes"
    orphan = by_key[("appointments", "orphan_patient_id", "orphan_row_count")]
    assert (orphan.value, orphan.detail) == (1, "1")
    assert by_key[("treatments", "orphan_appointment_id", "orphan_row_count")].value == 0
    checks = {(r.table_name, r.check_name) for r in rows}
    assert len(checks) == 13


def test_conform_reads_ids_of_any_type(spark):
    df = spark.createDataFrame([(12_000_000.0, "7.0", 19900101), (1.5, "x8", None), (float("nan"), "NA", 5)],
                               "src_order double, patient_id string, dob int")
    got = conform(df, RAW_PATIENTS)
    assert got.schema == RAW_PATIENTS
    assert [(r.src_order, r.patient_id, r.dob, r.gender) for r in got.collect()] == [
        (12_000_000, 7, "19900101", None), (None, None, None, None), (None, None, "5", None)]


def test_run_reports_drifted_columns_and_finishes(spark, tmp_path):
    # patient_id arrives as text, once unreadable; treatments come without their type and cost as text.
    data = raw(spark, "src_order long, batch_no int, patient_id string, patient_name string, dob string, gender string",
               [(1, 1, "1", "Ann", "1990-01-01", "F"), (2, 1, "x8", "Bo", "1991-01-01", "M")])
    data["appointments"] = spark.createDataFrame([(1, 1, 10, 1.0, 3, "2025-01-01 09:00:00", "2025-01-01 09:30:00")],
                                                 data["appointments"].schema.simpleString()[7:-1].replace("patient_id:string", "patient_id:double"))
    data["treatments"] = spark.createDataFrame([(1, 1, 100, 10, 20.0, "10.5"), (2, 1, 101, 10, 20.0, "free")],
                                               "src_order long, batch_no int, treatment_id long, appointment_id long, "
                                               "duration_minutes double, cost string")
    for name, df in data.items():
        df.write.parquet(f"{tmp_path}/data/{name}.parquet")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.reset()
    metrics = etl.run_clinic_etl(spark, f"{tmp_path}/data", warehouse, f"{tmp_path}/run", dt.datetime(2026, 1, 1))
    assert {tuple(r) for r in metrics.collect()} == {("patients", 2, 1), ("appointments", 1, 1), ("treatments", 2, 1)}
    report = spark.read.parquet(f"{tmp_path}/run/reports/quality_report")
    drift = {(r.column_name, r.detail) for r in report.filter("check_name = 'dtype_mismatch' AND value > 0").collect()}
    assert drift == {("patient_id", "expected=integer;actual=string"), ("treatment_type", "expected=string;actual=missing"),
                     ("cost", "expected=fractional|integer;actual=string")}
    assert [(r.treatment_id, float(r.cost), r.treatment_type) for r in warehouse.read("fact_treatment").collect()] == [
        (100, 10.5, None)]


def test_findings_on_absent_key_and_literal_columns(spark):
    data = raw(spark, "src_order long, batch_no int, patient_name string, gender string", [(1, 1, "Ann", "F")])
    found = {(r.check_name, r.column_name): r.value for r in validation.validate_sources(data).collect()
             if r.table_name == "patients"}
    assert found["dtype_mismatch", "patient_id"] == found["dtype_mismatch", "dob"] == 1
    assert found["invalid_literal_dob", "dob"] == 0
