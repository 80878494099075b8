# Names, birth dates and visits in these tests are made up.
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from caremart.plans import etl, transform, warehouse
from caremart.plans.warehouse import ConstraintViolation, LoadStopped, Warehouse
from caremart.sources.tables import read_raw
from tests.sql_check import data_dir

T0 = dt.datetime(2025, 1, 1, 2, 0)
T1 = dt.datetime(2026, 7, 1, 3, 0)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def wh(spark, tmp_path):
    w = Warehouse(spark, str(tmp_path / "wh"))
    w.reset()
    return w


def test_upsert_replaces_values_keeps_loaded_at_and_repeated_keys(spark, wh):
    stored = spark.createDataFrame(
        [(1, "Ann", dt.date(2000, 1, 1), "F", T0), (1, "Ann B", dt.date(2000, 1, 2), "F", T0),
         (2, "Bo", dt.date(1990, 1, 1), "M", T0)], wh.read("dim_patient").schema)
    incoming = spark.createDataFrame([(1, "Ann C", None, "F"), (3, "Cy", dt.date(1980, 5, 5), "M")],
                                     "patient_id long, patient_name string, dob date, gender string")
    got = rows(warehouse.merge_dim_patient(stored, incoming, T1))
    assert got == rows(spark.createDataFrame(
        [(1, "Ann C", None, "F", T0), (1, "Ann C", None, "F", T0), (2, "Bo", dt.date(1990, 1, 1), "M", T0),
         (3, "Cy", dt.date(1980, 5, 5), "M", T1)], wh.read("dim_patient").schema))


def test_doctor_insert_leaves_stored_rows_alone(spark, wh):
    stored = spark.createDataFrame([(1, T0)], wh.read("dim_doctor").schema)
    incoming = spark.createDataFrame([(1,), (2,)], "doctor_id long")
    assert rows(warehouse.merge_dim_doctor(stored, incoming, T1)) == [(1, T0), (2, T1)]


def test_moved_visit_leaves_old_month_row(spark, wh):
    schema = wh.read("fact_treatment").schema
    stored = spark.createDataFrame([(7, 70, "Therapy", None, None, False, None, dt.date(2025, 1, 1), T0)], schema)
    incoming = spark.createDataFrame([(7, 70, "Surgery", None, None, True, None, dt.date(2025, 2, 1))],
                                     "treatment_id long, appointment_id long, treatment_type string, "
                                     "duration_minutes decimal(10,2), cost decimal(12,2), is_cost_outlier boolean, "
                                     "cost_zscore decimal(10,4), treatment_month date")
    got = {(r.treatment_month, r.treatment_type, r.loaded_at)
           for r in warehouse.merge_fact_treatment(stored, incoming, T1).collect()}
    assert got == {(dt.date(2025, 1, 1), "Therapy", T0), (dt.date(2025, 2, 1), "Surgery", T1)}


def _load(spark, wh, folder, stop_after=None):
    clean = etl.clean_delivery(spark, read_raw(spark, folder), f"{wh.root}-clean")
    return warehouse.load_star_schema(wh, clean, T1, stop_after=stop_after)


def _snapshot(wh):
    return {n: rows(wh.read(n)) for n in warehouse.LOAD_ORDER}


def test_second_load_changes_nothing_and_untouched_months_are_not_rewritten(spark, tmp_path):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.seed_from(folder)
    old = spark.createDataFrame([(1, 1, "Therapy", None, None, False, None, dt.date(2019, 1, 1), T0)],
                                wh.read("fact_treatment").schema)
    wh.publish("fact_treatment", old, months_only=True)
    first = rows(_load(spark, wh, folder))
    after_first = _snapshot(wh)
    touched = {r[0] for r in wh.read("fact_treatment").filter(F.col("loaded_at") == T1)
               .select("treatment_month").distinct().collect()}
    incoming_months = {r[0] for r in warehouse.incoming_fact_treatment(
        *[transform.transform_all(read_raw(spark, folder))[k]
          for k in ("treatments", "appointments")]).select("treatment_month").distinct().collect()}
    assert touched <= incoming_months
    newest = max(os.listdir(tmp_path / "wh" / "fact_treatment"))
    written = {d.removeprefix("treatment_month=") for d in os.listdir(tmp_path / "wh" / "fact_treatment" / newest)
               if "=" in d}
    assert written == {str(month) for month in incoming_months}
    assert wh.read("fact_treatment").filter("treatment_month = '2019-01-01'").count() == 1
    second = rows(_load(spark, wh, folder))
    assert first == second
    assert _snapshot(wh) == after_first


def test_stopped_load_finishes_on_rerun(spark, tmp_path):
    folder = data_dir("sf0.001")
    once = Warehouse(spark, str(tmp_path / "once"))
    once.seed_from(folder)
    _load(spark, once, folder)
    retried = Warehouse(spark, str(tmp_path / "retried"))
    retried.seed_from(folder)
    with pytest.raises(LoadStopped):
        _load(spark, retried, folder, stop_after="dim_doctor")
    _load(spark, retried, folder)
    assert _snapshot(retried) == _snapshot(once)


@pytest.mark.parametrize("table", ["dim_patient", "fact_treatment"])
def test_failed_write_loses_nothing_and_a_rerun_completes(spark, tmp_path, table):
    folder = data_dir("sf0.001")
    wh, once = Warehouse(spark, str(tmp_path / "wh")), Warehouse(spark, str(tmp_path / "once"))
    for one in (wh, once):
        one.seed_from(folder)
    _load(spark, once, folder)
    before, publish = _snapshot(wh), wh.publish

    def fail_in_tasks(name, merged, **options):
        if name == table:
            late = F.monotonically_increasing_id() % 8589934592 > 2  # some rows of a task are written first
            merged = merged.withColumn("loaded_at", F.when(late, F.raise_error(F.lit("disk lost")).cast("timestamp_ntz"))
                                       .otherwise(F.col("loaded_at")).cast(merged.schema["loaded_at"].dataType))
        publish(name, merged, **options)

    wh.publish = fail_in_tasks
    with pytest.raises(Exception, match="disk lost"):
        _load(spark, wh, folder)
    assert _snapshot(wh)[table] == before[table]
    wh.publish = publish
    _load(spark, wh, folder)
    assert _snapshot(wh) == _snapshot(once)


def test_run_logs_audit_rows_only_when_complete(spark, tmp_path):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.seed_from(folder)
    stored_log = wh.read("etl_audit_log").count()
    last_id = wh.read("etl_audit_log").agg(F.max("audit_id")).first()[0]
    with pytest.raises(LoadStopped):
        etl.run_clinic_etl(spark, folder, wh, str(tmp_path / "run"), T1, stop_after="dim_appointment")
    assert wh.read("etl_audit_log").count() == stored_log
    metrics = etl.run_clinic_etl(spark, folder, wh, str(tmp_path / "run"), T1)
    log = wh.read("etl_audit_log").filter(F.col("audit_id") > last_id).orderBy("audit_id").collect()
    assert [r.audit_id for r in log] == list(range(last_id + 1, last_id + 8))
    assert [r.check_name for r in log] == ["duplicate_patient_id", "duplicate_appointment_id",
                                           "duplicate_treatment_id", "orphan_patient_id", "orphan_appointment_id",
                                           "invalid_literal_dob", "invalid_literal_end_time"]
    by_table = {r.table_name: (r.rows_in, r.rows_out) for r in metrics.collect()}
    assert all((r.rows_in, r.rows_out) == by_table[r.table_name] for r in log)
    assert os.path.isdir(str(tmp_path / "run" / "reports" / "quality_report"))
    assert os.path.isdir(str(tmp_path / "run" / "processed" / "treatments"))


def test_constraint_gate_rejects_bad_rows(spark, wh):
    long_name = spark.createDataFrame([(1, "x" * 256, dt.date(2000, 1, 1), "F")],
                                      "patient_id long, patient_name string, dob date, gender string")
    with pytest.raises(ConstraintViolation):
        warehouse.load_dim_patient(wh, long_name, T1)
    twice = spark.createDataFrame([(1, "A", dt.date(2000, 1, 1), "F"), (1, "B", dt.date(2000, 1, 1), "F")],
                                  "patient_id long, patient_name string, dob date, gender string")
    with pytest.raises(ConstraintViolation):
        warehouse.load_dim_patient(wh, twice, T1)
    orphan_visit = spark.createDataFrame(
        [(5, 99, 3, dt.datetime(2025, 1, 1, 9), dt.datetime(2025, 1, 1, 9, 30), 30.0, False)],
        "appointment_id long, patient_id long, doctor_id long, start_time timestamp_ntz, end_time timestamp_ntz, "
        "duration_minutes double, overlaps_previous boolean")
    with pytest.raises(ConstraintViolation):
        warehouse.load_dim_appointment(wh, orphan_visit, T1)
    assert wh.read("dim_patient").count() == 0 and wh.read("dim_appointment").count() == 0


def test_reset_creates_empty_tables_with_declared_types(spark, tmp_path):
    from caremart.sources.tables import WAREHOUSE_SCHEMAS

    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.seed_from(data_dir("sf0.001"))
    assert wh.read("dim_patient").count() > 0
    wh.reset()
    for name, schema in WAREHOUSE_SCHEMAS.items():
        df = wh.read(name)
        assert df.count() == 0
        assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]


def folders(tmp_path, name):
    return {os.path.relpath(path, tmp_path / "wh" / name) for path, _, _ in os.walk(tmp_path / "wh" / name)} - {"."}


def test_clean_up_keeps_every_stored_row_and_frees_the_rest(spark, tmp_path):
    """Old months, log rows and the versions of earlier runs stay, however many loads follow."""
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.seed_from(data_dir("odd"))
    earlier = {name: folders(tmp_path, name) for name in ("dim_patient", "fact_treatment", "etl_audit_log")}
    wh = Warehouse(spark, str(tmp_path / "wh"))  # a later run
    log = wh.read("etl_audit_log").limit(1)
    for _ in range(6):
        wh.publish("dim_patient", wh.read("dim_patient"))
        months = wh.read("fact_treatment").filter("treatment_month >= '2025-06-01'")
        wh.publish("fact_treatment", months, months_only=True)
        wh.append("etl_audit_log", log)
    before = {name: rows(wh.read(name)) for name in warehouse.LOAD_ORDER + ("etl_audit_log",)}
    left = wh.clean_up()
    assert {name: rows(wh.read(name)) for name in before} == before
    assert set(left) == set(wh.unused()) and all(folder.removeprefix(f"{wh.root}/").split("/", 1)[1] in earlier[
        folder.removeprefix(f"{wh.root}/").split("/")[0]] for folder in left)
    assert len([one for one in os.listdir(tmp_path / "wh" / "dim_patient") if "-all" in one]) == 2
    assert len([one for one in os.listdir(tmp_path / "wh" / "fact_treatment") if "-months" in one]) == 1
    assert len([one for one in os.listdir(tmp_path / "wh" / "etl_audit_log") if "-rows" in one]) == 6


def test_months_replaced_one_by_one_do_not_come_back(spark, tmp_path):
    """A whole version whose months were all replaced still hides the versions before it."""
    root = str(tmp_path / "wh")
    Warehouse(spark, root).seed_from(data_dir("odd"), ["fact_treatment"])
    wh = Warehouse(spark, root)
    one_month = wh.read("fact_treatment").filter("treatment_month = '2025-01-01'")
    wh.publish("fact_treatment", one_month)
    wh.publish("fact_treatment", one_month, months_only=True)
    kept = rows(wh.read("fact_treatment"))
    assert kept and not wh.clean_up() == []
    assert rows(wh.read("fact_treatment")) == kept


def test_visits_without_a_flag_take_the_default_and_change_no_stored_flag(spark, wh):
    day = dt.datetime(2026, 1, 1)
    stored = spark.createDataFrame([(1, 1, 1, day, day, None, True, T0), (2, 1, 1, day, day, None, None, T0)],
                                   wh.read("dim_appointment").schema)
    visits = spark.createDataFrame([(1, 5, 1, day, day, 0.125), (2, 6, 1, day, day, 3.0), (3, 7, 1, day, day, 4.0)],
                                   "appointment_id long, patient_id long, doctor_id long, start_time timestamp_ntz, "
                                   "end_time timestamp_ntz, duration_minutes double")
    merged = warehouse.merge_dim_appointment(stored, warehouse.incoming_dim_appointment(visits), T1)
    assert [(r.appointment_id, r.patient_id, float(r.duration_minutes), r.overlaps_previous, r.loaded_at)
            for r in merged.orderBy("appointment_id").collect()] == [
        (1, 5, 0.13, True, T0), (2, 6, 3.0, None, T0), (3, 7, 4.0, False, T1)]


def test_runs_after_each_delivery_end_like_one_load(spark, tmp_path):
    folder = data_dir("odd")
    nightly, once = Warehouse(spark, str(tmp_path / "nightly")), Warehouse(spark, str(tmp_path / "once"))
    for one in (nightly, once):
        one.seed_from(folder)
    stored_log = once.read("etl_audit_log").count()
    raw = {name: df.withColumn("batch_no", F.when(F.col("batch_no") > 4, 4).otherwise(1).cast("int"))
           for name, df in read_raw(spark, folder).items()}
    found = etl.run_after_each_delivery(raw, nightly, str(tmp_path / "runs"), T0).collect()
    _load(spark, once, folder)
    without_clock = lambda one: {name: rows(one.read(name).drop("loaded_at")) for name in warehouse.LOAD_ORDER}
    assert without_clock(nightly) == without_clock(once)
    assert [(r.batch_no, r.run_clock) for r in found] == [(1, T0)] * 3 + [(4, T0 + dt.timedelta(days=1))] * 3
    assert nightly.read("etl_audit_log").count() == stored_log + 14
    assert {r.table_name: r.stored_rows for r in found if r.batch_no == 4} == {
        "patients": once.read("dim_patient").count(), "appointments": once.read("dim_appointment").count(),
        "treatments": once.read("fact_treatment").count()}
    assert nightly.unused() == []


def test_rows_without_a_readable_key_are_kept_apart(spark):
    raw = read_raw(spark, data_dir("odd"))
    raw["appointments"] = raw["appointments"].withColumn("doctor_id", F.when(F.col("src_order") % 3 > 0, F.col("doctor_id")))
    found = etl.unreadable_keys(raw).groupBy("table_name").count().collect()
    assert {r.table_name: r["count"] for r in found} == {
        "appointments": raw["appointments"].filter("doctor_id IS NULL OR appointment_id IS NULL").count()}


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.publish("dim_doctor", spark.range(3).selectExpr("id AS doctor_id", "TIMESTAMP_NTZ '2026-07-01 03:00:00' AS loaded_at"))
    files = list((tmp_path / "wh").rglob("*.parquet"))
    assert files and all(file.name.endswith(".zstd.parquet") for file in files)
    assert wh.read("dim_doctor").count() == 3
