"""The set-based incremental load against loading deliveries one at a time."""

import datetime as dt

from pyspark.sql import functions as F

from caremart.operators.cleaning import dedup_keep_first, drop_orphans, drop_required_nulls
from caremart.operators.metrics import add_zscore, flag_overlaps_previous
from caremart.plans import etl, parse
from caremart.plans import warehouse as wh_plan
from caremart.plans.transform import APPOINTMENT_REQUIRED, TREATMENT_REQUIRED, transform_patients
from caremart.sources.tables import read_raw
from tests.sql_check import data_dir

T1 = dt.datetime(2026, 7, 1, 3, 0)


def load_one_delivery_at_a_time(spark, raw, wh):
    batches = sorted({r[0] for t in ("patients", "appointments", "treatments")
                      for r in raw[t].select("batch_no").distinct().collect()})
    out = []
    for b in batches:
        part = {t: raw[t].filter(F.col("batch_no") == b) for t in raw}
        patients = transform_patients(part["patients"]).checkpoint(eager=True)
        out.append((b, "dim_patient", wh_plan.load_dim_patient(wh, patients, T1)))
        visits = dedup_keep_first(parse.parse_raw_appointments(part["appointments"]).drop("batch_no"),
                                  "appointment_id")
        visits = drop_orphans(drop_required_nulls(visits, APPOINTMENT_REQUIRED), "patient_id",
                              wh.read("dim_patient"), "patient_id")
        visits = flag_overlaps_previous(visits, "doctor_id", "start_time", "end_time", "src_order") \
            .drop("src_order").checkpoint(eager=True)
        out.append((b, "dim_doctor", wh_plan.load_dim_doctor(wh, visits, T1)))
        out.append((b, "dim_appointment", wh_plan.load_dim_appointment(wh, visits, T1)))
        stored_visits = (wh.read("dim_appointment").groupBy("appointment_id")
                         .agg(F.min("start_time").alias("start_time")).checkpoint(eager=True))
        treats = dedup_keep_first(parse.parse_raw_treatments(part["treatments"]).drop("batch_no"), "treatment_id")
        treats = drop_orphans(drop_required_nulls(treats, TREATMENT_REQUIRED), "appointment_id",
                              stored_visits, "appointment_id")
        treats = add_zscore(treats, "cost", "cost_zscore", "is_cost_outlier").drop("src_order") \
            .checkpoint(eager=True)
        out.append((b, "fact_treatment", wh_plan.load_fact_treatment(wh, treats, stored_visits, T1,
                                                                     check_references=False)))
    return sorted(out)


def snapshot(wh):
    return {n: sorted((tuple(r) for r in wh.read(n).collect()), key=str) for n in wh_plan.LOAD_ORDER}


def test_set_based_load_equals_delivery_by_delivery(spark, tmp_path):
    folder = data_dir("sf0.001")
    raw = read_raw(spark, folder)
    one_by_one = wh_plan.Warehouse(spark, str(tmp_path / "loop"))
    one_by_one.seed_from(folder)
    expected = load_one_delivery_at_a_time(spark, raw, one_by_one)
    at_once = wh_plan.Warehouse(spark, str(tmp_path / "set"))
    at_once.seed_from(folder)
    got = sorted(tuple(r) for r in etl.incremental_delivery_load(spark, raw, at_once, T1).collect())
    assert got == expected
    assert snapshot(at_once) == snapshot(one_by_one)


def test_visits_without_a_start_reject_their_treatments(spark, tmp_path):
    folder = data_dir("odd")
    wh = wh_plan.Warehouse(spark, str(tmp_path / "odd"))
    wh.seed_from(folder)
    counts = etl.incremental_delivery_load(spark, read_raw(spark, folder), wh, T1).collect()
    assert {row.table_name for row in counts} == set(wh_plan.LOAD_ORDER)
    rejected = spark.read.parquet(str(tmp_path / "odd" / "rejected" / "fact_treatment" / "*"))
    assert rejected.count() > 0
    assert rejected.filter("treatment_month IS NOT NULL").count() == 0
    assert wh.read("fact_treatment").filter("treatment_month IS NULL").count() == 0
