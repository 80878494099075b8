# Names, visits and costs in these tests are made up.
import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from caremart import jobs
from caremart.plans import analytics, etl, feedback, maintenance, warehouse
from caremart.plans.audits import audit_summary
from caremart.sources.tables import DIM_APPOINTMENT, RAW_APPOINTMENTS, RAW_PATIENTS, RAW_TREATMENTS, read_raw
from tests.sql_check import data_dir

T0, T1 = dt.datetime(2025, 1, 1, 2), dt.datetime(2026, 7, 1, 3)
AUDITED = ("dim_patient", "dim_doctor", "dim_appointment", "fact_treatment")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_rejected_rows_name_the_first_reason(spark):
    visit = ("2026-01-01 09:00:00", "2026-01-01 09:30:00")
    raw = {
        "patients": spark.createDataFrame(
            [(1, 1, 10, "Ann", "1990-01-01", "F"), (2, 1, 10, "Ann", "1990-01-01", "F"), (3, 1, 11, "NA", "x", "M")], RAW_PATIENTS),
        "appointments": spark.createDataFrame(
            [(1, 1, 5, "10.0", 1, *visit), (2, 1, 6, "11.0", 1, *visit), (3, 1, 7, "99", 1, *visit), (4, 1, 8, None, 1, *visit),
             (5, 1, 9, "10", 1, visit[0], None), (6, 1, 9, "10", 1, *visit)], RAW_APPOINTMENTS),
        "treatments": spark.createDataFrame(
            [(1, 1, 1, 5, "Therapy", 30.0, 1.0), (2, 1, 2, 6, "Therapy", 30.0, 1.0), (3, 1, 3, 77, None, 30.0, 1.0),
             (4, 1, 4, 77, None, float("nan"), None)], RAW_TREATMENTS),
    }
    assert rows(feedback.rejected_rows(raw)) == sorted([
        ("patients", 2, 10, "duplicate", None), ("patients", 3, 11, "incomplete", ["patient_name", "dob"]),
        ("appointments", 2, 6, "parent_removed", None), ("appointments", 3, 7, "unknown_parent", None),
        ("appointments", 4, 8, "unknown_parent", None), ("appointments", 5, 9, "incomplete", ["duration_minutes"]),
        ("appointments", 6, 9, "duplicate", None), ("treatments", 2, 2, "parent_removed", None),
        ("treatments", 3, 3, "unknown_parent", None), ("treatments", 4, 4, "incomplete", ["cost", "duration_minutes"]),
    ], key=str)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_rejected_rows_add_up_to_the_rows_removed(spark, scale):
    removed = {r.table_name: r.rows_removed for r in jobs.compare_row_counts(spark, data_dir(scale)).collect()}
    found = jobs.rejected_rows(spark, data_dir(scale)).groupBy("table_name").count()
    assert {r.table_name: r["count"] for r in found.collect()} == removed


def test_visits_after_the_usual_delivery_of_their_month_are_late(spark):
    def visit(order, batch, key, month):
        start = f"2026-{month:02}-03 09:00:00" if month else None
        return order, batch, key, "1", 1, start, start

    appointments = spark.createDataFrame(
        [visit(1, 1, 1, 2), visit(2, 2, 2, 2), visit(3, 2, 1, 2), visit(4, 3, 3, 3), visit(5, 3, 4, 3),
         visit(6, 4, 5, 3), visit(7, 5, 6, None), visit(8, 2, 7, 3)], RAW_APPOINTMENTS)
    assert rows(feedback.delivery_lateness(appointments)) == [(1, 1, 0), (2, 2, 1), (3, 2, 0), (4, 1, 1), (5, 0, 0)]


def test_monthly_utilisation_counts_days_and_rounds_half_up(spark):
    def visit(doctor, start, minutes):
        return 1, 1, doctor, start, None, minutes, None, T0

    from decimal import Decimal as D
    visits = spark.createDataFrame(
        [visit(1, dt.datetime(2026, 1, 5, 9), D("0.01")), visit(1, dt.datetime(2026, 1, 6, 9), None),
         visit(1, dt.datetime(2026, 1, 6, 10), D("30.00")), visit(1, None, D("9.00")),
         visit(2, dt.datetime(2026, 2, 1, 9), None), visit(2, dt.datetime(2026, 3, 1, 9), D("-5.00"))], DIM_APPOINTMENT)
    month = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
    assert rows(analytics.doctor_monthly_utilisation(visits)) == sorted(
        [(1, month[0], D("30.01"), 2, 15.01), (2, month[1], None, 1, None), (2, month[2], D("-5.00"), 1, -5.0)], key=str)


def stored_copy(spark, folder, tmp_path):
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    wh.seed_from(folder)
    return wh


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_preview_agrees_with_the_load(spark, tmp_path, scale):
    folder = data_dir(scale)
    wh, clean = stored_copy(spark, folder, tmp_path), jobs._clean_once(spark, folder)
    stored = {name: wh.read(name).count() for name in AUDITED}
    before = maintenance.load_preview({name: wh.read(name) for name in AUDITED}, clean).collect()
    warehouse.load_star_schema(wh, clean, T1)
    after = maintenance.load_preview({name: wh.read(name) for name in AUDITED}, clean).collect()
    for row in before:
        kept = row.changed_rows + row.same_rows + row.absent_rows
        assert (kept, kept + row.new_rows) == (stored[row.table_name], wh.read(row.table_name).count())
    assert all((row.new_rows, row.changed_rows) == (0, 0) for row in after)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_repair_clears_the_audits_and_keeps_removed_rows(spark, tmp_path, scale):
    wh = stored_copy(spark, data_dir(scale), tmp_path)
    first = maintenance.repair_warehouse(wh, T1).collect()
    for row in first:
        removed = row.duplicates_removed + row.orphans_removed
        assert row.rows_after == row.rows_before + row.rows_added - removed
        if removed:
            assert spark.read.parquet(f"{wh.root}/quarantine_{row.table_name}").count() == removed
    assert sum(row.duplicates_removed for row in first) and sum(row.orphans_removed for row in first)
    checks = {r.check_name: r.failing_row_count for r in audit_summary(*(wh.read(name) for name in AUDITED)).collect()}
    assert {n for name, n in checks.items() if "negative" not in name} == {0}
    assert all((r.rows_added, r.duplicates_removed, r.orphans_removed) == (0, 0, 0)
               for r in maintenance.repair_warehouse(wh, T1).collect())


def test_unscored_treatments_keep_stored_scores(spark, tmp_path):
    folder = data_dir("sf0.001")
    wh, clean = stored_copy(spark, folder, tmp_path), jobs._clean_once(spark, folder)
    old = {(r.treatment_id, r.treatment_month): r for r in wh.read("fact_treatment").collect()}
    unscored = clean["treatments"].drop("cost_zscore", "is_cost_outlier")
    warehouse.load_fact_treatment(wh, unscored, clean["appointments"], T1, check_references=False)
    loaded = wh.read("fact_treatment").collect()
    for row in loaded:
        before = old.get((row.treatment_id, row.treatment_month))
        scores = (before.is_cost_outlier, before.loaded_at) if before else (False, T1)
        assert (row.is_cost_outlier, row.loaded_at) == scores and (before or row.cost_zscore is None)
    warehouse.load_fact_treatment(wh, unscored, clean["appointments"], T0, check_references=False)
    assert rows(wh.read("fact_treatment")) == sorted(map(tuple, loaded), key=str)


def test_busy_periods_equal_minute_by_minute_counts(spark):
    draw, day = random.Random(4), dt.datetime(2025, 3, 1, 22)
    visits = []
    for n in range(220):
        start = day + dt.timedelta(minutes=draw.randrange(6000))
        length = draw.choice([-5, 0, 10, 10, 25, 60, 1500 if n % 50 == 0 else 5])
        visits.append((n if draw.random() < 0.8 else n // 2, draw.randrange(4), start, start + dt.timedelta(minutes=length)))
    visits += visits[:20] + [(999, 1, None, day), (998, 1, day, None)]
    df = spark.createDataFrame(visits, "appointment_id long, doctor_id long, start_time timestamp_ntz, end_time timestamp_ntz")
    expected = []
    for doctor in range(4):
        under_way = defaultdict(set)
        for key, who, start, end in visits:
            if who == doctor and start and end:
                for minute in range(int((end - start).total_seconds() // 60)):
                    under_way[start + dt.timedelta(minutes=minute)].add(key)
        minutes = sorted(under_way)
        edges = [n for n, one in enumerate(minutes) if n == 0 or one - minutes[n - 1] > dt.timedelta(minutes=1)]
        for low, high in itertools.pairwise([*edges, len(minutes)]):
            keys = [under_way[one] for one in minutes[low:high]]
            expected.append((doctor, minutes[low], minutes[high - 1] + dt.timedelta(minutes=1), len(set().union(*keys)), max(map(len, keys))))
    assert rows(analytics.doctor_busy_periods(df)) == sorted(expected, key=str)


def test_refreshed_overlap_flags_follow_the_plain_rule_and_stay(spark, tmp_path):
    wh = stored_copy(spark, data_dir("odd"), tmp_path)
    maintenance.refresh_derived_columns(wh)
    found, expected = wh.read("dim_appointment").collect(), []
    by_doctor = defaultdict(list)
    for row in found:
        by_doctor[row.doctor_id].append(row)
    for visits in by_doctor.values():
        placed = sorted((row for row in visits if row.start_time),
                        key=lambda row: (row.start_time, row.appointment_id, row.end_time is not None, row.end_time))
        ends = [None, *(row.end_time for row in placed)]
        expected += [(row.appointment_id, row.start_time, bool(end and row.start_time < end)) for row, end in zip(placed, ends)]
        expected += [(row.appointment_id, None, False) for row in visits if not row.start_time]
    assert sorted(((r.appointment_id, r.start_time, r.overlaps_previous) for r in found), key=str) == sorted(expected, key=str)
    fact = rows(wh.read("fact_treatment"))
    maintenance.refresh_derived_columns(wh)
    assert rows(wh.read("dim_appointment")) == sorted(map(tuple, found), key=str) and rows(wh.read("fact_treatment")) == fact


def test_purged_patients_leave_no_row_in_storage(spark, tmp_path):
    wh, cutoff = stored_copy(spark, data_dir("sf0.001"), tmp_path), dt.datetime(2025, 1, 1)
    last = wh.read("dim_appointment").groupBy("patient_id").agg({"start_time": "max"}).collect()
    expired = [patient for patient, start in last if start and start < cutoff]
    removed = maintenance.purge_expired_patients(wh, cutoff).collect()
    assert all(row.rows_removed > 0 for row in removed)
    for name in ("dim_patient", "dim_appointment"):
        stored = spark.read.parquet(f"{wh.root}/{name}")  # all versions
        assert stored.count() and stored.filter(stored.patient_id.isin(expired)).count() == 0
    assert all(row.rows_removed == 0 for row in maintenance.purge_expired_patients(wh, cutoff).collect())


def test_withdrawn_delivery_leaves_what_the_others_give(spark, tmp_path):
    raw = read_raw(spark, data_dir("odd"))
    wh, others = (warehouse.Warehouse(spark, str(tmp_path / name)) for name in ("wh", "others"))
    rest = etl.clean_delivery(spark, {name: df.filter("batch_no <> 1") for name, df in raw.items()}, str(tmp_path / "rest"))
    for one, clean in ((wh, etl.clean_delivery(spark, raw, str(tmp_path / "all"))), (others, rest)):
        one.reset()
        warehouse.load_star_schema(one, clean, T0)
    before = {name: {r[0]: r for r in wh.read(name).collect()} for name in AUDITED}
    found = {(r.table_name, r.record_id): r.change for r in maintenance.withdraw_delivery(wh, rest, T0).collect()}
    expected = {}
    for name in AUDITED:
        assert rows(wh.read(name)) == rows(others.read(name))
        after = {r[0]: r for r in wh.read(name).collect()}
        plain = lambda row: [v for c, v in row.asDict().items() if c not in ("overlaps_previous", "is_cost_outlier", "cost_zscore")]
        for key in before[name].keys() | after.keys():
            if key not in after or key not in before[name]:
                expected[name, key] = "added" if key in after else "removed"
            elif plain(after[key]) != plain(before[name][key]):
                expected[name, key] = "changed"
    assert found == expected and {"removed", "added"} <= set(found.values())
