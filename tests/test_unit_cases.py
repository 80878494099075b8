"""Small hand-built cases for the cleaning, check and summary operators.

Names, birth dates, visits and costs here are made up for the tests.
"""

import datetime as dt

import pytest

from caremart.operators.metrics import add_zscore, overlapping_interval_pairs, top_fraction_by_rank
from caremart.operators.quality import duplicate_key_counts, missing_counts, orphan_key_counts
from caremart.plans import parse, transform
from caremart.sources.tables import RAW_APPOINTMENTS, RAW_PATIENTS, RAW_TREATMENTS


def raw_appointments(spark, rows):
    """rows: (appointment_id, patient_id text, doctor_id, start text, end text)."""
    return spark.createDataFrame([(i + 1, 1) + tuple(r) for i, r in enumerate(rows)], RAW_APPOINTMENTS)


def raw_patients(spark, rows):
    """rows: (patient_id, name, dob, gender)."""
    return spark.createDataFrame([(i + 1, 1) + tuple(r) for i, r in enumerate(rows)], RAW_PATIENTS)


def raw_treatments(spark, rows):
    """rows: (treatment_id, appointment_id, type, duration, cost)."""
    return spark.createDataFrame([(i + 1, 1) + tuple(r) for i, r in enumerate(rows)], RAW_TREATMENTS)


@pytest.mark.parametrize("start,end,minutes", [
    ("2025-11-30 23:50:00.250000", "2025-12-01 00:10:30.250000", 20.5),  # past midnight, with fractions
    ("03/09/2025 14:00", "2025-03-09T13:45:00", -15.0),  # other layouts; ends before it starts
    ("2025-02-29 08:00:00", "2025-03-01 08:00:00", None),  # no such day
    ("2025-05-05 08:00:00", "", None),
])
def test_visit_length_is_signed_and_needs_two_real_times(spark, start, end, minutes):
    visit = parse.parse_raw_appointments(raw_appointments(spark, [(31, "4.0", 2, start, end)])).collect()
    assert [(row.appointment_id, row.patient_id, row.duration_minutes) for row in visit] == [(31, 4, minutes)]


def clean_appointments(spark, rows):
    """rows: (appointment_id, patient_id); one doctor, back-to-back 30 minute visits."""
    return spark.createDataFrame(
        [(a, p, 1, dt.datetime(2026, 1, 1, 9) + dt.timedelta(hours=i), None, 30.0, False)
         for i, (a, p) in enumerate(rows)],
        "appointment_id long, patient_id long, doctor_id long, start_time timestamp_ntz, "
        "end_time timestamp_ntz, duration_minutes double, overlaps_previous boolean")


def clean_treatments(spark, rows):
    """rows: (treatment_id, appointment_id, cost)."""
    return spark.createDataFrame([(t, a, "Therapy", 10.0, c, 0.0, False) for t, a, c in rows],
                                 "treatment_id long, appointment_id long, treatment_type string, "
                                 "duration_minutes double, cost double, cost_zscore double, is_cost_outlier boolean")


def test_cost_per_patient_takes_only_treated_visits(spark):
    # Patient 8 has a visit without treatments; treatment 4 belongs to no visit.
    appts = clean_appointments(spark, [(1, 7), (2, 7), (3, 8), (4, 9)])
    treats = clean_treatments(spark, [(1, 1, 0.25), (2, 1, 0.5), (3, 2, 3.0), (4, 77, 8.0), (5, 4, 0.0)])
    got = {r.patient_id: (r.total_cost, r.treatment_count, r.avg_cost)
           for r in transform.cost_per_patient(appts, treats).collect()}
    assert got == {7: (3.75, 3, 1.25), 9: (0.0, 1, 0.0)}


@pytest.mark.parametrize("ids,expected", [([7, -7, 7, 9, 7, 12, 9, 7], (6, 2)), ([], (0, 0)),
                                          ([None, None, 4], (2, 0))])
def test_duplicate_key_counts(spark, ids, expected):
    df = spark.createDataFrame([(i,) for i in ids], "patient_id long")
    row = duplicate_key_counts(df, "patients", "patient_id").first()
    assert (row.duplicate_row_count, row.unique_duplicate_ids) == expected


def test_orphans_with_first_keys_sample(spark):
    parent = spark.createDataFrame([(40,), (41,), (40,)], "id long")
    child = spark.createDataFrame([(9, 5), (2, 77), (4, 40), (3, 6), (7, 77), (1, 41)], "src_order long, pid long")
    row = orphan_key_counts(child, "pid", parent, "id", "child").first()
    assert row.orphan_row_count == 4
    assert row.sample_keys == [77, 6, 5]


def test_rows_without_a_key_are_no_orphans_even_beside_a_parent_without_one(spark):
    parent = spark.createDataFrame([(None,), (8,)], "id long")
    child = spark.createDataFrame([(n, key) for n, key in enumerate([None, 6, None, 8, 6, None])], "src_order long, pid long")
    row = orphan_key_counts(child, "pid", parent, "id", "child").first()
    assert (row.orphan_row_count, row.sample_keys) == (2, [6])


def test_orphan_sample_is_capped_at_ten_in_order_of_appearance(spark):
    parent = spark.createDataFrame([(0,)], "id long")
    child = spark.createDataFrame([(i, 1000 - i) for i in range(25)], "src_order long, pid long")
    row = orphan_key_counts(child, "pid", parent, "id", "child").first()
    assert row.orphan_row_count == 25 and row.sample_keys == [1000 - i for i in range(10)]


def test_null_counts_per_column(spark):
    # Tokens for missing values and floating not-a-number count, look-alikes do not.
    rows = [("NA", float("nan"), 1), ("na", 0.0, None), (" ", None, 2), ("", -1.0, None), ("None", 2.0, None)]
    df = spark.createDataFrame(rows, "treatment_type string, cost double, appointment_id long")
    got = {r.column_name: r.null_count for r in missing_counts(df, "treatments").collect()}
    assert got == {"treatment_type": 3, "cost": 2, "appointment_id": 3}


@pytest.mark.parametrize("zeros,flagged", [(8, False), (10, True)])
def test_zscore_of_one_value_among_zeros(spark, zeros, flagged):
    # With the population deviation, one value among n zeros lies sqrt(n) deviations out.
    df = spark.createDataFrame([(0.0,)] * zeros + [(zeros + 1.0,)], "cost double")
    last = add_zscore(df, "cost", "z", "flag").orderBy("cost").collect()[-1]
    assert last.z == pytest.approx(zeros ** 0.5) and last.flag is flagged


def test_zscore_with_zero_spread_is_zero_for_every_row(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "cost double")
    rows = add_zscore(df, "cost", "z", "flag").collect()
    assert [(r.z, r.flag) for r in rows] == [(0.0, False)] * 3


def test_frequent_visitor_threshold_is_strict(spark):
    appts = clean_appointments(spark, [(i, 1) for i in range(6)] + [(10, 2)])
    got = {r.patient_id: r.is_frequent_visitor for r in transform.frequent_visitors(appts, 5).collect()}
    assert got == {1: True, 2: False}
    appts5 = clean_appointments(spark, [(i, 1) for i in range(5)])
    assert transform.frequent_visitors(appts5, 5).first().is_frequent_visitor is False


def stats(spark, visit_durations, costs, treatment_durations):
    appts = spark.createDataFrame([(i, d) for i, d in enumerate(visit_durations)],
                                  "appointment_id long, duration_minutes double")
    treats = spark.createDataFrame([(i, c, d) for i, (c, d) in enumerate(zip(costs, treatment_durations))],
                                   "treatment_id long, cost double, duration_minutes double")
    return {r.metric: r for r in transform.summary_statistics(appts, treats).collect()}


def test_summary_statistics_of_an_even_number_of_values(spark):
    got = stats(spark, [45.0, 5.0], [10.0, 1.0, 4.0, 1.0], [2.0, 8.0, 2.0, 2.0])
    assert (got["cost"].mean, got["cost"].median, got["cost"]["count"]) == (4.0, 2.5, 4)
    assert got["cost"].stddev == pytest.approx(13.5 ** 0.5)
    assert (got["appointment_duration_minutes"].mean, got["appointment_duration_minutes"].median) == (25.0, 25.0)
    assert (got["treatment_duration_minutes"].mean, got["treatment_duration_minutes"].median) == (3.5, 2.0)


def test_summary_statistics_of_one_value_beside_nulls(spark):
    cost = stats(spark, [None], [None, 7.0, None], [None, None, None])["cost"]
    assert (cost["count"], cost.mean, cost.median, cost.stddev) == (1, 7.0, 7.0, 0.0)


def test_summary_statistics_all_null(spark):
    got = stats(spark, [None, None], [None, None], [None, None])
    assert (got["cost"]["count"], got["cost"].mean, got["cost"].median, got["cost"].stddev) == (0, None, None, None)


def test_incomplete_first_row_removes_the_patient_and_their_children(spark):
    patients = raw_patients(spark, [(1, "Ann Lee", "2000-01-01", None), (1, "Ann Lee", "2000-01-01", "F"),
                                    (2, "Bo Ray", "1990-05-05", "M")])
    appts = raw_appointments(spark, [(10, "1.0", 1, "2026-01-01 09:00:00", "2026-01-01 09:30:00"),
                                     (11, "2.0", 1, "2026-01-01 10:00:00", "2026-01-01 10:30:00")])
    treats = raw_treatments(spark, [(100, 10, "Therapy", 10.0, 50.0), (101, 11, "Therapy", 10.0, 60.0)])
    clean = transform.transform_all({"patients": patients, "appointments": appts, "treatments": treats})
    assert [r.patient_id for r in clean["patients"].collect()] == [2]
    assert [r.appointment_id for r in clean["appointments"].collect()] == [11]
    assert [r.treatment_id for r in clean["treatments"].collect()] == [101]


def test_overlap_flag_looks_only_at_the_previous_visit(spark):
    patients = raw_patients(spark, [(1, "Ann Lee", "2000-01-01", "F")])
    appts = raw_appointments(spark, [(1, "1", 7, "2026-01-01 09:00:00", "2026-01-01 12:00:00"),
                                     (2, "1", 7, "2026-01-01 09:30:00", "2026-01-01 10:00:00"),
                                     (3, "1", 7, "2026-01-01 10:00:00", "2026-01-01 10:30:00"),
                                     (4, "1", 8, "2026-01-01 10:00:00", "2026-01-01 10:30:00")])
    clean = transform.transform_all({"patients": patients, "appointments": appts,
                                     "treatments": raw_treatments(spark, [])})
    got = {r.appointment_id: r.overlaps_previous for r in clean["appointments"].collect()}
    assert got == {1: False, 2: True, 3: False, 4: False}
    stored = clean["appointments"]
    pairs = overlapping_interval_pairs(stored, "doctor_id", "appointment_id", "start_time", "end_time")
    assert sorted((r.appointment_id_1, r.appointment_id_2) for r in pairs.collect()) == [(1, 2), (1, 3)]


def test_top_fraction_keeps_ties_at_the_cutoff(spark):
    df = spark.createDataFrame([(i, float(c)) for i, c in enumerate([9, 9, 9, 1])], "id long, cost double")
    assert sorted(r.id for r in top_fraction_by_rank(df, "cost", 0.01).collect()) == [0, 1, 2]
    one = spark.createDataFrame([(1, 5.0)], "id long, cost double")
    assert top_fraction_by_rank(one, "cost", 0.01).count() == 1
