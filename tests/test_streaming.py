import datetime as dt

import pytest
from pyspark.sql import functions as F

from caremart.sources.tables import RAW_APPOINTMENTS, RAW_PATIENTS, RAW_TREATMENTS
from caremart.streaming import deliveries

# Three made-up appointment deliveries: id 1 is re-delivered with new times,
# id 2's later row lacks an end (so its earlier values stay), id 3 repeats
# inside one delivery (the first row wins), id 4 never has a usable row.
APPOINTMENTS = [
    (1, 1, 1, "5.0", 7, "2025-01-05 09:00:00", "2025-01-05 09:30:00"),
    (2, 1, 2, "6.0", 7, "2025-01-06 09:00:00", "2025-01-06 10:00:00"),
    (3, 1, 3, "7", 8, "2025-01-07 09:00:00", "2025-01-07 09:15:00"),
    (4, 1, 3, "8", 8, "2025-01-08 09:00:00", "2025-01-08 09:45:00"),
    (5, 1, 4, "9", 8, "N/A", "2025-01-08 09:45:00"),
    (10, 2, 1, "5.0", 7, "2025-02-05 09:00:00", "2025-02-05 09:40:00"),
    (11, 2, 2, "6.0", 7, "2025-02-06 09:00:00", "invalid_timestamp"),
    (20, 3, 5, "10", 9, "2024-12-30 09:00:00", "2024-12-30 09:20:00"),
    (21, 3, 1, "5.0", 7, "2025-03-05 09:00:00", "2025-03-05 09:10:00"),
]


def land(spark, rows, schema, folder, batches):
    df = spark.createDataFrame(rows, schema)
    for b in batches:
        deliveries.land_delivery(df.filter(F.col("batch_no") == b).repartition(3), folder, f"{b:06d}")


def test_upsert_stream_resumes_and_applies_each_delivery_once(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    land(spark, APPOINTMENTS, RAW_APPOINTMENTS, landing, [1, 2])
    first = {r.appointment_id: r.batch_no
             for r in deliveries.stream_appointment_upsert(spark, landing, state).collect()}
    assert first == {1: 2, 2: 1, 3: 1}
    land(spark, APPOINTMENTS, RAW_APPOINTMENTS, landing, [3])
    final = {r.appointment_id: r for r in deliveries.stream_appointment_upsert(spark, landing, state).collect()}
    assert {k: r.batch_no for k, r in final.items()} == {1: 3, 2: 1, 3: 1, 5: 3}
    assert final[1].duration_minutes == 10.0 and final[1].patient_id == 5
    assert final[2].end_time == dt.datetime(2025, 1, 6, 10)
    assert final[3].duration_minutes == 15.0
    again = {r.appointment_id: tuple(r) for r in deliveries.stream_appointment_upsert(spark, landing, state).collect()}
    assert again == {k: tuple(r) for k, r in final.items()}


def test_replayed_delivery_changes_nothing(spark, tmp_path):
    stored = spark.createDataFrame([(1, "a", 1, 10), (2, "b", 1, 11)], "k long, v string, batch_no int, src_order long")
    delivery = spark.createDataFrame([(1, "c", 2, 20)], "k long, v string, batch_no int, src_order long")
    once = deliveries.latest_surviving(stored.union(delivery), "k")
    twice = deliveries.latest_surviving(stored.union(delivery).union(delivery), "k")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [(1, "c", 2, 20),
                                                                                         (2, "b", 1, 11)]


def test_monthly_visit_counts_count_each_visit_once_by_its_first_row(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    land(spark, APPOINTMENTS, RAW_APPOINTMENTS, landing, [1, 2, 3])
    got = {r.month: r.appointment_count
           for r in deliveries.stream_monthly_visit_counts(spark, landing, state).collect()}
    assert got == {"2025-01": 3, "2024-12": 1}


def test_validation_counts_per_delivery(spark, tmp_path):
    landings = {"appointments": str(tmp_path / "a"), "patients": str(tmp_path / "p"),
                "treatments": str(tmp_path / "t")}
    land(spark, APPOINTMENTS, RAW_APPOINTMENTS, landings["appointments"], [1, 2, 3])
    land(spark, [(1, 1, 1, "Ann", "invalid_date", "F"), (2, 2, 1, "Ann", "2000-01-01", "F")], RAW_PATIENTS,
         landings["patients"], [1, 2])
    land(spark, [(1, 1, 1, 1, "Therapy", 1.0, 2.0)], RAW_TREATMENTS, landings["treatments"], [1])
    got = {(r.table_name, r.batch_no): (r.row_count, r.repeated_key_rows, r.invalid_literal_rows)
           for r in deliveries.stream_validation_counts(spark, landings, str(tmp_path / "state")).collect()}
    assert got == {("appointments", 1): (5, 1, 0), ("appointments", 2): (2, 2, 1), ("appointments", 3): (2, 1, 0),
                   ("patients", 1): (1, 0, 1), ("patients", 2): (1, 1, 0), ("treatments", 1): (1, 0, 0)}


def test_failed_write_keeps_earlier_deliveries(spark, tmp_path, monkeypatch):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    land(spark, APPOINTMENTS, RAW_APPOINTMENTS, landing, [1])
    deliveries.stream_appointment_upsert(spark, landing, state)
    land(spark, APPOINTMENTS, RAW_APPOINTMENTS, landing, [2])
    write = deliveries._write_partition
    monkeypatch.setattr(deliveries, "_write_partition",
                        lambda df, *place: write(df.withColumn("batch_no", F.raise_error(F.lit("disk lost")).cast("int")), *place))
    with pytest.raises(Exception, match="disk lost"):
        deliveries.stream_appointment_upsert(spark, landing, state)
    monkeypatch.setattr(deliveries, "_write_partition", write)
    found = deliveries.stream_appointment_upsert(spark, landing, state).collect()
    assert {row.appointment_id: row.batch_no for row in found} == {1: 2, 2: 1, 3: 1}


def test_first_row_counts_across_the_files_of_a_delivery(spark, tmp_path):
    # Made-up delivery in three files: the first row of visit 1 lacks an end, so the visit has no usable row.
    rows = [(1, 1, 1, "5", 7, "2025-01-05 09:00:00", None), (2, 1, 2, "5", 7, "2025-01-05 09:00:00", "2025-01-05 09:30:00"),
            (3, 1, 1, "5", 7, "2025-01-05 09:00:00", "2025-01-05 09:30:00")]
    delivery = spark.createDataFrame(rows, RAW_APPOINTMENTS).repartitionByRange(3, "src_order")
    deliveries.land_delivery(delivery, str(tmp_path / "landing"), "1")
    found = deliveries.stream_appointment_upsert(spark, str(tmp_path / "landing"), str(tmp_path / "state")).collect()
    assert [row.appointment_id for row in found] == [2]


def test_treatments_wait_for_their_visits(spark, tmp_path):
    # Made-up deliveries: treatment 1 comes before its visit, 2 repeats with other values, 3 has no cost, 4 no visit.
    treatments = [(1, 1, 1, 5, "Therapy", 10.0, 50.0), (2, 1, 2, 1, "X-Ray", 5.0, 20.0), (3, 1, 3, 1, "X-Ray", 5.0, None),
                  (4, 2, 2, 3, "Therapy", 9.0, 99.0), (5, 2, 4, 77, "Therapy", 9.0, 99.0), (6, 2, 5, 4, "Therapy", 9.0, 9.0)]
    places = [str(tmp_path / name) for name in ("treatments", "appointments", "state")]

    def facts():
        return sorted(tuple(r) for r in deliveries.stream_treatment_facts(spark, *places).collect())

    land(spark, treatments, RAW_TREATMENTS, places[0], [1])
    assert facts() == []
    land(spark, APPOINTMENTS, RAW_APPOINTMENTS, places[1], [1, 2])
    early = (2, 1, 7, "X-Ray", 5.0, 20.0, dt.date(2025, 1, 1))
    assert facts() == [early]
    land(spark, APPOINTMENTS, RAW_APPOINTMENTS, places[1], [3])
    land(spark, treatments, RAW_TREATMENTS, places[0], [2])
    late = (1, 5, 9, "Therapy", 10.0, 50.0, dt.date(2024, 12, 1))
    assert facts() == facts() == [late, early]


def test_rows_without_an_id_count_as_one_id_over_all_deliveries(spark, tmp_path):
    rows = [(n, n, None, "5", 7, "2025-01-05 09:00:00", "2025-01-05 09:30:00") for n in (1, 2)]
    land(spark, rows, RAW_APPOINTMENTS, str(tmp_path / "landing"), [1, 2])
    found = deliveries.stream_monthly_visit_counts(spark, str(tmp_path / "landing"), str(tmp_path / "state")).collect()
    assert [tuple(row) for row in found] == [("2025-01", 1)]


def test_counts_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    # Made-up delivery 3 is announced before delivery 2; visit 5 is in both, with other months.
    moved = [*APPOINTMENTS, (12, 2, 5, "10", 9, "2025-02-01 09:00:00", "2025-02-01 09:20:00")]
    found = []
    for name, order in (("sorted", [1, 2, 3]), ("late", [1, 3, 2])):
        landing, state = str(tmp_path / name), str(tmp_path / f"{name}-state")
        counts = []
        for batch in order:
            land(spark, moved, RAW_APPOINTMENTS, landing, [batch])
            counts = deliveries.stream_monthly_visit_counts(spark, landing, f"{state}/months").collect()
        repeats = deliveries.stream_validation_counts(spark, {"appointments": landing}, f"{state}/counts").collect()
        found.append((counts, repeats))
    assert found[0] == found[1]
    assert {r.month: r.appointment_count for r in found[1][0]} == {"2025-01": 3, "2025-02": 1}
    assert [(r.batch_no, r.repeated_key_rows) for r in found[1][1]] == [(1, 1), (2, 2), (3, 2)]
