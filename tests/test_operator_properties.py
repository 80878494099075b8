"""Operators written for scale checked against their plain (single-task) forms
on generated rows with a hot group, ties, nested and negative intervals."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caremart.operators.metrics import (
    describe_values, flag_overlaps_previous, kth_smallest, overlapping_interval_pairs, top_fraction_by_rank,
)
from caremart.operators.cleaning import dedup_keep_first


def visits(spark, n=600, seed=7):
    rng = random.Random(seed)
    base = dt.datetime(2025, 3, 1, 8)
    rows = []
    for i in range(n):
        doctor = 1 if rng.random() < 0.4 else rng.randint(2, 6)
        start = base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 5))
        minutes = rng.choice([15, 30, 45, 60, 120, 600, -10, 0])
        end = start + dt.timedelta(minutes=minutes, microseconds=rng.choice([0, 1]))
        if rng.random() < 0.05:
            start = base + dt.timedelta(minutes=rng.randint(0, 3) * 30)
        rows.append((i, rng.randint(1, n // 2), doctor, start, end))
    rows.append((n, 1, 1, base, None))
    return spark.createDataFrame(rows, "src_order long, appointment_id long, doctor_id long, "
                                       "start_time timestamp_ntz, end_time timestamp_ntz")


def test_bucketed_previous_end_equals_plain_window(spark):
    df = visits(spark).filter(F.col("end_time").isNotNull())
    got = {r.src_order: r.overlaps_previous
           for r in flag_overlaps_previous(df, "doctor_id", "start_time", "end_time", "src_order").collect()}
    w = Window.partitionBy("doctor_id").orderBy("start_time", "src_order")
    plain = df.withColumn("f", F.coalesce(F.col("start_time") < F.lag("end_time").over(w), F.lit(False)))
    want = {r.src_order: r.f for r in plain.collect()}
    assert got == want and any(want.values())


def test_bucketed_pairs_equal_plain_self_join(spark):
    df = visits(spark)
    got = sorted(tuple(r) for r in overlapping_interval_pairs(
        df, "doctor_id", "appointment_id", "start_time", "end_time", bucket_minutes=60).collect())
    a1, a2 = df.alias("a1"), df.alias("a2")
    plain = a1.join(a2, (F.col("a1.doctor_id") == F.col("a2.doctor_id"))
                    & (F.col("a1.appointment_id") < F.col("a2.appointment_id"))
                    & (F.col("a1.start_time") < F.col("a2.end_time"))
                    & (F.col("a2.start_time") < F.col("a1.end_time"))).select(
        "a1.doctor_id", "a1.appointment_id", "a2.appointment_id", "a1.start_time", "a1.end_time",
        "a2.start_time", "a2.end_time")
    want = sorted(tuple(r) for r in plain.collect())
    assert got == want and len(want) > 100


def test_pairs_do_not_depend_on_bucket_width(spark):
    df = visits(spark, n=200, seed=3)
    by_hour = overlapping_interval_pairs(df, "doctor_id", "appointment_id", "start_time", "end_time", 60)
    by_day = overlapping_interval_pairs(df, "doctor_id", "appointment_id", "start_time", "end_time", 1440)
    assert sorted(map(tuple, by_hour.collect())) == sorted(map(tuple, by_day.collect()))


def test_long_intervals_pair_without_a_row_per_bucket(spark):
    day = dt.datetime(2025, 3, 1)
    ends = [(day, dt.datetime(9999, 12, 31)), (day + dt.timedelta(days=400), day + dt.timedelta(days=900)),
            (day + dt.timedelta(days=500), day + dt.timedelta(days=500, minutes=5)), (day - dt.timedelta(days=9), day)]
    df = spark.createDataFrame([(1, i, s, e) for i, (s, e) in enumerate(ends)],
                               "doctor_id long, id long, s timestamp_ntz, e timestamp_ntz")
    pairs = overlapping_interval_pairs(df, "doctor_id", "id", "s", "e", bucket_minutes=1).collect()
    assert sorted((r.id_1, r.id_2) for r in pairs) == [(0, 1), (0, 2), (1, 2)]


def test_top_fraction_equals_percent_rank(spark):
    rng = random.Random(11)
    rows = [(i, float(rng.choice([5, 10, 10, 20, 50, 50, 50, 99, 100]) + rng.choice([0, 0.5])))
            for i in range(2000)] + [(5000, None)]
    df = spark.createDataFrame(rows, "id long, cost double")
    for p in (0.0, 0.01, 0.1, 0.5, 1.0):
        got = sorted(r.id for r in top_fraction_by_rank(df, "cost", p).collect())
        ranked = df.filter(F.col("cost").isNotNull()).withColumn(
            "pr", F.percent_rank().over(Window.orderBy(F.desc("cost"))))
        want = sorted(r.id for r in ranked.filter(F.col("pr") <= p).collect())
        assert got == want, p


def test_kth_smallest_is_exact(spark):
    rng = random.Random(5)
    vals = [rng.randint(0, 50) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    ordered = sorted(vals)
    ranks = [1, 2, 30, 1500, 1501, 3000]
    assert kth_smallest(df, ranks) == {k: ordered[k - 1] for k in ranks}


def test_medians_of_many_metrics_at_once(spark):
    rng = random.Random(9)
    values = {str(n): [rng.choice([rng.random() * 100, 42.0, -3.5]) for _ in range(n)] for n in (1, 2, 7, 3000, 3001, 0)}
    df = spark.createDataFrame([(m, v) for m, vals in values.items() for v in [*vals, None]], "metric string, v double")
    found = {row["metric"]: row for row in describe_values(df, [*values, "unknown"]).collect()}
    assert found["0"][1:] == found["unknown"][1:] == (None, None, None, 0)
    for metric, vals in values.items():
        if vals:
            assert found[metric]["median"] == statistics.median(vals) and found[metric]["count"] == len(vals)
            assert found[metric]["stddev"] == pytest.approx(statistics.pstdev(vals))


def rows_made(node, name):
    """Output rows of all operators of one kind in a plan that has run; finished stages hold their plans apart."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return rows_made(node.executedPlan(), name)
    if node.nodeName().endswith("QueryStage"):
        return rows_made(node.plan(), name)
    own = [node.metrics().apply("numOutputRows").value()] if node.nodeName() == name else []
    children = node.children()
    return own + [n for at in range(children.size()) for n in rows_made(children.apply(at), name)]


def test_rows_look_for_partners_only_at_widths_that_occur(spark):
    day = dt.datetime(2025, 3, 1)
    ordinary = [(1, n, day + dt.timedelta(minutes=7 * n), day + dt.timedelta(minutes=7 * n + 5)) for n in range(300)]
    df = spark.createDataFrame(ordinary, "g long, id long, s timestamp_ntz, e timestamp_ntz")
    pairs = overlapping_interval_pairs(df, "g", "id", "s", "e", bucket_minutes=60 * 24)
    assert pairs.collect() == []
    plan = pairs._jdf.queryExecution().executedPlan()
    made = rows_made(plan, "Generate")
    assert len(made) == 2 and min(made) == 300 and max(made) <= 303


def test_dedup_does_not_depend_on_partitioning(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "src_order long, k long, v double")
    a = sorted(map(tuple, dedup_keep_first(df.repartition(1), "k").collect()), key=str)
    b = sorted(map(tuple, dedup_keep_first(df.repartition(13), "k").collect()), key=str)
    assert a == b
    w = Window.partitionBy("k").orderBy("src_order")
    plain = df.withColumn("rn", F.row_number().over(w)).filter("rn = 1").drop("rn")
    assert a == sorted(map(tuple, plain.collect()), key=str)
