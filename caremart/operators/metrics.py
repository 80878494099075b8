"""Schema-generic analytic operators: z-scores, sequence neighbours, interval
pairs, top fractions by rank and dataset-wide statistics.

Each operator is written so that no single task has to hold one whole
group: global statistics are one-row aggregates broadcast back, sequence
neighbours are computed in time buckets, interval pairs are joined per time
bucket, and rank cutoffs are found with counts rather than a global sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.scalar import epoch_micros
from caremart.session import scratch_dir, stage


def add_zscore(df: DataFrame, value_col: str, z_col: str, flag_col: str,
               threshold: float = 3.0) -> DataFrame:
    """Add ``value``'s z-score against the whole table and an outlier flag.

    The mean and population standard deviation are one aggregate row,
    broadcast to every partition (a single row is a proven size bound).
    When the deviation is 0 or undefined every row gets z = 0. A null value
    gets a null z-score and a false flag.
    """
    stats = df.agg(F.avg(value_col).alias("_mean"), F.stddev_pop(value_col).alias("_sd"))
    joined = df.crossJoin(F.broadcast(stats))
    sd_usable = F.col("_sd").isNotNull() & (F.col("_sd") != 0)
    z = F.when(sd_usable, (F.col(value_col) - F.col("_mean")) / F.col("_sd")).otherwise(F.lit(0.0))
    return (joined.withColumn(z_col, z)
                  .withColumn(flag_col, F.coalesce(F.abs(F.col(z_col)) > F.lit(threshold), F.lit(False)))
                  .drop("_mean", "_sd"))


def previous_in_sequence(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                         bucket: Column, value_col: str, out_col: str) -> DataFrame:
    """Add ``value_col`` of the immediately preceding row of each group.

    Rows are ordered by ``order_cols`` inside each group; ``bucket`` must be
    non-decreasing in that order (the hour of the start time, say). The lag is
    taken inside (group, bucket) partitions, and the first row of a bucket
    takes the last value of the group's previous non-empty bucket from a
    small per-bucket summary. A group holding a large share of the rows is
    therefore spread over many tasks instead of being sorted in one.
    """
    group_cols = list(group_cols)
    order = [F.col(c) for c in order_cols]
    df = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    with_lag = (df.withColumn("_pos", F.row_number().over(inner))
                  .withColumn("_lag", F.lag(value_col).over(inner)))
    last = (df.groupBy(*group_cols, "_bucket")
              .agg(F.max_by(value_col, F.struct(*order)).alias("_last")))
    across = Window.partitionBy(*group_cols).orderBy("_bucket")
    prev_bucket = (last.withColumn("_prev_last", F.lag("_last").over(across))
                       .select(*group_cols, "_bucket", "_prev_last"))
    out = (with_lag.join(prev_bucket, [*group_cols, "_bucket"], "left")
                   .withColumn(out_col, F.when(F.col("_pos") == 1, F.col("_prev_last"))
                                         .otherwise(F.col("_lag"))))
    return out.drop("_bucket", "_pos", "_lag", "_prev_last")


def running_in_sequence(df: DataFrame, group_cols: Sequence[str], order_col: str, bucket: Column, value_col: str,
                        aggregate: Callable[[str], Column], combine: Callable[[Column, Column], Column],
                        out_col: str) -> DataFrame:
    """Add a running ``aggregate`` of ``value_col``, in the order of ``order_col`` within each group.

    As in ``previous_in_sequence``, a window covers one (group, bucket), and
    what all earlier buckets of the group add up to comes from a small summary;
    ``combine`` joins the two.
    """
    group_cols = list(group_cols)
    df = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (df.groupBy(*group_cols, "_bucket").agg(aggregate(value_col).alias("_whole"))
               .select(*group_cols, "_bucket", aggregate("_whole").over(before).alias("_carried")))
    return (df.withColumn("_running", aggregate(value_col).over(inner)).join(carried, [*group_cols, "_bucket"])
            .withColumn(out_col, combine(F.col("_running"), F.col("_carried"))).drop("_bucket", "_running", "_carried"))


def flag_overlaps_previous(df: DataFrame, group_col: str | Sequence[str], start_col: str, end_col: str,
                           tiebreak_col: str | Sequence[str], out_col: str = "overlaps_previous") -> DataFrame:
    """Flag rows that start strictly before the previous row of their group ends.

    Order within a group is (start, tiebreak). The first row of a group, rows
    without a comparable neighbour and rows with a null group are false, and
    touching intervals do not overlap.
    """
    groups = [group_col] if isinstance(group_col, str) else list(group_col)
    ties = [tiebreak_col] if isinstance(tiebreak_col, str) else list(tiebreak_col)
    hour = F.floor(epoch_micros(start_col) / F.lit(3_600_000_000))
    with_prev = previous_in_sequence(df, groups, [start_col, *ties], hour, end_col, "_prev_end")
    flag = F.coalesce(F.col(start_col) < F.col("_prev_end"), F.lit(False))
    has_group = F.lit(True)
    for g in groups:
        has_group = has_group & F.col(g).isNotNull()
    flag = F.when(has_group, flag).otherwise(F.lit(False))
    return with_prev.withColumn(out_col, flag).drop("_prev_end")


# Widths of time buckets, each 64 times the one before.
BUCKET_LEVELS = 5


def overlapping_interval_pairs(df: DataFrame, group_col: str, id_col: str, start_col: str,
                               end_col: str, bucket_minutes: int = 60) -> DataFrame:
    """Every pair of rows of one group whose intervals overlap, lower id first.

    Rows a1, a2 pair when a1.id < a2.id, a1.start < a2.end and a2.start <
    a1.end; rows missing either bound are ignored. Each interval is spread
    over the time buckets from its start to its end: fixed-width ones, or for
    long intervals 64 times wider ones, and so on, so that even one that ends
    in the year 9999 makes few rows. The row of a pair that starts later meets
    the other in the one bucket of that width that holds its start. One small
    aggregate finds the widths that occur, usually the first alone, so rows
    look for partners at no others. This keeps the equi-join local to time
    slices, so a busy group never becomes one quadratic task.

    Output columns: group, id_1, id_2, start_1, end_1, start_2, end_2.
    """
    width = F.lit(bucket_minutes * 60_000_000)

    def bucket_of(ts: Column, level: int) -> Column:
        return F.shiftright(F.floor(epoch_micros(ts) / width), 6 * level)

    def at_level(level: int) -> Callable[[Column], Column]:
        return lambda b: F.struct(F.lit(level).alias("level"), b.alias("b"))

    rows = df.filter(F.col(start_col).isNotNull() & F.col(end_col).isNotNull()).select(
        F.col(group_col).alias("g"), F.col(id_col).alias("id"), F.col(start_col).alias("s"), F.col(end_col).alias("e"))
    until = F.greatest("s", "e")

    def fitting(level: int, value: Column) -> Column:
        """``value`` for intervals short enough for a level; the widest takes all."""
        short = bucket_of(until, level) - bucket_of(F.col("s"), level) < 64
        return F.when(short, value) if level < BUCKET_LEVELS - 1 else value

    def spread(level: int) -> Column:
        return F.transform(F.sequence(bucket_of(F.col("s"), level), bucket_of(until, level)), at_level(level))

    own_level = F.coalesce(*(fitting(level, F.lit(level)) for level in range(BUCKET_LEVELS)))
    buckets = F.coalesce(*(fitting(level, spread(level)) for level in range(BUCKET_LEVELS)))
    levels = rows.agg(F.collect_set(own_level).alias("levels"))  # one row with up to five numbers
    starts = F.array(*(at_level(level)(bucket_of(F.col("s"), level)) for level in range(BUCKET_LEVELS)))
    used = F.filter(starts, lambda at: F.array_contains("levels", at["level"]))
    x = rows.withColumn("at", F.explode(buckets)).select("*", "at.level", "at.b").alias("x")
    y = rows.crossJoin(F.broadcast(levels)).withColumn("at", F.explode(used)).select("*", "at.level", "at.b").alias("y")
    cond = ((F.col("x.g") == F.col("y.g")) & (F.col("x.level") == F.col("y.level")) & (F.col("x.b") == F.col("y.b"))
            & (F.col("x.id") != F.col("y.id"))
            & ((F.col("x.s") < F.col("y.s")) | (F.col("x.s") == F.col("y.s")) & (F.col("x.id") < F.col("y.id")))
            & (F.col("x.s") < F.col("y.e")) & (F.col("y.s") < F.col("x.e")))
    in_order = F.col("x.id") < F.col("y.id")

    def lower(name: str) -> Column:
        return F.when(in_order, F.col(f"x.{name}")).otherwise(F.col(f"y.{name}"))

    def higher(name: str) -> Column:
        return F.when(in_order, F.col(f"y.{name}")).otherwise(F.col(f"x.{name}"))

    return x.join(y, cond, "inner").select(
        F.col("x.g").alias(group_col),
        lower("id").alias(f"{id_col}_1"), higher("id").alias(f"{id_col}_2"),
        lower("s").alias("start_1"), lower("e").alias("end_1"),
        higher("s").alias("start_2"), higher("e").alias("end_2"))


def values_at_ranks(values: DataFrame, ranks: Mapping[str, Sequence[int]]) -> dict[tuple[str, int], object]:
    """Exact values at ascending ranks (1-based) of the non-null column ``v``, for each ``metric``.

    Pairs of metric and value are counted (repeats combine before the shuffle)
    and range-partitioned, all metrics at once. One total per partition and
    metric tells which partition holds a rank; only that one, a bounded share
    of the distinct values, is then ordered.
    """
    spark = values.sparkSession
    counts = values.groupBy("metric", "v").agg(F.count(F.lit(1)).alias("n")).repartitionByRange("metric", "v")
    counts = stage(counts.withColumn("part", F.spark_partition_id()), scratch_dir(spark, "ranks"))
    totals = counts.groupBy("metric", "part").agg(F.sum("n").alias("n"), F.min("v").alias("low")).orderBy("metric", "low")
    places, before = {}, dict.fromkeys(ranks, 0)
    for total in totals.collect():
        metric, done = total["metric"], before[total["metric"]]
        places |= {(metric, rank): (total["part"], rank - done) for rank in ranks[metric] if done < rank <= done + total["n"]}
        before[metric] += total["n"]
    running = F.sum("n").over(Window.partitionBy("metric", "part").orderBy("v"))
    held = counts.filter(F.col("part").isin([part for part, _ in places.values()])).withColumn("upto", running)
    wanted = [F.min(F.when((F.col("metric") == metric) & (F.col("part") == part) & (F.col("upto") >= rest), F.col("v")))
              for (metric, _), (part, rest) in places.items()]
    return dict(zip(places, held.agg(*wanted).first(), strict=True)) if places else {}


def kth_smallest(values: DataFrame, ranks: Sequence[int]) -> dict[int, object]:
    """Exact values at the given ascending ranks (1-based) of the non-null column ``v``."""
    found = values_at_ranks(values.select(F.lit("").alias("metric"), "v"), {"": ranks})
    return {rank: value for (_, rank), value in found.items()}


def top_fraction_by_rank(df: DataFrame, value_col: str, fraction: float) -> DataFrame:
    """Rows whose descending percent rank by ``value_col`` is at most ``fraction``.

    With n non-null values, a row's percent rank is (r - 1) / (n - 1), r
    being one plus the number of strictly larger values. Those rows are
    exactly the rows at or above the k-th largest value with
    k = floor(fraction * (n - 1)) + 1, so ties at the cutoff are kept.
    """
    values = df.select(F.col(value_col).alias("v")).filter(F.col("v").isNotNull())
    n = values.count()
    k = math.floor(Fraction(repr(fraction)) * (n - 1)) + 1 if fraction >= 0 else 0
    if n == 0 or k < 1:
        return df.filter(F.lit(False))
    rank = n - min(k, n) + 1
    return df.filter(F.col(value_col) >= F.lit(kth_smallest(values, [rank])[rank]))


STATS_SCHEMA = "metric string, mean double, median double, stddev double, count bigint"


def describe_values(values: DataFrame, metrics: Sequence[str], exact_median: bool = True) -> DataFrame:
    """One row per metric: mean, median, population stddev and count of its non-null values.

    ``values`` holds (metric, v), with v a double. A metric without values has
    count 0 and nulls. The exact medians of all metrics come from one rank
    search (bounded memory per task) after one aggregate pass; ``values`` is
    read twice. ``exact_median=False`` uses a quantile sketch whose rank error
    is at most 0.1% of the count, in a single lazy pass.
    """
    spark, v = values.sparkSession, F.col("v")
    stats = [F.avg(v).alias("mean"), F.stddev_pop(v).alias("stddev"), F.count(v).alias("count")]
    if not exact_median:
        found = values.groupBy("metric").agg(*stats, F.percentile_approx(v, 0.5, 1_000).alias("median"))
        names = spark.createDataFrame([(metric,) for metric in metrics], "metric string")
        return names.join(found, "metric", "left").select(
            "metric", "mean", "median", "stddev", F.coalesce("count", F.lit(0)).alias("count"))
    found = {row["metric"]: row for row in values.groupBy("metric").agg(*stats).collect()}
    counts = {metric: found[metric]["count"] if metric in found else 0 for metric in metrics}
    middle = {metric: [(n + 1) // 2, n // 2 + 1] for metric, n in counts.items()}
    at = values_at_ranks(values.filter(v.isNotNull()), {metric: sorted(set(ranks)) for metric, ranks in middle.items()})
    rows = [(metric, found[metric]["mean"], sum(at[metric, rank] for rank in middle[metric]) / 2, found[metric]["stddev"], n)
            if n else (metric, None, None, None, 0) for metric, n in counts.items()]
    return spark.createDataFrame(rows, STATS_SCHEMA)
