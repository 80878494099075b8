"""Connected components of a large graph, as Spark joins.

Alternates two steps until nothing changes. The large-star step links each node's larger neighbours to its
smallest neighbour; the small-star step does so for its smaller neighbours. Every step keeps the components,
and the number of links never grows, so groups of any size become stars around their smallest node in a
few rounds. Each round is written to the shared scratch folder: lineage stays short, and a lost executor
costs no finished round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.session import scratch_dir, stage


def star(links: DataFrame, larger: bool) -> DataFrame:
    """One large-star or small-star step over distinct links (a, b) with a > b."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    if larger:
        moved = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.union(smallest.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of the links (a, b) that is not the smallest of its component: ``node``, ``component``."""
    spark = links.sparkSession
    current = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    current = stage(current, scratch_dir(spark, "components"))
    state = None
    while True:
        total = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = total
        current = stage(star(star(current, larger=True), larger=False), scratch_dir(spark, "components"))
