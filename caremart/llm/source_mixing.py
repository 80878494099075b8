"""Mix sources of text to target weights: how many words of every document go into the mix.

1. Targets. The mix holds ``total`` times the words of the corpus, shared among the sources by weight. No source
   is repeated more than ``most_repeats`` times; what a source can't take goes to the others by weight.
2. Quotas. The mix is cut into equal blocks of words. Sources get blocks by highest quotients (Sainte-Laguë):
   each block goes to the source with the greatest target / (2 * blocks it has + 1). Every source is dealt into
   shards of bounded size, and its blocks go to its shards in the same way, by the words they hold.
3. Selection. A shard lays its documents end to end in an order drawn by ``seed`` and gives its first blocks; if
   it owes more than it holds, it starts over. Shards need nothing from each other.

The same rows and seed give the same mix, wherever the rows lie. Null texts have no words; documents without a
source form a source of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.session import scratch_dir, stage

BLOCK_WORDS = 16
SHARD_WORDS = 1 << 20


def source_sizes(sized: DataFrame) -> DataFrame:
    """Words of each source."""
    return sized.groupBy("source").agg(F.sum("size").alias("source_size"))


def cyclic_weights(sources: DataFrame, weights: Sequence[int]) -> DataFrame:
    """Give the sources, in the order of their names and null last, the given weights in turn."""
    # One row per source, so one task is enough to number them.
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def with_targets(sources: DataFrame, total: float, most_repeats: float) -> DataFrame:
    """Add the ``target`` of each source with a ``source_size`` and a ``weight``.

    Sorted by how soon they are exhausted, some first sources give all they can, and the others share the rest by
    weight. The share per weight is greatest exactly where that split is right.
    """
    everything = Window.partitionBy(F.lit(0))
    before = everything.orderBy("limit", F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    past = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0))
    share = (total * F.sum("source_size").over(everything) - most_repeats * past("source_size")) / (
        F.sum("weight").over(everything) - past("weight")
    )
    limited = sources.withColumn("limit", most_repeats * F.col("source_size") / F.col("weight"))
    shared = limited.withColumn("share", share).withColumn("share", F.max("share").over(everything))
    return shared.withColumn("target", F.least(F.col("share") * F.col("weight"), most_repeats * F.col("source_size"))).drop("limit", "share")


def apportion(parties: DataFrame, group: Column, votes: Column, seats: Column, order: Sequence[Column]) -> DataFrame:
    """Add ``blocks``: the ``seats`` of each group go to its parties by the highest quotients votes / (2n + 1).

    With V votes, S seats and k parties, the last quotient that wins lies between V / (2S + k) and V / (2S - k).
    Only the quotients in between are compared, about two for each party. ``order`` settles ties.
    """
    whole = Window.partitionBy(group)
    known = parties.withColumns({"_group": group, "_votes": votes.cast("double"), "_seats": seats.cast("long")}).withColumns({
        "_all": F.sum(votes.cast("double")).over(whole), "_parties": F.count("*").over(whole),
    })
    # How many quotients of a party reach a bound; a little slack keeps rounding from losing any.
    reach = lambda bound: F.greatest(F.lit(0), F.floor((F.col("_votes") / bound + 1) / 2)).cast("long")
    low = F.col("_all") / (2 * F.col("_seats") + F.col("_parties") + 1)
    high = F.col("_all") / F.greatest(F.lit(1), 2 * F.col("_seats") - F.col("_parties") - 1)
    able = (F.col("_votes") > 0) & (F.col("_seats") > 0)
    bounded = known.withColumns({
        "_sure": F.when(able, reach(high)).otherwise(F.lit(0).cast("long")),
        "_most": F.when(able, reach(low)).otherwise(F.lit(0).cast("long")),
    }).withColumn("_left", F.col("_seats") - F.sum("_sure").over(whole))
    open_seats = bounded.withColumn("_seat", F.explode_outer(F.when(F.col("_most") > F.col("_sure"), F.sequence("_sure", F.col("_most") - 1))))
    quotient = F.col("_votes") / (2 * F.col("_seat") + 1)
    ranked = open_seats.withColumn("_won", F.row_number().over(whole.orderBy(quotient.desc_nulls_last(), *order, "_seat")) <= F.col("_left"))
    return ranked.groupBy(*parties.columns, "_sure").agg(F.count_if(F.col("_won") & F.col("_seat").isNotNull()).alias("_more")).select(
        *parties.columns, (F.col("_sure") + F.col("_more")).alias("blocks")
    )


def mix_sources(
    sized: DataFrame,
    weights: Sequence[int],
    total: float = 1.5,
    most_repeats: int = 2,
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Add ``source_size``, ``target`` and the words ``taken`` to rows of ``id``, ``source``, ``size`` and ``draw``.

    ``draw`` is a long that spreads the documents evenly, see ``document_sizes``.
    """
    if min(weights) <= 0:
        raise ValueError("weights must be positive")
    sources = with_targets(cyclic_weights(source_sizes(sized), weights), total, most_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words)
    quotas = apportion(
        sources.withColumn("_blocks", blocks), F.lit(0), F.col("target"), F.col("_blocks"), [F.col("source").asc_nulls_last()]
    ).select(F.col("source").alias("_source"), "source_size", "target", F.col("blocks").alias("source_blocks"))
    quotas = stage(quotas, scratch_dir(sized.sparkSession, "quotas"))

    shard = F.pmod(F.xxhash64(F.lit(seed), "draw"), F.expr(f"source_size div {shard_words} + 1"))
    dealt = sized.join(quotas, F.col("source").eqNullSafe(F.col("_source"))).withColumn("shard", shard)
    shards = dealt.groupBy("source", "shard").agg(
        F.sum("size").alias("held"), F.first("source_blocks").alias("source_blocks")
    )
    owed = apportion(shards, F.col("source"), F.col("held"), F.col("source_blocks"), [F.col("shard")]).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "held",
        F.least(F.col("blocks") * block_words, most_repeats * F.col("held")).alias("owed"),
    )
    owed = stage(owed, scratch_dir(sized.sparkSession, "shards"))

    placed = dealt.drop("_source").join(owed, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "draw"), "draw", "id", "size")
    stop = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    rest = F.greatest(F.lit(0), F.least(F.col("size"), F.expr("owed % held") - (F.col("stop") - F.col("size"))))
    taken = F.when(F.col("held") > 0, F.expr("owed div held") * F.col("size") + rest).otherwise(0)
    return placed.withColumn("stop", stop).select("id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def document_sizes(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The words of every document, its source, and a number that stands for the document in seeded draws."""
    return df.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(id_col, text_col).alias("draw"),
    )


def mixing_report(df: DataFrame, weights: Sequence[int] = (3, 1, 2), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: its words, the words and the target of its source, and how many of its words are taken."""
    sized = stage(document_sizes(df, id_col, text_col, source_col), scratch_dir(df.sparkSession, "sizes"))
    return mix_sources(sized, weights).select(F.col("id").alias(id_col), "size", "source_size", "target", "taken")
