import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from caremart.llm import source_mixing
from tests.llm.tables import ODD_TEXTS, by_id


def highest_quotients(votes, seats):
    """Give seats one at a time to the party with the greatest quotient, the first of equals."""
    won = Counter()
    for _ in range(seats if any(votes.values()) else 0):
        won[max(votes, key=lambda party: (Fraction(votes[party], 2 * won[party] + 1), -party))] += 1
    return won


def test_blocks_equal_giving_them_one_at_a_time(spark):
    draw = random.Random(3)
    groups = [([draw.choice([0, 1, 5, 5, 90, 1000]) for _ in range(draw.randrange(1, 12))], draw.randrange(40)) for _ in range(120)]
    rows = [(g, n, votes, seats) for g, (parties, seats) in enumerate(groups) for n, votes in enumerate(parties)]
    df = spark.createDataFrame(rows, "g int, party int, votes long, seats long")
    found = source_mixing.apportion(df, F.col("g"), F.col("votes"), F.col("seats"), [F.col("party")]).collect()
    assert len(found) == len(rows)
    for g, (parties, seats) in enumerate(groups):
        assert {row.party: row.blocks for row in found if row.g == g and row.blocks} == highest_quotients(dict(enumerate(parties)), seats), (parties, seats)


def targets(sizes, weights):
    """Share by weight, fix the sources that get too much, and share the rest again."""
    total, capped = Fraction(3 * sum(sizes.values()), 2), set()
    while True:
        left = total - sum(2 * sizes[one] for one in capped)
        weight = sum(weights[one] for one in sizes if one not in capped)
        share = {one: Fraction(2 * sizes[one]) if one in capped else left * weights[one] / weight for one in sizes}
        over = {one for one in sizes if share[one] > 2 * sizes[one]}
        if not over:
            return share
        capped |= over


def corpus(spark):
    """Documents of a hot source, small ones, one without a name and one without words."""
    draw = random.Random(4)
    names = ["b"] * 300 + ["a"] * 40 + ["é"] * 30 + ["Z"] * 100 + [None] * 50
    rows = [(n, " ".join(["w"] * draw.randrange(1, 400)), name, "x") for n, name in enumerate(names)]
    rows += [(len(rows) + n, text, draw.choice(["a", "b", None]), None) for n, text in enumerate(ODD_TEXTS)]
    rows += [(len(rows), None, "silent", None), (len(rows) + 1, " \t", "silent", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string"), rows


def test_sources_meet_their_targets(spark):
    df, rows = corpus(spark)
    found = by_id(source_mixing.mixing_report(df))
    sizes, taken = Counter(), Counter()
    for number, text, source, _ in rows:
        size = len((text or "").encode().split())
        assert found[number]["size"] == size and 0 <= found[number].taken <= 2 * size
        sizes[source] += size
        taken[source] += found[number].taken
    order = sorted(sizes, key=lambda one: (one is None, one or ""))
    right = targets(sizes, {one: (3, 1, 2)[n % 3] for n, one in enumerate(order)})
    for number, _, source, _ in rows:
        assert found[number].source_size == sizes[source]
        assert found[number].target == pytest.approx(float(right[source]))
    for source in sizes:
        assert abs(taken[source] - right[source]) <= 16, source


def test_many_shards_and_other_orders_of_rows(spark):
    df, rows = corpus(spark)
    mix = lambda docs: sorted(source_mixing.mix_sources(source_mixing.document_sizes(docs), [3, 1, 2], shard_words=1000).collect(), key=str)
    found = mix(df)
    assert found == mix(df.orderBy(F.desc("doc_id")).repartition(7))
    taken, target = Counter(), {}
    for row in found:
        taken[row.source] += row.taken
        target[row.source] = row.target
    assert all(abs(taken[one] - target[one]) <= 16 for one in taken if target[one] < 2 * sum(r["size"] for r in found if r.source == one))
    assert all(taken[one] == pytest.approx(target[one], rel=0.02, abs=16) for one in taken)


def test_empty_tables_and_silent_corpora(spark):
    df, _ = corpus(spark)
    assert source_mixing.mixing_report(df.limit(0)).count() == 0
    assert {row.taken for row in source_mixing.mixing_report(df.where("source = 'silent'")).collect()} == {0}
    repeated = df.limit(20).union(df.limit(20))
    assert source_mixing.mixing_report(repeated).count() == 40
    with pytest.raises(ValueError, match="positive"):
        source_mixing.mixing_report(df, [1, 0])
