from caremart.operators.cleaning import dedup_keep_first, drop_orphans, drop_required_nulls


def test_dedup_keeps_smallest_order_even_for_a_hot_key(spark):
    rows = [(i, 1 if i % 3 else i, f"v{i}") for i in range(300, 0, -1)]
    df = spark.createDataFrame(rows, "src_order long, k long, v string").repartition(7)
    got = {r.k: (r.src_order, r.v) for r in dedup_keep_first(df, "k").collect()}
    assert got[1] == (1, "v1")
    assert got[3] == (3, "v3")
    assert len(got) == 1 + 100


def test_dedup_treats_null_key_as_one_group(spark):
    df = spark.createDataFrame([(2, None, "b"), (1, None, "a"), (3, 5, "c")], "src_order long, k long, v string")
    got = sorted((r.k is None, r.v) for r in dedup_keep_first(df, "k").collect())
    assert got == [(False, "c"), (True, "a")]


def test_drop_required_nulls(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, 1.0), (3, "c", 2.0)], "id long, a string, b double")
    assert [r.id for r in drop_required_nulls(df, ["a", "b"]).collect()] == [3]


def test_drop_orphans_semi_join_with_repeated_parents(spark):
    parent = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    child = spark.createDataFrame([(10, 1), (11, 2), (12, 99), (13, None)], "cid long, pid long")
    assert sorted(r.cid for r in drop_orphans(child, "pid", parent, "id").collect()) == [10, 11]
