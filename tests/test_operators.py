"""Operator cases, with explicit bucket columns where a result depends on partitioning."""

import random

import pytest
from pyspark.sql import functions as F

from clickloom.operators import folds, layout, ranking, relational, sequences, setops


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_union_keeps_repeats_and_intersection_is_distinct(spark):
    a = _df(spark, [(i,) for i in [1, 2, 3, 4]], "v int")
    b = _df(spark, [(i,) for i in [4, 5, 6, 7, 8]], "v int")
    assert sorted(r[0] for r in setops.union_all(a, b).collect()) == [1, 2, 3, 4, 4, 5, 6, 7, 8]
    assert [r[0] for r in setops.intersect_distinct(a, b).collect()] == [4]
    assert sorted(r[0] for r in setops.subtract_rows(a, b).collect()) == [1, 2, 3]


def test_subtract_is_null_safe_and_keeps_repeats_of_kept_rows(spark):
    a = _df(spark, [(v,) for v in [1, 1, 2, 2, None, 3]], "v int")
    b = _df(spark, [(v,) for v in [2, None]], "v int")
    assert sorted(r[0] for r in setops.subtract_rows(a, b).collect()) == [1, 1, 3]
    got = setops.intersect_distinct(a, b).collect()
    assert sorted((r[0] is None, r[0]) for r in got) == [(False, 2), (True, None)]


def test_inner_join_and_cogroup(spark):
    left = _df(spark, [(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    right = _df(spark, [(1, 4), (2, 5), (4, 6)], "k int, w int")
    assert sorted(tuple(r) for r in relational.inner_join(left, right, ["k"]).collect()) == [(1, "a", 4), (2, "b", 5)]
    got = {r["k"]: (r["left_values"], r["right_values"]) for r in relational.cogroup(left, right, "k", "v", "w").collect()}
    assert got == {1: (["a"], [4]), 2: (["b"], [5]), 3: (["c"], []), 4: ([], [6])}


def test_lookup_join_defaults_missing_keys(spark):
    df = _df(spark, [(1,), (2,), (3,)], "k int")
    table = _df(spark, [(1, 10), (3, 30)], "k int, v int")
    got = sorted(tuple(r) for r in relational.lookup_join(df, table, "k", "v", 1).collect())
    assert got == [(1, 10), (2, 1), (3, 30)]


def test_group_by_key_keeps_nulls_and_repeats(spark):
    df = _df(spark, [("a", v) for v in [1, 1, 2, 2, None, 3]], "k string, v int")
    assert relational.group_by_key(df, ["k"], "v").collect()[0]["values"] == [None, 1, 1, 2, 2, 3]
    pairs = _df(spark, [("a", 1), ("b", 5), ("a", 5), ("b", 2)], "k string, v int")
    assert {r[0]: r[1] for r in relational.group_by_key(pairs, ["k"], "v").collect()} == {"a": [1, 5], "b": [2, 5]}
    assert {r[0]: r[1] for r in relational.reduce_by_key(pairs, ["k"], "v").collect()} == {"a": 6, "b": 7}


def test_group_by_expression_first_letter(spark):
    words = _df(spark, [(w,) for w in "hello hive hadoop spark scala".split()], "w string")
    got = {r[0]: r[1] for r in relational.group_by_expr(words, F.substring("w", 1, 1), "w").collect()}
    assert got == {"h": ["hadoop", "hello", "hive"], "s": ["scala", "spark"]}


def test_mean_by_key(spark):
    df = _df(spark, [("a", 88), ("a", 91), ("a", 95), ("b", 95), ("b", 93), ("b", 98)], "k string, v int")
    got = {r["k"]: (r["total"], r["count"], r["mean"]) for r in relational.mean_by_key(df, ["k"], "v").collect()}
    assert got["a"][:2] == (274, 3) and got["a"][2] == pytest.approx(274 / 3)
    assert got["b"][:2] == (286, 3) and got["b"][2] == pytest.approx(286 / 3)


def test_count_reduce_and_observed_totals(spark):
    df = spark.range(1, 5).select(F.col("id").cast("int").alias("v"))
    assert relational.reduce_all(df, "v").collect()[0][0] == 10
    assert relational.count_rows(df).collect()[0][0] == 4
    assert relational.reduce_all(df.where("v > 10"), "v").collect()[0][0] is None
    observed, obs = relational.observed(df, "totals", total=F.sum("v"))
    assert observed.count() == 4
    assert obs.get["total"] == 10


def test_max_then_sum_by_key_per_bucket(spark):
    rows = [("a", 3, 0), ("a", 2, 0), ("c", 4, 0), ("b", 3, 1), ("c", 6, 1), ("c", 8, 1)]
    df = _df(spark, rows, "k string, v int, bucket int")
    got = {r[0]: r[1] for r in folds.max_then_sum_by_key(df, ["k"], "bucket", "v", 0).collect()}
    assert got == {"a": 3, "b": 3, "c": 12}
    neg = _df(spark, [("a", -5, 0), ("a", -2, 1)], "k string, v int, bucket int")
    assert folds.max_then_sum_by_key(neg, ["k"], "bucket", "v", 0).collect()[0][1] == 0


def test_fold_by_key_adds_zero_per_bucket_holding_key(spark):
    rows = [(k, 0) for k in "aaab"] + [(k, 1) for k in "bbba"]
    df = _df(spark, rows, "k string, bucket int").withColumn("v", F.lit(1))
    got = {r[0]: r[1] for r in folds.fold_by_key(df, ["k"], "bucket", "v", 3).collect()}
    assert got == {"a": 10, "b": 10}


def test_fold_all_counts_empty_buckets(spark):
    df = spark.range(1, 5).select(F.col("id").alias("v"), (F.col("id") % 8).cast("int").alias("bucket"))
    assert folds.fold_all(df, "bucket", 8, "v", 0).collect()[0][0] == 10
    assert folds.fold_all(df, "bucket", 8, "v", 10).collect()[0][0] == 100
    assert folds.fold_all(df.where("v > 9"), "bucket", 8, "v", 10).collect()[0][0] == 90


def test_partition_arrays_and_max(spark):
    df = _df(spark, [(1, 0), (2, 0), (3, 1), (4, 1)], "v int, bucket int")
    got = {r[0]: r[1] for r in layout.partition_arrays(spark, df, "bucket", 3, "v").collect()}
    assert got == {0: [1, 2], 1: [3, 4], 2: []}
    assert {r[0]: r[1] for r in layout.partition_max(df, "bucket", "v").collect()} == {0: 2, 1: 4}


def test_route_partitions_by_parity_whatever_the_count(spark):
    df = spark.range(-3, 4).select(F.col("id").cast("int").alias("k"))
    routed = layout.with_partition_id(layout.route_partitions(df, 2, F.when(F.col("k") % 2 != 0, 1).otherwise(0)))
    got = {r["k"]: r["partition_id"] for r in routed.collect()}
    assert got == {k: (1 if k % 2 else 0) for k in range(-3, 4)}


def test_coalesce_and_rebalance_keep_rows(spark):
    df = spark.range(0, 6, 1, 3)
    assert layout.coalesce_partitions(df, 2).rdd.getNumPartitions() == 2
    rebalanced = layout.rebalance(df, 2)
    assert rebalanced.rdd.getNumPartitions() == 2
    assert sorted(r[0] for r in rebalanced.collect()) == list(range(6))
    hashed = layout.with_partition_id(layout.hash_partition(spark.range(0, 100).select((F.col("id") % 7).alias("k")), 4, "k"))
    assert hashed.groupBy("k").agg(F.count_distinct("partition_id").alias("p")).where("p > 1").count() == 0


def test_top_n_per_group_never_shares_positions(spark):
    df = _df(spark, [("p", "a", 5), ("p", "b", 5), ("p", "c", 5), ("p", "d", 1), ("q", "x", 2)], "g string, i string, n int")
    got = sorted(tuple(r) for r in ranking.top_n_per_group(df, ["g"], [F.desc("n"), F.asc("i")], 2).collect())
    assert got == [("p", "a", 5, 1), ("p", "b", 5, 2), ("q", "x", 2, 1)]
    top = ranking.top_k(df, [F.asc("n"), F.asc("i")], 2).collect()
    assert [(r["i"], r["rank"]) for r in top] == [("d", 1), ("x", 2)]


def _brute_pairs(rows):
    by_group = {}
    for g, t, v in rows:
        by_group.setdefault(g, []).append((t, v))
    out = {}
    for seq in by_group.values():
        seq.sort()
        for (_, a), (_, b) in zip(seq, seq[1:]):
            out[(a, b)] = out.get((a, b), 0) + 1
    return out


def test_consecutive_pairs_match_a_brute_force_walk(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(6):
        n = 400 if g == 0 else rnd.randint(1, 12)
        for _ in range(n):
            hour = rnd.randint(0, 3)
            sec = rnd.randint(0, 5)
            rows.append((f"s{g}", f"2024-01-01 {hour:02d}:00:{sec:02d}", rnd.randint(1, 6)))
    rows += rows[:30]
    df = _df(spark, rows, "g string, t string, v long")
    got = {
        (r["from_value"], r["to_value"]): r["pairs"]
        for r in sequences.pair_totals(df, ["g"], "t", "v").collect()
    }
    assert got == _brute_pairs(rows)


def test_consecutive_pairs_on_one_row_groups_and_ties(spark):
    df = _df(spark, [("a", "t1", 3), ("b", "t1", 2), ("b", "t1", 1), ("b", "t1", 2)], "g string, t string, v long")
    pairs = sequences.pair_totals(df, ["g"], "t", "v")
    got = {(r["from_value"], r["to_value"]): r["pairs"] for r in pairs.collect()}
    assert got == {(1, 2): 1, (2, 2): 1}


def test_window_free_first_rows(spark):
    df = spark.range(1, 5).select(F.col("id").alias("v"))
    assert [r[0] for r in relational.first_rows(df, [F.col("v")], 2).collect()] == [1, 2]
    assert [r[0] for r in relational.first_rows(df, [F.desc("v")], 1).collect()] == [4]


def test_ordered_positions_match_a_brute_force_walk(spark):
    rnd = random.Random(11)
    rows = []
    for g in range(5):
        n = 300 if g == 0 else rnd.randint(1, 10)
        for _ in range(n):
            rows.append((f"s{g}", f"2024-01-01 {rnd.randint(0, 3):02d}:00:{rnd.randint(0, 4):02d}", rnd.randint(1, 4)))
    rows += rows[:25]
    df = _df(spark, rows, "g string, t string, v long")
    got = {(r["g"], r["t"], r["v"]): (r["position"], r["copies"]) for r in sequences.ordered_positions(df, ["g"], "t", "v").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        seq = sorted((t, v) for gg, t, v in rows if gg == g)
        for pos, (t, v) in enumerate(seq, start=1):
            first, copies = want.get((g, t, v), (pos, 0))
            want[(g, t, v)] = (first, copies + 1)
    assert got == want


def test_semi_join_keeps_rows_with_known_keys(spark):
    df = _df(spark, [(1, "a"), (2, "b"), (2, "c"), (3, "d")], "k int, v string")
    keys = _df(spark, [(2,), (2,), (3,)], "k int")
    assert sorted(tuple(r) for r in relational.semi_join(df, keys, "k").collect()) == [(2, "b"), (2, "c"), (3, "d")]


def test_pairs_from_counted_entries(spark):
    rows = [("a", "t1", 1), ("a", "t1", 1), ("a", "t2", 2), ("a", "t2", 3), ("a", "t2", 3), ("a", "t2", 3), ("b", "t9", 5)]
    df = _df(spark, rows, "g string, t string, v long")
    entries = sequences.value_entries(df, ["g"], "t", "v")
    pairs = sequences.pair_totals(df, ["g"], "t", "v", entries=entries)
    got = {(r["from_value"], r["to_value"]): r["pairs"] for r in pairs.collect()}
    assert got == _brute_pairs(rows) == {(1, 1): 1, (1, 2): 1, (2, 3): 1, (3, 3): 2}
