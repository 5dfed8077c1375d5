"""Key numbering, de-duplication, matching and join helpers on hand-written rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.keys import assign_keys, dedupe_by_priority, value_bucket
from tessera.operators.relational import (
    left_join_spread,
    null_safe_text_key,
    spread_null_key,
    substring_index,
)


def test_assign_keys_dense_and_partition_independent(spark):
    values = [17, 3, 99, 1 << 21, 5, (1 << 22) + 7, 42]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    want = {v: i + 1 for i, v in enumerate(sorted(values))}
    for parts in (1, 3, 7):
        keyed = assign_keys(df.repartition(parts), [F.col("v")], "k", value_bucket(F.col("v")), 0)
        assert {r.v: r.k for r in keyed.collect()} == want
    started = assign_keys(df, [F.col("v")], "k", value_bucket(F.col("v"), 4), 100)
    assert sorted(r.k for r in started.collect()) == list(range(101, 101 + len(values)))


def test_numbering_puts_few_rows_in_order_at_once(spark):
    sizes = spark.range(300_000).groupBy(value_bucket(F.col("id"))).count()
    assert sizes.agg(F.max("count")).first()[0] <= 100_000


def test_assign_keys_with_ties_broken_by_second_column(spark):
    rows = [(20240101, 2, "b"), (20240101, 1, None), (20240102, 0, "a"), (20240101, 1, "a")]
    df = spark.createDataFrame(rows, "d int, c int, dev string")
    keyed = assign_keys(df, [F.col("d"), F.col("c"), F.col("dev").asc_nulls_first()], "k", F.col("d"))
    got = [(r.d, r.c, r.dev) for r in keyed.orderBy("k").collect()]
    assert got == [(20240101, 1, None), (20240101, 1, "a"), (20240101, 2, "b"), (20240102, 0, "a")]


def test_dedupe_by_priority(spark):
    rows = [("k1", 1, 5), ("k1", 0, 9), ("k1", 0, 3), ("k2", 1, 1), (None, 0, 1), (None, 0, 2)]
    df = spark.createDataFrame(rows, "k string, prio int, pos int")
    kept = dedupe_by_priority(df, ["k"], [F.col("prio"), F.col("pos")])
    assert sorted((r.k or "", r.prio, r.pos) for r in kept.collect()) == [("", 0, 1), ("k1", 0, 3), ("k2", 1, 1)]


def test_substring_index_finds_lowest_entry(spark):
    # made-up restaurant names for the test
    master = spark.createDataFrame([(3, "The Blue Door Grill"), (1, "blue door"), (2, "")], "id int, name string")
    index = {r.substring: r.id for r in substring_index(master, "name", "id").collect()}
    assert index["blue door"] == 1
    assert index["door grill"] == 3
    assert index[""] == 1
    assert "bluedoor" not in index


def test_null_safe_text_key_distinguishes_null_from_text(spark):
    df = spark.createDataFrame([(None, "a"), ("null", "a"), (None, "a")], "x string, y string")
    keys = [r.k for r in df.select(null_safe_text_key(F.col("x"), F.col("y")).alias("k")).collect()]
    assert keys[0] == keys[2] and keys[0] != keys[1]


def test_spread_null_key_matches_nothing(spark):
    left = spark.createDataFrame([(1, None), (2, "u1"), (3, None)], "id long, user string")
    right = spark.createDataFrame([("u1", 7)], "user string, country int")
    joined = left_join_spread(left, right, "user", "id")
    assert sorted((r.id, r.country) for r in joined.collect()) == [(1, None), (2, 7), (3, None)]
    keys = {r.k for r in left.select(spread_null_key(F.col("user"), F.col("id")).alias("k")).collect()}
    assert len(keys) == 3
