"""Surrogate keys are dense, follow the requested order and do not depend on
how the input is split; version ranks and current profiles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators.keys import assign_keys, latest_profile, version_rank


def _rows():
    # Small rows with NULLs first in the order, repeated leading values and
    # text compared by code point.
    return [
        (None, "b"), (None, "a"), ("1", None), ("1", "z"), ("1", "a"), ("10", "x"),
        ("2", "y"), ("é", "q"), ("Z", "q"), ("a", "q"),
    ]


def _expected(rows, start):
    def key(r):
        return tuple((0, "") if v is None else (1, v) for v in r)

    return {r: start + i + 1 for i, r in enumerate(sorted(rows, key=key))}


def test_ordered_keys_are_dense_and_partition_independent(spark):
    rows = _rows()
    want = _expected(rows, 100)
    for parts in (1, 3, 7):
        df = spark.createDataFrame(rows, "a string, b string").repartition(parts)
        keyed = assign_keys(df, "k", 100, order_by=["a", "b"], num_partitions=parts + 1)
        got = {(r["a"], r["b"]): r["k"] for r in keyed.collect()}
        assert got == want, parts


def test_unordered_keys_are_a_dense_range(spark):
    df = spark.range(0, 1000, numPartitions=9).withColumn("v", F.col("id") % 7)
    keys = sorted(r["k"] for r in assign_keys(df, "k", 5).collect())
    assert keys == list(range(6, 1006))


def test_empty_input_gives_no_keys(spark):
    df = spark.createDataFrame([], "a string")
    assert assign_keys(df, "k", 3, order_by=["a"]).count() == 0


def test_version_rank_and_latest_profile(spark):
    dim = spark.createDataFrame(
        [(1, 10, "A", "old"), (5, 10, "A2", None), (3, 20, "B", "b"), (2, 30, "C", "c1"), (9, 30, "C", "c2")],
        "customer_sk bigint, src_customer_id bigint, name string, address string",
    )
    ranks = {r["customer_sk"]: r["version_rank"] for r in version_rank(dim).collect()}
    assert ranks == {5: 1, 1: 2, 3: 1, 9: 1, 2: 2}
    prof = {r["src_customer_id"]: tuple(r)[1:] for r in latest_profile(dim).collect()}
    assert prof == {10: (5, "A2", None), 20: (3, "B", "b"), 30: (9, "C", "c2")}


def test_profile_and_repeats_of_an_empty_table(spark):
    from starmart.operators.checks import duplicate_summary, profile_columns

    empty = spark.createDataFrame([], "a string, b string")
    prof = sorted(tuple(r) for r in profile_columns(empty, "t").collect())
    assert prof == [("t", "a", 0, 0, 0, None, 0), ("t", "b", 0, 0, 0, None, 0)]
    assert tuple(duplicate_summary(empty, "t").first()) == ("t", 0, 0, 0)


def test_version_rank_spreads_a_hot_customer(spark):
    # One customer holds a third of all versions (made-up keys).
    rows = [(k, 1 if k % 3 == 0 else k) for k in range(1, 3001)]
    dim = spark.createDataFrame(rows, "customer_sk bigint, src_customer_id bigint")
    got = {r.customer_sk: r.version_rank for r in version_rank(dim, num_partitions=7).collect()}
    hot = sorted((k for k, c in rows if c == 1), reverse=True)
    assert [got[k] for k in hot] == list(range(1, len(hot) + 1))
    assert all(got[k] == 1 for k, c in rows if c != 1)


@pytest.mark.parametrize("setting", ["spark.sql.adaptive.enabled", "spark.sql.exchange.reuse"])
def test_numbers_stay_whole_without_plan_shortcuts(spark, setting):
    spark.conf.set(setting, "false")
    try:
        rows = spark.range(200_000).select(F.xxhash64("id").alias("customer_sk"), (F.col("id") % 70_000).alias("src_customer_id"))
        keys = assign_keys(rows, "key", order_by=["customer_sk"]).agg(F.count_distinct("key"), F.min("key"), F.max("key"))
        assert tuple(keys.first()) == (200_000, 1, 200_000)
        ranks = version_rank(rows).groupBy("version_rank").count().collect()
        assert {r.version_rank: r["count"] for r in ranks} == {1: 70_000, 2: 70_000, 3: 60_000}
    finally:
        spark.conf.unset(setting)


def test_distinct_keys_are_counted_across_bitmaps(spark):
    from starmart.operators.keys import distinct_keys

    keys = [0, 1, 1, 32_767, 32_768, 32_769, 70_000, 70_000, -5, None]
    assert distinct_keys(spark.createDataFrame([(k,) for k in keys], "k bigint"), "k") == 7
    assert distinct_keys(spark.createDataFrame([], "k bigint"), "k") == 0


def test_profile_counts_the_values_of_one_column_at_a_time(spark):
    from starmart.operators.checks import profile_columns

    df = spark.createDataFrame([("a", None), ("a", " "), ("bcd", "x")], "p string, q string")
    prof = profile_columns(df, "t")
    assert sorted(tuple(r) for r in prof.collect()) == [("t", "p", 3, 0, 0, 3, 2), ("t", "q", 3, 1, 1, 1, 2)]
    assert "Generate" not in prof._jdf.queryExecution().optimizedPlan().toString()
