"""The lookup join returns exactly what a plain join returns and deals out hot keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import bag
from starmart.operators import joins
from starmart.operators.joins import lookup_join
from starmart.plans import warehouse as W


def test_lookup_join_equals_plain_join(spark):
    left_rows = [(7, "a")] * 3000 + [(i % 50, "b") for i in range(3000)] + [(None, "c"), (999, "d")]
    left = spark.createDataFrame(left_rows, "k bigint, v string")
    right = spark.createDataFrame([(i, f"r{i}") for i in range(40)], "rk bigint, w string")
    for how in ("inner", "left"):
        want = bag(left.join(right, left.k == right.rk, how).collect())
        assert bag(lookup_join(left, right, "k", "rk", how).collect()) == want, how


def test_rows_of_one_key_go_to_several_tasks(spark):
    left = spark.range(20_000).select(F.lit(7).alias("k"), "id")
    right = spark.createDataFrame([(7, "x")], "rk int, w string").hint("merge")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = lookup_join(left, right, "k", "rk").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(sizes) >= 3 and max(r["count"] for r in sizes) < 12_000


def test_copied_lookup_rows_are_not_broadcast(spark):
    left = spark.range(1000).select(F.col("id").alias("k"))
    right = spark.range(100).select(F.col("id").alias("rk"))
    for how in ("inner", "left"):
        joined = lookup_join(left, right, "k", "rk", how)
        assert joined.count() == (100 if how == "inner" else 1000)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan, how


def test_fact_load_moves_only_staged_text_through_the_lookup(spark, monkeypatch):
    moved = []

    def recorded(left, *args, **options):
        moved.append(left.columns)
        return lookup_join(left, *args, **options)

    monkeypatch.setattr(W, "lookup_join", recorded)
    dim = spark.createDataFrame([(5, 1)], "customer_sk bigint, src_customer_id bigint")
    # Rows made up for the test: a good sale, one with a bad price, one of an unknown customer.
    rows = [("V1", " 01", "M", "2024-05-01", "1.000", None), ("V2", "1", "M", "2024-05-01", "x", None), ("V3", "9", "M", "2024-05-01", "1", None)]
    sales = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in W.SALES_COLUMNS))
    load = W.plan_sales_load(sales, dim, None, dt.datetime(2024, 6, 1))
    assert [(r.vin, r.customer_sk, r.price) for r in load.rows.collect()] == [("V1", 5, 1000)]
    assert [(r.vin, r.reasons) for r in load.quarantine.collect()] == [("V2", ["price_bad"])]
    assert [r.vin for r in load.dropped.collect()] == ["V3"]
    assert moved == [[*W.SALES_COLUMNS, "customer_key"]]


def test_facts_are_typed_after_the_lookup_in_a_large_dimension(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    dim = spark.createDataFrame([(5, 1), (6, 1)], "customer_sk bigint, src_customer_id bigint")
    # Rows made up for the test: a good sale, one with a bad price, one of an unknown customer.
    rows = [("V1", " 01", "M", "2024-05-01", "1.000", None), ("V2", "1", "M", "2024-05-01", "x", None), ("V3", "9", "M", "2024-05-01", "1", None)]
    sales = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in W.SALES_COLUMNS))
    accepted = W.accepted_sales(sales, dim)
    plan = accepted._jdf.queryExecution().optimizedPlan().toString()
    # The hash that deals out rows takes the staged text and is worked out once, not again in a filter.
    assert plan.count("xxhash64") == 1
    assert "invoice_date_bad" not in plan[plan.index("xxhash64"):].split("\n")[0]
    assert [(r.vin, r.customer_sk, r.price) for r in accepted.collect()] == [("V1", 6, 1000)]
    assert [(r.vin, r.reasons) for r in W.sales_quarantine(sales, dim).collect()] == [("V2", ["price_bad"])]


def test_fact_load_stores_staged_text_only_of_rows_that_do_not_load(spark, monkeypatch):
    stored = []

    def recorded(df):
        stored.append(df)
        return df

    monkeypatch.setattr(W, "stored_copy", recorded)
    dim = spark.createDataFrame([(5, 1)], "customer_sk bigint, src_customer_id bigint")
    # Rows made up for the test: a good sale, one with a bad price, one of an unknown customer, one without a readable one.
    good, bad, unknown, unreadable = [
        ("V1", " 01", "M", "2024-05-01", "1.000", None), ("V2", "1", "M", "2024-05-01", "x", "?"),
        ("V3", "9", "M", "2024-05-01", "1", None), ("V4", "n/a", "M", "2024-05-01", "1", None),
    ]
    sales = spark.createDataFrame([good, bad, unknown, unreadable], ", ".join(f"{c} string" for c in W.SALES_COLUMNS))
    load = W.plan_sales_load(sales, dim, None, dt.datetime(2024, 6, 1))
    assert [tuple(r) for r in load.quarantine.collect()] == [(*bad, ["created_at_bad", "price_bad"])]
    assert bag(load.dropped.collect()) == bag([unknown, unreadable])
    copy = {r.vin: tuple(r) for r in stored[0].select(*W.SALES_COLUMNS).collect()}
    assert copy == {"V1": ("V1", None, "M", None, None, None), "V2": bad, "V3": unknown, "V4": unreadable}
