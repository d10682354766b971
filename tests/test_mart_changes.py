"""Marts refreshed by month against full refreshes, and stops during a write. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from conftest import bag
from starmart.plans import pipeline as P
from starmart.sources.tables import (
    DIM_CUSTOMER,
    FACT_AFTER_SALES,
    FACT_SALES,
    MART_PRIORITY,
    MART_SALES,
    MART_SCHEMAS,
    TableStore,
)

LOAD_TIME = dt.datetime(2026, 3, 2, 1, 0)


def _rows(spark, rows, schema):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _day(rnd, months):
    return dt.date(2025, rnd.choice(months), rnd.randrange(1, 4))


def test_refresh_by_month_equals_full_refreshes(spark):
    rnd = random.Random(5)
    stores = [TableStore(spark, tempfile.mkdtemp(prefix="starmart-marts-")) for _ in range(2)]
    first = dt.date(2024, 1, 1)
    for store in stores:
        store.seed("mart_sales_monthly", spark.createDataFrame([(first, "LOW", "OLD", 5)], MART_SALES), versioned=True)
        # A stored group without facts keeps its address, whatever its customer's is now.
        stored = [(first, "V0", 1, "N", "old", 2, "LOW")]
        store.seed("mart_customer_priority", spark.createDataFrame(stored, MART_PRIORITY), versioned=True)
    key = 0
    for months, moved in (([1, 2, 3, 4], [1, 2, 3]), ([2], []), ([5], [3]), ([], [])):
        sales, tickets, dim = [], [], []
        for customer in moved:
            key += 1
            dim.append({"customer_sk": key, "src_customer_id": customer, "name": f"n{key}", "address": rnd.choice([None, f"a{key}"])})
        for _ in range(40 if months else 0):
            vin, who = rnd.choice(["va", "Va", "VÁ", "vb", None]), rnd.randrange(1, 4)
            model, price = rnd.choice(["Alfa", "ALFA", "beta"]), rnd.choice([1, 150_000_000, 300_000_000, 500_000_000])
            sales.append({"vin": vin, "customer_sk": who, "model": model, "invoice_date": _day(rnd, months), "price": price})
            tickets.append({"service_ticket": "t", "vin": vin, "customer_sk": who, "model": model, "service_date": _day(rnd, months)})
        before = stores[0].month_folders("mart_sales_monthly")
        for store in stores:
            for name, rows, schema in (("dim_customer", dim, DIM_CUSTOMER), ("fact_sales", sales, FACT_SALES), ("fact_after_sales", tickets, FACT_AFTER_SALES)):
                if rows:
                    store.append(name, _rows(spark, rows, schema))
        by_month = P.load_marts(stores[0], LOAD_TIME)
        full = [
            P.refresh_sales_mart(stores[1], stores[1].read("fact_sales", FACT_SALES), LOAD_TIME),
            P.refresh_priority_mart(stores[1], stores[1].read("fact_after_sales", FACT_AFTER_SALES), stores[1].read("dim_customer", DIM_CUSTOMER)),
        ]
        for name, schema in MART_SCHEMAS.items():
            assert bag(stores[0].read(name, schema).collect()) == bag(stores[1].read(name, schema).collect())
        assert [(r.inserted, r.updated + r.kept) for r in by_month] == [(r.inserted, r.updated + r.kept) for r in full]
        if len(months) < 2:
            after = stores[0].month_folders("mart_sales_monthly")
            changed = {m for m, folder in after.items() if before.get(m) != folder}
            assert changed == {f"2025-{m:02}-01" for m in months}


def test_refresh_reads_only_touched_months(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="starmart-marts-"))
    fact = {"customer_sk": 1, "model": "m", "price": 1}
    store.append("fact_sales", _rows(spark, [fact | {"invoice_date": dt.date(2025, m, 1)} for m in (1, 2, 3)], FACT_SALES))
    store.append("dim_customer", _rows(spark, [{"customer_sk": 1, "src_customer_id": 1, "name": "n"}], DIM_CUSTOMER))
    store.append("fact_after_sales", _rows(spark, [], FACT_AFTER_SALES))
    assert P.touched_months(store, "mart_sales_monthly", "fact_sales", FACT_SALES) is None
    P.load_marts(store, LOAD_TIME)
    store.append("fact_sales", _rows(spark, [fact | {"invoice_date": dt.date(2025, 2, 9)}], FACT_SALES))
    months = P.touched_months(store, "mart_sales_monthly", "fact_sales", FACT_SALES)
    assert months == [dt.date(2025, 2, 1)]
    plan = store.read("fact_sales", FACT_SALES, months=months)._jdf.queryExecution().executedPlan().toString()
    assert "2025-02-01" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_stopped_change_is_not_seen_and_its_restart_ends_the_same(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="starmart-marts-"))
    name, months = "mart_sales_monthly", [dt.date(2025, 2, 1)]
    row = lambda month, total: (dt.date(2025, month, 1), "LOW", "m", total)
    store.replace(name, spark.createDataFrame([row(1, 1), row(2, 2)], MART_SALES))
    store.replace(name, spark.createDataFrame([row(2, 3)], MART_SALES), months)
    os.remove(f"{store.path(name)}/changes=2/_SUCCESS")
    assert {tuple(r) for r in store.read(name, MART_SALES).collect()} == {row(1, 1), row(2, 2)}
    store.replace(name, spark.createDataFrame([row(2, 3)], MART_SALES), months)
    assert {tuple(r) for r in store.read(name, MART_SALES).collect()} == {row(1, 1), row(2, 3)}


def test_many_changes_end_in_a_whole_version(spark, monkeypatch):
    monkeypatch.setattr("starmart.sources.tables.MAX_CHANGES", 2)
    store = TableStore(spark, tempfile.mkdtemp(prefix="starmart-marts-"))
    name = "mart_sales_monthly"
    for total in range(4):
        months = [dt.date(2025, total % 2 + 1, 1)]
        store.replace(name, spark.createDataFrame([(months[0], "LOW", "m", total)], MART_SALES), months)
    assert {r.total for r in store.read(name, MART_SALES).collect()} == {2, 3}
    assert [leaf for _, leaf in store._versions(name)] == ["changes=1", "changes=2", "changes=3", "version=4"]
