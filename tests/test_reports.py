"""Reports over the warehouse against plain Python, with late addresses, ties and repeated rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from conftest import bag
from starmart.plans import jobs
from starmart.plans.reports import revenue_by_region, service_retention
from starmart.sources.tables import DIM_CUSTOMER, FACT_AFTER_SALES, FACT_SALES

DAY = dt.date(2025, 1, 1)


def _rows(spark, rows, schema):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_revenue_follows_the_address_of_the_day(spark):
    rnd = random.Random(1)
    # Keys rise in any order of time: some addresses arrive late, some share a time or a day.
    times = [None] + [dt.datetime(2025, 1, d, h) for d in (1, 5, 5, 20, 50 - 25) for h in (0, 9)]
    dim = [
        {"customer_sk": k, "src_customer_id": rnd.randrange(12), "name": "n", "address_updated_at": rnd.choice(times), "province": rnd.choice(["A", "B", "C", None])}
        for k in range(1, 70)
    ]
    sales = [
        {"customer_sk": rnd.choice([1, rnd.randrange(1, 70)]), "invoice_date": DAY + dt.timedelta(rnd.randrange(-5, 45)), "price": rnd.randrange(100)}
        for _ in range(600)
    ]
    want = defaultdict(lambda: [0, 0])
    customer = {d["customer_sk"]: d["src_customer_id"] for d in dim}
    for s in sales:
        fits = [
            (d["address_updated_at"], d["customer_sk"], d["province"])
            for d in dim
            if d["src_customer_id"] == customer[s["customer_sk"]] and d["address_updated_at"] and d["address_updated_at"].date() <= s["invoice_date"]
        ]
        key = s["invoice_date"].replace(day=1), max(fits, key=lambda f: f[:2])[2] if fits else None
        want[key][0] += 1
        want[key][1] += s["price"]
    found = revenue_by_region(_rows(spark, sales, FACT_SALES), _rows(spark, dim, DIM_CUSTOMER))
    assert bag(found.collect()) == Counter((*k, *v) for k, v in want.items())


def test_retention_counts_vehicles_once(spark):
    rnd = random.Random(2)
    names = [f"vin{i}" for i in range(40)] + [None]
    spell = lambda v: v and rnd.choice([v, v.upper(), v.replace("i", "í")])
    days = lambda: DAY + dt.timedelta(rnd.randrange(150))
    sales = [(spell(rnd.choice(names)), days()) for _ in range(70)]
    tickets = [(spell(rnd.choice(names)), days(), rnd.choice(["t", "t", None])) for _ in range(400)]
    plain = lambda v: v.lower().replace("í", "i")
    sold, visits = {}, defaultdict(set)
    for vin, day in sales:
        if vin:
            sold[plain(vin)] = min(day, sold.get(plain(vin), day))
    for vin, day, code in tickets:
        if vin and code and plain(vin) in sold and day >= sold[plain(vin)]:
            start = sold[plain(vin)]
            visits[start.replace(day=1), 12 * (day.year - start.year) + day.month - start.month].add(plain(vin))
    cohort = Counter(day.replace(day=1) for day in sold.values())
    want = Counter((month, after, cohort[month], len(vins)) for (month, after), vins in visits.items())
    for times in (1, 2):
        facts = _rows(spark, [{"vin": v, "invoice_date": d} for v, d in sales * times], FACT_SALES)
        services = _rows(spark, [{"vin": v, "service_date": d, "service_ticket": t} for v, d, t in tickets * times], FACT_AFTER_SALES)
        assert bag(service_retention(facts, services).collect()) == want


def test_region_totals_equal_the_loaded_revenue(spark, data_root):
    folder = f"{data_root}/odd"
    total = sum(r.total for r in jobs.revenue_by_region_at_sale(spark, folder).collect())
    store = jobs._loaded_warehouse(spark, folder, "total")
    assert total == sum(r.price for r in store.read("fact_sales", FACT_SALES).collect())


def test_layers_keep_stored_tables_and_add_empty_ones(spark, data_root):
    found = jobs.create_layers(spark, f"{data_root}/odd").collect()
    rows = {(r.layer, r.table_name): r.rows for r in found}
    assert len(rows) == 9 and len(found) == len({(r.table_name, r.position) for r in found})
    assert rows["datawarehouse", "fact_sales"] == rows["datawarehouse", "fact_after_sales"] == 0
    for table, stored in (("customers_raw", "customers_raw"), ("dim_customer", "dim_customer_prior"), ("mart_sales_monthly", "mart_sales_prior")):
        assert {n for (_, t), n in rows.items() if t == table} == {spark.read.parquet(f"{data_root}/odd/{stored}.parquet").count()}
    facts = [(r.column_name, r.data_type) for r in sorted(found, key=lambda r: r.position) if r.table_name == "fact_sales"]
    assert facts == [(f.name, f.dataType.simpleString()) for f in FACT_SALES.fields]
    assert bag(jobs.create_layers(spark, f"{data_root}/odd").collect()) == bag(found)
