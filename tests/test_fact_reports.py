"""Arrival of revenue, service reminders and resent sales against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
import unicodedata
from collections import Counter, defaultdict

from conftest import bag
from starmart.plans import jobs
from starmart.plans.corrections import correct_sales, store_corrected_sales
from starmart.plans.reports import revenue_completeness, service_reminders
from starmart.sources.tables import DIM_CUSTOMER, FACT_AFTER_SALES, FACT_SALES, TableStore

DAY = dt.date(2025, 1, 1)


def _rows(spark, rows, schema):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _plain(vin):
    """Text without letter case and accents."""
    return vin and "".join(c for c in unicodedata.normalize("NFD", vin.lower()) if not unicodedata.combining(c))


def _sales(rnd, n):
    # Few vehicles, days and prices, so that many facts are copies of one sale.
    return [
        {
            "sales_sk": k,
            "vin": rnd.choice(["va", "Va", "VÁ", "va ", "vb", None]),
            "customer_sk": rnd.randrange(1, 7),
            "model": rnd.choice(["m", "M"]),
            "invoice_date": DAY + dt.timedelta(rnd.choice([0, 1, 40])),
            "price": rnd.choice([1, 2]),
            "transaction_date": rnd.choice([None, dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 31, 23), dt.datetime(2025, 3, 1)]),
        }
        for k in range(1, n + 1)
    ]


def _dim(spark):
    # Each customer has two versions.
    rows = [{"customer_sk": k, "src_customer_id": (k + 1) // 2, "name": f"n{k}", "address": None if k == 4 else f"a{k}"} for k in range(1, 7)]
    return rows, _rows(spark, rows, DIM_CUSTOMER)


def test_revenue_adds_up_by_month_of_arrival(spark):
    sales = _sales(random.Random(1), 200)
    count, total = Counter(), Counter()
    for s in sales:
        day, sent = s["invoice_date"], s["transaction_date"] or dt.datetime.min
        late = max(0, 12 * (sent.year - day.year) + sent.month - day.month)
        count[day.replace(day=1), late] += 1
        total[day.replace(day=1), late] += s["price"]
    want = Counter()
    for month, late in count:
        arrived = sum(t for (m, after), t in total.items() if m == month and after <= late)
        want[month, late, count[month, late], arrived, sum(t for (m, _), t in total.items() if m == month)] += 1
    assert bag(revenue_completeness(_rows(spark, sales, FACT_SALES)).collect()) == want


def test_reminders_name_the_customer_of_the_last_event(spark):
    rnd = random.Random(2)
    versions, dim = _dim(spark)
    customer = {d["customer_sk"]: d["src_customer_id"] for d in versions}
    vins = [f"v{i}á" for i in range(30)] + [None]
    spell = lambda v: v and rnd.choice([v, v.upper(), v.replace("á", "a")])
    day = lambda: DAY + dt.timedelta(rnd.randrange(12) * 30)
    sales = [{"vin": spell(rnd.choice(vins)), "customer_sk": rnd.randrange(1, 7), "invoice_date": day()} for _ in range(25)]
    tickets = [
        {"vin": spell(rnd.choice(vins)), "customer_sk": rnd.randrange(1, 7), "service_date": day(), "service_ticket": rnd.choice(["t", None])}
        for _ in range(60)
    ]
    as_of = DAY + dt.timedelta(300)
    events = defaultdict(list)
    for s in sales:
        events[_plain(s["vin"])].append((s["invoice_date"], 1, customer[s["customer_sk"]], s["vin"]))
    for t in tickets:
        if t["service_ticket"]:
            events[_plain(t["vin"])].append((t["service_date"], 0, customer[t["customer_sk"]], t["vin"]))
    want = Counter()
    for vehicle, seen in events.items():
        seen = [e for e in seen if e[0] <= as_of]
        if vehicle and seen and (as_of - max(seen)[0]).days >= 180:
            last, _, who, _ = max(seen)
            now = versions[2 * who - 1]
            want[min(e[3] for e in seen), last, (as_of - last).days, who, now["name"], now["address"]] += 1
    assert want
    for times in (1, 2):
        found = service_reminders(_rows(spark, sales * times, FACT_SALES), _rows(spark, tickets, FACT_AFTER_SALES), dim, as_of)
        assert bag(found.collect()) == want


def test_resent_sales_count_once(spark):
    sales = _sales(random.Random(3), 300)
    versions, dim = _dim(spark)
    customer = {d["customer_sk"]: d["src_customer_id"] for d in versions}
    best = {}
    for s in sales:
        rest = None if s["vin"] else (s["model"], s["price"], s["transaction_date"])
        key = _plain(s["vin"]), customer[s["customer_sk"]], s["invoice_date"], rest
        rank = s["transaction_date"] or dt.datetime.min, s["price"], -s["sales_sk"]
        best[key] = max(best.get(key, rank), rank)
    found = correct_sales(_rows(spark, sales, FACT_SALES), dim)
    kept = {r.sales_sk for r in found.kept.collect()}
    assert kept == {-rank[2] for rank in best.values()}
    assert {r.sales_sk for r in found.superseded.collect()} == {s["sales_sk"] for s in sales} - kept
    assert correct_sales(found.kept, dim).superseded.count() == 0


def test_corrected_sales_are_stored_beside_the_loaded_ones(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="starmart-resent-"))
    sales = _sales(random.Random(4), 80)
    store.append("fact_sales", _rows(spark, sales, FACT_SALES))
    store.append("dim_customer", _dim(spark)[1])
    months = store_corrected_sales(store).collect()
    corrected = store.read("fact_sales_corrected", FACT_SALES).collect()
    assert sum(r.sales for r in months) == len(corrected) and sum(r.total for r in months) == sum(r.price for r in corrected)
    assert sum(r.loaded_sales for r in months) == 80 == store.read("fact_sales", FACT_SALES).count()
    assert bag(store_corrected_sales(store).collect()) == bag(months)


def test_jobs_return_their_columns_and_totals(spark, data_root):
    folder = f"{data_root}/odd"
    resent = jobs.correct_resent_sales(spark, folder)
    assert resent.columns == ["periode", "loaded_sales", "loaded_total", "sales", "total"]
    loaded = {r.periode: (r.loaded_sales, r.loaded_total) for r in resent.collect()}
    arrived = defaultdict(int)
    for r in jobs.revenue_completeness(spark, folder).collect():
        arrived[r.periode] += r.sales
        assert r.month_total == loaded[r.periode][1]
    assert arrived == {month: n for month, (n, _) in loaded.items()}
    assert jobs.service_reminders(spark, folder).where("days_since < 180 OR vin IS NULL").count() == 0


def test_monthly_mart_takes_new_totals_and_keeps_other_keys(spark, data_root):
    folder = f"{data_root}/odd"
    key = lambda r: (r.periode, r["class"], _plain(r.model))
    found = jobs.monthly_mart_upsert(spark, folder).collect()
    mart = {key(r): r.total for r in found}
    assert len(mart) == len(found)
    new = {key(r): r.total for r in jobs.sales_sum_by_month(spark, folder).collect() if r["class"] != "UNDEFINED"}
    old = Counter()
    for r in spark.read.parquet(f"{folder}/mart_sales_prior.parquet").collect():
        old[r.periode.replace(day=1), r["class"], _plain(r.model)] += r.total
    assert mart == {**old, **new}
