"""Laws of the loads on the table set with odd rows (NULLs, repeated rows,
repeated keys): every staged fact row is loaded, quarantined or dropped;
mart groups add up to the facts; a second nightly run changes nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from conftest import bag
from starmart.plans import jobs
from starmart.plans import pipeline as P
from starmart.sources.tables import (
    CUSTOMER_ADDRESSES,
    DIM_CUSTOMER,
    FACT_AFTER_SALES,
    FACT_SALES,
    MART_PRIORITY,
    MART_SALES,
    TableStore,
    read_input,
)

LOAD_TIME = dt.datetime(2027, 1, 10, 1, 0)


def test_warehouse_report_accounts_for_every_staged_row(spark, data_root):
    folder = f"{data_root}/odd"
    report = {r.table_name: r for r in jobs.load_warehouse(spark, folder).collect()}
    for table, staged in (("fact_sales", "sales_raw"), ("fact_after_sales", "after_sales_raw")):
        r = report[table]
        assert r.loaded + r.quarantined + r.dropped == read_input(spark, folder, staged).count()
    assert report["dim_customer"].dropped == 0


def test_daily_groups_add_up_to_loaded_revenue(spark, data_root):
    folder = f"{data_root}/odd"
    daily = jobs.sales_sum_by_day(spark, folder).agg(F.sum("total")).first()[0]
    monthly = jobs.sales_sum_by_month(spark, folder).agg(F.sum("total")).first()[0]
    facts = jobs.load_fact_sales(spark, folder).agg(F.sum("price")).first()[0]
    assert daily == monthly == facts
    assert all(r.balanced for r in jobs.reconcile_mart_totals(spark, folder).collect())


def test_second_nightly_run_changes_nothing(spark, data_root):
    folder = f"{data_root}/odd"
    store = TableStore(spark, tempfile.mkdtemp(prefix="starmart-laws-"))
    store.seed("customer_addresses", read_input(spark, folder, "customer_addresses"))
    store.seed("dim_customer", read_input(spark, folder, "dim_customer_prior"))
    store.seed("mart_sales_monthly", read_input(spark, folder, "mart_sales_prior"), versioned=True)
    store.seed("mart_customer_priority", read_input(spark, folder, "mart_priority_prior"), versioned=True)
    staging = P.Staging(
        read_input(spark, folder, "customers_raw"),
        read_input(spark, folder, "sales_raw"),
        read_input(spark, folder, "after_sales_raw"),
    )
    drops = read_input(spark, folder, "address_drops")
    schemas = {
        "customer_addresses": CUSTOMER_ADDRESSES, "dim_customer": DIM_CUSTOMER, "fact_sales": FACT_SALES,
        "fact_after_sales": FACT_AFTER_SALES, "mart_sales_monthly": MART_SALES,
        "mart_customer_priority": MART_PRIORITY,
    }
    P.run_elt(store, drops, staging, LOAD_TIME)
    first = {n: bag(store.read(n, s).collect()) for n, s in schemas.items()}
    P.run_elt(store, drops, staging, LOAD_TIME + dt.timedelta(days=1))
    second = {n: bag(store.read(n, s).collect()) for n, s in schemas.items()}
    assert first == second
    keys = store.read("dim_customer", DIM_CUSTOMER).select("customer_sk")
    assert keys.count() == keys.distinct().count()
