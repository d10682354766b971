"""The nightly pipeline on the seed rows: golden tables, reruns that change
nothing, a second drop that moves a customer, and mart upserts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from conftest import bag
from starmart.plans import pipeline as P
from starmart.sources.seed import seed_rows
from starmart.sources.tables import (
    CUSTOMER_ADDRESSES,
    DIM_CUSTOMER,
    FACT_AFTER_SALES,
    FACT_SALES,
    MART_PRIORITY,
    MART_SALES,
    TableStore,
)

LOAD_TIME = dt.datetime(2026, 3, 2, 1, 0)
# Names, addresses and drop files below are made up for the test.
# The first drop: a byte-order mark, columns in another order, doubled quotes
# and a line break in a quoted field.
SEED_DROP = (
    "\ufeffcreated_at,id,customer_id,address,city,province\r\n"
    '2026-02-11 06:30:00,900,2,"Komplek Jalan Anggrek, blok ""C""",Medan,Sumatera Utara\r\n'
    '2026-02-11 06:31:00,901,5,"Jl. Rawa\n Pening/12",semarang,Jawa Tengah\r\n'
    "2026-02-11 06:32:00,902,1,Jalan Pahlawan 8,Surabaya,Jawa Timur\r\n"
)
SECOND_DROP = "id,customer_id,address,city,province,created_at\n903,1,Gang Mawar 3,Malang,Jawa Timur,2026-04-01 10:00:00\n"


def _files(spark, *bodies):
    rows = [
        (f"drops/customer_address_2026030{i + 1}.csv", dt.datetime(2026, 3, 1 + i), body)
        for i, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, body string")


def _staging(spark):
    return P.Staging(seed_rows(spark, "customers_raw"), seed_rows(spark, "sales_raw"), seed_rows(spark, "after_sales_raw"))


def _tables(store):
    schemas = {
        "customer_addresses": CUSTOMER_ADDRESSES, "dim_customer": DIM_CUSTOMER, "fact_sales": FACT_SALES,
        "fact_after_sales": FACT_AFTER_SALES, "mart_sales_monthly": MART_SALES,
        "mart_customer_priority": MART_PRIORITY,
    }
    return {n: bag(store.read(n, s).collect()) for n, s in schemas.items()}


@pytest.fixture(scope="module")
def golden(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="starmart-golden-"))
    counts = P.run_elt(store, _files(spark, SEED_DROP), _staging(spark), LOAD_TIME)
    return store, counts


def test_golden_dimension(spark, golden):
    store, counts = golden
    dim = store.read("dim_customer", DIM_CUSTOMER).orderBy("customer_sk").collect()
    got = [(r.customer_sk, r.src_customer_id, r.name, r.dob, r.address, r.city, r.province) for r in dim]
    assert got == [
        (1, 1, "Adi", dt.date(1997, 6, 5), "jl pahlawan 8", "SURABAYA", "JAWA TIMUR"),
        (2, 2, "Bayu", dt.date(2002, 2, 20), "komplek jl anggrek blok c", "MEDAN", "SUMATERA UTARA"),
        (3, 3, "Citra", dt.date(1981, 10, 17), None, None, None),
        (4, 4, "Dewi", dt.date(1994, 2, 16), None, None, None),
        (5, 5, "Eka", dt.date(1900, 1, 1), "jl rawa pening12", "SEMARANG", "JAWA TENGAH"),
        (6, 6, "PT Armada", None, None, None, None),
    ]
    assert counts["customer_addresses"] == 3


def test_golden_facts(spark, golden):
    store, _ = golden
    sales = store.read("fact_sales", FACT_SALES).collect()
    assert sorted(r.vin for r in sales) == ["VA100", "VA101", "VA102", "VA103", "VA104", "VA105"]
    assert sum(r.price for r in sales) == 1_500_000_001
    assert sorted(r.sales_sk for r in sales) == [1, 2, 3, 4, 5, 6]
    half = [r for r in sales if r.vin == "VA101"][0]
    assert half.transaction_date == dt.datetime(2024, 11, 5, 14, 25, 0, 500000)
    assert half.dw_inserted_at == LOAD_TIME
    assert store.read("fact_after_sales", FACT_AFTER_SALES).count() == 17


def test_golden_marts(spark, golden):
    store, _ = golden
    sales = {tuple(r) for r in store.read("mart_sales_monthly", MART_SALES).collect()}
    assert sales == {
        (dt.date(2024, 11, 5), "LOW", "TERRA", 100_000_000),
        (dt.date(2024, 11, 6), "LOW", "LUMEN", 250_000_000),
        (dt.date(2024, 11, 6), "MEDIUM", "LUMEN", 250_000_001),
        (dt.date(2024, 12, 1), "MEDIUM", "LUMEN", 400_000_000),
        (dt.date(2024, 12, 1), "HIGH", "OKTAN", 400_000_001),
    }
    prio = {tuple(r) for r in store.read("mart_customer_priority", MART_PRIORITY).collect()}
    assert prio == {
        (dt.date(2025, 2, 5), "VA100", 2, "Bayu", "komplek jl anggrek blok c", 1, "LOW"),
        (dt.date(2025, 2, 3), "VA101", 1, "Adi", "jl pahlawan 8", 5, "MED"),
        (dt.date(2025, 2, 4), "VA104", 4, "Dewi", None, 11, "HIGH"),
    }


def test_rerun_changes_nothing_and_second_drop_adds_a_version(spark, golden):
    store, _ = golden
    before = _tables(store)
    P.run_elt(store, _files(spark, SEED_DROP), _staging(spark), LOAD_TIME)
    assert _tables(store) == before

    # A write that was stopped left a version folder without its end marker.
    os.makedirs(f"{store.path('mart_sales_monthly')}/version=9")
    P.run_elt(store, _files(spark, SEED_DROP, SECOND_DROP), _staging(spark), LOAD_TIME)
    dim = store.read("dim_customer", DIM_CUSTOMER).where("src_customer_id = 1").collect()
    assert sorted((r.customer_sk, r.address) for r in dim) == [(1, "jl pahlawan 8"), (7, "gang mawar 3")]
    sales = store.read("fact_sales", FACT_SALES).where("vin = 'VA101'").collect()
    assert [r.customer_sk for r in sales] == [1]
    prio = store.read("mart_customer_priority", MART_PRIORITY).where("vin = 'VA101'").collect()
    assert [(r.customer_name, r.address, r.count_service) for r in prio] == [("Adi", "gang mawar 3", 5)]


def test_catalog_layers_name_all_tables_and_follow_the_store(spark, golden):
    from starmart.sources.catalog import create_layers

    store, _ = golden
    names = create_layers(spark, store)
    assert len(names) == 9
    assert spark.table("staging.sales_raw").count() == 0
    assert spark.table("datawarehouse.fact_sales").count() == store.read("fact_sales", FACT_SALES).count()

    mart = store.read("mart_sales_monthly", MART_SALES)
    rows = mart.count()
    assert spark.table("datamart.mart_sales_monthly").count() == rows
    store.replace("mart_sales_monthly", mart.unionAll(mart))
    store.append("sales_raw", seed_rows(spark, "sales_raw"))
    assert create_layers(spark, store) == names
    assert spark.table("datamart.mart_sales_monthly").count() == 2 * rows
    assert spark.table("staging.sales_raw").count() == seed_rows(spark, "sales_raw").count()


def test_new_files_show_in_the_next_read(spark):
    from starmart.sources.tables import read_input

    folder = tempfile.mkdtemp(prefix="starmart-inputs-")
    for rows in (10, 30):
        spark.range(rows).write.mode("overwrite").parquet(f"{folder}/later.parquet")
        assert read_input(spark, folder, "later").count() == rows
