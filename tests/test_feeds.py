"""Branch feeds against a plain Python version over the same stored files."""

from __future__ import annotations

import datetime as dt
import tempfile

import duckdb
import pytest
from starmart.plans.feeds import ingest_feeds
from starmart.sources.tables import STAGING_SCHEMAS, TableStore

TABLES = {name: schema.names for name, schema in STAGING_SCHEMAS.items()}


def test_line_breaks_in_quotes_stay_and_one_bad_time_rejects_a_file(spark):
    # These files are made up for the test.
    head, good = "created_at,province,city,address,customer_id,id\n", "2026-01-01 00:00:00,P,C,\"Jl A,\n\"\"2\"\"\r\nb\",7,1\n"
    files = [
        ("a/customer_addresses_1.csv", head + "x,P,C,old,7,0\n"),
        ("a/customer_addresses_2.csv", "﻿" + head + good * 2),
        ("a/customer_addresses_3.csv", ""),
        ("b/customer_addresses_1.csv", head + good + "2026-02-30 00:00:00,P,C,A,7,2\n"),
        ("b/customers_raw_1.csv", "id,name\n1,n\n"),
        ("b/other_1.csv", head + good),
    ]
    rows = [(path, dt.datetime(2026, 1, 1), body) for path, body in files]
    store = TableStore(spark, tempfile.mkdtemp(prefix="starmart-feeds-"))
    report = ingest_feeds(spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, body string"), store)
    assert [r.address for r in report.appended.collect()] == ['Jl A,\n"2"\r\nb'] * 2
    assert {r.path: r.missing_columns for r in report.rejected.collect()} == {
        "b/customer_addresses_1.csv": [],
        "b/customers_raw_1.csv": ["created_at", "dob"],
    }
