"""Streaming ingest takes each accepted drop file once across restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from conftest import bag
from starmart.plans import pipeline
from starmart.plans.pipeline import load_dimension, replay_dimension_loads
from starmart.plans.warehouse import typed_candidates
from starmart.sources.tables import CUSTOMER_ADDRESSES, CUSTOMERS_RAW, DIM_CUSTOMER, TableStore
from starmart.streaming import ingest
from starmart.streaming.ingest import drop_stream, start_dimension_refresh, start_incremental_ingest

# Drop files and customers below are made up for the test.
HEADER = "id,customer_id,address,city,province,created_at\n"


def _drop(folder, name, lines, mtime):
    path = os.path.join(folder, "branch_a", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "".join(lines))
    os.utime(path, (mtime, mtime))


def _run(spark, folder, store, checkpoint):
    query = start_incremental_ingest(spark, folder, store, checkpoint)
    query.awaitTermination()
    assert query.exception() is None


def test_restart_takes_only_new_files(spark):
    root = tempfile.mkdtemp(prefix="starmart-stream-")
    folder, checkpoint = f"{root}/drops", f"{root}/checkpoint"
    store = TableStore(spark, f"{root}/warehouse")
    row = "{0},{0},Jl A,Kota,Prov,2026-01-0{0} 00:00:00\n"
    _drop(folder, "customer_address_20260102.csv", [row.format(1), row.format(1)], 1_700_000_000)
    _drop(folder, "customer_address_20260101.csv", [row.format(2)], 1_700_000_100)
    _drop(folder, "customer_address_20260103.csv", ["3,3,Jl,K,P,2026-02-30 00:00:00\n"], 1_700_000_200)
    _drop(folder, "notes.csv", [row.format(9)], 1_700_000_300)
    _run(spark, folder, store, checkpoint)
    first = sorted(tuple(r) for r in store.read("customer_addresses", CUSTOMER_ADDRESSES).collect())
    assert [r[0] for r in first] == ["1", "1", "2"]

    _run(spark, folder, store, checkpoint)
    assert store.read("customer_addresses", CUSTOMER_ADDRESSES).count() == 3

    # An older modification time than the files already taken still counts.
    _drop(folder, "customer_address_20251231.csv", [row.format(4)], 1_600_000_000)
    _run(spark, folder, store, checkpoint)
    ids = sorted(r["id"] for r in store.read("customer_addresses", CUSTOMER_ADDRESSES).collect())
    assert ids == ["1", "1", "2", "4"]
    rejected = [r["path"] for r in spark.read.parquet(store.path("rejected_drops")).collect()]
    assert len(rejected) == 1 and rejected[0].endswith("customer_address_20260103.csv")


def test_dimension_refresh_adds_a_version_per_changed_address(spark):
    root = tempfile.mkdtemp(prefix="starmart-refresh-")
    folder, checkpoint = f"{root}/drops", f"{root}/checkpoint"
    store = TableStore(spark, f"{root}/warehouse")
    customers = spark.createDataFrame(
        [("1", "Adi", "1990-01-02", "2025-01-01 00:00:00"), ("2", "Bayu", None, "2025-01-01 00:00:00")],
        "id string, name string, dob string, created_at string",
    )
    store.seed("customer_addresses", spark.createDataFrame([], CUSTOMER_ADDRESSES))
    store.seed("dim_customer", spark.createDataFrame([], DIM_CUSTOMER))
    # Written first but modified later: it must be the second step.
    _drop(folder, "customer_address_20260101.csv", ["2,1,Jalan Dua,Kota,Prov,2026-01-02 00:00:00\n"], 1_700_000_500)
    _drop(folder, "customer_address_20260102.csv", ["1,1,Jalan Satu,Kota,Prov,2026-01-01 00:00:00\n"], 1_700_000_000)

    def run():
        query = start_dimension_refresh(spark, folder, store, customers, checkpoint)
        query.awaitTermination()
        assert query.exception() is None

    run()
    dim = sorted((r.customer_sk, r.src_customer_id, r.address) for r in store.read("dim_customer", DIM_CUSTOMER).collect())
    # Step 1 loads both customers with the first file's address; step 2 adds
    # customer 1's second address as a new version with a higher key.
    assert dim == [(1, 1, "jl satu"), (2, 2, None), (3, 1, "jl dua")]
    run()
    assert store.read("dim_customer", DIM_CUSTOMER).count() == 3


@pytest.mark.parametrize("stop_at, written", [("customer_addresses", True), ("dim_customer", False), ("dim_customer", True)])
def test_a_batch_stopped_halfway_is_taken_up_again(spark, monkeypatch, stop_at, written):
    """A stop before or after a table of the batch is written loses and repeats nothing."""

    def refresh(root, stop):
        folder, store = f"{root}/drops", TableStore(spark, f"{root}/warehouse")
        people = [(str(i), f"Name {i}", None, "2025-01-01 00:00:00") for i in range(1, 6)]
        customers = spark.createDataFrame(people, "id string, name string, dob string, created_at string")
        store.seed("customer_addresses", spark.createDataFrame([], CUSTOMER_ADDRESSES))
        _drop(folder, "customer_address_20260101.csv", ["1,1,Jalan Satu,Kota,Prov,2026-01-01 00:00:00\n"], 1_700_000_000)
        _drop(folder, "customer_address_20260102.csv", ["2,1,Jalan Dua,Kota,Prov,2026-01-02 00:00:00\n"], 1_700_000_000)
        append = TableStore.append

        def stopping(self, name, df, batch=None):
            if written or not (stop and name == stop_at):
                append(self, name, df, batch)
            if stop and name == stop_at:
                raise RuntimeError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(TableStore, "append", stopping)
            query = start_dimension_refresh(spark, folder, store, customers, f"{root}/checkpoint")
            try:
                query.awaitTermination()
            except StreamingQueryException:
                assert stop
        start_dimension_refresh(spark, folder, store, customers, f"{root}/checkpoint").awaitTermination()
        return sorted((r.customer_sk, r.src_customer_id, r.address or "") for r in store.read("dim_customer", DIM_CUSTOMER).collect())

    whole = refresh(tempfile.mkdtemp(prefix="starmart-whole-"), False)
    assert len(whole) == 6
    assert refresh(tempfile.mkdtemp(prefix="starmart-stopped-"), True) == whole


def test_one_replay_equals_a_load_after_every_file(spark):
    """Repeated, late and shared addresses, junk and unknown customers, against loads one by one."""
    rnd = random.Random(4)
    people = [(str(i), f"Name {i % 7}" if i % 9 else None, None, "2025-01-01 00:00:00") for i in range(1, 30)]
    customers = spark.createDataFrame(people + people[:3] + [(None, "x", None, None)], CUSTOMERS_RAW)

    def records(count):
        made = [
            (str(k), rnd.choice(["77", None, *map(str, range(1, 20))]), f"Jalan {rnd.randrange(3)}", "Kota", None, f"2026-01-0{rnd.randrange(1, 4)} 00:00:00")
            for k in range(count)
        ]
        return made + made[:2]

    first, files = records(10), [records(12) for _ in range(4)]
    times = [dt.datetime(2026, 2, d) for d in range(1, 5)]
    stores = [TableStore(spark, tempfile.mkdtemp(prefix="starmart-replay-")) for _ in range(2)]
    for store in stores:
        store.seed("dim_customer", spark.createDataFrame([], DIM_CUSTOMER))
        load_dimension(store, customers.limit(5), spark.createDataFrame(first[:2], CUSTOMER_ADDRESSES), times[0])
    for k in range(4):
        staged = spark.createDataFrame(sum(files[: k + 1], first), CUSTOMER_ADDRESSES)
        load_dimension(stores[0], customers, staged, times[k])
    arrived = spark.createDataFrame([(*r, k) for k, f in enumerate(files, 1) for r in f], "id string, customer_id string, address string, city string, province string, created_at string, step int")
    steps = spark.createDataFrame(list(enumerate(times, 1)), "step int, step_time timestamp_ntz")
    replay_dimension_loads(stores[1], customers, spark.createDataFrame(first, arrived.drop("step").schema), arrived, steps, "files")
    want, found = (bag(store.read("dim_customer", DIM_CUSTOMER).collect()) for store in stores)
    assert found == want and len(want) > 30


def test_later_batches_load_only_new_addresses(spark, monkeypatch):
    """Batches of one file give the same dimension as one batch, and read no address twice."""

    def refresh(files_per_trigger):
        root = tempfile.mkdtemp(prefix="starmart-batches-")
        store = TableStore(spark, f"{root}/warehouse")
        people = [(str(i), f"Name {i}", None, "2025-01-01 00:00:00") for i in range(1, 6)] + [(None, "x", None, None)]
        staged = [(str(i), str(i), "Jalan Nol", "Kota", None, "2025-02-01 00:00:00") for i in (1, 2)]
        store.seed("customer_addresses", spark.createDataFrame(staged, CUSTOMER_ADDRESSES))
        for k, customer in enumerate((1, 3, 1, 2, 9)):
            line = f"{k},{customer},Jalan {k % 3},Kota,Prov,2026-01-02 00:00:00\n"
            _drop(f"{root}/drops", f"customer_address_2026010{k}.csv", [line], 1_700_000_000 + k)
        typed = []
        with monkeypatch.context() as patch:
            patch.setattr(ingest, "drop_stream", lambda s, folder: drop_stream(s, folder, files_per_trigger=files_per_trigger))
            patch.setattr(pipeline, "typed_candidates", lambda c: typed.append(c.count()) or typed_candidates(c))
            query = start_dimension_refresh(spark, f"{root}/drops", store, spark.createDataFrame(people, CUSTOMERS_RAW), f"{root}/checkpoint")
            query.awaitTermination()
        return bag(store.read("dim_customer", DIM_CUSTOMER).collect()), typed

    whole, _ = refresh(100)
    single, typed = refresh(1)
    assert single == whole and len(whole) == 9
    assert typed == [7, 1, 1, 1, 0]
