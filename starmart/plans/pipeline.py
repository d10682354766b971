"""The nightly pipeline: ingest the newest drop, load the warehouse, refresh
the marts. Every stage finishes its writes before the next starts, and every
stage is safe to rerun, so a run stopped after any stage and started again
ends with the same tables as an uninterrupted run.

The warehouse load computes the new dimension versions first and keys both
facts to the dimension as it stands after this load. All outputs are
materialised and checked (NOT NULL, widths, unique keys, foreign keys) before
the first write; then the dimension is written, then the facts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.rules import PRICE_CLASSES, PRIORITIES
from starmart.operators.checks import ConstraintError, enforce
from starmart.operators.joins import rows_of_keys
from starmart.operators.keys import assign_keys, distinct_keys, max_key
from starmart.plans.ingest import ingest_latest_drop
from starmart.plans.marts import (
    UpsertResult,
    change_counts,
    defined_groups,
    priority_groups,
    sales_revenue,
    undefined_groups,
    upsert_priority_mart,
    upsert_sales_mart,
)
from starmart.plans.warehouse import (
    ADDRESS_WIDTH,
    DIM_KEY_ORDER,
    MODEL_WIDTH,
    NAME_WIDTH,
    REGION_WIDTH,
    SERVICE_TYPE_WIDTH,
    TICKET_WIDTH,
    VIN_WIDTH,
    candidates_by_step,
    customer_candidates,
    new_dimension_versions,
    plan_sales_load,
    plan_ticket_load,
    quarantined_candidates,
    typed_candidates,
    versions_by_step,
)
from starmart.sources.tables import (
    CUSTOMER_ADDRESSES,
    DIM_CUSTOMER,
    FACT_AFTER_SALES,
    FACT_SALES,
    MART_PRIORITY,
    MART_SALES,
    MART_SCHEMAS,
    MONTH_PARTITIONS,
    TableStore,
    conform,
    stored_copy,
)


DIM_LIMITS = {"name": NAME_WIDTH, "address": ADDRESS_WIDTH, "city": REGION_WIDTH, "province": REGION_WIDTH}


def write_quarantine(store: TableStore, name: str, rows: DataFrame, load: dt.datetime | str) -> int:
    """Store quarantined rows under their load time or batch label and return
    how many. A rerun of the same load replaces its own partition, also where it
    quarantines nothing. The count is observed while writing, not by a second pass."""
    seen = Observation(f"quarantine_{name}")
    label = load if isinstance(load, str) else load.strftime("%Y%m%dT%H%M%S")
    observed = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").parquet(store.path(f"quarantine/{name}/load_time={label}"))
    return int(seen.get.get("rows", 0))


@dataclass
class DimensionLoad:
    """New dimension versions (stored, keyed) and the typed candidates they
    came from (stored), so the quarantine reads the same copy."""

    new_versions: DataFrame
    candidates: DataFrame


def plan_dimension_load(
    dim: DataFrame, customers_raw: DataFrame, addresses: DataFrame, load_time: dt.datetime
) -> DimensionLoad:
    """Type the candidates once and key the versions new to ``dim``."""
    candidates = stored_copy(typed_candidates(customer_candidates(customers_raw, addresses)))
    new_dim = new_dimension_versions(customers_raw, addresses, dim, load_time, typed=candidates)
    return DimensionLoad(new_dim, candidates)


def load_dimension(
    store: TableStore, customers_raw: DataFrame, addresses: DataFrame, load_time: dt.datetime,
    batch: str | None = None,
) -> tuple[int, int]:
    """Append new customer versions to the stored dimension and quarantine
    rejected candidates; returns (versions added, candidates quarantined).
    With ``batch``, rows of an earlier try of the same batch are left out of
    the comparison and replaced."""
    stored = store.read("dim_customer", DIM_CUSTOMER, without_batch=batch)
    plan = plan_dimension_load(stored, customers_raw, addresses, load_time)
    added = enforce(plan.new_versions, "dim_customer", required=("src_customer_id", "name"), key="customer_sk",
                    limits=DIM_LIMITS)
    if added:
        store.append("dim_customer", plan.new_versions, batch=batch)
    quarantined = write_quarantine(store, "dim_customer", quarantined_candidates(plan.candidates), batch or load_time)
    return added, quarantined


def replay_dimension_loads(
    store: TableStore, customers_raw: DataFrame, staged: DataFrame, arrived: DataFrame, steps: DataFrame, batch: str,
    continued: bool = False,
) -> int:
    """Append the versions that a series of dimension loads would add, one
    load after each step of ``arrived``, without running them one by one;
    returns how many.

    ``staged`` holds the address records from before, ``steps`` the ``step``
    (from 1) and ``step_time`` of each load. A version belongs to the first step
    that sees it; keys follow the steps and, within one, the order of a single
    load. The cost does not depend on the number of steps. Rows of an earlier
    try of ``batch`` are replaced; rejected candidates are quarantined under it.

    With ``continued``, the same customers were loaded before, and ``staged`` holds
    only the address records that those loads did not see. Only customers with new
    records are then compared, with their own stored versions, and only
    candidates not seen before are quarantined."""
    stored = store.read("dim_customer", DIM_CUSTOMER, without_batch=batch)
    candidates = typed_candidates(candidates_by_step(customers_raw, staged, arrived, continued)).checkpoint(eager=True)
    known = rows_of_keys(stored, "src_customer_id", candidates.select("src_customer_id")) if continued else stored
    fresh = versions_by_step(candidates, known)
    keyed = assign_keys(fresh, "customer_sk", max_key(stored, "customer_sk"), order_by=["step", *DIM_KEY_ORDER])
    timed = keyed.join(F.broadcast(steps), "step").withColumn("dw_inserted_at", F.col("step_time"))
    new_versions = conform(timed, DIM_CUSTOMER).checkpoint(eager=True)
    added = enforce(new_versions, "dim_customer", required=("src_customer_id", "name"), key="customer_sk", limits=DIM_LIMITS)
    store.append("dim_customer", new_versions, batch=batch)
    write_quarantine(store, "dim_customer", quarantined_candidates(candidates), batch)
    return added


@dataclass
class TableReport:
    table_name: str
    loaded: int
    quarantined: int
    dropped: int


def load_warehouse(
    store: TableStore,
    customers_raw: DataFrame,
    addresses: DataFrame,
    sales_raw: DataFrame,
    after_sales_raw: DataFrame,
    load_time: dt.datetime,
) -> list[TableReport]:
    """Load the dimension, then both facts against the freshly loaded
    dimension; check every output before the first write."""
    dim = store.read("dim_customer", DIM_CUSTOMER)
    dimension = plan_dimension_load(dim, customers_raw, addresses, load_time)
    new_dim, candidates = dimension.new_versions, dimension.candidates
    dim_after = dim.unionByName(new_dim)

    stored_sales = store.read("fact_sales", FACT_SALES, with_month=True) if store.exists("fact_sales") else None
    stored_tickets = (
        store.read("fact_after_sales", FACT_AFTER_SALES, with_month=True) if store.exists("fact_after_sales") else None
    )
    sales = plan_sales_load(
        sales_raw, dim_after, stored_sales, load_time,
        max_key(stored_sales, "sales_sk") if stored_sales is not None else 0,
    )
    tickets = plan_ticket_load(
        after_sales_raw, dim_after, stored_tickets, load_time,
        max_key(stored_tickets, "after_sales_sk") if stored_tickets is not None else 0,
    )

    dim_added = enforce(new_dim, "dim_customer", required=("src_customer_id", "name"), key="customer_sk",
            limits=DIM_LIMITS)
    sales_added = enforce(sales.rows, "fact_sales", key="sales_sk",
            required=("customer_sk", "model", "invoice_date", "price", "dw_inserted_at"),
            limits={"vin": VIN_WIDTH, "model": MODEL_WIDTH})
    tickets_added = enforce(tickets.rows, "fact_after_sales", key="after_sales_sk",
            required=("customer_sk", "model", "service_date", "service_type", "dw_inserted_at"),
            limits={"service_ticket": TICKET_WIDTH, "vin": VIN_WIDTH, "model": MODEL_WIDTH,
                    "service_type": SERVICE_TYPE_WIDTH})
    keys = dim_after.select("customer_sk")
    known = distinct_keys(keys, "customer_sk")
    for name, rows in (("fact_sales", sales.rows), ("fact_after_sales", tickets.rows)):
        if distinct_keys(keys.unionByName(rows.select("customer_sk")), "customer_sk") > known:
            raise ConstraintError(f"{name}: customer_sk not in dim_customer")

    if dim_added:
        store.append("dim_customer", new_dim)
    if sales_added or not store.exists("fact_sales"):
        store.append("fact_sales", sales.rows)
    if tickets_added or not store.exists("fact_after_sales"):
        store.append("fact_after_sales", tickets.rows)

    dim_quarantined = write_quarantine(store, "dim_customer", quarantined_candidates(candidates), load_time)
    sales_quarantined = write_quarantine(store, "fact_sales", sales.quarantine, load_time)
    tickets_quarantined = write_quarantine(store, "fact_after_sales", tickets.quarantine, load_time)
    return [
        TableReport("dim_customer", dim_added, dim_quarantined, 0),
        TableReport("fact_sales", sales_added, sales_quarantined, sales.dropped.count()),
        TableReport("fact_after_sales", tickets_added, tickets_quarantined, tickets.dropped.count()),
    ]


@dataclass
class MartReport:
    mart_name: str
    inserted: int
    updated: int
    kept: int
    quarantined: int


def _store_upsert(
    store: TableStore, name: str, result: UpsertResult, stored: int, quarantined: int, months: Sequence[dt.date] | None
) -> MartReport:
    """Write an upserted mart, or only ``months`` of it; ``stored`` keys were there before."""
    flagged = result.flagged.checkpoint(eager=True)
    counts = change_counts(flagged).first()
    store.replace(name, flagged.drop("__state"), months)
    return MartReport(name, counts["inserted"], counts["updated"], stored - counts["updated"], quarantined)


def refresh_sales_mart(
    store: TableStore,
    facts: DataFrame,
    load_time: dt.datetime,
    grain: str = "day",
    months: Sequence[dt.date] | None = None,
) -> MartReport:
    """Band and sum the loaded sales, quarantine undefined classes, and
    upsert the rest into the revenue mart.

    With ``months``, ``facts`` are all sales of these months, and no other month
    of the mart is read or written.
    """
    name = "mart_sales_monthly"
    revenue = sales_revenue(facts, grain).checkpoint(eager=True)
    enforce(defined_groups(revenue), name, allowed={"class": PRICE_CLASSES})
    quarantined = write_quarantine(store, name, undefined_groups(revenue), load_time)
    result = upsert_sales_mart(store.read(name, MART_SALES, months=months), defined_groups(revenue))
    return _store_upsert(store, name, result, store.read(name, MART_SALES).count(), quarantined, months)


def refresh_priority_mart(
    store: TableStore, facts: DataFrame, dim: DataFrame, months: Sequence[dt.date] | None = None
) -> MartReport:
    """Count tickets per day, vehicle and customer, add the current profile
    and band, and upsert into the priority mart; ``months`` as for the revenue mart."""
    name = "mart_customer_priority"
    groups = priority_groups(facts, dim).checkpoint(eager=True)
    enforce(groups, name, allowed={"priority": PRIORITIES})
    result = upsert_priority_mart(store.read(name, MART_PRIORITY, months=months), groups)
    return _store_upsert(store, name, result, store.read(name, MART_PRIORITY).count(), 0, months)


def touched_months(store: TableStore, mart: str, fact: str, schema: StructType) -> list[dt.date] | None:
    """The months of ``mart`` that loads since its last refresh can change, or None for all.

    Those are the months of facts loaded since then, and for the priority mart
    also the months in which customers with a new version have services. Only
    the new batches are read, and two columns of the mart.
    """
    seen = store.noted_sources(mart)
    if seen is None:
        return None
    month = MONTH_PARTITIONS[fact][0]

    def new(table: str) -> list[str]:
        return [b for b in store.batches(table) if b not in seen.get(table, ())]

    touched = store.read(fact, schema, with_month=True, batches=new(fact)).select(F.col(month).alias("month"))
    if mart == "mart_customer_priority":
        moved = store.read("dim_customer", DIM_CUSTOMER, batches=new("dim_customer")).select("src_customer_id")
        served = store.read(mart, MART_PRIORITY).join(moved, "src_customer_id", "left_semi")
        touched = touched.unionByName(served.select(F.trunc("periode", "month").alias("month")))
    # The calendar bounds the number of months.
    return sorted(r.month for r in touched.where("month IS NOT NULL").distinct().collect())


def load_marts(store: TableStore, load_time: dt.datetime) -> list[MartReport]:
    """Refresh both marts from the warehouse.

    The first refresh computes every group. Later ones compute only the months
    that facts or customer versions loaded since can change, with the same marts
    as a full refresh. A mart written by other means is refreshed in full.
    Reported quarantined groups are those of the months computed.
    """
    reports = []
    for mart, fact, schema in (
        ("mart_sales_monthly", "fact_sales", FACT_SALES),
        ("mart_customer_priority", "fact_after_sales", FACT_AFTER_SALES),
    ):
        sources = {table: store.batches(table) for table in (fact, "dim_customer")}
        months = touched_months(store, mart, fact, schema)
        if months == []:
            reports.append(MartReport(mart, 0, 0, store.read(mart, MART_SCHEMAS[mart]).count(), 0))
            continue
        facts = store.read(fact, schema, months=months)
        if mart == "mart_sales_monthly":
            reports.append(refresh_sales_mart(store, facts, load_time, months=months))
        else:
            reports.append(refresh_priority_mart(store, facts, store.read("dim_customer", DIM_CUSTOMER), months))
        store.note_sources(mart, sources)
    return reports


@dataclass
class Staging:
    """The staged inputs that are not ingested by the pipeline itself."""

    customers_raw: DataFrame
    sales_raw: DataFrame
    after_sales_raw: DataFrame


def run_elt(store: TableStore, drop_files: DataFrame, staging: Staging, load_time: dt.datetime) -> dict[str, int]:
    """Ingest the newest drop per folder, load the warehouse, refresh the
    marts; returns each written table's row count after the run."""
    ingest_latest_drop(drop_files, store)
    load_warehouse(
        store,
        staging.customers_raw,
        store.read("customer_addresses", CUSTOMER_ADDRESSES),
        staging.sales_raw,
        staging.after_sales_raw,
        load_time,
    )
    load_marts(store, load_time)
    schemas = {
        "customer_addresses": CUSTOMER_ADDRESSES,
        "dim_customer": DIM_CUSTOMER,
        "fact_sales": FACT_SALES,
        "fact_after_sales": FACT_AFTER_SALES,
        "mart_sales_monthly": MART_SALES,
        "mart_customer_priority": MART_PRIORITY,
    }
    return {name: store.read(name, schema).count() for name, schema in schemas.items()}
