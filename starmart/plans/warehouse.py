"""Warehouse loads: the customer dimension and the sales and service facts.

Each load is a lazy DataFrame plan built from staged text:

* customers are left-joined to their address records (the candidates),
  typed and checked in one projection; candidates that break a rule are
  quarantined with every reason, the rest become dimension versions, and only
  versions equal to no stored version get new surrogate keys;
* sales and tickets are typed and checked the same way and keyed to the
  current version of their customer (highest key per natural id). Rows of
  unknown customers are dropped, as the inner join always did, and counted.

Reruns add nothing: new versions are a set difference against the stored
dimension and new facts a multiset difference against the stored facts,
compared on natural ids so that a new customer version does not make old
facts look new.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.rules import (
    bad_value,
    birth_date_bad,
    clean_address,
    parse_birth_date,
    parse_id,
    parse_iso_date,
    parse_price,
    parse_time,
    sorted_reasons,
    strip_trailing_blanks,
    upper_region,
    width_over,
)
from starmart.operators.joins import lookup_join, rows_of_keys
from starmart.operators.keys import assign_keys, latest_versions, max_key
from starmart.sources.tables import DIM_CUSTOMER, FACT_AFTER_SALES, FACT_SALES, conform, stored_copy

# Column widths of the warehouse tables, in Unicode code points.
NAME_WIDTH = 100
ADDRESS_WIDTH = 255
REGION_WIDTH = 50
TICKET_WIDTH = 9
VIN_WIDTH = 17
MODEL_WIDTH = 30
SERVICE_TYPE_WIDTH = 2

CANDIDATE_COLUMNS = (
    "id", "name", "dob", "created_at",
    "address_id", "address", "city", "province", "address_created_at",
)

# Dimension attributes that tell versions apart, and the key order of new ones.
DIM_ATTRIBUTES = (
    "src_customer_id", "name", "dob", "address", "city", "province",
    "registration_date", "address_updated_at",
)
# The column of a typed candidate that each attribute comes from.
VERSION_SOURCES = {
    name: f"__{name}" if name in ("dob", "address", "city", "province") else name for name in DIM_ATTRIBUTES
}
DIM_KEY_ORDER = (
    "src_customer_id", "address_updated_at", "name", "dob", "address", "city",
    "province", "registration_date",
)

SALES_COLUMNS = ("vin", "customer_id", "model", "invoice_date", "price", "created_at")
TICKET_COLUMNS = (
    "service_ticket", "vin", "customer_id", "model", "service_date", "service_type", "created_at",
)

# Staged text that facts keep as it is.
FACT_TEXT = ("service_ticket", "vin", "model")


def load_time_literal(load_time: dt.datetime) -> Column:
    """The load time as a wall-clock ``timestamp_ntz`` literal, independent
    of the session and process time zones."""
    return F.lit(load_time.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


# ---------------------------------------------------------------- customers


def customer_candidates(customers_raw: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each staged customer paired with each of its address records, matched
    as exact text; customers without one are kept with NULL address columns.

    Customers with a NULL id can match nothing, so they bypass the join: in
    a left join they would all hash to one reducer, however many they are.
    """
    c = customers_raw.select("id", "name", "dob", "created_at")
    a = addresses.select(
        F.col("id").alias("address_id"),
        F.col("customer_id").alias("__customer_id"),
        "address",
        "city",
        "province",
        F.col("created_at").alias("address_created_at"),
    )
    keyed = c.where(F.col("id").isNotNull())
    joined = keyed.join(a, keyed["id"] == a["__customer_id"], "left").select(*CANDIDATE_COLUMNS)
    unkeyed = c.where(F.col("id").isNull()).select(
        "id", "name", "dob", "created_at",
        *[F.lit(None).cast("string").alias(n) for n in CANDIDATE_COLUMNS[4:]],
    )
    return joined.unionByName(unkeyed)


def typed_candidates(candidates: DataFrame) -> DataFrame:
    """Candidates with their dimension values and the reasons, if any, that
    keep them out of the dimension."""
    typed = candidates.withColumns(
        {
            "src_customer_id": parse_id("id"),
            "__dob": parse_birth_date("dob"),
            "__address": clean_address("address"),
            "__city": upper_region("city"),
            "__province": upper_region("province"),
            "registration_date": parse_time("created_at"),
            "address_updated_at": parse_time("address_created_at"),
        }
    )
    reasons = sorted_reasons(
        ("id_bad", F.col("src_customer_id").isNull()),
        ("name_null", F.col("name").isNull()),
        ("name_width", width_over("name", NAME_WIDTH)),
        ("dob_bad", birth_date_bad("dob", F.col("__dob"))),
        ("registration_bad", bad_value("created_at", F.col("registration_date"))),
        ("address_time_bad", bad_value("address_created_at", F.col("address_updated_at"))),
        ("address_width", width_over("__address", ADDRESS_WIDTH)),
        ("city_width", width_over("__city", REGION_WIDTH)),
        ("province_width", width_over("__province", REGION_WIDTH)),
    )
    return typed.withColumn("reasons", reasons)


def customer_quarantine(customers_raw: DataFrame, addresses: DataFrame) -> DataFrame:
    """Candidates the dimension load rejects, as stored, with every reason."""
    typed = typed_candidates(customer_candidates(customers_raw, addresses))
    return quarantined_candidates(typed)


def quarantined_candidates(typed: DataFrame) -> DataFrame:
    """Typed candidates with at least one reason, as stored, with reasons."""
    return typed.where(F.size("reasons") > 0).select(*CANDIDATE_COLUMNS, "reasons")


def accepted_versions(customers_raw: DataFrame, addresses: DataFrame) -> DataFrame:
    """Distinct accepted candidates as dimension attributes."""
    return versions_of(typed_candidates(customer_candidates(customers_raw, addresses)))


def versions_of(typed: DataFrame) -> DataFrame:
    """Distinct accepted typed candidates as dimension attributes."""
    return (
        typed.where(F.size("reasons") == 0)
        .select(*[F.col(source).alias(name) for name, source in VERSION_SOURCES.items()])
        .distinct()
    )


def new_dimension_versions(
    customers_raw: DataFrame,
    addresses: DataFrame,
    dim: DataFrame,
    load_time: dt.datetime,
    start_key: int | None = None,
    typed: DataFrame | None = None,
) -> DataFrame:
    """Accepted versions equal to no stored version (NULL equal to NULL),
    keyed above the stored maximum in :data:`DIM_KEY_ORDER`. ``typed`` may
    pass already typed candidates to reuse."""
    if typed is None:
        typed = typed_candidates(customer_candidates(customers_raw, addresses))
    fresh = versions_of(typed).subtract(dim.select(*DIM_ATTRIBUTES))
    start = max_key(dim, "customer_sk") if start_key is None else start_key
    keyed = assign_keys(fresh, "customer_sk", start, order_by=list(DIM_KEY_ORDER))
    return conform(keyed.withColumn("dw_inserted_at", load_time_literal(load_time)), DIM_CUSTOMER)


def candidates_by_step(
    customers_raw: DataFrame, staged: DataFrame, arrived: DataFrame, paired_only: bool = False
) -> DataFrame:
    """The candidates of a series of loads, each with the ``step`` of the first load that sees it.

    ``arrived`` holds the address records that each step adds to ``staged``. A
    customer pairs with an address from the step on that brings it. It stands
    without an address in the first load only: later loads see no more such
    customers, and their versions are stored by then. ``paired_only`` leaves them
    out, for a series that follows such a load.
    """
    a = staged.withColumn("step", F.lit(1)).unionByName(arrived.select(*staged.columns, "step")).select(
        F.col("customer_id").alias("__customer_id"), F.col("id").alias("address_id"), "address", "city", "province",
        F.col("created_at").alias("address_created_at"), "step",
    )
    c = customers_raw.select("id", "name", "dob", "created_at")
    if paired_only:
        c = rows_of_keys(c, "id", a.select("__customer_id"))
    paired = c.join(a, c["id"] == a["__customer_id"]).select(*CANDIDATE_COLUMNS, "step")
    if paired_only:
        return paired
    early = a.where("step = 1").select("__customer_id").distinct()
    alone = c.where(F.col("id").isNotNull()).join(early, c["id"] == early["__customer_id"], "left_anti")
    alone = alone.unionByName(c.where(F.col("id").isNull()))
    return paired.unionByName(
        alone.select("*", *[F.lit(None).cast("string").alias(n) for n in CANDIDATE_COLUMNS[4:]], F.lit(1).alias("step"))
    )


def versions_by_step(typed: DataFrame, dim: DataFrame) -> DataFrame:
    """The accepted versions that ``dim`` lacks, each once, with the first ``step`` that sees it.

    Stored versions count as step 0, so one aggregate, in which NULL equals
    NULL, tells new versions from stored ones.
    """
    accepted = typed.where(F.size("reasons") == 0).select(*[F.col(s).alias(n) for n, s in VERSION_SOURCES.items()], "step")
    every = accepted.unionByName(dim.select(*DIM_ATTRIBUTES, F.lit(0).alias("step")))
    return every.groupBy(*DIM_ATTRIBUTES).agg(F.min("step").alias("step")).where("step > 0")


# ------------------------------------------------------------------- facts


def with_customer_key(staged: DataFrame) -> DataFrame:
    """Staged facts with the natural id of their customer, NULL where it is unreadable."""
    return staged.withColumn("customer_key", parse_id("customer_id"))


def typed_sales(sales_raw: DataFrame) -> DataFrame:
    """Staged sales with typed values and the reasons that reject them."""
    return type_sales(with_customer_key(sales_raw.select(*SALES_COLUMNS)))


def type_sales(sales: DataFrame) -> DataFrame:
    """Add typed values and rejection reasons to staged sales; other columns stay."""
    typed = sales.withColumns(
        {
            "__invoice_date": parse_iso_date("invoice_date"),
            "__price": parse_price("price"),
            "transaction_date": parse_time("created_at"),
        }
    )
    reasons = sorted_reasons(
        ("vin_width", width_over("vin", VIN_WIDTH)),
        ("model_null", F.col("model").isNull()),
        ("model_width", width_over("model", MODEL_WIDTH)),
        ("invoice_date_null", F.col("invoice_date").isNull()),
        ("invoice_date_bad", bad_value("invoice_date", F.col("__invoice_date"))),
        ("price_null", F.col("price").isNull()),
        ("price_bad", bad_value("price", F.col("__price"))),
        ("created_at_bad", bad_value("created_at", F.col("transaction_date"))),
    )
    return typed.withColumn("reasons", reasons)


def typed_tickets(after_sales_raw: DataFrame) -> DataFrame:
    """Staged service tickets with typed values and rejection reasons."""
    return type_tickets(with_customer_key(after_sales_raw.select(*TICKET_COLUMNS)))


def type_tickets(tickets: DataFrame) -> DataFrame:
    """Add typed values and rejection reasons to staged tickets; other columns stay."""
    typed = tickets.withColumns(
        {
            "__service_date": parse_iso_date("service_date"),
            "__service_type": strip_trailing_blanks("service_type"),
            "transaction_date": parse_time("created_at"),
        }
    )
    reasons = sorted_reasons(
        ("ticket_width", width_over("service_ticket", TICKET_WIDTH)),
        ("vin_width", width_over("vin", VIN_WIDTH)),
        ("model_null", F.col("model").isNull()),
        ("model_width", width_over("model", MODEL_WIDTH)),
        ("service_date_null", F.col("service_date").isNull()),
        ("service_date_bad", bad_value("service_date", F.col("__service_date"))),
        ("service_type_null", F.col("service_type").isNull()),
        ("service_type_width", width_over("__service_type", SERVICE_TYPE_WIDTH)),
        ("created_at_bad", bad_value("created_at", F.col("transaction_date"))),
    )
    return typed.withColumn("reasons", reasons)


def key_to_latest(typed: DataFrame, dim: DataFrame, id_col: str = "customer_key") -> DataFrame:
    """Inner join to the current version of each customer; rows whose id is
    NULL, unreadable or unknown drop out. Adds ``customer_sk`` and
    ``src_customer_id``."""
    latest = latest_versions(dim).withColumnRenamed("src_customer_id", "__src_id")
    joined = lookup_join(typed, latest, id_col, "__src_id", "inner", at_most=dim.count())
    return joined.withColumnRenamed("__src_id", "src_customer_id")


def key_to_all_versions(typed: DataFrame, dim: DataFrame, id_col: str = "customer_key") -> DataFrame:
    """Inner join to every stored version of each customer (one row per
    version), as a plain natural-key lookup gives."""
    versions = dim.select(F.col("src_customer_id").alias("__src_id"), "customer_sk")
    return typed.join(versions, typed[id_col] == versions["__src_id"], "inner").drop("__src_id")


SALES_BUSINESS = ("vin", "src_customer_id", "model", "invoice_date", "price", "transaction_date")
TICKET_BUSINESS = (
    "service_ticket", "vin", "src_customer_id", "model", "service_date", "service_type",
    "transaction_date",
)


def _sales_values(matched: DataFrame) -> DataFrame:
    return matched.select(
        "vin",
        "src_customer_id",
        "customer_sk",
        "model",
        F.col("__invoice_date").alias("invoice_date"),
        F.col("__price").alias("price"),
        "transaction_date",
    )


def _ticket_values(matched: DataFrame) -> DataFrame:
    return matched.select(
        "service_ticket",
        "vin",
        "src_customer_id",
        "customer_sk",
        "model",
        F.col("__service_date").alias("service_date"),
        F.col("__service_type").alias("service_type"),
        "transaction_date",
    )


@dataclass
class FactLoad:
    """A planned fact load: the keyed rows to append, the quarantined rows
    of known customers (as staged, with reasons) and the staged rows whose
    customer matched no dimension row. All three read one stored copy of the
    typed staging rows, so the text rules run once per load."""

    rows: DataFrame
    quarantine: DataFrame
    dropped: DataFrame


def _in_months(stored: DataFrame, incoming: DataFrame, date_column: str) -> DataFrame:
    """Stored facts restricted to the months of ``incoming``.

    ``stored`` carries its month partition column. The calendar bounds the
    months (four-digit years have 120,000), so they are broadcast, and Spark
    reads only the files of those partitions.
    """
    month = [c for c in stored.columns if c.endswith("_month")]
    if not month:
        return stored
    months = incoming.select(F.trunc(date_column, "month").alias(month[0])).distinct()
    return stored.join(F.broadcast(months), month[0], "left_semi").drop(month[0])


def _plan_fact_load(
    staged: DataFrame,
    raw_columns: tuple[str, ...],
    add_types,
    values,
    business: tuple[str, ...],
    key: str,
    schema,
    dim: DataFrame,
    stored: DataFrame | None,
    load_time: dt.datetime,
    start_key: int,
    date_column: str,
) -> FactLoad:
    latest, versions = latest_versions(dim), dim.count()
    lookup = latest.withColumnRenamed("src_customer_id", "__src_id")
    # Left join: rows of unknown customers stay, with a NULL key, so the
    # dropped rows come from the same stored copy as the loaded ones. Rows
    # whose id is NULL or unreadable skip the join instead of all hashing to
    # one reducer. Values are typed after the join, so it moves only the text.
    keyed = with_customer_key(staged.select(*raw_columns))
    readable = keyed.where(F.col("customer_key").isNotNull())
    looked_up = lookup_join(readable, lookup, "customer_key", "__src_id", "left", at_most=versions).drop("__src_id")
    unreadable = keyed.where(F.col("customer_key").isNull()).withColumn(
        "customer_sk", F.lit(None).cast("bigint")
    )
    known = F.col("customer_sk").isNotNull()
    typed = add_types(looked_up.unionByName(unreadable)).withColumn("src_customer_id", F.when(known, F.col("customer_key")))
    # Rows that load go on with their typed values; only the others are given back as staged.
    loads = known & (F.size("reasons") == 0)
    looked_up = stored_copy(typed.withColumns({c: F.when(~loads, F.col(c)) for c in raw_columns if c not in FACT_TEXT}))
    matched = looked_up.where(known)
    quarantine = matched.where(F.size("reasons") > 0).select(*raw_columns, "reasons")
    dropped = looked_up.where(~known).select(*raw_columns)
    accepted = values(matched.where(F.size("reasons") == 0))
    if stored is not None:
        # Multiset difference on business columns with customers compared by
        # natural id: a rerun adds nothing, real repeats stay repeated, and a
        # new customer version does not make stored facts look new. Only the
        # stored months that incoming rows fall in can hold copies of them.
        ids = dim.select(F.col("customer_sk").alias("__sk"), "src_customer_id")
        seen = lookup_join(_in_months(stored, accepted, date_column), ids, "customer_sk", "__sk", at_most=versions)
        extra = accepted.select(*business).exceptAll(seen.select(*business))
        accepted = lookup_join(extra, lookup, "src_customer_id", "__src_id", at_most=versions)
    rows = conform(
        accepted.withColumns({"dw_inserted_at": load_time_literal(load_time), key: F.lit(None)}), schema
    ).drop(key)
    return FactLoad(conform(assign_keys(rows, key, start_key), schema), quarantine, dropped)


def plan_sales_load(
    sales_raw: DataFrame,
    dim: DataFrame,
    stored: DataFrame | None,
    load_time: dt.datetime,
    start_key: int = 0,
) -> FactLoad:
    """Plan a sales fact load keyed to the current versions of ``dim``."""
    return _plan_fact_load(
        sales_raw, SALES_COLUMNS, type_sales, _sales_values, SALES_BUSINESS, "sales_sk",
        FACT_SALES, dim, stored, load_time, start_key, "invoice_date",
    )


def plan_ticket_load(
    after_sales_raw: DataFrame,
    dim: DataFrame,
    stored: DataFrame | None,
    load_time: dt.datetime,
    start_key: int = 0,
) -> FactLoad:
    """Plan a service fact load keyed to the current versions of ``dim``."""
    return _plan_fact_load(
        after_sales_raw, TICKET_COLUMNS, type_tickets, _ticket_values, TICKET_BUSINESS,
        "after_sales_sk", FACT_AFTER_SALES, dim, stored, load_time, start_key, "service_date",
    )


def known_sales(sales_raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged sales of known customers, typed and keyed to current versions.

    Values are typed after the lookup. Typed before it, every value would be
    worked out again for each use that the lookup makes of the row.
    """
    return type_sales(key_to_latest(with_customer_key(sales_raw.select(*SALES_COLUMNS)), dim))


def known_tickets(after_sales_raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged service tickets of known customers, typed and keyed like :func:`known_sales`."""
    return type_tickets(key_to_latest(with_customer_key(after_sales_raw.select(*TICKET_COLUMNS)), dim))


def accepted_sales(sales_raw: DataFrame, dim: DataFrame) -> DataFrame:
    """The sales a load would accept, keyed to current versions, without
    surrogate keys: for aggregates that need no stored copy."""
    matched = known_sales(sales_raw, dim)
    return _sales_values(matched.where(F.size("reasons") == 0)).drop("src_customer_id")


def accepted_tickets(after_sales_raw: DataFrame, dim: DataFrame) -> DataFrame:
    """The service tickets a load would accept, keyed to current versions,
    without surrogate keys."""
    matched = known_tickets(after_sales_raw, dim)
    return _ticket_values(matched.where(F.size("reasons") == 0)).drop("src_customer_id")


def sales_quarantine(sales_raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged sales of known customers that the load rejects, with reasons."""
    matched = known_sales(sales_raw, dim)
    return matched.where(F.size("reasons") > 0).select(*SALES_COLUMNS, "reasons")


def ticket_quarantine(after_sales_raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged tickets of known customers that the load rejects, with reasons."""
    matched = known_tickets(after_sales_raw, dim)
    return matched.where(F.size("reasons") > 0).select(*TICKET_COLUMNS, "reasons")
