"""Runnable jobs over a folder of input tables (``<folder>/<name>.parquet``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that
load or refresh tables write into a fresh warehouse folder under the
session's shared folder (``spark.checkpoint.dir``), seeded from the stored
tables of earlier runs, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import rules as R
from starmart.operators import checks as C
from starmart.operators.keys import assign_keys, latest_profile as _latest_profile, max_key
from starmart.operators.keys import version_rank as _version_rank
from starmart.plans import marts as M
from starmart.plans import pipeline as P
from starmart.plans import reports
from starmart.plans import warehouse as W
from starmart.plans.corrections import store_corrected_sales
from starmart.plans.feeds import ingest_feeds
from starmart.plans.ingest import ingest_latest_drop as _ingest_latest
from starmart.sources import drops as D
from starmart.sources.catalog import create_layers as _create_layers
from starmart.sources.catalog import describe_layers
from starmart.sources.seed import seed_rows
from starmart.sources.tables import (
    CUSTOMER_ADDRESSES,
    CUSTOMERS_RAW,
    DIM_CUSTOMER,
    FACT_AFTER_SALES,
    FACT_SALES,
    MART_PRIORITY,
    MART_SALES,
    STAGING_SCHEMAS,
    TableStore,
    new_run_dir,
    read_input,
)

# Load time stamped on rows written by the jobs (``dw_inserted_at``).
LOAD_TIME = dt.datetime(2027, 1, 10, 1, 0, 0)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_input(spark, tables_dir, name)


def _fresh_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label))


# ------------------------------------------------------------- value rules


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged address times typed by the time rule, with a ``bad`` flag."""
    a = _t(spark, tables_dir, "customer_addresses")
    typed = a.select("id", "created_at", R.parse_time("created_at").alias("created_ts"))
    return typed.withColumn("bad", R.bad_value("created_at", F.col("created_ts")))


def normalize_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixed-shape birth dates as dates, flagging known shapes naming no day."""
    c = _t(spark, tables_dir, "customers_raw")
    typed = c.select("id", "dob", R.parse_birth_date("dob").alias("dob_date"))
    return typed.withColumn("bad", R.birth_date_bad("dob", F.col("dob_date")))


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dotted prices as whole numbers, flagging text that is not a number."""
    s = _t(spark, tables_dir, "sales_raw")
    typed = s.select("price", R.parse_price("price").alias("price_value"))
    return typed.withColumn("bad", R.bad_value("price", F.col("price_value")))


def normalize_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street addresses cleaned by the address rule."""
    a = _t(spark, tables_dir, "customer_addresses")
    return a.select("id", "address", R.clean_address("address").alias("address_clean"))


def normalize_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and province upper-cased."""
    a = _t(spark, tables_dir, "customer_addresses")
    return a.select(
        "id", "city", "province",
        R.upper_region("city").alias("city_upper"),
        R.upper_region("province").alias("province_upper"),
    )


def price_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged sale banded by its cleaned price."""
    s = _t(spark, tables_dir, "sales_raw")
    typed = s.select("price", R.parse_price("price").alias("price_value"))
    return typed.withColumn("class", R.price_class("price_value"))


def service_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per staged (service_date, vin, customer_id), exact text, banded."""
    t = _t(spark, tables_dir, "after_sales_raw")
    counted = t.groupBy("service_date", "vin", "customer_id").agg(
        F.count("service_ticket").alias("count_service")
    )
    return counted.withColumn("priority", R.service_priority("count_service"))


def cast_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged tickets typed to the service fact's columns, with the columns
    whose text did not convert."""
    t = _t(spark, tables_dir, "after_sales_raw")
    typed = t.select(
        "service_ticket", "vin", "model",
        R.parse_iso_date("service_date").alias("service_date"),
        R.strip_trailing_blanks("service_type").alias("service_type"),
        R.parse_id("customer_id").alias("customer_key"),
        R.parse_time("created_at").alias("transaction_date"),
        F.col("service_date").alias("__service_date"),
        F.col("customer_id").alias("__customer_id"),
        F.col("created_at").alias("__created_at"),
    )
    bad = R.sorted_reasons(
        ("customer_key", R.bad_value("__customer_id", F.col("customer_key"))),
        ("service_date", R.bad_value("__service_date", F.col("service_date"))),
        ("transaction_date", R.bad_value("__created_at", F.col("transaction_date"))),
    )
    return typed.select(
        "service_ticket", "vin", "model", "service_date", "service_type", "customer_key",
        "transaction_date", bad.alias("bad_columns"),
    )


def canonical_model_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model groups (case and accents ignored) with their display spelling,
    number of spellings and rows, over sales and service staging."""
    models = _t(spark, tables_dir, "sales_raw").select("model").unionAll(
        _t(spark, tables_dir, "after_sales_raw").select("model")
    ).where(F.col("model").isNotNull())
    per_spelling = models.groupBy("model").agg(F.count(F.lit(1)).alias("__n"))
    grouped = per_spelling.groupBy(R.fold_key("model").alias("__key")).agg(
        F.min(R.binary_text("model")).alias("model"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("__n").alias("rows"),
    )
    return grouped.select("model", "spellings", F.col("rows").cast("bigint").alias("rows"))


def staging_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, blanks, longest value and distinct values per column of
    the four staging tables."""
    out = None
    for name in ("customers_raw", "customer_addresses", "sales_raw", "after_sales_raw"):
        prof = C.profile_columns(_t(spark, tables_dir, name), name)
        out = prof if out is None else out.unionByName(prof)
    return out


def staging_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per staging table."""
    out = None
    for name in ("customers_raw", "customer_addresses", "sales_raw", "after_sales_raw"):
        rep = C.duplicate_summary(_t(spark, tables_dir, name), name)
        out = rep if out is None else out.unionByName(rep)
    return out


# ------------------------------------------------------------- key lookups


def customer_address_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged customer with each of its address records (exact text)."""
    return W.customer_candidates(_t(spark, tables_dir, "customers_raw"), _t(spark, tables_dir, "customer_addresses"))


def sales_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged sale with every stored version of its customer."""
    s = _t(spark, tables_dir, "sales_raw").withColumn("__key", R.parse_id("customer_id"))
    dim = _t(spark, tables_dir, "dim_customer_prior")
    return W.key_to_all_versions(s, dim, "__key").select(*W.SALES_COLUMNS, "customer_sk")


def sales_key_lookup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged sale with its customer's current stored version."""
    s = _t(spark, tables_dir, "sales_raw").withColumn("__key", R.parse_id("customer_id"))
    dim = _t(spark, tables_dir, "dim_customer_prior")
    return W.key_to_latest(s, dim, "__key").select(*W.SALES_COLUMNS, "customer_sk")


def service_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged ticket with its customer's current stored version."""
    t = _t(spark, tables_dir, "after_sales_raw").withColumn("__key", R.parse_id("customer_id"))
    dim = _t(spark, tables_dir, "dim_customer_prior")
    return W.key_to_latest(t, dim, "__key").select(*W.TICKET_COLUMNS, "customer_sk")


def version_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored dimension row numbered from its customer's newest."""
    return _version_rank(_t(spark, tables_dir, "dim_customer_prior"))


def latest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's current name and address (highest key)."""
    return _latest_profile(_t(spark, tables_dir, "dim_customer_prior"))


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staged customer rows numbered above the stored maximum key,
    in order of id, created_at, name, dob."""
    c = _t(spark, tables_dir, "customers_raw").distinct()
    start = max_key(_t(spark, tables_dir, "dim_customer_prior"), "customer_sk")
    keyed = assign_keys(c, "customer_sk", start, order_by=["id", "created_at", "name", "dob"])
    return keyed.select("id", "name", "dob", "created_at", "customer_sk")


# --------------------------------------------------------------- dimension


def customer_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and address pairs the dimension load rejects, with reasons."""
    return W.customer_quarantine(_t(spark, tables_dir, "customers_raw"), _t(spark, tables_dir, "customer_addresses"))


def dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new customer versions a dimension load adds."""
    return W.new_dimension_versions(
        _t(spark, tables_dir, "customers_raw"),
        _t(spark, tables_dir, "customer_addresses"),
        _t(spark, tables_dir, "dim_customer_prior"),
        LOAD_TIME,
    )


def load_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new customer versions to the stored dimension; quarantine the
    rejected candidates. Returns the dimension after the load."""
    store = _fresh_store(spark, "dim")
    store.seed("dim_customer", _t(spark, tables_dir, "dim_customer_prior"))
    P.load_dimension(store, _t(spark, tables_dir, "customers_raw"), _t(spark, tables_dir, "customer_addresses"), LOAD_TIME)
    return store.read("dim_customer", DIM_CUSTOMER)


def stale_current_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose current version carries an older address time than
    another of their versions (late-arriving records)."""
    dim = _t(spark, tables_dir, "dim_customer_prior")
    dim = dim.unionByName(
        W.new_dimension_versions(
            _t(spark, tables_dir, "customers_raw"), _t(spark, tables_dir, "customer_addresses"), dim, LOAD_TIME
        )
    )
    t = F.col("address_updated_at")
    per_customer = dim.groupBy("src_customer_id").agg(
        F.max(F.struct("customer_sk", "address_updated_at")).alias("cur"),
        F.max(F.when(t.isNotNull(), F.struct(t.alias("ts"), F.col("customer_sk").alias("sk")))).alias("new"),
    )
    stale = per_customer.where(
        F.col("new").isNotNull()
        & (F.col("new.sk") != F.col("cur.customer_sk"))
        & (F.col("cur.address_updated_at").isNull() | (F.col("cur.address_updated_at") < F.col("new.ts")))
    )
    return stale.select(
        "src_customer_id",
        F.col("cur.customer_sk").alias("current_sk"),
        F.col("cur.address_updated_at").alias("current_updated_at"),
        F.col("new.sk").alias("newest_sk"),
        F.col("new.ts").alias("newest_updated_at"),
    )


# ------------------------------------------------------------------- facts


def _fact_load(spark: SparkSession, tables_dir: str, which: str) -> DataFrame:
    store = _fresh_store(spark, which)
    dim = _t(spark, tables_dir, "dim_customer_prior")
    if which == "fact_sales":
        plan = W.plan_sales_load(_t(spark, tables_dir, "sales_raw"), dim, None, LOAD_TIME)
        schema = FACT_SALES
    else:
        plan = W.plan_ticket_load(_t(spark, tables_dir, "after_sales_raw"), dim, None, LOAD_TIME)
        schema = FACT_AFTER_SALES
    store.append(which, plan.rows)
    P.write_quarantine(store, which, plan.quarantine, LOAD_TIME)
    return store.read(which, schema)


def load_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged sales loaded as keyed facts; rule breakers quarantined."""
    return _fact_load(spark, tables_dir, "fact_sales")


def load_fact_after_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged tickets loaded as keyed facts; rule breakers quarantined."""
    return _fact_load(spark, tables_dir, "fact_after_sales")


def sales_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged sales of known customers that the sales load rejects."""
    return W.sales_quarantine(_t(spark, tables_dir, "sales_raw"), _t(spark, tables_dir, "dim_customer_prior"))


def ticket_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged tickets of known customers that the service load rejects."""
    return W.ticket_quarantine(_t(spark, tables_dir, "after_sales_raw"), _t(spark, tables_dir, "dim_customer_prior"))


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each load would quarantine, per table and reason: customer and
    address pairs for the dimension, sales and tickets of known customers for
    the facts. A row with two reasons counts under both."""
    customers = _t(spark, tables_dir, "customers_raw")
    addresses = _t(spark, tables_dir, "customer_addresses")
    dim = _t(spark, tables_dir, "dim_customer_prior")
    parts = [
        ("dim_customer", W.customer_quarantine(customers, addresses)),
        ("fact_sales", W.sales_quarantine(_t(spark, tables_dir, "sales_raw"), dim)),
        ("fact_after_sales", W.ticket_quarantine(_t(spark, tables_dir, "after_sales_raw"), dim)),
    ]
    out = None
    for name, rows in parts:
        reasons = rows.select(F.lit(name).alias("table_name"), F.explode("reasons").alias("reason"))
        out = reasons if out is None else out.unionAll(reasons)
    return out.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------------ checks


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged tickets with NULL in a column the service fact requires."""
    t = _t(spark, tables_dir, "after_sales_raw")
    return C.null_violations(t, ("customer_id", "model", "service_date", "service_type"))


def check_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged sales whose vin or model is wider than the sales fact allows."""
    s = _t(spark, tables_dir, "sales_raw")
    return C.width_violations(s, {"vin": W.VIN_WIDTH, "model": W.MODEL_WIDTH})


def check_enum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue groups whose class is not a mart label."""
    return C.enum_violations(sales_sum_by_day(spark, tables_dir), "class", R.PRICE_CLASSES)


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged address record numbers that are NULL or repeated."""
    return C.key_violations(_t(spark, tables_dir, "customer_addresses"), "id")


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged sales and tickets whose customer is not in the stored
    dimension, per source and customer text. Rows are counted per text first,
    so only the distinct texts meet the dimension."""
    sales = _t(spark, tables_dir, "sales_raw").select(F.lit("sales").alias("source"), "customer_id")
    tickets = _t(spark, tables_dir, "after_sales_raw").select(F.lit("service").alias("source"), "customer_id")
    counted = sales.unionAll(tickets).groupBy("source", "customer_id").agg(F.count(F.lit(1)).alias("rows"))
    dim = _t(spark, tables_dir, "dim_customer_prior")
    return C.orphan_rows(counted, R.parse_id("customer_id"), dim, "src_customer_id")


# -------------------------------------------------------------- drop files


def latest_drop_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop folder, the address file with the greatest matching name."""
    return D.latest_candidates(_t(spark, tables_dir, "address_drops"))


def drop_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every candidate drop file, bound by header names."""
    return D.drop_records(D.candidate_files(_t(spark, tables_dir, "address_drops")))


def drop_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate drop file: records, bad times, missing columns, verdict."""
    return D.validate_drop_files(D.candidate_files(_t(spark, tables_dir, "address_drops")))


def staging_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged address records after appending every candidate file's records
    unchecked."""
    store = _fresh_store(spark, "staging")
    store.seed("customer_addresses", _t(spark, tables_dir, "customer_addresses"))
    records = D.drop_records(D.candidate_files(_t(spark, tables_dir, "address_drops")))
    store.append("customer_addresses", records.select(*D.ADDRESS_COLUMNS))
    return store.read("customer_addresses", CUSTOMER_ADDRESSES)


def ingest_latest_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged address records after ingesting each folder's newest drop once."""
    store = _fresh_store(spark, "ingest")
    store.seed("customer_addresses", _t(spark, tables_dir, "customer_addresses"))
    _ingest_latest(_t(spark, tables_dir, "address_drops"), store)
    return store.read("customer_addresses", CUSTOMER_ADDRESSES)


def ingest_branch_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that the newest feeds of all branch folders add to the four staging tables."""
    store = _fresh_store(spark, "feeds")
    for name in STAGING_SCHEMAS:
        store.seed(name, _t(spark, tables_dir, name))
    return ingest_feeds(_t(spark, tables_dir, "branch_feeds"), store).appended


def seed_staging_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged customers after appending the literal seed rows."""
    store = _fresh_store(spark, "seed")
    store.seed("customers_raw", _t(spark, tables_dir, "customers_raw"))
    store.append("customers_raw", seed_rows(spark, "customers_raw"))
    return store.read("customers_raw", CUSTOMERS_RAW)


# ------------------------------------------------------------------- marts


def _loaded_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.accepted_sales(_t(spark, tables_dir, "sales_raw"), _t(spark, tables_dir, "dim_customer_prior"))


def _loaded_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.accepted_tickets(_t(spark, tables_dir, "after_sales_raw"), _t(spark, tables_dir, "dim_customer_prior"))


def sales_sum_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded revenue per invoice day, price class and model."""
    return M.sales_revenue(_loaded_sales(spark, tables_dir), "day")


def sales_sum_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded revenue per invoice month, price class and model."""
    return M.sales_revenue(_loaded_sales(spark, tables_dir), "month")


def service_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded tickets per service day, vehicle and natural customer."""
    return M.service_counts(_loaded_tickets(spark, tables_dir), _t(spark, tables_dir, "dim_customer_prior"))


def service_count_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded tickets per natural customer, with a priority band."""
    counts = M.service_counts(
        _loaded_tickets(spark, tables_dir), _t(spark, tables_dir, "dim_customer_prior"), by=("src_customer_id",)
    )
    return counts.withColumn("priority", R.service_priority("count_service"))


def reconcile_mart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: loaded revenue against the daily groups' revenue."""
    facts = _loaded_sales(spark, tables_dir)
    return M.reconcile_totals(facts, M.sales_revenue(facts, "day"))


def _mart_store(spark: SparkSession, tables_dir: str, label: str) -> TableStore:
    store = _fresh_store(spark, label)
    store.seed("mart_sales_monthly", _t(spark, tables_dir, "mart_sales_prior"), versioned=True)
    store.seed("mart_customer_priority", _t(spark, tables_dir, "mart_priority_prior"), versioned=True)
    return store


def build_sales_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue mart after upserting today's defined daily groups."""
    store = _mart_store(spark, tables_dir, "sales-mart")
    P.refresh_sales_mart(store, _loaded_sales(spark, tables_dir), LOAD_TIME)
    return store.read("mart_sales_monthly", MART_SALES)


def build_priority_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The priority mart after upserting today's service groups."""
    store = _mart_store(spark, tables_dir, "priority-mart")
    P.refresh_priority_mart(store, _loaded_tickets(spark, tables_dir), _t(spark, tables_dir, "dim_customer_prior"))
    return store.read("mart_customer_priority", MART_PRIORITY)


def monthly_mart_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored revenue mart by month after upserting the months' defined groups."""
    store = _fresh_store(spark, "monthly-mart")
    store.seed("mart_sales_monthly", M.monthly_mart(_t(spark, tables_dir, "mart_sales_prior")), versioned=True)
    P.refresh_sales_mart(store, _loaded_sales(spark, tables_dir), LOAD_TIME, "month")
    return store.read("mart_sales_monthly", MART_SALES)


def unsold_vin_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles serviced but never sold here (exact text), with ticket counts.
    Tickets are counted per VIN before meeting the sales VINs."""
    tickets = _t(spark, tables_dir, "after_sales_raw").where(F.col("vin").isNotNull())
    per_vin = tickets.groupBy("vin").agg(F.count(F.lit(1)).alias("tickets"))
    sold = _t(spark, tables_dir, "sales_raw").select("vin").where(F.col("vin").isNotNull()).distinct()
    return per_vin.join(sold, "vin", "left_anti")


# ----------------------------------------------------------------- pipeline


def _warehouse_store(spark: SparkSession, tables_dir: str, label: str) -> TableStore:
    store = _mart_store(spark, tables_dir, label)
    store.seed("dim_customer", _t(spark, tables_dir, "dim_customer_prior"))
    return store


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the dimension, then both facts; report loaded, quarantined and
    dropped rows per table."""
    store = _warehouse_store(spark, tables_dir, "warehouse")
    loads = P.load_warehouse(
        store,
        _t(spark, tables_dir, "customers_raw"),
        _t(spark, tables_dir, "customer_addresses"),
        _t(spark, tables_dir, "sales_raw"),
        _t(spark, tables_dir, "after_sales_raw"),
        LOAD_TIME,
    )
    return spark.createDataFrame(
        [(r.table_name, r.loaded, r.quarantined, r.dropped) for r in loads],
        "table_name string, loaded bigint, quarantined bigint, dropped bigint",
    )


def _loaded_warehouse(spark: SparkSession, tables_dir: str, label: str) -> TableStore:
    """A store whose dimension and facts were loaded from the staged tables."""
    store = _warehouse_store(spark, tables_dir, label)
    P.load_warehouse(
        store,
        _t(spark, tables_dir, "customers_raw"),
        _t(spark, tables_dir, "customer_addresses"),
        _t(spark, tables_dir, "sales_raw"),
        _t(spark, tables_dir, "after_sales_raw"),
        LOAD_TIME,
    )
    return store


def load_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse, then refresh both marts; report per mart."""
    refreshed = P.load_marts(_loaded_warehouse(spark, tables_dir, "marts"), LOAD_TIME)
    return spark.createDataFrame(
        [(r.mart_name, r.inserted, r.updated, r.kept, r.quarantined) for r in refreshed],
        "mart_name string, inserted bigint, updated bigint, kept bigint, quarantined bigint",
    )


def revenue_by_region_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per month and province where the buyer lived at the time of the sale."""
    store = _loaded_warehouse(spark, tables_dir, "regions")
    return reports.revenue_by_region(store.read("fact_sales", FACT_SALES), store.read("dim_customer", DIM_CUSTOMER))


def service_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles sold per month that return for service, by months since the sale."""
    store = _loaded_warehouse(spark, tables_dir, "retention")
    return reports.service_retention(
        store.read("fact_sales", FACT_SALES), store.read("fact_after_sales", FACT_AFTER_SALES)
    )


def revenue_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each month's revenue had arrived after each further month."""
    store = _loaded_warehouse(spark, tables_dir, "completeness")
    return reports.revenue_completeness(store.read("fact_sales", FACT_SALES))


def service_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles without a sale or service in the 180 days before the load, with the customer to contact."""
    store = _loaded_warehouse(spark, tables_dir, "reminders")
    return reports.service_reminders(
        store.read("fact_sales", FACT_SALES),
        store.read("fact_after_sales", FACT_AFTER_SALES),
        store.read("dim_customer", DIM_CUSTOMER),
        LOAD_TIME.date(),
    )


def correct_resent_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and revenue per month, as loaded and with sales that were sent again counted once."""
    return store_corrected_sales(_loaded_warehouse(spark, tables_dir, "corrections"))


def create_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns and row counts of all nine tables after setting up the three databases."""
    store = _warehouse_store(spark, tables_dir, "layers")
    for name in STAGING_SCHEMAS:
        store.seed(name, _t(spark, tables_dir, name))
    # Other warehouses in the same catalog keep their databases.
    prefix = f"run_{store.root.rsplit('-', 1)[-1]}_"
    _create_layers(spark, store, prefix)
    return describe_layers(spark, prefix)


def run_elt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly run; row counts of every written table afterwards."""
    store = _warehouse_store(spark, tables_dir, "elt")
    store.seed("customer_addresses", _t(spark, tables_dir, "customer_addresses"))
    counts = P.run_elt(
        store,
        _t(spark, tables_dir, "address_drops"),
        P.Staging(
            _t(spark, tables_dir, "customers_raw"),
            _t(spark, tables_dir, "sales_raw"),
            _t(spark, tables_dir, "after_sales_raw"),
        ),
        LOAD_TIME,
    )
    return spark.createDataFrame(list(counts.items()), "table_name string, rows_after bigint")


def customer_versions_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions and first-time customers that each load time added to the dimension, with the running total.

    A NULL load time counts as the earliest.
    """
    dim = load_dim_customer(spark, tables_dir)
    first = dim.groupBy("src_customer_id").agg(F.min(F.struct("dw_inserted_at")).alias("first"))
    versions = dim.groupBy("dw_inserted_at").agg(F.count(F.lit(1)).alias("new_versions"))
    customers = first.groupBy("first.dw_inserted_at").agg(F.count("src_customer_id").alias("new_customers"))
    both = versions.withColumn("new_customers", F.lit(0)).unionByName(customers.withColumn("new_versions", F.lit(0)))
    loads = both.groupBy("dw_inserted_at").agg(
        F.sum("new_versions").alias("new_versions"), F.sum("new_customers").alias("new_customers")
    )
    # One row per load, so a window over all of them stays small.
    return loads.withColumn("total_versions", F.sum("new_versions").over(Window.orderBy("dw_inserted_at")))
