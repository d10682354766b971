"""Reports over the loaded warehouse: revenue by region and by time of arrival,
vehicles that return for service, and vehicles overdue for it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.rules import binary_text, fold_key
from starmart.operators.history import join_as_of, valid_ranges
from starmart.operators.joins import lookup_join
from starmart.operators.keys import latest_profile


def revenue_by_region(fact_sales: DataFrame, dim: DataFrame) -> DataFrame:
    """Sales and revenue per month and province where the buyer lived on the day of the sale.

    Sales are summed per customer version and day before they meet the
    dimension, so a fleet customer with a large share of all sales brings no more
    rows than there are days. Buyers without an address by then, or whose address
    names no province, count under NULL.
    """
    daily = fact_sales.groupBy("customer_sk", "invoice_date").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("total")
    )
    customers = dim.select(F.col("customer_sk").alias("__sk"), "src_customer_id")
    known = lookup_join(daily, customers, "customer_sk", "__sk", at_most=dim.count())
    per_customer = known.groupBy("src_customer_id", "invoice_date").agg(
        F.sum("sales").alias("sales"), F.sum("total").alias("total")
    )
    ranges = valid_ranges(dim, "src_customer_id", "address_updated_at", "customer_sk", ["province"])
    placed = join_as_of(per_customer, ranges, "src_customer_id", "invoice_date")
    return placed.groupBy(F.trunc("invoice_date", "month").alias("periode"), "province").agg(
        F.sum("sales").alias("sales"), F.sum("total").alias("total")
    )


def service_retention(fact_sales: DataFrame, fact_after_sales: DataFrame) -> DataFrame:
    """Of the vehicles sold in each month, how many came for service so many months later.

    A vehicle is sold on its earliest invoice day. Services are reduced to the
    last one of each vehicle and month, which alone tells whether any was on or
    after the day of sale. Vehicle numbers are first reduced as written and then
    without regard to case and accents, which costs more per row.
    """
    sold = fact_sales.where(F.col("vin").isNotNull()).groupBy("vin").agg(F.min("invoice_date").alias("sold"))
    sold = sold.groupBy(fold_key("vin").alias("vehicle")).agg(F.min("sold").alias("sold"))
    month = F.trunc("service_date", "month").alias("month")
    served = fact_after_sales.where(F.col("vin").isNotNull() & F.col("service_ticket").isNotNull())
    served = served.groupBy("vin", month).agg(F.max("service_date").alias("last"))
    served = served.groupBy(fold_key("vin").alias("vehicle"), "month").agg(F.max("last").alias("last"))

    sale_month = F.trunc("sold", "month")
    after = F.months_between("month", sale_month).cast("int")
    returned = sold.join(served, "vehicle").where(F.col("last") >= F.col("sold"))
    counts = returned.groupBy(sale_month.alias("sale_month"), after.alias("months_after")).agg(F.count(F.lit(1)).alias("serviced"))
    # One row per month of the calendar.
    cohorts = sold.groupBy(sale_month.alias("sale_month")).agg(F.count(F.lit(1)).alias("vehicles"))
    return counts.join(F.broadcast(cohorts), "sale_month").select("sale_month", "months_after", "vehicles", "serviced")


def revenue_completeness(fact_sales: DataFrame) -> DataFrame:
    """How much of each invoice month's revenue had arrived after so many further months.

    A sale without a transaction time, or with one before its invoice month,
    counts as arrived in that month. The windows run over one row per pair of
    months, whatever the number of sales.
    """
    month = F.trunc("invoice_date", "month")
    late = F.months_between(F.trunc("transaction_date", "month"), month).cast("int")
    arrived = fact_sales.groupBy(month.alias("periode"), F.greatest(late, F.lit(0)).alias("months_after")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("total")
    )
    periode = Window.partitionBy("periode")
    return arrived.select(
        "periode",
        "months_after",
        "sales",
        F.sum("total").over(periode.orderBy("months_after")).alias("arrived_total"),
        F.sum("total").over(periode).alias("month_total"),
    )


def service_reminders(
    fact_sales: DataFrame, fact_after_sales: DataFrame, dim: DataFrame, as_of: dt.date, overdue_days: int = 180
) -> DataFrame:
    """Vehicles whose last sale or service is ``overdue_days`` or more before ``as_of``, with the customer to contact.

    That is the customer of the last event; on one day a sale outranks a
    service, then the highest customer id wins. Name and address are the current
    ones. Events after ``as_of`` and tickets without a code don't count. Events
    are reduced per vehicle and customer version before they meet the dimension;
    day and kind are one number there, twice the day plus 1 for a sale, which
    Spark can aggregate without sorting all events.
    """
    sold = fact_sales.select("vin", "customer_sk", F.col("invoice_date").alias("day"), F.lit(1).alias("sale"))
    served = fact_after_sales.where("service_ticket IS NOT NULL").select(
        "vin", "customer_sk", F.col("service_date").alias("day"), F.lit(0).alias("sale")
    )
    events = sold.unionByName(served).where(F.col("vin").isNotNull() & (F.col("day") <= F.lit(as_of)))
    last = events.groupBy("vin", "customer_sk").agg(F.max(F.unix_date("day") * 2 + F.col("sale")).alias("event"))
    versions = dim.count()
    customers = dim.select(F.col("customer_sk").alias("__sk"), "src_customer_id")
    known = lookup_join(last, customers, "customer_sk", "__sk", at_most=versions)
    vehicles = known.groupBy(fold_key("vin").alias("vehicle")).agg(
        F.min(binary_text("vin")).alias("vin"), F.max(F.struct("event", "src_customer_id")).alias("last")
    )
    day = F.date_from_unix_date(F.shiftright("last.event", 1))
    days_since = F.date_diff(F.lit(as_of), day)
    overdue = vehicles.where(days_since >= overdue_days).select(
        "vin", day.alias("last_event"), days_since.alias("days_since"), F.col("last.src_customer_id").alias("src_customer_id")
    )
    profile = latest_profile(dim).select(F.col("src_customer_id").alias("__id"), F.col("name").alias("customer_name"), "address")
    return lookup_join(overdue, profile, "src_customer_id", "__id").drop("__id")
