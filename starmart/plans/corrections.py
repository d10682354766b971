"""Corrections of loaded facts: sales that the source sent more than once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.rules import fold_key
from starmart.operators.joins import lookup_join
from starmart.sources.tables import DIM_CUSTOMER, FACT_SALES, TableStore, conform


@dataclass
class CorrectedSales:
    """The facts that stay, and those that a later copy of the same sale supersedes."""

    kept: DataFrame
    superseded: DataFrame


def correct_sales(fact_sales: DataFrame, dim: DataFrame) -> CorrectedSales:
    """Reduce the facts of one sale to the one sent last.

    Facts are the same sale when vehicle (letter case and accents ignored),
    natural customer and invoice day agree. A fact without a vehicle number is a
    copy only of facts that also agree in model, price and transaction time.
    The latest transaction time wins, then the highest price, then the lowest
    key. Winners come from an aggregate, which combines before its shuffle, so
    no task gathers the copies of a sale that was sent very often.
    """
    customers = dim.select(F.col("customer_sk").alias("__sk"), "src_customer_id")
    known = lookup_join(fact_sales, customers, "customer_sk", "__sk", at_most=dim.count())
    without_vin = F.when(F.col("vin").isNull(), F.struct("model", "price", "transaction_date"))
    latest = F.max(F.struct("transaction_date", "price", -F.col("sales_sk"))).alias("latest")
    winners = known.groupBy(fold_key("vin").alias("vehicle"), "src_customer_id", "invoice_date", without_vin.alias("rest")).agg(latest)
    keys = winners.select((-F.col("latest.col3")).alias("sales_sk")).checkpoint(eager=True)
    return CorrectedSales(
        conform(fact_sales.join(keys, "sales_sk", "left_semi"), FACT_SALES),
        conform(fact_sales.join(keys, "sales_sk", "left_anti"), FACT_SALES),
    )


def store_corrected_sales(store: TableStore) -> DataFrame:
    """Write the corrected sales and the superseded ones next to the loaded facts.

    Returns per invoice month the number and revenue of all facts and of those
    that stay. The loaded facts are not changed, so that a load can still tell
    which staged sales it has seen; a rerun writes the same tables again.
    """
    corrected = correct_sales(store.read("fact_sales", FACT_SALES), store.read("dim_customer", DIM_CUSTOMER))
    store.replace("fact_sales_corrected", corrected.kept)
    store.replace("fact_sales_superseded", corrected.superseded)
    kept = F.col("kept")
    both = store.read("fact_sales_corrected", FACT_SALES).withColumn("kept", F.lit(True)).unionByName(
        store.read("fact_sales_superseded", FACT_SALES).withColumn("kept", F.lit(False))
    )
    return both.groupBy(F.trunc("invoice_date", "month").alias("periode")).agg(
        F.count(F.lit(1)).alias("loaded_sales"),
        F.sum("price").alias("loaded_total"),
        F.count_if(kept).alias("sales"),
        F.sum(F.when(kept, F.col("price"))).alias("total"),
    )
