"""Nightly load of branch feeds: every branch folder sends files for several staging tables.

A file's name says which table it feeds. The newest file of each folder and
table is parsed, all in one plan whatever the number of tables, and its fields
are bound to the table's columns by the header. Files that break a rule are
rejected whole. Records are appended beyond the copies already staged, so a
rerun adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import beyond_stored
from starmart.sources.drops import bind_columns, drop_lines, file_verdicts, with_folder_and_name
from starmart.sources.tables import STAGING_SCHEMAS, TableStore, conform

# All columns of the staging tables; a record has NULL where its table lacks one.
FEED_COLUMNS = (
    "id", "name", "dob", "service_ticket", "vin", "customer_id", "model", "invoice_date", "price", "service_date",
    "service_type", "address", "city", "province", "created_at",
)


def fed_table(name: Column) -> Column:
    """The staging table that a file of this name feeds (``<table>_<any text>.csv``), or NULL."""
    feeds = [F.when(name.startswith(f"{table}_") & name.endswith(".csv"), F.lit(table)) for table in STAGING_SCHEMAS]
    return F.coalesce(*feeds)


def newest_feeds(files: DataFrame) -> DataFrame:
    """``files`` reduced to the non-empty one of greatest name for each folder and table, with ``table_name``."""
    named = with_folder_and_name(files).withColumn("table_name", fed_table(F.col("name")))
    feeds = named.where(F.col("table_name").isNotNull() & (F.length("body") > 0))
    # Only names are compared; the bodies stay where they are.
    newest = feeds.groupBy("folder", "table_name").agg(F.max(F.struct("name", "path"))["path"].alias("path"))
    return files.join(newest.select("path", "table_name"), "path")


def parse_feeds(feeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every record of the feeds with its ``path``, ``table_name`` and :data:`FEED_COLUMNS`, and a verdict per file."""
    lines = drop_lines(feeds).withColumn("table_name", fed_table(F.regexp_extract("path", r"(?s)([^/]*)$", 1)))
    wanted = F.create_map(
        *[x for table, schema in STAGING_SCHEMAS.items() for x in (F.lit(table), F.array(*[F.lit(n) for n in schema.names]))]
    )[F.col("table_name")]
    bound = bind_columns(lines, FEED_COLUMNS)
    # A column that the file has but its table does not is left out.
    own = {c: F.when(F.array_contains(wanted, c), F.col(c)) for c in FEED_COLUMNS}
    bound = bound.withColumns(own)
    records = bound.where(F.col("fields").isNotNull()).select("path", "table_name", *FEED_COLUMNS)
    return records, file_verdicts(bound, wanted)


@dataclass
class FeedReport:
    """The appended records, stored, and the verdicts of the rejected files, stored."""

    appended: DataFrame
    rejected: DataFrame


def ingest_feeds(files: DataFrame, store: TableStore) -> FeedReport:
    """Append the newest feeds of every branch folder to the staging tables of ``store``.

    A file is rejected whole if its header lacks a column of its table or a
    ``created_at`` is no valid time. The records of all accepted files count
    together: of equal records, those beyond the copies already staged are
    added. A folder that sends no file for a table is no error.
    """
    records, verdicts = parse_feeds(newest_feeds(files))
    verdicts = verdicts.checkpoint(eager=True)
    accepted = records.join(verdicts.where("accepted").select("path"), "path", "left_semi")
    incoming = accepted.select("table_name", *FEED_COLUMNS).checkpoint(eager=True)
    staged = [
        store.read(table, schema).select(
            F.lit(table).alias("table_name"), *[F.col(c) if c in schema.names else F.lit(None).cast("string").alias(c) for c in FEED_COLUMNS]
        )
        for table, schema in STAGING_SCHEMAS.items()
    ]
    # Stored before any append: the difference reads the tables that it adds to.
    appended = beyond_stored(incoming, reduce(DataFrame.unionByName, staged)).checkpoint(eager=True)
    counts = {r.table_name: r["count"] for r in appended.groupBy("table_name").count().collect()}
    for table in counts:
        store.append(table, conform(appended.where(F.col("table_name") == table), STAGING_SCHEMAS[table]))
    return FeedReport(appended, verdicts.where("NOT accepted"))
