"""Catalog databases and tables over a warehouse store.

Registers the three layers (``staging``, ``datawarehouse``, ``datamart``)
as databases and their nine tables as external Parquet tables, so users query
them by name with ``spark.table`` or SQL. Each month of a replaced table (a mart) is
pointed at the newest folder that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import (
    MART_SCHEMAS,
    NULL_PARTITION,
    STAGING_SCHEMAS,
    WAREHOUSE_SCHEMAS,
    TableStore,
)

LAYERS = {
    "staging": tuple(STAGING_SCHEMAS),
    "datawarehouse": tuple(WAREHOUSE_SCHEMAS),
    "datamart": tuple(MART_SCHEMAS),
}


def _ddl_columns(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _point_months(spark: SparkSession, table: str, column: str, folders: dict[str, str]) -> None:
    """Make ``folders`` (month to folder) the partitions of ``table``. The calendar bounds their number."""

    def spec(month: str) -> str:
        return f"PARTITION ({column} = {'NULL' if month == NULL_PARTITION else repr(month)})"

    listed = {r.partition.split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for month in sorted(listed & set(folders)):
        spark.sql(f"ALTER TABLE {table} {spec(month)} SET LOCATION '{folders[month]}'")
    new = [f"{spec(m)} LOCATION '{folders[m]}'" for m in sorted(set(folders) - listed)]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")
    gone = [spec(m) for m in sorted(listed - set(folders))]
    if gone:
        spark.sql(f"ALTER TABLE {table} DROP {', '.join(gone)}")


def create_layers(spark: SparkSession, store: TableStore, prefix: str = "") -> list[str]:
    """Create the layer databases and all their tables, empty where the store
    holds no rows yet; returns the qualified names.

    Tables that are registered already stay: they gain the partitions added
    since, and a mart's months are pointed at their newest folders. Warehouses that share a
    catalog each need a ``prefix`` of their own for the names of their databases.
    """
    schemas = {**STAGING_SCHEMAS, **WAREHOUSE_SCHEMAS, **MART_SCHEMAS}
    registered = []
    for database, tables in LAYERS.items():
        database = f"{prefix}{database}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{store.root}/databases/{database}'")
        for name in tables:
            qualified = f"{database}.{name}"
            extra = store.partition_columns(name)
            columns = ", ".join([_ddl_columns(schemas[name])] + [f"`{c}` {t}" for c, t in extra])
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet "
                f"PARTITIONED BY ({', '.join(c for c, _ in extra)}) LOCATION '{store.path(name)}'"
            )
            if name in MART_SCHEMAS:
                _point_months(spark, qualified, extra[0][0], store.month_folders(name))
            elif store.exists(name):
                spark.sql(f"MSCK REPAIR TABLE {qualified}")
            spark.catalog.refreshTable(qualified)
            registered.append(qualified)
    return registered


def describe_layers(spark: SparkSession, prefix: str = "") -> DataFrame:
    """One row per column of every table of the layers, as the catalog has them, with the table's row count.

    Partition columns are left out: they label the store's batches and months
    and are no part of the tables' content.
    """
    found = None
    for layer, tables in LAYERS.items():
        for name in tables:
            qualified = f"{prefix}{layer}.{name}"
            columns = [c for c in spark.catalog.listColumns(qualified) if not c.isPartition]
            listed = spark.createDataFrame(
                [(layer, name, i, c.name, c.dataType) for i, c in enumerate(columns, 1)],
                "layer string, table_name string, position int, column_name string, data_type string",
            )
            rows = spark.table(qualified).agg(F.count(F.lit(1)).alias("rows"))
            counted = listed.crossJoin(F.broadcast(rows))
            found = counted if found is None else found.unionByName(counted)
    return found
