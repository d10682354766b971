"""Relational database sink and source over JDBC.

The priority mart (or any table) is appended to a database table, created if
missing, and read back with Spark's JDBC data source. Writes go out in
parallel, one connection per partition; ``num_partitions`` caps how many
connections the database sees at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.rules import iso_date_text


def jdbc_properties(user: str | None = None, password: str | None = None, driver: str | None = None) -> dict[str, str]:
    props = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def with_text_dates(df: DataFrame) -> DataFrame:
    """``df`` with its date columns as ``yyyy-MM-dd`` text, for databases that keep dates as text."""
    return df.withColumns({name: iso_date_text(name) for name, kind in df.dtypes if kind == "date"})


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                num_partitions: int = 8, batch_size: int = 10_000, text_dates: bool = False) -> None:
    """Append ``df`` to database table ``table`` (created if missing)."""
    (
        (with_text_dates(df) if text_dates else df)
        .coalesce(num_partitions)
        .write.mode("append")
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties)
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read database table ``table`` back as a DataFrame."""
    return spark.read.jdbc(url, table, properties=properties)


def export_and_read_back(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Append ``df`` to ``table`` and return the table as the database holds it."""
    append_jdbc(df, url, table, properties)
    return read_jdbc(df.sparkSession, url, table, properties)
