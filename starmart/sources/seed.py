"""Literal seed rows for the staging tables, loaded like an init script."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.tables import AFTER_SALES_RAW, CUSTOMERS_RAW, SALES_RAW

# Seed customers: id, name, dob, created_at; three birth date shapes, the
# 1900-01-01 placeholder and a NULL. All seed rows are made up.
SEED_CUSTOMERS = [
    ("1", "Adi", "1997-06-05", "2025-03-01 09:00:00.001"),
    ("2", "Bayu", "2002-02-20", "2025-03-01 09:00:00.002"),
    ("3", "Citra", "1981/10/17", "2025-03-01 09:00:00.003"),
    ("4", "Dewi", "16/02/1994", "2025-03-01 09:00:00.004"),
    ("5", "Eka", "1900-01-01", "2025-03-01 09:00:00.005"),
    ("6", "PT Armada", None, "2025-03-01 09:00:00.006"),
]

# Seed sales: vin, customer_id, model, invoice_date, price, created_at. Prices
# lie on both sides of every band limit; the last buyer is unknown.
SEED_SALES = [
    ("VA100", "2", "TERRA", "2024-11-05", "99.999.999", "2024-11-05 14:20:00"),
    ("VA101", "1", "TERRA", "2024-11-05", "100.000.000", "2024-11-05 14:25:00.5"),
    ("VA102", "5", "LUMEN", "2024-11-06", "250.000.000", "2024-11-06 09:05:00"),
    ("VA103", "5", "LUMEN", "2024-11-06", "250.000.001", "2024-11-06 09:10:00"),
    ("VA104", "4", "LUMEN", "2024-12-01", "400.000.000", "2024-12-01 16:00:00"),
    ("VA105", "4", "OKTAN", "2024-12-01", "400.000.001", "2024-12-01 16:30:00"),
    ("VA106", "77", "OKTAN", "2024-12-02", "150.000.000", "2024-12-02 11:45:00"),
]


def _visit(code: str, count: int, vin: str, customer: str, model: str, day: str) -> list[tuple[str, ...]]:
    """``count`` tickets of one vehicle on one day."""
    return [(f"{code}{n:02d}-seed", vin, customer, model, day, "PM", f"{day} 08:{n:02d}:00") for n in range(count)]


# Seed service tickets, enough on a day for each priority; the last owner is unknown.
SEED_TICKETS = [
    *_visit("L", 1, "VA100", "2", "TERRA", "2025-02-05"),
    *_visit("M", 5, "VA101", "1", "TERRA", "2025-02-03"),
    *_visit("H", 11, "VA104", "4", "LUMEN", "2025-02-04"),
    *_visit("U", 1, "VA106", "77", "OKTAN", "2025-02-06"),
]

SEEDS = {
    "customers_raw": (SEED_CUSTOMERS, CUSTOMERS_RAW),
    "sales_raw": (SEED_SALES, SALES_RAW),
    "after_sales_raw": (SEED_TICKETS, AFTER_SALES_RAW),
}


def seed_rows(spark: SparkSession, table: str) -> DataFrame:
    """The literal seed rows of a staging table, all columns text."""
    rows, schema = SEEDS[table]
    return spark.createDataFrame(rows, schema)

