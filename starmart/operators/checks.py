"""Constraint checks and data profiles over whole tables.

Parquet stores none of the constraints a relational warehouse declares, so
they are checked as DataFrame queries that return the violating rows (the
quarantine form) or raise (:func:`enforce`). Each row-level check is a single
projection; key checks are one aggregation, combined map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import distinct_keys

# Characters a blank value may consist of: space, tab, line ends, no-break space.
BLANK_PATTERN = r"^[ \t\n\r\u00a0]*$"


def null_violations(df: DataFrame, required: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """One row per (row, required column) holding NULL, repeats kept: the
    ``keep`` columns (default: all) and ``column_name``."""
    keep = list(keep or df.columns)
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull()
    )
    return df.select(*keep, F.explode(missing).alias("column_name"))


def width_violations(df: DataFrame, limits: Mapping[str, int], keep: Sequence[str] | None = None) -> DataFrame:
    """One row per (row, column) longer than its limit in code points:
    ``keep`` columns, ``column_name`` and ``chars``."""
    keep = list(keep or df.columns)
    over = F.filter(
        F.array(
            *[
                F.when(
                    F.char_length(c) > n,
                    F.struct(F.lit(c).alias("column_name"), F.char_length(c).cast("int").alias("chars")),
                )
                for c, n in limits.items()
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return df.select(*keep, F.explode(over).alias("__v")).select(*keep, "__v.column_name", "__v.chars")


def enum_violations(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is outside ``allowed``; NULL is allowed."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by two or more rows, with ``rows``."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col(key).isNull() | (F.col("rows") > 1))


def orphan_rows(df: DataFrame, key: Column, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose ``key`` (NULL included) matches no ``parent_key``."""
    ref = parent.select(F.col(parent_key).alias("__ref")).distinct()
    return df.join(ref, key == F.col("__ref"), "left_anti")


class ConstraintError(ValueError):
    """Raised when an output breaks a declared constraint."""


def enforce(df: DataFrame, name: str, required: Sequence[str] = (), limits: Mapping[str, int] | None = None,
            key: str | None = None, allowed: Mapping[str, Sequence[str]] | None = None) -> int:
    """Check NOT NULL, widths, a unique non-NULL surrogate key and label sets;
    raise :class:`ConstraintError` on any breach. Returns the number of rows
    checked. With a ``key``, ``df`` is read twice, so it should be stored."""
    limits = limits or {}
    allowed = allowed or {}
    aggs: list[Column] = [F.count(F.when(F.col(c).isNull(), 1)).alias(f"null:{c}") for c in required]
    aggs += [F.count(F.when(F.char_length(c) > n, 1)).alias(f"width:{c}") for c, n in limits.items()]
    aggs += [
        F.count(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*vals), 1)).alias(f"enum:{c}")
        for c, vals in allowed.items()
    ]
    if key is not None:
        aggs += [F.count(F.when(F.col(key).isNull(), 1)).alias(f"null:{key}"), F.count(F.col(key)).alias(f"duplicate:{key}")]
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs).first().asDict()
    if key is not None:
        row[f"duplicate:{key}"] -= distinct_keys(df, key)
    rows = row.pop("__rows")
    broken = {k: v for k, v in row.items() if v}
    if broken:
        raise ConstraintError(f"{name}: {broken}")
    return rows


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, blank values, longest value in code points
    and distinct non-NULL values (exact text). Each column's values are counted
    on their own, so no task holds those of all columns at once."""
    cols = df.columns
    counted = [
        df.groupBy(F.col(c).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("__n")).withColumn("column_name", F.lit(c))
        for c in cols
    ]
    per_value = reduce(DataFrame.unionByName, counted)
    stats = per_value.groupBy("column_name").agg(
        F.sum("__n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("__n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("value").rlike(BLANK_PATTERN), F.col("__n"))), F.lit(0)).alias("blanks"),
        F.max(F.char_length("value")).cast("int").alias("max_chars"),
        F.count("value").alias("distinct_values"),
    )
    # Every column gets a row, also when the table is empty.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("blanks", F.lit(0)).cast("bigint").alias("blanks"),
        "max_chars",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct full rows (NULL equal to NULL) and repeated rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(
        F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
    )
