"""Lookup joins that stay balanced when a few keys hold many rows.

A fact table often has hot keys: one fleet customer can hold a large share of
all service tickets. In a plain shuffle join every row of a key goes to one
task. A lookup table of a known small size is therefore sent to every task, and
the fact table is not shuffled at all. Beyond that size each key is dealt to
several tasks: fact rows by a hash of their content, while the much smaller
lookup table is repeated for each of them. Either way the fact table is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables of up to this many rows, a few numbers each, are broadcast (about 50 MB).
BROADCAST_ROWS = 1_000_000
# Tasks that the rows of one key are dealt to, and copies made of the lookup rows.
PARTS = 8
_PART = "__lookup_part"


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    parts: int = PARTS,
    at_most: int | None = None,
) -> DataFrame:
    """Join ``left`` to ``right``, whose ``right_key`` is unique, on
    ``left_key = right_key`` (``how`` is inner or left).

    ``at_most`` is a number of rows that ``right`` is known not to exceed, such
    as the count of the stored table it comes from; without it ``right`` is
    never broadcast.
    """
    if at_most is not None and at_most <= BROADCAST_ROWS:
        return left.join(F.broadcast(right), left[left_key] == right[right_key], how)
    # Never NULL, so that Spark doesn't work out the hash a second time to drop NULLs.
    part = F.coalesce(F.pmod(F.xxhash64(*left.columns), F.lit(parts)).cast("int"), F.lit(0))
    dealt = left.withColumn(_PART, part)
    copies = right.withColumn(_PART, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    # Spark's size estimate leaves out the copies and the compression of the files,
    # so it would take a large lookup table for a small one and broadcast it.
    copies = copies.hint("merge")
    same = (dealt[left_key] == copies[right_key]) & (dealt[_PART] == copies[_PART])
    return dealt.join(copies, same, how).drop(_PART)


def rows_of_keys(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is a value of the one column of ``keys``.

    ``keys`` is read twice, so it should be stored itself. While it holds few
    values, ``df`` is not shuffled.
    """
    wanted = keys.toDF("__wanted").where("__wanted IS NOT NULL").distinct()
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    return df.join(wanted, F.col(key) == F.col("__wanted"), "left_semi")


def beyond_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``incoming`` beyond the copies that ``stored`` has of them, NULL equal to NULL.

    ``incoming`` is read twice, so it should be stored itself. While it is small
    next to ``stored``, only stored rows that equal one of its rows by hash are
    shuffled, not the whole table.
    """
    columns = incoming.columns
    own = incoming.select(F.xxhash64(*columns).alias("__row")).distinct()
    if own.count() <= BROADCAST_ROWS:
        hashed = stored.select(*columns, F.xxhash64(*columns).alias("__row"))
        stored = hashed.join(F.broadcast(own), "__row", "left_semi").drop("__row")
    return incoming.exceptAll(stored.select(*columns))
