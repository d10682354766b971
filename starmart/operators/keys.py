"""Surrogate keys and dimension versions.

Keys are dense (``start + 1 .. start + n``) without a global single-task
``row_number``: rows are range-partitioned on the ordering columns and sorted
inside each partition, each row takes its position inside its partition, and
a per-partition offset (a running sum over one count per partition, a table
as small as the partition count) shifts the positions into one sequence.
Partition and position are stored with each row before anything is counted, so
the counts, the numbering and a retried task all see the same positions and
give every row the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.tables import stored_copy

_PART = "__part"
_POS = "__pos"


def assign_keys(
    df: DataFrame,
    key: str,
    start: int | Column = 0,
    order_by: Sequence[Column | str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` numbering the rows ``start + 1``, ``start + 2``, ...

    With ``order_by`` the numbers follow that order (ascending, NULLs first,
    text in code-point order) and do not depend on how the input is split;
    the ordering must be total. Without it rows are numbered in any order,
    with no extra shuffle.

    The numbered rows are stored, so the result can be read many times.
    """
    spark = df.sparkSession
    columns = df.columns
    if order_by:
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    part = F.spark_partition_id().cast("long")
    numbered = stored_copy(
        df.withColumns({_PART: part, _POS: F.monotonically_increasing_id() - F.shiftleft(part, 33)})
    )
    counts = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition, so this window and the broadcast stay small.
    offsets = counts.select(
        _PART, (F.sum("__n").over(Window.orderBy(_PART)) - F.col("__n")).alias("__offset")
    )
    start_col = start if isinstance(start, Column) else F.lit(start).cast("long")
    keyed = numbered.join(F.broadcast(offsets), _PART)
    return keyed.select(
        (start_col + F.col("__offset") + F.col(_POS) + F.lit(1)).alias(key),
        *[F.col(c) for c in columns],
    )


def max_key(df: DataFrame, key: str) -> int:
    """The largest key of a table, 0 when it is empty."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def distinct_keys(df: DataFrame, key: str) -> int:
    """How many different surrogate keys a table holds, NULL not counted.

    Surrogate keys are dense, so a few bitmaps, each for 32,768 neighbouring
    keys, take the place of the keys in the shuffle.
    """
    keys = df.select(F.col(key).cast("bigint").alias("__key")).where("__key IS NOT NULL")
    maps = keys.groupBy(F.bitmap_bucket_number("__key")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("__key")).alias("__bits")
    )
    return maps.agg(F.sum(F.bitmap_count("__bits"))).first()[0] or 0


def latest_versions(dim: DataFrame, id_col: str = "src_customer_id", key: str = "customer_sk") -> DataFrame:
    """The current key per natural id: the version with the highest key.

    An aggregate rather than a window, so a customer with many versions is
    combined map-side before the shuffle.
    """
    return dim.groupBy(id_col).agg(F.max(key).alias(key))


def latest_profile(
    dim: DataFrame,
    columns: Sequence[str] = ("name", "address"),
    id_col: str = "src_customer_id",
    key: str = "customer_sk",
) -> DataFrame:
    """Per natural id, the key and ``columns`` of its highest-key version,
    whatever that version's address or times hold."""
    latest = F.max(F.struct(F.col(key), *[F.col(c) for c in columns]))
    return dim.groupBy(id_col).agg(latest.alias("__v")).select(
        id_col, *[F.col(f"__v.{c}").alias(c) for c in (key, *columns)]
    )


def version_rank(
    dim: DataFrame,
    id_col: str = "src_customer_id",
    key: str = "customer_sk",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number each natural id's versions from the newest (highest key) as 1.

    Works like :func:`assign_keys` per id, so one id with a large share of
    all rows is spread over many tasks instead of one window partition: rows
    are range-partitioned on (id, key descending), each partition's run of an
    id is numbered by position, and the run is offset by the rows of that id
    in earlier partitions (a running sum over one row per partition and id).
    Keys must be unique.
    """
    spark = dim.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(id_col), F.col(key).desc()]
    ranged = dim.select(key, id_col).repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.checkpoint(eager=True)
    part = F.spark_partition_id().cast("long")
    numbered = ranged.withColumns(
        {_PART: part, _POS: F.monotonically_increasing_id() - F.shiftleft(part, 33)}
    )
    runs = numbered.groupBy(_PART, id_col).agg(
        F.min(_POS).alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.partitionBy(id_col).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    ranked = numbered.join(runs, [_PART, id_col])
    rank = (F.col("__before") + F.col(_POS) - F.col("__first") + F.lit(1)).cast("int")
    return ranked.select(key, id_col, rank.alias("version_rank"))
