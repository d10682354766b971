"""Mix sources of text to target weights with hash thresholds.

Which documents a source gives is decided by a content hash alone: a document
is taken if its hash lies below the source's threshold. A histogram of words
by source and hash bucket locates the threshold, and only the bucket that
holds it is looked at more finely, so no documents are sorted and a rerun
takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import WORD, free_name, row_key

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MAX_COPIES = 2
# Sources are few; beyond this many, their table is joined without a broadcast.
BROADCAST_SOURCES = 10_000
BUCKET_BITS = 16


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET_SHARE, most: float = MAX_COPIES
) -> DataFrame:
    """Add each source's ``target``: its weighted share of the budget in words.

    ``sizes`` has one row per source (``source``, ``source_size``). Weights
    repeat over the sources in code point order, NULL last. No target exceeds
    ``most`` times its source's size; the excess goes to the others by weight.
    With ``level`` words per unit of weight that is ``min(cap, level * weight)``,
    where the level follows from running sums over sources ordered by the level
    at which they reach their cap.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.lit(float(most)) * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(after))
    # The right level is that of the first source which stays below its cap; later ones come out lower.
    reached = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return levels.withColumn("level", F.max(reached).over(everything)).select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def _bucket(level: int) -> Column:
    """Bits of the hash that number its bucket at a level of the histogram."""
    return F.shiftrightunsigned("hash", 64 - BUCKET_BITS * (level + 1)).bitwiseAND((1 << BUCKET_BITS) - 1)


def _boundary(docs: DataFrame, level: int) -> DataFrame:
    """Per source the bucket in which the ``missing`` words run out, and what is missing there."""
    running = Window.partitionBy("source_id").orderBy("bucket")
    sums = docs.groupBy("source_id", "missing", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
    reached = sums.withColumn("total", F.sum("words").over(running))
    return (
        reached.where(F.col("total") > F.col("missing"))
        .groupBy("source_id")
        .agg(F.min(F.struct("bucket", (F.col("missing") - F.col("total") + F.col("words")).alias("rest"), "words")).alias("b"))
        .select("source_id", *[F.col(f"b.{c}").alias(f"{c}_{level}") for c in ("bucket", "rest", "words")])
    )


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET_SHARE,
) -> DataFrame:
    """``docs`` with a last struct column ``mix``: size, source_size, target, copies, taken.

    ``copies`` says how often the mix takes the document (0 to 2) and ``taken``
    is ``copies * size``. Documents are taken whole, so a source misses its
    target by at most about half its boundary document. A NULL source is a
    source of its own; NULL and blank texts have size 0. Exact repeated rows
    share a hash and are taken or left together. If ``docs`` has a column
    ``mix``, the new one takes that name with ``_`` added.
    """
    name = free_name(docs, "mix")
    own = [F.col(f"`{c}`") for c in docs.columns]
    size = F.coalesce(F.regexp_count(f"`{text}`", F.lit(WORD)), F.lit(0)).cast("long")
    content = row_key(f"`{key}`", f"`{text}`")
    # Sources are told apart by a struct, which joins NULL to NULL.
    source_id = F.struct(F.col(f"`{source}`").cast("string").alias("source"), F.col(f"`{source}`").isNull().alias("none"))
    source_id = F.to_json(source_id)
    small = docs.select(
        F.col(f"`{source}`").alias("source"), source_id.alias("source_id"), size.alias("size"), content.alias("hash")
    ).checkpoint()

    sizes = small.groupBy("source", "source_id").agg(F.sum("size").alias("source_size"))
    ids = sizes.select("source", "source_id")
    targets = source_targets(sizes.drop("source_id"), weights, budget)
    plan = targets.join(ids, targets["source"].eqNullSafe(ids["source"])).select("source_id", "source_size", "target")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("whole", whole.cast("long")).withColumn(
        "missing", F.col("target") - F.col("whole") * F.col("source_size")
    ).checkpoint()
    few = plan.count() <= BROADCAST_SOURCES

    def to_sources(table: DataFrame, sources: DataFrame) -> DataFrame:
        return table.join(F.broadcast(sources) if few else sources, "source_id", "left")

    coarse = _boundary(to_sources(small, plan.select("source_id", "missing")), 0)
    edge = to_sources(small, coarse).where(_bucket(0) == F.col("bucket_0")).withColumn("missing", F.col("rest_0"))
    fine = _boundary(edge, 1)
    plan = to_sources(to_sources(plan, coarse), fine).checkpoint()

    row = docs.select(F.struct(*own).alias("row"), source_id.alias("source_id"), size.alias("size"), content.alias("hash"))
    # The last bucket is taken if that brings the source nearer to its target.
    last = (_bucket(1) == F.col("bucket_1")) & (2 * F.col("rest_1") >= F.col("words_1"))
    below = (_bucket(0) < F.col("bucket_0")) | (
        (_bucket(0) == F.col("bucket_0")) & ((_bucket(1) < F.col("bucket_1")) | last)
    )
    # A source whose whole copies meet its target takes no more, not even of texts without words.
    below = F.coalesce(below & (F.col("missing") > 0), F.lit(False))
    copies = F.col("whole") + below.cast("long")
    mix = F.struct(
        "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
    return to_sources(row, plan).select("row.*", mix.alias(name))


def take_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it."""
    mixed = mix_sources(docs, key, text, source)
    name = mixed.columns[-1]
    repeated = mixed.withColumn(name, F.explode(F.array_repeat(F.lit(0), F.col(f"{name}.copies").cast("int"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
