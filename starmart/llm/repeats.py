"""Find windows of text that stand more than once in a corpus.

The hash of every window is too much to shuffle. Neighbouring windows are
therefore compacted: windows that share their least k-gram (the anchor) form
one run, and a run travels as a single row. Equal windows have equal anchors,
so all places of a window meet under one key. Runs that are equal as a whole
are settled there. Only where runs of one anchor differ, at the ends of a
repeated passage, is one run of each text looked at window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.hashing import RunHashes, text_bytes
from starmart.llm.text import in_portions, row_key

# From bytes and text bounds to unit values and text bounds in units.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` successive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first least value of every ``width`` (up to 128) successive ones, told by their upper 56 bits.

    Places are packed into the lower 8 bits, which start over every 256 places.
    A second packing, shifted by half, serves the windows where the first does.
    """
    starts = np.arange(len(values) - width + 1)
    upper = values & ~np.uint64(255)
    places = np.arange(len(values), dtype=np.uint64)
    found = [
        (_sliding_least(upper | (places + np.uint64(shift) & np.uint64(255)), width) & np.uint64(255)).astype(np.int64) - shift
        for shift in (0, 128)
    ]
    return starts + ((np.where((starts & 255) + width > 256, found[1], found[0]) - starts) & 255)


def compact_windows(
    values: np.ndarray, bounds: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows under one anchor: first start, number of windows, anchor and content hash.

    Equal windows have their anchor at the same place in them, so no two windows
    of a run are equal. Windows may hold up to 128 k-grams.
    """
    none = np.zeros(0, np.int64)
    if len(values) < window:
        return none, none, none, none
    hashes = RunHashes(values)
    grams = hashes.every(gram)
    anchors = _leftmost_least(grams, window - gram + 1)
    text = np.searchsorted(bounds, np.arange(len(anchors)), side="right")
    whole = np.arange(len(anchors)) + window <= bounds[np.minimum(text, len(bounds) - 1)]
    begins = np.ones(len(anchors), bool)
    begins[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(begins)
    # Windows that would reach into the next text come last in their text.
    counts = np.add.reduceat(whole.astype(np.int64), starts)
    starts, counts = starts[counts > 0], counts[counts > 0]
    return starts, counts, grams[anchors[starts]] & ~np.uint64(255), hashes.at(starts, counts + (window - 1))


def repeated_spans(
    docs: DataFrame, units: Units, window: int, gram: int, keep_first: bool, key: str, text: str
) -> DataFrame:
    """Spans covered by repeated windows: ``row_key`` and an array ``spans`` of start and end, in units.

    With ``keep_first`` the first place of each window is spared: the one with
    the smallest key, or the earliest start in the same text.
    """
    keyed = keyed_texts(docs, key, text)

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in in_portions(batch.column(2), 1 << 20):
                values, bounds = units(*text_bytes(texts))
                starts, counts, anchors, content = compact_windows(values, bounds, window, gram)
                at = np.searchsorted(bounds, starts, side="right") - 1
                rows = pa.array(at + done)
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchors.view(np.int64)),
                        pa.array(content.view(np.int64)),
                        batch.column(0).take(rows),
                        batch.column(1).take(rows),
                        pa.array((starts - bounds[at]).astype(np.int32)),
                        pa.array(counts.astype(np.int32)),
                    ],
                    ["anchor", "content", "row_key", "id", "start", "count"],
                )

    kind = keyed.schema["id"].dataType.simpleString()
    runs = keyed.mapInArrow(
        compact, f"anchor long, content long, row_key long, id {kind}, start int, count int"
    )

    def repeated(*group: str) -> Column:
        """Whether the row's text stands elsewhere too, or earlier if first places stay."""
        own = Window.partitionBy(*group)
        if keep_first:
            return F.rank().over(own.orderBy("id", "row_key", "start")) > 1
        return F.count(F.lit(1)).over(own) > 1

    # The same sort serves every window function below.
    anchor = Window.partitionBy("anchor").orderBy("content", "id", "row_key", "start")
    anchor = anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    one = Window.partitionBy("anchor", "content").orderBy("id", "row_key", "start")
    judged = runs.select(
        "*",
        repeated("anchor", "content").alias("repeated"),
        F.row_number().over(one).alias("nth"),
        (F.min("content").over(anchor) != F.max("content").over(anchor)).alias("branches"),
    ).where("repeated OR branches AND nth = 1")
    # One place of each text that shares its anchor with other texts is looked at closely.
    looked_at = F.when(F.col("branches") & (F.col("nth") == 1), F.struct("start", "count"))
    settled = F.when(F.col("repeated"), F.struct("start", (F.col("start") + F.col("count") + (window - 1)).alias("end")))
    per_text = judged.groupBy("row_key").agg(
        F.collect_list(looked_at).alias("open"), F.collect_list(settled).alias("settled")
    ).checkpoint()

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in in_portions(batch.column(2), 1 << 20):
                values, bounds = units(*text_bytes(texts))
                runs = batch.column(3).slice(done, len(texts))
                at = np.repeat(np.arange(len(texts)), runs.value_lengths().to_numpy(zero_copy_only=False))
                counts = runs.flatten().field("count").to_numpy().astype(np.int64)
                first = np.repeat(runs.flatten().field("start").to_numpy() - np.cumsum(counts) + counts, counts)
                starts, at = first + np.arange(len(first)), np.repeat(at, counts)
                rows = pa.array(at + done)
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(RunHashes(values).at(starts + bounds[at], window).view(np.int64)),
                        batch.column(0).take(rows),
                        batch.column(1).take(rows),
                        pa.array(starts.astype(np.int32)),
                    ],
                    ["content", "row_key", "id", "start"],
                )

    opened = per_text.where(F.size("open") > 0).select("row_key", "open")
    windows = keyed.join(opened, "row_key").mapInArrow(expand, f"content long, row_key long, id {kind}, start int")
    found = (
        windows.withColumn("repeated", repeated("content"))
        .where("repeated")
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("start", (F.col("start") + window).alias("end"))).alias("spans"))
    )
    return (
        per_text.where(F.size("settled") > 0)
        .select("row_key", F.col("settled").alias("spans"))
        .unionByName(found)
        .groupBy("row_key")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


# Beyond so many keys, they are joined by a shuffle instead of a broadcast.
BROADCAST_KEYS = 1_000_000


def with_keys(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """The texts whose ``row_key`` is among the distinct ``keys``."""
    return keyed.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, "row_key", "left_semi")


def keyed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Key of content, id and text of every row; both joins with the texts share this shuffle."""
    return docs.select(
        row_key(f"`{key}`", f"`{text}`").alias("row_key"),
        F.col(f"`{key}`").alias("id"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
    )


def covered(spans: pa.ListArray, row: int, size: int) -> np.ndarray:
    """Which of ``size`` units the spans of one row cover."""
    own = spans[row].values
    depth = np.zeros(size + 1, np.int64)
    if own is not None and len(own):
        np.add.at(depth, own.field("start").to_numpy(), 1)
        np.add.at(depth, own.field("end").to_numpy(), -1)
    return np.cumsum(depth[:-1]) > 0
