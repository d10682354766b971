"""Column helpers shared by the text operators.

A word is a run of characters other than space and the controls tab to
carriage return; every operator of this package counts words that way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of ``text`` as an array; NULL and blank text have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content.

    Rows that repeat an id with another text get keys of their own; exact
    repeated rows share one and are treated alike.
    """
    return F.xxhash64(*[F.col(c) for c in columns])


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def in_portions(texts: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """Slices of a string array of about ``size`` bytes each; NULL becomes empty text.

    Python workers go through a batch of rows in such portions, so that what
    they hold beside the batch stays small. A longer text is a portion alone.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        limit = size + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
    # Arrow keeps freed memory for itself; idle workers would hold it until their executor ends.
    del texts
    pa.default_memory_pool().release_unused()


def coded_parts(texts: pa.Array, separator: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The texts split at ``separator``: distinct parts, a code per part, and where each text's parts end."""
    parts = pc.split_pattern(texts, separator)
    coded = parts.flatten().dictionary_encode()
    ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False), ends


def gather_runs(lengths: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """Positions of the items of the ``picked`` runs, for runs of ``lengths`` stored one after another."""
    starts, counts = np.cumsum(lengths) - lengths, lengths[picked]
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[picked] - ends + counts, counts)
