"""Remove long passages that repeat within or across documents.

Word windows are the edges of a De Bruijn graph over word k-mers. Chains of
edges without a branch are compacted to one row each before Spark joins them;
at branches the single edges are compared. The places of repeated edges in
their sources then give the spans to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.hashing import word_values
from starmart.llm.repeats import covered, keyed_texts, repeated_spans

WINDOW_WORDS = 35
GRAM_WORDS = 10


def _words(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, _, word_bounds = word_values(raw, bounds)
    return values, word_bounds


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS, with_text: bool = True
) -> DataFrame:
    """One row per document without the words that repeated windows of ``window`` words cover.

    Every place of a repeated window goes, the first one too. Columns: the key,
    n_words, n_removed, kept_sha256 and, unless ``with_text`` is false,
    kept_text: the kept words joined by one space. A NULL or blank text has no
    words. Rows are texts of their own, so exact repeated rows remove each
    other's windows. Other columns are left out.
    """
    gram = min(GRAM_WORDS, max(1, window // 2))
    spans = repeated_spans(docs, _words, window, gram, False, key, text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, digests, kept = [], [], [], []
            for row, value in enumerate(batch.column(2)):
                words = value.as_py().encode().split()
                gone = covered(batch.column(3), row, len(words))
                left = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if gone.any() else words)
                totals.append(len(words))
                removed.append(int(gone.sum()))
                digests.append(hashlib.sha256(left).hexdigest())
                if with_text:
                    kept.append(left.decode())
            columns = [batch.column(1), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.string())] * with_text, names)

    names = ["id", "n_words", "n_removed", "kept_sha256"] + ["kept_text"] * with_text
    joined = keyed_texts(docs, key, text).join(spans, "row_key", "left")
    kinds = [joined.schema["id"].dataType.simpleString(), "long", "long", "string"] + ["string"] * with_text
    schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True))
    return joined.mapInArrow(cut, schema).select(F.col("id").alias(key), *names[1:])
