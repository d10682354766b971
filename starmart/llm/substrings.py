"""Remove byte strings that already stand earlier in the corpus.

Places are ranked by growing prefixes, as a suffix array by doubling does: by
the least k-gram near them first, then by the whole run of windows around it,
last by the full window. Places that are alone in their rank leave after each
step, so only a small part is ranked to full length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.hashing import byte_values
from starmart.llm.repeats import covered, keyed_texts, repeated_spans

WINDOW_BYTES = 100
GRAM_BYTES = 32


def _bytes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_values(raw), bounds


def remove_repeated_bytes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_BYTES, with_bytes: bool = True
) -> DataFrame:
    """One row per document without the bytes of strings that stand earlier in the corpus.

    A byte goes if a string of ``window`` bytes that covers it also starts at a
    smaller key, or earlier in the same document. Columns: the key, n_bytes,
    n_removed, n_spans (longest removed runs), kept_sha256 and, unless
    ``with_bytes`` is false, kept_bytes, which may cut a character. A NULL text
    is empty; a NULL key comes first. Exact repeated rows count as one document
    and rows that share a key go by their content. Other columns are left out.
    """
    gram = min(GRAM_BYTES, max(1, window // 2))
    spans = repeated_spans(docs, _bytes, window, gram, True, key, text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, digests, kept = [], [], [], [], []
            for row, value in enumerate(batch.column(2)):
                raw = np.frombuffer(value.as_py().encode(), np.uint8)
                gone = covered(batch.column(3), row, len(raw))
                left = raw[~gone].tobytes()
                sizes.append(len(raw))
                removed.append(int(gone.sum()))
                runs.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
                digests.append(hashlib.sha256(left).hexdigest())
                if with_bytes:
                    kept.append(left)
            columns = [batch.column(1)] + [pa.array(c, pa.int64()) for c in (sizes, removed, runs)]
            columns += [pa.array(digests, pa.string())] + [pa.array(kept, pa.binary())] * with_bytes
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept_bytes"] * with_bytes
    joined = keyed_texts(docs, key, text).join(spans, "row_key", "left")
    kinds = [joined.schema["id"].dataType.simpleString(), "long", "long", "long", "string"] + ["binary"] * with_bytes
    schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True))
    return joined.mapInArrow(cut, schema).select(F.col("id").alias(key), *names[1:])
