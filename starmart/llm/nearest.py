"""Exact search for the largest inner products with a table of pivots.

Vectors get one more component that gives them all the same length, which
turns the largest inner product into the smallest distance. Distances to a few
pivots then bound every other distance from below. Candidates are evaluated in
the order of their bounds until no bound can reach the scores found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 8
PIVOT_SAMPLE = 1_000
BLOCK_ROWS = 4_096
BLOCK_QUERIES = 1_024
FIRST_LOOK = 64


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Rows of ``sample`` far from each other, the longest first."""
    chosen = [int((sample**2).sum(axis=1).argmax())]
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, pivots: np.ndarray, radius2: float, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its ``k`` best rows of one block.

    ``radius2`` is the largest squared length of any row. A margin keeps
    rounding from raising a bound above the true distance.
    """
    lift = np.sqrt(np.maximum(radius2 - (rows.astype(float) ** 2).sum(axis=1), 0))
    pivot_lift = np.sqrt(np.maximum(radius2 - (pivots**2).sum(axis=1), 0))
    to_rows = np.sqrt(np.maximum(2 * (radius2 - pivots @ rows.T.astype(float) - np.outer(pivot_lift, lift)), 0))
    lengths2 = (queries.astype(float) ** 2).sum(axis=1)
    to_queries = np.sqrt(np.maximum(lengths2 + radius2 - 2 * (pivots @ queries.T.astype(float)), 0))
    # Sums below 2**53 are exact as floating point numbers, which multiply faster.
    exact = rows.astype(float) if radius2 < 2**52 and lengths2.max(initial=0) < 2**52 else rows
    # Only more than k scores tell which of the other rows can still be left out.
    look = max(FIRST_LOOK, k + 1)
    for q, query in enumerate(queries.astype(exact.dtype)):
        apart = np.abs(to_rows - to_queries[:, q : q + 1]).max(axis=0)
        most = (lengths2[q] + radius2 - apart**2) / 2 + 1e-6 * (1 + lengths2[q] + radius2)
        most[ids == query_ids[q]] = -np.inf
        first = np.argpartition(-most, look)[:look] if len(most) > look else np.arange(len(most))
        scores = exact[first] @ query
        if len(first) > k and len(first) < len(most):
            least = np.partition(scores, -k)[-k]
            rest = most >= least
            rest[first] = False
            rest = np.flatnonzero(rest)
            first, scores = np.concatenate([first, rest]), np.concatenate([scores, exact[rest] @ query])
        own = ids[first] != query_ids[q]
        found, scores = ids[first][own], scores[own].astype(np.int64)
        order = np.lexsort((found, -scores))[:k]
        yield int(query_ids[q]), found[order], scores[order]


def _matrix(cell: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    entries = cell.values
    ids = entries.field("id").to_numpy(zero_copy_only=False)
    flat = entries.field("v").flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(len(ids), -1)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each query's ``k`` rows of highest inner product, from all rows but its own.

    ``vectors`` holds whole-number components; ``is_query`` picks the queries.
    Returns query_id, rank (from 1), the key and score; ties go to the smaller
    key. Vectors that are NULL, empty or hold a NULL take no part; shorter ones
    count as padded with zeros. Rows that repeat a key never match each other.
    Queries meet the rows block by block, and every block returns ``k`` rows per
    query at most.
    """
    v = F.col(f"`{vector}`")
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), v.cast("array<long>").alias("v"), is_query.alias("query"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull()))
    length2 = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"), F.count_if("query").alias("q"), F.max(F.size("v")).alias("width"), F.max(length2).alias("r2")
    ).first()
    spark = vectors.sparkSession
    schema = "query_id long, rank int, id long, score long"
    if not stats.n or not stats.q:
        return spark.createDataFrame([], schema).withColumnRenamed("id", key)
    width, radius2 = stats.width, stats.r2
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("v").collect()
    pivots = choose_pivots(np.array([r.v for r in sample], float))

    def blocks(table: DataFrame, count: int, size: int, name: str) -> DataFrame:
        dealt = table.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(-(-count // size))))
        return dealt.groupBy(name).agg(F.collect_list(F.struct("id", "v")).alias(f"{name}_rows"))

    n_query_blocks = -(-stats.q // BLOCK_QUERIES)
    queries = blocks(rows.where("query"), stats.q, BLOCK_QUERIES, "query_block")
    data = blocks(rows, stats.n, BLOCK_ROWS, "block").withColumn(
        "query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_query_blocks - 1).cast("long")))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, asked in zip(batch.column(0), batch.column(1), strict=True):
                found = list(search_block(*reversed(_matrix(asked)), *reversed(_matrix(block)), pivots, radius2, k))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), pa.int64()),
                        pa.array(np.concatenate([i for _, i, _ in found]), pa.int64()),
                        pa.array(np.concatenate([s for _, _, s in found]), pa.int64()),
                    ],
                    ["query_id", "id", "score"],
                )

    pairs = data.join(queries, "query_block").select("block_rows", "query_block_rows")
    found = pairs.mapInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
