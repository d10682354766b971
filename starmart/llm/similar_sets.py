"""Exact joins of similar sets of word shingles, for documents or for lines.

Two sets match if they share at least ``SIMILAR`` of their union. Ordered by
rarity, matching sets share a token among their first ones, so only those are
joined. Tokens that many sets hold come last in that order. Small sets are
joined by their subsets instead, which hardly any other set shares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.hashing import RunHashes, mixed, text_bytes, word_values
from starmart.llm.repeats import with_keys
from starmart.llm.text import in_portions

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Sets of up to this many tokens match only if one holds the other.
MOST_SMALL = 8
FREQUENT_TOKENS = 200_000
_COUNTED_TOGETHER = 4_000_000
# Sets, and tokens of sets, that are compared with others in one place.
BLOCK_SETS = 128
BLOCK_TOKENS = 1_000_000
_TOKENS_AT_ONCE = 4_096


def shingle_sets(texts: pa.Array, by_line: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of every text, or of every line: token and set number, then each set's text and line number.

    A set of fewer words than a shingle has its whole word sequence as one
    token. Letters A to Z are folded to lower case. Tokens may repeat in a set.
    """
    raw, bounds = text_bytes(texts)
    edges = np.union1d(bounds, np.flatnonzero(raw == 10) + 1) if by_line else bounds
    values, starts, _ = word_values(raw, bounds, lower=True)
    first = np.searchsorted(starts, edges)
    words = np.diff(first)
    counts = np.where(words > 0, np.maximum(words - (SHINGLE_WORDS - 1), 1), 0)
    sets = np.repeat(np.arange(len(words)), counts)
    at = np.arange(len(sets)) - np.repeat(np.cumsum(counts) - counts - first[:-1], counts)
    tokens = RunHashes(values).at(at, np.minimum(words, SHINGLE_WORDS)[sets])
    text = np.searchsorted(bounds, edges[:-1], side="right") - 1 if by_line else np.arange(len(texts))
    line = np.arange(len(words)) - np.searchsorted(text, text) if by_line else np.zeros(len(words), np.int64)
    return tokens, sets, text, line


@dataclass
class TokenOrder:
    """Rarity order of tokens (frequent ones by count, after all others) and the size of small sets."""

    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    small: int = MOST_SMALL

    def count(self, tokens: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, tokens), len(self.frequent) - 1)
        return np.where(self.frequent[at] == tokens, self.counts[at], 0)


def _subset_sizes(size: int, small: int) -> list[int]:
    return [m for m in range(1, min(size, small) + 1) if 100 * m >= SIMILAR_PERCENT * size]


def cheapest_boundary(sizes: dict[int, int], list_length: float) -> int:
    """The size up to which enumerating subsets costs less than scanning lists of ``list_length`` sets."""

    def cost(small: int) -> float:
        subsets = sum(n * sum(comb(s, m) for m in _subset_sizes(s, small)) for s, n in sizes.items())
        lists = sum(n * (1 + s * (100 - SIMILAR_PERCENT) // 100) * list_length for s, n in sizes.items() if s > small)
        return subsets + lists

    return min(range(MOST_SMALL + 1), key=cost)


def learn_order(keyed: DataFrame, by_line: bool) -> TokenOrder:
    """Count shingles over all texts and keep the most frequent; any order is right, a good one is fast.

    Each task sends only tokens that recur in it; sums of them, cut to
    ``FREQUENT_TOKENS``, reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, few = [], 0, np.zeros(2 * MOST_SMALL, np.int64)

        def rows() -> Iterator[pa.RecordBatch]:
            tokens, n = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, np.uint64), few[:0])
            often = n >= 4
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(["token", "size", "list"], [often.sum(), len(few), 2])),
                    pa.array(np.concatenate([tokens[often].view(np.int64), np.arange(len(few)), [0, 1]])),
                    pa.array(np.concatenate([n[often], few, [len(tokens), n.sum()]])),
                ],
                ["kind", "value", "n"],
            )
            few[:] = 0

        for batch in batches:
            for texts in in_portions(batch.column(2), 1 << 20):
                tokens, sets, text, _ = shingle_sets(texts, by_line)
                few += np.bincount(np.minimum(np.bincount(sets, minlength=len(text)), len(few) - 1), minlength=len(few))
                held.append(tokens)
                size += len(tokens)
                if size > _COUNTED_TOGETHER:
                    yield from rows()
                    held, size = [], 0
        yield from rows()

    sums = keyed.mapInArrow(count, "kind string, value long, n long").groupBy("kind", "value").agg(F.sum("n").alias("n"))
    found = sums.orderBy(F.col("kind") == "token", F.desc("n"), "value").limit(FREQUENT_TOKENS).toPandas()
    top = found[found["kind"] == "token"].astype({"value": "int64"})
    frequent = top["value"].to_numpy().view(np.uint64)
    order = np.argsort(frequent)
    sizes = {r.value: r.n for r in found[found["kind"] == "size"].itertuples() if 0 < r.value < 2 * MOST_SMALL - 1}
    lists = {r.value: r.n for r in found[found["kind"] == "list"].itertuples()}
    return TokenOrder(frequent[order], top["n"].to_numpy()[order], cheapest_boundary(sizes, lists.get(1, 0) / max(lists.get(0, 0), 1)))


def _ordered(tokens: np.ndarray, sets: np.ndarray, count: int, order: TokenOrder):
    """Distinct tokens of each set, rarest first, with their places, the set sizes and a hash per set."""
    by = np.lexsort((tokens, order.count(tokens), sets))
    tokens, sets = tokens[by], sets[by]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (sets[1:] != sets[:-1])
    tokens, sets = tokens[new], sets[new]
    sizes = np.bincount(sets, minlength=count)
    starts = np.cumsum(sizes) - sizes
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(tokens), dtype=np.uint64)])
    hashes = mixed(sums[starts + sizes] - sums[starts])
    return tokens, sets, np.arange(len(tokens)) - starts[sets], sizes, hashes


def _parities(tokens: np.ndarray, sizes: np.ndarray, half: int) -> np.ndarray:
    """One half of a set's 128 parity bits; each token flips the bit that seven of its own bits name."""
    mine = (tokens >> np.uint64(6) & np.uint64(1)) == half
    flips = np.where(mine, np.uint64(1) << (tokens & np.uint64(63)), np.uint64(0))
    parities = np.zeros(len(sizes), np.uint64)
    some = sizes > 0
    if some.any():
        parities[some] = np.bitwise_xor.reduceat(flips, (np.cumsum(sizes) - sizes)[some])
    return parities.view(np.int64)


def may_be_close(size: Column, parity: Column, other_size: Column, other_parity: Column) -> Column:
    """Whether two sets may match by their parity bits, of which no more differ than tokens do."""
    apart = sum(F.bit_count(parity[half].bitwiseXOR(other_parity[half])) for half in ("even", "odd"))
    return (100 + SIMILAR_PERCENT) * apart <= (100 - SIMILAR_PERCENT) * (size + other_size)


def _subsets(tokens: np.ndarray, small: int) -> np.ndarray:
    values = mixed(tokens)
    return np.array(
        [mixed(np.sum(values[list(own)], dtype=np.uint64)[None])[0] for m in _subset_sizes(len(tokens), small) for own in combinations(range(len(tokens)), m)],
        np.uint64,
    )


def describe_sets(keyed: DataFrame, by_line: bool, order: TokenOrder, signatures: bool) -> DataFrame:
    """One row per set: row_key, id, line, set (a hash of its content), size and parity bits.

    With ``signatures`` instead one row per token to join by: token, set, size
    and place; copies of a set in one batch are sent once.
    """
    sent = keyed.sparkSession.sparkContext.broadcast(order)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = sent.value
        for batch in batches:
            done = 0
            for texts in in_portions(batch.column(2), 1 << 20):
                tokens, sets, text, line = shingle_sets(texts, by_line)
                tokens, sets, places, sizes, hashes = _ordered(tokens, sets, len(text), order)
                if not signatures:
                    rows = pa.array(text + done)
                    columns = [batch.column(0).take(rows), batch.column(1).take(rows)]
                    columns += [pa.array(line), pa.array(hashes.view(np.int64)), pa.array(sizes)]
                    columns += [pa.array(_parities(tokens, sizes, half)) for half in (0, 1)]
                    yield pa.RecordBatch.from_arrays(columns, ["row_key", "id", "line", "set", "size", "even", "odd"])
                    done += len(texts)
                    continue
                once = np.zeros(len(text), bool)
                once[np.unique(hashes, return_index=True)[1]] = True
                first = places < sizes[sets] + 1 + (-SIMILAR_PERCENT * sizes[sets] // 100)
                first &= once[sets] & (sizes[sets] > order.small)
                starts = np.cumsum(sizes) - sizes
                few = np.flatnonzero(once & (sizes > 0) & (sizes <= order.small * 100 // SIMILAR_PERCENT))
                subsets = [_subsets(tokens[starts[s] : starts[s] + sizes[s]], order.small) for s in few]
                of = np.concatenate([sets[first], np.repeat(few, list(map(len, subsets))).astype(np.int64)])
                columns = [np.concatenate([tokens[first], *subsets]), hashes[of], sizes[of].astype(np.int32)]
                columns.append(np.concatenate([places[first], np.zeros(len(of) - first.sum(), np.int64)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0].view(np.int64)), pa.array(columns[1].view(np.int64)), *map(pa.array, columns[2:])],
                    ["token", "set", "size", "place"],
                )

    if signatures:
        return keyed.mapInArrow(describe, "token long, set long, size int, place int")
    kind = keyed.schema["id"].dataType.simpleString()
    return keyed.mapInArrow(describe, f"row_key long, id {kind}, line long, set long, size long, even long, odd long")


def set_contents(keyed: DataFrame, by_line: bool) -> DataFrame:
    """The tokens of every set of the given texts: set and tokens."""

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in in_portions(batch.column(2), 1 << 20):
                tokens, sets, text, _ = shingle_sets(texts, by_line)
                tokens, _, _, sizes, hashes = _ordered(tokens, sets, len(text), TokenOrder())
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(tokens.view(np.int64))
                )
                once = pa.array(np.unique(hashes, return_index=True)[1])
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)).take(once), lists.take(once)], ["set", "tokens"])

    return keyed.mapInArrow(contents, "set long, tokens array<long>")


def may_match(size: Column, place: Column, other_size: Column, other_place: Column) -> Column:
    """Length and position filters for two sets that share a token."""
    most = F.least(size - place, other_size - other_place)
    enough = (100 + SIMILAR_PERCENT) * most >= SIMILAR_PERCENT * (size + other_size)
    return enough & (100 * F.least(size, other_size) >= SIMILAR_PERCENT * F.greatest(size, other_size))


def shared_tokens(signatures: DataFrame) -> DataFrame:
    """The rows of ``signatures`` whose token several sets have, with the least set of the token as ``lead``."""
    order = Window.partitionBy("token").orderBy("set")
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = signatures.select(
        "*", F.lag("set").over(order).alias("before"), F.first("set").over(every).alias("lead"), F.last("set").over(every).alias("last")
    )
    several = rows.where("lead != last AND (before IS NULL OR before != set)")
    return several.select("token", "set", "size", "place", "lead")


def _in_blocks(shared: DataFrame) -> DataFrame:
    """Each set with its first tokens and a ``block`` of sets that mostly share some.

    Any division gives the same links; sets that share tokens are best kept together.
    """
    fronts = shared.groupBy("set").agg(F.min("lead").alias("lead"), F.first("size").alias("size"), F.collect_list("token").alias("tokens"))
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("size") / BLOCK_TOKENS))
    part = F.pmod(F.xxhash64("set"), F.col("parts"))
    return fronts.join(fronts.groupBy("lead").agg(parts.alias("parts")), "lead").select(
        "set", "size", "tokens", F.xxhash64("lead", part).alias("block")
    )


def _common(tokens: np.ndarray, sets: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many tokens each set of ``left`` has in common with each of ``right``; both are masks of the sets."""
    _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    several = counts[codes] > 1
    codes, sets = (np.cumsum(counts > 1) - 1)[codes[several]], sets[several]
    by = np.argsort(codes, kind="stable")
    codes, sets = codes[by], sets[by]
    total = np.zeros((left.sum(), right.sum()), np.int64)
    for start in range(0, codes[-1] + 1 if len(codes) else 0, _TOKENS_AT_ONCE):
        some = slice(*np.searchsorted(codes, [start, start + _TOKENS_AT_ONCE]))
        held = np.zeros((len(left), codes[some][-1] + 1 - start), np.float32)
        held[sets[some], codes[some] - start] = 1
        total += (held[left] @ held[right].T).astype(np.int64)
    return total


def _compare_blocks(cells: DataFrame, schema: str, judge: Callable[..., tuple[np.ndarray, ...]]) -> DataFrame:
    """Compare the sets (set, size, tokens, docs) of block ``a`` with those of block ``b``, for each such pair of blocks.

    ``judge`` gets the masks of both blocks, the common tokens of their sets and
    the sets' columns. It returns a mask of the sets to send on, and their columns.
    """
    held = F.collect_list(F.struct((F.col("block") == F.col("a")).alias("own"), "set", "size", "tokens", "docs"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = batch.column(2).offsets.to_numpy()
            entries = batch.column(2).values
            own, ids, sizes, docs = (entries.field(c).to_numpy(zero_copy_only=False) for c in ("own", "set", "size", "docs"))
            ends = entries.field("tokens").offsets.to_numpy()
            tokens = entries.field("tokens").values.to_numpy(zero_copy_only=False)
            found = []
            for a, b, start, stop in zip(batch.column(0).to_numpy(), batch.column(1).to_numpy(), bounds[:-1], bounds[1:], strict=True):
                at = slice(start, stop)
                left = own[at]
                right = left if a == b else ~left
                if not (left.any() and right.any()):
                    continue
                sets = np.repeat(np.arange(stop - start), np.diff(ends[start : stop + 1]))
                common = _common(tokens[ends[start] : ends[stop]], sets, left, right)
                if a == b:
                    np.fill_diagonal(common, 0)
                some, *columns = judge(left, right, common, ids[at], sizes[at], docs[at])
                n = int(some.sum())
                found.append([np.full(n, a), np.full(n, b), np.where(left, a, b)[some], ids[at][some], *columns])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names)

    names = [column.split()[0] for column in schema.split(", ")]
    return cells.groupBy("a", "b").agg(held.alias("held")).mapInArrow(compare, schema)


def _may_link(left, right, common, ids, sizes, docs) -> tuple[np.ndarray, ...]:
    """The sets that may still match another one after all first, rarest tokens are compared.

    Where the first tokens of one set end before those of the other, each of
    them is settled: the sets have it in common here or not at all. Only the
    tokens behind can add to what is counted. Small sets are joined by subsets
    and pass.
    """
    a, b = sizes[left].astype(np.int64)[:, None], sizes[right].astype(np.int64)[None]
    behind = -(-SIMILAR_PERCENT * np.maximum(a, b) // 100) - 1
    enough = (100 + SIMILAR_PERCENT) * (common + behind) >= SIMILAR_PERCENT * (a + b)
    enough |= np.minimum(a, b) <= MOST_SMALL * 100 // SIMILAR_PERCENT
    enough &= (common > 0) & (100 * np.minimum(a, b) >= SIMILAR_PERCENT * np.maximum(a, b))
    some = np.zeros(len(ids), bool)
    some[left] |= enough.any(axis=1)
    some[right] |= enough.any(axis=0)
    return (some,)


def _links(left, right, common, ids, sizes, docs) -> tuple[np.ndarray, ...]:
    """The sets that match others here, the least set that each reaches, and how many documents hold its matches."""
    link = (100 + SIMILAR_PERCENT) * common >= SIMILAR_PERCENT * (sizes[left].astype(np.int64)[:, None] + sizes[right][None])
    if left is right:
        np.fill_diagonal(link, False)
    n = np.zeros(len(ids), np.int64)
    n[left] += link @ docs[right]
    if left is not right:
        n[right] += link.T @ docs[left]
    roots, before = ids.copy(), None
    while before is None or (roots != before).any():
        before = roots.copy()
        most = np.iinfo(np.int64).max
        roots[left] = np.minimum(roots[left], np.where(link, roots[right][None], most).min(axis=1))
        roots[right] = np.minimum(roots[right], np.where(link, roots[left][:, None], most).min(axis=0))
    some = n > 0
    return some, roots[some], n[some]


def linked_sets(shared: DataFrame, keyed: DataFrame, members: DataFrame) -> DataFrame:
    """All links between different sets, summed up: ``set``, a smaller or equal set ``root`` it reaches, and ``n``.

    ``members`` has a row_key and set per document; ``n`` counts the documents
    whose sets match. A set may have several rows, whose ``n`` add up. Sets are
    compared block by block, so that a large group of near copies, where nearly
    every two sets match, never becomes a row per pair.
    """
    blocks = _in_blocks(shared).checkpoint()
    # Each set meets only blocks where a set with one of its tokens may match it.
    own = shared.join(blocks.select("set", "block"), "set")
    others = own.groupBy("token", F.col("block").alias("other")).agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.max(F.col("size") - F.col("place")).alias("rest"), F.count(F.lit(1)).alias("n")
    )
    close = (100 * F.col("most") >= SIMILAR_PERCENT * F.col("size")) & (100 * F.col("size") >= SIMILAR_PERCENT * F.col("least"))
    close &= (100 + SIMILAR_PERCENT) * F.least(F.col("size") - F.col("place"), "rest") >= SIMILAR_PERCENT * (F.col("size") + F.col("least"))
    met = own.join(others, "token").where("block != other OR n > 1").where(close)
    met = met.select(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "set").distinct()
    fronts = met.join(blocks, "set").withColumn("docs", F.lit(1).cast("long"))
    left = _compare_blocks(fronts, "a long, b long, block long, set long", _may_link).checkpoint()

    places = members.groupBy("set").agg(F.min("row_key").alias("row_key"), F.count(F.lit(1)).alias("docs"))
    wanted = places.join(left.select("set").distinct(), "set").checkpoint()
    contents = set_contents(with_keys(keyed, wanted.select("row_key").distinct()), by_line=False)
    contents = contents.dropDuplicates(["set"]).join(wanted.select("set", "docs"), "set").withColumn("size", F.size("tokens"))
    schema = "a long, b long, block long, set long, root long, n long"
    return _compare_blocks(left.join(contents, "set"), schema, _links).select("set", "root", "n").checkpoint()


def matching(pairs: DataFrame, keyed: DataFrame, places: DataFrame, by_line: bool) -> DataFrame:
    """The pairs whose sets are similar enough, by their full contents.

    ``places`` names for each set the ``row_key`` of a text that holds it; only
    those texts are read again.
    """
    pairs = pairs.checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(places, "set").checkpoint()
    contents = set_contents(with_keys(keyed, wanted.select("row_key").distinct()), by_line)
    contents = contents.join(wanted, "set", "left_semi").dropDuplicates(["set"]).checkpoint()
    left = contents.select(F.col("set").alias("a"), F.col("tokens").alias("tokens_a"))
    right = contents.select(F.col("set").alias("b"), F.col("tokens").alias("tokens_b"))
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    sizes = F.size("tokens_a") + F.size("tokens_b")
    return both.where((100 + SIMILAR_PERCENT) * common >= SIMILAR_PERCENT * sizes).select("a", "b").checkpoint()
