"""How far the vocabulary of each source departs from the others of its language.

Every task folds whole documents into stripes: a term with the number of
documents that hold it and its count in each source. Stripes leave a task when
it holds many entries, and merge by term. A merged stripe has all that is
needed to compare the sources in that term, so no pair of sources and term is
ever shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
# Terms and counts that a task holds before it sends its stripes on.
HELD_ENTRIES = 400_000
# Bytes of a text that are split into terms at once.
_TEXT_AT_ONCE = 1 << 20
# Terms compared at once; times the sources of their language this bounds the memory.
_CELLS_AT_ONCE = 1 << 20

# Letters A to Z fold to a to z; other bytes below 128 part the terms.
_FOLD = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

STRIPES = "lang string, term string, documents long, counts array<struct<source: string, n: long>>"


def _terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in portions, so that a very long text is never held as one list."""
    raw, start = text.encode().translate(_FOLD), 0
    while start < len(raw):
        stop = raw.find(b" ", start + _TEXT_AT_ONCE)
        stop = len(raw) if stop < 0 else stop
        yield raw[start:stop].split()
        start = stop


def _stripes(documents: dict[str, Counter], counts: dict[str, dict[str, Counter]]) -> Iterator[pa.RecordBatch]:
    """One row per language and term held."""
    for lang, held in documents.items():
        place = dict(zip(held, range(len(held)), strict=True))
        sources = list(counts[lang])
        own = [counts[lang][source] for source in sources]
        at = np.concatenate([np.fromiter(map(place.__getitem__, c), np.int64, len(c)) for c in own])
        n = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in own])
        source = np.repeat(np.arange(len(own)), [len(c) for c in own])
        by = np.argsort(at, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(held)))]).astype(np.int32)
        entries = [pa.array(sources, pa.string()).take(pa.array(source[by])), pa.array(n[by])]
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(entries, ["source", "n"]))
        terms = pa.array(list(held), pa.binary()).cast(pa.string())
        columns = [pa.array([lang] * len(held), pa.string()), terms, pa.array(list(held.values()), pa.int64()), lists]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "documents", "counts"])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    documents: dict[str, Counter] = defaultdict(Counter)
    counts: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
    read = 0
    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            lang, own = lang.as_py(), set()
            counter = counts[lang][source.as_py()]
            for terms in _terms(text.as_py()):
                counter.update(terms)
                own.update(terms)
            documents[lang].update(own)
            read += len(own)
            if read < HELD_ENTRIES // 8:
                continue
            read = 0
            if sum(len(c) for sources in counts.values() for c in sources.values()) > HELD_ENTRIES:
                yield from _stripes(documents, counts)
                documents.clear()
                counts.clear()
    yield from _stripes(documents, counts)


def term_stripes(docs: DataFrame) -> DataFrame:
    """Document frequency and counts by source of every term, for ``docs`` with lang, source and text without NULLs."""
    stripes = docs.select("lang", "source", "text").mapInArrow(_fold, STRIPES)
    # Stripes of a term meet once; both sums below reuse that partitioning.
    entries = stripes.repartition("lang", "term").select(
        "lang", "term", "documents", F.posexplode("counts").alias("place", "count")
    )
    first = F.when(F.col("place") == 0, F.col("documents")).otherwise(0)
    summed = entries.groupBy("lang", "term", "count.source").agg(F.sum(first).alias("documents"), F.sum("count.n").alias("n"))
    return summed.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("counts")
    )


def smoothed_shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (count + 2) / total)`` in whole numbers; long division keeps large counts in range."""
    rest, share = counts + 2, np.zeros(np.broadcast(counts, totals).shape, np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digits
    return share + 1


def _distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed distances of all pairs of sources, and the terms that a source has more often than its language."""
    for batch in batches:
        langs = batch.column(0).to_pylist()
        starts = [i for i in range(len(langs)) if not i or langs[i] != langs[i - 1]] + [len(langs)]
        for begin, end in zip(starts[:-1], starts[1:], strict=True):
            lang, total = langs[begin], batch.column(4)[begin].as_py()
            sources = batch.column(3)[begin].as_py()
            names, totals = [s["source"] for s in sources], np.array([s["total"] for s in sources], np.int64)
            place = {name: i for i, name in enumerate(names)}
            step = max(1, _CELLS_AT_ONCE // len(names))
            for start in range(begin, end, step):
                own = batch.slice(start, min(step, end - start))
                entries = own.column(2).flatten()
                held = np.repeat(np.arange(len(own)), own.column(2).value_lengths().to_numpy())
                source = np.fromiter(map(place.__getitem__, entries.field("source").to_pylist()), np.int64, len(held))
                counts = np.zeros((len(names), len(own)), np.int64)
                counts[source, held] = entries.field("n").to_numpy()
                p = smoothed_shares(counts, totals[:, None])
                q = smoothed_shares(counts.sum(axis=0), np.int64(total))
                for i in range(len(names) - 1):
                    values = _distances(p[i + 1 :], p[i]).sum(axis=1)
                    for of, item in ((names[i : i + 1] * len(values), names[i + 1 :]), (names[i + 1 :], names[i : i + 1] * len(values))):
                        yield _rows(lang, of, "pair", item, values)
                source, term = np.nonzero((counts > 0) & (p > q))
                items = own.column(1).take(pa.array(term)).to_pylist()
                yield _rows(lang, [names[s] for s in source], "term", items, _distances(p[source, term], q[term]))


def _rows(lang: str, sources: list[str], part: str, items: list[str], values: np.ndarray) -> pa.RecordBatch:
    columns = [[lang] * len(items), sources, [part] * len(items), items]
    return pa.RecordBatch.from_arrays(
        [*[pa.array(c, pa.string()) for c in columns], pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"]
    )


def source_divergence(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Compare the sources of each language by their terms: lang, source, part, item, value and rank.

    A term is a run of letters A to Z (case folded) and characters beyond ASCII.
    Terms in at least ``least_documents`` documents of a language count there.
    Part ``pair`` gives the distance to every other source of the language; part
    ``term`` the ``top_terms`` terms that the source has more often than its
    language. Ranks start at 1 with the highest value, ties by item.

    NULL texts, languages and sources count as empty. A source without terms is
    compared too, and a language without common terms gives distances of 0.
    Every row is a document, repeated rows too. An empty table gives no rows;
    other columns are left out. The sources of one language must fit in a row.
    """
    named = docs.select(
        *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))]
    )
    kept = term_stripes(named).where(F.col("documents") >= least_documents).checkpoint()
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    counts = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = named.select("lang", "source").distinct().join(counts, ["lang", "source"], "left").join(terms, "lang", "left")
    smoothing = 2 * F.coalesce("terms", F.lit(0))
    n = F.coalesce("n", F.lit(0))
    langs = groups.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", (n + smoothing).alias("total")))).alias("sources"),
        (F.sum(n) + F.first(smoothing)).alias("total"),
    ).checkpoint()

    size = langs.agg(F.sum(F.size("sources"))).first()[0] or 0
    matched = lookup_join(kept, langs.withColumnRenamed("lang", "of"), "lang", "of", at_most=size)
    found = matched.select("lang", "term", "counts", "sources", "total").mapInArrow(
        _compare, "lang string, source string, part string, item string, value long"
    )
    # Every pair gets a row, also in a language without common terms.
    pairs = langs.select("lang", F.explode("sources.source").alias("source"), "sources").select(
        "lang", "source", F.lit("pair").alias("part"), F.explode("sources.source").alias("item"), F.lit(0).cast("long").alias("value")
    )
    values = pairs.where("source != item").unionByName(found).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = values.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
