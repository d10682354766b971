"""Vector clusters and source divergences against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from starmart.llm import divergence
from starmart.llm.centroids import cluster_vectors
from starmart.llm.divergence import smoothed_shares, source_divergence


def clustered(rows, clusters, rounds, components):
    """Distances to every centroid with whole Python numbers."""
    kept = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows if v and len(v) == components and all(x is not None and np.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:clusters]]

    def assign():
        far = {i: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for i, v in kept.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in far.items()}

    for _ in range(rounds):
        members = defaultdict(list)
        for i, (c, _) in assign().items():
            members[c].append(kept[i])
        for c, own in members.items():
            centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    found = assign()
    inertia = Counter()
    for c, d in found.values():
        inertia[c] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, (c, d) in sorted(found.items())]


@pytest.mark.parametrize("count", [300, 5, 0])
def test_clusters_equal_those_by_all_distances(spark, count):
    rnd = np.random.default_rng(count)
    rows = [(i, v.tolist()) for i, v in enumerate((rnd.normal(size=(count, 6)) * 0.02).round(3))]
    rows += [(1000 + i, rows[0][1]) for i in range(9) if rows]
    rows += [(2000, None), (2001, []), (2002, [0.1] * 5), (2003, [None] * 6), (2004, [float("nan")] * 6), (2005, [float("-inf")] + [0.0] * 5)]
    found = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4), clusters=7, rounds=3, components=6)
    want = clustered([(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows], 7, 3, 6)
    assert sorted(map(tuple, found.collect())) == want


def audited(rows, least):
    groups, documents, counts = set(), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if c < "\x80" else c for c in t) for t in terms]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        own = {s: counts[of, s] for of, s in groups if of == lang}
        total = sum(own.values(), Counter())

        def shares(count):
            n = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (n + 2 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(total)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        parts = defaultdict(list)
        for a, b in permutations(own, 2):
            parts[a, "pair"].append((-sum(f(p[a][t], p[b][t]) for t in kept), b.encode()))
        for s in own:
            parts[s, "term"] = [(-f(p[s][t], q[t]), t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
        for (s, part), items in parts.items():
            ranked = sorted(items)[: None if part == "pair" else 10]
            out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("held", [50, 400_000])
def test_divergence_equals_counts_in_plain_python(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD_ENTRIES", held)
    monkeypatch.setattr(divergence, "_TEXT_AT_ONCE", 40)
    rnd = random.Random(6)
    words = ["Éa", "éa", "The", "the", "x1y", "漢字", "don't", "_a_", "zz", "\x7fq", "😀"] + [f"w{c}" for c in "abcdefghij"]
    rows = [
        (rnd.choice(["en", "fr", None]), rnd.choice(["a", "b", "é", None]), " ".join(rnd.choices(words, k=rnd.randrange(30))))
        for _ in range(250)
    ]
    rows += [("de", "a", "few words"), ("de", "b", None), ("xx", "only", ""), ("en", "empty", "12 34")] * 2
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, rank int").repartition(5)
    assert sorted(map(tuple, source_divergence(docs).collect())) == audited(rows, 10)
    assert source_divergence(docs.limit(0)).count() == 0


def test_shares_of_large_counts_are_exact():
    counts, total = np.array([0, 10**12, 3 * 10**14]), 4 * 10**14
    assert smoothed_shares(counts, np.int64(total)).tolist() == [1 + 10**9 * (c + 2) // total for c in counts.tolist()]
