"""Duplicate removal against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
import sys
from collections import defaultdict
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))
from corpora import edited_copies, passages

from starmart.llm import similar_sets
from starmart.llm.line_dedup import drop_similar_lines
from starmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from starmart.llm.passages import remove_repeated_passages
from starmart.llm.similar_sets import cheapest_boundary
from starmart.llm.substrings import remove_repeated_bytes

SCHEMA = "doc_id long, text string"


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def groups(rows):
    sets, root = {d: shingles(t) for d, t in rows}, {d: d for d, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[b] < root[a] and similar(sets[a], sets[b]):
                    root[a], changed = root[b], True
    return [(d, len(sets[d]), root[d]) for d, _ in rows]


def test_near_duplicate_groups(spark):
    rows = edited_copies(3)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == groups(rows)
    kept = sorted(r.doc_id for r in drop_near_duplicates(docs).collect())
    assert kept == sorted({c for _, _, c in groups(rows)})


@pytest.mark.parametrize("block", [3, 128])
def test_every_link_inside_a_group_counts(spark, monkeypatch, block):
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", block)
    rnd = random.Random(8)
    words, rows = [f"w{i}" for i in range(150)], edited_copies(4, 150)
    for i in range(1000, 1080):
        near = [f"x{rnd.randrange(10**6)}" if rnd.random() < 0.015 else w for w in words]
        rows += [(i, " ".join(near))] + [(i + 500, " ".join(near))] * (i % 9 == 0)
    sets = {d: shingles(t) for d, t in rows}
    want = {d: sum(similar(own, other) for other in sets.values()) - bool(own) for d, own in sets.items()}
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: r.n_links for r in found} == want


def test_lines_similar_to_earlier_ones_go(spark):
    copies = edited_copies(5, 240)
    rows = [(i, "\n".join(t or "" for _, t in copies[3 * i : 3 * i + 3])) for i in range(len(copies) // 3)] + [(900, None)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], f"{SCHEMA}, row_key int").repartition(4)
    seen, want = [], []
    for doc, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            own = shingles(line)
            if not any(similar(own, other) for other in seen):
                kept.append(line)
            seen.append(own)
        want.append((doc, None if text is None else "\n".join(kept), 7))
    assert sorted(map(tuple, drop_similar_lines(docs).collect())) == want


@pytest.mark.parametrize("window", [9, 35])
def test_repeated_passages(spark, window):
    rows = passages(5)
    places, texts = defaultdict(list), [(t or "").encode().split() for _, t in rows]
    for k, words in enumerate(texts):
        for i in range(len(words) - window + 1):
            places[tuple(words[i : i + window])].append((k, i))
    gone = [set() for _ in rows]
    for found in places.values():
        for k, i in found if len(found) > 1 else []:
            gone[k].update(range(i, i + window))
    kept = [b" ".join(w for i, w in enumerate(words) if i not in g) for words, g in zip(texts, gone, strict=True)]
    want = [(d, len(w), len(g), hashlib.sha256(k).hexdigest(), k.decode()) for (d, _), w, g, k in zip(rows, texts, gone, kept, strict=True)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, remove_repeated_passages(docs, window=window).collect())) == want


@pytest.mark.parametrize("window", [20, 100])
def test_repeated_bytes(spark, window):
    rows, seen, want = passages(6), set(), []
    for doc, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - window + 1):
            if raw[i : i + window] in seen:
                gone[i : i + window] = b"\1" * window
            seen.add(raw[i : i + window])
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        want.append((doc, len(raw), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest(), kept))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [(*r[:5], bytes(r[5])) for r in remove_repeated_bytes(docs, window=window).collect()]
    assert sorted(found) == want


@pytest.mark.parametrize(
    "remove", [drop_near_duplicates, drop_similar_lines, remove_repeated_passages, remove_repeated_bytes]
)
def test_empty_tables_null_keys_and_repeated_rows(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c"), (1, "d e f"), (1, "d e f"), (1, "g"), (None, None)]
    assert remove(spark.createDataFrame(rows, SCHEMA)).count() >= 4


def test_boundary_follows_the_cost():
    assert cheapest_boundary({5: 100}, 1.0) == 0
    assert cheapest_boundary({5: 100}, 1000.0) >= 5
