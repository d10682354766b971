"""Byte-level BPE encoding and decoding of whole texts.

A piece of text starts as single bytes. The pair of neighbours with the lowest
rank is merged, the leftmost first among equals, until no pair has a rank. A
segment tree over the byte positions holds the minimum of the pair ranks, so
the next merge is found, and its live neighbours updated, in logarithmic time
however long the piece is.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import coded_parts, gather_runs, in_portions

# Contractions, words, numbers, other signs and white space, each a piece of its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded words that a Python worker remembers before it starts over.
REMEMBERED = 300_000
# Bytes of pieces, padded to their width, that are merged together; each takes about 100 bytes meanwhile.
MERGED_BYTES = 1 << 18

# Bytes of text that are encoded together; a longer text is encoded alone.
PORTION_BYTES = 1 << 20

_NO_PAIR = 1 << 60


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece."""
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    tree = [_NO_PAIR] * (2 * width)
    for i in range(n - 1):
        tree[width + i] = ranks.get(piece[i : i + 2], _NO_PAIR)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    after = list(range(1, n + 2))
    before = list(range(-1, n))

    def put(at: int, rank: int) -> None:
        node = width + at
        tree[node] = rank
        while node > 1:
            node >>= 1
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                break
            tree[node] = least

    while (least := tree[1]) < _NO_PAIR:
        node = 1
        while node < width:
            node *= 2
            if tree[node] != least:
                node += 1
        left = node - width
        right = after[left]
        end = after[right]
        after[left] = end
        before[end] = left
        put(right, _NO_PAIR)
        put(left, ranks.get(piece[left : after[end]], _NO_PAIR) if end < n else _NO_PAIR)
        if left:
            put(before[left], ranks.get(piece[before[left] : end], _NO_PAIR))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class PairTable:
    """The rank of any two neighbouring tokens, looked up for whole arrays at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            (ranks[token[:cut]] << 32 | ranks[token[cut:]]): rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[key] for key in self.keys.tolist()], np.int64)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NO_PAIR >> 16)


def merge_pieces(pieces: list[bytes], pairs: PairTable, width: int) -> list[bytes]:
    """Token ids of many pieces of at most ``width`` bytes, a power of two.

    Every row of ``tree`` is the segment tree of one piece; each turn merges one
    pair in every piece that still has one. Leaves hold rank and position, so
    the root names the leftmost minimum.
    """
    count, places = len(pieces), np.arange(width)
    length = np.fromiter(map(len, pieces), np.int64, count)
    raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
    ids = pairs.byte_ids[raw]
    alive = places < length[:, None]
    tree = np.full((count, 2 * width), _NO_PAIR)
    leaves = pairs(ids[:, :-1], ids[:, 1:]) << 16 | places[:-1]
    tree[:, width:-1] = np.where(alive[:, 1:], leaves, _NO_PAIR)
    level = width
    while level > 1:
        level //= 2
        tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
    after = np.tile(np.arange(1, width + 2), (count, 1))
    before = np.tile(np.arange(-1, width), (count, 1))

    def put(rows: np.ndarray, at: np.ndarray, values: np.ndarray | int) -> None:
        node = width + at
        tree[rows, node] = values
        for _ in range(width.bit_length() - 1):
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    rows = np.arange(count)
    while True:
        least = tree[rows, 1]
        more = least < (_NO_PAIR >> 16) << 16
        rows, least = rows[more], least[more]
        if not len(rows):
            break
        left, merged = least & 0xFFFF, least >> 16
        right = after[rows, left]
        end = after[rows, right]
        ids[rows, left] = merged
        alive[rows, right] = False
        after[rows, left] = end
        before[rows, end] = left
        put(rows, right, _NO_PAIR)
        follows = end < length[rows]
        rank = pairs(merged, ids[rows, np.minimum(end, width - 1)])
        put(rows, left, np.where(follows, rank << 16 | left, _NO_PAIR))
        previous = before[rows, left]
        inner = previous >= 0
        at, previous = rows[inner], previous[inner]
        put(at, previous, pairs(ids[at, previous], merged[inner]) << 16 | previous)
    flat, ends = ids[alive].astype("<u4").tobytes(), 4 * np.cumsum(alive.sum(axis=1))
    return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


class ByteBpe:
    """Encoder and decoder for the tokens of one rank file."""

    # Runs of blanks that hold a space must be split as a whole; so are texts with a NUL.
    _blank = r"[\s\x0B\x{1C}-\x{1F}\x{85}\p{Z}]"
    _undivided = rf"\x00|{_blank} ({_blank}|$)| ( |$)"

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.pairs = PairTable(self.ranks)
        tokens = [b""] * (1 + max(self.ranks.values()))
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self._token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._token_lengths = np.array(list(map(len, tokens)))
        self._find = regex.compile(pattern).findall
        self._parts: dict[str, bytes] = {}

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of each piece; short pieces are merged together."""
        known: dict[str, bytes] = {}
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            raw = piece.encode()
            whole = self.ranks.get(raw)
            if whole is not None:
                known[piece] = whole.to_bytes(4, "little")
            elif len(raw) > 64:
                known[piece] = np.array(merge_piece(raw, self.ranks), "<u4").tobytes()
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append(piece)
        for width, alike in by_width.items():
            for start in range(0, len(alike), MERGED_BYTES // width):
                some = alike[start : start + MERGED_BYTES // width]
                known.update(zip(some, merge_pieces([p.encode() for p in some], self.pairs, width), strict=True))
        return known

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        if len(self._parts) > REMEMBERED:
            self._parts.clear()
        split = {part: self._find(part) for part in set(parts) - self._parts.keys()}
        known = self._encode_pieces({piece for pieces in split.values() for piece in pieces})
        for part, pieces in split.items():
            self._parts[part] = b"".join(map(known.__getitem__, pieces))
        return list(map(self._parts.__getitem__, parts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where each text's ids end.

        Unless a run of blanks holds a space, no piece reaches past the next
        space. Such texts are cut before every space, and each distinct part
        is split into pieces and encoded once.
        """
        whole = pc.match_substring_regex(texts, self._undivided)
        cut = pc.if_else(whole, texts, pc.replace_substring(texts, " ", "\0 "))
        if pc.any(pc.match_substring(pc.filter(texts, whole), "\0")).as_py():
            codes, ends = np.arange(len(texts)), np.arange(1, len(texts) + 1)
            parts = texts.to_pylist()
        else:
            parts, codes, ends = coded_parts(cut, "\0")
        encoded = self._encode_parts(parts)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ids = np.frombuffer(b"".join(encoded), "<u4")[gather_runs(lengths, codes)]
        return ids, np.concatenate([[0], np.cumsum(lengths[codes])])[ends]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens, one after another."""
        return self._token_bytes[gather_runs(self._token_lengths, ids)].tobytes()


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def encode_texts(docs: DataFrame, rank_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_tokens``, digests of the ids and of the decoded bytes, and the ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers; drop the column where it
    is not wanted. A NULL or empty text has no tokens. The rank file is read once
    on the driver and sent to the workers; its size is that of a vocabulary.
    Repeated rows are encoded alike; other columns are left out.
    """
    return _encoded(docs, rank_path, key, text, with_ids=True)


def token_digests(docs: DataFrame, rank_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """:func:`encode_texts` without the ids."""
    return _encoded(docs, rank_path, key, text, with_ids=False)


def _encoded(docs: DataFrame, rank_path: str, key: str, text: str, with_ids: bool) -> DataFrame:
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(ranks.value)
        for batch in batches:
            done = 0
            for texts in in_portions(batch.column(1), PORTION_BYTES):
                n_tokens, id_digests, digests, kept = [], [], [], []
                all_ids, ends = bpe.encode(texts)
                for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                    ids = all_ids[start:end]
                    n_tokens.append(len(ids))
                    id_digests.append(hashlib.sha256(ids).hexdigest())
                    digests.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
                    if with_ids:
                        kept.append(ids.tobytes())
                columns = [batch.column(0).slice(done, len(texts)), pa.array(n_tokens, pa.int64()), pa.array(id_digests, pa.string())]
                columns += [pa.array(digests, pa.string())] + [pa.array(kept, pa.binary())] * with_ids
                yield pa.RecordBatch.from_arrays(columns, names)
                done += len(texts)

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    names = ["key", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids
    kinds = [rows.schema["key"].dataType.simpleString(), "long", "string", "string"] + ["binary"] * with_ids
    schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True))
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)
