"""Find personal data in texts, by shape and by the words around it.

Addresses, numbers and cards have shapes that patterns can tell. Other
identifiers, such as customer numbers, are known by the words next to them. Such
words are learned from the corpus: those that mostly stand next to known
entities become patterns, and what identifiers they stand next to becomes
known in turn. Each turn scores the graph of patterns and values again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.spans import listed, matches
from starmart.llm.text import let, row_key, words
from starmart.operators.joins import lookup_join


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _is_card(value: Column) -> Column:
    return _digits(value).between(12, 19) & F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", ""))


_UP_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Entity:
    """One kind of personal data: its pattern and what a match must fulfil.

    Patterns start a match only where the previous one ended or where a run of
    their first characters begins, and repeat possessively, so that texts of one
    endless run take a single pass.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]


ENTITIES = (
    Entity(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda x: F.lit(True),
    ),
    Entity(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda x: x.rlike(rf"^{_UP_TO_255}(?:\.{_UP_TO_255}){{3}}$"),
    ),
    Entity("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Entity("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: _digits(x).between(9, 15)),
)
# What may be an identifier where the words around it say so: at least four digits, perhaps after a few letters.
CANDIDATE = Entity("identifier", r"(?<![A-Za-z0-9])[A-Za-z]{0,8}+-?[0-9](?:[./-]?[A-Za-z0-9])++", lambda x: _digits(x) >= 4)

TURNS = 3
# Different known values that a word must stand next to before it can be a pattern.
LEAST_VALUES = 5
# Share of a word's places next to known values from which it is one.
LEAST_CONFIDENCE = 0.5

_SPANS = "array<struct<start:int,kind:int,end:int,value:string,before:string,after:string>>"


def _found(text: Column, entity: Entity, order: int) -> Column:
    return F.transform(
        F.filter(matches(text, entity.pattern, nearby=True), lambda x: entity.valid(x["value"])),
        lambda x: F.struct(x["start"], F.lit(order).alias("kind"), x["end"], x["value"], x["before"], x["after"]),
    )


def _confident_words(mentions: DataFrame, texts: DataFrame, turns: int, least_values: int, least_confidence: float) -> DataFrame:
    """The patterns (``side`` and ``word``) that stand next to known values in most of their places.

    ``mentions`` has a row per value and word next to it. All sums combine
    before their shuffle, and no word's or value's rows are gathered in one task.
    """
    edges = mentions.groupBy("side", "word", "value").agg(F.count(F.lit(1)).alias("n"), F.max("known").alias("known"))
    edges = edges.withColumn("pattern", F.xxhash64("side", "word")).checkpoint()
    seeded = edges.groupBy("pattern", "side", "word").agg(
        F.count_if("known").alias("values"), F.sum("n").alias("most")
    ).where(F.col("values") >= least_values)
    places = texts.select(F.explode(words(F.lower("text"))).alias("of")).groupBy("of").agg(F.count(F.lit(1)).alias("places"))
    # A word that has too many other places can't become confident, whatever its neighbours turn out to be.
    patterns = seeded.join(places, seeded["word"] == places["of"]).where(F.col("most") >= least_confidence * F.col("places"))
    patterns = patterns.select("pattern", "side", "word", "places").checkpoint()
    size = patterns.count()
    keys = patterns.select(F.col("pattern").alias("of"), "places")
    graph = lookup_join(edges.select("pattern", "value", "n", "known"), keys, "pattern", "of", at_most=size).drop("of").checkpoint()

    believed = graph.where("known").select(F.col("value").alias("of")).distinct()
    confident = None
    for _ in range(turns):
        scored = lookup_join(graph, believed.withColumn("sure", F.lit(True)), "value", "of", "left")
        near = F.sum(F.when(F.col("known") | F.col("sure"), F.col("n")).otherwise(0))
        confident = scored.groupBy("pattern").agg((near / F.first("places")).alias("confidence"))
        confident = confident.where(F.col("confidence") >= least_confidence).checkpoint()
        sure = lookup_join(graph, confident.select(F.col("pattern").alias("of")), "pattern", "of", at_most=size)
        believed = sure.select(F.col("value").alias("of")).distinct().checkpoint()
    return patterns.join(confident, "pattern").select("side", "word", "confidence")


def find_personal_data(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    entities: tuple[Entity, ...] = ENTITIES,
    candidate: Entity = CANDIDATE,
    turns: int = TURNS,
    least_values: int = LEAST_VALUES,
    least_confidence: float = LEAST_CONFIDENCE,
) -> DataFrame:
    """One row per document with its personal data.

    Columns: the key; ``n_<kind>``, the valid matches of each of ``entities``;
    ``base`` and ``spans``, texts of ``kind:start:end`` in code points, without and
    with the identifiers found by the words around them; ``n_identifier``, the
    number of those. A word right before or after an identifier tells it if at
    least half of the word's places in the corpus are next to known values, of
    which there must be five. Identifiers that touch a match of ``entities`` are
    part of it and not counted.

    NULL and empty texts hold nothing. Exact repeated rows give equal rows, and
    rows that share a key are told apart by their text. Other columns are left out.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    base = F.array_sort(F.concat(*[_found(body, entity, i) for i, entity in enumerate(entities)]))
    other = _found(body, candidate, len(entities))

    def apart(found: Column) -> Column:
        """Both kinds of spans, without candidates that an entity reaches into."""
        free = lambda x: ~F.exists(found["base"], lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
        return F.struct(found["base"].alias("base"), F.filter(found["other"], free).alias("other"))

    # Held in one value, so that no pattern is searched again for each candidate.
    found = let(F.struct(base.alias("base"), other.alias("other")), apart)
    scanned = docs.select(
        F.col(f"`{key}`").alias("key"), row_key(f"`{key}`", f"`{text}`").alias("row_key"), found.alias("found")
    ).select("key", "row_key", "found.*").checkpoint()

    spans = scanned.select("row_key", F.explode(F.concat("base", "other")).alias("span"))
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"span.{side}").alias("word")) for side in ("before", "after")])
    mentions = spans.select("row_key", "span", F.explode(sides).alias("near")).where("near.word != ''").select(
        "row_key", "span", "near.*", F.xxhash64("span.value").alias("value"), (F.col("span.kind") < len(entities)).alias("known")
    )
    texts = docs.select(body.alias("text"))
    confident = _confident_words(mentions, texts, turns, least_values, least_confidence).checkpoint()
    pattern = F.xxhash64("side", "word")
    told = lookup_join(
        mentions.where("NOT known").select("row_key", "span", pattern.alias("pattern")),
        confident.select(pattern.alias("of")),
        "pattern",
        "of",
        at_most=confident.count(),
    )
    added = told.groupBy("row_key").agg(F.collect_set("span").alias("added"))

    names = [e.name for e in (*entities, candidate)]
    added_spans = F.coalesce("added", F.array().cast(_SPANS))

    def count(order: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == order)).cast("long").alias(f"n_{names[order]}")

    return scanned.join(added, "row_key", "left").select(
        F.col("key").alias(key),
        *[count(i) for i in range(len(entities))],
        F.size(added_spans).cast("long").alias(f"n_{candidate.name}"),
        listed(F.col("base"), names).alias("base"),
        listed(F.array_sort(F.concat("base", added_spans)), names).alias("spans"),
    )
