"""Language identification: known words first, character n-grams for the rest.

A word that the lexicon knows adds its log frequency in each language. An
unknown word falls back to its character n-grams, the longest known length
first. Lexicon and n-gram tables are learned from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import coded_parts, in_portions

UNKNOWN = "und"
LETTERS_ONLY = r"[^\p{L}]+"
# Labelled texts of each language that the model learns from, about.
TEXTS_PER_LANGUAGE = 1_000
LONGEST_GRAM = 4
# Word scores remembered by a Python worker before it starts over.
REMEMBERED = 300_000


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams: a row each, a column per language.

    ``places`` maps entries to rows, by length of the n-gram; whole words have
    length 0.
    """

    languages: list[str]
    places: dict[int, dict[str, int]]
    rows: np.ndarray

    def look_up(self, word: str) -> list[int]:
        """The row of a known word, or those of its longest known n-grams."""
        if (known := self.places[0].get(word)) is not None:
            return [known]
        padded = f"^{word}$"
        for n in range(LONGEST_GRAM, 0, -1):
            place = self.places[n]
            found = [place[g] for i in range(len(padded) - n + 1) if (g := padded[i : i + n]) in place]
            if found:
                return found
        return []


def _build_model(entries: DataFrame, languages: list[str]) -> LanguageModel:
    """A model of counted entries (lang, length, entry, n), as smoothed log frequencies."""
    places: dict[int, dict[str, int]] = {n: {} for n in range(LONGEST_GRAM + 1)}
    counts: list[np.ndarray] = []
    for row in entries.toLocalIterator():
        at = places[row.length].setdefault(row.entry, len(counts))
        if at == len(counts):
            counts.append(np.full(len(languages), 0.1))
        counts[at][languages.index(row.lang)] += row.n
    rows = np.array(counts).reshape(-1, len(languages))
    for place in places.values():
        own = list(place.values())
        rows[own] = np.log(rows[own]) - np.log(rows[own].sum(axis=0))
    return LanguageModel(languages, places, rows)


def fit_language_model(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", texts: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Learn from about ``texts`` labelled texts per language, picked by a hash of the key.

    Rows without text or language are ignored. What reaches the driver is the
    counts of the labels and every word and n-gram of the picked texts.
    """
    rows = labelled.select(
        F.col(f"`{lang}`").cast("string").alias("lang"),
        F.col(f"`{text}`").alias("text"),
        F.pmod(F.xxhash64(f"`{key}`"), F.lit(1 << 30)).alias("place"),
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {n: {} for n in range(LONGEST_GRAM + 1)}, np.zeros((0, 0)))
    limits = F.create_map(*[F.lit(x) for la in languages for x in (la, int((1 << 30) * min(1.0, texts / sizes[la])))])
    sample = rows.where(F.col("place") < F.get(F.array(limits), F.lit(0))[F.col("lang")])
    words = (
        sample.select("lang", F.explode(F.split(F.lower("text"), LETTERS_ONLY)).alias("entry"))
        .where("entry != ''")
        .groupBy("lang", "entry")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    padded = F.concat(F.lit("^"), "entry", F.lit("$"))

    def grams(n: int):
        starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.struct(F.lit(n).alias("length"), F.substring(padded, i, n).alias("entry")))

    pieces = (
        words.select("lang", "n", F.explode(F.concat(*[grams(n) for n in range(1, LONGEST_GRAM + 1)])).alias("gram"))
        .groupBy("lang", "gram.length", "gram.entry")
        .agg(F.sum("n").alias("n"))
    )
    return _build_model(words.withColumn("length", F.lit(0)).unionByName(pieces), languages)


class _TokenScores:
    """Scores of the tokens met so far: a column per language, then whether it has letters."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.places: dict[str, int] = {}
        self.rows = np.zeros((0, len(model.languages) + 1))

    def of(self, tokens: list[str]) -> np.ndarray:
        """The rows of ``tokens``, looked up in the model where they are new."""
        if len(self.places) > REMEMBERED:
            self.places, self.rows = {}, self.rows[:0]
        new = list(set(tokens) - self.places.keys())
        found, tokens_of, shares, letters = [], [], [], np.zeros(len(new))
        for k, token in enumerate(new):
            word = token if token.isalpha() else "".join(c if c.isalpha() else " " for c in token)
            for part in word.lower().split():
                rows = self.model.look_up(part)
                letters[k] = 1
                found += rows
                tokens_of += [k] * len(rows)
                shares += [1 / len(rows)] * len(rows)
        weighted = self.model.rows[found] * np.array(shares)[:, None]
        sums = [np.bincount(tokens_of, weighted[:, c], len(new)) for c in range(len(self.model.languages))]
        self.places.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
        self.rows = np.concatenate([self.rows, np.stack([*sums, letters], axis=1)])
        return self.rows[list(map(self.places.__getitem__, tokens))]


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``lang_pred`` and ``score``, the prediction's share of belief (0 to 1).

    A text that is NULL or has no letter gets ``und`` and score 0, as does every
    text under a model without languages; of equal scores the first language by
    name wins. Repeated rows are judged alike; other columns are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = sent.value.languages
        known = _TokenScores(sent.value)
        for batch in batches:
            names, scores = [], []
            for texts in in_portions(batch.column(1)):
                tokens, codes, ends = coded_parts(texts, " ")
                rows = known.of(tokens)[codes]
                for total in np.add.reduceat(rows, np.concatenate([[0], ends[:-1]])):
                    if not languages or not total[-1]:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    belief = np.exp(total[:-1] - total[:-1].max())
                    names.append(languages[int(belief.argmax())])
                    scores.append(float(belief.max() / belief.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["key", "lang_pred", "score"],
            )

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    judged = rows.mapInArrow(judge, f"key {kind}, lang_pred string, score double")
    return judged.withColumnRenamed("key", key)
