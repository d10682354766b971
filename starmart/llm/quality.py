"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds one ratio of a text. All measures and verdicts are built-in
column expressions over the same row, so the filter is a single narrow pass
with no shuffle and no user function.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import BLANKS, free_name, let, words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Frequent function words by language; texts of other languages are not judged by them.
STOP_WORDS = {
    "en": "the of and to a in is that for it as was with be by on not he his are this or".split(),
    "fr": "le la les de des du et en un une que est pour dans qui au".split(),
    "de": "der die das und in zu den von mit ist im des sich ein eine".split(),
    "es": "el la los las de y en que del se por con un una su para es".split(),
}


@dataclass(frozen=True)
class Rule:
    """Keep a text only while ``measure`` lies between ``low`` and ``high``."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("mean_word_length", low=2.0, high=15.0),
    Rule("symbols_per_word", high=0.3),
    Rule("stop_word_share", low=0.02),
    Rule("duplicate_line_share", high=0.5),
    Rule("exclaimed_word_share", high=0.3),
)


def _removed(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(tokens: Column, window: int) -> Column:
    """Words inside a window of ``window`` words that the text holds twice or more.

    ``window`` is a power of two: run hashes are doubled until they span it.
    """

    def covered(windows: Column) -> Column:
        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            ranked,
            lambda r: F.transform(
                F.filter(
                    F.transform(
                        r,
                        lambda x, k: F.struct(
                            x["i"].alias("i"),
                            (
                                F.coalesce(F.get(r, k - 1)["h"] == x["h"], F.lit(False))
                                | F.coalesce(F.get(r, k + 1)["h"] == x["h"], F.lit(False))
                            ).alias("twice"),
                        ),
                    ),
                    lambda x: x["twice"],
                ),
                lambda x: x["i"],
            ),
        )
        return let(
            F.array_sort(repeated),
            lambda p: F.aggregate(
                F.transform(p, lambda at, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - at, F.lit(window)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    def doubled(runs: Column, reach: int) -> Column:
        """Hashes of runs twice as long: each joined with the one ``reach`` words on."""
        return let(runs, lambda r: F.transform(r, lambda h, i: F.xxhash64(h, F.get(r, i + reach))))

    windows, reach = tokens, 1
    while reach < window:
        windows, reach = doubled(windows, reach), 2 * reach
    whole = F.slice(windows, F.lit(1), F.size(tokens) - (window - 1))
    return F.when(F.size(tokens) <= window, F.lit(0)).otherwise(
        let(whole, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))
    )


def _stop_words(tokens: Column, lang: Column) -> Column:
    """How many of the tokens are stop words of the language; NULL where it has no list."""
    count = F.lit(None).cast("int")
    for name, own in STOP_WORDS.items():
        spellings = sorted({s for w in own for s in (w, w.capitalize(), w.upper())})
        count = F.when(lang == name, F.size(F.filter(tokens, lambda x: x.isin(spellings)))).otherwise(count)
    return count


def _measures(text: Column, lang: Column) -> Column:
    """All counts and ratios of one text as a struct."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")

    def build(w: Column) -> Column:
        n = F.size(w)
        some = F.greatest(n, F.lit(1))
        chars = F.length(F.array_join(w, ""))
        symbols = _removed(text, SYMBOLS)
        n_exclaimed = F.size(F.filter(w, lambda x: F.endswith(x, F.lit("!!"))))
        line_counts = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d")))
        return let(
            line_counts,
            lambda c: F.struct(
                n.cast("long").alias("n_words"),
                chars.cast("long").alias("word_chars"),
                symbols.cast("long").alias("n_symbols"),
                (c["n"] - c["d"]).cast("long").alias("n_dup_lines"),
                _repeated_words(w, REPEAT_WINDOW).cast("long").alias("n_repeat_words"),
                (chars / some).alias("mean_word_length"),
                (symbols / some).alias("symbols_per_word"),
                (_stop_words(w, lang) / some).alias("stop_word_share"),
                ((c["n"] - c["d"]) / F.greatest(c["n"], F.lit(1))).alias("duplicate_line_share"),
                (n_exclaimed / some).alias("exclaimed_word_share"),
            ),
        )

    return let(words(text), build)


def _verdict(m: Column, rules: tuple[Rule, ...]) -> Column:
    bounds = [m[r.measure] >= r.low for r in rules if r.low is not None]
    bounds += [m[r.measure] <= r.high for r in rules if r.high is not None]
    # A measure that does not apply to a text is NULL and rejects nothing.
    return reduce(lambda a, b: a & F.coalesce(b, F.lit(True)), bounds, F.lit(True))


def quality_report(
    docs: DataFrame, text: str = "text", lang: str | None = "lang", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``docs`` with one struct column ``quality`` of measures and verdicts.

    ``base_failed`` marks texts of under 20 words and texts of which over 30%
    of the words stand in 8-word windows found twice or more; ``kept`` is true
    if neither that nor any of ``rules`` rejects the text. ``lang`` names the column
    with the texts' language; texts of a language without stop words in
    :data:`STOP_WORDS`, or all if it is None, are not judged by those. NULL and empty texts
    have no words and so fail. Rows are judged one by one, so repeated rows
    get equal verdicts. A column of ``docs`` named ``quality`` stays, and the
    struct then takes that name with ``_`` added; it is the last column.
    """

    def judge(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
        return m.withField("base_failed", failed).withField("kept", ~failed & _verdict(m, rules))

    language = F.col(f"`{lang}`") if lang else F.lit(None).cast("string")
    # One expression with every measure in it once, also where a filter on the verdict moves to the scan.
    return docs.withColumn(free_name(docs, "quality"), let(_measures(F.col(f"`{text}`"), language), judge))


def keep_good_texts(
    docs: DataFrame, text: str = "text", lang: str | None = "lang", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, columns unchanged."""
    report = quality_report(docs, text, lang, rules)
    return report.where(F.col(report.columns[-1])["kept"]).select(*[F.col(f"`{c}`") for c in docs.columns])
