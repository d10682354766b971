"""Remove lines that nearly repeat an earlier line of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.repeats import BROADCAST_KEYS, keyed_texts
from starmart.llm.similar_sets import (
    describe_sets,
    learn_order,
    matching,
    may_be_close,
    may_match,
    shared_tokens,
)
from starmart.llm.text import free_name, row_key


# Times that the earliest line of each token is compared with the others before all are.
HUB_TURNS = 2


def later_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every line that holds a word: row_key, line (from 0) and whether it ``stays``.

    A line goes if an earlier one, by key and line number, is similar: their
    sets of 5-word shingles share 80% of their union. Lines are judged on the
    input, so a line that goes itself still counts as earlier. Sets that share a
    token are first compared with the earliest of them alone, which settles most
    copies; only the others meet all earlier ones.
    """
    keyed = keyed_texts(docs, key, text)
    order = learn_order(keyed, by_line=True)
    lines = describe_sets(keyed, True, order, signatures=False).where("size > 0").checkpoint()
    shared = shared_tokens(describe_sets(keyed, True, order, signatures=True))
    first = lines.groupBy("set").agg(
        F.min(F.struct("id", "row_key", "line")).alias("first"), F.first(F.struct("even", "odd")).alias("parity")
    )
    shared = shared.drop("lead").join(first, "set").checkpoint()
    first = first.drop("parity")

    places = shared.select("set", "first", F.col("first.row_key").alias("row_key")).distinct()

    def later(pairs: DataFrame) -> DataFrame:
        """The later set of each matching pair."""
        a, b = (places.select(F.col("set").alias(c), F.col("first").alias(f"first_{c}")) for c in "ab")
        both = matching(pairs, keyed, places.select("set", "row_key"), by_line=True).join(a, "a").join(b, "b")
        return both.select(F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b")).alias("set")).distinct()

    def compared(x: str, y: str) -> Column:
        """Whether set ``y`` comes before ``x`` and may match it."""
        a, b = ([F.col(f"{of}.{c}") for c in ("size", "place", "parity", "first")] for of in (x, y))
        return (b[3] < a[3]) & may_match(a[0], a[1], b[0], b[1]) & may_be_close(a[0], a[2], b[0], b[2])

    gone, left = None, shared
    for _ in range(HUB_TURNS):
        hubs = left.groupBy("token").agg(F.min(F.struct("first", "set", "size", "place", "parity")).alias("hub"))
        met = left.alias("x").join(hubs, "token").where(compared("x", "hub"))
        found = later(met.select(F.col("x.set").alias("a"), F.col("hub.set").alias("b")).distinct())
        gone = (found if gone is None else gone.unionByName(found)).checkpoint()
        left = left.join(found, "set", "left_anti")
    pairs = left.alias("x").join(shared.alias("y"), "token").where(compared("x", "y"))
    rest = later(pairs.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct())
    gone = gone.unionByName(rest).distinct().withColumn("similar", F.lit(True))

    place = F.struct("id", "row_key", "line")
    judged = lines.join(first, "set").join(gone, "set", "left")
    return judged.select("row_key", "line", (F.col("similar").isNull() & (place == F.col("first"))).alias("stays"))


def drop_similar_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with texts that lack the lines similar to an earlier line; all rows and columns stay.

    Blank lines stay, as do NULL texts. A document whose lines all go keeps an
    empty text. Exact repeated rows count as one document and stay equal.
    """
    judged = later_lines(docs, key, text)
    per_text = judged.groupBy("row_key").agg(
        F.map_from_entries(F.collect_set(F.when(~F.col("stays"), F.struct("line", F.lit(True))))).alias("gone")
    )
    name = free_name(docs, "row_key")
    gone = free_name(docs, "gone")
    per_text = per_text.where(F.size("gone") > 0).select(F.col("row_key").alias(name), F.col("gone").alias(gone))
    per_text = per_text.checkpoint()
    size = per_text.agg(F.sum(F.size(F.col(gone)))).first()[0] or 0
    # While few lines go, their numbers are sent to the texts; beyond that, texts are shuffled to them.
    per_text = F.broadcast(per_text) if size <= BROADCAST_KEYS else per_text
    keyed = docs.withColumn(name, row_key(f"`{key}`", f"`{text}`")).join(per_text, name, "left")
    lines = F.split(F.col(f"`{text}`"), "\n", -1)
    kept = F.array_join(F.filter(lines, lambda x, i: F.col(gone)[i.cast("long")].isNull()), "\n")
    kept = F.when(F.col(gone).isNull(), F.col(f"`{text}`")).otherwise(kept)
    return keyed.select(*[kept.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def line_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines with words and removed lines per document, with a digest of the text that is left."""
    name = free_name(docs, "old")
    both = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`"), F.col(f"`{text}`").alias(name))
    lines = lambda c: F.size(F.filter(F.split(F.coalesce(F.col(f"`{c}`"), F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    kept = drop_similar_lines(both, key, text)
    return kept.select(
        F.col(f"`{key}`"),
        lines(name).alias("n_lines"),
        (lines(name) - lines(text)).alias("n_removed"),
        F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256).alias("kept_sha256"),
    )
