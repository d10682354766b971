"""Groups of documents whose word shingles largely agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.repeats import keyed_texts
from starmart.llm.similar_sets import describe_sets, learn_order, linked_sets, shared_tokens
from starmart.llm.text import free_name, row_key


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` of the edges (a, b) reaches.

    Every turn links the larger neighbours of a node to its smallest one, then
    the smaller ones, until nothing changes; each takes a few shuffles of the
    edges, and no node's neighbours are gathered in one place.
    """

    def star(links: DataFrame, larger: bool) -> DataFrame:
        both = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.join(least, "a").where(F.col("b") > F.col("a") if larger else F.lit(True))
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            out = out.unionByName(least.select("a", F.col("least").alias("b")))
        return out.where("a != b").distinct()

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        links = star(star(links, True), False).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_shingles``, ``n_links``, ``component_id``, ``row_key`` and ``group_key``.

    Documents link if their sets of distinct 5-word shingles share 80% of their
    union. ``n_links`` is the number of other documents that a document links
    with, copies included; ``component_id`` is the smallest key reachable by
    links. Documents of one set are compared as one and counted by their number.
    NULL and blank texts are empty sets, linked with nothing; exact repeated rows
    are copies. Where keys repeat, ``row_key`` and ``group_key`` still tell rows
    and groups apart. Other columns are left out.
    """
    keyed = keyed_texts(docs, key, text)
    order = learn_order(keyed, by_line=False)
    members = describe_sets(keyed, False, order, signatures=False).drop("line", "even", "odd").checkpoint()
    shared = shared_tokens(describe_sets(keyed, False, order, signatures=True)).checkpoint()
    links = linked_sets(shared, keyed, members)
    groups = connected(links.select(F.col("set").alias("a"), F.col("root").alias("b")))

    # Copies of a set link with each other and with all that the set links with.
    copies = members.where("size > 0").groupBy("set").agg((F.count(F.lit(1)) - 1).alias("n"))
    counts = copies.where("n > 0").unionByName(links.select("set", "n")).groupBy("set").agg(F.sum("n").alias("n_links"))
    linked = counts.join(groups, counts["set"] == groups["node"], "left").drop("node")
    rooted = members.join(linked, "set", "left").select(
        "row_key",
        "id",
        F.col("size").alias("n_shingles"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        # An empty set is a group of its own.
        F.when(F.col("size") > 0, F.coalesce("root", "set")).otherwise(F.col("row_key")).alias("root"),
        (F.col("size") > 0).alias("some"),
    )
    least = rooted.groupBy("root", "some").agg(F.min("id").alias("component_id"))
    return rooted.join(least, ["root", "some"]).select(
        F.col("id").alias(key), "n_shingles", "n_links", "component_id", "row_key", F.col("root").alias("group_key")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest key.

    Of rows that share that key, the one with the least content hash stays;
    exact repeated rows of it are reduced to one. Empty texts all stay.
    """
    groups = near_duplicate_groups(docs, key, text)
    some = groups.where("n_shingles > 0")
    first = some.groupBy("group_key").agg(F.min(F.struct(F.col(f"`{key}`").alias("id"), "row_key")).alias("first"))
    stay = first.select("first.row_key").unionByName(groups.where("n_shingles = 0").select("row_key")).distinct()
    name = free_name(docs, "row_key")
    kept = docs.withColumn(name, row_key(f"`{key}`", f"`{text}`")).join(stay.withColumnRenamed("row_key", name), name, "left_semi")
    return kept.dropDuplicates([name]).select(*[F.col(f"`{c}`") for c in docs.columns])
