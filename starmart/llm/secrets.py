"""Find credentials in texts and tell live-looking ones from copied examples.

Patterns give candidates in one pass of built-in expressions. A value that
several owners publish in several repositories, each in a text of its own, is an
example from some documentation; any other looks live. A copied document does
not make its credentials examples. That needs the whole corpus: candidates are
counted by value over the owners and repositories of distinct texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.spans import listed, matches
from starmart.llm.text import row_key


@dataclass(frozen=True)
class Kind:
    """One kind of credential.

    ``group`` holds the secret value, which needs ``least`` characters.
    ``base`` kinds are always reported; the others only while owner-specific.
    ``mixed`` values must hold a digit, an upper-case and a lower-case letter.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    base: bool = True
    mixed: bool = False


KINDS = (
    Kind(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        least=8,
    ),
    Kind("access", r"AKIA[A-Z0-9]+", least=16),
    Kind("hex", r"[0-9a-f]{32,}", least=32),
    Kind("random", r"[A-Za-z0-9+/_-]{24,}", least=24, base=False, mixed=True),
)
MAX_LIVE_OWNERS = 1
MAX_LIVE_REPOSITORIES = 1


def _spans(text: Column, kind: Kind, order: int) -> Column:
    """Valid matches of one kind as structs of start, order, end and value."""

    def valid(x: Column) -> Column:
        good = F.length(x["value"]) >= kind.least
        if kind.mixed:
            for letters in ("[0-9]", "[A-Z]", "[a-z]"):
                good &= x["value"].rlike(letters)
        return good

    return F.transform(
        F.filter(matches(text, kind.pattern, kind.group), valid),
        lambda x: F.struct(x["start"], F.lit(order).alias("kind"), x["end"], x["value"]),
    )


def find_secrets(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    owner: str = "source",
    repository: str = "doc_id",
    kinds: tuple[Kind, ...] = KINDS,
    max_live_owners: int = MAX_LIVE_OWNERS,
    max_live_repositories: int = MAX_LIVE_REPOSITORIES,
) -> DataFrame:
    """One row per document with its credentials.

    Columns: the key; ``counts`` (kind to number of spans, base kinds);
    ``base`` and ``spans`` (texts of ``kind:start:end``, base kinds and all);
    ``n_example``, the spans whose value more than ``max_live_owners`` owners
    and more than ``max_live_repositories`` repositories have, and ``n_live``,
    the others; ``max_owners`` and ``max_repositories``, the widest spread of
    one of its values. Copies of one text count once, for the least owner and
    repository that hold it. NULL and empty texts hold no spans. A NULL owner or
    repository counts as one of its own. Exact repeated rows give equal rows.
    Other columns of ``docs`` are left out.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    found = F.array_sort(F.concat(*[_spans(body, kind, i) for i, kind in enumerate(kinds)]))
    names = [k.name for k in kinds]
    n_base = [i for i, k in enumerate(kinds) if k.base]
    scanned = docs.select(
        F.col(f"`{key}`").alias("key"),
        row_key(f"`{key}`", f"`{text}`").alias("row_key"),
        F.xxhash64(body).alias("content"),
        F.coalesce(F.col(f"`{owner}`").cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(f"`{repository}`").cast("string"), F.lit("")).alias("repository"),
        found.alias("found"),
    ).checkpoint()

    each = scanned.select("row_key", "content", "owner", "repository", F.explode("found").alias("span")).withColumn(
        "value", F.sha2("span.value", 256)
    )
    # Every step combines before its shuffle, so a value that stands in many documents is summed, not gathered.
    spread = (
        each.groupBy("value", "content")
        .agg(F.min(F.struct("owner", "repository")).alias("first"))
        .groupBy("value")
        .agg(F.countDistinct("first.owner").alias("owners"), F.countDistinct("first.repository").alias("repositories"))
    )
    example = (F.col("owners") > max_live_owners) & (F.col("repositories") > max_live_repositories)
    judged = (
        each.select("row_key", "span", "value")
        .join(spread, "value")
        .groupBy("row_key")
        .agg(
            F.collect_set(F.struct("span", (~example).alias("live"))).alias("judged"),
            F.max("owners").alias("max_owners"),
            F.max("repositories").alias("max_repositories"),
        )
    )
    is_base = lambda s: s["kind"].isin(n_base)
    base = F.filter("found", is_base)
    kept = F.filter(F.array_sort("judged"), lambda s: is_base(s["span"]) | s["live"])
    kept = F.coalesce(kept, F.array().cast("array<struct<span:struct<start:int,kind:int,end:int,value:string>,live:boolean>>"))

    def count(order: int) -> Column:
        # The function takes one argument: a second one would get the element's place.
        return F.size(F.filter("found", lambda s: s["kind"] == order)).cast("long").alias(f"n_{kinds[order].name}")

    counts = [count(i) for i in n_base]
    n_live = F.size(F.filter(kept, lambda s: s["live"])).cast("long")
    return scanned.join(judged, "row_key", "left").select(
        F.col("key").alias(key),
        *counts,
        listed(base, names).alias("base"),
        listed(F.transform(kept, lambda s: s["span"]), names).alias("spans"),
        n_live.alias("n_live"),
        (F.size(kept) - n_live).alias("n_example"),
        F.coalesce("max_owners", F.lit(0)).alias("max_owners"),
        F.coalesce("max_repositories", F.lit(0)).alias("max_repositories"),
    )
