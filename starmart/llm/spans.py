"""Places of pattern matches in texts, found with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.text import let

MATCH = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
# Characters on either side of a match that its neighbouring words are taken from.
NEARBY = 60
# Elements that running sums add up one by one; three levels of blocks hold 2**28.
BLOCK = 128


def running_sums(numbers: Column, levels: int = 3) -> Column:
    """The sums of an integer array up to and including each element.

    Elements are summed within their block, then the blocks in the same way, so
    that long arrays take little more than one pass.
    """

    def within(x: Column) -> Column:
        block = lambda i: F.slice(x, i - i % BLOCK + 1, i % BLOCK + 1)
        return F.transform(x, lambda n, i: F.aggregate(block(i), F.lit(0), lambda total, m: total + m))

    def across(sums: Column) -> Column:
        ends = F.transform(F.sequence(F.lit(1), (F.size(sums) / BLOCK).cast("int")), lambda j: F.get(sums, j * BLOCK - 1))
        earlier = lambda before, i: F.when(i >= BLOCK, F.get(before, (i / BLOCK).cast("int") - 1)).otherwise(0)
        whole = let(running_sums(ends, levels - 1), lambda before: F.transform(sums, lambda n, i: n + earlier(before, i)))
        return F.when(F.size(sums) > BLOCK, whole).otherwise(sums)

    sums = let(numbers, within)
    return let(sums, across) if levels else sums


def matches(text: Column, pattern: str, group: int = 0, nearby: bool = False) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` from left to right.

    Offsets are code points, the end exclusive; ``value`` is the group's text.
    With ``nearby``, ``before`` and ``after`` hold the next word on either side in
    lower case, or '' where no blank parts it from the match; else they are NULL.
    """

    def pieces(gaps: Column) -> Column:
        whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
        ends = lambda found: running_sums(F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m)))

        def build(x: Column) -> Column:
            def one(match: Column, i: Column) -> Column:
                end = F.get(x["ends"], i)
                before = after = F.lit(None).cast("string")
                if nearby:
                    before = F.lower(F.regexp_extract(F.right(F.get(gaps, i), F.lit(NEARBY)), r"(\S++)\s++$", 1))
                    after = F.lower(F.regexp_extract(F.left(F.get(gaps, i + 1), F.lit(NEARBY)), r"^\s++(\S++)", 1))
                return F.struct(
                    (end - F.length(match)).alias("start"),
                    end.alias("end"),
                    F.get(x["values"], i).alias("value"),
                    before.alias("before"),
                    after.alias("after"),
                )

            return F.transform(x["whole"], one)

        return let(whole, lambda m: let(F.struct(m.alias("whole"), (values if group else m).alias("values"), ends(m).alias("ends")), build))

    return F.when(text.rlike(pattern), let(F.split(text, pattern, -1), pieces)).otherwise(F.array().cast(MATCH))


def listed(spans: Column, names: list[str]) -> Column:
    """Spans with ``start``, ``end`` and ``kind`` (a place in ``names``) as comma-joined ``kind:start:end``."""
    kinds = F.array(*[F.lit(name) for name in names])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
