"""Point-in-time lookups in a table of versions.

A dimension keeps every version of a customer. A report on the past needs the
version that held on the day of each fact, not the current one. Versions are
turned into ranges of days first, at most one per customer and day however many
versions there are. Events are then joined by customer and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valid_ranges(
    versions: DataFrame, entity: str, changed_at: str, order: str, columns: Sequence[str]
) -> DataFrame:
    """The days on which each version holds: entity, ``columns``, ``valid_from`` and ``valid_until`` (exclusive).

    A version holds from the day of its ``changed_at`` until the day of the
    next one. Of the versions of one day the latest holds, and of equal times
    that with the highest ``order``; they are reduced by an aggregate, so an
    entity with a large share of all versions is combined before the shuffle
    and has no more rows left than there are days. Versions without a time never
    hold. The last range of an entity has no end.
    """
    day = F.to_date(changed_at)
    latest = F.max(F.struct(F.col(changed_at), F.col(order), *[F.col(c) for c in columns])).alias("__latest")
    daily = versions.where(F.col(changed_at).isNotNull()).groupBy(entity, day.alias("valid_from")).agg(latest)
    until = F.lead("valid_from").over(Window.partitionBy(entity).orderBy("valid_from"))
    return daily.select(entity, *[F.col(f"__latest.{c}").alias(c) for c in columns], "valid_from", until.alias("valid_until"))


def join_as_of(events: DataFrame, ranges: DataFrame, entity: str, day: str) -> DataFrame:
    """Each event with the columns of the range that its ``day`` falls in, NULL where there is none.

    ``events`` should be summed up to one row per entity and day where an entity
    can have very many.
    """
    held = ranges.withColumnRenamed(entity, "__entity")
    within = (events[entity] == held["__entity"]) & (events[day] >= held["valid_from"])
    within &= held["valid_until"].isNull() | (events[day] < held["valid_until"])
    return events.join(held, within, "left").drop("__entity", "valid_from", "valid_until")
