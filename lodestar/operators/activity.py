"""Activity rollups: events to daily rows, daily rows to a period, and best stories per slug.

The daily table is the unit of storage: one row per (day, entity) with the
latest name and one counter per event type. Period reports are sums over its
date partitions, so a month is built from about thirty small partitions instead
of a month of raw events.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_events(events: DataFrame, event_id: str = "event_id") -> DataFrame:
    """One row per ``event_id``; of copies that differ, the smallest by the other columns.

    Copies combine on the map side, and ids spread evenly whatever the skew of entities.
    """
    others = [c for c in events.columns if c != event_id]
    kept = events.groupBy(event_id).agg(F.min(F.struct(*others)).alias("_e"))
    return kept.select(*[F.col(c) if c == event_id else F.col(f"_e.{c}") for c in events.columns])


def daily_activity(events: DataFrame, *, entity: str, name: str, ts: str, event_id: str,
                   type_col: str, counters: Mapping[str, str], day_col: str = "date",
                   entity_alias: str = "repo_id", name_alias: str = "repo_name",
                   deduplicate: bool = True) -> DataFrame:
    """Per calendar day of ``ts`` and entity: the latest non-null name and one count per event type.

    ``counters`` maps an output column to the exact event type it counts. The
    name comes from the day's latest named event (largest ``ts``, then largest
    ``event_id``). An entity whose events are all of other types still gets a row
    of zeros. Counting is a partial aggregation, so a hot entity is combined on
    the map side before the shuffle.
    """
    src = distinct_events(events, event_id) if deduplicate else events
    named_order = F.when(F.col(name).isNotNull(), F.struct(F.col(ts), F.col(event_id)))
    aggs: list[Column] = [F.max_by(F.col(name), named_order).alias(name_alias)]
    for out, event_type in counters.items():
        aggs.append(F.count_if(F.col(type_col) == F.lit(event_type)).cast("bigint").alias(out))
    return (src
            .groupBy(F.to_date(F.col(ts)).alias(day_col), F.col(entity).alias(entity_alias))
            .agg(*aggs))


def period_activity(daily: DataFrame, start: str, end: str, *, day_col: str = "date",
                    entity: str = "repo_id", name: str = "repo_name",
                    counters: Mapping[str, str]) -> DataFrame:
    """Sums daily counters over the half-open range [start, end); the name is the one of the entity's last day.

    The date filter is applied first, so a date-partitioned daily table is pruned
    to the range. ``counters`` maps output columns to daily columns.
    """
    in_range = daily.filter((F.col(day_col) >= F.lit(start).cast("date")) &
                            (F.col(day_col) < F.lit(end).cast("date")))
    aggs = [F.max_by(F.col(name), F.col(day_col)).alias(name)]
    aggs += [F.sum(F.col(src)).cast("bigint").alias(out) for out, src in counters.items()]
    return in_range.groupBy(entity).agg(*aggs)


def best_story(stories: DataFrame, *, key: str, story_id: str = "id", title: str = "title",
               score: str = "score", count_col: str | None = None) -> DataFrame:
    """Per key: id, title and score of the top-scoring story, ties to the smallest id.

    A NULL score ranks below every score; when a key has only NULL scores its
    smallest id wins. The three fields come from one row.
    """
    order = F.struct(F.col(score).isNotNull(), F.coalesce(F.col(score), F.lit(0)), -F.col(story_id))
    best = F.max_by(F.struct(F.col(story_id).alias("id"), F.col(title).alias("title"),
                             F.col(score).alias("score")), order)
    aggs = [best.alias("_best")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = stories.groupBy(key).agg(*aggs)
    cols = [F.col(key), F.col("_best.id").alias("hn_id"), F.col("_best.title").alias("hn_title"),
            F.col("_best.score").alias("hn_score")]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)
