"""Looks back from given instants into a long event log, one key at a time.

Neither side is matched row by row over the whole history: events are summed
up by key and hour first, a window runs over those hours, and only events of the
instant's own hour are compared one by one. A key with a large share of all
events therefore costs one row per hour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_number(ts: Column | str) -> Column:
    """Whole hours since 1970 of a timestamp without zone."""
    return F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)


def value_until(instants: DataFrame, events: DataFrame, *, key: str, at: str, ts: str, measure: Column,
                combine: Callable[[Column | str], Column], inclusive: bool, name: str) -> DataFrame:
    """Distinct (``key``, ``at``) of ``instants`` with ``measure`` combined over the key's earlier events.

    ``combine`` is an aggregate that may be applied in parts, such as ``F.sum`` or
    ``F.max``. ``inclusive`` adds events at the very instant. The value is NULL
    where no event is early enough; null keys and times match nothing.
    """
    points = (instants.select(F.col(key).alias("k"), F.col(at).alias("at")).dropna().distinct()
              .withColumn("h", hour_number("at")))
    log = (events.select(F.col(key).alias("k"), F.col(ts).alias("t"), measure.alias("m")).dropna(subset=["k", "t"])
           .join(points.select("k").distinct(), "k", "left_semi").withColumn("h", hour_number("t")))
    hours = log.groupBy("k", "h").agg(combine("m").alias("m"))
    before = Window.partitionBy("k").orderBy("h").rangeBetween(Window.unboundedPreceding, -1)
    whole_hours = (hours.unionByName(points, allowMissingColumns=True).withColumn("m", combine("m").over(before))
                   .filter(F.col("at").isNotNull()).select("k", "at", "m"))
    early = F.col("t") <= F.col("at") if inclusive else F.col("t") < F.col("at")
    same_hour = log.join(points, ["k", "h"]).filter(early).groupBy("k", "at").agg(combine("m").alias("m"))
    return (whole_hours.unionByName(same_hour).groupBy(F.col("k").alias(key), F.col("at").alias(at))
            .agg(combine("m").alias(name)))
