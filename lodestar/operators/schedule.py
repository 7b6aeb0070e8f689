"""Weekly opening schedules held as a JSON list of periods per restaurant row.

A restaurant's schedule lives in one row, so every operator here works inside
the row with higher-order array functions: no shuffle, however large the table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_SCHEMA = "array<struct<week_day:int,start_time:string,end_time:string>>"


def parse_periods(col: Column | str) -> Column:
    """JSON text → array of (week_day, start_time, end_time); unreadable or NULL text → empty array."""
    c = F.col(col) if isinstance(col, str) else col
    arr = F.from_json(c, PERIOD_SCHEMA)
    return F.coalesce(F.filter(arr, lambda p: p["week_day"].isNotNull()), F.array().cast(PERIOD_SCHEMA))


def rounded_hour(hhmm: Column) -> Column:
    """``HH:MM`` → HH, plus one from minute 30; NULL when not of that shape."""
    ok = hhmm.rlike(r"^\s*[0-9]{1,2}:[0-9]{1,2}\s*$")
    parts = F.split(F.trim(hhmm), ":")
    h, m = parts[0].try_cast("int"), parts[1].try_cast("int")
    return F.when(ok, h + F.when(m >= 30, 1).otherwise(0))


def open_hours(periods: Column, wrap_midnight: bool = False) -> Column:
    """Distinct (week_day, hour) structs covered by the periods, hours [rounded start, rounded end).

    A period ending at or before its start (an overnight one) yields nothing
    unless ``wrap_midnight``, which continues it from hour 0 of the same week day.
    """
    def hours(p):
        s, e = rounded_hour(p["start_time"]), rounded_hour(p["end_time"])
        day = p["week_day"]
        same_day = F.when(s < e, F.sequence(s, e - 1)).otherwise(F.array().cast("array<int>"))
        if wrap_midnight:
            late = F.when((s >= e) & (s < 24), F.sequence(s, F.lit(23))).otherwise(F.array().cast("array<int>"))
            early = F.when((s >= e) & (e > 0), F.sequence(F.lit(0), e - 1)).otherwise(F.array().cast("array<int>"))
            same_day = F.concat(same_day, late, early)
        return F.transform(F.coalesce(same_day, F.array().cast("array<int>")),
                           lambda h: F.struct(day.alias("week_day"), h.alias("hour")))

    return F.array_distinct(F.flatten(F.transform(periods, hours)))


def schedule_flags(periods: Column) -> tuple[Column, Column]:
    """(multi_period, varying_hours): a day with several periods; listed days with different period sets."""
    days = F.array_distinct(F.transform(periods, lambda p: p["week_day"]))
    multi = F.exists(days, lambda d: F.size(F.filter(periods, lambda p: p["week_day"] == d)) > 1)
    day_sets = F.transform(days, lambda d: F.array_sort(F.array_distinct(F.transform(
        F.filter(periods, lambda p: p["week_day"] == d), lambda p: F.struct(p["start_time"], p["end_time"])))))
    varying = F.size(F.array_distinct(day_sets)) > 1
    return multi, varying


def coverage_features(hours: Column) -> dict[str, Column]:
    """Weekly active-hour ratio and day / evening / night flags from (week_day, hour) structs.

    Bands: day 6-16 with more than 42 open day-hours, evening 17-22 with more
    than 21, night 23 and 0-4 with more than 21. Hour 5 is in no band.
    """
    def count(pred) -> Column:
        return F.size(F.filter(hours, lambda x: pred(x["hour"])))

    return {
        "weekly_active_hour_ratio": F.size(hours) / F.lit(168.0),
        "is_daytime": count(lambda h: (h >= 6) & (h <= 16)) > 42,
        "is_eveningtime": count(lambda h: (h >= 17) & (h <= 22)) > 21,
        "is_nighttime": count(lambda h: (h == 23) | (h <= 4)) > 21,
    }
