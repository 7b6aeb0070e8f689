"""Run-log audits: the health of each job's day from its latest run, and trailing health windows.

A job's day is judged by its latest run (largest start time, then try number).
Calendars are generated per job with ``explode(sequence(...))``, so every job
gets every audited day without a join against a separate calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_run_state(runs: DataFrame, *, job: str = "dag_id", logical_ts: str = "execution_date",
                     start: str = "start_date", attempt: str = "try_number", state: str = "state",
                     success: str = "success") -> DataFrame:
    """Per (job, day): whether the day's latest run succeeded and, if not, its state.

    When several runs tie as latest and not all succeeded, the smallest
    non-success state is reported. Identical repeated rows change nothing.
    """
    day = F.to_date(F.col(logical_ts))
    w = Window.partitionBy(job, "day").orderBy(F.col(start).desc(), F.col(attempt).desc())
    latest = (runs.select(job, day.alias("day"), start, attempt, state)
              .withColumn("_r", F.rank().over(w)).filter(F.col("_r") == 1))
    return (latest.groupBy(job, "day")
            .agg(F.min(F.when(F.col(state) != F.lit(success), F.col(state))).alias("last_state"))
            .withColumn("ok", F.col("last_state").isNull()))


def job_calendar(runs: DataFrame, first: str, last: str, job: str = "dag_id") -> DataFrame:
    """Every job seen in ``runs`` crossed with the days first..last, as a per-job generated sequence."""
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return runs.select(job).distinct().select(job, F.explode(days).alias("day"))


def _runs_between(runs: DataFrame, first: Column, last: str, logical_ts: str = "execution_date") -> DataFrame:
    """Runs of the days ``first`` to ``last``, by a filter that reaches the scan."""
    ts = F.col(logical_ts)
    return runs.filter((ts >= first) & (ts < F.date_add(F.lit(last).cast("date"), 1)))


def failed_days(runs: DataFrame, first: str, last: str, job: str = "dag_id", **kw) -> DataFrame:
    """Per job, the days in [first, last] with no run ('missing') or whose latest run failed ('failed')."""
    health = latest_run_state(_runs_between(runs, F.lit(first).cast("date"), last), job=job, **kw)
    grid = job_calendar(runs, first, last, job)
    joined = grid.join(health, [job, "day"], "left")
    problem = F.when(F.col("ok").isNull(), F.lit("missing")).when(~F.col("ok"), F.lit("failed"))
    return (joined.select(job, "day", problem.alias("problem"), "last_state")
            .filter(F.col("problem").isNotNull()))


def trailing_failures(runs: DataFrame, first: str, last: str, window_days: int = 10,
                      job: str = "dag_id", **kw) -> DataFrame:
    """Per job and day in [first, last]: failed days among the trailing ``window_days`` days, and health.

    The calendar starts ``window_days - 1`` days before ``first`` so the first
    report day sees a full window; a day without runs counts as failed.
    """
    grid_first = F.date_sub(F.lit(first).cast("date"), window_days - 1)
    health = latest_run_state(_runs_between(runs, grid_first, last), job=job, **kw)
    grid = runs.select(job).distinct().select(
        job, F.explode(F.sequence(grid_first, F.lit(last).cast("date"))).alias("day"))
    flagged = grid.join(health.select(job, "day", "ok"), [job, "day"], "left")
    failed = F.when(F.coalesce(F.col("ok"), F.lit(False)), 0).otherwise(1)
    w = Window.partitionBy(job).orderBy("day").rowsBetween(-(window_days - 1), 0)
    out = flagged.withColumn("failed_days", F.sum(failed).over(w).cast("int"))
    return (out.filter(F.col("day") >= F.lit(first).cast("date"))
            .select(job, "day", "failed_days", (F.col("failed_days") == 0).alias("healthy")))
