"""Scheduler run-log audits over ``job_runs``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators.runs import failed_days, trailing_failures
from lodestar.sources.tables import read_table


def _audited_range(run_date: str) -> tuple[str, str]:
    """(run_date - 1 month, run_date] as inclusive first and last days."""
    run = dt.date.fromisoformat(run_date)
    month = run.month - 1 or 12
    year = run.year - (1 if run.month == 1 else 0)
    last_dom = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    prev = dt.date(year, month, min(run.day, last_dom))
    return (prev + dt.timedelta(days=1)).isoformat(), run.isoformat()


def monthly_run_audit(spark: SparkSession, base_dir: str, run_date: str = "2024-02-01") -> DataFrame:
    """Each job's days in the audited month with no run or an unsuccessful latest run."""
    first, last = _audited_range(run_date)
    runs = read_table(spark, base_dir, "job_runs", ["dag_id", "execution_date", "state", "start_date", "try_number"])
    return failed_days(runs, first, last)


def trailing_run_health(spark: SparkSession, base_dir: str, first: str = "2024-01-10",
                        last: str = "2024-03-02", window_days: int = 10) -> DataFrame:
    """For each job and report day, failed days among the last ``window_days`` and whether there were none."""
    runs = read_table(spark, base_dir, "job_runs", ["dag_id", "execution_date", "state", "start_date", "try_number"])
    return trailing_failures(runs, first, last, window_days)


_LATEST_SQL = """
latest AS (
  SELECT dag_id, day, min(CASE WHEN state <> 'success' THEN state END) AS last_state FROM (
    SELECT dag_id, CAST(execution_date AS DATE) AS day, state,
           rank() OVER (PARTITION BY dag_id, CAST(execution_date AS DATE)
                        ORDER BY start_date DESC, try_number DESC) AS r
    FROM job_runs) WHERE r = 1 GROUP BY 1, 2
)"""

MONTHLY_RUN_AUDIT_SQL = "WITH " + _LATEST_SQL + """,
grid AS (
  SELECT j.dag_id, CAST(d AS DATE) AS day
  FROM (SELECT DISTINCT dag_id FROM job_runs) j,
       range(DATE '2024-01-02', DATE '2024-02-02', INTERVAL 1 DAY) t(d)
)
SELECT g.dag_id, g.day,
       CASE WHEN l.day IS NULL THEN 'missing' ELSE 'failed' END AS problem, l.last_state
FROM grid g LEFT JOIN latest l ON l.dag_id = g.dag_id AND l.day = g.day
WHERE l.day IS NULL OR l.last_state IS NOT NULL
"""

TRAILING_RUN_HEALTH_SQL = "WITH " + _LATEST_SQL + """,
grid AS (
  SELECT j.dag_id, CAST(d AS DATE) AS day
  FROM (SELECT DISTINCT dag_id FROM job_runs) j,
       range(DATE '2024-01-10', DATE '2024-03-03', INTERVAL 1 DAY) t(d)
)
SELECT g.dag_id, g.day,
       CAST((SELECT 10 - count(*) FROM latest l
             WHERE l.dag_id = g.dag_id AND l.last_state IS NULL
               AND l.day BETWEEN g.day - INTERVAL 9 DAY AND g.day) AS INTEGER) AS failed_days,
       (SELECT count(*) FROM latest l
             WHERE l.dag_id = g.dag_id AND l.last_state IS NULL
               AND l.day BETWEEN g.day - INTERVAL 9 DAY AND g.day) = 10 AS healthy
FROM grid g
"""
