"""Repository activity jobs over ``gh_events`` and ``hn_items``.

The daily table (one row per day and repository) is written partitioned by date
and is the input of every period report, so a month reads about thirty small
partitions rather than a month of raw events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.urls import url_slug
from lodestar.operators.activity import best_story, daily_activity, distinct_events, period_activity
from lodestar.operators.history import value_until
from lodestar.session import run_folder
from lodestar.sources.files import check_partitions, overwrite_partitions, write_table
from lodestar.sources.tables import read_table

CODE_HOST = "codehost.test"
# Event types behind the three daily counters.
COUNTERS = {"stars": "WatchEvent", "forks": "ForkEvent", "pushes": "PushEvent"}
DAILY_COLUMNS = ["date", "repo_id", "repo_name", "stars", "forks", "pushes"]


def _month_bounds(month: str) -> tuple[str, str]:
    first = dt.date.fromisoformat(month + "-01")
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return first.isoformat(), nxt.isoformat()


def _in_days(col: str, start: str, end: str):
    """created_at within [start, end) as a timestamp range, so Parquet can skip row groups."""
    return (F.col(col) >= F.lit(start).cast("timestamp_ntz")) & (F.col(col) < F.lit(end).cast("timestamp_ntz"))


def compute_daily(events: DataFrame) -> DataFrame:
    """Daily per-repository activity from raw events, copies of an event counted once."""
    return daily_activity(
        events.select("event_id", "type", F.col("repo.id").alias("repo_id_src"),
                      F.col("repo.name").alias("repo_name_src"), "created_at"),
        entity="repo_id_src", name="repo_name_src", ts="created_at", event_id="event_id",
        type_col="type", counters=COUNTERS).select(*DAILY_COLUMNS)


def load_daily_partitions(spark: SparkSession, events: DataFrame, path: str,
                          start: str | None = None, end: str | None = None) -> list[dt.date]:
    """Computes daily rows for events in [start, end), replaces their date partitions and checks them.

    Returns the loaded days. Raises when a day with events has no partition after the write.
    """
    if start and end:
        events = events.filter(_in_days("created_at", start, end))
    overwrite_partitions(compute_daily(events), path, "date")
    days = [r[0] for r in events.select(F.to_date("created_at").alias("d")).distinct().collect()]
    report = check_partitions(spark, path, "date", days)
    missing = report.filter(~F.col("exists")).count()
    if missing:
        raise RuntimeError(f"{missing} loaded day(s) have no partition in {path}")
    return days


def daily_repo_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily table over the whole event log: written partitioned by date, checked, read back."""
    events = read_table(spark, base_dir, "gh_events")
    path = run_folder(spark, "daily_repo_activity")
    load_daily_partitions(spark, events, path)
    return spark.read.parquet(path).select(*DAILY_COLUMNS)


def hn_stories(spark: SparkSession, base_dir: str, host: str = CODE_HOST) -> DataFrame:
    """Stories linking to a repository on ``host`` (blog posts excluded), with their slug."""
    items = read_table(spark, base_dir, "hn_items", ["id", "type", "time", "title", "url", "score"])
    stories = items.filter((F.col("type") == "story") &
                           F.col("url").contains(f"://{host}/") &
                           ~F.col("url").contains(f"://{host}/blog/"))
    return stories.withColumn("slug", url_slug("url", host))


def best_story_per_repo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per slug: the best-scoring story (ties to the smallest id) and the number of stories."""
    stories = hn_stories(spark, base_dir).filter(F.col("slug").isNotNull())
    return best_story(stories, key="slug", count_col="story_count")


def monthly_repo_report(spark: SparkSession, base_dir: str, month: str = "2024-01") -> DataFrame:
    """Month totals per repository from the month's daily partitions, with the best story of its latest name.

    The report is written as the table ``repo_report_<yyyyMM>`` and read back.
    """
    start, end = _month_bounds(month)
    events = read_table(spark, base_dir, "gh_events")
    daily_path = run_folder(spark, "daily_repo_activity")
    load_daily_partitions(spark, events, daily_path, start, end)
    daily = spark.read.parquet(daily_path)
    totals = period_activity(daily, start, end, counters={
        "stars_this_month": "stars", "forks_this_month": "forks", "pushes_this_month": "pushes"})
    stories = best_story(hn_stories(spark, base_dir).filter(F.col("slug").isNotNull()), key="slug")
    report = (totals.join(stories, totals["repo_name"] == stories["slug"], "left")
              .select("repo_id", "repo_name", "hn_id", "hn_title", "hn_score",
                      "stars_this_month", "forks_this_month", "pushes_this_month"))
    month_key = month.replace("-", "")
    path = run_folder(spark, "monthly_repo_report") + f"/repo_report_{month_key}"
    write_table(report, path)
    return spark.read.parquet(path)


def top_starred_repos(spark: SparkSession, base_dir: str, month: str = "2024-02", k: int = 10) -> DataFrame:
    """The k repositories with most distinct star events in the month, ties to the smaller id."""
    start, end = _month_bounds(month)
    events = distinct_events(read_table(spark, base_dir, "gh_events")
                             .filter(_in_days("created_at", start, end))
                             .select("event_id", "type", F.col("repo.id").alias("repo_id"),
                                     F.col("repo.name").alias("name"), "created_at"))
    named_order = F.when(F.col("name").isNotNull(), F.struct("created_at", "event_id"))
    per_repo = (events.groupBy("repo_id")
                .agg(F.count_if(F.col("type") == "WatchEvent").cast("bigint").alias("stars"),
                     F.max_by("name", named_order).alias("repo_name"))
                .filter(F.col("stars") > 0))
    top = per_repo.orderBy(F.desc("stars"), F.asc("repo_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("stars"), F.asc("repo_id")))
    return top.select(rank.cast("int").alias("rank"), "repo_id", "repo_name", "stars")


def repo_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(month, repository) pairs whose events carry more than one distinct non-null name."""
    events = read_table(spark, base_dir, "gh_events").select(
        F.date_format("created_at", "yyyy-MM").alias("month"), F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("name"))
    names = (events.filter(F.col("name").isNotNull())
             .groupBy("month", "repo_id").agg(F.array_sort(F.collect_set("name")).alias("names")))
    return (names.filter(F.size("names") > 1)
            .select("month", "repo_id", F.size("names").cast("int").alias("name_count"), "names"))


def duplicate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids landed more than once, with the copy count and whether all copies are identical.

    One shuffle on the event id: each group keeps only its smallest and largest
    whole row, and the copies are identical exactly when those two are equal.
    """
    events = read_table(spark, base_dir, "gh_events")
    row = F.struct(*[F.col(c) for c in events.columns])
    grouped = events.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies"),
                                             F.min(row).alias("lo"), F.max(row).alias("hi"))
    return (grouped.filter(F.col("copies") > 1)
            .select("event_id", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def weekly_repo_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monday-to-Sunday totals per repository from the daily table, under its latest name of the week."""
    daily = daily_repo_activity(spark, base_dir)
    week = F.date_trunc("week", F.col("date")).cast("date").alias("week_start")
    return daily.groupBy(week, "repo_id").agg(
        F.max(F.struct("date", "repo_name"))["repo_name"].alias("repo_name"),
        *[F.sum(c).alias(c) for c in COUNTERS], F.count(F.lit(1)).alias("active_days"))


def story_star_lift(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Stars a linked repository gained in the ``days`` days before and after each story about it.

    The repository is the one that last carried the story's slug as its name when
    the story appeared, or else the first to carry it later, so stories under an
    old name count for the renamed repository. Stories too close to either end
    of the event log for two whole periods, or whose slug no event names, are left out.
    """
    events = read_table(spark, base_dir, "gh_events").select(
        "event_id", "type", F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("slug"), "created_at")
    span = F.expr(f"INTERVAL {24 * days} HOURS")
    first, last = events.agg(F.min("created_at"), F.max("created_at")).first()
    stories = (hn_stories(spark, base_dir).filter(F.col("slug").isNotNull())
               .filter((F.col("time") - span >= F.lit(first).cast("timestamp_ntz")) &
                       (F.col("time") + span <= F.lit(last).cast("timestamp_ntz")))
               .select(F.col("id").alias("hn_id"), "slug", "time"))

    events = events.filter(F.col("repo_id").isNotNull())
    carrier = F.struct("created_at", "event_id", "repo_id")
    latest = value_until(stories, events, key="slug", at="time", ts="created_at", measure=carrier,
                         combine=F.max, inclusive=True, name="latest")
    earliest = (events.join(stories.select("slug").distinct(), "slug", "left_semi")
                .groupBy("slug").agg(F.min(carrier).alias("earliest")))
    linked = (stories.join(earliest, "slug").join(latest, ["slug", "time"], "left")
              .select("hn_id", "slug", F.coalesce("latest.repo_id", "earliest.repo_id").alias("repo_id"),
                      (F.col("time") - span).alias("start"), "time", (F.col("time") + span).alias("end")))

    stars = distinct_events(events.filter(F.col("type") == "WatchEvent").select("event_id", "repo_id", "created_at"))
    instants = linked.select("repo_id", F.explode(F.array("start", "time", "end")).alias("at"))
    totals = value_until(instants, stars, key="repo_id", at="at", ts="created_at", measure=F.lit(1),
                         combine=F.sum, inclusive=False, name="stars")
    for bound in ("start", "time", "end"):
        linked = linked.join(totals.select("repo_id", F.col("at").alias(bound), F.col("stars").alias(f"until_{bound}")),
                             ["repo_id", bound], "left").fillna(0, [f"until_{bound}"])
    return linked.select("hn_id", "slug", "repo_id", (F.col("until_time") - F.col("until_start")).alias("stars_before"),
                         (F.col("until_end") - F.col("until_time")).alias("stars_after"))


def missing_event_days(spark: SparkSession, base_dir: str, run_date: str = "2024-02-01") -> DataFrame:
    """Days in (run_date - 1 month, run_date] on which no event was created."""
    run = F.lit(run_date).cast("date")
    first = F.date_add(F.add_months(run, -1), 1)
    calendar = spark.range(1).select(F.explode(F.sequence(first, run)).alias("day"))
    start = (dt.date.fromisoformat(run_date) - dt.timedelta(days=31)).isoformat()
    end = (dt.date.fromisoformat(run_date) + dt.timedelta(days=1)).isoformat()
    seen = (read_table(spark, base_dir, "gh_events", ["created_at"])
            .filter(_in_days("created_at", start, end))
            .select(F.to_date("created_at").alias("day")).distinct())
    # Both sides are bounded by the number of days in the audited range.
    return calendar.join(F.broadcast(seen), "day", "left_anti")


DAILY_REPO_ACTIVITY_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (event_id) event_id, type, repo.id AS repo_id, repo.name AS repo_name, created_at
  FROM gh_events ORDER BY event_id
), named AS (
  SELECT CAST(created_at AS DATE) AS date, repo_id, repo_name,
         row_number() OVER (PARTITION BY CAST(created_at AS DATE), repo_id
                            ORDER BY created_at DESC, event_id DESC) AS rn
  FROM ev WHERE repo_name IS NOT NULL
)
SELECT CAST(e.created_at AS DATE) AS date, e.repo_id,
       any_value(n.repo_name) AS repo_name,
       CAST(count(*) FILTER (WHERE e.type = 'WatchEvent') AS BIGINT) AS stars,
       CAST(count(*) FILTER (WHERE e.type = 'ForkEvent') AS BIGINT) AS forks,
       CAST(count(*) FILTER (WHERE e.type = 'PushEvent') AS BIGINT) AS pushes
FROM ev e
LEFT JOIN named n ON n.date = CAST(e.created_at AS DATE) AND n.repo_id = e.repo_id AND n.rn = 1
GROUP BY 1, 2
"""

_STORIES_SQL = """
stories AS (
  SELECT id, title, score,
         NULLIF(regexp_extract(url, '^https?://codehost\\.test/([^/]*/[^/#?]+)', 1), '') AS slug
  FROM hn_items
  WHERE type = 'story' AND strpos(url, '://codehost.test/') > 0 AND strpos(url, '://codehost.test/blog/') = 0
), best AS (
  SELECT slug, id AS hn_id, title AS hn_title, score AS hn_score, story_count FROM (
    SELECT *, row_number() OVER (PARTITION BY slug ORDER BY score DESC NULLS LAST, id) AS rn,
           count(*) OVER (PARTITION BY slug) AS story_count
    FROM stories WHERE slug IS NOT NULL) WHERE rn = 1
)"""

BEST_STORY_PER_REPO_SQL = "WITH " + _STORIES_SQL + """
SELECT slug, hn_id, hn_title, hn_score, CAST(story_count AS BIGINT) AS story_count FROM best
"""

MONTHLY_REPO_REPORT_SQL = "WITH daily AS (" + DAILY_REPO_ACTIVITY_SQL + "), " + _STORIES_SQL + """,
month AS (
  SELECT * FROM daily WHERE date >= DATE '2024-01-01' AND date < DATE '2024-02-01'
), totals AS (
  SELECT repo_id, arg_max(repo_name, date) AS repo_name,
         CAST(sum(stars) AS BIGINT) AS stars_this_month, CAST(sum(forks) AS BIGINT) AS forks_this_month,
         CAST(sum(pushes) AS BIGINT) AS pushes_this_month
  FROM month GROUP BY repo_id
)
SELECT t.repo_id, t.repo_name, b.hn_id, b.hn_title, b.hn_score,
       t.stars_this_month, t.forks_this_month, t.pushes_this_month
FROM totals t LEFT JOIN best b ON b.slug = t.repo_name
"""

TOP_STARRED_REPOS_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (event_id) event_id, type, repo.id AS repo_id, repo.name AS name, created_at
  FROM gh_events
  WHERE created_at >= TIMESTAMP '2024-02-01' AND created_at < TIMESTAMP '2024-03-01'
  ORDER BY event_id
), named AS (
  SELECT repo_id, name, row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC, event_id DESC) AS rn
  FROM ev WHERE name IS NOT NULL
), stars AS (
  SELECT repo_id, count(*) FILTER (WHERE type = 'WatchEvent') AS stars FROM ev GROUP BY repo_id
)
SELECT CAST(row_number() OVER (ORDER BY s.stars DESC, s.repo_id) AS INTEGER) AS rank,
       s.repo_id, n.name AS repo_name, CAST(s.stars AS BIGINT) AS stars
FROM stars s LEFT JOIN named n ON n.repo_id = s.repo_id AND n.rn = 1
WHERE s.stars > 0
ORDER BY s.stars DESC, s.repo_id LIMIT 10
"""

REPO_NAME_CONFLICTS_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, repo.id AS repo_id,
       CAST(count(DISTINCT repo.name) AS INTEGER) AS name_count,
       list_sort(list(DISTINCT repo.name)) AS names
FROM gh_events WHERE repo.name IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT repo.name) > 1
"""

DUPLICATE_EVENTS_SQL = """
SELECT event_id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT event_id, type, actor, repo, created_at, received_at, count(*) AS n
      FROM gh_events GROUP BY ALL)
GROUP BY event_id HAVING sum(n) > 1
"""

MISSING_EVENT_DAYS_SQL = """
SELECT CAST(d AS DATE) AS day
FROM range(DATE '2024-01-02', DATE '2024-02-02', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT DISTINCT CAST(created_at AS DATE) FROM gh_events)
"""

WEEKLY_REPO_ACTIVITY_SQL = f"""
WITH daily AS ({DAILY_REPO_ACTIVITY_SQL})
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, repo_id, arg_max_null(repo_name, date) AS repo_name,
       CAST(sum(stars) AS BIGINT) AS stars, CAST(sum(forks) AS BIGINT) AS forks, CAST(sum(pushes) AS BIGINT) AS pushes,
       count(*) AS active_days
FROM daily GROUP BY 1, 2
"""

STORY_STAR_LIFT_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, type, repo.id AS repo_id, repo.name AS name, created_at FROM gh_events
  WHERE repo.id IS NOT NULL
), stories AS (
  SELECT id AS hn_id, time, NULLIF(regexp_extract(url, '^https?://codehost\\.test/([^/]*/[^/#?]+)', 1), '') AS slug
  FROM hn_items
  WHERE type = 'story' AND strpos(url, '://codehost.test/') > 0 AND strpos(url, '://codehost.test/blog/') = 0
    AND time >= (SELECT min(created_at) FROM gh_events) + INTERVAL 168 HOURS
    AND time <= (SELECT max(created_at) FROM gh_events) - INTERVAL 168 HOURS
), linked AS (
  SELECT s.hn_id, s.slug, s.time, e.repo_id
  FROM stories s JOIN ev e ON e.name = s.slug
  QUALIFY row_number() OVER (PARTITION BY s.hn_id ORDER BY e.created_at <= s.time DESC,
    CASE WHEN e.created_at <= s.time THEN e.created_at END DESC, CASE WHEN e.created_at <= s.time THEN e.event_id END DESC,
    e.created_at, e.event_id) = 1
)
SELECT l.hn_id, l.slug, l.repo_id,
       count(*) FILTER (WHERE w.created_at >= l.time - INTERVAL 168 HOURS AND w.created_at < l.time) AS stars_before,
       count(*) FILTER (WHERE w.created_at >= l.time AND w.created_at < l.time + INTERVAL 168 HOURS) AS stars_after
FROM linked l LEFT JOIN ev w ON w.repo_id = l.repo_id AND w.type = 'WatchEvent'
GROUP BY ALL
"""
