import datetime as dt
import os

import pytest

from lodestar.plans import activity
from tests.duckdb_check import assert_same

CASES = [
    ("daily_repo_activity", activity.DAILY_REPO_ACTIVITY_SQL),
    ("monthly_repo_report", activity.MONTHLY_REPO_REPORT_SQL),
    ("best_story_per_repo", activity.BEST_STORY_PER_REPO_SQL),
    ("top_starred_repos", activity.TOP_STARRED_REPOS_SQL),
    ("repo_name_conflicts", activity.REPO_NAME_CONFLICTS_SQL),
    ("duplicate_events", activity.DUPLICATE_EVENTS_SQL),
    ("missing_event_days", activity.MISSING_EVENT_DAYS_SQL),
    ("story_star_lift", activity.STORY_STAR_LIFT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    df = getattr(activity, name)(spark, sf001)
    assert assert_same(df, sql, sf001) > 0


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    df = getattr(activity, name)(spark, odd_dir)
    assert_same(df, sql, odd_dir)


def test_rerunning_a_day_replaces_only_that_partition(spark, sf001):
    from lodestar.session import run_folder
    from lodestar.sources.tables import read_table

    events = read_table(spark, sf001, "gh_events")
    path = run_folder(spark, "daily_test")
    days = activity.load_daily_partitions(spark, events, path)
    before = sorted(tuple(r) for r in spark.read.parquet(path).select(*activity.DAILY_COLUMNS).collect())
    day = sorted(days)[3]
    other = sorted(days)[4]
    local = path[len("file:"):] if path.startswith("file:") else path
    stamp = {d: os.path.getmtime(os.path.join(local, f"date={d.isoformat()}")) for d in (day, other)}
    activity.load_daily_partitions(spark, events, path, day.isoformat(),
                                   dt.date.fromordinal(day.toordinal() + 1).isoformat())
    after = sorted(tuple(r) for r in spark.read.parquet(path).select(*activity.DAILY_COLUMNS).collect())
    assert after == before
    assert os.path.getmtime(os.path.join(local, f"date={other.isoformat()}")) == stamp[other]
    assert os.path.getmtime(os.path.join(local, f"date={day.isoformat()}")) >= stamp[day]
