"""The feed of new repositories over late, repeated and nameless events, cut into batches in two ways."""

import datetime as dt
import random

from lodestar.sources.tables import GH_EVENTS
from lodestar.streaming.daily_activity import read_daily_table, run_incremental_daily_activity
from lodestar.streaming.new_repositories import read_new_repositories, update_new_repositories


def test_feed_does_not_depend_on_batches(spark, tmp_path):
    rng = random.Random(2)
    start = dt.datetime(2024, 1, 1)
    events = [(n, "PushEvent", (1, "a"), (rng.choice([None, *range(30)]), rng.choice([None, "x", "y"])), start,
               start + dt.timedelta(hours=rng.randrange(200))) for n in range(600)]
    events += rng.sample(events, 60)  # copies
    want = {}
    for e in sorted((e[5], e[0], e[3]) for e in events if e[3][0] is not None):
        want.setdefault(e[2][0], (e[0].date(), e[1], e[2][1]))
    for cuts in ([0, 660], [0, 100, 230, 500, 660]):
        root = f"{tmp_path}/{len(cuts)}"
        for a, b in zip(cuts, cuts[1:]):  # each run resumes where the last one stopped
            spark.createDataFrame(events[a:b], GH_EVENTS).coalesce(2).write.mode("append").parquet(f"{root}/landing")
            update_new_repositories(spark, f"{root}/landing", f"{root}/feed", f"{root}/checkpoint", files_per_batch=1)
        got = {r.repo_id: (r.first_day, r.event_id, r.repo_name) for r in read_new_repositories(spark, f"{root}/feed").collect()}
        assert got == want


def test_only_what_days_need_is_staged(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)
    events = [(n, "WatchEvent", (n, "a"), (n % 3, "x"), day + dt.timedelta(hours=n), day) for n in range(60)]
    spark.createDataFrame(events + events[:9], GH_EVENTS).write.parquet(f"{tmp_path}/landing")
    run_incremental_daily_activity(spark, *(f"{tmp_path}/{x}" for x in ("landing", "stage", "daily", "checkpoint")))
    assert set(spark.read.parquet(f"{tmp_path}/stage").columns) == {"event_id", "type", "repo", "created_at", "date", "batch_id"}
    got = {(r["date"].day, r["repo_id"]): r["stars"] for r in read_daily_table(spark, f"{tmp_path}/daily").collect()}
    assert got == {(d, r): sum(n // 24 == d - 1 and n % 3 == r for n in range(60)) for d in (1, 2, 3) for r in range(3)}
