"""Keeps a feed of repositories new to the event log, each with the event that first showed it.

A streaming aggregate holds the earliest event of every repository as keyed state in
the checkpoint, so it survives restarts and meets copies and late events of any later
batch. Each micro-batch writes only the repositories whose first event it changed, as
a slice of its own that a replay writes again; the feed is the earliest entry of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.tables import GH_EVENTS

FEED_SCHEMA = "repo_id long, first struct<received_at: timestamp_ntz, event_id: long, repo_name: string>, batch long"


def update_new_repositories(spark: SparkSession, landing_dir: str, feed_dir: str, checkpoint_dir: str,
                            files_per_batch: int = 64) -> None:
    """Reads every event file not yet committed in ``checkpoint_dir`` into the feed, then stops."""
    events = (spark.readStream.schema(GH_EVENTS).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
              .filter("repo.id IS NOT NULL"))
    first = events.groupBy(F.col("repo.id").alias("repo_id")).agg(
        F.min(F.struct("received_at", "event_id", F.col("repo.name").alias("repo_name"))).alias("first"))

    def write(changed: DataFrame, batch: int) -> None:
        (changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(feed_dir))

    (first.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())


def read_new_repositories(spark: SparkSession, feed_dir: str) -> DataFrame:
    """(repo_id, first_day, event_id, repo_name): one row per repository seen so far."""
    entries = spark.read.schema(FEED_SCHEMA).parquet(feed_dir).groupBy("repo_id").agg(F.min("first").alias("first"))
    return entries.select("repo_id", F.to_date("first.received_at").alias("first_day"), "first.event_id", "first.repo_name")


NEW_REPOSITORIES_SQL = """
SELECT repo.id AS repo_id, CAST(received_at AS DATE) AS first_day, event_id, repo.name AS repo_name
FROM gh_events WHERE repo.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repo.id ORDER BY received_at, event_id) = 1
"""
