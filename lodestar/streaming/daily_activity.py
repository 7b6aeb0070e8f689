"""Keeps the daily per-repository activity table current while event files land.

Each micro-batch of landed events is first staged, partitioned by event day
and batch id, with an idempotent overwrite of exactly that (day, batch) slice;
then every day the batch touched is recomputed whole from the stage and its
date partition of the daily table is replaced. So:

* a row that lands days late updates its own day, together with the rows
  that landed earlier for that day;
* an event re-delivered in another batch is counted once (the daily
  computation de-duplicates event ids over the whole day);
* replaying a batch after a failure rewrites the same slices, and the
  checkpoint makes a restart resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.plans.activity import DAILY_COLUMNS, compute_daily
from lodestar.sources.files import overwrite_partitions
from lodestar.sources.tables import GH_EVENTS

STAGED = ["event_id", "type", "repo", "created_at"]  # what a day's rows are computed from
STAGE_SCHEMA = T.StructType([GH_EVENTS[c] for c in STAGED] + [T.StructField("date", T.DateType()),
                                                              T.StructField("batch_id", T.LongType())])


def _process(spark: SparkSession, stage_dir: str, table_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = batch.select(*STAGED).withColumn("date", F.to_date("created_at")).withColumn("batch_id", F.lit(batch_id))
        # landed files hold few days each, so writing them where they are read makes few files and shuffles nothing
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date", "batch_id").parquet(stage_dir))
        # the touched days are bounded by the calendar span of one batch
        days = [r[0] for r in staged.select("date").distinct().collect()]
        if not days:
            return
        day_rows = (spark.read.schema(STAGE_SCHEMA).parquet(stage_dir)
                    .filter(F.col("date").isin(days)).drop("date", "batch_id"))
        overwrite_partitions(compute_daily(day_rows), table_dir, "date")

    return handle


def run_incremental_daily_activity(spark: SparkSession, landing_dir: str, stage_dir: str, table_dir: str,
                                   checkpoint_dir: str, files_per_batch: int = 64) -> None:
    """Processes every file landed in ``landing_dir`` not yet committed in ``checkpoint_dir``, then stops.

    Uses ``trigger(availableNow=True)``, so scheduling the job (say hourly)
    gives incremental processing with exactly-once batch commits.
    """
    stream = (spark.readStream.schema(GH_EVENTS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    query = (stream.writeStream.foreachBatch(_process(spark, stage_dir, table_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def read_daily_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*DAILY_COLUMNS)
