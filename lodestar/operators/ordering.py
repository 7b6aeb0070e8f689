"""Global order without a single-task window.

A window with no partition key sorts everything in one task. These helpers
range-partition the data instead, total each partition, turn the few
partition totals into offsets on the driver, and finish with per-partition
windows. Equal keys always land in the same range partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.session import checkpoint_root, materialize


def prefix_sums(df: DataFrame, order: Sequence[Column], value: str, out: str = "before",
                partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over all rows strictly before each row in ``order``.

    ``order`` should be a unique key of ``df`` (rows with equal keys get an arbitrary order between them).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    checkpoint_root(spark)
    parts = parts.checkpoint()
    totals = sorted((r[0], r[1] or 0) for r in parts.groupBy("_pid").agg(F.sum(value)).collect())
    offsets, running = [], 0
    for pid, total in totals:
        offsets.append((pid, running))
        running += total
    integral = isinstance(df.schema[value].dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
    kind = "long" if integral else "double"
    off = spark.createDataFrame([(p, int(o) if integral else float(o)) for p, o in offsets] or [(0, 0)],
                                f"_pid int, _off {kind}")
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(value).over(w), F.lit(0))
    # the offsets table has one row per partition
    return (parts.join(F.broadcast(off), "_pid").withColumn(out, (local + F.col("_off")).cast(kind))
            .drop("_pid", "_off"))


def row_positions(df: DataFrame, order: Sequence[Column], out: str = "pos") -> DataFrame:
    """Gap-free 1-based positions in ``order`` computed over range partitions."""
    return prefix_sums(df.withColumn("_one", F.lit(1)), order, "_one", "_before").withColumn(
        out, F.col("_before") + 1).drop("_one", "_before")


def last_seen(df: DataFrame, order: str, value: str, out: str, descending: bool = False) -> DataFrame:
    """Adds ``out``: the nearest non-null ``value`` at or before each row in ``order`` (after it, when descending).

    Each range partition looks within itself; what it would need from earlier ones is
    one value per partition.
    """
    spark, column = df.sparkSession, F.col(order)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = materialize(df.repartitionByRange(n, column).withColumn("_pid", F.spark_partition_id()), "ordering")
    key = column.desc() if descending else column.asc()
    pick = F.min_by if descending else F.max_by
    ends = parts.filter(F.col(value).isNotNull()).groupBy("_pid").agg(pick(value, order).alias("_end"))
    ids = spark.range(n).select(F.col("id").cast("int").alias("_pid"))
    before = F.col("e._pid") > F.col("i._pid") if descending else F.col("e._pid") < F.col("i._pid")
    # both sides have one row per partition
    carried = (ids.alias("i").join(F.broadcast(ends.alias("e")), before, "left")
               .groupBy(F.col("i._pid").alias("_pid")).agg(pick("e._end", "e._pid").alias("_carried")))
    w = Window.partitionBy("_pid").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    return (parts.join(F.broadcast(carried), "_pid", "left")
            .withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(w), F.col("_carried")))
            .drop("_pid", "_carried"))


def first_seen_batch(items: DataFrame, batches: DataFrame, *, pos: str = "pos", key: str = "id",
                     batch: str = "batch", length: str = "length", bucket: int = 4096) -> DataFrame:
    """(id, batch): the batch holding each id's first position, batches covering consecutive positions.

    Batch start positions are prefix sums of their lengths (batches in
    ``batch`` order, positions 0-based). The position lookup is a bucketed
    range join: each batch is exploded over the ``bucket``-wide buckets it
    spans and joined to the ids on the bucket, then filtered to the range.
    """
    firsts = items.groupBy(key).agg(F.min(pos).alias("_p"))
    spans = prefix_sums(batches.select(batch, length), [F.col(batch)], length, "_start").withColumn(
        "_end", F.col("_start") + F.col(length))
    covered = spans.filter(F.col(length) > 0).select(
        batch, "_start", "_end",
        F.explode(F.sequence(F.floor(F.col("_start") / bucket), F.floor((F.col("_end") - 1) / bucket)))
        .alias("_bk"))
    probe = firsts.withColumn("_bk", F.floor(F.col("_p") / bucket))
    return (probe.join(covered, "_bk")
            .filter((F.col("_p") >= F.col("_start")) & (F.col("_p") < F.col("_end")))
            .select(key, batch))
