"""Session helpers: building a session and finding shared storage for job output.

Jobs that cut lineage or write intermediate tables use the folder named by the
session setting ``spark.checkpoint.dir``, which on a cluster points at shared
storage. Only in local mode does :func:`checkpoint_root` pick a fresh folder of
its own when the setting is missing; on a cluster it raises an error instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_KEY = "lodestar.output.dir"


def build_session(app_name: str = "lodestar", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and Arrow transfer enabled.

    In local mode every task runs inside the driver JVM, so ``driver_memory``
    (default 8g there) sizes the whole engine; on a cluster it is left to the
    submit configuration unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory or (master or "").startswith("local"):
        builder = builder.config("spark.driver.memory", driver_memory or "8g")
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode a private one is made when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share; "
                             f"a machine-local folder cannot serve the master {sc.master}.")
        configured = tempfile.mkdtemp(prefix="lodestar-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs: ``lodestar.output.dir`` or beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/lodestar-tables"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under :func:`output_root` for one run of one job."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def materialize(df: DataFrame, name: str, instead_of: DataFrame | None = None) -> DataFrame:
    """``df`` written once as Parquet in a new shared folder and read back, so later steps never recompute it.

    A loop passes its last table as ``instead_of``, and must not use it again: once
    the new table is written, the old one's files are deleted, if this function wrote them.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    old = _written.pop(instead_of, None) if instead_of is not None else None
    if old:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def table_path(base_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")
