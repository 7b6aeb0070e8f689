"""Declared schemas of the raw tables the jobs receive, and a loader that enforces them.

Reading with a declared schema keeps the plan stable when a file carries extra
columns, and lets Parquet prune nested fields that a job never touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lodestar.session import table_path

_ID = T.LongType()
_TS = T.TimestampNTZType()

GH_EVENTS = T.StructType([
    T.StructField("event_id", _ID),
    T.StructField("type", T.StringType()),
    T.StructField("actor", T.StructType([T.StructField("id", _ID), T.StructField("login", T.StringType())])),
    T.StructField("repo", T.StructType([T.StructField("id", _ID), T.StructField("name", T.StringType())])),
    T.StructField("created_at", _TS),
    T.StructField("received_at", _TS),
])

HN_ITEMS = T.StructType([
    T.StructField("id", _ID), T.StructField("type", T.StringType()), T.StructField("by", T.StringType()),
    T.StructField("time", _TS), T.StructField("title", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("score", _ID), T.StructField("descendants", _ID), T.StructField("dead", T.BooleanType()),
])

JOB_RUNS = T.StructType([
    T.StructField("dag_id", T.StringType()), T.StructField("execution_date", _TS),
    T.StructField("state", T.StringType()), T.StructField("start_date", _TS),
    T.StructField("end_date", _TS), T.StructField("try_number", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "gh_events": GH_EVENTS,
    "hn_items": HN_ITEMS,
    "job_runs": JOB_RUNS,
}


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Load table ``name`` from ``base_dir``, with its declared schema when one is known.

    ``columns`` narrows the scan so that only those columns are read from Parquet.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    return df
