"""Parquet shards whose nested schemas drift: group files by schema, cast conflicting leaves, union.

Footers are read inside tasks (one file per row), so listing the schemas of
many shards is parallel; the data is then scanned once per distinct schema,
not once per file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.operators.nested import cast_nested


def shard_schemas(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, schema): each file's Arrow schema as text, field order ignored at the top level."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq
        for pdf in batches:
            out = []
            for p in pdf["path"]:
                local = p[len("file:"):] if p.startswith("file:") else p
                schema = pq.read_schema(local)
                out.append((p, "\n".join(sorted(f"{f.name}: {f.type}" for f in schema))))
            yield pd.DataFrame(out, columns=["path", "schema"])

    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    return listing.repartition(max(1, min(len(paths), 64))).mapInPandas(read, "path string, schema string")


def unify_shards(spark: SparkSession, paths: list[str], overrides: dict[str, tuple[str, T.DataType | str]]
                 ) -> DataFrame:
    """Reads shards grouped by schema, casts leaves named in ``overrides`` (top column → (path, type)),
    and unions the groups by name; fields missing from a group are NULL."""
    groups: dict[str, list[str]] = {}
    for row in shard_schemas(spark, paths).collect():
        groups.setdefault(row.schema, []).append(row.path)
    out = None
    for files in groups.values():
        df = spark.read.parquet(*files)
        for col, (leaf, dtype) in overrides.items():
            if col in df.columns:
                df = cast_nested(df, col, leaf, dtype) if leaf else df.withColumn(col, F.col(col).cast(dtype))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out
