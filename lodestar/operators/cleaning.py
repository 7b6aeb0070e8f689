"""Record cleaning: null fills from peer rows, profiling and key-wise de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_from_peers(df: DataFrame, key: str, order_by: str, cols: Sequence[str]) -> DataFrame:
    """Fills NULLs in ``cols`` from the row with the same ``key`` and the smallest ``order_by`` holding a value.

    One aggregate computes every column's donor value per key (partial
    aggregation keeps a hot key cheap), and one equi-join brings them back, so
    all columns are filled in a single pass rather than one self-join each.
    """
    donors = df.groupBy(key).agg(*[
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_by))).alias(f"_fill_{c}") for c in cols])
    joined = df.join(donors, key, "left")
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c) if c in cols else F.col(c)
                           for c in df.columns])


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Among rows equal in ``keys`` (NULLs equal), keeps the one with the smallest ``order_by``.

    A grouped ``min_by`` over the whole row keeps the plan to one partially
    aggregated shuffle instead of a sort of every group.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    picked = df.groupBy(*keys).agg(F.min_by(row, F.col(order_by)).alias("_row"))
    return picked.select("_row.*")


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: NULL count and NULL share of the table's rows, from one aggregate."""
    cols = list(cols or df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").cast("bigint").alias("null_count"))
                      for i, c in enumerate(cols)])
    return (counts.select(F.col("_n"), F.inline(pairs))
            .select("column_name", "null_count",
                    F.try_divide(F.col("null_count").cast("double"), F.col("_n")).alias("null_fraction")))


def value_counts(df: DataFrame, cols: Sequence[str], name: str = "count") -> DataFrame:
    """Row counts per distinct combination of ``cols``; NULL groups are kept as their own rows."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
