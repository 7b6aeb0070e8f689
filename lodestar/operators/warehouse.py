"""Star-schema maintenance: surrogate keys, dimension upserts, bridges and membership syncs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.ordering import row_positions


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition equating ``cols`` with NULL matching NULL."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def number_rows(df: DataFrame, order: Sequence[Column], start: int = 1, col: str = "id") -> DataFrame:
    """Dense surrogate ids ``start, start+1, ...`` in the given order, numbered over range partitions."""
    return row_positions(df, order, "_position").select(*df.columns, (F.col("_position") + (start - 1)).alias(col))


def upsert_dimension(existing: DataFrame, incoming: DataFrame, natural_key: Sequence[str],
                     id_col: str = "id", order: Sequence[Column] | None = None) -> DataFrame:
    """Appends members of ``incoming`` absent from ``existing`` (NULL equals NULL) with ids after the
    current maximum; existing ids never change. Adds ``is_new``."""
    order = list(order or [F.col(c).asc_nulls_first() for c in natural_key])
    current_max = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    fresh = incoming.select(*natural_key).distinct()
    fresh = fresh.join(existing, null_safe_on(fresh, existing, natural_key), "left_anti")
    fresh = number_rows(fresh, order, int(current_max) + 1, id_col)
    return (existing.select(id_col, *natural_key, F.lit(False).alias("is_new"))
            .unionByName(fresh.select(id_col, *natural_key, F.lit(True).alias("is_new"))))


def presence(left_keys: DataFrame, right_keys: DataFrame, key: str) -> DataFrame:
    """Full outer join of two key sets tagged 'left_only', 'right_only' or 'both'."""
    lk = left_keys.select(key, F.lit(True).alias("_l")).distinct()
    rk = right_keys.select(key, F.lit(True).alias("_r")).distinct()
    j = lk.join(rk, key, "full")
    tag = (F.when(F.col("_l") & F.col("_r"), "both").when(F.col("_l"), "left_only").otherwise("right_only"))
    return j.select(key, tag.alias("presence"))
