"""Feature preparation: seeded hash splits, ordinal codes, standardisation and vector assembly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def md5_bucket(col: Column | str, buckets: int = 100) -> Column:
    """First 8 hex digits of md5(decimal text of ``col``) as an integer, modulo ``buckets``.

    Reproducible across engines and runs, and independent of partitioning.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (F.conv(F.substring(F.md5(c.cast("string")), 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def hash_split(df: DataFrame, key: str, holdout_pct: int, holdout: str = "validation",
               rest: str = "train", col: str = "split") -> DataFrame:
    """Labels a row ``holdout`` when ``md5_bucket(key) < holdout_pct``, else ``rest``."""
    return df.withColumn(col, F.when(md5_bucket(key) < holdout_pct, F.lit(holdout)).otherwise(F.lit(rest)))


def ordinal_codes(df: DataFrame, col: str, order_by: str, step: int = 1) -> DataFrame:
    """(value, code): code = zero-based rank of the value's first appearance in ``order_by`` order × step.

    The window runs over one row per distinct value, so its size is the
    column's cardinality, not the table's.
    """
    first_seen = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.min(order_by).alias("_first"))
    return first_seen.select(col, ((F.row_number().over(Window.orderBy("_first", col)) - 1) * step)
                             .cast("double").alias(f"{col}_code"))


def fit_standardizer(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample deviation of each column on training rows (one aggregate, scalars to the driver)."""
    row = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                    *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m{i}"] or 0.0, row[f"s{i}"] or 0.0) for i, c in enumerate(cols)}


def apply_standardizer(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """Z-scores with fitted parameters; a constant column becomes 0."""
    return df.withColumns({
        c: (F.col(c) - F.lit(m)) / F.lit(s) if s else F.lit(0.0) for c, (m, s) in params.items()})


def regression_summary(pred: DataFrame, actual: str, prediction: str, group: str, baseline: float) -> DataFrame:
    """Per group: rows, RMSE, RMSLE (both sides clipped at 0), MAPE over positive actuals, zero actuals,
    and the RMSE of always predicting ``baseline``."""
    a, p = F.col(actual).cast("double"), F.col(prediction).cast("double")
    err = F.pow(a - p, 2)
    log_err = F.pow(F.log1p(F.greatest(p, F.lit(0.0))) - F.log1p(F.greatest(a, F.lit(0.0))), 2)
    ape = F.when(a > 0, F.abs(a - p) / a * 100)
    return pred.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err)).alias("rmse"), F.sqrt(F.avg(log_err)).alias("rmsle"),
        F.bround(F.avg(ape), 4).alias("mape"), F.count_if(a <= 0).alias("zero_actuals"),
        F.sqrt(F.avg(F.pow(a - F.lit(baseline), 2))).alias("baseline_rmse"))
