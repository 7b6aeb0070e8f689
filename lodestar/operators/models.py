"""Model inputs and tree ensembles: a train-fitted feature matrix, boosted trees with squared or Huber
loss, and permutation importance."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.ordering import row_positions
from lodestar.operators.stats import SKETCH, exact_percentiles
from lodestar.session import checkpoint_root, materialize

ROWS_PER_PARTITION = 200_000


def sized_partitions(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Repartitions ``df`` to about ``rows_per_partition`` rows per partition.

    Tree learners run several jobs per tree, and on a small training set the
    task overhead of many near-empty partitions dominates; at scale this keeps
    partitions large and the tasks many.
    """
    n = df.count()
    return df.repartition(max(1, math.ceil(n / rows_per_partition)))


@dataclass
class MatrixSpec:
    """Columns of a model matrix: numeric with median or zero fills, boolean flags and one-hot groups."""
    median_cols: Sequence[str]
    zero_cols: Sequence[str]
    flag_cols: Sequence[str]
    plain_cols: Sequence[str]
    onehot_cols: Sequence[str]
    numeric_order: Sequence[str]


@dataclass
class FittedMatrix:
    spec: MatrixSpec
    medians: dict
    levels: dict

    def features(self) -> Column:
        """The feature array: numeric columns in order, then one indicator per training level."""
        items = []
        for c in self.spec.numeric_order:
            if c in self.spec.median_cols:
                items.append(F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c])))
            elif c in self.spec.zero_cols:
                items.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
            elif c in self.spec.flag_cols:
                items.append(F.coalesce(F.col(c), F.lit(False)).cast("double"))
            else:
                items.append(F.col(c).cast("double"))
        for c in self.spec.onehot_cols:
            for level in self.levels[c]:
                lit = F.lit(level)
                items.append(F.col(c).eqNullSafe(lit).cast("double"))
        return F.array(*items)


def fit_matrix(train: DataFrame, spec: MatrixSpec) -> FittedMatrix:
    """Medians and category levels from training rows only (levels ascending, NULL first)."""
    medians = {c: m or 0.0 for c, (m,) in exact_percentiles(train, spec.median_cols, [0.5]).items()}
    levels = {}
    for c in spec.onehot_cols:
        vals = [r[0] for r in train.select(c).distinct().collect()]
        levels[c] = sorted(vals, key=lambda v: (v is not None, v if v is not None else 0))
    return FittedMatrix(spec, medians, levels)


def fit_gbt(train: DataFrame, label: str, trees: int = 100, depth: int = 4, seed: int = 42, step: float = 0.1):
    """Squared-loss gradient boosted trees on an array ``features`` column."""
    data = sized_partitions(train.select(array_to_vector("features").alias("fv"),
                                         F.col(label).cast("double").alias("y"))).cache()
    return GBTRegressor(featuresCol="fv", labelCol="y", maxIter=trees, maxDepth=depth, stepSize=step, seed=seed,
                        lossType="squared").fit(data)


def gbt_predict(model, df: DataFrame) -> DataFrame:
    return model.transform(df.withColumn("fv", array_to_vector("features"))).drop("fv")


def fit_huber_boosting(train: DataFrame, label: str, alpha: float, trees: int = 100, depth: int = 4,
                       step: float = 0.1, seed: int = 42):
    """Gradient boosting with Huber loss: each tree fits residuals clipped at their ``alpha`` quantile.

    Starts from the training median; the clipping threshold is recomputed from
    the current absolute residuals every round (Friedman, 2001). Returns a
    predict function. Lineage is cut with ``checkpoint()`` every ten rounds.
    """
    checkpoint_root(train.sparkSession)
    data = sized_partitions(train.select(array_to_vector("features").alias("fv"),
                                         F.col(label).cast("double").alias("y"))).checkpoint()
    f0 = data.agg(F.median("y")).first()[0]
    cur = data.withColumn("F", F.lit(f0))
    models = []
    for m in range(trees):
        r = F.col("y") - F.col("F")
        delta = cur.agg(F.percentile_approx(F.abs(r), alpha, SKETCH)).first()[0] or 0.0
        g = F.when(F.abs(r) <= delta, r).otherwise(F.signum(r) * F.lit(delta))
        fit_on = cur.withColumn("g", g)
        tree = DecisionTreeRegressor(featuresCol="fv", labelCol="g", maxDepth=depth, seed=seed + m).fit(fit_on)
        models.append(tree)
        cur = tree.transform(cur).withColumn("F", F.col("F") + step * F.col("prediction")).drop("prediction")
        if m % 10 == 9:
            cur = cur.checkpoint()

    def predict(df: DataFrame) -> DataFrame:
        out = df.withColumn("fv", array_to_vector("features")).withColumn("prediction", F.lit(f0))
        for i, t in enumerate(models):
            out = (t.setPredictionCol(f"_t{i}").transform(out)
                   .withColumn("prediction", F.col("prediction") + step * F.col(f"_t{i}")).drop(f"_t{i}"))
        return out.drop("fv")

    return predict


def fit_huber_grid(train: DataFrame, label: str, alphas: Sequence[float], **kw) -> dict:
    """Huber boosting for several alphas, the loops running as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=len(alphas)) as pool:
        futures = {a: pool.submit(fit_huber_boosting, train, label, a, **kw) for a in alphas}
        return {a: f.result() for a, f in futures.items()}


def seeded_permutations(df: DataFrame, key: str, repeats: int, seed: int) -> DataFrame:
    """(rep, key, donor): in every repetition, each row takes its values from ``donor``, a seeded permutation.

    Rows get places in one hashed order. A repetition maps places one to one, so it
    needs no order of its own.
    """
    placed = materialize(row_positions(df.select(key), [F.xxhash64(F.lit(seed), F.col(key)), F.col(key)], "at")
                         .withColumn("at", F.col("at") - 1), "permutations")
    n, draw, maps = placed.count(), random.Random(seed), []
    for rep in range(repeats):
        # a stride without a common divisor with n visits every place once
        stride = next((s for s in iter(lambda: draw.randrange(1, n + 1), None) if math.gcd(s, n) == 1), 1) if n else 1
        maps.append(F.struct(F.lit(rep).alias("rep"), ((F.col("at") * stride + draw.randrange(n or 1)) % max(n, 1)).alias("from")))
    taken = placed.select(key, F.inline(F.array(*maps)))
    return taken.join(placed.select(F.col("at").alias("from"), F.col(key).alias("donor")), "from").select("rep", key, "donor")
