"""Restaurant order-growth modelling: feature table, model matrix, boosted trees and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.features import md5_bucket, regression_summary
from lodestar.operators.models import (MatrixSpec, fit_gbt, fit_huber_grid, fit_matrix, gbt_predict,
                                       seeded_permutations)
from lodestar.plans.menus import OLD_SNAPSHOT, collapse_dishes, dish_stats, growth, menu_dishes
from lodestar.plans.restaurants import conform_restaurants, hourly_coverage, listings_typed
from lodestar.sources.tables import read_table

VALIDATION_PCT = 30
SPEC = MatrixSpec(
    median_cols=["average_rating", "dish_avg_price", "dish_min_price", "dish_max_price"],
    zero_cols=["review_count", "restaurant_count", "weekly_active_hour_ratio"],
    flag_cols=["has_phone", "is_daytime", "is_eveningtime", "is_nighttime"],
    plain_cols=["dish_total_order", "dish_total_like"],
    onehot_cols=["address_district", "contract_type"],
    numeric_order=["average_rating", "review_count", "restaurant_count", "weekly_active_hour_ratio", "has_phone",
                   "is_daytime", "is_eveningtime", "is_nighttime", "dish_avg_price", "dish_min_price",
                   "dish_max_price", "dish_total_order", "dish_total_like"])
FEATURE_COLUMNS = ["restaurant_id", "address_district", "contract_type", "has_phone", "average_rating",
                   "review_count", "restaurant_count", "weekly_active_hour_ratio", "is_daytime", "is_eveningtime",
                   "is_nighttime", "dish_avg_price", "dish_min_price", "dish_max_price", "dish_total_order",
                   "dish_total_like", "revenue_old", "total_order_new", "revenue_new", "total_order_growth"]
LOSSES = ["squared", "huber"]
ALPHAS = [0.4, 0.5, 0.7, 0.8, 0.9, 0.95, 0.99]
LABEL = "total_order_growth"


def restaurant_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One modelling row per restaurant present in both sources with dish statistics in both snapshots."""
    stores = read_table(spark, base_dir, "stores")
    fact = conform_restaurants(listings_typed(spark, base_dir), stores)
    stats = dish_stats(collapse_dishes(menu_dishes(spark, base_dir))).cache()
    old = stats.filter(F.col("snapshot_date") == F.lit(OLD_SNAPSHOT).cast("date")).select(
        "restaurant_id", F.col("avg_price").alias("dish_avg_price"), F.col("min_price").alias("dish_min_price"),
        F.col("max_price").alias("dish_max_price"), F.col("total_order").alias("dish_total_order"),
        F.col("total_like").alias("dish_total_like"), F.col("revenue").alias("revenue_old"))
    g = growth(stats).select("restaurant_id", "total_order_new", "revenue_new", "total_order_growth")
    cover = hourly_coverage(stores.select("restaurant_id", "delivery_week_days"))
    table = (fact.select("restaurant_id", "address_district", "contract_type", "has_phone", "average_rating",
                         "review_count")
             .join(old, "restaurant_id").join(g, "restaurant_id")
             .join(cover, "restaurant_id", "left")
             .join(stores.select("restaurant_id", "restaurant_count"), "restaurant_id", "left"))
    return table.select(*FEATURE_COLUMNS)


def _with_split(table: DataFrame) -> DataFrame:
    split = F.when(md5_bucket("restaurant_id") < VALIDATION_PCT, "validation").otherwise("train")
    return table.withColumn("split", split)


def model_inputs(spark: SparkSession, base_dir: str):
    """(feature table with split, fitted matrix)."""
    table = _with_split(restaurant_feature_table(spark, base_dir)).cache()
    fitted = fit_matrix(table.filter(F.col("split") == "train"), SPEC)
    return table, fitted


def restaurant_model_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imputed numeric features and train-fitted one-hot categories per restaurant."""
    table, fitted = model_inputs(spark, base_dir)
    return table.select("restaurant_id", "split", fitted.features().alias("features"), F.col(LABEL).alias("label"))


def _model_rows(table: DataFrame, fitted) -> DataFrame:
    return table.select("restaurant_id", "split", fitted.features().alias("features"),
                        F.col(LABEL).cast("double").alias("y"))


def order_growth_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """100 boosted trees of depth 4 on training rows; error statistics per split."""
    table, fitted = model_inputs(spark, base_dir)
    rows = _model_rows(table, fitted).cache()
    train = rows.filter(F.col("split") == "train")
    model = fit_gbt(train, "y")
    mean = train.agg(F.avg("y")).first()[0]
    return regression_summary(gbt_predict(model, rows), "y", "prediction", "split", mean).select(
        "split", "rows", "rmse", "rmsle", "mape", "zero_actuals", "baseline_rmse")


def boosting_grid_search(spark: SparkSession, base_dir: str, trees: int = 100) -> DataFrame:
    """Validation MAPE and RMSLE for squared and Huber loss at each alpha; squared loss is fitted once."""
    table, fitted = model_inputs(spark, base_dir)
    rows = _model_rows(table, fitted).cache()
    train, valid = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "validation")
    mean = train.agg(F.avg("y")).first()[0]
    squared = regression_summary(gbt_predict(fit_gbt(train, "y", trees), valid), "y", "prediction", "split", mean).first()
    huber = fit_huber_grid(train, "y", ALPHAS, trees=trees)
    results = [("squared", a, squared["mape"], squared["rmsle"]) for a in ALPHAS]
    for a in ALPHAS:
        s = regression_summary(huber[a](valid), "y", "prediction", "split", mean).first()
        results.append(("huber", a, s["mape"], s["rmsle"]))
    best_mape = min(r[2] for r in results if r[2] is not None)
    best_rmsle = min(r[3] for r in results if r[3] is not None)
    out = [(l, a, m, r, m == best_mape, r == best_rmsle) for l, a, m, r in results]
    return spark.createDataFrame(out, "loss string, alpha double, mape double, rmsle double, best_mape boolean, "
                                      "best_rmsle boolean")


def permutation_importance(spark: SparkSession, base_dir: str, repeats: int = 20, seed: int = 42) -> DataFrame:
    """Mean and sample deviation of the rise in validation RMSE when one input column is shuffled.

    Every (column, repetition) shuffle is built relationally and all of them are
    scored by one ``transform`` of the fitted model.
    """
    table, fitted = model_inputs(spark, base_dir)
    rows = _model_rows(table, fitted)
    model = fit_gbt(rows.filter(F.col("split") == "train"), "y")
    valid = table.filter(F.col("split") == "validation").cache()
    base_pred = gbt_predict(model, _model_rows(valid, fitted)).select(
        "restaurant_id", "y", F.col("prediction").alias("base_pred")).cache()
    base = base_pred.agg(F.sqrt(F.avg(F.pow(F.col("y") - F.col("base_pred"), 2)))).first()[0]
    columns = list(SPEC.numeric_order) + list(SPEC.onehot_cols)
    perms = seeded_permutations(valid, "restaurant_id", repeats, seed)
    donors = valid.select([F.col(c).alias(f"_d_{c}") for c in columns] + [F.col("restaurant_id").alias("donor")])
    paired = perms.join(valid, "restaurant_id").join(donors, "donor").cache()
    shuffled = None
    for c in columns:
        one = (paired.withColumn(c, F.col(f"_d_{c}")).withColumn("column_name", F.lit(c))
               .select("column_name", "rep", *valid.columns))
        shuffled = one if shuffled is None else shuffled.unionByName(one)
    scored = gbt_predict(model, shuffled.select(
        "restaurant_id", "column_name", "rep", fitted.features().alias("features"))).join(base_pred, "restaurant_id")
    # a shuffle that changes no prediction has exactly zero effect, whatever the summation order
    rise = F.when(F.max(F.abs(F.col("prediction") - F.col("base_pred"))) == 0, F.lit(0.0)).otherwise(
        F.sqrt(F.avg(F.pow(F.col("y") - F.col("prediction"), 2))) - F.lit(base))
    per_rep = scored.groupBy("column_name", "rep").agg(rise.alias("rise"))
    return per_rep.groupBy("column_name").agg(F.avg("rise").alias("importance_mean"),
                                              F.stddev_samp("rise").alias("importance_std"))
