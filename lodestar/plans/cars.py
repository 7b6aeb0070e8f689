"""Used car prices: histogram, correlations, trend lines and a standardised linear model."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.features import (apply_standardizer, fit_standardizer, hash_split, ordinal_codes)
from lodestar.operators.stats import correlation_matrix, nice_histogram, trend_lines
from lodestar.sources.tables import read_table

CORR_COLUMNS = ["price", "age_months", "kilometers", "hp", "cc", "weight", "quarterly_tax", "cylinders"]
TREND_COLUMNS = ["age_months", "kilometers", "weight", "hp"]
MODEL_FEATURES = ["age_months", "kilometers", "hp", "cc", "weight", "quarterly_tax", "doors", "met_color",
                  "automatic", "fuel_type_code"]


def car_price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price histogram with a rounded bin width."""
    return nice_histogram(read_table(spark, base_dir, "used_cars", ["price"]), "price")


def car_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations among price and its numeric attributes."""
    return correlation_matrix(read_table(spark, base_dir, "used_cars", CORR_COLUMNS), CORR_COLUMNS)


def car_price_trend_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares price line against age, kilometers, weight and horsepower."""
    return trend_lines(read_table(spark, base_dir, "used_cars", ["price"] + TREND_COLUMNS), "price", TREND_COLUMNS)


def model_frame(cars: DataFrame) -> DataFrame:
    """Model rows: fuel type coded by first appearance in car order, null-feature rows left out, split assigned."""
    codes = ordinal_codes(cars, "fuel_type", "car_id")
    coded = cars.join(codes, "fuel_type", "left")
    complete = coded.dropna(subset=MODEL_FEATURES + ["price"])
    return hash_split(complete, "car_id", 20)


def car_price_linear_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squared-loss linear model on training-standardised features; RMSE against the mean-price baseline."""
    cars = read_table(spark, base_dir, "used_cars", ["car_id", "price", "fuel_type"] + MODEL_FEATURES[:-1])
    frame = model_frame(cars).select("car_id", "split", F.col("price").cast("double").alias("price"),
                                     *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES]).cache()
    train = frame.filter(F.col("split") == "train")
    params = fit_standardizer(train, MODEL_FEATURES)
    assembler = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features")
    scaled = assembler.transform(apply_standardizer(frame, params))
    model = LinearRegression(featuresCol="features", labelCol="price", regParam=0.0, standardization=False,
                             solver="normal").fit(scaled.filter(F.col("split") == "train"))
    mean_price = train.agg(F.avg("price")).first()[0]
    pred = model.transform(scaled)
    out = pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("price") - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("price") - F.lit(mean_price), 2))).alias("baseline_rmse"))
    return out


CAR_CORRELATION_MATRIX_SQL = "WITH pairs AS (" + " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS n, regr_sxy({a}, {b}) AS sxy,
       regr_sxx({a}, {b}) AS sxx, regr_syy({a}, {b}) AS syy FROM used_cars"""
    for a in CORR_COLUMNS for b in CORR_COLUMNS) + """)
SELECT col_a, col_b,
       CASE WHEN n < 2 OR sxx = 0 OR syy = 0 THEN NULL WHEN col_a = col_b THEN 1.0 ELSE sxy / sqrt(sxx * syy) END
         AS corr,
       CAST(n AS BIGINT) AS n
FROM pairs
"""

CAR_PRICE_TREND_LINES_SQL = " UNION ALL ".join(
    f"""SELECT '{x}' AS x, regr_slope(price, {x}) AS slope, regr_intercept(price, {x}) AS intercept,
       CAST(regr_count(price, {x}) AS BIGINT) AS n FROM used_cars""" for x in TREND_COLUMNS)

CAR_PRICE_HISTOGRAM_SQL = """
WITH s AS (
  SELECT min(price) AS lo, max(price) AS hi, trunc((trunc(max(price)) - min(price)) / 10) AS raw
  FROM used_cars WHERE price IS NOT NULL
), w AS (
  SELECT lo, hi, CASE WHEN raw = 0 THEN 1 ELSE (
    SELECT trunc(c) FROM (SELECT unnest([1, 2, 2.5, 5]) * pow(10, length(CAST(CAST(abs(raw) AS BIGINT) AS VARCHAR)) - 1) AS c)
    ORDER BY abs(raw - c), c DESC LIMIT 1) END AS width FROM s
), g AS (
  SELECT lo, hi, width, floor(lo / width) * width AS first FROM w
), bins AS (
  SELECT g.*, b FROM g, range(0, CAST(floor((hi - first) / width) AS BIGINT) + 1) t(b)
), counts AS (
  SELECT floor((price - first) / width) AS b, count(*) AS n FROM used_cars, g WHERE price IS NOT NULL GROUP BY 1
)
SELECT CAST(first + bins.b * width AS DOUBLE) AS bin_start, CAST(first + (bins.b + 1) * width AS DOUBLE) AS bin_end,
       CAST(coalesce(n, 0) AS BIGINT) AS count
FROM bins LEFT JOIN counts ON counts.b = bins.b
"""
