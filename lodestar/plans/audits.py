"""Checks over the landed tables before modelling: what their columns hold, and whether their keys meet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.plans.activity import best_story_per_repo
from lodestar.plans.menus import menu_dishes
from lodestar.plans.restaurants import listings_typed
from lodestar.session import materialize, run_folder
from lodestar.sources.files import write_table
from lodestar.sources.tables import read_table

LANDED = ["gh_events", "hn_items", "job_runs", "property_sales", "listings", "stores", "menu_responses", "topping_responses",
          "reviews", "user_ratings", "meter_readings", "used_cars"]
LONG_TEXT = 64


def value_text(df: DataFrame, name: str) -> Column:
    """A text that is equal exactly for equal values; long ones are replaced by their digest."""
    kind = df.schema[name].dataType.typeName()
    text = F.to_json(F.struct(name), {"ignoreNullFields": "false"}) if kind in ("struct", "array", "map") else F.col(name).cast("string")
    return F.when(F.col(name).isNotNull(), F.when(F.length(text) > LONG_TEXT, F.sha2(text, 256)).otherwise(F.concat(F.lit("="), text)))


def column_summary(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every column, all columns counted in one pass and one shuffle."""
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), value_text(df, c).alias("value"))
                                          for c in df.columns])).alias("_c")).select("_c.*")
    found = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("column_name").agg(
        F.sum("n").alias("total_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"))
    names = df.sparkSession.createDataFrame([(table, c) for c in df.columns], "table_name string, column_name string")
    full = names.join(found, "column_name", "left").fillna(0, ["total_rows", "null_count", "distinct_count"])
    return full.select("table_name", "column_name", "total_rows", "null_count", "distinct_count",
                       (F.col("distinct_count") == F.col("total_rows")).alias("is_unique"))


def landed_table_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per column of every landed table."""
    return reduce(DataFrame.unionByName, (column_summary(read_table(spark, base_dir, t), t) for t in LANDED))


def key_link_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many keys of each child table exist in the table they refer to; orphans are written as a table."""
    def keys(df: DataFrame, column: str) -> DataFrame:
        return df.select(F.col(column).cast("string").alias("key")).filter("key IS NOT NULL").distinct()

    stores = read_table(spark, base_dir, "stores", ["restaurant_id"])
    links = {
        "review_restaurant": (keys(read_table(spark, base_dir, "reviews", ["restaurant_id"]), "restaurant_id"),
                              keys(stores.unionByName(listings_typed(spark, base_dir).select(
                                  F.col("restaurant_id").cast("long"))), "restaurant_id")),
        "menu_restaurant": (keys(read_table(spark, base_dir, "menu_responses", ["restaurant_id"]), "restaurant_id"),
                            keys(stores, "restaurant_id")),
        "topping_dish": (keys(read_table(spark, base_dir, "topping_responses", ["dish_id"]), "dish_id"),
                         keys(menu_dishes(spark, base_dir), "dish_id")),
        "story_repo": (keys(best_story_per_repo(spark, base_dir), "slug"),
                       keys(read_table(spark, base_dir, "gh_events").select(F.col("repo.name").alias("name")), "name")),
    }
    sides = reduce(DataFrame.unionByName, (
        child.withColumn("child", F.lit(True)).join(parent.withColumn("parent", F.lit(True)), "key", "full")
        .withColumn("link", F.lit(name)) for name, (child, parent) in links.items()))
    sides = materialize(sides, "key-links")
    write_table(sides.filter("parent IS NULL").select("link", "key"), run_folder(spark, "orphan_keys"))
    names = spark.createDataFrame([(n,) for n in links], "link string")
    counts = names.join(sides, "link", "left").groupBy("link").agg(
        F.count("child").alias("child_keys"), F.count("parent").alias("parent_keys"),
        F.count_if(F.col("child") & F.col("parent")).alias("shared_keys"))
    return counts.withColumn("orphan_keys", F.col("child_keys") - F.col("shared_keys")).withColumn(
        "unused_keys", F.col("parent_keys") - F.col("shared_keys"))
