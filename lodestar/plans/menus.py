"""Menu and topping API responses: ingest, audits, schema drift and per-restaurant dish statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.payloads import with_json_text
from lodestar.operators.nested import (drop_null_fields, latest_per_key, path_kinds, schema_drift_report,
                                       shape_clusters, unify_documents)
from lodestar.operators.ordering import row_positions
from lodestar.session import materialize, run_folder
from lodestar.sources.files import write_snapshot, write_table
from lodestar.sources.tables import read_table

OLD_SNAPSHOT = "2022-11-12"
NEW_SNAPSHOT = "2022-11-26"

MENU_SCHEMA = """struct<msg:string, code:bigint, restaurant_id:bigint,
  data:struct<catalogs:array<struct<id:bigint, name:string, rank:bigint, restaurant_id:bigint,
    dishes:array<struct<id:bigint, name:string, catalog_id:bigint, restaurant_id:bigint,
      price:double, discount_price:double, total_order:bigint, total_like:bigint, is_available:boolean,
      pictures:array<struct<url:string, width:bigint, height:bigint>>,
      property_info:struct<has_alcohol:boolean>,
      sale_time_info:struct<loop_sale_days:array<struct<weekday:bigint,
        time_for_sales:array<struct<start_time_sec:bigint, end_time_sec:bigint>>>>>>>>>>>"""

TOPPING_SCHEMA = """struct<option_groups:array<struct<id:bigint, name:string, min_select:bigint, max_select:bigint,
  options:array<struct<id:bigint, name:string, price:double, is_active:boolean, max_qty:bigint,
    stock_info:struct<start_time:bigint, is_out_stocked:boolean, end_time:bigint>>>>>>"""

DISH_COLUMNS = ["snapshot_date", "restaurant_id", "catalog_id", "catalog_name", "catalog_rank", "dish_id",
                "dish_name", "dish_restaurant_id", "price", "discount_price", "total_order", "total_like",
                "is_available", "has_alcohol", "picture_count", "picture_url"]
ATTRIBUTE_COLUMNS = ["dish_name", "price", "discount_price", "total_order", "total_like", "is_available",
                     "dish_restaurant_id"]


def read_document(col: str, schema: str) -> Column:
    """JSON text as ``schema``; whole numbers may be written as decimals, such as ``12.0``."""
    return F.from_json(col, schema.replace("bigint", "decimal(38,6)")).cast(schema)


def parse_menus(raw: DataFrame) -> DataFrame:
    """Latest distinct response per (restaurant, snapshot), parsed with the declared schema.

    Adds ``doc`` (NULL when unreadable) and ``reason`` ('unreadable', 'error_code',
    'no_catalogs' or NULL for a usable response).
    """
    latest = latest_per_key(raw, ["restaurant_id", "snapshot_date"], "fetched_at", "payload")
    parsed = with_json_text(latest, "payload").withColumn("doc", read_document("json_text", MENU_SCHEMA))
    doc_ok = F.col("json_text").isNotNull() & F.col("doc").isNotNull()
    reason = (F.when(~doc_ok, "unreadable")
              .when(F.coalesce(F.col("doc.code"), F.lit(-1)) != 0, "error_code")
              .when(F.col("doc.data.catalogs").isNull(), "no_catalogs"))
    return parsed.withColumn("reason", reason)


def dish_rows(parsed: DataFrame) -> DataFrame:
    """One row per dish listed in a catalog of a usable response."""
    ok = parsed.filter(F.col("reason").isNull())
    cats = ok.select("snapshot_date", "restaurant_id", F.explode("doc.data.catalogs").alias("c"))
    dishes = cats.select("snapshot_date", "restaurant_id", "c", F.explode("c.dishes").alias("d"))
    pics = F.coalesce(F.col("d.pictures"), F.array())
    biggest = F.array_min(F.transform(pics, lambda p: F.struct(
        (-F.coalesce(p["width"] * p["height"], F.lit(-1))).alias("neg_area"), p["url"].alias("url"))))
    return dishes.select(
        "snapshot_date", "restaurant_id", F.col("c.id").alias("catalog_id"), F.col("c.name").alias("catalog_name"),
        F.col("c.rank").alias("catalog_rank"), F.col("d.id").alias("dish_id"), F.col("d.name").alias("dish_name"),
        F.col("d.restaurant_id").alias("dish_restaurant_id"), F.col("d.price").alias("price"),
        F.col("d.discount_price").alias("discount_price"), F.col("d.total_order").alias("total_order"),
        F.col("d.total_like").alias("total_like"), F.col("d.is_available").alias("is_available"),
        F.col("d.property_info.has_alcohol").alias("has_alcohol"),
        F.size(pics).cast("int").alias("picture_count"), biggest["url"].alias("picture_url"))


def menu_dishes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dish rows of the landed menu responses (no side effects)."""
    return dish_rows(parse_menus(read_table(spark, base_dir, "menu_responses")))


def menu_payload_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingests menu responses: quarantine, catalog and dish snapshots written; dish rows read back."""
    parsed = parse_menus(read_table(spark, base_dir, "menu_responses")).cache()
    root = run_folder(spark, "menu_ingest")
    write_table(parsed.filter(F.col("reason").isNotNull()).select(
        "restaurant_id", "snapshot_date", "fetched_at", F.col("payload").alias("raw_text"), "reason"),
        f"{root}/quarantine")
    catalogs = (parsed.filter(F.col("reason").isNull())
                .select("snapshot_date", "restaurant_id", F.explode("doc.data.catalogs").alias("c"))
                .select("snapshot_date", "restaurant_id", F.col("c.id").alias("catalog_id"),
                        F.col("c.name").alias("catalog_name"), F.col("c.rank").alias("catalog_rank")))
    write_snapshot(catalogs, f"{root}/catalogs")
    write_snapshot(dish_rows(parsed), f"{root}/dishes")
    parsed.unpersist()
    return spark.read.parquet(f"{root}/dishes").select(*DISH_COLUMNS)


def menu_crawl_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dishes of all menu crawls as one typed table, though payloads differ in fields and number types.

    The nested documents are written in their common type, and dish rows are read
    from there. Prices keep every digit they were sent with.
    """
    columns = ["restaurant_id", "crawl_date", "fetched_at", "payload"]
    first = read_table(spark, base_dir, "menu_responses").withColumnRenamed("snapshot_date", "crawl_date")
    later = read_table(spark, base_dir, "menu_recrawl").withColumn("crawl_date", F.to_date("fetched_at"))
    latest = latest_per_key(first.select(columns).unionByName(later.select(columns)), ["restaurant_id", "crawl_date"],
                            "fetched_at", "payload")
    texts = materialize(with_json_text(latest, "payload").select("restaurant_id", "crawl_date", "json_text"), "menu_texts")
    path = run_folder(spark, "menu_documents")
    write_table(unify_documents(texts, "json_text").filter("doc.code = 0").select("restaurant_id", "crawl_date", "doc"), path)
    dishes = (spark.read.parquet(path).select("restaurant_id", "crawl_date", F.explode("doc.data.catalogs").alias("c"))
              .select("restaurant_id", "crawl_date", F.col("c.id").alias("catalog_id"), F.explode("c.dishes").alias("d")))
    fields = ["price", "discount_price", "total_order", "total_like"]
    return dishes.select("crawl_date", "restaurant_id", "catalog_id", F.col("d.id").alias("dish_id"),
                         F.col("d.name").alias("dish_name"), *(F.col(f"d.{f}").alias(f) for f in fields))


def menu_entity_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restaurants, catalogs and dishes of all menu snapshots, each unique by id and linked to its parent.

    Every kind is also written as a table of its own. An id that occurs several times
    takes its fields from the latest snapshot, then the smallest parent and name.
    """
    responses = parse_menus(read_table(spark, base_dir, "menu_responses")).filter("reason IS NULL")

    def entity(kind: str, key, name, parent):
        return F.struct(F.lit(kind).alias("entity"), key.alias("id"), name.cast("string").alias("name"),
                        parent.cast("long").alias("parent_id"))

    nothing = F.lit(None)
    lists = F.filter("doc.data.catalogs", lambda c: c["id"].isNotNull())
    catalogs = F.transform(lists, lambda c: F.concat(
        F.array(entity("catalog", c["id"], c["name"], F.col("restaurant_id"))),
        F.transform(F.coalesce(c["dishes"], F.array()), lambda d: entity("dish", d["id"], d["name"], c["id"]))))
    found = F.concat(F.array(entity("restaurant", F.col("restaurant_id"), nothing, nothing)), F.flatten(catalogs))
    newest = F.min(F.struct(-F.unix_date("snapshot_date"), "parent_id", "name")).alias("_first")
    split = (responses.select("snapshot_date", F.inline(found)).filter("id IS NOT NULL").groupBy("entity", "id").agg(newest)
             .select("entity", "id", "_first.name", "_first.parent_id"))
    path = run_folder(spark, "menu_entities")
    split.write.partitionBy("entity").parquet(path)  # one folder for each kind
    return spark.read.schema("id long, name string, parent_id long, entity string").parquet(path).select(
        "entity", "id", "name", "parent_id")


def collapse_dishes(dishes: DataFrame) -> DataFrame:
    """One row per (snapshot, dish): its sorted catalog ids and the fields of its smallest-catalog row."""
    row = F.struct("restaurant_id", "dish_name", "price", "discount_price", "total_order", "total_like")
    return (dishes.groupBy("snapshot_date", "dish_id")
            .agg(F.array_sort(F.collect_set("catalog_id")).alias("catalog_ids"),
                 F.min_by(row, F.col("catalog_id")).alias("_r"))
            .select("snapshot_date", "dish_id", "catalog_ids", "_r.*"))


def dish_catalog_collapse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dishes collapsed to one row per snapshot with the catalogs listing them."""
    return collapse_dishes(menu_dishes(spark, base_dir))


def dish_parent_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dish rows whose own restaurant id differs (NULL-safely) from the responding restaurant."""
    d = menu_dishes(spark, base_dir)
    return (d.filter(~F.col("dish_restaurant_id").eqNullSafe(F.col("restaurant_id")))
            .select("snapshot_date", "restaurant_id", "catalog_id", "dish_id", "dish_restaurant_id"))


def dish_attribute_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot and attribute, the number of dishes whose rows disagree (NULL counts as a value)."""
    d = menu_dishes(spark, base_dir)
    per_dish = d.groupBy("snapshot_date", "dish_id").agg(*[
        ((F.min(c) != F.max(c)) | ((F.count_if(F.col(c).isNull()) > 0) & (F.count(c) > 0))).alias(c)
        for c in ATTRIBUTE_COLUMNS])
    counts = per_dish.groupBy("snapshot_date").agg(*[F.count_if(F.col(c)).alias(c) for c in ATTRIBUTE_COLUMNS])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("conflicting_dishes"))
                      for c in ATTRIBUTE_COLUMNS])
    return counts.select("snapshot_date", F.inline(pairs))


def menu_schema_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Menu payloads grouped by the set of their nested leaf paths and kinds."""
    raw = read_table(spark, base_dir, "menu_responses", ["restaurant_id", "payload"])
    return shape_clusters(raw, "payload", "restaurant_id")


def menu_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and conflicting paths between every two menu payload shapes, flagging the most complete shape."""
    return schema_drift_report(materialize(menu_schema_clusters(spark, base_dir), "menu_shapes"))


def menu_path_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every nested path of menu payloads with its kinds, flagging type conflicts."""
    return path_kinds(read_table(spark, base_dir, "menu_responses", ["payload"]), "payload")


def menu_null_field_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable menu responses with fields that never hold a value removed from the parsed document."""
    parsed = parse_menus(read_table(spark, base_dir, "menu_responses")).filter(F.col("reason").isNull())
    return drop_null_fields(parsed.select("restaurant_id", "snapshot_date", "doc"), "doc")


def dish_membership_sync(spark: SparkSession, base_dir: str, old: str = OLD_SNAPSHOT,
                         new: str = NEW_SNAPSHOT) -> DataFrame:
    """Restaurant-dish pairs tagged inserted, kept or deleted between two snapshots.

    A pair missing from the new snapshot is deleted only when its restaurant
    answered in the new snapshot; otherwise it is kept.
    """
    parsed = parse_menus(read_table(spark, base_dir, "menu_responses"))
    dishes = dish_rows(parsed)

    def pairs(snap: str) -> DataFrame:
        return (dishes.filter(F.col("snapshot_date") == F.lit(snap).cast("date"))
                .select("restaurant_id", "dish_id").distinct())

    existing = pairs(old).withColumn("_old", F.lit(True))
    incoming = pairs(new).withColumn("_new", F.lit(True))
    refreshed = (parsed.filter((F.col("snapshot_date") == F.lit(new).cast("date")) &
                               F.col("doc").isNotNull() & (F.col("doc.code") == 0))
                 .select("restaurant_id", F.lit(True).alias("_refreshed")).distinct())
    both = existing.join(incoming, ["restaurant_id", "dish_id"], "full").join(refreshed, "restaurant_id", "left")
    change = (F.when(F.col("_new") & F.col("_old"), "kept").when(F.col("_new"), "inserted")
              .when(F.coalesce(F.col("_refreshed"), F.lit(False)), "deleted").otherwise("kept"))
    return both.select("restaurant_id", "dish_id", change.alias("change"))


def menu_distinct_counts_approx(spark: SparkSession, base_dir: str, lg_k: int = 16) -> DataFrame:
    """Per snapshot: exact rows and HyperLogLog estimates of distinct dishes, restaurants, catalogs, names.

    DataSketches HLL sketches (2^lg_k buckets, about 1.04 / 2^(lg_k/2) relative
    standard error, exact while small) merge across tasks as compact binary
    buffers; the sketches could also be stored and merged across snapshots.
    """
    d = menu_dishes(spark, base_dir)
    return d.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).alias(o) for c, o in
          [("dish_id", "dishes"), ("restaurant_id", "restaurants"), ("catalog_id", "catalogs"),
           ("dish_name", "dish_names")]])


def dish_stats(collapsed: DataFrame) -> DataFrame:
    """Per snapshot and restaurant: dish count, price statistics, order and like totals, revenues."""
    zero = F.lit(0)
    return collapsed.groupBy("snapshot_date", "restaurant_id").agg(
        F.count(F.lit(1)).alias("dish_count"), F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.coalesce(F.sum("total_order"), zero).cast("bigint").alias("total_order"),
        F.coalesce(F.sum("total_like"), zero).cast("bigint").alias("total_like"),
        F.coalesce(F.sum(F.col("price") * F.col("total_order")), zero).cast("double").alias("revenue"),
        F.coalesce(F.sum(F.coalesce("discount_price", "price") * F.col("total_order")), zero)
        .cast("double").alias("discounted_revenue"))


def restaurant_dish_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dish statistics per menu snapshot and restaurant."""
    return dish_stats(collapse_dishes(menu_dishes(spark, base_dir)))


def growth(stats: DataFrame, old: str = OLD_SNAPSHOT, new: str = NEW_SNAPSHOT) -> DataFrame:
    """Old versus new snapshot statistics for restaurants in both."""
    o = stats.filter(F.col("snapshot_date") == F.lit(old).cast("date")).select(
        "restaurant_id", F.col("total_order").alias("total_order_old"), F.col("total_like").alias("like_old"),
        F.col("revenue").alias("revenue_old"))
    n = stats.filter(F.col("snapshot_date") == F.lit(new).cast("date")).select(
        "restaurant_id", F.col("total_order").alias("total_order_new"), F.col("total_like").alias("like_new"),
        F.col("discounted_revenue").alias("revenue_new"))
    j = o.join(n, "restaurant_id")
    return j.select("restaurant_id", "total_order_old", "total_order_new",
                    (F.col("total_order_new") - F.col("total_order_old")).alias("total_order_growth"),
                    (F.col("like_new") - F.col("like_old")).alias("total_like_growth"),
                    "revenue_old", "revenue_new", (F.col("revenue_new") - F.col("revenue_old")).alias("revenue_growth"))


def dish_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, likes and revenue growth per restaurant between the two menu snapshots."""
    return growth(restaurant_dish_stats(spark, base_dir))


def parse_toppings(raw: DataFrame) -> DataFrame:
    """Latest distinct topping response per (restaurant, dish), parsed; ``reason`` set when unreadable."""
    latest = latest_per_key(raw, ["restaurant_id", "dish_id"], "fetched_at", "payload")
    parsed = with_json_text(latest, "payload").withColumn("doc", read_document("json_text", TOPPING_SCHEMA))
    return parsed.withColumn("reason", F.when(F.col("json_text").isNull() | F.col("doc").isNull(), "unreadable"))


def option_rows(parsed: DataFrame) -> DataFrame:
    """One row per option of each option group."""
    groups = parsed.filter(F.col("reason").isNull()).select(
        "restaurant_id", "dish_id", F.explode("doc.option_groups").alias("g"))
    opts = groups.select("restaurant_id", "dish_id", "g", F.explode("g.options").alias("o"))
    return opts.select("restaurant_id", "dish_id", F.col("g.id").alias("group_id"),
                       F.col("g.name").alias("group_name"), F.col("g.min_select").alias("min_select"),
                       F.col("g.max_select").alias("max_select"), F.col("o.id").alias("option_id"),
                       F.col("o.name").alias("option_name"), F.col("o.price").alias("option_price"),
                       F.col("o.is_active").alias("is_active"), F.col("o.max_qty").alias("max_qty"),
                       F.col("o.stock_info.is_out_stocked").alias("is_out_stocked"))


def topping_payload_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingests topping responses: unreadable ones quarantined, the option table written and read back."""
    parsed = parse_toppings(read_table(spark, base_dir, "topping_responses")).cache()
    root = run_folder(spark, "topping_ingest")
    write_table(parsed.filter(F.col("reason").isNotNull()).select(
        "restaurant_id", "dish_id", "fetched_at", F.col("payload").alias("raw_text"), "reason"), f"{root}/quarantine")
    write_table(option_rows(parsed), f"{root}/options")
    parsed.unpersist()
    return spark.read.parquet(f"{root}/options")


def topping_fetch_backlog(spark: SparkSession, base_dir: str, batch_size: int = 20_000) -> DataFrame:
    """Dishes of the latest snapshot without readable toppings, numbered and cut into batches for the crawler.

    Each batch is also written as a folder of its own under the run's output.
    """
    responses = read_table(spark, base_dir, "menu_responses")
    latest = responses.agg(F.max("snapshot_date")).first()[0]
    dishes = dish_rows(parse_menus(responses.filter(F.col("snapshot_date") == F.lit(latest)))).select(
        "restaurant_id", "dish_id").distinct()
    landed = (with_json_text(read_table(spark, base_dir, "topping_responses"), "payload")
              .groupBy("restaurant_id", "dish_id").agg(F.max(F.col("json_text").isNotNull()).alias("done")))
    open_ = (dishes.join(landed, ["restaurant_id", "dish_id"], "left").filter(~F.coalesce("done", F.lit(False)))
             .select("restaurant_id", "dish_id", F.when(F.col("done").isNull(), "missing").otherwise("failed").alias("reason")))
    numbered = row_positions(open_, [F.col("restaurant_id"), F.col("dish_id")], "position").withColumn(
        "position", F.col("position") - 1)
    path = run_folder(spark, "topping_backlog")
    (numbered.withColumn("batch", F.floor(F.col("position") / batch_size).cast("long"))
     .write.partitionBy("batch").parquet(path))
    return spark.read.schema("position long, restaurant_id long, dish_id long, reason string, batch long").parquet(path).select(
        "position", "batch", "restaurant_id", "dish_id", "reason")
