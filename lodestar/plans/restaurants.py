"""Restaurant warehouse over two listing sources: the guide (``listings``) and delivery (``stores``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import (blank_to_null, packed_list, parse_amount, parse_price_range,
                                     split_from_right, whole_number_id)
from lodestar.operators.cleaning import value_counts
from lodestar.operators.graph import connected_components
from lodestar.operators.ordering import row_positions
from lodestar.operators.places import within_reach
from lodestar.operators.relational import union_distinct
from lodestar.operators.schedule import coverage_features, open_hours, parse_periods, schedule_flags
from lodestar.operators.warehouse import null_safe_on, number_rows, presence, upsert_dimension
from lodestar.session import materialize, run_folder
from lodestar.sources.files import save_table, write_table
from lodestar.sources.tables import read_table

RATING_COLUMNS = ["average_rating", "position_rating", "price_rating", "quality_rating", "service_rating",
                  "space_rating"]
TYPED_COLUMNS = ["restaurant_id", "name", "street_address", "area_address", "district_address", "region_address",
                 "category", "cuisine", "audience", *RATING_COLUMNS, "review_count", "review_excellent_count",
                 "review_good_count", "review_average_count", "review_bad_count", "view_count", "like_count",
                 "status", "time_clock", "min_price", "max_price", "url", "latitude", "longitude"]
# Packed list columns of the delivery source and the bridge kind each one feeds.
BRIDGE_KINDS = {"category": "categories", "cuisine": "cuisines", "root_category": "root_category_ids"}
ROOT_CATEGORY_IDS = range(1000, 1012)
WARD_PREFIX = "Phường "
GRID_STEP = 0.005
SCAN_REACH_KM = 2.0


def type_listings(raw: DataFrame) -> DataFrame:
    """Whole-number ids, numeric ratings, price range to numbers; invalid ids dropped; repeated rows once."""
    lo, hi = parse_price_range("price_range")
    typed = raw.withColumns({
        "restaurant_id": whole_number_id("restaurant_id"),
        **{c: F.col(c).try_cast("double") for c in RATING_COLUMNS},
        "min_price": lo, "max_price": hi})
    return typed.filter(F.col("restaurant_id").isNotNull()).select(*TYPED_COLUMNS).distinct()


def listings_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed guide listings."""
    return type_listings(read_table(spark, base_dir, "listings"))


def listings_by_district_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed listings counted per district and category, NULL groups kept."""
    return value_counts(listings_typed(spark, base_dir), ["district_address", "category"], "listings")


def listing_source_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each restaurant id of either source tagged by the sources it occurs in."""
    left = (read_table(spark, base_dir, "listings", ["restaurant_id"])
            .select(whole_number_id("restaurant_id").alias("restaurant_id")).filter(F.col("restaurant_id").isNotNull()))
    right = read_table(spark, base_dir, "stores", ["restaurant_id"]).filter(F.col("restaurant_id").isNotNull())
    return presence(left, right, "restaurant_id")


def store_address_parts(stores: DataFrame) -> DataFrame:
    """Adds address_detail, ward, district and city, read from the right of the comma-separated address."""
    detail, ward, district, city = split_from_right("address")
    return stores.withColumns({"address_detail": detail, "ward": ward, "district": district, "city": city})


def listing_area_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ward of each typed listing: its own area text first, then the delivery address's ward; else flagged NULL."""
    listings = listings_typed(spark, base_dir).select("restaurant_id", "url", "area_address")
    wards = store_address_parts(read_table(spark, base_dir, "stores", ["restaurant_id", "address"])).select(
        "restaurant_id", F.when(F.col("ward").startswith(WARD_PREFIX), F.col("ward")).alias("store_ward"))
    own = blank_to_null("area_address")
    j = listings.join(wards, "restaurant_id", "left")
    area = F.coalesce(own, F.col("store_ward"))
    by = F.when(own.isNotNull(), "listing").when(F.col("store_ward").isNotNull(), "store")
    return j.select("restaurant_id", "url", area.alias("area"), by.alias("resolved_by"))


def bridge_rows(stores: DataFrame, kinds: dict[str, str] = BRIDGE_KINDS) -> DataFrame:
    """(restaurant_id, kind, value) from every packed list column, one pass over the table."""
    packed = F.array(*[F.struct(F.lit(k).alias("kind"), packed_list(c).alias("values")) for k, c in kinds.items()])
    per_kind = stores.select("restaurant_id", F.inline(packed))
    return per_kind.select("restaurant_id", "kind", F.explode("values").alias("value")).distinct()


def restaurant_bridges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category, cuisine and root-category bridge rows of the delivery restaurants."""
    stores = read_table(spark, base_dir, "stores", ["restaurant_id", *BRIDGE_KINDS.values()])
    return bridge_rows(stores)


def root_category_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One boolean column per root category id 1000-1011, computed within each row."""
    stores = read_table(spark, base_dir, "stores", ["restaurant_id", "root_category_ids"])
    ids = packed_list("root_category_ids")
    return stores.select("restaurant_id", *[F.array_contains(ids, str(v)).alias(f"root_{v}")
                                            for v in ROOT_CATEGORY_IDS])


def area_dimension(typed_listings: DataFrame) -> DataFrame:
    """Existing area dimension: distinct (district, area) of the guide numbered in order, NULLs first."""
    pairs = typed_listings.select(F.col("district_address").alias("district"),
                                  F.col("area_address").alias("area")).distinct()
    return number_rows(pairs, [F.col("district").asc_nulls_first(), F.col("area").asc_nulls_first()], 1, "area_id")


def area_dimension_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The guide's area dimension extended with the delivery source's (district, ward) pairs."""
    existing = area_dimension(listings_typed(spark, base_dir))
    incoming = store_address_parts(read_table(spark, base_dir, "stores", ["address"])).select(
        "district", F.col("ward").alias("area"))
    return upsert_dimension(existing, incoming, ["district", "area"], "area_id").select(
        "area_id", "district", "area", "is_new")


def brand_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brands of the delivery source, those entered twice under one URL merged into the smallest id.

    The corrections, old id to kept id, are written as a table of their own.
    """
    stores = (read_table(spark, base_dir, "stores", ["restaurant_id", "brand_id", "brand_name", "brand_url"])
              .filter(F.col("brand_id").isNotNull()))
    brands = stores.select("brand_id", "brand_url").distinct()
    first = brands.filter(F.col("brand_url").isNotNull()).groupBy("brand_url").agg(F.min("brand_id").alias("dst"))
    same = brands.join(first, "brand_url").select(F.col("brand_id").alias("src"), "dst")
    kept = materialize(connected_components(same, brands, "brand_id"), "brands")
    write_table(kept.filter("brand_id != component").select(F.col("brand_id").alias("old_brand_id"),
                                                            F.col("component").alias("kept_brand_id")),
                run_folder(spark, "brand_corrections"))
    row = F.struct("brand_id", "restaurant_id", "brand_name", "brand_url")
    return (stores.join(kept, "brand_id").groupBy("component")
            .agg(F.sort_array(F.collect_set("brand_id")).alias("merged_ids"), F.min(row).alias("_first"),
                 F.count(F.lit(1)).alias("restaurants"))
            .select(F.col("component").alias("brand_id"), "merged_ids", F.col("_first.brand_name").alias("brand_name"),
                    F.col("_first.brand_url").alias("brand_url"), "restaurants"))


def restaurant_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every restaurant of either source, all fields from the delivery source if it knows the restaurant, else from the guide.

    Stored as the named table ``restaurant_directory_<run>`` and read back.
    """
    fields = ["name", "district", "lat", "lon", "min_price", "max_price"]
    stores = store_address_parts(read_table(spark, base_dir, "stores")).select(
        "restaurant_id", F.col("restaurant_name").alias("name"), "district", "lat", "lon",
        F.col("price_range_min_price").alias("min_price"), F.col("price_range_max_price").alias("max_price"))
    guide = listings_typed(spark, base_dir).select(
        "restaurant_id", "name", F.col("district_address").alias("district"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"), "min_price", "max_price", "review_count", "url")
    nulls_last = [c for f in fields for c in (F.col(f).isNull().alias(f"no_{f}"), F.col(f))]
    best = guide.groupBy("restaurant_id").agg(F.min(F.struct(-F.col("review_count"), "url", *nulls_last)).alias("_r")).select(
        "restaurant_id", *(F.col(f"_r.{f}") for f in fields))
    both = union_distinct([stores.withColumn("source", F.lit("delivery")), best.withColumn("source", F.lit("guide"))],
                          ["restaurant_id"])
    name = f"restaurant_directory_{uuid.uuid4().hex}"
    return save_table(both.select("restaurant_id", "source", *fields), name, path=run_folder(spark, name))


def conform_restaurants(typed_listings: DataFrame, stores: DataFrame) -> DataFrame:
    """One fact row per restaurant present in both sources, with the guide's own district as ``district_address``."""
    best = (typed_listings.groupBy("restaurant_id").agg(F.min_by(
        F.struct("district_address", "area_address", "average_rating", "review_count", "min_price", "max_price"),
        F.struct(-F.col("review_count"), F.col("url"))).alias("_g")).select("restaurant_id", "_g.*"))
    s = store_address_parts(stores).select(
        "restaurant_id", F.col("restaurant_name").alias("name"), "address_detail",
        F.col("district").alias("address_district"), F.col("city").alias("address_city"), "lat", "lon",
        "brand_id", "contract_type", "has_phone",
        parse_amount("delivery_shipping_fee_minimum").alias("shipping_fee_min"))
    return s.join(best, "restaurant_id")


def with_area_ids(conformed: DataFrame, areas: DataFrame) -> DataFrame:
    """Facts with the area id of their guide listing's own district and ward in place of the texts; null equals null."""
    areas = areas.select("area_id", F.col("district").alias("district_address"), F.col("area").alias("area_address"))
    keys = ["district_address", "area_address"]
    return conformed.join(areas, null_safe_on(conformed, areas, keys)).select(
        *(conformed[c] for c in conformed.columns if c not in keys), "area_id")


def restaurant_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed restaurant fact, read back from its written table.

    Alongside it are stored: the fact keyed by area ids from the upserted area
    dimension (text replaced), the dimension, the three bridge tables of the
    fact's restaurants and a brand dimension keyed by brand_id.
    """
    typed = listings_typed(spark, base_dir)
    stores = read_table(spark, base_dir, "stores")
    root = run_folder(spark, "restaurant_warehouse")
    conformed = materialize(conform_restaurants(typed, stores), "conformed_restaurants")
    write_table(conformed.drop("district_address"), f"{root}/conformed_restaurant")
    fact = spark.read.parquet(f"{root}/conformed_restaurant")

    incoming = store_address_parts(stores).select("district", F.col("ward").alias("area"))
    dim = upsert_dimension(area_dimension(typed), incoming, ["district", "area"], "area_id")
    write_table(dim, f"{root}/dim_area")
    dim = spark.read.parquet(f"{root}/dim_area")
    write_table(with_area_ids(conformed, dim), f"{root}/fact_restaurant")

    bridges = bridge_rows(stores.join(fact.select("restaurant_id"), "restaurant_id", "left_semi"))
    for kind in BRIDGE_KINDS:
        write_table(bridges.filter(F.col("kind") == kind).select("restaurant_id", "value"), f"{root}/bridge_{kind}")
    brands = (stores.filter(F.col("brand_id").isNotNull()).groupBy("brand_id")
              .agg(F.min("brand_name").alias("brand_name"), F.min("brand_url").alias("brand_url"),
                   F.max("restaurant_count").alias("restaurant_count")))
    write_table(brands, f"{root}/dim_brand")
    return fact


def opening_hours_expand(spark: SparkSession, base_dir: str) -> DataFrame:
    """(restaurant, week day, hour) rows for every open hour of the weekly delivery schedule."""
    stores = read_table(spark, base_dir, "stores", ["restaurant_id", "delivery_week_days"])
    hours = open_hours(parse_periods("delivery_week_days"))
    return stores.select("restaurant_id", F.inline(hours)).select(
        "restaurant_id", F.col("week_day").cast("int"), F.col("hour").cast("int"))


def schedule_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restaurants with several periods on a day, hours varying across days, or both."""
    stores = read_table(spark, base_dir, "stores", ["restaurant_id", "delivery_week_days"])
    multi, varying = schedule_flags(parse_periods("delivery_week_days"))
    flagged = stores.select("restaurant_id", multi.alias("multi_period"), varying.alias("varying_hours"))
    kind = (F.when(F.col("multi_period") & F.col("varying_hours"), "both")
            .when(F.col("multi_period"), "multi_period").otherwise("varying_hours"))
    return flagged.filter(F.col("multi_period") | F.col("varying_hours")).withColumn("kind", kind)


def hourly_coverage(stores: DataFrame) -> DataFrame:
    """Coverage ratio and daypart flags per restaurant with at least one open hour."""
    hours = open_hours(parse_periods("delivery_week_days"))
    with_hours = stores.select("restaurant_id", hours.alias("_h")).filter(F.size("_h") > 0)
    feats = coverage_features(F.col("_h"))
    return with_hours.select("restaurant_id", *[v.alias(k) for k, v in feats.items()])


def hourly_coverage_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly opening coverage and day, evening and night flags per restaurant."""
    return hourly_coverage(read_table(spark, base_dir, "stores", ["restaurant_id", "delivery_week_days"]))


def _axis(lo: str, hi: str, offset: float, step: float):
    """Lattice values lo + offset + step·k, through the first one above hi + step/2."""
    half = step / 2
    n = F.floor((F.col(hi) + F.lit(half) - F.col(lo) - F.lit(offset)) / F.lit(step)).cast("int") + 2
    ks = F.sequence(F.lit(0), F.greatest(n, F.lit(1)))
    vals = F.transform(ks, lambda k: F.struct(k.alias("k"), (F.col(lo) + F.lit(offset) + F.lit(step) * k).alias("v")))
    limit = F.col(hi) + F.lit(half)
    # keep k when it is the first point or the previous point is not yet beyond the limit
    return F.filter(vals, lambda s: (s["k"] == 0) | (F.col(lo) + F.lit(offset) + F.lit(step) * (s["k"] - 1) <= limit))


def scan_grid_points(spark: SparkSession, base_dir: str, delta: float = GRID_STEP) -> DataFrame:
    """Two interleaved lattices of scan points over each district's bounding box."""
    stores = store_address_parts(read_table(spark, base_dir, "stores", ["address", "lat", "lon"]))
    boxes = (stores.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
             .groupBy("district").agg(F.min("lat").alias("lat_lo"), F.max("lat").alias("lat_hi"),
                                      F.min("lon").alias("lon_lo"), F.max("lon").alias("lon_hi")))
    lattices = F.array(
        F.struct(F.lit(1).alias("lattice"), _axis("lat_lo", "lat_hi", 0.0, 2 * delta).alias("lats"),
                 _axis("lon_lo", "lon_hi", 0.0, 2 * delta).alias("lons")),
        F.struct(F.lit(2).alias("lattice"), _axis("lat_lo", "lat_hi", delta, 2 * delta).alias("lats"),
                 _axis("lon_lo", "lon_hi", delta, 2 * delta).alias("lons")))
    per = boxes.select("district", F.inline(lattices))
    pts = (per.select("district", "lattice", F.explode("lats").alias("la"), "lons")
           .select("district", "lattice", "la", F.explode("lons").alias("lo")))
    return pts.select("district", F.col("lattice").cast("int"), F.col("la.k").cast("int").alias("lat_index"),
                      F.col("lo.k").cast("int").alias("lon_index"), F.col("la.v").alias("lat"),
                      F.col("lo.v").alias("lon"))


def first_scan_point(spark: SparkSession, base_dir: str, reach_km: float = SCAN_REACH_KM) -> DataFrame:
    """Which scan point finds each delivery restaurant first, and how many find it.

    Points are scanned by district, lattice and index. A restaurant that no point
    reaches keeps null point columns and zero scans.
    """
    stores = (read_table(spark, base_dir, "stores", ["restaurant_id", "lat", "lon"])
              .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    order = ["district", "lattice", "lat_index", "lon_index"]
    points = materialize(row_positions(scan_grid_points(spark, base_dir), [F.col(c) for c in order], "turn"), "scan-points")
    found = within_reach(stores, points.select("turn", "lat", "lon"), reach_km).groupBy("restaurant_id").agg(
        F.min("turn").alias("turn"), F.count(F.lit(1)).alias("scans"))
    return (stores.select("restaurant_id").join(found, "restaurant_id", "left").join(points.select("turn", *order), "turn", "left")
            .select("restaurant_id", *order, F.coalesce("scans", F.lit(0)).alias("scans")))


_ID_OK = r"regexp_full_match(restaurant_id, '[0-9]+(\.0+)?')"
_RANGE = r"'\s*([0-9][0-9.]*)đ\s*-\s*([0-9][0-9.]*)đ\s*'"
_SINGLE = r"'\s*([0-9][0-9.]*)đ\s*'"

LISTINGS_TYPED_SQL = rf"""
SELECT DISTINCT
  CAST(regexp_extract(restaurant_id, '^([0-9]+)', 1) AS BIGINT) AS restaurant_id,
  name, street_address, area_address, district_address, region_address, category, cuisine, audience,
  {", ".join(f"TRY_CAST({c} AS DOUBLE) AS {c}" for c in RATING_COLUMNS)},
  review_count, review_excellent_count, review_good_count, review_average_count, review_bad_count,
  view_count, like_count, status, time_clock,
  CASE WHEN regexp_full_match(price_range, {_RANGE})
         THEN TRY_CAST(replace(regexp_extract(price_range, {_RANGE}, 1), '.', '') AS DOUBLE)
       WHEN regexp_full_match(price_range, {_SINGLE})
         THEN TRY_CAST(replace(regexp_extract(price_range, {_SINGLE}, 1), '.', '') AS DOUBLE) END AS min_price,
  CASE WHEN regexp_full_match(price_range, {_RANGE})
         THEN TRY_CAST(replace(regexp_extract(price_range, {_RANGE}, 2), '.', '') AS DOUBLE)
       WHEN regexp_full_match(price_range, {_SINGLE})
         THEN TRY_CAST(replace(regexp_extract(price_range, {_SINGLE}, 1), '.', '') AS DOUBLE) END AS max_price,
  url, latitude, longitude
FROM listings WHERE {_ID_OK}
"""

LISTINGS_BY_DISTRICT_CATEGORY_SQL = f"""
SELECT district_address, category, count(*) AS listings FROM ({LISTINGS_TYPED_SQL}) GROUP BY 1, 2
"""

LISTING_SOURCE_RECONCILE_SQL = f"""
WITH l AS (SELECT DISTINCT CAST(regexp_extract(restaurant_id, '^([0-9]+)', 1) AS BIGINT) AS restaurant_id
           FROM listings WHERE {_ID_OK}),
     r AS (SELECT DISTINCT restaurant_id FROM stores WHERE restaurant_id IS NOT NULL)
SELECT coalesce(l.restaurant_id, r.restaurant_id) AS restaurant_id,
       CASE WHEN l.restaurant_id IS NOT NULL AND r.restaurant_id IS NOT NULL THEN 'both'
            WHEN l.restaurant_id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS presence
FROM l FULL JOIN r ON l.restaurant_id = r.restaurant_id
"""

_PARTS = "list_transform(string_split(address, ','), lambda x: trim(x))"

LISTING_AREA_LOOKUP_SQL = f"""
WITH lt AS ({LISTINGS_TYPED_SQL}),
w AS (SELECT restaurant_id, CASE WHEN len(p) >= 3 AND starts_with(p[-3], 'Phường ') THEN p[-3] END AS ward
      FROM (SELECT restaurant_id, {_PARTS} AS p FROM stores))
SELECT lt.restaurant_id, lt.url,
       coalesce(NULLIF(trim(lt.area_address), ''), w.ward) AS area,
       CASE WHEN NULLIF(trim(lt.area_address), '') IS NOT NULL THEN 'listing'
            WHEN w.ward IS NOT NULL THEN 'store' END AS resolved_by
FROM lt LEFT JOIN w ON w.restaurant_id = lt.restaurant_id
"""


def _list_sql(col: str) -> str:
    """DuckDB: packed list text → list of trimmed non-empty values."""
    tokens = (f"list_transform(regexp_extract_all(trim({col}), '''[^'']*''|\"[^\"]*\"|-?[0-9][0-9.eE+-]*'), "
              "lambda t: CASE WHEN t[1] IN ('''', '\"') THEN t[2:-2] ELSE t END)")
    split = f"string_split(trim({col}), '*#*')"
    raw = f"CASE WHEN trim({col}) LIKE '[%' THEN {tokens} ELSE {split} END"
    return f"coalesce(list_filter(list_transform({raw}, lambda v: trim(v)), lambda v: v <> ''), [])"


RESTAURANT_BRIDGES_SQL = " UNION ".join(
    f"SELECT DISTINCT restaurant_id, '{kind}' AS kind, unnest({_list_sql(col)}) AS value FROM stores"
    for kind, col in BRIDGE_KINDS.items())

ROOT_CATEGORY_FLAGS_SQL = "SELECT restaurant_id, " + ", ".join(
    f"list_contains({_list_sql('root_category_ids')}, '{v}') AS root_{v}" for v in ROOT_CATEGORY_IDS) + " FROM stores"

AREA_DIMENSION_UPSERT_SQL = f"""
WITH lt AS ({LISTINGS_TYPED_SQL}),
existing AS (
  SELECT row_number() OVER (ORDER BY district NULLS FIRST, area NULLS FIRST) AS area_id, district, area
  FROM (SELECT DISTINCT district_address AS district, area_address AS area FROM lt)),
incoming AS (SELECT DISTINCT p[-2] AS district, p[-3] AS area FROM (SELECT {_PARTS} AS p FROM stores)),
fresh AS (SELECT * FROM incoming i WHERE NOT EXISTS (
  SELECT 1 FROM existing e WHERE e.district IS NOT DISTINCT FROM i.district AND e.area IS NOT DISTINCT FROM i.area))
SELECT CAST(area_id AS BIGINT) AS area_id, district, area, false AS is_new FROM existing
UNION ALL
SELECT CAST((SELECT count(*) FROM existing) + row_number() OVER (ORDER BY district NULLS FIRST, area NULLS FIRST)
       AS BIGINT), district, area, true FROM fresh
"""

RESTAURANT_FACT_SQL = f"""
WITH lt AS ({LISTINGS_TYPED_SQL}),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY review_count DESC, url)
                        AS rn FROM lt) WHERE rn = 1),
s AS (SELECT *, {_PARTS} AS p FROM stores)
SELECT s.restaurant_id, s.restaurant_name AS name,
       CASE WHEN len(p) >= 3 THEN array_to_string(p[1:len(p) - 2], ',') END AS address_detail,
       p[-2] AS address_district, p[-1] AS address_city, s.lat, s.lon, s.brand_id, s.contract_type, s.has_phone,
       TRY_CAST(replace(split_part(delivery_shipping_fee_minimum, 'đ', 1), ',', '') AS DOUBLE) AS shipping_fee_min,
       b.area_address, b.average_rating, b.review_count, b.min_price, b.max_price
FROM s JOIN best b ON b.restaurant_id = s.restaurant_id
"""

_PERIODS_SQL = """
periods AS (
  SELECT restaurant_id, x.week_day AS week_day, x.start_time AS start_time, x.end_time AS end_time FROM (
    SELECT restaurant_id, unnest(from_json(delivery_week_days,
      '[{"week_day":"INTEGER","start_time":"VARCHAR","end_time":"VARCHAR"}]')) AS x
    FROM stores WHERE json_valid(delivery_week_days))
  WHERE x.week_day IS NOT NULL
), rounded AS (
  SELECT restaurant_id, week_day,
    TRY_CAST(split_part(start_time, ':', 1) AS INTEGER)
      + CASE WHEN TRY_CAST(split_part(start_time, ':', 2) AS INTEGER) >= 30 THEN 1 ELSE 0 END AS s,
    TRY_CAST(split_part(end_time, ':', 1) AS INTEGER)
      + CASE WHEN TRY_CAST(split_part(end_time, ':', 2) AS INTEGER) >= 30 THEN 1 ELSE 0 END AS e
  FROM periods
), expanded AS (
  SELECT DISTINCT restaurant_id, week_day, CAST(unnest(range(s, e)) AS INTEGER) AS hour FROM rounded WHERE s < e
)"""

OPENING_HOURS_EXPAND_SQL = "WITH " + _PERIODS_SQL + " SELECT restaurant_id, week_day, hour FROM expanded"

HOURLY_COVERAGE_FEATURES_SQL = "WITH " + _PERIODS_SQL + """
SELECT restaurant_id, count(*) / 168.0 AS weekly_active_hour_ratio,
       count(*) FILTER (WHERE hour BETWEEN 6 AND 16) > 42 AS is_daytime,
       count(*) FILTER (WHERE hour BETWEEN 17 AND 22) > 21 AS is_eveningtime,
       count(*) FILTER (WHERE hour = 23 OR hour <= 4) > 21 AS is_nighttime
FROM expanded GROUP BY restaurant_id
"""

SCHEDULE_ANOMALIES_SQL = "WITH " + _PERIODS_SQL + """,
days AS (
  SELECT restaurant_id, week_day, count(*) AS n,
         list_sort(list(DISTINCT coalesce(start_time, '?') || '|' || coalesce(end_time, '?'))) AS sets
  FROM periods GROUP BY 1, 2
), f AS (
  SELECT restaurant_id, max(n) > 1 AS multi_period, count(DISTINCT sets) > 1 AS varying_hours FROM days GROUP BY 1
)
SELECT restaurant_id, multi_period, varying_hours,
       CASE WHEN multi_period AND varying_hours THEN 'both' WHEN multi_period THEN 'multi_period'
            ELSE 'varying_hours' END AS kind
FROM f WHERE multi_period OR varying_hours
"""

SCAN_GRID_POINTS_SQL = f"""
WITH s AS (SELECT {_PARTS}[-2] AS district, lat, lon FROM stores WHERE lat IS NOT NULL AND lon IS NOT NULL),
b AS (SELECT district, min(lat) AS lat_lo, max(lat) AS lat_hi, min(lon) AS lon_lo, max(lon) AS lon_hi
      FROM s GROUP BY 1),
l AS (SELECT b.*, v.lattice, v.off FROM b, (VALUES (1, CAST(0.0 AS DOUBLE)), (2, CAST(0.005 AS DOUBLE))) v(lattice, off)),
la AS (SELECT district, lattice, k, lat_lo + off + CAST(0.01 AS DOUBLE) * k AS lat FROM (
         SELECT *, unnest(range(0, CAST(floor((lat_hi + 0.005 - lat_lo - off) / 0.01) AS BIGINT) + 3)) AS k FROM l)
       WHERE k = 0 OR lat_lo + off + CAST(0.01 AS DOUBLE) * (k - 1) <= lat_hi + CAST(0.005 AS DOUBLE)),
lo AS (SELECT district, lattice, k, lon_lo + off + CAST(0.01 AS DOUBLE) * k AS lon FROM (
         SELECT *, unnest(range(0, CAST(floor((lon_hi + 0.005 - lon_lo - off) / 0.01) AS BIGINT) + 3)) AS k FROM l)
       WHERE k = 0 OR lon_lo + off + CAST(0.01 AS DOUBLE) * (k - 1) <= lon_hi + CAST(0.005 AS DOUBLE))
SELECT la.district, CAST(la.lattice AS INTEGER) AS lattice, CAST(la.k AS INTEGER) AS lat_index,
       CAST(lo.k AS INTEGER) AS lon_index, la.lat, lo.lon
FROM la JOIN lo ON la.district IS NOT DISTINCT FROM lo.district AND la.lattice = lo.lattice
"""

FIRST_SCAN_POINT_SQL = f"""
WITH points AS ({SCAN_GRID_POINTS_SQL}),
s AS (SELECT restaurant_id, lat, lon FROM stores WHERE lat IS NOT NULL AND lon IS NOT NULL),
near AS (
  SELECT s.restaurant_id, p.district, p.lattice, p.lat_index, p.lon_index FROM s JOIN points p
  ON 2 * 6371 * asin(sqrt(pow(sin(radians(p.lat - s.lat) / 2), 2)
                          + cos(radians(s.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - s.lon) / 2), 2))) <= 2),
ranked AS (SELECT *, count(*) OVER (PARTITION BY restaurant_id) AS scans, row_number() OVER (
             PARTITION BY restaurant_id ORDER BY district NULLS FIRST, lattice, lat_index, lon_index) AS n FROM near)
SELECT s.restaurant_id, r.district, r.lattice, r.lat_index, r.lon_index, coalesce(r.scans, 0) AS scans
FROM s LEFT JOIN ranked r ON r.restaurant_id = s.restaurant_id AND r.n = 1
"""

RESTAURANT_DIRECTORY_SQL = f"""
WITH g AS (
  SELECT restaurant_id, 'guide' AS source, name, district_address AS district, latitude AS lat, longitude AS lon, min_price,
         max_price, row_number() OVER (PARTITION BY restaurant_id ORDER BY review_count DESC, url, name NULLS LAST,
           district_address NULLS LAST, latitude NULLS LAST, longitude NULLS LAST, min_price NULLS LAST, max_price NULLS LAST) AS n
  FROM ({LISTINGS_TYPED_SQL}))
SELECT restaurant_id, 'delivery' AS source, restaurant_name AS name, {_PARTS}[-2] AS district, lat, lon,
       price_range_min_price AS min_price, price_range_max_price AS max_price FROM stores
UNION ALL
SELECT * EXCLUDE (n) FROM g WHERE n = 1 AND restaurant_id NOT IN (SELECT restaurant_id FROM stores)
"""
