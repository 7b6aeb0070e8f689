"""Property sales export: typing, peer fill, address split and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import parse_date, parse_money, split_street_address, yes_flag
from lodestar.operators.cleaning import fill_from_peers, keep_first_per_key, null_profile, value_counts
from lodestar.session import run_folder
from lodestar.sources.files import read_exact_text, write_exact_text, write_table
from lodestar.sources.tables import read_table

SALE_DATE_FORMAT = "MMMM d, yyyy"
MONEY_COLUMNS = ["sale_price", "land_value", "building_value", "total_value"]
INT_COLUMNS = ["year_built", "bedrooms", "full_bath", "half_bath"]
FILL_COLUMNS = ["land_use", "property_address", "sale_date", "sale_price", "legal_reference", "acreage",
                "land_value", "building_value", "total_value", "year_built", "bedrooms", "full_bath", "half_bath"]
CLEAN_COLUMNS = ["unique_id", "parcel_id", "land_use", "street_number", "street", "city", "sale_date",
                 "sale_price", "legal_reference", "sold_as_vacant", "acreage", "land_value", "building_value",
                 "total_value", "year_built", "bedrooms", "full_bath", "half_bath"]


def typed_sales(sales: DataFrame) -> DataFrame:
    """Money, dates, integers and the vacancy flag typed in one projection; bad text becomes NULL."""
    out = []
    for c in sales.columns:
        if c in MONEY_COLUMNS:
            out.append(parse_money(c).alias(c))
        elif c in INT_COLUMNS:
            out.append(F.col(c).try_cast("int").alias(c))
        elif c == "sale_date":
            out.append(parse_date(c, SALE_DATE_FORMAT).alias(c))
        elif c == "sold_as_vacant":
            out.append(yes_flag(c).alias(c))
        else:
            out.append(F.col(c))
    return sales.select(*out)


def clean_sales(sales: DataFrame) -> DataFrame:
    """Cast → flag → peer fill → address split → drop columns → keep the first of repeated sales."""
    filled = fill_from_peers(typed_sales(sales), "parcel_id", "unique_id", FILL_COLUMNS)
    number, street, city = split_street_address("property_address")
    split = filled.withColumns({"street_number": number, "street": street, "city": city})
    deduped = keep_first_per_key(split.select(*CLEAN_COLUMNS), ["parcel_id", "sale_date", "sale_price"], "unique_id")
    return deduped.select(*CLEAN_COLUMNS)


def property_sales_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned property sales table, written and read back."""
    path = run_folder(spark, "property_sales_cleaned")
    write_table(clean_sales(read_table(spark, base_dir, "property_sales")), path)
    return spark.read.parquet(path)


def property_sales_reload(spark: SparkSession, base_dir: str, rows_per_file: int = 20_000) -> DataFrame:
    """The sales exported as delimited text shards and loaded back as one typed table, value for value."""
    sales = read_table(spark, base_dir, "property_sales")
    path = run_folder(spark, "property_sales_export")
    write_exact_text(sales, path, rows_per_file)
    return read_exact_text(spark, path, sales.schema)


def address_donor_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale without an address paired with every sale of the same parcel that has one."""
    sales = read_table(spark, base_dir, "property_sales", ["unique_id", "parcel_id", "property_address"])
    missing = sales.filter(F.col("property_address").isNull()).select("unique_id", "parcel_id")
    donors = sales.filter(F.col("property_address").isNotNull()).select(
        "parcel_id", F.col("unique_id").alias("donor_unique_id"), F.col("property_address").alias("donor_address"))
    return missing.join(donors, "parcel_id").select("unique_id", "parcel_id", "donor_unique_id", "donor_address")


def sales_by_land_use_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per land use and sale year; NULL groups kept."""
    sales = read_table(spark, base_dir, "property_sales", ["land_use", "sale_date"])
    with_year = sales.select("land_use", F.year(parse_date("sale_date", SALE_DATE_FORMAT)).alias("sale_year"))
    return value_counts(with_year, ["land_use", "sale_year"], "sales")


def property_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count and share for every property sales column."""
    return null_profile(read_table(spark, base_dir, "property_sales"))


_TYPED_SQL = """
typed AS (
  SELECT unique_id, parcel_id, land_use, property_address,
         CAST(try_strptime(sale_date, '%B %-d, %Y') AS DATE) AS sale_date,
         TRY_CAST(replace(regexp_replace(sale_price, '^\\$', ''), ',', '') AS DECIMAL(19,4)) AS sale_price,
         legal_reference, coalesce(sold_as_vacant IN ('Y', 'Yes'), false) AS sold_as_vacant,
         acreage,
         TRY_CAST(replace(regexp_replace(land_value, '^\\$', ''), ',', '') AS DECIMAL(19,4)) AS land_value,
         TRY_CAST(replace(regexp_replace(building_value, '^\\$', ''), ',', '') AS DECIMAL(19,4)) AS building_value,
         TRY_CAST(replace(regexp_replace(total_value, '^\\$', ''), ',', '') AS DECIMAL(19,4)) AS total_value,
         TRY_CAST(trunc(year_built) AS INTEGER) AS year_built, TRY_CAST(trunc(bedrooms) AS INTEGER) AS bedrooms,
         TRY_CAST(trunc(full_bath) AS INTEGER) AS full_bath, TRY_CAST(trunc(half_bath) AS INTEGER) AS half_bath
  FROM property_sales
)"""

_FILL = ", ".join(
    f"coalesce({c}, first_value({c} IGNORE NULLS) OVER w) AS {c}" for c in FILL_COLUMNS)

PROPERTY_SALES_CLEANING_SQL = "WITH " + _TYPED_SQL + f""",
filled AS (
  SELECT unique_id, parcel_id, sold_as_vacant, {_FILL}
  FROM typed
  WINDOW w AS (PARTITION BY parcel_id ORDER BY unique_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), parts AS (
  SELECT *, string_split(regexp_replace(replace(property_address, ',', '.'), ' ', '.'), '.') AS p FROM filled
), split AS (
  SELECT *,
    CASE WHEN len(p) <= 4 THEN NULLIF(trim(p[len(p) - 2]), '') END AS street_number,
    CASE WHEN len(p) <= 4 THEN NULLIF(trim(p[len(p) - 1]), '') END AS street,
    CASE WHEN len(p) <= 4 THEN NULLIF(trim(p[len(p)]), '') END AS city
  FROM parts
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY parcel_id, sale_date, sale_price ORDER BY unique_id) AS rn FROM split
)
SELECT {", ".join(CLEAN_COLUMNS)} FROM ranked WHERE rn = 1
"""

ADDRESS_DONOR_PAIRS_SQL = """
SELECT a.unique_id, a.parcel_id, b.unique_id AS donor_unique_id, b.property_address AS donor_address
FROM property_sales a JOIN property_sales b ON a.parcel_id = b.parcel_id
WHERE a.property_address IS NULL AND b.property_address IS NOT NULL
"""

SALES_BY_LAND_USE_YEAR_SQL = """
SELECT land_use, CAST(year(try_strptime(sale_date, '%B %-d, %Y')) AS INTEGER) AS sale_year, count(*) AS sales
FROM property_sales GROUP BY 1, 2
"""

PROPERTY_NULL_PROFILE_SQL = """
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       null_count / (SELECT count(*) FROM property_sales) AS null_fraction
FROM (UNPIVOT (SELECT {counts} FROM property_sales) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
""".replace("{counts}", ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in [
        "unique_id", "parcel_id", "land_use", "property_address", "sale_date", "sale_price", "legal_reference",
        "sold_as_vacant", "owner_name", "owner_address", "acreage", "tax_district", "land_value",
        "building_value", "total_value", "year_built", "bedrooms", "full_bath", "half_bath"]))
