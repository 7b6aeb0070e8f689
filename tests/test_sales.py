import pytest
from pyspark.sql import functions as F

from lodestar.functions.text import split_street_address
from lodestar.plans import sales as prop
from tests.duckdb_check import assert_same

CASES = [
    ("property_sales_cleaning", prop.PROPERTY_SALES_CLEANING_SQL),
    ("address_donor_pairs", prop.ADDRESS_DONOR_PAIRS_SQL),
    ("sales_by_land_use_year", prop.SALES_BY_LAND_USE_YEAR_SQL),
    ("property_null_profile", prop.PROPERTY_NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(getattr(prop, name)(spark, base), sql, base)


def test_split_street_address_reads_parts_from_the_right(spark):
    rows = [("123  OAK ST, RIVERTON",), ("9 ELM AVE,RIVERTON",), ("1 A. B, C, D",), (None,), ("5 X ST., TOWN",)]
    df = spark.createDataFrame(rows, "a string")
    n, s, c = split_street_address("a")
    got = [tuple(r) for r in df.select(n, s, c).collect()]
    assert got[0] == ("123", "OAK ST", "RIVERTON")
    assert got[1] == ("9", "ELM AVE", "RIVERTON")
    assert got[2] == (None, None, None)  # five parts
    assert got[3] == (None, None, None)
    assert got[4] == ("X ST", None, "TOWN")


def test_cleaning_keeps_smallest_text_id_of_repeated_sales(spark):
    schema = ("unique_id string, parcel_id string, land_use string, property_address string, sale_date string, "
              "sale_price string, legal_reference string, sold_as_vacant string, owner_name string, "
              "owner_address string, acreage double, tax_district string, land_value string, building_value string, "
              "total_value string, year_built double, bedrooms double, full_bath double, half_bath double")
    base = ["P1", "LAND", None, "April 9, 2013", "$120,000", "R1", "Yes", None, None, None, None,
            None, None, None, None, None, None, None]
    rows = [["9"] + base, ["10"] + base, ["11", "P1", "LAND", "1 OAK ST, TOWN", "May 1, 2014", "bad", "R2", "N"]
            + [None] * 11]
    df = spark.createDataFrame(rows, schema)
    out = {r.unique_id: r for r in prop.clean_sales(df).collect()}
    # '10' < '9' as text; sale '11' has another date, so it stays
    assert set(out) == {"10", "11"}
    assert out["10"].street == "OAK ST" and out["10"].sold_as_vacant is True
    # its unreadable price is filled from the parcel's smallest id
    assert float(out["11"].sale_price) == 120000.0 and out["11"].sold_as_vacant is False
