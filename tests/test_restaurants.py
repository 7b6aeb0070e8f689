import math
import random

import pytest
from pyspark.sql import functions as F

from lodestar.functions.text import packed_list, parse_price_range, whole_number_id
from lodestar.operators.places import within_reach
from lodestar.operators.schedule import open_hours, parse_periods, schedule_flags
from lodestar.plans import restaurants as R
from tests.duckdb_check import assert_same

NAMES = ["listings_typed", "listings_by_district_category", "listing_source_reconcile", "listing_area_lookup",
         "restaurant_bridges", "root_category_flags", "area_dimension_upsert", "restaurant_fact",
         "opening_hours_expand", "hourly_coverage_features", "schedule_anomalies", "scan_grid_points", "first_scan_point", "restaurant_directory"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    sql = getattr(R, name.upper() + "_SQL")
    assert_same(getattr(R, name)(spark, base), sql, base)


def test_parsers_on_edge_values(spark):
    rows = [("12.0", "20.000đ - 55.000đ", "['a', ' b ', '']"), ("12.5", "45.000đ", '["x", 1009]'),
            (None, "Đang cập nhật", "p*#*q"), ("x1", None, None)]
    df = spark.createDataFrame(rows, "id string, pr string, lst string")
    lo, hi = parse_price_range("pr")
    got = df.select(whole_number_id("id").alias("id"), lo.alias("lo"), hi.alias("hi"),
                    packed_list("lst").alias("l")).collect()
    assert [tuple(r) for r in got] == [
        (12, 20000.0, 55000.0, ["a", "b"]), (None, 45000.0, 45000.0, ["x", "1009"]),
        (None, None, None, ["p", "q"]), (None, None, None, [])]


def test_schedule_rounding_overnight_and_flags(spark):
    sched = ('[{"week_day": 1, "start_time": "09:30", "end_time": "11:29"},'
             ' {"week_day": 1, "start_time": "22:00", "end_time": "02:00"},'
             ' {"week_day": 2, "start_time": "09:30", "end_time": "11:29"}]')
    df = spark.createDataFrame([(sched,), ("not json",), (None,)], "s string")
    p = parse_periods("s")
    multi, varying = schedule_flags(p)
    rows = df.select(open_hours(p).alias("h"), multi.alias("m"), varying.alias("v")).collect()
    assert sorted((x.week_day, x.hour) for x in rows[0].h) == [(1, 10), (2, 10)]
    assert rows[0].m is True and rows[0].v is True
    assert rows[1].h == [] and rows[2].h == []
    wrapped = df.select(open_hours(p, wrap_midnight=True).alias("h")).first().h
    assert {(x.week_day, x.hour) for x in wrapped} >= {(1, 22), (1, 23), (1, 0), (1, 1)}


def test_places_meet_across_cube_edges(spark):
    """Random places near a pole, the date line and a city, against a comparison of all pairs."""
    rng = random.Random(1)
    spots = [(89.99, 0), (10.76, 106.66), (-0.001, 179.999), (0, -179.999)]
    rows = [(i, lat + rng.uniform(-0.03, 0.03), lon + rng.uniform(-0.03, 0.03)) for i in range(400) for lat, lon in [rng.choice(spots)]]
    rows = [(i, min(lat, 90.0), lon) for i, lat, lon in rows]
    df = spark.createDataFrame(rows, "id int, lat double, lon double")
    got = {(r.id, r.other) for r in within_reach(df, df.withColumnRenamed("id", "other"), 2.0).collect()}

    def vector(lat, lon):
        a, b = math.radians(lat), math.radians(lon)
        return math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)

    want = {(i, j) for i, *a in rows for j, *b in rows
            if 2 * 6371 * math.asin(math.dist(vector(*a), vector(*b)) / 2) <= 2}
    assert got == want and len(want) > 4000


def test_places_of_a_crowded_cube_are_compared_in_several_tasks(spark):
    places = spark.range(900).selectExpr("id", "10.7 + id % 30 / 1e4D AS lat", "106.6 + id % 7 / 1e4D AS lon")
    points = spark.createDataFrame([("near", 10.701, 106.6), ("far", 10.75, 106.6)], "point string, lat double, lon double")
    found = within_reach(places, points, 2.0, places_per_group=50).withColumn("task", F.spark_partition_id())
    got = found.groupBy("point").agg(F.count("id").alias("n"), F.countDistinct("id", "task").alias("once"),
                                     F.countDistinct("task").alias("tasks")).collect()
    assert [(r.point, r.n, r.once) for r in got] == [("near", 900, 900)] and got[0].tasks > 1


def test_facts_take_the_area_of_their_own_listing(spark):
    facts = spark.createDataFrame([(1, "Q1", "D", "A"), (2, "D", "E", None), (3, "D", None, None)],
                                  "restaurant_id long, address_district string, district_address string, area_address string")
    areas = spark.createDataFrame([(1, None, None), (2, "D", "A"), (3, "E", None), (4, "Q1", "A")],
                                  "area_id long, district string, area string")
    got = R.with_area_ids(facts, areas)
    assert got.columns == ["restaurant_id", "address_district", "area_id"]
    assert sorted((r.restaurant_id, r.area_id) for r in got.collect()) == [(1, 2), (2, 3), (3, 1)]


def test_stored_facts_all_have_an_area(spark, sf001):
    typed, stores = R.listings_typed(spark, sf001), R.read_table(spark, sf001, "stores")
    facts = R.conform_restaurants(typed, stores)
    assert R.with_area_ids(facts, R.area_dimension(typed)).count() == facts.count() > 0
