"""Jobs over landed tables: exact reloads, summaries, key audits, backlogs and brands."""

import glob

import pytest
from lodestar.operators.alignment import align_lines
from lodestar.plans import activity, audits, menus, meters, restaurants, reviews, sales
from tests.duckdb_check import assert_same, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(activity.weekly_repo_activity(spark, base), activity.WEEKLY_REPO_ACTIVITY_SQL, base)
    assert_same(meters.meter_daily_energy(spark, base), meters.METER_DAILY_ENERGY_SQL, base)
    assert_same(sales.property_sales_reload(spark, base), "SELECT * FROM property_sales", base)


def test_summary_and_links(spark, data_root):
    base = f"{data_root}/odd"
    rows = {(r[0], r[1]): tuple(r[2:]) for r in audits.landed_table_summary(spark, base).collect()}
    for table, column in (("reviews", "review"), ("gh_events", "event_id"), ("stores", "brand_url"), ("listings", "name")):
        total, there, distinct = duck_rows(f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}", base)[1][0]
        assert rows[table, column] == (total, total - there, distinct, distinct == total)
    links = {r["link"]: r for r in audits.key_link_audit(spark, base).collect()}
    want = duck_rows("SELECT count(DISTINCT restaurant_id) FROM menu_responses WHERE restaurant_id NOT IN (SELECT restaurant_id "
                     "FROM stores WHERE restaurant_id IS NOT NULL)", base)[1][0][0]
    assert len(links) == 4 and links["menu_restaurant"]["orphan_keys"] == want


def test_backlog_and_brands(spark, data_root):
    base = f"{data_root}/sf0.01"
    backlog = menus.topping_fetch_backlog(spark, base, 100).orderBy("position").collect()
    assert [r["position"] for r in backlog] == list(range(len(backlog)))
    assert [(r["restaurant_id"], r["dish_id"]) for r in backlog] == sorted((r["restaurant_id"], r["dish_id"]) for r in backlog)
    assert {r["reason"] for r in backlog} <= {"missing", "failed"} and all(r["batch"] == r["position"] // 100 for r in backlog)
    brands = restaurants.brand_dimension(spark, base).collect()
    ids, stores = duck_rows("SELECT list(DISTINCT brand_id), count(brand_id) FROM stores", base)[1][0]
    assert sorted(i for r in brands for i in r["merged_ids"]) == sorted(i for i in ids if i is not None)
    assert sum(r["restaurants"] for r in brands) == stores
    urls = [r["brand_url"] for r in brands if r["brand_url"]]
    assert len(urls) == len(set(urls)) and any(len(r["merged_ids"]) > 1 for r in brands)


def test_lost_split_and_stray_lines_are_aligned(spark):
    # made-up reviews: every text has words of its own, as hand-written ones do
    texts = [f"quán số {i} rất ngon món {i * 7} giá {i * 3} ngàn phục vụ tốt lần {i}" for i in range(240)]
    lost = {5, 6, 40, 41, 42, 77, 90, 111, 150, 151, 200, 239}
    lines = []
    for i, text in enumerate(texts):
        if i % 60 == 30:
            lines.append("dòng thừa không thuộc về ai")
        if i not in lost:
            words = text.capitalize().split()
            lines += [" ".join(words[:8]), " ".join(words[8:])] if i % 50 == 10 else [" ".join(words) + "."]
    left = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    right = spark.createDataFrame([(k * 2, t) for k, t in enumerate(lines)], "line long, text string")
    for r in align_lines(left, right, "id", "line").collect():
        want = None if r["id"] in lost else texts[r["id"]].capitalize()
        assert (r["aligned"] or "").rstrip(".") == (want or ""), r
    assert spark.createDataFrame([(1,)], "x int").count() == 1


def test_real_corrections_are_mostly_found(spark, data_root):
    rows = reviews.corrected_review_alignment(spark, f"{data_root}/sf0.01").collect()
    assert sum(r["aligned"] is not None for r in rows) > 0.9 * len(rows)
    assert sum(r["misaligned"] for r in rows) > 0.5 * len(rows)
