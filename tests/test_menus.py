"""Menu and topping jobs against a direct Python reading of the same responses."""

import ast
import json
import math
import tracemalloc

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodestar.functions.payloads import python_literal_to_json
from lodestar.operators.nested import json_shape, unify_documents
from lodestar.plans import menus


def _load(text):
    try:
        return json.loads(text)
    except ValueError:
        try:
            return ast.literal_eval(text)
        except (ValueError, SyntaxError):
            return None


def num(v):
    return None if v is None else float(v)


def _latest(df, keys):
    df = df.drop_duplicates()
    df = df.sort_values(keys + ["fetched_at", "payload"], ascending=[True] * len(keys) + [False, True])
    return df.groupby(keys, as_index=False).head(1)


def brute_force_dishes(base):
    raw = _latest(pd.read_parquet(f"{base}/menu_responses.parquet"), ["restaurant_id", "snapshot_date"])
    rows = []
    for r in raw.itertuples():
        doc = _load(r.payload)
        if not isinstance(doc, dict) or doc.get("code") != 0 or not isinstance(doc.get("data"), dict):
            continue
        cats = doc["data"].get("catalogs")
        if cats is None:
            continue
        for c in cats:
            for d in c.get("dishes") or []:
                pics = d.get("pictures") or []
                best = min(pics, key=lambda p: (-(p["width"] * p["height"]), p["url"])) if pics else None
                rows.append((r.snapshot_date, r.restaurant_id, c.get("id"), c.get("name"), c.get("rank"), d.get("id"),
                             d.get("name"), d.get("restaurant_id"), num(d.get("price")),
                             num(d.get("discount_price")), d.get("total_order"), d.get("total_like"),
                             d.get("is_available"), (d.get("property_info") or {}).get("has_alcohol"), len(pics),
                             best["url"] if best else None))
    return pd.DataFrame(rows, columns=menus.DISH_COLUMNS)


def _canon(rows):
    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return None
        if hasattr(v, "item"):
            v = v.item()
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def _spark_rows(df):
    return _canon([tuple(r) for r in df.collect()])


def _pd_rows(pdf):
    return _canon([tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r)
                   for r in pdf.astype(object).itertuples(index=False)])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, brute_force_dishes(base)


def test_ingest_matches_brute_force(spark, case):
    base, ref = case
    got = menus.menu_payload_ingest(spark, base)
    assert got.columns == menus.DISH_COLUMNS
    assert _spark_rows(got) == _pd_rows(ref)


def test_collapse_and_stats_match_brute_force(spark, case):
    base, ref = case
    ref = ref.sort_values("catalog_id")
    coll = ref.groupby(["snapshot_date", "dish_id"], as_index=False).agg(
        catalog_ids=("catalog_id", lambda s: sorted(set(s))), restaurant_id=("restaurant_id", "first"),
        dish_name=("dish_name", "first"), price=("price", "first"), discount_price=("discount_price", "first"),
        total_order=("total_order", "first"), total_like=("total_like", "first"))
    firsts = ref.groupby(["snapshot_date", "dish_id"], as_index=False).head(1)
    coll = coll.drop(columns=["restaurant_id", "dish_name", "price", "discount_price", "total_order", "total_like"]) \
        .merge(firsts[["snapshot_date", "dish_id", "restaurant_id", "dish_name", "price", "discount_price",
                       "total_order", "total_like"]], on=["snapshot_date", "dish_id"])
    got = menus.dish_catalog_collapse(spark, base)
    assert _spark_rows(got) == _pd_rows(coll[got.columns])

    c = coll.copy()
    c["rev"] = c.price * c.total_order
    c["drev"] = c.discount_price.fillna(c.price) * c.total_order
    stats = c.groupby(["snapshot_date", "restaurant_id"], as_index=False).agg(
        dish_count=("dish_id", "size"), avg_price=("price", "mean"), min_price=("price", "min"),
        max_price=("price", "max"), total_order=("total_order", "sum"), total_like=("total_like", "sum"),
        revenue=("rev", "sum"), discounted_revenue=("drev", "sum"))
    got = menus.restaurant_dish_stats(spark, base)
    assert _spark_rows(got) == _pd_rows(stats[got.columns])


def test_mismatches_conflicts_and_sync(spark, case):
    base, ref = case
    mm = ref[ref.dish_restaurant_id.astype(object).ne(ref.restaurant_id.astype(object))]
    got = menus.dish_parent_mismatches(spark, base)
    assert _spark_rows(got) == _pd_rows(mm[got.columns])

    conf = {}
    for (snap, dish), g in ref.groupby(["snapshot_date", "dish_id"]):
        for col in menus.ATTRIBUTE_COLUMNS:
            vals = {None if (isinstance(v, float) and math.isnan(v)) else v for v in g[col].astype(object)}
            conf[(snap, col)] = conf.get((snap, col), 0) + (len(vals) > 1)
    got = {(r.snapshot_date, r.column_name): r.conflicting_dishes
           for r in menus.dish_attribute_conflicts(spark, base).collect()}
    assert got == conf

    sync = menus.dish_membership_sync(spark, base).toPandas()
    old = set(map(tuple, ref[ref.snapshot_date.astype(str) == "2022-11-12"][["restaurant_id", "dish_id"]].values))
    new = set(map(tuple, ref[ref.snapshot_date.astype(str) == "2022-11-26"][["restaurant_id", "dish_id"]].values))
    assert set(map(tuple, sync[["restaurant_id", "dish_id"]].values)) == old | new
    ch = {(a, b): c for a, b, c in sync[["restaurant_id", "dish_id", "change"]].values}
    assert all(ch[p] == "inserted" for p in new - old)
    assert all(ch[p] == "kept" for p in new & old)
    assert all(ch[p] in ("deleted", "kept") for p in old - new)


def test_distinct_counts_within_two_percent(spark, case):
    base, ref = case
    got = {r.snapshot_date: r for r in menus.menu_distinct_counts_approx(spark, base).collect()}
    for snap, g in ref.groupby("snapshot_date"):
        r = got[snap]
        assert r.rows == len(g)
        for col, out in [("dish_id", "dishes"), ("restaurant_id", "restaurants"), ("catalog_id", "catalogs"),
                         ("dish_name", "dish_names")]:
            exact = g[col].dropna().nunique()
            assert abs(getattr(r, out) - exact) <= 0.02 * exact


def _shape(v, path, out):
    if isinstance(v, dict) and v:
        for k, x in v.items():
            _shape(x, f"{path}.{k}" if path else k, out)
    elif isinstance(v, list) and v:
        for x in v:
            _shape(x, path + "[]", out)
    else:
        kind = ("null" if v is None else "boolean" if isinstance(v, bool) else "integer" if isinstance(v, int)
                else "float" if isinstance(v, float) else "string" if isinstance(v, str)
                else "empty_list" if isinstance(v, list) else "empty_object")
        out.add(f"{path}:{kind}")


def test_schema_clusters_and_path_kinds(spark, case):
    base, _ = case
    raw = pd.read_parquet(f"{base}/menu_responses.parquet")
    shapes = {}
    kinds = {}
    for r in raw.itertuples():
        doc = _load(r.payload)
        if doc is None:
            continue
        s = set()
        _shape(doc, "", s)
        key = tuple(sorted(s))
        n, first = shapes.get(key, (0, r.restaurant_id))
        shapes[key] = (n + 1, min(first, r.restaurant_id))
        for pk in s:
            kinds[pk] = kinds.get(pk, 0) + 1
    got = {tuple(r.shape): (r.payloads, r.first_restaurant_id) for r in menus.menu_schema_clusters(spark, base).collect()}
    assert got == shapes
    got = {(r.path, r.kind): (r.payloads, r.conflict) for r in menus.menu_path_kinds(spark, base).collect()}
    by_path = {}
    for pk in kinds:
        p, k = pk.rsplit(":", 1)
        by_path.setdefault(p, set()).add(k)
    want = {tuple(pk.rsplit(":", 1)): (n, len(by_path[pk.rsplit(":", 1)[0]] - {"null"}) >= 2)
            for pk, n in kinds.items()}
    assert got == want


def test_toppings_match_brute_force(spark, case):
    base, _ = case
    raw = _latest(pd.read_parquet(f"{base}/topping_responses.parquet"), ["restaurant_id", "dish_id"])
    rows = []
    for r in raw.itertuples():
        doc = _load(r.payload)
        if not isinstance(doc, dict):
            continue
        for g in doc.get("option_groups") or []:
            for o in g.get("options") or []:
                rows.append((r.restaurant_id, r.dish_id, g.get("id"), g.get("name"), g.get("min_select"),
                             g.get("max_select"), o.get("id"), o.get("name"),
                             None if o.get("price") is None else float(o["price"]), o.get("is_active"),
                             o.get("max_qty"), (o.get("stock_info") or {}).get("is_out_stocked")))
    got = menus.topping_payload_ingest(spark, base)
    assert _spark_rows(got) == _canon(rows)


def test_null_field_drop_removes_only_empty_leaves(spark, sf001):
    out = menus.menu_null_field_drop(spark, sf001)
    leaves = []

    def walk(dt, path):
        from pyspark.sql import types as T
        if isinstance(dt, T.StructType):
            assert dt.fields, path
            for f in dt.fields:
                walk(f.dataType, path + [f.name])
        elif isinstance(dt, T.ArrayType):
            walk(dt.elementType, path + ["[]"])
        else:
            leaves.append(path)
    walk(out.schema["doc"].dataType, [])
    names = {p[-1] for p in leaves}
    assert {"price", "total_order", "name"} <= names
    before = menus.parse_menus(spark.read.parquet(f"{sf001}/menu_responses.parquet")).filter(F.col("reason").isNull())
    assert out.count() == before.count()
    prices = out.select(F.explode("doc.data.catalogs").alias("c")).select(F.explode("c.dishes").alias("d")) \
        .agg(F.sum("d.price")).first()[0]
    prices0 = before.select(F.explode("doc.data.catalogs").alias("c")).select(F.explode("c.dishes").alias("d")) \
        .agg(F.sum("d.price")).first()[0]
    assert prices == pytest.approx(prices0)


def test_crawls_unite_without_loss(spark, sf001):
    """Prices arrive as integers or decimals; each dish of both crawls keeps its own."""
    want = []
    for name, day in (("menu_responses", "snapshot_date"), ("menu_recrawl", "day")):
        raw = pd.read_parquet(f"{sf001}/{name}.parquet")
        raw["day"] = raw.fetched_at.dt.date
        for r in _latest(raw, ["restaurant_id", day]).to_dict("records"):
            doc = _load(r["payload"])
            if isinstance(doc, dict) and doc.get("code") == 0:
                want += [(str(r[day]), r["restaurant_id"], c["id"], d["id"], d["name"], num(d.get("price")), num(d.get("discount_price")))
                         for c in (doc.get("data") or {}).get("catalogs") or [] for d in c["dishes"] or []]
    table = menus.menu_crawl_union(spark, sf001)
    assert dict(table.dtypes)["price"].startswith("decimal")
    got = [(str(r.crawl_date), r.restaurant_id, r.catalog_id, r.dish_id, r.dish_name, num(r.price), num(r.discount_price))
           for r in table.collect()]
    assert _canon(got) == _canon(want) and len({g[0] for g in got}) == 3


def test_documents_of_different_kinds_unite(spark):
    texts = ['{"a":{"p":1,"q":[],"z":null},"b":[{"x":1.5}]}', '{"a":{"p":2.25,"q":[7]},"b":[{"x":"t"}]}', '{"a":{"p":123456789012}}',
             "no json", None]  # made-up payloads
    got = unify_documents(spark.createDataFrame([(t,) for t in texts], "t string"), "t")
    assert dict(got.dtypes)["doc"] == "struct<a:struct<p:decimal(22,2),q:array<bigint>>,b:array<struct<x:variant>>>"
    docs = [r.doc for r in got.collect()]
    assert [d and num(d.a.p) for d in docs] == [1, 2.25, 123456789012, None, None]
    assert [d and d.b and d.b[0].x.toPython() for d in docs][:2] == [num(1.5), "t"]


def test_entities_are_unique_and_linked(spark, case):
    base, ref = case
    rows = menus.menu_entity_split(spark, base).collect()
    ids = {kind: {r.id: r for r in rows if r.entity == kind} for kind in ("restaurant", "catalog", "dish")}
    assert sum(map(len, ids.values())) == len(rows)
    assert all(r.parent_id in ids["restaurant"] for r in ids["catalog"].values())
    assert all(r.parent_id in ids["catalog"] for r in ids["dish"].values())
    ref = ref[ref.catalog_id.notna() & ref.dish_id.notna()].sort_values(["snapshot_date", "catalog_id", "dish_name"],
                                                                        ascending=[False, True, True])
    first = ref.groupby("dish_id").head(1)
    assert {(i, r.name, r.parent_id) for i, r in ids["dish"].items()} == set(zip(first.dish_id, first.dish_name, first.catalog_id))


@pytest.mark.parametrize("convert, want", [(json_shape, ["a[]:string"]), (python_literal_to_json, '{"a": ["%s"]}' % ("x" * 9))])
def test_payloads_become_python_objects_one_at_a_time(convert, want):
    """Payloads made up for the test, long for shapes; a batch of them must not be held twice."""
    size = 100_000 if convert is json_shape else 9
    texts = pa.array([str({"a": ["x" * size]})] * 200)
    tracemalloc.start()
    found = convert.func(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == [want] * 200
    assert peak < 2_000_000


def test_shapes_of_a_batch_are_not_all_python_objects_at_once():
    texts = pa.array([json.dumps({f"field_{k}": k for k in range(60)})] * 2000)
    tracemalloc.start()
    found = json_shape.func(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 2000 and set(map(len, found.to_pylist())) == {60}
    assert peak < 2_000_000
