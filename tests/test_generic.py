"""Generic readers, writers and operators on small made-up inputs."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.text import (concat_fields, embedded_number, reporting_calendar, tokens_after_marker)
from lodestar.operators.nested import cast_nested, flatten_structs, pack_nested
from lodestar.operators.relational import (apply_corrections, except_keys, intersect_keys, reshape_columns,
                                           sample_rows, union_distinct)


def _tmp():
    return tempfile.mkdtemp(prefix="lodestar-test-")


def test_relational_helpers(spark):
    a = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id long, name string, x_tmp long")
    assert reshape_columns(a, drop_regex="_tmp$", rename={"name": "label"}, prefix="p_").columns == ["p_id", "p_label"]
    assert sample_rows(spark.range(100), 7, "id").count() == 7
    assert sorted(r.id for r in sample_rows(spark.range(100), 7, "id").collect()) == \
        sorted(r.id for r in sample_rows(spark.range(100).repartition(5), 7, "id").collect())
    b = spark.createDataFrame([(2, "B", 0), (3, "c", 0)], "id long, name string, x_tmp long")
    u = {r.id: r.name for r in union_distinct([a, b], ["id"]).collect()}
    assert u == {1: "a", 2: "b", 3: "c"}
    assert [r.id for r in intersect_keys(a, b, ["id"]).collect()] == [2]
    assert [r.id for r in except_keys(a, b, ["id"]).collect()] == [1]
    fixed = {r.id: r.name for r in apply_corrections(a, b.filter("id = 2"), "id").collect()}
    assert fixed == {1: "a", 2: "B"}


def test_text_functions(spark):
    df = spark.createDataFrame([("12 Nguyễn Trãi Phường 5 Quận 3", "a", None, '{"ReviewCount":42}')],
                               "s string, a string, b string, page string")
    r = df.select(tokens_after_marker("s", ["Phường"]).alias("t"), concat_fields(["a", "b"], "-").alias("c"),
                  concat_fields(["a", "a"], "-").alias("c2"), embedded_number("page", "ReviewCount").alias("n"),
                  reporting_calendar(F.lit("2024-03-01")).alias("cal")).first()
    assert r.t == "5 Quận 3" and r.c is None and r.c2 == "a-a" and r.n == 42
    assert r.cal.yesterday == dt.date(2024, 2, 29) and r.cal.is_first_of_month
    assert r.cal.previous_month_start == dt.date(2024, 2, 1) and r.cal.month_key == "202402"


def test_nested_helpers(spark):
    df = spark.createDataFrame(
        [(1, {"a": {"b": 2, "c": "x"}}, [{"p": 1}], ["u", "v"])],
        "id long, s struct<a:struct<b:long,c:string>>, arr array<struct<p:long>>, tags array<string>")
    assert flatten_structs(df).columns == ["id", "s_a_b", "s_a_c", "arr", "tags"]
    assert flatten_structs(df, depth=1).columns == ["id", "s_a", "arr", "tags"]
    cast = cast_nested(df, "arr", "[].p", "double")
    assert cast.schema["arr"].dataType.elementType["p"].dataType.typeName() == "double"
    packed = pack_nested(df).first()
    assert packed.tags == "u,v" and packed.arr == '[{"p":1}]'


def _xlsx(path, rows):
    """Writes a minimal made-up workbook: the first row is the header, strings are shared."""
    import zipfile
    strings = []

    def cell(ref, v):
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        strings.append(v)
        return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'

    sheet_rows = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate(rows))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet_rows}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")


def test_workbook_shards(spark):
    from lodestar.sources.workbooks import ingest_workbooks
    d = _tmp()
    _xlsx(os.path.join(d, "a.xlsx"), [["id", "name", "price"], [1, "Phở", 45000], [2, "Bún", 30000.5]])
    _xlsx(os.path.join(d, "b.xlsx"), [["name", "id"], ["Cơm", 3]])
    df = ingest_workbooks(spark, os.path.join(d, "*.xlsx"), T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType())]))
    got = sorted((r.id, r.name, r.price) for r in df.collect())
    assert got == [(1, "Phở", 45000.0), (2, "Bún", 30000.5), (3, "Cơm", None)]


def test_label_values_and_split_entities(spark):
    from lodestar.functions.text import label_values
    from lodestar.operators.nested import split_entities
    # made-up markup for the test
    page = '<b class="l">Vị trí</b><i class="s">7.8</i><b class="l">Giá cả</b><i class="s">6.5</i>'
    df = spark.createDataFrame([(page,)], "p string")
    m = df.select(label_values("p", r'class="l">([^<]*)<', r'class="s">([^<]*)<').alias("m")).first().m
    assert m == {"Vị trí": 7.8, "Giá cả": 6.5}
    flat = spark.createDataFrame([(1, "R", 10, "C1", 100), (1, "R", 10, "C1", 101), (1, "R", 11, "C2", 100)],
                                 "rid long, rname string, cid long, cname string, did long")
    t = split_entities(flat, {"restaurants": (["rid", "rname"], "rid"), "catalogs": (["cid", "cname", "rid"], "cid"),
                              "dishes": (["did", "cid"], "did")})
    assert t["restaurants"].count() == 1 and t["catalogs"].count() == 2
    assert {(r.did, r.cid) for r in t["dishes"].collect()} == {(100, 10), (101, 10)}


def test_first_seen_batch_and_schema_drift(spark):
    from lodestar.operators.nested import schema_drift_report
    from lodestar.operators.ordering import first_seen_batch
    items = spark.createDataFrame([(0, "a"), (1, "b"), (2, "a"), (3, "c"), (4, "d"), (5, "b"), (6, "e")],
                                  "pos long, id string")
    batches = spark.createDataFrame([(1, 2), (2, 0), (3, 3), (4, 2)], "batch int, length long")
    got = {r.id: r.batch for r in first_seen_batch(items, batches, bucket=2).collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 3, "e": 4}
    shapes = spark.createDataFrame([(["a:integer", "b:string"], 5), (["a:float", "b:string"], 1),
                                    (["b:string"], 1)], "shape array<string>, payloads long")
    got = {tuple(r.shape): (r.missing, r.conflicting, r.best) for r in schema_drift_report(shapes).collect()}
    # missing: paths of other shapes it lacks; conflicting: shared paths of other shapes with other kinds
    assert got == {("a:integer", "b:string"): (0, 1, True), ("a:float", "b:string"): (0, 1, False),
                   ("b:string",): (2, 0, False)}


def test_clean_text_and_quarantine(spark):
    from lodestar.functions.payloads import quarantine_bad_rows
    from lodestar.functions.reviews import clean_text
    df = spark.createDataFrame([("  Ngon\nquá  nhé  ",)], "t string")
    assert df.select(clean_text("t", lower=True)).first()[0] == "ngon quá nhé"
    # made-up payloads for the test: JSON, a Python literal and a truncated one
    raw = spark.createDataFrame([(1, '{"a": 1}'), (2, "{'a': 2, 'b': True}"), (3, '{"a": 3')], "k long, p string")
    good, bad = quarantine_bad_rows(raw, "p", "a long, b boolean", ["k"])
    assert sorted((r.k, r.parsed.a) for r in good.collect()) == [(1, 1), (2, 2)]
    assert [(r.k, r.reason) for r in bad.collect()] == [(3, "unreadable")]


def test_unify_shards_with_conflicting_nested_types(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from lodestar.sources.shards import shard_schemas, unify_shards
    d = _tmp()
    # two made-up shards: price is an integer in one and a double in the other; one lacks a field
    a = pa.table({"id": [1, 2], "d": [{"price": 10, "name": "a"}, {"price": 20, "name": "b"}]})
    b = pa.table({"d": [{"price": 1.5, "name": "c"}], "id": [3], "extra": ["x"]})
    pq.write_table(a, os.path.join(d, "a.parquet"))
    pq.write_table(b, os.path.join(d, "b.parquet"))
    c = pa.table({"id": [4], "d": [{"price": 7, "name": "e"}]})
    pq.write_table(c, os.path.join(d, "c.parquet"))
    paths = [os.path.join(d, f) for f in ("a.parquet", "b.parquet", "c.parquet")]
    assert shard_schemas(spark, paths).select("schema").distinct().count() == 2
    df = unify_shards(spark, paths, {"d": ("price", "double")})
    got = sorted((r.id, r.d.price, r.extra) for r in df.collect())
    assert got == [(1, 10.0, None), (2, 20.0, None), (3, 1.5, "x"), (4, 7.0, None)]
