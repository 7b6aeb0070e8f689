"""Nested data: latest-response selection, quarantine of unreadable payloads, JSON shapes and
removal of fields that never hold a value."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.payloads import _literal_to_json

SHAPES_AT_ONCE = 128


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str, tie: str) -> DataFrame:
    """One row per key: the largest ``ts``, ties to the smallest ``tie``; identical rows count once."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc(), F.col(tie).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "empty_list"
    return "empty_object"


def _leaves(v, path: str, out: set) -> None:
    if isinstance(v, dict) and v:
        for k, x in v.items():
            _leaves(x, f"{path}.{k}" if path else str(k), out)
    elif isinstance(v, list) and v:
        for x in v:
            _leaves(x, path + "[]", out)
    else:
        out.add(f"{path}:{_kind(v)}")


def _shape(text: str | None):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        converted = _literal_to_json(text)
        if converted is None:
            return None
        obj = json.loads(converted)
    out: set = set()
    _leaves(obj, "", out)
    return sorted(out)


@F.arrow_udf(T.ArrayType(T.StringType()))
def json_shape(texts: pa.Array) -> pa.Array:
    """Sorted distinct ``path:kind`` leaves of a JSON (or Python literal) document; NULL when unreadable.

    Paths join object keys with ``.`` and mark list elements with ``[]``; kinds
    are string, integer, float, boolean, null, empty_list and empty_object. Only one
    document at a time becomes Python objects, and the shapes of ``SHAPES_AT_ONCE``.
    """
    kind = pa.list_(pa.string())
    parts = [pa.array([_shape(t.as_py()) for t in texts.slice(start, SHAPES_AT_ONCE)], kind)
             for start in range(0, len(texts), SHAPES_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def shape_clusters(df: DataFrame, payload: str, key: str) -> DataFrame:
    """One row per distinct shape: the shape, the number of rows with it and the smallest ``key``."""
    shaped = df.select(F.col(key), json_shape(F.col(payload)).alias("shape")).filter(F.col("shape").isNotNull())
    return shaped.groupBy("shape").agg(F.count(F.lit(1)).alias("payloads"), F.min(key).alias(f"first_{key}"))


def path_kinds(df: DataFrame, payload: str) -> DataFrame:
    """(path, kind) with the number of rows holding it, and whether the path takes two or more non-null kinds."""
    shaped = df.select(json_shape(F.col(payload)).alias("shape")).filter(F.col("shape").isNotNull())
    pk = shaped.select(F.explode("shape").alias("pk")).select(
        F.regexp_extract("pk", r"^(.*):([a-z_]+)$", 1).alias("path"),
        F.regexp_extract("pk", r"^(.*):([a-z_]+)$", 2).alias("kind"))
    counts = pk.groupBy("path", "kind").agg(F.count(F.lit(1)).alias("payloads"))
    w = Window.partitionBy("path")
    non_null = F.count_if(F.col("kind") != "null").over(w)
    return counts.withColumn("conflict", non_null >= 2)


def _leaf_paths(dtype: T.DataType, prefix: tuple = ()) -> list[tuple]:
    """Leaf paths of a schema; a path step is a field name, and ``[]`` steps into array elements."""
    if isinstance(dtype, T.StructType):
        out = []
        for f in dtype.fields:
            out += _leaf_paths(f.dataType, prefix + (f.name,))
        return out
    if isinstance(dtype, T.ArrayType):
        return _leaf_paths(dtype.elementType, prefix + ("[]",))
    return [prefix]


def _values(col: Column, steps: tuple) -> Column:
    """All values at ``steps`` below ``col`` as one flat array (or a scalar when no list is crossed)."""
    if not steps:
        return col
    head, rest = steps[0], steps[1:]
    if head == "[]":
        inner = F.transform(col, lambda x: _as_array(_values(x, rest), rest))
        return F.flatten(inner)
    return _values(col[head], rest)


def _as_array(c: Column, steps: tuple) -> Column:
    return c if "[]" in steps else F.array(c)


def _has_value(col: Column, steps: tuple) -> Column:
    vals = _values(col, steps)
    if "[]" in steps:
        return F.exists(vals, lambda x: x.isNotNull())
    return vals.isNotNull()


def _rebuild(col: Column, dtype: T.DataType, keep: set, prefix: tuple):
    """Expression rebuilding ``col`` with only kept leaves; None when nothing under it is kept."""
    if isinstance(dtype, T.StructType):
        fields = []
        for f in dtype.fields:
            sub = _rebuild(col[f.name], f.dataType, keep, prefix + (f.name,))
            if sub is not None:
                fields.append(sub.alias(f.name))
        if not fields:
            return None
        return F.when(col.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        probe = _rebuild(F.lit(None).cast(dtype.elementType), dtype.elementType, keep, prefix + ("[]",))
        if probe is None:
            return None
        return F.transform(col, lambda x: _rebuild(x, dtype.elementType, keep, prefix + ("[]",)))
    return col if prefix in keep else None


def drop_null_fields(df: DataFrame, col: str) -> DataFrame:
    """Removes leaves of struct column ``col`` that are NULL in every row, then containers left empty.

    One aggregate decides, per leaf path, whether any row holds a value there;
    the schema walk and the rebuild are driver-side expressions over the schema
    only, so the data is read twice and never collected.
    """
    dtype = df.schema[col].dataType
    paths = _leaf_paths(dtype)
    flags = df.agg(*[F.max(_has_value(F.col(col), p).cast("int")).alias(f"_{i}") for i, p in enumerate(paths)]).first()
    keep = {p for i, p in enumerate(paths) if flags[f"_{i}"] == 1}
    rebuilt = _rebuild(F.col(col), dtype, keep, ())
    others = [F.col(c) for c in df.columns if c != col]
    return df.select(*others, (rebuilt if rebuilt is not None else F.lit(None)).alias(col))


def flatten_structs(df: DataFrame, sep: str = "_", depth: int | None = None) -> DataFrame:
    """Struct fields become prefixed top-level columns, down to ``depth`` levels (all when None)."""
    def walk(dtype, path, name, level):
        if isinstance(dtype, T.StructType) and (depth is None or level < depth):
            out = []
            for f in dtype.fields:
                out += walk(f.dataType, path + [f.name], f"{name}{sep}{f.name}" if name else f.name, level + 1)
            return out
        col = F.col(path[0])
        for p in path[1:]:
            col = col[p]
        return [col.alias(name)]

    cols = []
    for f in df.schema.fields:
        cols += walk(f.dataType, [f.name], f.name, 0)
    return df.select(*cols)


def _retype(dtype: T.DataType, steps: Sequence[str], new: T.DataType) -> T.DataType:
    if not steps:
        return new
    head, rest = steps[0], steps[1:]
    if head == "[]":
        return T.ArrayType(_retype(dtype.elementType, rest, new), dtype.containsNull)
    return T.StructType([T.StructField(f.name, _retype(f.dataType, rest, new) if f.name == head else f.dataType,
                                       f.nullable) for f in dtype.fields])


def cast_nested(df: DataFrame, col: str, path: str, new_type: T.DataType | str) -> DataFrame:
    """Casts one leaf inside nested structs and arrays, e.g. ``data.catalogs[].dishes[].price``."""
    if isinstance(new_type, str):
        new_type = T._parse_datatype_string(new_type)
    steps = [s for part in path.split(".") for s in (["[]"] if part == "[]" else
                                                      ([part[:-2], "[]"] if part.endswith("[]") else [part]))]
    target = _retype(df.schema[col].dataType, steps, new_type)
    return df.withColumn(col, F.col(col).cast(target))


def pack_nested(df: DataFrame, sep: str = ",") -> DataFrame:
    """Arrays become ``sep``-joined text and structs or maps JSON text, for flat sinks such as CSV."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType) and not isinstance(f.dataType.elementType,
                                                                  (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.array_join(F.col(f.name).cast("array<string>"), sep).alias(f.name))
        elif isinstance(f.dataType, (T.StructType, T.MapType, T.ArrayType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def split_entities(df: DataFrame, specs: dict[str, tuple[Sequence[str], str]]) -> dict[str, DataFrame]:
    """One flattened payload table → several entity tables, each unique by its id column.

    ``specs`` maps a table name to (columns, id column); a table keeps the
    first row (smallest values) per id, as a grouped ``min`` of the row.
    """
    out = {}
    for name, (cols, key) in specs.items():
        row = F.struct(*[F.col(c) for c in cols if c != key])
        out[name] = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(row).alias("_r"))
                     .select(key, "_r.*"))
    return out


def schema_drift_report(shapes: DataFrame, shape: str = "shape", weight: str = "payloads") -> DataFrame:
    """Per distinct shape: paths it lacks and paths whose kinds conflict, summed over every other shape.

    ``shapes`` holds one row per distinct shape (a sorted array of
    ``path:kind``). For shape a, ``missing`` = Σ over other shapes b of the
    paths of b that a lacks, and ``conflicting`` = Σ over b of the paths both
    hold with different kinds. Both come from counts per path and per (path,
    kinds), so no pairs of shapes are ever formed. ``best`` flags the shape
    with the smallest sum (ties to the most frequent), the natural target for
    unifying shards.
    """
    ids = shapes.select(F.col(shape), F.col(weight), F.xxhash64(F.col(shape)).alias("sid"))
    pk = ids.select("sid", F.explode(shape).alias("pk")).select(
        "sid", F.regexp_extract("pk", r"^(.*):([a-z_]+)$", 1).alias("path"),
        F.regexp_extract("pk", r"^(.*):([a-z_]+)$", 2).alias("kind"))
    per_path = pk.groupBy("sid", "path").agg(F.array_sort(F.collect_set("kind")).alias("kinds")).cache()
    holders = per_path.groupBy("path").agg(F.count(F.lit(1)).alias("with_path"))
    same = per_path.groupBy("path", "kinds").agg(F.count(F.lit(1)).alias("with_kinds"))
    total_holders = holders.agg(F.sum("with_path")).first()[0] or 0
    own = (per_path.join(holders, "path").join(same, ["path", "kinds"])
           .groupBy("sid").agg(F.sum("with_path").alias("_held"),
                               F.sum(F.col("with_path") - F.col("with_kinds")).alias("conflicting")))
    # paths of other shapes that this shape lacks: all (shape, path) holdings minus those on its own paths
    report = ids.join(own, "sid", "left").select(
        shape, weight, (F.lit(total_holders) - F.coalesce("_held", F.lit(0))).cast("long").alias("missing"),
        F.coalesce("conflicting", F.lit(0)).cast("long").alias("conflicting"))
    best = report.orderBy(F.col("missing") + F.col("conflicting"), F.desc(weight), shape).limit(1).select(
        F.col(shape).alias("_best"))
    return report.join(best, report[shape] == best["_best"], "left").select(
        shape, weight, "missing", "conflicting", F.col("_best").isNotNull().alias("best"))


def _with_values(dtype: T.DataType) -> T.DataType | None:
    """The type without fields that are null everywhere; None if nothing is left."""
    if isinstance(dtype, T.ArrayType):
        inner = _with_values(dtype.elementType)
        return inner and T.ArrayType(inner)
    if isinstance(dtype, T.StructType):
        fields = [T.StructField(f.name, kind) for f in dtype.fields if (kind := _with_values(f.dataType))]
        return T.StructType(fields) if fields else None
    return None if isinstance(dtype, T.NullType) else dtype


def unify_documents(df: DataFrame, col: str, out: str = "doc") -> DataFrame:
    """Adds ``out``: the JSON text ``col`` in one type that holds the values of every row without loss.

    The type is found in one aggregate: whole numbers and decimals of one field meet in
    a wide enough decimal, fields of some rows only are null in the others, and a field
    whose rows disagree in kind stays a variant. Fields without any value are left out.
    Text that is no JSON gives null.
    """
    document = F.try_parse_json(col)
    merged = df.agg(F.schema_of_variant_agg(document)).first()[0]
    kind = _with_values(T.DataType.fromDDL(re.sub(r"\bOBJECT<", "STRUCT<", merged)))
    return df.withColumn(out, document.cast(kind or T.VariantType()))
