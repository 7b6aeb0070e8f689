"""Landed API payloads: JSON text, sometimes written as a Python literal instead.

Strict JSON is recognised in the JVM (``try_parse_json``). Only the rest,
typically a percent or two of responses, crosses into Python, where an
Arrow-batched UDF re-writes a Python literal (single quotes, ``True``,
``False``, ``None``) as JSON with ``ast.literal_eval``. Nothing is evaluated.
"""

from __future__ import annotations

import ast
import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _literal_to_json(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        return json.dumps(json.loads(text), ensure_ascii=False)  # such as an object that repeats a key
    except (ValueError, RecursionError):
        pass
    try:
        return json.dumps(ast.literal_eval(text), ensure_ascii=False)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None


@F.arrow_udf(T.StringType())
def python_literal_to_json(texts: pa.Array) -> pa.Array:
    """Python literal text → JSON text; NULL when it is not a plain literal. Texts are converted one at a time."""
    return pa.array((_literal_to_json(t.as_py()) for t in texts), pa.string())


def is_strict_json(col: Column | str) -> Column:
    """True when the text parses as strict JSON."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_parse_json(c).isNotNull()


def with_json_text(df: DataFrame, col: str, out: str = "json_text") -> DataFrame:
    """Adds ``out``: ``col`` itself when it is JSON, its JSON rewrite when it is a Python literal, else NULL.

    The two branches read the same input; only the non-JSON branch runs Python.
    """
    ok = is_strict_json(col)
    strict = df.filter(ok).withColumn(out, F.col(col))
    other = df.filter(~ok | ok.isNull()).withColumn(out, python_literal_to_json(F.col(col)))
    return strict.unionByName(other)


def quarantine_bad_rows(df: DataFrame, col: str, schema: T.StructType | str,
                        keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(parsed, quarantined): rows whose ``col`` parses (JSON or Python literal) with ``parsed`` added,
    and the others with their keys, raw text and a reason, for a retry table."""
    with_text = with_json_text(df, col).withColumn("parsed", F.from_json("json_text", schema))
    bad = F.col("json_text").isNull() | F.col("parsed").isNull()
    good = with_text.filter(~bad).drop("json_text")
    quarantined = with_text.filter(bad).select(*keys, F.col(col).alias("raw_text"),
                                                F.lit("unreadable").alias("reason"))
    return good, quarantined
