"""Roots, proofs and checks against a direct computation in Python."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lodestar.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes, arity):
    """The top of a tree and, per leaf, the hexadecimal siblings on the way there."""
    proofs, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(s, min(s + arity, len(nodes))) for s in range(0, len(nodes), arity)]
        for run in runs:
            for n in run:
                for leaf_no in under[n]:
                    proofs[leaf_no] += "".join(nodes[m] for m in run if m != n)
        nodes, under = [sha(*(nodes[n] for n in r)) for r in runs], [sum((under[n] for n in r), []) for r in runs]
    return (nodes or [None])[0], proofs


def plain_manifest(rows, arity):
    order = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    groups = [list(g) for _, g in groupby(order, key=lambda r: r[2])]
    trees = [plain_tree([leaf(r) for r in g], arity) for g in groups]
    root, above = plain_tree([top for top, _ in trees], arity)
    return sorted((str(r[0]), leaf(r), top, root, sha(proof + upper))
                  for g, (top, proofs), upper in zip(groups, trees, above) for r, proof in zip(g, proofs))


ROWS = ([(i, "s", "en", i, f"text {i}") for i in range(13)] + [(i, None, "é", None, "") for i in range(20, 25)]
        + [(30, "s", None, 1, None), (31, "s", "de", 1, "ü" * 5000), (31, "s", "de", 2, "same id"),
           (31, "s", "de", 2, "same id"), (None, "s", "de", 2, "no id")])


@pytest.mark.parametrize("rows, arity", [(ROWS, 2), (ROWS, 3), (ROWS[:1], 2), ([], 2)])
def test_manifest_matches_direct_computation(spark, rows, arity):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("extra", F.lit(1))
    leaves = docs.select("doc_id", "lang", "extra", manifest.row_digest([F.col(f) for f in manifest.FIELDS]).alias("leaf"))
    checked = manifest.check_rows(manifest.build_manifest(leaves, arity=arity), "leaf").collect()
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in checked)
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["proof_sha256"])
                  for r in checked) == plain_manifest(rows, arity)


def test_altered_rows_fail(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    fields = [F.col(f) for f in manifest.FIELDS]
    changed = [*fields[:4], F.when(F.col("doc_id") == 5, "altered").otherwise(F.col("text"))]
    rows = docs.select("doc_id", "lang", manifest.row_digest(fields).alias("leaf"),
                       manifest.row_digest(changed).alias("delivered"))
    checked = manifest.check_rows(manifest.build_manifest(rows), "delivered").collect()
    assert [r["doc_id"] for r in checked if not r["verified"]] == [5]
