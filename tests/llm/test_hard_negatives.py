"""Positives and negatives against a comparison of all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from lodestar.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string"


def plain(rows):
    usable = [(i, [math.floor(256 * x) for x in v], y) for i, v, y, _ in rows
              if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, va, ya in usable:
        if a % 10:
            continue
        ranked = sorted((-sum(p * q for p, q in zip(va, v)), i, y) for i, v, y in usable if i != a)
        for positive, p, _ in [r for r in ranked if r[2] == ya][:5]:
            fit = [(n, i) for n, i, y in ranked if y != ya and 50 * -positive <= 100 * -n <= 95 * -positive][:3]
            out += [(a, p, rank + 1, i, -positive, -n) for rank, (n, i) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes, query_block", [(1 << 24, 1 << 16), (4 * 8 * 40, 7)])
def test_matches_comparison_of_all_rows(spark, monkeypatch, shard_bytes, query_block):
    monkeypatch.setattr(hard_negatives, "SAMPLE", 60)
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [float(round(c + rng.gauss(0, 0.4), 2)) for c in rng.choice(centres)], rng.randrange(3), "x") for i in range(400)]
    rows = [(i, [round(x * 8) / 8 for x in v], y, t) for i, v, y, t in rows]  # eighths are exact in single precision
    rows += [(i, rows[3][1], 1, "copy") for i in range(400, 600)]
    rows += [(600, None, 1, "x"), (610, [1.0, None], 1, "x"), (620, [math.nan] * 8, 1, "x"), (630, [math.inf] * 8, 1, "x"),
             (640, rows[5][1], None, "x"), (650, [0.0] * 8, 1, "x"), (660, rows[9][1], 9, "x"), (670, [1.5, -0.5], 1, "x"),
             (None, rows[9][1], 1, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0, ways=5, shard_bytes=shard_bytes,
                                             query_block=query_block)
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_tree_finds_what_a_full_comparison_finds():
    """A deep tree, so that most subtrees are skipped."""
    np = hard_negatives.np
    rng = np.random.default_rng(2)
    x = np.floor(256 * (rng.normal(size=(12, 4)).repeat(150, 0) + rng.normal(size=(1800, 4)) / 20))
    keys, labels, longest = np.arange(1800), np.arange(1800) % 2, float((x * x).sum(1).max())
    low, high = np.full((50, 1), 20_000.0), np.full((50, 1), 60_000.0)
    work = hard_negatives.Search(x, labels, keys, x[:50], labels[:50], keys[:50], low, high, 3, False, longest)
    work.visit(hard_negatives.build_tree(hard_negatives.lengthen(x, longest), keys, 4, 20), np.arange(50))
    for a in range(50):
        scores = x @ x[a]
        fit = [(-scores[i], i) for i in keys if labels[i] != labels[a] and 20_000 <= scores[i] <= 60_000]
        assert [r for r in work.row[a, 0].tolist() if r >= 0] == [i for _, i in sorted(fit)[:3]]


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 10 == 0).collect() == []
    one = spark.createDataFrame([(10, [1.0], 1, "x")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(one, F.col("vec_id") % 10 == 0).collect() == []
