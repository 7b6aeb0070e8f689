"""Targets against a plain water-filling, and what the mix takes against the targets."""

import random

from pyspark.sql import functions as F

from lodestar.llm import mixing


def plain_targets(sizes, weights, total, passes=2.0):
    capped = set()
    while True:
        left = total - sum(passes * sizes[s] for s in capped)
        free = sum(w for s, w in weights.items() if s not in capped)
        target = {s: passes * sizes[s] if s in capped else left * w / free for s, w in weights.items()}
        over = {s for s in target if target[s] > passes * sizes[s] + 1e-9}
        if not over:
            return target
        capped |= over


def test_targets_and_draw(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["ä", "b", "b", "b", "B", "", None]), rng.randrange(200)) for i in range(800)]
    rows += [(3, "b", 50), (3, "b", 50), (None, "b", 10), (900, "z", 7), (901, "empty", 0)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, words long, target string")
    got = mixing.mix_sources(df, F.col("words")).collect()
    again = mixing.mix_sources(df.repartition(7), F.col("words")).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == len(rows)
    sizes = {}
    for _, source, words in rows:
        sizes[source] = sizes.get(source, 0) + words
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = plain_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    for source in order:
        own = [r for r in got if r["source"] == source]
        assert abs(own[0]["target"] - want[source]) < 1e-6 * max(1, want[source]), source
        assert abs(sum(r["copies"] * r["size"] for r in own) - want[source]) <= 100, source
        assert all(0 <= r["copies"] <= 2 for r in own)


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, source string, words long")
    assert mixing.mix_sources(df, F.col("words")).count() == 0
