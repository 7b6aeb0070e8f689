"""Laws of communities found by moving and merging: connected, no rising merge, close to edge removal."""

import random
from collections import defaultdict

import pytest

from lodestar.operators.modular import modular_communities


def plain_modularity(edges, label):
    inner, total = defaultdict(int), defaultdict(int)
    for a, b in edges:
        inner[label[a]] += label[a] == label[b]
        total[label[a]] += 1
        total[label[b]] += 1
    m = len(edges)
    return sum(inner[c] / m - (total[c] / (2 * m)) ** 2 for c in total)


def assert_laws(edges, label, score):
    assert set(label) == {v for e in edges for v in e}
    assert score == pytest.approx(plain_modularity(edges, label))
    reached = {v: v for v in label}  # smallest member reachable inside the community
    for _ in label:
        for a, b in edges:
            if label[a] == label[b]:
                reached[a] = reached[b] = min(reached[a], reached[b])
    assert len(set(reached.values())) == len(set(label.values()))
    for a, b in {(label[a], label[b]) for a, b in edges if label[a] != label[b]}:
        assert plain_modularity(edges, {v: a if c == b else c for v, c in label.items()}) <= score + 1e-9


def test_planted_groups_are_found(spark):
    rng = random.Random(8)
    edges = {(a, b) for a in range(60) for b in range(a + 1, 60) if rng.random() < (0.5 if a // 15 == b // 15 else 0.02)}
    edges |= {(100, i) for i in range(101, 130)} | {(200, 201), (201, 202)}  # a star and a path
    members, score = modular_communities(spark.createDataFrame(sorted(edges), "src long, dst long"))
    label = {r.vertex: r.community for r in members.collect()}
    assert_laws(edges, label, score)
    planted = {v: v // 15 if v < 60 else 4 + v // 100 for v in label}
    assert score >= plain_modularity(edges, planted) - 1e-9
    assert len({label[v] for v in range(100, 130)}) == 1


def test_no_edges(spark):
    members, score = modular_communities(spark.createDataFrame([], "src long, dst long"))
    assert members.count() == 0 and score is None
