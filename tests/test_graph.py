"""Graph jobs against DuckDB where SQL can state them, else a direct sequential computation."""

import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from lodestar.operators import graph as G
from lodestar.operators.graph import connected_components


def _adj(edges):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
        adj.setdefault(d, set()).add(s)
    return adj


def _bfs(adj, root):
    depth, paths, order = {root: 0}, {root: 1}, [root]
    q = deque([root])
    while q:
        v = q.popleft()
        for w in sorted(adj[v]):
            if w not in depth:
                depth[w] = depth[v] + 1
                paths[w] = 0
                order.append(w)
                q.append(w)
            if depth[w] == depth[v] + 1:
                paths[w] += paths[v]
    return depth, paths, order


def _betweenness(adj):
    score = {}
    for root in adj:
        depth, _, order = _bfs(adj, root)
        credit = {v: 1.0 for v in order}
        for v in reversed(order[1:]):
            parents = [u for u in adj[v] if depth.get(u) == depth[v] - 1]
            for u in parents:
                credit[u] += credit[v] / len(parents)
                e = tuple(sorted((u, v)))
                score[e] = score.get(e, 0) + credit[v] / len(parents) / 2
    return score


def _components(adj, nodes):
    seen, out = set(), []
    for v in sorted(nodes):
        if v in seen:
            continue
        comp = {v}
        q = deque([v])
        while q:
            x = q.popleft()
            for w in adj.get(x, ()):
                if w not in comp:
                    comp.add(w)
                    q.append(w)
        seen |= comp
        out.append(comp)
    return out


def _q(parts, orig, m):
    return sum(sum(1 for v in p for w in orig[v] if w in p) / 2 / m - (sum(len(orig[v]) for v in p) / 2 / m) ** 2
               for p in parts)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def _girvan_newman(edges):
    orig = _adj(edges)
    m = len(edges)
    adj = {v: set(n) for v, n in orig.items()}
    best_parts = _components(adj, orig)
    best = _q(best_parts, orig, m)
    while any(adj.values()):
        bet = _betweenness(adj)
        (s, d), _ = max(bet.items(), key=lambda kv: (round(kv[1], 9), -kv[0][0], -kv[0][1]))
        adj[s].discard(d)
        adj[d].discard(s)
        parts = _components(adj, orig)
        q = _q(parts, orig, m)
        if q > best + 1e-12:
            best, best_parts = q, parts
    return best, sorted((sorted(p) for p in best_parts), key=lambda p: (-len(p), p[0]))


def test_prefix_filter_keeps_every_qualifying_pair(spark):
    # a hot item shared by everyone plus planted overlaps; compare with the plain self-join
    rows = [(u, 0) for u in range(30)]
    rows += [(u, i) for u in (1, 2, 3) for i in range(1, 8)]
    rows += [(4, i) for i in range(1, 7)] + [(5, i) for i in range(100, 120)] + [(6, i) for i in range(100, 106)]
    df = spark.createDataFrame(rows, "n long, i long")
    got = {(r.src, r.dst, r.shared) for r in G.cooccurrence_edges(df, "n", "i", 7).collect()}
    by = {}
    for n, i in set(rows):
        by.setdefault(n, set()).add(i)
    want = {(a, b, len(by[a] & by[b])) for a in by for b in by if a < b and len(by[a] & by[b]) >= 7}
    assert got == want and got


def _shared_counts(rows, least):
    """(smaller node, larger node, shared items) by comparing every two nodes; nulls link nothing."""
    by = {}
    for n, i in rows:
        if n is not None and i is not None:
            by.setdefault(n, set()).add(i)
    return {(a, b, len(by[a] & by[b])) for a in by for b in by if a < b and len(by[a] & by[b]) >= least}


@pytest.mark.parametrize("least", [1, 2, 3, 7])
def test_cooccurrence_with_nulls_and_repeated_rows(spark, least):
    rng = random.Random(least)
    rows = [(n, min(int(rng.expovariate(0.08)), 60)) for n in range(40) for _ in range(rng.choice((3, 9, 40)))]
    rows += rows[:200] + [(None, i) for i in range(20)] + [(n, None) for n in range(20)] + [(None, None)]
    got = [tuple(r) for r in G.cooccurrence_edges(spark.createDataFrame(rows, "n long, i long"), "n", "i", least).collect()]
    assert len(got) == len(set(got)) and set(got) == _shared_counts(rows, least) and got
    assert G.cooccurrence_edges(spark.createDataFrame([], "n long, i long"), "n", "i", least).count() == 0


def _executed(df):
    """(kind, node) of every step that Spark has run for ``df``; reused exchanges end a branch."""
    df.collect()
    plans = [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        yield kind, plan
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        plans += [plan.children().apply(k) for k in range(plan.children().size())]


def _largest_join(df):
    """Most rows that one join of the executed plan has put out."""
    return max(plan.metrics().apply("numOutputRows").value() for kind, plan in _executed(df) if kind.endswith("JoinExec"))


def test_cooccurrence_does_not_compare_whole_item_lists(spark):
    # 30 nodes with 400 items each; every two nodes share one rare item and nothing else
    rows = [(n, 1000 * n + k) for n in range(1, 31) for k in range(371)]
    rows += [(n, -100 * min(n, m) - max(n, m)) for n in range(1, 31) for m in range(1, 31) if n != m]
    edges = G.cooccurrence_edges(spark.createDataFrame(rows, "n long, i long"), "n", "i", 7)
    assert _largest_join(edges) <= len(rows)
    assert edges.count() == 0


def test_cooccurrence_looks_up_no_pair_with_one_rare_item_in_common(spark):
    rows = [(n, 100 * min(n, m) + max(n, m)) for n in range(30) for m in range(30) if n != m]
    edges = G.cooccurrence_edges(spark.createDataFrame(rows, "n long, i long"), "n", "i", 7)
    assert _largest_join(edges) <= len(rows)
    assert edges.count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 700)]
    star = [(1000, k) for k in range(1001, 1400)]
    edges = spark.createDataFrame(path + star, "src long, dst long")
    vertices = spark.createDataFrame([(v,) for v in [*range(100, 701), *range(1000, 1400), 5]], "vertex long")
    got = {r["vertex"]: r["component"] for r in connected_components(edges, vertices).collect()}
    assert got == {**{v: 100 for v in range(100, 701)}, **{v: 1000 for v in range(1000, 1400)}, 5: 5}


def test_components_without_edges(spark):
    edges = spark.createDataFrame([], "src long, dst long")
    vertices = spark.createDataFrame([(3,), (3,)], "vertex long")
    assert [tuple(r) for r in connected_components(edges, vertices).collect()] == [(3, 3)]
