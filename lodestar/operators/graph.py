"""Undirected graphs as edge DataFrames ``(src, dst)`` with ``src < dst``.

Traversals are frontier joins, one Spark job per BFS level, with lineage cut
by ``checkpoint()`` every level so long loops keep small plans and survive
executor loss. Only loop control and scalars reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lodestar.session import checkpoint_root, materialize


SALTS = 32


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def cooccurrence_edges(df: DataFrame, node: str, item: str, min_count: int = 7,
                       src: str = "src", dst: str = "dst") -> DataFrame:
    """Pairs of nodes sharing at least ``min_count`` distinct items, with the shared count.

    Exact prefix filtering: items are ordered rarest first, and two nodes that
    share ``min_count`` items must share two outside each node's
    ``min_count - 2`` most frequent items. Candidate pairs are therefore only
    generated from those rarer prefix items, so a very popular item never
    produces a quadratic pair blow-up, and one chance item in common makes no
    candidate. Of the two nodes, take the one whose frequent items begin earlier
    in that order: an item both share is either in both prefixes or among that
    node's frequent items. A candidate is therefore counted with
    ``min_count - 2`` lookups, however many items its nodes have.
    Nodes with fewer than ``min_count`` items are dropped first.
    """
    rare = min(2, min_count)
    top = min_count - rare
    # nulls link nothing; dropped here, every use below has the same filters, and Spark reads ``df`` once for all
    pairs = (df.select(F.col(node).alias("n"), F.col(item).alias("i"))
             .filter(F.col("n").isNotNull() & F.col("i").isNotNull()).distinct())
    freq = pairs.groupBy("i").agg(F.count(F.lit(1)).alias("f"))
    deg = pairs.groupBy("n").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") >= min_count)
    p = pairs.join(deg.select("n"), "n").join(freq, "i")
    # each node's ``top`` most frequent items, found per (node, salt) first so that a very active
    # node is spread over SALTS tasks, then per node over at most top * SALTS candidates
    order = [F.col("f").desc(), F.col("i").desc()]
    salted = p.withColumn("_s", F.pmod(F.xxhash64("i"), F.lit(SALTS)))
    local = (salted.withColumn("_r", F.row_number().over(Window.partitionBy("n", "_s").orderBy(*order)))
             .filter(F.col("_r") <= top).select("n", "i", "f"))
    frequent = (local.withColumn("_r", F.row_number().over(Window.partitionBy("n").orderBy(*order)))
                .filter(F.col("_r") <= top))
    # where a node's frequent items begin; without any (min_count 1 or 2) all its items are prefix
    begin = frequent.filter(F.col("_r") == top).select("n", F.struct("f", "i").alias("begin"))
    prefix = (p.join(begin, "n", "left").filter(F.col("begin").isNull() | (F.struct("f", "i") < F.col("begin")))
              .select("n", "i", "begin"))
    a, b = prefix.alias("a"), prefix.alias("b")
    cands = (a.join(b, F.col("a.i") == F.col("b.i"))
             .filter(F.struct("a.begin", "a.n") < F.struct("b.begin", "b.n"))
             .groupBy(F.col("a.n").alias("x"), F.col("b.n").alias("y")).agg(F.count(F.lit(1)).alias("rare"))
             .filter(F.col("rare") >= rare))
    looked_up = (cands.join(frequent.select(F.col("n").alias("x"), "i"), "x", "left")
                 .join(pairs.select(F.col("n").alias("y"), "i", F.lit(1).alias("hit")), ["y", "i"], "left"))
    return (looked_up.groupBy("x", "y").agg((F.max("rare") + F.count("hit")).alias("shared"))
            .filter(F.col("shared") >= min_count)
            .select(F.least("x", "y").alias(src), F.greatest("x", "y").alias(dst), "shared"))


def both_directions(edges: DataFrame) -> DataFrame:
    """(src, dst) and (dst, src) for every undirected edge."""
    e = edges.select("src", "dst")
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def adjacency(edges: DataFrame) -> DataFrame:
    """Sorted neighbour list and degree of every vertex with an edge."""
    return (both_directions(edges).groupBy(F.col("src").alias("user_id"))
            .agg(F.array_sort(F.collect_list("dst")).alias("neighbors"))
            .select("user_id", F.size("neighbors").cast("int").alias("degree"), "neighbors"))


def edge_vertices(edges: DataFrame) -> DataFrame:
    return both_directions(edges).select(F.col("src").alias("vertex")).distinct()


def shortest_path_counts(edges: DataFrame) -> DataFrame:
    """(root, vertex, depth, paths) for every vertex reachable from every root, by levelled BFS joins."""
    adj = _cut(both_directions(edges))
    roots = edge_vertices(edges)
    frontier = _cut(roots.select(F.col("vertex").alias("root"), "vertex", F.lit(0).alias("depth"),
                                 F.lit(1).cast("long").alias("paths")))
    levels, before = [frontier], frontier
    while True:
        step = (frontier.join(adj, frontier["vertex"] == adj["src"])
                .groupBy("root", F.col("dst").alias("vertex")).agg(F.sum("paths").alias("paths")))
        # a neighbour of the last level lies on it, on the one before or on the next
        last = frontier.select("root", "vertex").unionByName(before.select("root", "vertex"))
        nxt = _cut(step.join(last, ["root", "vertex"], "left_anti")
                   .select("root", "vertex", F.lit(len(levels)).alias("depth"), "paths"))
        if not nxt.take(1):
            break
        before, frontier = frontier, nxt
        levels.append(nxt)
    visited = reduce(DataFrame.unionByName, levels)
    return visited.select("root", "vertex", F.col("depth").cast("int"), F.col("paths").cast("long"))


def edge_betweenness(edges: DataFrame, split: str = "equal", bfs: DataFrame | None = None) -> DataFrame:
    """Betweenness of every edge: credit passed from the deepest BFS level up to each root, summed, halved.

    ``split='equal'`` gives each parent an equal share of a vertex's credit;
    ``split='paths'`` shares it in proportion to the parents' shortest-path
    counts (Brandes' rule).
    """
    bfs = _cut(bfs if bfs is not None else shortest_path_counts(edges))
    adj = both_directions(edges)
    c, p = bfs.alias("c"), bfs.alias("p")
    parent_edges = _cut(
        c.join(adj, F.col("c.vertex") == adj["src"])
        .join(p, (F.col("p.root") == F.col("c.root")) & (F.col("p.vertex") == adj["dst"]) &
              (F.col("p.depth") == F.col("c.depth") - 1))
        .select(F.col("c.root").alias("root"), F.col("c.vertex").alias("child"), F.col("p.vertex").alias("parent"),
                F.col("c.depth").alias("depth"), F.col("c.paths").alias("child_paths"),
                F.col("p.paths").alias("parent_paths")))
    if split == "equal":
        parent_edges = parent_edges.withColumn(
            "weight", 1.0 / F.count(F.lit(1)).over(Window.partitionBy("root", "child")))
    else:
        parent_edges = parent_edges.withColumn("weight", F.col("parent_paths") / F.col("child_paths"))
    parent_edges = _cut(parent_edges)
    max_depth = bfs.agg(F.max("depth")).first()[0] or 0
    incoming = None
    shares = []
    for d in range(max_depth, 0, -1):
        level = bfs.filter(F.col("depth") == d).select("root", F.col("vertex").alias("child"))
        if incoming is not None:
            level = level.join(incoming, ["root", "child"], "left")
            credit = F.lit(1.0) + F.coalesce(F.col("inflow"), F.lit(0.0))
        else:
            credit = F.lit(1.0)
        level = level.select("root", "child", credit.alias("credit"))
        out = _cut(parent_edges.filter(F.col("depth") == d).join(level, ["root", "child"])
                   .select("root", "child", "parent", (F.col("credit") * F.col("weight")).alias("share")))
        shares.append(out)
        incoming = out.groupBy("root", F.col("parent").alias("child")).agg(F.sum("share").alias("inflow"))
    if not shares:
        return edges.select("src", "dst", F.lit(0.0).alias("betweenness"))
    allshares = shares[0]
    for s in shares[1:]:
        allshares = allshares.unionByName(s)
    per_edge = (allshares.select(F.least("child", "parent").alias("src"), F.greatest("child", "parent").alias("dst"),
                                 "share")
                .groupBy("src", "dst").agg((F.sum("share") / 2).alias("betweenness")))
    return edges.select("src", "dst").join(per_edge, ["src", "dst"], "left").select(
        "src", "dst", F.coalesce("betweenness", F.lit(0.0)).alias("betweenness"))


def connected_components(edges: DataFrame, vertices: DataFrame, vertex: str = "vertex") -> DataFrame:
    """(vertex, component): the smallest vertex id of each connected component, isolated vertices included.

    Alternates two kinds of star contraction until every vertex points straight
    at its component's smallest id. Long paths shrink by a constant factor per
    round, so the number of rounds grows with the logarithm of the vertex count,
    not with the diameter. Each half round is an aggregate and a join, which
    adaptive execution can split when one vertex has very many edges.
    """
    e = materialize(edges.filter(F.col("src") != F.col("dst"))
                    .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct(),
                    "components")
    while True:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .filter("u != v").distinct())
        large = materialize(large, "components")
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        e = materialize(small, "components")
        parents = e.groupBy("u").agg(F.count(F.lit(1)).alias("k"), F.min("v").alias("p"))
        open_ends = parents.filter("k > 1").select("u").unionByName(
            parents.select("u").join(e.select(F.col("v").alias("u")), "u", "left_semi"))
        if not open_ends.take(1):
            break
    return (vertices.select(F.col(vertex)).distinct()
            .join(e.select(F.col("u").alias(vertex), F.col("v").alias("_c")), vertex, "left")
            .select(vertex, F.coalesce("_c", vertex).alias("component")))


def modularity(edges: DataFrame, membership: DataFrame, total_edges: int | None = None) -> float | None:
    """Σ over communities of (inner edges ÷ m − (degree sum ÷ 2m)²) against ``edges``.

    ``membership`` maps ``vertex`` to ``community``. ``total_edges`` defaults to the edge count.
    """
    m = total_edges if total_edges is not None else edges.count()
    if not m:
        return None
    mem = membership.select("vertex", "community")
    inner = (edges.join(mem.withColumnRenamed("vertex", "src").withColumnRenamed("community", "cs"), "src")
             .join(mem.withColumnRenamed("vertex", "dst").withColumnRenamed("community", "cd"), "dst")
             .filter(F.col("cs") == F.col("cd")).groupBy(F.col("cs").alias("community"))
             .agg(F.count(F.lit(1)).alias("inner")))
    degree = (both_directions(edges).groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("deg"))
              .join(mem, "vertex").groupBy("community").agg(F.sum("deg").alias("dsum")))
    q = degree.join(inner, "community", "left").agg(F.sum(
        F.coalesce("inner", F.lit(0)) / F.lit(float(m)) - F.pow(F.col("dsum") / F.lit(2.0 * m), 2))).first()[0]
    return q
