"""Communities of high modularity in graphs of any size.

Vertices move to the neighbouring community that gains most, all tasks at once and
half of the vertices at a time, for as long as modularity rises. Communities that
fell apart are split into their connected parts. Then joined communities merge in
pairs that are each other's best choice, which raises modularity by exactly the sum
of their gains, until no merge would raise it. Every step is a join and an aggregate
over edges; only counts and scores reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.graph import both_directions, connected_components, modularity
from lodestar.session import materialize


def _moves(links: DataFrame, members: DataFrame, edges: int, before: DataFrame | None = None) -> DataFrame:
    """Every vertex with the links into its own community (``inner``), and the best other one with its ``gain``."""
    totals = members.groupBy("community").agg(F.sum("degree").alias("total"))
    near = (links.join(members.select(F.col("vertex").alias("dst"), F.col("community").alias("other")), "dst")
            .groupBy(F.col("src").alias("vertex"), "other").agg(F.count(F.lit(1)).alias("k"))
            .join(totals.select(F.col("community").alias("other"), F.col("total").alias("other_total")), "other"))
    worth = F.col("k") * (2.0 * edges) - F.col("degree") * F.col("other_total")
    own = F.col("other") == F.col("community")
    found = (near.join(members, "vertex").groupBy("vertex", "community", "degree").agg(
        F.coalesce(F.sum(F.when(own, F.col("k"))), F.lit(0)).alias("inner"),
        F.max(F.when(~own, F.struct(worth.alias("worth"), (-F.col("other")).alias("other")))).alias("best"))
        .join(totals, "community"))
    stay = F.col("inner") * (2.0 * edges) - F.col("degree") * (F.col("total") - F.col("degree"))
    return materialize(found.select("vertex", "community", "degree", "inner", (-F.col("best.other")).alias("target"),
                                    (F.col("best.worth") - stay).alias("gain")), "communities", instead_of=before)


def _score(moves: DataFrame, edges: int) -> float:
    """Modularity of the communities that ``moves`` starts from."""
    each = moves.groupBy("community").agg(F.sum("inner").alias("inner"), F.sum("degree").alias("total"))
    return each.agg(F.sum(F.col("inner") / (2.0 * edges) - F.pow(F.col("total") / (2.0 * edges), 2))).first()[0]


def move_vertices(links: DataFrame, members: DataFrame, edges: int) -> DataFrame:
    """Moves vertices to better communities until modularity no longer rises."""
    best = _moves(links, members, edges)
    score, turn, idle = _score(best, edges), 0, 0
    while idle < 2:  # each half of the vertices gets a turn
        turn += 1
        active = F.pmod(F.xxhash64("vertex", F.lit(turn // 2)), F.lit(2)) == turn % 2
        moved = best.select("vertex", F.when(active & (F.col("gain") > 0), F.col("target")).otherwise(F.col("community"))
                            .alias("community"), "degree")
        found = _moves(links, moved, edges)
        after = _score(found, edges)
        idle = 0 if after > score + 1e-9 else idle + 1
        if not idle:
            best, score = found, after
    return best.select("vertex", "community", "degree")


def merge_communities(edges: DataFrame, members: DataFrame, total: int) -> DataFrame:
    """Merges joined communities until no merge of two raises modularity."""
    sizes = members.groupBy("community").agg(F.sum("degree").cast("double").alias("d"))
    ends = members.select("vertex", "community")
    linked = (edges.join(ends.toDF("src", "a"), "src").join(ends.toDF("dst", "b"), "dst").filter("a != b")
              .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("k"))
              .join(sizes.toDF("a", "da"), "a").join(sizes.toDF("b", "db"), "b"))
    linked = materialize(linked.select("a", "b", "k", "da", "db"), "communities")
    while True:
        gain = F.col("k") * (2.0 * total) - F.col("da") * F.col("db")
        worth = F.struct(gain.alias("gain"), (-F.col("a")).alias("a"), (-F.col("b")).alias("b"))
        rising = linked.withColumn("worth", worth).filter("worth.gain > 0")
        sides = rising.select(F.col("a").alias("c"), "worth").unionByName(rising.select(F.col("b").alias("c"), "worth"))
        # both ends of a pair that is best for each of them name the same pair
        chosen = (sides.groupBy("c").agg(F.max("worth").alias("worth")).groupBy("worth").agg(F.count(F.lit(1)).alias("n"))
                  .filter("n = 2").select((-F.col("worth.a")).alias("a"), (-F.col("worth.b")).alias("b")))
        pairs = materialize(chosen.join(linked, ["a", "b"]).select("a", "b", (F.col("da") + F.col("db")).alias("d")), "communities")
        if not pairs.take(1):
            return members
        merged = pairs.select(F.col("a").alias("c"), F.col("a").alias("into"), "d").unionByName(
            pairs.select(F.col("b").alias("c"), F.col("a").alias("into"), "d"))
        members = materialize(members.join(merged.select(F.col("c").alias("community"), "into"), "community", "left").select(
            "vertex", F.coalesce("into", "community").alias("community"), "degree"), "communities")
        renamed = linked
        for end in "ab":
            renamed = (renamed.join(merged.toDF(end, "into", "d"), end, "left")
                       .withColumn(end, F.coalesce("into", end)).withColumn(f"d{end}", F.coalesce("d", f"d{end}")).drop("into", "d"))
        first = F.col("a") < F.col("b")
        linked = materialize(renamed.filter("a != b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "k", F.when(first, F.col("da")).otherwise(F.col("db")).alias("da"),
            F.when(first, F.col("db")).otherwise(F.col("da")).alias("db"))
            .groupBy("a", "b", "da", "db").agg(F.sum("k").alias("k")).select("a", "b", "k", "da", "db"), "communities", instead_of=linked)


def modular_communities(edges: DataFrame) -> tuple[DataFrame, float | None]:
    """(vertex, community) for every vertex with an edge, and the modularity of this partition.

    Each community is connected, and no two joined ones could merge for a higher
    modularity. The partition is never worse than that into connected components.
    ``edges`` has distinct (src, dst) rows with ``src < dst``.
    """
    edges = materialize(edges.select("src", "dst"), "communities")
    links, total = both_directions(edges), edges.count()
    degrees = links.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("degree"))
    whole = connected_components(edges, degrees, "vertex").withColumnRenamed("component", "community")
    if not total:
        return whole, None
    best = materialize(whole, "communities")
    score = modularity(edges, best, total)
    members = degrees.select("vertex", F.col("vertex").alias("community"), "degree")
    while True:
        ends = move_vertices(links, members, total).select("vertex", "community")
        inside = (edges.join(ends.toDF("src", "a"), "src").join(ends.toDF("dst", "b"), "dst").filter("a = b").select("src", "dst"))
        parts = connected_components(inside, degrees, "vertex").withColumnRenamed("component", "community")
        members = merge_communities(edges, materialize(parts.join(degrees, "vertex"), "communities"), total)
        found = modularity(edges, members, total)
        if found <= score + 1e-9:
            return best.select("vertex", "community"), score
        best, score = members, found
