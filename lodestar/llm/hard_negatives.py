"""Hard negatives for contrastive training: rows of another label that score almost as well as a positive.

Rows are indexed by a multiway hyperplane tree: some rows are split points, each other
row belongs to the nearest of them, and every split point keeps the range of its
distances to each subtree. A search wants rows whose score lies in a window, which is
a ring around the anchor; a subtree is skipped if the ranges show that none of its
rows can lie in that ring. Leaves are compared in full, so results are exact.

The top split runs over the whole table and decides which anchors visit which shard;
a shard of bounded size builds its own tree. Scores are inner products. Padding rows
by one component to equal length turns them into distances without changing any.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm import texts
from lodestar.operators.relational import sample_rows
from lodestar.session import materialize

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
BAND = (50, 95)  # a negative's score, in percent of the positive's
SAMPLE, WAYS, LEAF = 2_000, 16, 512
SHARD_BYTES, QUERY_BLOCK = 16 << 20, 1 << 16
LONGEST = 2.0 ** 53  # doubles hold whole scores up to here


def scaled(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, the shorter ones filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width))
    out[np.arange(width)[None, :] < sizes[:, None]] = flat
    return out


def lengthen(x: np.ndarray, longest: float) -> np.ndarray:
    """Rows with one more component, which makes all of them as long as the longest."""
    return np.column_stack([x, np.sqrt(np.maximum(0, longest - np.einsum("ij,ij->i", x, x)))])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b)[None, :]
    return np.sqrt(np.maximum(0, squares - 2 * (a @ b.T)))


def spread_points(x: np.ndarray, ways: int) -> np.ndarray:
    """Up to ``ways`` different rows, each as far as possible from those before it."""
    chosen, away = [0], distances(x, x[:1])[:, 0]
    while len(chosen) < ways and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(x, x[chosen[-1:]])[:, 0])
        away[chosen] = 0
    return np.array(chosen)


@dataclass
class Split:
    """Split points with their least and greatest distance to the rows of each subtree, as (point, subtree)."""

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: list

    def reached(self, anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray, slack: float) -> np.ndarray:
        """(anchor, subtree): whether the subtree may hold rows between the distances ``inner`` and ``outer``."""
        away = distances(anchors, self.points)
        nearest = np.full((len(anchors), self.low.shape[1]), 0.0)
        farthest = np.full_like(nearest, np.inf)
        for i in range(len(self.points)):
            d = away[:, i, None]
            np.maximum(nearest, np.maximum(d - self.high[i], self.low[i] - d), out=nearest)
            np.minimum(farthest, d + self.high[i], out=farthest)
        return (nearest <= outer[:, None] + slack) & (farthest >= inner[:, None] - slack)


def build_tree(x: np.ndarray, members: np.ndarray, ways: int = WAYS, leaf: int = LEAF) -> Split | np.ndarray:
    """A tree over ``members``, rows of ``x``; a leaf is an array of them. Copies may make a leaf larger than ``leaf``."""
    if len(members) <= leaf:
        return members
    some = x[members[:: len(members) // (ways * 16) or 1]]
    points = some[spread_points(some, ways)]
    away = distances(x[members], points)
    home = away.argmin(1)
    used = np.unique(home)
    if len(used) == 1:
        return members
    parts = [home == j for j in used]
    return Split(points, np.column_stack([away[p].min(0) for p in parts]), np.column_stack([away[p].max(0) for p in parts]),
                 [build_tree(x, members[p], ways, leaf) for p in parts])


class Search:
    """The best ``k`` rows of a shard for every window of every anchor; ties go to the smaller row number."""

    def __init__(self, x, labels, keys, anchors, anchor_labels, anchor_keys, low, high, k, same_label, longest):
        self.x, self.labels, self.keys = x, labels, keys
        self.anchors, self.anchor_labels, self.anchor_keys = anchors, anchor_labels, anchor_keys
        self.low, self.high, self.k, self.same_label, self.longest = low.copy(), high, k, same_label, longest
        self.squares = np.einsum("ij,ij->i", anchors, anchors) + longest
        self.flat = np.column_stack([anchors, np.zeros(len(anchors))])
        self.score = np.full((*low.shape, k), -np.inf)
        self.row = np.full((*low.shape, k), -1)

    def visit(self, node: Split | np.ndarray, active: np.ndarray) -> None:
        if isinstance(node, np.ndarray):
            for some in np.array_split(node, len(node) * len(active) // 4_000_000 + 1):
                self.compare(some, active)
            return
        for j, child in enumerate(node.children):
            # windows narrow while rows are found, so each subtree is judged when its turn comes
            inner, outer = (np.sqrt(np.maximum(0, self.squares[active] - 2 * bound))
                            for bound in (self.high[active].max(1), self.low[active].min(1)))
            one = Split(node.points, node.low[:, j:j + 1], node.high[:, j:j + 1], [])
            alive = active[one.reached(self.flat[active], inner, outer, 1e-6 * np.sqrt(self.longest))[:, 0]]
            if len(alive):
                self.visit(child, alive)

    def compare(self, members: np.ndarray, active: np.ndarray) -> None:
        if not len(members):
            return
        scores = self.anchors[active] @ self.x[members].T
        fits = (self.labels[members][None, :] == self.anchor_labels[active][:, None]) == self.same_label
        fits &= self.keys[members][None, :] != self.anchor_keys[active][:, None]
        for w in range(self.low.shape[1]):
            inside = fits & (scores >= self.low[active, w][:, None]) & (scores <= self.high[active, w][:, None])
            own = np.where(inside, scores, -np.inf)
            if len(members) > self.k:  # rows below the k-th best score cannot be among the first k
                inside &= own >= np.partition(own, len(members) - self.k, axis=1)[:, len(members) - self.k, None]
            a, m = np.nonzero(inside)
            order = np.lexsort((members[m], -scores[a, m], a))
            a, m = a[order], m[order]
            rank = np.arange(len(a)) - np.searchsorted(a, a)
            a, m, rank = (part[rank < self.k] for part in (a, m, rank))
            score = np.full((len(active), 2 * self.k), -np.inf)
            row = np.full(score.shape, -1)
            score[:, :self.k], row[:, :self.k] = self.score[active, w], self.row[active, w]
            score[a, self.k + rank], row[a, self.k + rank] = scores[a, m], members[m]
            best = np.lexsort((row, -score), axis=1)[:, :self.k]
            self.score[active, w] = np.take_along_axis(score, best, 1)
            self.row[active, w] = np.take_along_axis(row, best, 1)
            np.maximum.at(self.low, (active, w), self.score[active, w, -1])


@dataclass
class Index:
    """All rows dealt to the cells of a top split, with what routing a search needs; all but ``rows`` is of fixed size."""

    rows: DataFrame
    top: Split
    parts: list[int]
    width: int
    longest: float


def index_rows(rows: DataFrame, drawn: pa.Table, width: int, longest: float, ways: int, shard_bytes: int) -> Index:
    """Deals ``rows`` (key, label, vector) to the nearest of some split points, taken from the sample ``drawn``."""
    sample = lengthen(scaled(drawn["vector"], width), longest)
    points = sample[spread_points(sample, ways)]

    def deal(batch: pa.RecordBatch) -> dict[str, object]:
        away = distances(lengthen(scaled(batch.column("vector"), width), longest), points)
        return {"cell": away.argmin(1), "away": list(away)}

    dealt = materialize(texts.map_batches(rows, deal, "cell int, away array<double>", rows.columns), "hard-negatives")
    away = [F.col("away")[i] for i in range(len(points))]
    found = {r[0]: r for r in dealt.groupBy("cell").agg(F.count(F.lit(1)), *map(F.min, away), *map(F.max, away)).collect()}
    low, high = np.full((len(points), len(points)), np.inf), np.full((len(points), len(points)), -np.inf)
    for cell, r in found.items():
        low[:, cell], high[:, cell] = r[2:2 + len(points)], r[2 + len(points):]
    per_shard = max(1, shard_bytes // (4 * width))
    parts = [-(-found[c][1] // per_shard) if c in found else 0 for c in range(len(points))]
    return Index(dealt.drop("away"), Split(points, low, high, []), parts, width, longest)


def best_in_windows(index: Index, searches: DataFrame, k: int, same_label: bool, query_block: int) -> DataFrame:
    """(anchor, slot, rank, found, score): the ``k`` best rows for every window ``low[slot]`` to ``high[slot]``.

    ``searches`` has ``anchor``, its ``label`` and ``vector``, and ``low`` and ``high``. Only
    rows with the same label count, or only those with another; the anchor itself never does.
    """
    top, width, longest = index.top, index.width, index.longest

    def windows(column) -> np.ndarray:
        """One row per anchor; missing windows are empty, as no score is at least infinity and at most itself."""
        lists = column.to_pylist()
        out = np.full((len(lists), max(map(len, lists), default=0)), np.nan)
        for i, values in enumerate(lists):
            out[i, :len(values)] = values
        return out

    def route(batch: pa.RecordBatch) -> dict[str, object]:
        anchors = scaled(batch.column("vector"), width)
        low, high = windows(batch.column("low")), windows(batch.column("high"))
        squares = np.einsum("ij,ij->i", anchors, anchors) + longest
        inner, outer = (np.sqrt(np.maximum(0, squares - 2 * bound)) for bound in (np.nanmax(high, 1), np.nanmin(low, 1)))
        flat = np.column_stack([anchors, np.zeros(len(anchors))])
        reached = top.reached(flat, inner, outer, 1e-6 * np.sqrt(longest))
        return {"cells": [np.flatnonzero(r).tolist() for r in reached]}

    def search(key: tuple, shard: pa.Table, asked: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        x, keys = scaled(shard["vector"], width), shard["key"].to_numpy()
        low, high = windows(asked["low"]), windows(asked["high"])
        low, high = np.nan_to_num(low, nan=np.inf, neginf=-np.inf), np.nan_to_num(high, nan=-np.inf, posinf=np.inf)
        work = Search(x, shard["label"].to_numpy(), keys, scaled(asked["vector"], width), asked["label"].to_numpy(),
                      asked["anchor"].to_numpy(), low, high, k, same_label, longest)
        if len(x) and len(low):
            work.visit(build_tree(lengthen(x, longest), np.arange(len(x))), np.arange(len(low)))
        a, slot, place = np.nonzero(work.row >= 0)
        return pa.table({"anchor": asked["anchor"].to_numpy()[a], "slot": slot.astype(np.int32),
                         "found": keys[work.row[a, slot, place]], "score": work.score[a, slot, place].astype(np.int64)})

    blocks = -(-searches.count() // query_block)
    if not blocks:
        return searches.sparkSession.createDataFrame([], "anchor long, slot int, rank int, found long, score long")
    parts = F.element_at(F.lit(index.parts), F.col("cell") + 1)
    stored = (index.rows.withColumn("part", F.pmod(F.xxhash64("key"), parts))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (texts.map_batches(searches, route, "cells array<int>", searches.columns, 4096)
             .withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(blocks)).cast("int"))
             .withColumn("cell", F.explode("cells")).drop("cells")
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), (parts - 1).cast("long")))))
    keys = ["cell", "part", "block"]
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "anchor long, slot int, found long, score long")
    best = Window.partitionBy("anchor", "slot").orderBy(F.col("score").desc(), "found")  # at most k rows a shard
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "anchor", "slot", "rank", "found", "score")


def mine_hard_negatives(df: DataFrame, is_anchor: Column, vector: str = "embedding", label: str = "label",
                        key: str = "vec_id", ways: int = WAYS, shard_bytes: int = SHARD_BYTES,
                        query_block: int = QUERY_BLOCK) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    The score of two rows is the inner product of their vectors, each component scaled
    by 256 and rounded down. An anchor's positives are its best rows of the same
    label; a positive's negatives are the best rows of another label whose score for
    the anchor lies between 50% and 95% of the positive's. Ties go to the smaller key.

    Rows take no part if key, label or vector is null, a component is null or not
    finite, or the vector is too long for exact scores (its scaled square is over
    2^53). A shorter vector counts as if zeros followed. If an anchor's key occurs
    twice, its smallest row is the anchor, and neither is a positive or negative of it.
    """
    number = F.col(vector).cast("array<double>")
    square = F.aggregate(F.transform(number, lambda v: F.floor(v * SCALE).cast("double")), F.lit(0.0), lambda s, v: s + v * v)
    finite = F.forall(number, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"),
                     F.col(vector).alias("vector"), square.alias("square"), is_anchor.alias("anchor"))
    rows = materialize(rows.filter("key IS NOT NULL AND label IS NOT NULL").filter(finite)
                       .filter(F.col("square") < LONGEST), "hard-negatives")
    width, longest = rows.agg(F.max(F.size("vector")), F.max("square")).first()
    shape = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not width:
        return df.sparkSession.createDataFrame([], shape)
    anchors = (rows.filter("anchor").groupBy(F.col("key").alias("anchor"))
               .agg(F.min(F.struct("label", "vector")).alias("row")).select("anchor", "row.*"))
    stored = rows.select("key", "label", "vector")
    drawn = sample_rows(stored, SAMPLE, "key").toArrow()
    index = index_rows(stored, drawn, width, longest, ways, shard_bytes)
    known, known_label, known_key = scaled(drawn["vector"], width), drawn["label"].to_numpy(), drawn["key"].to_numpy()

    def first_bound(batch: pa.RecordBatch) -> dict[str, object]:
        """Rows of the sample already show how good the last positive must at least be."""
        scores = scaled(batch.column("vector"), width) @ known.T
        own, name = (batch.column(c).to_numpy()[:, None] for c in ("label", "anchor"))
        scores[(known_label[None, :] != own) | (known_key[None, :] == name)] = -np.inf
        scores = np.column_stack([scores, np.full((len(scores), POSITIVES), -np.inf)])
        bound = np.partition(scores, -POSITIVES, axis=1)[:, -POSITIVES]
        return {"low": bound[:, None].tolist(), "high": [[np.inf]] * len(bound)}

    bounded = materialize(texts.map_batches(anchors, first_bound, "low array<double>, high array<double>", anchors.columns),
                          "hard-negatives")
    positives = materialize(best_in_windows(index, bounded, POSITIVES, True, query_block), "hard-negatives")
    low, high = (F.transform("marks", lambda m: bound(m["score"] * F.lit(share) / 100).cast("double"))
                 for bound, share in ((F.ceil, BAND[0]), (F.floor, BAND[1])))
    asked = (positives.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("marks"))
             .join(anchors, "anchor").select("anchor", "label", "vector", low.alias("low"), high.alias("high")))
    negatives = best_in_windows(index, materialize(asked, "hard-negatives"), NEGATIVES, False, query_block)
    return (negatives.select("anchor", (F.col("slot") + 1).alias("place"), "rank", F.col("found").alias("negative_id"),
                             F.col("score").alias("negative_score"))
            .join(positives.select("anchor", F.col("rank").alias("place"), F.col("found").alias("positive_id"),
                                   F.col("score").alias("positive_score")), ["anchor", "place"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))
