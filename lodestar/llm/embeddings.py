"""Embedding near-duplicates: every pair at or above a cosine, by cover trees.

For unit vectors a cosine bound is a distance bound. Vectors are dealt into cells
around centres from a bounded sample, and cells into blocks of bounded size. Each
block builds a cover tree: nested levels whose radii halve, every point within the
radius of its parent. Two trees are then walked together from the top, and a pair
of nodes is dropped once their distance exceeds the threshold by more than both
covering radii. Cells prune in the same way before anything is sent between them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import texts
from lodestar.llm.simhash import smallest_reachable
from lodestar.operators.graph import connected_components
from lodestar.session import materialize, table_path

MIN_COSINE = 0.9
CENTRES, BLOCK = 16, 4096
RADII = (1.0, 0.5, 0.25)
SLACK = 1e-3  # keeps rounding of single-precision distances from pruning a pair that the exact check should see


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def as_matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1)


def cover_levels(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per level (centres, each one's parent in the level above, covering radius); the last level holds all points."""
    exact, x = x, x.astype(np.float32)
    centres = [np.zeros(min(1, len(x)), np.int64)]
    for radius in RADII:
        chosen = list(centres[-1])  # levels are nested
        rest = np.setdiff1d(np.arange(len(x)), chosen)  # centres cover themselves
        for start in range(0, len(rest), 256):
            some = rest[start:start + 256]
            open_ = some[(distance(x[some], x[chosen]) > radius).all(1)]
            apart, free = distance(x[open_], x[open_]) > radius, np.ones(len(open_), bool)
            for i in range(len(open_)):
                if free[i]:
                    chosen.append(open_[i])
                    free &= apart[i]
        centres.append(np.array(chosen))
    centres.append(np.arange(len(x)))
    levels = []
    parents = [np.zeros(len(centres[0]), np.int64)]
    for above, below in zip(centres, centres[1:]):
        place = np.full(len(x), -1)
        place[above] = np.arange(len(above))  # a centre of both levels is its own parent
        parent = place[below]
        for some in np.array_split(np.flatnonzero(parent < 0), len(below) // 1024 + 1):
            parent[some] = distance(x[below[some]], x[above]).argmin(1) if len(some) else 0
        parents.append(parent)
    under = np.arange(len(x))  # each point's ancestor, from the bottom up
    for level in range(len(centres) - 1, -1, -1):
        radius = np.zeros(len(centres[level]))
        away = np.linalg.norm(exact - exact[centres[level][under]], axis=1)
        np.maximum.at(radius, under, away)
        levels.append((centres[level], parents[level], radius))
        under = parents[level][under]
    return levels[::-1]


def close_pairs(x: np.ndarray, y: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Every (row of x, row of y) whose cosine reaches the bound, by walking both cover trees together."""
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    a = b = np.zeros(1, np.int64)
    tree_x, tree_y = cover_levels(x), cover_levels(y)
    x_short, y_short = x.astype(np.float32), y.astype(np.float32)
    for level, ((cx, px, rx), (cy, py, ry)) in enumerate(zip(tree_x, tree_y)):
        if level:  # replace each pair of nodes by the pairs of their children
            alive = np.zeros((len(tree_x[level - 1][0]), len(tree_y[level - 1][0])), bool)
            alive[a, b] = True
            rows, columns = np.flatnonzero(alive.any(1)[px]), np.flatnonzero(alive.any(0)[py])
        else:
            alive, rows, columns = np.ones((1, 1), bool), np.arange(len(cx)), np.arange(len(cy))
        parts = []
        for some in np.array_split(rows, len(rows) // 512 + 1):
            near = distance(x_short[cx[some]], y_short[cy[columns]]) <= reach + rx[some][:, None] + ry[columns][None, :]
            i, j = np.nonzero(near & alive[px[some]][:, py[columns]])
            parts.append((some[i], columns[j]))
        a, b = (np.concatenate(p) for p in zip(*parts))
        if not len(a):
            break
    exact = np.concatenate([np.einsum("ij,ij->i", x[a[i:i + 65536]], y[b[i:i + 65536]]) >= cosine
                            for i in range(0, len(a), 65536)] or [np.zeros(0, bool)])
    return a[exact], b[exact]


def near_embeddings(df: DataFrame, vector: str = "embedding", key: str = "vec_id", cosine: float = MIN_COSINE,
                    centres: int = CENTRES, block: int = BLOCK) -> DataFrame:
    """Per row of ``df``: key, ``n_links``, ``component_id`` (smallest key reachable) and ``kept``.

    Equal vectors are one point with a count, so copies never meet as pairs. Vectors
    that are null, empty, zero or hold null or non-finite components link with
    nothing, and vectors of different length never link. Rows that share a key are
    separate vectors; a row without a key counts as a link but gives no component id.
    """
    number = F.col(vector).cast("array<double>")
    square = F.aggregate(number, F.lit(0.0), lambda s, v: s + v * v)
    usable = F.coalesce((F.size(number) > 0) & (square > 0) & (square < float("inf")), F.lit(False))
    rows = materialize(df.select(F.col(key), F.when(usable, number).alias("_v"))
                       .withColumn("_point", F.xxhash64(F.col("_v"), F.lit(1))), "embeddings")
    points = materialize(rows.filter("_v IS NOT NULL").groupBy("_v").agg(
        F.count(F.lit(1)).alias("copies"), F.min("_point").alias("point"), F.min(key).alias("first")), "embeddings")
    found = []
    for (length,) in points.select(F.size("_v")).distinct().collect():
        same = points.filter(F.size("_v") == length)
        found.append(_close_blocks(same, cosine, centres, block))
    if found:
        links = found[0]
        for more in found[1:]:
            links = links.unionByName(more)
        links = materialize(links, "embeddings")
        groups = connected_components(links.select(F.col("point").alias("src"), F.col("other").alias("dst")),
                                      points.select("point"), "point")
        counts = links.groupBy("point").agg(F.sum("near").alias("near"))
        named = materialize(points.drop("_v").join(groups, "point").join(counts, "point", "left"), "embeddings")
        first = named.groupBy("component").agg(F.min("first").alias("component_id"))
        named = named.join(first, "component").select("point", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1)
                                                      .alias("n_links"), "component_id")
    else:
        named = df.sparkSession.createDataFrame([], "point long, n_links long").withColumn("component_id", F.lit(None))
    lone = F.col("_v").isNull()
    return (rows.join(named, (F.col("_point") == F.col("point")) & ~lone, "left")
            .select(key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(lone, F.col(key)).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False))))


def _close_blocks(points: DataFrame, cosine: float, centres: int, block: int) -> DataFrame:
    """(point, near, other): per block pair, how many vectors lie close to a point, and a link towards its group."""
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK
    drawn = points.orderBy(F.xxhash64("point"), "point").limit(centres).toPandas()["_v"]
    middle = unit(np.array(drawn.tolist(), float))

    def to_cells(batch: pa.RecordBatch) -> dict[str, object]:
        away = distance(unit(as_matrix(batch.column("_v"))), middle)
        return {"cell": away.argmin(1), "away": away.min(1)}

    celled = materialize(texts.map_batches(points, to_cells, "cell int, away double", ["point", "_v", "copies"]), "embeddings")
    sizes = {r[0]: (r[2], -(-r[1] // block)) for r in
             celled.groupBy("cell").agg(F.count(F.lit(1)), F.max("away")).collect()}  # one row per centre
    cells = np.array(sorted(sizes))
    radius = np.array([sizes[c][0] for c in cells.tolist()])
    blocks = {c: [f"{c}.{i}" for i in range(sizes[c][1])] for c in cells.tolist()}
    order = {name: i for i, name in enumerate(n for c in cells.tolist() for n in blocks[c])}

    def to_pairs(batch: pa.RecordBatch) -> dict[str, object]:
        x, out = unit(as_matrix(batch.column("_v"))), []
        reached = distance(x, middle[cells]) <= reach + radius[None, :]
        for home, point, row in zip(batch.column("cell").to_pylist(), batch.column("point").to_pylist(), reached):
            own = order[blocks[home][point % sizes[home][1]]]
            near = [order[n] for c in cells[row].tolist() for n in blocks[c]]
            out.append([own * len(order) + own] + [min(own, o) * len(order) + max(own, o) for o in near if o != own])
        own = [pairs[0] // len(order) for pairs in out]
        return {"pairs": out, "own": own}

    def join(group: pa.Table) -> pa.Table:
        pair, own = group["pair"][0].as_py(), group["own"].to_numpy()
        x, ids, copies = unit(as_matrix(group["_v"])), group["point"].to_numpy(), group["copies"].to_numpy()
        left, right = (np.flatnonzero(own == side) for side in divmod(pair, len(order)))
        if not len(left) or not len(right):
            return pa.table({"point": ids[:0], "near": copies[:0], "other": ids[:0]})
        a, b = close_pairs(x[left], x[right], cosine)
        a, b = left[a], right[b]
        a, b = (a[a != b], b[a != b])
        near = np.bincount(a, copies[b], len(ids))
        if pair // len(order) != pair % len(order):
            near += np.bincount(b, copies[a], len(ids))
        label = smallest_reachable(len(ids), a, b)
        linked = np.flatnonzero(near)
        return pa.table({"point": ids[linked], "near": near[linked].astype(np.int64), "other": ids[label[linked]]})

    sent = texts.map_batches(celled, to_pairs, "pairs array<long>, own long", ["point", "_v", "copies"])
    return (sent.select("point", "_v", "copies", "own", F.explode("pairs").alias("pair"))
            .groupBy("pair").applyInArrow(join, "point long, near long, other long"))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_embeddings(spark.read.parquet(table_path(base_dir, "embeddings")))
