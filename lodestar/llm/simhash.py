"""SimHash near-duplicates, found exactly with vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to one of them.
The top of the tree is built on a bounded sample and only decides where to cut:
every distinct fingerprint goes to its own leaf, and also visits the later leaves
that its search radius reaches, so each close pair meets in one leaf and none is
lost. Inside a leaf a second tree answers the searches, pruned by the triangle
inequality. A leaf reports each group it finds as a tree of links, never as all
its pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodestar.llm import texts
from lodestar.operators.graph import connected_components
from lodestar.session import materialize

SHINGLE_WORDS, MAX_BITS = 3, 2
SAMPLE, LEAF, INNER_LEAF = 20_000, 4_000, 48
HASH_SEED = 42


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """A bit is set if more than half of the shingles' hashes set it; no words give zero."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *(s + 1 for s in spaces)], [*spaces, len(joined)]
    ends = ends[min(words, len(parts)) - 1:]
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                      words: int = SHINGLE_WORDS) -> DataFrame:
    """The ``keep`` columns of every row with ``fingerprint``, the 64 bits as a signed integer."""
    def make(batch: pa.RecordBatch) -> dict[str, object]:
        prints = [fingerprint(raw, words) for raw in texts.utf8(batch.column(text))]
        return {"fingerprint": np.array(prints, np.uint64).view(np.int64)}

    return texts.map_batches(df.select(*dict.fromkeys([*keep, text])), make, "fingerprint long", keep)


@dataclass
class Node:
    """Points within ``radius`` bits of ``vantage`` lie in ``near``, all others in ``far``; a leaf has ``members``."""

    vantage: np.uint64 = np.uint64(0)
    radius: int = 0
    near: Node | None = None
    far: Node | None = None
    members: np.ndarray | None = None
    number: int = -1


def build_tree(points: np.ndarray, leaf: int) -> Node:
    """Splits at the median distance to the first point, down to ``leaf`` points or equal distances."""
    numbered = iter(range(len(points) + 1))

    def split(members: np.ndarray) -> Node:
        if len(members) > leaf:
            vantage = points[members[0]]
            away = np.bitwise_count(points[members] ^ vantage)
            radius = int(np.median(away))
            radius -= bool((away <= radius).all())
            if (away <= radius).any():
                return Node(vantage, radius, split(members[away <= radius]), split(members[away > radius]))
        return Node(members=members, number=next(numbered))

    return split(np.arange(len(points)))


def search(node: Node, points: np.ndarray, at: np.ndarray, bits: int):
    """Yields (leaf, positions in ``at``) for the searches of radius ``bits`` that reach each leaf."""
    if not len(at):
        return
    if node.members is not None:
        yield node, at
        return
    away = np.bitwise_count(points[at] ^ node.vantage).astype(np.int64)
    yield from search(node.near, points, at[away - bits <= node.radius], bits)
    yield from search(node.far, points, at[away + bits > node.radius], bits)


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items, the smallest item reachable over the links (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, label[end], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def leaf_links(own: np.ndarray, visiting: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join everything within ``bits`` of a fingerprint in ``own``, one less than each group has members."""
    points = np.concatenate([own, visiting])
    tree, a, b, held = build_tree(own, INNER_LEAF), [], [], 0
    label = np.arange(len(points))
    for leaf, at in search(tree, points, np.arange(len(points)), bits):
        for some in np.array_split(at, len(at) * len(leaf.members) // 4_000_000 + 1):
            i, j = np.nonzero(np.bitwise_count(points[some][:, None] ^ own[leaf.members][None, :]) <= bits)
            a.append(some[i])
            b.append(leaf.members[j])
            held += len(i)
        if held > 4_000_000:  # fold the links so far into one per member
            label = smallest_reachable(len(points), *map(np.concatenate, ([*a, np.arange(len(points))], [*b, label])))
            a, b, held = [], [], 0
    label = smallest_reachable(len(points), *map(np.concatenate, ([*a, np.arange(len(points))], [*b, label])))
    linked = np.flatnonzero(label != np.arange(len(points)))
    return points[linked], points[label[linked]]


def close_fingerprints(prints: DataFrame, bits: int = MAX_BITS, sample: int = SAMPLE, leaf: int = LEAF) -> DataFrame:
    """(src, dst): links between distinct fingerprints that join all that differ in at most ``bits`` bits.

    ``prints`` has one row per distinct ``fingerprint``. The links hold the groups
    that all close pairs would form, with at most one link per member and leaf.
    """
    total = prints.count()
    drawn = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sample).toPandas()["fingerprint"]
    top = build_tree(drawn.to_numpy(np.int64).view(np.uint64), max(INNER_LEAF, int(leaf * min(1, sample / max(total, 1)))))

    def route(batch: pa.RecordBatch) -> dict[str, object]:
        points = batch.column("fingerprint").to_numpy().view(np.uint64)
        home, stops = np.zeros(len(points), np.int64), []
        for node, at in search(top, points, np.arange(len(points)), 0):
            home[at] = node.number
        for node, at in search(top, points, np.arange(len(points)), bits):
            stops.append((at[home[at] <= node.number], node.number))
        at = np.concatenate([x for x, _ in stops])
        leaves = np.repeat([n for _, n in stops], [len(x) for x, _ in stops])
        order = np.argsort(at, kind="stable")
        offsets = np.searchsorted(at[order], np.arange(len(points) + 1))
        return {"home": home, "leaves": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(leaves[order]))}

    def pairs(group: pa.Table) -> pa.Table:
        points = group["fingerprint"].to_numpy().view(np.uint64)
        at_home = group["home"].to_numpy() == group["leaf"].to_numpy()
        src, dst = leaf_links(points[at_home], points[~at_home], bits)
        return pa.table({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    routed = texts.map_batches(prints, route, "home long, leaves array<long>", ["fingerprint"], 20_000)
    return (routed.select("fingerprint", "home", F.explode("leaves").alias("leaf"))
            .groupBy("leaf").applyInArrow(pairs, "src long, dst long"))


def near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS,
                    bits: int = MAX_BITS) -> DataFrame:
    """Key, ``fingerprint`` and ``component_id`` of every row: the smallest key reachable over close fingerprints.

    Equal fingerprints are one point, so copies never meet as pairs. Null and empty
    texts have fingerprint zero and link like any other. A null key counts in no minimum.
    """
    marked = materialize(with_fingerprints(df, text, (key,), words), "simhash")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min(key).alias("_first")), "simhash")
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), bits),
                                  distinct.select("fingerprint"), "fingerprint")
    named = materialize(distinct.join(groups, "fingerprint"), "simhash")
    first = named.groupBy("component").agg(F.min("_first").alias("component_id"))
    return (marked.join(named.join(first, "component").select("fingerprint", "component_id"), "fingerprint")
            .select(key, "fingerprint", "component_id"))


def document_simhash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and near-duplicate group of every document."""
    found = near_duplicates(texts.documents(spark, base_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest id.

    Rows that share an id count as one document; rows without an id all stay.
    """
    first = near_duplicates(docs).groupBy("component_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    return docs.join(first, "doc_id").dropDuplicates(["doc_id"]).unionByName(docs.filter("doc_id IS NULL"))
