"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Every row has a digest. Within each group, rows in key order are the leaves of a
tree, and each run of ``arity`` neighbours is hashed into one parent until a single
node remains; the groups' top nodes are the leaves of a last tree, whose top is the
root. A level is one equijoin of its nodes with their siblings, whose places follow
from a node's own place, and the first node of every run then emits the parent. So
the work is spread over all tasks at every level, however large one group is.

A proof is the list of siblings from a row to the root. It lets anyone who holds
the root check a single row without reading the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import texts
from lodestar.operators.ordering import row_positions
from lodestar.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: binary, after: binary>>"


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text; a null field is one hyphen."""
    def entry(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(entry, fields)).cast("binary"), 256))


def hex_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def node_digest(*digests: Column) -> Column:
    """SHA-256 of digests written as hexadecimal text, one after the other."""
    return F.unhex(F.sha2(hex_text(F.concat(*digests)).cast("binary"), 256))


def sibling_place(place: Column, offset: int, arity: int) -> Column:
    """Place of the sibling ``offset`` slots further on within the same run of ``arity``, going round at its end."""
    if arity == 2:
        return place.bitwiseXOR(F.lit(1))
    slot = place % arity
    return place - slot + (slot + offset) % arity


def tree_levels(nodes: DataFrame, largest: int, arity: int) -> list[DataFrame]:
    """All levels from the leaves up, each with the siblings ``before`` and ``after`` every node.

    ``nodes`` has ``tree``, ``place`` (from 0), ``size`` (nodes of that tree on this level) and ``digest``; further
    columns stay on the lowest level. ``largest`` is the greatest size. A node alone in its tree is its top.
    """
    levels = []
    while True:
        joined, parts = nodes, []
        if largest > 1:
            for offset in range(1, arity):
                name = f"_sibling{offset}"
                others = nodes.select(F.col("tree"), F.col("place").alias("_at"), F.col("digest").alias(name))
                joined = (joined.withColumn("_at", sibling_place(F.col("place"), offset, arity))
                          .join(others, ["tree", "_at"], "left").drop("_at"))
                parts.append((F.col("place") % arity + offset >= arity, F.col(name)))
        none = F.lit(b"")
        level = joined.select(*nodes.columns, *(
            F.concat(none, *(F.coalesce(F.when(wraps == earlier, digest), none) for wraps, digest in parts)).alias(name)
            for name, earlier in (("before", True), ("after", False))))
        level = materialize(level, "manifest")
        levels.append(level)
        if largest <= 1:
            return levels
        nodes = level.filter((F.col("size") > 1) & (F.col("place") % arity == 0)).select(
            "tree", F.floor(F.col("place") / arity).alias("place"), F.ceil(F.col("size") / arity).alias("size"),
            node_digest(F.col("digest"), F.col("after")).alias("digest"))
        largest = -(-largest // arity)


def tree_tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, digest): the last node of every tree."""
    tops = [level.filter("size = 1").select("tree", "digest") for level in levels]
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return found


def tree_paths(levels: list[DataFrame], arity: int) -> DataFrame:
    """The leaves with ``path``: the siblings of each node on the way to the top of its tree, leaf first."""
    above = None
    for level in reversed(levels):
        own, empty = F.array(F.struct("before", "after")), F.array().cast(PATH)
        if above is None:
            paths = level.withColumn("path", empty)
        else:
            up = above.select("tree", F.col("place").alias("_up"), F.col("path").alias("_rest"))
            paths = (level.withColumn("_up", F.floor(F.col("place") / arity)).join(up, ["tree", "_up"], "left")
                     .withColumn("path", F.when(F.col("size") > 1, F.concat(own, "_rest")).otherwise(empty))
                     .drop("_up", "_rest"))
        above = paths.drop("before", "after")
    return above


def build_manifest(rows: DataFrame, digest: str = "leaf", group: str = "lang", key: str = "doc_id",
                   arity: int = 2) -> DataFrame:
    """``rows`` with ``subroot`` (top of the row's group), ``root`` and ``path``, the siblings on the way to the root.

    Groups and keys ascend, nulls first and text by its UTF-8 bytes. Rows that share
    a key are ordered by digest, so the root does not depend on how rows arrive. An
    empty table gives an empty manifest. Columns of ``rows`` must not start with an
    underscore or bear the names of added ones.
    """
    own = rows.columns
    order = [F.col(group).asc_nulls_first(), F.col(key).asc_nulls_first(), F.col(digest)]
    placed = materialize(row_positions(materialize(rows, "manifest"), order, "_position"), "manifest")
    trees = placed.groupBy(F.col(group).alias("_group")).agg(F.min("_position").alias("tree"),
                                                             F.count(F.lit(1)).alias("size"))
    largest, groups = trees.agg(F.max("size"), F.count(F.lit(1))).first()
    leaves = (placed.join(trees, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
              .withColumn("place", F.col("_position") - F.col("tree")).drop("_position")
              .withColumn("digest", F.col(digest)))
    levels = tree_levels(leaves, largest or 0, arity)
    tops = (row_positions(materialize(tree_tops(levels), "manifest"), [F.col("tree")], "_position")
            .select(F.lit(0).cast("long").alias("tree"), (F.col("_position") - 1).alias("place"),
                    F.lit(groups).cast("long").alias("size"), "digest", F.col("tree").alias("_tree")))
    upper = tree_levels(tops, groups, arity)
    root = tree_tops(upper).first()
    above = tree_paths(upper, arity).select(F.col("_tree").alias("tree"), F.col("digest").alias("subroot"),
                                            F.col("path").alias("_above"))
    return (tree_paths(levels, arity).join(above, "tree")
            .select(*own, "subroot", F.lit(bytes(root["digest"]) if root else None).cast("binary").alias("root"),
                    F.concat("path", "_above").alias("path")))


def folded_root(digest: str, path: str = "path") -> Column:
    """The root that a row's digest leads to over the siblings of its path."""
    return F.aggregate(path, F.col(digest), lambda node, step: node_digest(step["before"], node, step["after"]))


def proof_digest(path: str = "path") -> Column:
    """One digest over all siblings of a path, in order."""
    siblings = F.transform(path, lambda step: hex_text(F.concat(step["before"], step["after"])))
    return F.sha2(F.array_join(siblings, "").cast("binary"), 256)


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of the ``documents`` table, grouped by language."""
    docs = texts.documents(spark, base_dir)
    return build_manifest(docs.select("doc_id", "lang", row_digest([F.col(f) for f in FIELDS]).alias("leaf")))


def check_rows(manifest: DataFrame, delivered: str) -> DataFrame:
    """Checks the digest column ``delivered`` of every row of a manifest against its root.

    Returns key, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` (all as hexadecimal text) and
    ``verified``: whether the row as delivered still leads to the root.
    """
    folded = manifest.withColumn("folded_root", folded_root(delivered))
    return folded.select("doc_id", *(hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")),
                         proof_digest().alias("proof_sha256"), hex_text(F.col("folded_root")).alias("folded_root"),
                         (F.col("folded_root") == F.col("root")).alias("verified"))
