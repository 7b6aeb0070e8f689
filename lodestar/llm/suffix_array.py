"""Removal of long repeated strings with suffix arrays.

Every byte covered by a ``length``-byte string that also starts earlier is removed,
in any document. Suffix arrays need equal strings in one place, so text is first cut
at anchors: the smallest hash of the short grams in a string depends on the string
alone, equal strings share it, and consecutive strings mostly do too. Runs of strings
whose anchor occurs nowhere else are unique and never leave their document.

The other runs are sent as pieces of text, equal pieces once, to the shard of their
anchor. A shard sorts its suffixes by rank doubling, refining only groups that are
still tied (Larsson and Sadakane's method), down to ``length`` bytes; ties that
remain are the repeats. The strings of a very common anchor are first cut again, at
anchors almost as long as a string, which leaves out all but the text they share.
Where even such an anchor is very common, its pieces are dealt over many shards, which
then merge what they found by the strings themselves.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm import texts
from lodestar.session import materialize

LENGTH, GRAM = 100, 32
SHARD_PIECES, COMMON = 20_000, 2_000
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def words_at(text: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each position on as one number, zeros past the end."""
    return np.ndarray(len(text), f"{order}u8", np.concatenate([text, np.zeros(8, np.uint8)]), strides=(1,)).astype(np.uint64)


def gram_hashes(text: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes from each position on, a multiple of eight."""
    word, grams = words_at(text), max(len(text) - gram + 1, 0)
    low = word[:grams] * _MIX[0]
    for j in range(1, gram // 8):
        low ^= low >> np.uint64(29)
        low += word[8 * j:8 * j + grams]
        low *= _MIX[j % len(_MIX)]
    low ^= low >> np.uint64(32)
    return low


def anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` hashes in a row."""
    size, strings = 1, max(len(grams) - width + 1, 0)
    while size * 2 <= width and strings:
        grams = np.minimum(grams[:-size], grams[size:])
        size *= 2
    return np.minimum(grams[:strings], grams[width - size:width - size + strings])


def anchor_runs(raw: list[bytes], length: int, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Every run of strings with one anchor: document, first start, number of starts, anchor, and how often its gram stands there."""
    sizes = np.array([len(t) for t in raw], np.int64)
    first = np.cumsum(sizes) - sizes
    width = length - gram + 1
    grams = gram_hashes(np.frombuffer(b"".join(raw), np.uint8), gram)
    low = anchors(grams, width)
    strings = np.maximum(sizes - length + 1, 0)  # of each document
    edges = np.concatenate([first, first + strings, np.flatnonzero(low[1:] != low[:-1]) + 1])
    new = np.unique(edges[edges < len(low)])
    count = np.diff(new, append=len(low))
    doc = np.searchsorted(first, new, "right") - 1
    start = new - first[doc]
    real = start < strings[doc]  # the rest would cross into the next document
    new, doc, start, count = new[real], doc[real], start[real], count[real]
    anchor = low[new]
    inside = count + width - 1  # grams of each run; their last 16 bits suffice, as a chance match only adds a suspect
    ends = np.cumsum(inside)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(new - (ends - inside), inside)
    same = np.flatnonzero(grams.astype(np.uint16)[at] == np.repeat(anchor.astype(np.uint16), inside))
    return doc, start, count, anchor, np.searchsorted(same, ends) - np.searchsorted(same, ends - inside)


def equal_strings(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A class per start: equal exactly if the ``length`` bytes from there are equal.

    Suffixes are sorted by their first eight bytes, then by twice as many each round
    through the ranks of the suffix further on; suffixes that stand alone are left
    as they are. The last step is shorter, so that ranks compare ``length`` bytes.
    """
    n = len(text)
    order = np.argsort(words_at(text, ">"), kind="stable")
    key = words_at(text, ">")[order]
    group = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), np.arange(n), 0))
    rank = np.empty(n + length, np.int64)
    rank[n:] = -1
    rank[order] = group
    depth = 8
    while depth < length:
        step = min(depth, length - depth)
        tied = np.append(group[1:] == group[:-1], False)
        tied[1:] |= tied[:-1].copy()
        at = np.flatnonzero(tied)
        if not len(at):
            break
        suffix = order[at]
        pair = group[at] * (n + 1) + rank[suffix + step] + 1
        by = np.argsort(pair, kind="stable")
        pair, order[at] = pair[by], suffix[by]
        head = np.append(True, pair[1:] != pair[:-1])
        group[at] = at[np.maximum.accumulate(np.where(head, np.arange(len(at)), 0))]
        rank[order[at]] = group[at]
        depth += step
    return rank[starts]


def repeats_in_shard(group: pa.Table, length: int) -> pa.Table:
    """What to remove from the pieces of one shard, each the first of its content.

    Gives the ranges of strings found earlier in this shard, as bytes (since, upto) of
    their documents, and for pieces of a common anchor a row with the digest of each
    other string, which may still be found in another shard.
    """
    group = group.sort_by([(c, "ascending") for c in ("no_id", "id", "row", "start")])
    place = np.stack([group["row"].to_numpy(), group["start"].to_numpy()])  # rows alike send the same pieces
    group = group.filter(pa.array(np.append(True, (place[:, 1:] != place[:, :-1]).any(0))))
    raw, common, start = group["piece"].to_pylist(), group["common"].to_numpy(), group["start"].to_numpy().astype(np.int64)
    sizes = np.array([len(p) for p in raw])
    count = sizes - length + 1
    piece = np.repeat(np.arange(len(raw)), count)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    text = np.frombuffer(b"".join(raw), np.uint8)
    at = np.repeat(np.cumsum(sizes) - sizes, count) + offset
    _, first, same = np.unique(equal_strings(text, at, length), return_index=True, return_inverse=True)
    again = first[same] != np.arange(len(at))
    begin = np.flatnonzero(again & ~(np.roll(again, 1) & (offset > 0)))
    end = np.flatnonzero(again & ~(np.roll(again, -1) & (offset + 1 < count[piece])))
    open_ = np.flatnonzero(~again & common[piece])
    body = text.tobytes()
    digests = [hashlib.blake2b(body[i:i + length], digest_size=16).digest() for i in at[open_].tolist()]
    rows = np.concatenate([piece[begin], piece[open_]])
    since = start[rows] + np.concatenate([offset[begin], offset[open_]])
    upto = start[rows] + np.concatenate([offset[end], offset[open_]]) + length
    return (group.select(["no_id", "id", "row"]).take(pa.array(rows))
            .append_column("since", pa.array(since)).append_column("upto", pa.array(upto))
            .append_column("string", pa.array([None] * len(begin) + digests, pa.binary())))


def remove_repeats(df: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Every row of ``df`` with ``kept_bytes`` and ``removed``, the spans (since, upto) of bytes taken out.

    Of equal strings the one with the smallest key, then the smallest start, stays;
    rows without a key come last, and rows alike in key and text are one document.
    Null texts count as empty. Other columns pass through.

    Texts are shuffled once, compressed, and every later step reads that shuffle.
    Equal pieces are told by digest, so only the first of each travels to a shard, and
    only if its anchor also stands in another piece.
    """
    extra = {f"_extra{i}": c for i, c in enumerate(df.columns) if c not in (key, text, "kept_bytes", "removed")}
    rows = df.select(F.xxhash64(F.col(key), F.col(text)).alias("_row"), F.col(key).alias("_id"), F.col(text).alias("_text"),
                     *(F.col(c).alias(name) for name, c in extra.items()))

    def runs(batch: pa.RecordBatch) -> dict[str, object]:
        doc, start, count, anchor, times = anchor_runs(texts.utf8(batch.column("_text")), length)
        offsets = pa.array(np.searchsorted(doc, np.arange(batch.num_rows + 1)), pa.int32())
        return {c: pa.ListArray.from_arrays(offsets, pa.array(v)) for c, v in
                (("anchor", anchor.view(np.int64)), ("start", start.astype(np.int32)), ("count", count.astype(np.int32)),
                 ("stands", times.astype(np.int32)))}

    # few rows at a time, so that the arrays stay in the processor's cache
    found = texts.map_batches(rows.select("_row", "_text"), runs,
                              "anchor array<long>, start array<int>, count array<int>, stands array<int>", ["_row"], 50)
    each = found.select("_row", F.explode(F.arrays_zip("anchor", "start", "count", "stands")).alias("_r")).select("_row", "_r.*")
    often = materialize(each.groupBy("anchor").agg(F.sum("stands").alias("times")).filter("times > 1"), "repeats")
    shards = int(often.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]) // SHARD_PIECES + 1
    suspects = each.join(often, "anchor").groupBy("_row").agg(
        F.collect_set(F.struct("start", "count", "anchor", "times")).alias("_runs"))

    def pack(batch: pa.RecordBatch) -> dict[str, object]:
        return {"_packed": [None if t is None else zlib.compress(t, 1) for t in batch.column("_text").cast(pa.binary()).to_pylist()]}

    packed = texts.map_batches(rows, pack, "_packed binary", ["_row", "_id", *extra])

    def digests(batch: pa.RecordBatch) -> dict[str, object]:
        runs = batch.column("_runs")
        content = [hashlib.blake2b(raw[since:upto], digest_size=16).digest()
                   for raw, mine in zip(unpack(batch), ranges(runs, length)) for since, upto in mine]
        told = pa.StructArray.from_arrays([*runs.flatten().flatten(), pa.array(content, pa.binary())],
                                          ["start", "count", "anchor", "times", "content"])
        offsets = np.concatenate([[0], np.cumsum(runs.value_lengths().to_numpy(zero_copy_only=False))])
        return {"runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), told)}

    run = "start:int,count:int,anchor:long,times:long"
    told = texts.map_batches(packed.join(suspects, "_row"), digests, f"runs array<struct<{run},content:binary>>", ["_row", "_id"], 200)
    once = (told.select(F.col("_id").isNull().alias("no_id"), F.col("_id").alias("id"), F.col("_row").alias("row"),
                        F.explode("runs").alias("_r")).select("no_id", "id", "row", "_r.*")
            .groupBy("content").agg(F.min(F.struct("no_id", "id", "row", "start", "count", "anchor", "times")).alias("_f"),
                                    F.count(F.lit(1)).alias("copies"))
            .select("_f.*", "copies", (F.col("_f.times") > F.col("copies")).alias("shared")))
    shared = once.filter("shared").select(F.col("row").alias("_row"), "start", "count", "anchor", "times")

    def narrower(batch: pa.RecordBatch) -> dict[str, object]:
        runs = batch.column("_runs")
        each = [[raw[since:upto] for since, upto in mine] for raw, mine in zip(unpack(batch), ranges(runs, length))]
        piece, start, count, anchor, stands = anchor_runs([p for mine in each for p in mine], length, (length - 8) // 8 * 8)
        start += runs.flatten().field("start").to_numpy()[piece]
        ends = np.cumsum([0, *map(len, each)])  # pieces before each row
        parts = [*(pa.array(x.astype(np.int32)) for x in (start, count, stands)), pa.array(anchor.view(np.int64))]
        return {"runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(piece, ends), pa.int32()),
                                                 pa.StructArray.from_arrays(parts, ["start", "count", "stands", "anchor"]))}

    # strings of a very common anchor are told apart by longer grams, and most then stand alone
    crowded = shared.filter(F.col("times") > COMMON).groupBy("_row").agg(F.collect_list(F.struct("start", "count")).alias("_runs"))
    narrow = texts.map_batches(packed.join(crowded, "_row"), narrower,
                               "runs array<struct<start:int,count:int,stands:int,anchor:long>>", ["_row"], 200)
    narrow = narrow.select("_row", F.explode("runs").alias("_r")).select("_row", "_r.*")  # run twice, which costs less than a job of its own
    again = narrow.groupBy("anchor").agg(F.sum("stands").alias("times")).filter("times > 1")
    wanted = shared.filter(F.col("times") <= COMMON).unionByName(narrow.drop("stands").join(again, "anchor")).groupBy("_row").agg(
        F.collect_list(F.struct("start", "count", "anchor", "times")).alias("_runs"))

    def pieces(batch: pa.RecordBatch) -> dict[str, object]:
        return {"pieces": [[r | {"piece": raw[r["start"]:r["start"] + r["count"] + length - 1]} for r in mine]
                           for raw, mine in zip(unpack(batch), batch.column("_runs").to_pylist())]}

    cut = texts.map_batches(packed.join(wanted, "_row"), pieces,
                            f"pieces array<struct<{run},piece:binary>>", ["_row", "_id"], 200)
    cut = cut.select(F.col("_id").isNull().alias("no_id"), F.col("_id").alias("id"), F.col("_row").alias("row"),
                     F.explode("pieces").alias("_p")).select("no_id", "id", "row", "_p.*").withColumn("common", F.col("times") > COMMON)
    salt = F.when(F.col("common"), F.pmod(F.xxhash64("row", "start"), F.ceil(F.col("times") / COMMON))).otherwise(0)
    marks = (cut.select("no_id", "id", "row", "start", "piece", "common", F.pmod(F.xxhash64("anchor", salt), F.lit(shards)).alias("shard"))
             .groupBy("shard").applyInArrow(lambda group: repeats_in_shard(group, length),
                                            f"no_id boolean, id {dict(cut.dtypes)['id']}, row long, since long, upto long, string binary"))
    # a string is left once in each shard, so these groups hold at most one row per shard
    earliest = Window.partitionBy(F.coalesce("string", F.concat_ws(" ", "row", "since").cast("binary"))).orderBy(
        "no_id", "id", "row", "since")
    marks = marks.withColumn("_n", F.row_number().over(earliest)).filter("string IS NULL OR _n > 1")
    # the filter drops nothing: both uses of ``once`` then need the same columns and share one shuffle
    notes = (once.filter("copies > 0").select("row", F.col("start").cast("long").alias("since"), F.lit(None).cast("long").alias("upto"))
             .unionByName(marks.select("row", "since", "upto")).groupBy(F.col("row").alias("_row")).agg(
                 F.collect_list(F.when(F.col("upto").isNull(), F.col("since"))).alias("_first"),
                 F.collect_list(F.when(F.col("upto").isNotNull(), F.struct("since", "upto"))).alias("_cut")))

    def take_out(batch: pa.RecordBatch) -> dict[str, object]:
        whole, kept, removed = unpack(batch), [], []
        for raw, mine, first, spans in zip(whole, ranges(batch.column("_runs"), length), batch.column("_first").to_pylist(),
                                          batch.column("_cut").to_pylist()):
            stays = set(first or ())
            gone = [span for span in mine if span[0] not in stays]
            merged: list[list[int]] = []
            for since, upto in sorted(gone + [(s["since"], s["upto"]) for s in spans or ()]):
                if merged and since <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], upto)
                else:
                    merged.append([since, upto])
            ends = [0, *(x for span in merged for x in span), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2])))
            removed.append([{"since": a, "upto": b} for a, b in merged])
        given = [None if p is None else t.decode() for p, t in zip(batch.column("_packed").to_pylist(), whole)]
        return {"_text": given, "kept_bytes": kept, "removed": removed}

    done = texts.map_batches(packed.join(suspects, "_row", "left").join(notes, "_row", "left"), take_out,
                             "_text string, kept_bytes binary, removed array<struct<since:long,upto:long>>", ["_id", *extra])
    return done.select(F.col("_id").alias(key), F.col("_text").alias(text), *(F.col(name).alias(c) for name, c in extra.items()),
                       "kept_bytes", "removed")


def ranges(runs: pa.ListArray, length: int) -> list[list[tuple[int, int]]]:
    """The bytes (since, upto) that each run of a row covers; a null list has none."""
    start, count = (c.to_numpy(zero_copy_only=False) for c in runs.flatten().flatten()[:2])
    spans = list(zip(start.tolist(), (start + count + length - 1).tolist()))
    ends = np.cumsum(runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
    return [spans[a:b] for a, b in zip([0, *ends], ends)]


def unpack(batch: pa.RecordBatch) -> list[bytes]:
    """The texts of a batch, null as empty."""
    return [b"" if p is None else zlib.decompress(p) for p in batch.column("_packed").to_pylist()]


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and spans removed from every document, with a digest of what stays."""
    done = remove_repeats(texts.documents(spark, base_dir).select("doc_id", "text"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["upto"] - s["since"])
    return done.select("doc_id", (F.octet_length("kept_bytes") + size).cast("long").alias("n_bytes"), size.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def without_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without their repeated strings; those with nothing left go.

    A character cut in two by the edge of a removed string goes whole.
    """
    def as_text(batch: pa.RecordBatch) -> dict[str, object]:
        return {"text": [b.decode(errors="ignore") for b in batch.column("kept_bytes").to_pylist()]}

    done = remove_repeats(docs.select("doc_id", "text", "lang", "source"))
    left = done.filter((F.octet_length("kept_bytes") > 0) | (F.size("removed") == 0))
    return (texts.map_batches(left.select("doc_id", "kept_bytes", "lang", "source"), as_text, "text string",
                              ["doc_id", "lang", "source"])
            .select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars")))
