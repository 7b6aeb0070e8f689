"""Byte-level BPE: texts to token ids and back, for rank files in tiktoken's format.

Texts are cut into words, and merges never cross a word, so each batch encodes its
distinct words only. All of them are folded at once as one flat numpy array of
tokens: every round looks up the rank of each adjacent pair, finds the lowest per
word, and joins every place where it stands. Ids and token bytes then go back to
the texts by gathering slices, without a loop over tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from lodestar.llm import texts

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space before a run of other characters belongs with it: no match of PATTERN crosses the end of such a run.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WIDTH = 1 << 32
NONE = np.iinfo(np.int64).max
CACHED = 100_000
SLOTS = 19  # bits of a slot number in the table of pairs


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of consecutive slices, given where each starts and how long it is."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Pieces:
    """Byte strings by number, to be put together without a loop."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def join(self, numbers: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all lists end to end, and where each list's bytes begin (with the end of the last)."""
        lengths = self.lengths[numbers]
        return self.bytes[gather(self.starts[numbers], lengths)], np.concatenate([[0], np.cumsum(lengths)])[offsets]


class Merges:
    """The rank file as arrays: a hash table of every pair of tokens that joins to a token, and the tokens' bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = {(ranks[token[:i]] * WIDTH + ranks[token[i:]]): rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs, self.results = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = Pieces(tokens)

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs and what they join to, by slot; built where it is used, so that only the pairs travel."""
        keys, joined = np.full(1 << SLOTS, -1), np.zeros(1 << SLOTS, np.int32)
        left, values = self.pairs, self.results
        slot = self.slot(left)
        while len(left):  # a taken slot passes its pair on to the next one
            _, first = np.unique(slot, return_index=True)
            free = first[keys[slot[first]] < 0]
            keys[slot[free]], joined[slot[free]] = left[free], values[free]
            rest = np.ones(len(left), bool)
            rest[free] = False
            left, values, slot = left[rest], values[rest], (slot[rest] + 1) % (1 << SLOTS)
        return keys, joined

    @staticmethod
    def slot(pair: np.ndarray) -> np.ndarray:
        return ((pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS)).astype(np.int64)

    def rank(self, pair: np.ndarray) -> np.ndarray:
        """The token each pair joins to, or ``NONE``."""
        (keys, joined), out = self.table, np.full(len(pair), NONE)
        at, slot = np.arange(len(pair)), self.slot(pair)
        while len(at):
            found = keys[slot]
            same = found == pair[at]
            out[at[same]] = joined[slot[same]]
            on = ~same & (found >= 0)
            at, slot = at[on], (slot[on] + 1) % (1 << SLOTS)
        return out

    def fold(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words end to end, and the number of tokens of each."""
        ids = self.single[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_ids, done_word = [], []
        while len(ids):
            rank = np.append(np.where(word[:-1] == word[1:], self.rank(ids[:-1] * WIDTH + ids[1:]), NONE), NONE)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(first, append=len(ids))
            low = np.repeat(np.minimum.reduceat(rank, first), sizes)
            hit = np.flatnonzero((rank == low) & (low < NONE))
            # of overlapping places, as in a run of one letter, every other one joins
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) != 1, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            ids[hit] = low[hit]
            stay = low < NONE
            done_ids.append(ids[~stay])
            done_word.append(word[~stay])
            stay[hit + 1] = False
            ids, word = ids[stay], word[stay]
        ids, word = np.concatenate([*done_ids, ids]), np.concatenate([*done_word, word])
        order = np.argsort(word, kind="stable")
        return ids[order], np.bincount(word, minlength=len(words))


class Encoder:
    """Encodes batches of texts, remembering up to ``CACHED`` distinct words between batches."""

    def __init__(self, merges: Merges, pattern: str) -> None:
        self.merges, self.pattern = merges, regex.compile(pattern)
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, chunks: Iterable[str]) -> None:
        """Folds the chunks not met before."""
        new = list(set(chunks).difference(self.number))
        if not new:
            return
        pieces = [self.pattern.findall(c) for c in new]
        ids, counts = self.merges.fold([p.encode(errors="replace") for found in pieces for p in found])
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([len(p) for p in pieces])]
        starts = np.concatenate([[0], ends[:-1]])
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.lengths = np.concatenate([self.lengths, ends - starts])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.number.update(zip(new, range(len(self.number), len(self.starts))))

    def encode(self, raw: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin (with the end of the last)."""
        if len(self.number) > CACHED:
            self.clear()
        chunks = [CHUNK.findall(t) for t in raw]
        flat = [c for found in chunks for c in found]
        self.learn(flat)
        at = np.fromiter(map(self.number.__getitem__, flat), np.int64, len(flat))
        lengths = self.lengths[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return (self.ids[gather(self.starts[at], lengths)],
                ends[np.concatenate([[0], np.cumsum([len(found) for found in chunks])])])


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: tuple[str, ...] = ("doc_id",),
           pattern: str = PATTERN) -> DataFrame:
    """The ``keep`` columns of every row with ``ids``, its text's token ids; null and empty texts have none."""
    merges, encoders = Merges(ranks), []

    def batch_ids(batch: pa.RecordBatch) -> dict[str, object]:
        if not encoders:  # one for each task
            encoders.append(Encoder(merges, pattern))
        ids, offsets = encoders[0].encode([t or "" for t in batch.column(text).to_pylist()])
        return {"ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))}

    return texts.map_batches(df.select(*dict.fromkeys([*keep, text])), batch_ids, "ids array<int>", keep)


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``decoded``, the bytes its ids stand for; a null list gives none."""
    merges = Merges(ranks)

    def batch_bytes(batch: pa.RecordBatch) -> dict[str, object]:
        lists = batch.column(ids)
        tokens = lists.flatten().to_numpy(zero_copy_only=False)
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        body, ends = merges.tokens.join(tokens, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64))
        return {"decoded": pa.Array.from_buffers(pa.binary(), len(lists), [
            None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(body.tobytes())])}

    return texts.map_batches(df.select(*dict.fromkeys([*keep, ids])), batch_bytes, "decoded binary", keep)


def digests(body: np.ndarray, ends: np.ndarray, closing: int = 0) -> list[str]:
    """SHA-256 of each slice between consecutive ``ends``, less its last ``closing`` bytes."""
    view, ends = memoryview(body), ends.tolist()
    return [hashlib.sha256(view[a:max(a, b - closing)]).hexdigest() for a, b in zip(ends, ends[1:])]


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to.

    One pass in one worker encodes, decodes and digests, so the merge tables are held once.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    merges, encoders = Merges(ranks), []

    def batch_digests(batch: pa.RecordBatch) -> dict[str, object]:
        if not encoders:  # one for each task
            encoders.append((Encoder(merges, PATTERN), Pieces([b"%d " % i for i in range(len(merges.tokens.lengths))])))
        encoder, decimals = encoders[0]
        ids, offsets = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
        return {"n_tokens": np.diff(offsets), "ids_sha256": digests(*decimals.join(ids, offsets), closing=1),
                "decoded_sha256": digests(*merges.tokens.join(ids, offsets))}

    return texts.map_batches(docs.select("doc_id", "text"), batch_digests,
                             "n_tokens long, ids_sha256 string, decoded_sha256 string", ["doc_id"], 250)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level BPE of every document."""
    return encode_documents(spark, texts.documents(spark, base_dir))
