"""Subword encoding for transformer inputs, and batched scoring with a supplied model.

A word's subwords do not depend on the text around it. So each distinct word is
encoded once, with only those vocabulary rows that occur inside it, and its ids
are then joined back to the texts. The vocabulary never has to fit in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ids of the marks around, behind and inside encoded texts; vocabulary ids are larger.
PAD, CLS, SEP, UNK = range(4)


def join_subwords(word: str, ids: dict[str, int]) -> list[int]:
    """Ids of the pieces left after joining neighbours, smallest id first and leftmost among equals."""
    pieces: list[str | None] = list(word)
    end = len(pieces)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    heap: list[tuple[int, int, str]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < end:
            both = pieces[i] + pieces[after[i]]
            if both in ids:
                heapq.heappush(heap, (ids[both], i, both))

    for i in range(end):
        offer(i)
    while heap:
        _, i, both = heapq.heappop(heap)
        if pieces[i] is None or after[i] >= end or pieces[i] + pieces[after[i]] != both:
            continue
        gone = after[i]
        pieces[i], pieces[gone], after[i] = both, None, after[gone]
        if after[i] < end:
            before[after[i]] = i
        offer(before[i])
        offer(i)
    return [ids.get(p, UNK) for p in pieces if p is not None]


@F.pandas_udf(T.ArrayType(T.LongType()))
def _joined(words: pd.Series, subwords: pd.Series, ids: pd.Series) -> pd.Series:
    return pd.Series([join_subwords(w, dict(zip(s, i))) for w, s, i in zip(words, subwords, ids)])


def encode_words(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(word, ids) of every distinct ``word``; a character without a subword becomes the unknown mark.

    ``vocabulary`` has ``subword_id`` and ``subword``; of several ids of one subword the smallest counts.
    """
    ids = vocabulary.groupBy("subword").agg(F.min("subword_id").alias("id"))
    longest = ids.agg(F.max(F.length("subword"))).first()[0] or 1
    inside = F.flatten(F.transform(F.sequence(F.lit(1), F.length("word")), lambda start: F.transform(
        F.sequence(F.lit(1), F.lit(longest)), lambda size: F.substring("word", start, size))))
    parts = words.select("word").distinct().select("word", F.explode(F.array_distinct(inside)).alias("subword"))
    known = F.when(F.col("id").isNotNull(), F.struct("subword", "id"))
    return (parts.join(ids, "subword", "left").groupBy("word").agg(F.collect_list(known).alias("k"))
            .select("word", _joined("word", "k.subword", "k.id").alias("ids")))


def encode_texts(docs: DataFrame, vocabulary: DataFrame, key: str, text: str, max_len: int = 100) -> DataFrame:
    """(``key``, input_ids, attention_mask): subword ids between start and end marks, cut or padded to ``max_len``.

    ``key`` is unique. Null and blank texts hold the two marks only. Every word
    gives at least one id, so words past ``max_len`` never matter and are not joined.
    """
    room = max_len - 2
    words = F.slice(F.filter(F.split(text, r"(?U)\s+"), lambda w: w != ""), 1, room)
    placed = docs.select(key, F.posexplode_outer(words).alias("pos", "word"))
    found = F.when(F.col("ids").isNotNull(), F.struct("pos", "ids"))
    encoded = (placed.join(encode_words(placed.filter(F.col("word").isNotNull()), vocabulary), "word", "left")
               .groupBy(key).agg(F.array_sort(F.collect_list(found))["ids"].alias("ids")))
    marked = encoded.select(key, F.concat(F.array(F.lit(CLS).cast("bigint")), F.slice(F.flatten("ids"), 1, room),
                                          F.array(F.lit(SEP).cast("bigint"))).alias("ids"))
    unused = F.lit(max_len) - F.size("ids")
    return marked.select(key, F.concat("ids", F.array_repeat(F.lit(PAD).cast("bigint"), unused)).alias("input_ids"),
                         F.concat(F.array_repeat(F.lit(1), F.size("ids")), F.array_repeat(F.lit(0), unused))
                         .alias("attention_mask"))


def batch_score(df: DataFrame, make_predict_fn: Callable, input_cols: Sequence[str], widths: Sequence[int],
                batch_size: int = 512) -> Column:
    """Scores rows in Arrow batches with a supplied model and returns the arg-max class.

    ``make_predict_fn`` is called once per Python worker and returns a function
    from a float array batch to class probabilities; ``widths`` gives the
    length of each input array column.
    """
    from pyspark.ml.functions import predict_batch_udf
    probs = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                              input_tensor_shapes=[[w] for w in widths])
    scores = probs(*input_cols)
    return F.array_position(scores, F.array_max(scores)) - 1


def logistic_predict_fn(weights: np.ndarray, intercepts: np.ndarray) -> Callable:
    """A ``make_predict_fn`` for a multinomial linear model: softmax(x · Wᵀ + b)."""
    def make():
        w, b = np.asarray(weights, dtype=np.float64), np.asarray(intercepts, dtype=np.float64)

        def predict(x: np.ndarray) -> np.ndarray:
            z = x.astype(np.float64) @ w.T + b
            z = z - z.max(axis=1, keepdims=True)
            e = np.exp(z)
            return (e / e.sum(axis=1, keepdims=True)).astype(np.float32)
        return predict
    return make
