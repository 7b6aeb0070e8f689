"""Quality classifier: histogram gradient-boosted trees over document statistics.

Statistics are taken from whole texts in Arrow batches. The trees are fitted on a
bounded sample of labelled texts, since their accuracy settles long before that
bound, then flattened into arrays (one row per tree, nodes in heap order), so
that a batch of documents walks all trees level by level in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import texts
from lodestar.session import table_path

TRAIN_ROWS = 20_000
STATISTICS = ("log_words", "word_length", "distinct_words", "repeated_next", "words_per_line", "short_lines",
              "lower", "upper", "digits", "high_bytes", "full_stops", "commas", "shouts", "symbols", "other_marks",
              "distinct_lines")


def _byte_classes() -> np.ndarray:
    """(256, 9) indicator of the byte classes counted in every text."""
    groups = [bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", bytes(range(128, 256)), b".", b",", b"!?",
              b"#*$%&|<>", b"\"'()-/:;=@[\\]^_`{}~+"]
    table = np.zeros((256, len(groups)))
    for k, members in enumerate(groups):
        table[np.frombuffer(members, np.uint8), k] = 1
    return table


def text_statistics(raw: list[bytes]) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty text has zeros throughout."""
    classes, out = _byte_classes(), np.zeros((len(raw), len(STATISTICS)))
    for i, text in enumerate(raw):
        words = text.split()
        if not words:
            continue
        n, lines = len(words), [x for x in text.split(b"\n") if x.strip()]
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ classes
        out[i] = (np.log1p(n), sum(map(len, words)) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
                  min(n / len(lines), 200), sum(len(x) < 30 for x in lines) / len(lines),
                  *(counts / len(text)), len(set(lines)) / len(lines))
    return out


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees of equal depth; the children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        total, rows = np.full(len(x), self.bias), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:  # all rows stand on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner] if len(node) else 0
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32,
              penalty: float = 1.0) -> FlatTrees:
    """Logistic boosting; each level picks its splits from per-node histograms of binned features."""
    inner, width = 2 ** depth - 1, x.shape[1]
    positive = (y.sum() + 1) / (len(y) + 2)
    bias = float(np.log(positive / (1 - positive)))
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not len(x):
        return FlatTrees(feature, threshold, leaf, bias)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T  # by feature
    binned = np.stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(width)], axis=1)
    cell = binned + np.arange(width) * bins
    score = np.full(len(x), bias)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        grad, hess = y - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            slot = ((node - first)[:, None] * (width * bins) + cell).ravel()
            shape = (count, width, bins)
            g = np.bincount(slot, np.repeat(grad, width), count * width * bins).reshape(shape).cumsum(2)
            h = np.bincount(slot, np.repeat(hess, width), count * width * bins).reshape(shape).cumsum(2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty) - g_all ** 2 / (h_all + penalty)
            gain = np.where((h > 1) & (h_all - h > 1), gain, 0)[:, :, :-1].reshape(count, -1)
            best = gain.argmax(1)
            f, b = np.divmod(best, bins - 1)
            split = gain[np.arange(count), best] > 1e-9
            feature[t, first:first + count] = f
            threshold[t, first:first + count] = np.where(split, edges[f, b], np.inf)  # no split: all go left
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > threshold[t, node])
        g = np.bincount(node - inner, grad, inner + 1)
        h = np.bincount(node - inner, hess, inner + 1)
        leaf[t] = rate * g / (h + penalty)
        score += leaf[t][node - inner]
    return FlatTrees(feature, threshold, leaf, bias)


def training_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                    rows: int = TRAIN_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of at most ``rows`` labelled texts, picked by a hash of their id.

    Null ids and labels are left out; of several labels for one id the largest counts.
    """
    picked = (labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(key).agg(F.max(label).cast("double").alias("_y"))
              .orderBy(F.xxhash64(key), key).limit(rows))
    joined = docs.select(key, text).join(F.broadcast(picked), key)  # at most ``rows`` ids

    def measure(batch: pa.RecordBatch) -> dict[str, object]:
        return {"x": list(text_statistics(texts.utf8(batch.column(text)))), "y": batch.column("_y")}

    got = (texts.map_batches(joined, measure, "x array<double>, y double", [key])
           .orderBy(F.xxhash64(key), key).limit(rows).toPandas())  # ids may repeat among the texts
    x = np.array(got["x"].tolist(), float).reshape(-1, len(STATISTICS))
    return x, got["y"].to_numpy(float)


def score_quality(docs: DataFrame, model: FlatTrees, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``score``, the probability of good quality."""
    def measure(batch: pa.RecordBatch) -> dict[str, object]:
        return {"score": model.predict(text_statistics(texts.utf8(batch.column(text))))}

    return texts.map_batches(docs.select(*dict.fromkeys([*keep, text])), measure, "score double", keep)


def is_held_out(key: str, folds: int) -> Column:
    """Whether the CRC-32 of an id written as text divides by ``folds``; a null id is held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0, F.lit(True))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labelled documents of four folds in five."""
    docs = texts.documents(spark, base_dir)
    labels = spark.read.parquet(table_path(base_dir, "labels")).filter(~is_held_out("doc_id", 5))
    model = fit_trees(*training_sample(docs, labels, "doc_id", "text", "quality"))
    return (score_quality(docs, model)
            .select("doc_id", is_held_out("doc_id", 5).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))
