"""Base scores against a direct computation; the class model must beat them on unseen texts."""

import math
import random
from collections import Counter

import numpy as np

from lodestar.llm import language_model as lm


def test_counts_scores_and_gain(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 30)  # so that most words take the join
    monkeypatch.setattr(lm, "CLUSTERED", 20)
    rng = random.Random(2)
    tongues = [[f"{c}{i}{e}" for i in range(60)] for c, e in (("a", "na"), ("b", "to"), ("É", "ü"))]  # made-up words
    texts = [" ".join(rng.choice(rng.choice([t[:5], t])) for _ in range(rng.randrange(1, 80))) for t in tongues * 40]
    texts += [None, "", "  \n", "Unseen WORDS\x00 only"]
    rows = [(i, t, i % 5 == 0 or i >= 120, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, out boolean, score string")
    got = lm.score_texts(df, df.filter("NOT out"), keep=("doc_id", "score")).collect()
    tokens = {i: [*[w.lower() if w.isascii() else w for w in (t or "").split()], None] for i, t, _, _ in rows}
    seen = Counter(w for i, _, out, _ in rows if not out for w in tokens[i])
    n, v = sum(seen.values()), len(seen)
    assert len(got) == len(rows) + 1
    for r in got:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in seen for w in own), n)
        want = sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        assert math.isclose(r["base_score"], want, rel_tol=1e-9)
    held = [r for r in got if r["doc_id"] % 5 == 0 and r["doc_id"] < 120]
    assert sum(r["score"] for r in held) > 0.95 * sum(r["base_score"] for r in held)


def test_rare_words_get_classes_from_their_own_neighbours(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 8)
    monkeypatch.setattr(lm, "CLUSTERED", 8)
    rng = random.Random(4)
    nouns, verbs = ([f"{c}{i}xx" for i in range(150)] for c in "nv")  # made-up words, all with one ending
    lines = [" ".join(f"{rng.choice(['the', 'a'])} {rng.choice(nouns)} {rng.choice(['will', 'can'])} {rng.choice(verbs)}"
                      for _ in range(10)) for _ in range(200)]
    train = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "doc_id long, text string")
    tests = [(0, "the n1xx will v1xx a n2xx can v2xx"), (1, "the v1xx will n1xx a v2xx can n2xx")]
    got = {r["doc_id"]: r for r in lm.score_texts(spark.createDataFrame(tests, train.schema), train).collect()}
    assert math.isclose(got[0]["base_score"], got[1]["base_score"])
    assert got[0]["score"] > got[1]["score"] + 2


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_texts(df, df).count() == 0


def test_neighbours_are_counted_in_few_records(spark):
    rng = np.random.default_rng(3)
    label = rng.integers(0, lm.CLASSES, 300)
    texts = [rng.integers(0, 300, 5000).astype(np.int32) for _ in range(6)]
    want = np.zeros((300, 2 * lm.CLASSES), np.int64)
    for line in texts:
        np.add.at(want, (line[:-1], label[line[1:]]), 1)
        np.add.at(want, (line[1:], lm.CLASSES + label[line[:-1]]), 1)
    assert lm.pack_counts(want.astype(np.int32).ravel()).num_rows == math.ceil(300 / lm.CODES)
    encoded = spark.createDataFrame([(x.tobytes(), b"") for x in texts], "codes binary, others binary").repartition(3)
    beside = lm.neighbour_classes(encoded, label).cache()
    got = np.zeros_like(want)
    for r in beside.collect():
        got[r["key"], r["beside"]] = r["times"]
    assert (got == want).all()
    pairs = np.zeros((lm.CLASSES, lm.CLASSES))
    np.add.at(pairs, label, want[:, :lm.CLASSES])
    assert (lm.class_pairs(beside, label) == pairs).all()
