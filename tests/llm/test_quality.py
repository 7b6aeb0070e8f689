"""Line rules on small texts, measures against direct counts, and the classifier on held-out texts."""

import random

import numpy as np

from lodestar.llm import quality_model as qm
from lodestar.llm import quality_rules as qr

NOUNS = [f"{a}{b}" for a in ("hill", "lake", "wood", "moor", "rock", "sand") for b in ("side", "top", "land", "man", "s")]
PROSE = "\n".join(f"{a.title()} and {b} lie {i} miles from {c}." for i, (a, b, c) in enumerate(zip(*[iter(NOUNS)] * 3)))


def test_line_rules(spark):
    menu = "\n".join(["Home", "About us", "Contact", "Shop"])
    rows = [(1, PROSE), (2, menu + "\n" + PROSE + "\nAll rights reserved."), (3, "a | b | " * 60), (4, None), (5, ""),
            (6, PROSE + "\n" + "WOW!! " * 200), (7, "word " * 300), (8, PROSE + "\n" + PROSE.split("\n")[0])]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    got = {r["doc_id"]: r for r in qr.line_quality(df, keep=("doc_id", "kept")).collect()}
    assert {i for i, r in got.items() if r["kept"]} == {1, 2, 8}
    assert got[2]["clean_text"] == PROSE and got[2]["n_lost_words"] == 8
    assert got[8]["n_dup_lines"] == 1 and got[4]["n_words"] == 0 and got[5]["base_failed"]


def test_measures():
    words = b"a b c d a b c x y a b c d".split()
    assert qr.repeated_words(words) == 3 + 1 + 3 + 4  # both full windows a-b-c-d and the middle a-b-c
    assert qr.repeated_words(b"a a a a".split()) == 4 and qr.repeated_words([b"a"]) == 0


def test_trees_learn_and_generalise():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 6))
    y = ((x[:, 0] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    model = qm.fit_trees(x[:2000], y[:2000])
    assert ((model.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
    assert 0 < qm.fit_trees(x[:0], y[:0]).predict(x[:5])[0] < 1


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(4)  # made-up good and garbled texts
    good = lambda: " ".join(rng.choice("the a of river stone light walks over under near".split()) for _ in range(60)) + "."
    rows = [(i, good() if i % 3 else good().replace(" ", "%% "), i % 3 > 0) for i in range(300)]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t, _ in rows] + [(900, None, 0.0), (None, "", 0.0), (5, rows[5][1], 1.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(q)) for i, _, q in rows if i < 200] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = qm.fit_trees(*qm.training_sample(docs, labels, "doc_id", "text", "quality"))
    got = qm.score_quality(docs, model).collect()
    assert len(got) == 303 and all(0 <= r["score"] <= 1 for r in got)
    assert all((r["score"] >= 0.5) == bool(r["doc_id"] % 3) for r in got if r["doc_id"] and 200 <= r["doc_id"] < 300)
