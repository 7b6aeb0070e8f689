import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodestar.functions.reviews import EMOJI_RANGES, split_sentences, strip_emoji
from lodestar.operators.encoding import encode_texts
from lodestar.operators.text import clean_reviews
from lodestar.plans import reviews as R
from tests.duckdb_check import assert_same


@pytest.mark.parametrize("name", ["review_tfidf", "rating_label_agreement_report", "review_labelling_sample"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    assert_same(getattr(R, name)(spark, base), getattr(R, name.upper() + "_SQL"), base)


def _brute_force_cleaning(pdf):
    emoji = re.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in EMOJI_RANGES) + "]")
    word = r"[^\W]"
    pdf = pdf.copy()
    pdf["review"] = pdf["review"].map(lambda s: emoji.sub("", s) if isinstance(s, str) else s)
    pdf = pdf.drop_duplicates()
    pdf = pdf[pdf.review.notna() & pdf.rating.notna()]
    spam = {emoji.sub("", s) for s in R.SPAM}
    pdf = pdf[~pdf.review.isin(spam)]
    out = []
    for r in pdf.itertuples():
        for i, piece in enumerate(re.split(r"\n|\.{2,}|\.(?![0-9])|(?<![0-9])\.", r.review)):
            if len(piece.split()) < 6 or any(p in piece for p in R.PROMO_PHRASES):
                continue
            t = piece.lower()
            for a, b in R.ABBREVIATIONS:
                t = re.sub(rf"(?<!{word}){a}(?!{word})", b, t)
            out.append((r.review_id, i, int(r.rating), t.strip()))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_matches_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = sorted(tuple(r) for r in R.review_cleaning(spark, base).collect())
    want = _brute_force_cleaning(pd.read_parquet(f"{base}/reviews.parquet"))
    assert got == want


def test_stage_counts(spark):
    # made-up reviews: a copy, an emoji, a missing rating, a spam entry, a short and a promotional sentence
    rows = [(1, 5, "one two three four five six"), (1, 5, "one two three four five six"), (2, 5, "buy\N{GRINNING FACE}"), (3, None, "x"),
            (4, 4, None), (5, 4, "a b c d e f.g h.see my shop a b c d")]
    df = spark.createDataFrame(rows, "review_id int, rating int, review string")
    sentences, counts = clean_reviews(df, text="review", key="review_id", group="rating", spam=["buy"], phrases=["shop"], rules=[])
    assert sorted(map(tuple, sentences.collect())) == [(1, 0, 5, "one two three four five six"), (5, 0, 4, "a b c d e f")]
    got = {(r.stage, r.rating): r.rows for r in counts.collect()}
    assert got == {("emoji_removed", 5): 3, ("emoji_removed", None): 1, ("emoji_removed", 4): 2, ("duplicates_dropped", 5): 2,
                   ("duplicates_dropped", None): 1, ("duplicates_dropped", 4): 2, ("nulls_dropped", 5): 2, ("nulls_dropped", 4): 1,
                   ("spam_dropped", 5): 1, ("spam_dropped", 4): 1, ("split", 5): 1, ("split", 4): 3, ("short_dropped", 5): 1,
                   ("short_dropped", 4): 2, ("phrases_dropped", 5): 1, ("phrases_dropped", 4): 1}


def test_split_and_emoji_edges(spark):
    # made-up review text for the test
    df = spark.createDataFrame([("giá 3.5 triệu. ngon...quá\nhết 😀👍⭐️",)], "t string")
    row = df.select(split_sentences("t").alias("s"), strip_emoji("t").alias("e")).first()
    assert row.s == ["giá 3.5 triệu", " ngon", "quá", "hết 😀👍⭐️"]
    assert row.e == "giá 3.5 triệu. ngon...quá\nhết ⭐️"


def test_report_laws_and_tfidf_classifier(spark, sf001):
    rows = {r["class"]: r for r in R.sentiment_tfidf_classifier(spark, sf001).collect()}
    assert set(rows) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert rows["macro avg"].f1 >= 0.75
    assert rows["accuracy"].support == rows["0"].support + rows["1"].support


def test_word_vectors_and_embedding_classifier(spark, sf001):
    vecs = R.review_word_vectors(spark, sf001).toPandas()
    docs = pd.read_parquet(f"{sf001}/reviews.parquet").drop_duplicates("review_id")
    counts = pd.Series([t for s in docs.review.dropna() for t in s.lower().split()]).value_counts()
    assert set(vecs.word) == set(counts[counts >= 5].index)
    assert all(len(v) == 128 and np.isfinite(v).all() for v in vecs.vector)
    rows = {r["class"]: r for r in R.review_embedding_classifier(spark, sf001).collect()}
    assert rows["macro avg"].f1 >= 0.7


def test_sequence_matrix_is_cyclic(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "zzz"), (3, "")], "review_id long, review string")
    from pyspark.ml.functions import array_to_vector
    vecs = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("c", [1.0, 1.0])],
                                 "word string, v array<double>").select("word", array_to_vector("v").alias("vector"))
    got = {r.review_id: r.matrix for r in R.sequence_matrix(docs, vecs, "review_id", rows=5, size=2).collect()}
    assert [list(x) for x in got[1]] == [[1, 0], [0, 1], [1, 1], [0, 0], [0, 0]]  # i <= 5 - 3 only
    assert [list(x) for x in got[2]] == [[0, 0]] * 5  # unknown word
    assert [list(x) for x in got[3]] == [[0, 0]] * 5  # empty text


def test_sequence_matrix_finds_words_by_place_without_searching(spark):
    docs = spark.createDataFrame([(1, "b a x b")], "review_id long, review string")
    from pyspark.ml.functions import array_to_vector
    vecs = spark.createDataFrame([("a", [1.0]), ("b", [2.0])], "word string, v array<double>").select(
        "word", array_to_vector("v").alias("vector"))
    found = R.sequence_matrix(docs, vecs, "review_id", rows=6, size=1, mode="pad")
    assert found.first().matrix == [[2], [1], [0], [2], [0], [0]]
    assert "map_from_entries" not in found._jdf.queryExecution().toString()


def _joined_one_by_one(word, ids):
    pieces = list(word)
    while True:
        known = [(ids[a + b], i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])) if a + b in ids]
        if not known:
            return [ids.get(p, 3) for p in pieces]
        _, i = min(known)
        pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]


def _encoded(text, ids, size=100):
    body = [i for w in (text or "").split() for i in _joined_one_by_one(w, ids)][:size - 2]
    used = [1, *body, 2]
    return used + [0] * (size - len(used)), [1] * len(used) + [0] * (size - len(used))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_subword_encoding_matches_joining_one_by_one(spark, data_root, name):
    base = f"{data_root}/{name}"
    vocab = pd.read_parquet(f"{base}/subword_vocab.parquet")
    ids = vocab.groupby("subword").subword_id.min().to_dict()
    docs = pd.read_parquet(f"{base}/reviews.parquet").dropna(subset=["review"]).drop_duplicates("review_id")
    rows = {r.review_id: (r.input_ids, r.attention_mask) for r in R.review_subword_encoding(spark, base).collect()}
    assert rows == {k: _encoded(t, ids) for k, t in zip(docs.review_id, docs.review)}


def test_subwords_of_odd_texts(spark):
    # made-up texts and vocabulary: ties, a subword with two ids, unknown characters, one very long word
    vocab = [(10, "a"), (11, "b"), (12, "ab"), (13, "aa"), (9, "aa"), (14, "aab"), (15, "abab"), (16, "😍b")]
    texts = [None, "", " \n ", "aaa aabab", "c😍b ab", "ab" * 20_000, "a " * 500, "baaab\u00a0abab"]
    ids = {}
    for i, s in vocab:
        ids[s] = min(i, ids.get(s, i))
    df = encode_texts(spark.createDataFrame(list(enumerate(texts)), "n int, t string"),
                      spark.createDataFrame(vocab, "subword_id long, subword string"), "n", "t", 12)
    want = {n: _encoded(t if len(t or "") < 9999 else t[:200], ids, 12) for n, t in enumerate(texts)}
    assert {r.n: (r.input_ids, r.attention_mask) for r in df.collect()} == want
    nothing = spark.createDataFrame([], "subword_id long, subword string")
    first = encode_texts(spark.createDataFrame([(1, "ab")], "n int, t string"), nothing, "n", "t", 6).first()
    assert first.input_ids == [1, 3, 3, 2, 0, 0]


def test_batch_scoring_agrees_with_labels(spark, sf001):
    out = R.review_batch_scoring(spark, sf001)
    assert out.columns == ["review_id", "sentence_no", "text", "predicted_label"]
    sents = R.review_cleaning(spark, sf001)
    assert out.count() == sents.count()
    labels = spark.read.parquet(f"{sf001}/reviews.parquet").select("review_id", "label").dropDuplicates(["review_id"])
    agree = out.join(labels, "review_id").filter("label is not null").selectExpr(
        "avg(cast(predicted_label = label as double))").first()[0]
    assert agree > 0.7
