"""Review text jobs: cleaning, TF-IDF, word vectors and sentiment classifiers over ``reviews``."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.alignment import align_lines
from lodestar.operators.encoding import batch_score, encode_texts, logistic_predict_fn
from lodestar.operators.features import md5_bucket
from lodestar.operators.metrics import classification_report
from lodestar.operators.relational import sample_rows
from lodestar.operators.text import clean_reviews, dense_features, fit_vocabulary, term_frequencies, tfidf_weights
from lodestar.session import run_folder
from lodestar.sources.files import write_table
from lodestar.sources.tables import read_table

# Texts dropped as spam when a whole review equals one of them.
SPAM = ["ib shop nhé", "inbox để được tư vấn", "follow mình nha", "mua hàng tại link bio"]
# Sentences containing one of these (case-sensitive) are promotional and dropped.
PROMO_PHRASES = ["shop", "link"]
# Whole-word abbreviation rules, applied in this order after lower-casing.
ABBREVIATIONS = [("ko", "k"), ("k", "không"), ("hok", "không")]
VALIDATION_PCT = 25
SEED = 42


def review_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned review sentences; the per-rating row counts after each stage are written alongside."""
    raw = read_table(spark, base_dir, "reviews")
    sentences, counts = clean_reviews(raw, text="review", key="review_id", group="rating", spam=SPAM,
                                      phrases=PROMO_PHRASES, rules=ABBREVIATIONS)
    root = run_folder(spark, "review_cleaning")
    write_table(counts, f"{root}/stage_counts")
    write_table(sentences, f"{root}/sentences")
    return spark.read.parquet(f"{root}/sentences").select(
        "review_id", "sentence_no", "rating", F.col("review").alias("text"))


def review_labelling_sample(spark: SparkSession, base_dir: str, rows: int = 500) -> DataFrame:
    """Exactly ``rows`` unlabelled reviews (all, if fewer), drawn at random but the same in every run, to label by hand."""
    reviews = read_table(spark, base_dir, "reviews", ["review_id", "review", "label"])
    candidates = (reviews.filter(F.col("label").isNull() & F.col("review").rlike(r"(?U)\S"))
                  .groupBy("review_id").agg(F.min("review").alias("review")))
    return sample_rows(candidates, rows, "review_id", SEED)


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return (read_table(spark, base_dir, "reviews", ["review_id", "review", "label"])
            .filter(F.col("review").isNotNull()).dropDuplicates(["review_id"]))


def review_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weights of review terms over a document-frequency-bounded vocabulary of 3000 terms."""
    docs = _documents(spark, base_dir).cache()
    n = docs.count()
    tf = term_frequencies(docs, "review_id", "review").cache()
    vocab = fit_vocabulary(tf, "review_id", n)
    return tfidf_weights(tf, vocab, "review_id").select("review_id", "term", "weight")


def rating_label_agreement_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well 'rating ≥ 4' predicts the sentiment label, as a classification report."""
    rows = (read_table(spark, base_dir, "reviews", ["review_id", "rating", "label"]).dropDuplicates(["review_id"])
            .filter(F.col("label").isNotNull() & F.col("rating").isNotNull()))
    return classification_report(rows.withColumn("pred", (F.col("rating") >= 4).cast("int")), "label", "pred")


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    split = F.when(md5_bucket("review_id") < VALIDATION_PCT, "validation").otherwise("train")
    return _documents(spark, base_dir).filter(F.col("label").isNotNull()).withColumn("split", split)


def sentiment_tfidf_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2 logistic regression on TF-IDF fitted on training reviews, reported on the validation reviews."""
    docs = _labelled(spark, base_dir).cache()
    train = docs.filter(F.col("split") == "train")
    n_train = train.count()
    tf = term_frequencies(docs, "review_id", "review").cache()
    train_tf = tf.join(train.select("review_id"), "review_id", "left_semi")
    vocab = fit_vocabulary(train_tf, "review_id", n_train).cache()
    size = max(vocab.count(), 1)
    feats = dense_features(tfidf_weights(tf, vocab, "review_id"), "review_id", size)
    empty = array_to_vector(F.array_repeat(F.lit(0.0), size))
    data = (docs.select("review_id", "split", F.col("label").cast("double").alias("label"))
            .join(feats, "review_id", "left").withColumn("features", F.coalesce("features", empty)))
    model = LogisticRegression(regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, maxIter=200).fit(
        data.filter(F.col("split") == "train"))
    scored = model.transform(data.filter(F.col("split") == "validation"))
    return classification_report(scored.withColumn("pred", F.col("prediction").cast("int")), "label", "pred")


def _tokens(col: str) -> F.Column:
    return F.filter(F.split(F.lower(F.col(col)), r"(?U)\s+"), lambda t: t != "")


def word_vector_model(docs: DataFrame, passes: int = 3, words_per_task: int = 500_000):
    """Skip-gram vectors; tasks learn side by side, so their number follows the corpus and small ones use a single task."""
    tokens = docs.select(_tokens("review").alias("tokens"))
    words = tokens.agg(F.sum(F.size("tokens"))).first()[0] or 0
    w2v = Word2Vec(vectorSize=128, windowSize=5, minCount=5, seed=SEED, inputCol="tokens", outputCol="vec",
                   numPartitions=words // words_per_task + 1, maxIter=passes)
    return w2v.fit(tokens)


def review_word_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """128-dimensional skip-gram vectors for every whitespace token seen at least five times."""
    model = word_vector_model(_documents(spark, base_dir))
    return model.getVectors().select("word", vector_to_array("vector", "float32").alias("vector"))


def max_pooled(docs: DataFrame, vectors: DataFrame, key: str, size: int = 128) -> DataFrame:
    """(doc, features): element-wise maximum of the vectors of its known tokens; zeros when none."""
    toks = docs.select(key, F.explode(_tokens("review")).alias("word"))
    pooled = (toks.join(vectors, "word").groupBy(key)
              .agg(Summarizer.max(F.col("vector")).alias("features")))
    zeros = array_to_vector(F.array_repeat(F.lit(0.0), size))
    return docs.select(key).distinct().join(pooled, key, "left").withColumn(
        "features", F.coalesce("features", zeros))


def review_embedding_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed-forward classifier on max-pooled word vectors, reported on the validation reviews."""
    docs = _labelled(spark, base_dir).cache()
    vectors = word_vector_model(_documents(spark, base_dir)).getVectors()
    feats = max_pooled(docs, vectors, "review_id")
    data = docs.select("review_id", "split", F.col("label").cast("double").alias("label")).join(feats, "review_id")
    mlp = MultilayerPerceptronClassifier(layers=[128, 64, 2], maxIter=200, seed=SEED, blockSize=128)
    model = mlp.fit(data.filter(F.col("split") == "train"))
    scored = model.transform(data.filter(F.col("split") == "validation"))
    return classification_report(scored.withColumn("pred", F.col("prediction").cast("int")), "label", "pred")


def sequence_matrix(docs: DataFrame, vectors: DataFrame, key: str, rows: int = 100, size: int = 128,
                    mode: str = "cyclic") -> DataFrame:
    """(doc, matrix): ``rows`` × ``size`` word-vector rows per document.

    ``cyclic``: for n words, row i holds word i mod n while i ≤ rows − n, and is
    zero after that; ``pad``: row i holds word i, zeros past the end. Unknown
    words are zero rows; an empty text is all zeros.
    """
    toks = docs.select(key, F.posexplode(_tokens("review")).alias("i", "word"))
    known = toks.join(vectors.select("word", vector_to_array("vector", "float32").alias("v")), "word", "left")
    zero = F.array_repeat(F.lit(0.0).cast("float"), size)
    # places count from 0 without gaps, so a word is found by its place in the sorted list
    per_doc = known.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("i", "v")))["v"].alias("_words"))
    n = F.size("_words")

    def row(i):
        fits, at = (i <= F.lit(rows) - n, F.pmod(i, n)) if mode == "cyclic" else (i < n, i)
        return F.coalesce(F.when(fits, F.get("_words", at)), zero)

    matrix = F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), row)
    out = per_doc.select(key, matrix.alias("matrix"))
    empty = F.array_repeat(zero, rows)
    return docs.select(key).distinct().join(out, key, "left").withColumn("matrix", F.coalesce("matrix", empty))


def review_sequence_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cyclic 100 × 128 word-vector matrix per review, input for sequence classifiers."""
    docs = _documents(spark, base_dir).cache()
    vectors = word_vector_model(docs).getVectors()
    return sequence_matrix(docs, vectors, "review_id")


def review_subword_encoding(spark: SparkSession, base_dir: str, max_len: int = 100) -> DataFrame:
    """Subword ids of each review with start and end marks, cut or padded to ``max_len``, and attention masks."""
    vocabulary = read_table(spark, base_dir, "subword_vocab", ["subword_id", "subword"])
    return encode_texts(_documents(spark, base_dir), vocabulary, "review_id", "review", max_len)


def review_batch_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned review sentences scored in Arrow batches by the trained TF-IDF logistic model; arg-max class.

    The classifier is fitted on the labelled training reviews and supplied to
    the scorer as its weight vector, the way a saved model would be.
    """
    docs = _labelled(spark, base_dir).filter(F.col("split") == "train").cache()
    n_train = docs.count()
    tf = term_frequencies(docs, "review_id", "review")
    vocab = fit_vocabulary(tf, "review_id", n_train).cache()
    size = max(vocab.count(), 1)
    feats = dense_features(tfidf_weights(tf, vocab, "review_id"), "review_id", size)
    train = docs.select("review_id", F.col("label").cast("double").alias("label")).join(feats, "review_id")
    model = LogisticRegression(regParam=1.0 / max(n_train, 1), maxIter=200).fit(train)
    coef = model.coefficients.toArray()
    import numpy as np
    weights = np.vstack([np.zeros_like(coef), coef])
    intercepts = np.array([0.0, model.intercept])

    raw = read_table(spark, base_dir, "reviews")
    sentences, _ = clean_reviews(raw, text="review", key="review_id", group="rating", spam=SPAM,
                                 phrases=PROMO_PHRASES, rules=ABBREVIATIONS)
    sentences = sentences.withColumn("doc", F.concat_ws(":", "review_id", "sentence_no"))
    s_tf = term_frequencies(sentences, "doc", "review")
    s_feats = dense_features(tfidf_weights(s_tf, vocab, "doc"), "doc", size).select(
        "doc", vector_to_array("features").alias("x"))
    zeros = F.array_repeat(F.lit(0.0), size)
    scored_in = sentences.join(s_feats, "doc", "left").withColumn("x", F.coalesce("x", zeros))
    label = batch_score(scored_in, logistic_predict_fn(weights, intercepts), ["x"], [size])
    return scored_in.select("review_id", "sentence_no", F.col("review").alias("text"),
                            label.cast("int").alias("predicted_label"))


def corrected_review_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-empty review, in ``review_id`` order, beside its hand-corrected text.

    The corrected copy is a plain list of lines of which some were lost, split or left
    blank, so the line beside a review need not be its own; ``aligned`` is.
    """
    reviews = (_documents(spark, base_dir).filter(F.trim(F.regexp_replace("review", r"\s+", " ")) != "")
               .select("review_id", F.col("review").alias("text")))
    lines = read_table(spark, base_dir, "reviews_corrected").select("line_no", F.col("review").alias("text"))
    return (align_lines(reviews, lines, "review_id", "line_no")
            .withColumnsRenamed({"text": "original", "beside": "corrected"}))


_DOCS_SQL = """
docs AS (SELECT DISTINCT ON (review_id) review_id, review FROM reviews WHERE review IS NOT NULL ORDER BY review_id),
tok AS (SELECT review_id, unnest(regexp_extract_all(lower(review), '[\\p{L}\\p{Nd}_]{2,}')) AS term FROM docs),
tf AS (SELECT review_id, term, count(*) AS tf FROM tok GROUP BY 1, 2),
n AS (SELECT count(*) AS n FROM docs),
stats AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY 1),
vocab AS (
  SELECT term, df, ln((1 + n) / (1 + df)) + 1 AS idf FROM stats, n
  WHERE df >= 5 AND df <= 0.8 * n ORDER BY total DESC, term LIMIT 3000
)"""

REVIEW_TFIDF_SQL = "WITH " + _DOCS_SQL + """,
raw AS (SELECT t.review_id, t.term, (1 + ln(t.tf)) * v.idf AS w FROM tf t JOIN vocab v USING (term))
SELECT review_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY review_id)) AS weight FROM raw
"""

RATING_LABEL_AGREEMENT_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) review_id, rating, label FROM reviews ORDER BY review_id),
x AS (SELECT label, CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS pred FROM r
      WHERE label IS NOT NULL AND rating IS NOT NULL),
c AS (SELECT k AS cls,
        count(*) FILTER (WHERE label = k AND pred = k) AS tp, count(*) FILTER (WHERE pred = k) AS pp,
        count(*) FILTER (WHERE label = k) AS t, (SELECT count(*) FROM x) AS n
      FROM x, (VALUES (0), (1)) v(k) GROUP BY k),
m AS (SELECT cls, t, n, CASE WHEN pp > 0 THEN tp / pp ELSE 0 END AS p, CASE WHEN t > 0 THEN tp / t ELSE 0 END AS r
      FROM c),
f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM m)
SELECT CAST(cls AS VARCHAR) AS class, p AS precision, r AS recall, f1, CAST(t AS BIGINT) AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL,
  (SELECT count(*) FILTER (WHERE label = pred) FROM x) / (SELECT count(*) FROM x), (SELECT count(*) FROM x)
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), max(n) FROM f
UNION ALL SELECT 'weighted avg', sum(p * t) / max(n), sum(r * t) / max(n), sum(f1 * t) / max(n), max(n) FROM f
"""

REVIEW_LABELLING_SAMPLE_SQL = """
SELECT review_id, min(review) AS review FROM reviews WHERE label IS NULL AND regexp_matches(review, '[^\\s\\x{85}\\p{Z}]')
GROUP BY review_id ORDER BY md5(review_id || ':42') LIMIT 500
"""
