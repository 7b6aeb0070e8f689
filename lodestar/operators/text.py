"""Text preparation and TF-IDF weighting as relational jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.reviews import replace_words, split_sentences, strip_emoji, terms, trim_space, word_count
from lodestar.session import materialize


def clean_reviews(df: DataFrame, *, text: str, key: str, group: str, spam: Sequence[str],
                  phrases: Sequence[str], rules: Sequence[tuple[str, str]], min_words: int = 6
                  ) -> tuple[DataFrame, DataFrame]:
    """Review text → cleaned sentences, plus row counts per ``group`` value after each stage.

    Stages: emoji deleted; exact duplicate rows dropped; rows with NULL text or
    group dropped; texts equal to a spam entry dropped; split into sentences;
    sentences under ``min_words`` words dropped; sentences containing a phrase
    dropped (case-sensitive); lower-cased; whole-word rules applied; trimmed.
    """
    whole = df.withColumn(text, strip_emoji(text)).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    named = F.col(text).isNotNull() & F.col(group).isNotNull()
    wanted = named & ~F.coalesce(F.col(text).isin(*(strip_emoji(F.lit(s)) for s in spam)), F.lit(False)) if spam else named
    pieces = F.transform(F.when(wanted, split_sentences(text)), lambda piece, i: F.struct(i.alias("sentence_no"), piece.alias("piece")))
    long_ = F.filter("_pieces", lambda p: word_count(p["piece"]) >= min_words)
    kept = F.filter("_long", lambda p: ~reduce(or_, (p["piece"].contains(phrase) for phrase in phrases), F.lit(False)))
    # one row per distinct review, written once: sentences and all counts come from it
    reviews = materialize(whole.withColumn("_named", named).withColumn("_wanted", wanted).withColumn("_pieces", pieces)
                          .withColumn("_long", long_).withColumn("_kept", kept)
                          .select(key, group, "_copies", "_named", "_wanted", F.size("_pieces").alias("_split"),
                                  F.size("_long").alias("_long"), "_kept"), "reviews")
    out = reviews.filter("_wanted").select(key, group, F.inline("_kept")).select(
        key, F.col("sentence_no").cast("int"), group, trim_space(replace_words(F.lower("piece"), rules)).alias(text))
    rows = {"emoji_removed": F.sum("_copies"), "duplicates_dropped": F.count(F.lit(1)), "nulls_dropped": F.count_if("_named"),
            "spam_dropped": F.count_if("_wanted"), "split": F.sum(F.when(F.col("_wanted"), F.col("_split"))),
            "short_dropped": F.sum(F.when(F.col("_wanted"), F.col("_long"))),
            "phrases_dropped": F.sum(F.when(F.col("_wanted"), F.size("_kept")))}
    counts = reviews.groupBy(group).agg(F.array(*(F.struct(F.lit(stage).alias("stage"), n.cast("long").alias("rows"))
                                                  for stage, n in rows.items())).alias("_stages"))
    return out, counts.select(group, F.inline("_stages")).filter("rows > 0").select("stage", group, "rows")


def term_frequencies(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(doc, term, tf) with terms from :func:`lodestar.functions.reviews.terms`."""
    return (docs.select(key, F.explode(terms(text)).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf")))


def fit_vocabulary(tf: DataFrame, key: str, n_docs: int, min_df: int = 5, max_df: float = 0.8,
                   max_features: int = 3000) -> DataFrame:
    """(term, df, idf, index): terms within the document-frequency bounds, the most frequent first.

    The result has at most ``max_features`` rows, which bounds any broadcast of it.
    """
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    kept = stats.filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_docs)))
    top = kept.orderBy(F.desc("total"), F.asc("term")).limit(max_features)
    idf = F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0
    return top.select("term", "df", idf.alias("idf"),
                      (F.row_number().over(Window.orderBy(F.desc("total"), F.asc("term"))) - 1).alias("index"))


def tfidf_weights(tf: DataFrame, vocab: DataFrame, key: str) -> DataFrame:
    """(doc, term, index, weight): sublinear tf × idf, L2-normalised per document over the vocabulary."""
    # the vocabulary is capped at max_features rows
    j = tf.join(F.broadcast(vocab.select("term", "idf", "index")), "term")
    raw = (1.0 + F.log(F.col("tf"))) * F.col("idf")
    w = j.withColumn("_raw", raw)
    norms = w.groupBy(key).agg(F.sqrt(F.sum(F.col("_raw") * F.col("_raw"))).alias("_norm"))
    return w.join(norms, key).select(key, "term", "index", (F.col("_raw") / F.col("_norm")).alias("weight"))


def dense_features(weights: DataFrame, key: str, size: int) -> DataFrame:
    """(doc, features) with a dense vector of ``size`` entries built inside each document's row."""
    from pyspark.ml.functions import array_to_vector
    per_doc = weights.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("index", "weight"))).alias("_m"))
    arr = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                      lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0)))
    return per_doc.select(key, array_to_vector(arr).alias("features"))
