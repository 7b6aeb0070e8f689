"""From raw documents to token counts of a training mix, one written table per stage.

Rejects low-quality documents, keeps one of each near-duplicate group, cuts strings
that repeat across documents, mixes the sources to their target weights and encodes
the result with a byte-level BPE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.llm import bpe, mixing, quality_rules, simhash, suffix_array, texts
from lodestar.session import materialize


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token count and digests of every document of the mix."""
    return bpe.encode_documents(spark, docs)


STAGES = [
    ("quality rules", quality_rules.clean_documents),
    ("near duplicates", simhash.first_of_each_group),
    ("repeated strings", suffix_array.without_repeats),
    ("source mix", mixing.repeat_documents),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Takes the ``documents`` table through all stages; each reads what the one before wrote."""
    docs = texts.documents(spark, base_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
