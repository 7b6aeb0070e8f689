"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight. A source whose
share exceeds what its texts give in the allowed number of passes is clamped there,
and the excess goes to the others by weight, until no share exceeds its clamp. A
target is then met by whole passes over the source plus a seeded draw of whole
documents for the remaining fraction of a pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import texts
from lodestar.operators.ordering import prefix_sums, row_positions
from lodestar.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE, MAX_PASSES, SEED = 1.5, 2.0, 42


def source_order(source: str) -> list[Column]:
    """Sort keys that put sources in code-point order, null last."""
    return [F.col(source).isNull(), F.col(source)]


def water_fill(sources: DataFrame, total: float, passes: float = MAX_PASSES) -> DataFrame:
    """Adds ``target`` to one row per source with ``source_size`` and ``weight``.

    Each round clamps every source whose share of what is left exceeds ``passes``
    times its size; the rounds end when none does. Only sums reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(passes))
    level = 0.0  # words per unit of weight; it only rises
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")))).first()
        if not row[1]:
            break
        new = (total - row[0]) / row[1]
        if new <= level * (1 + 1e-12):
            break
        level = new
    if level and not row[1]:
        return sources.withColumn("target", cap)
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))


def mix_sources(df: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
                weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE, passes: float = MAX_PASSES,
                seed: int = SEED) -> DataFrame:
    """Every row of ``df`` with ``size``, ``source_size``, ``target`` and ``copies``, the times it appears in the mix.

    Sources in code-point order (null last, a source of its own) take ``weights`` in
    turn; the mix holds ``share`` times all sizes. Within a source, documents are laid
    end to end in a seeded random order, and those whose middle lies within the last,
    unfinished pass get one more copy, so a source misses its target by at most half
    a document. Rows with equal ids and sizes are treated alike. Only ids and sizes are
    sorted; the rows themselves meet one line per source that says where to stop.
    """
    def place(key_: Column, size_: Column) -> Column:
        return F.struct(F.xxhash64(key_, F.lit(seed)).alias("draw"), key_.alias("key"), size_.alias("size"))

    sizes = materialize(df.select(F.col(source).alias("_source"), place(F.col(key), size).alias("_place"))
                        .select("_source", "_place", F.col("_place.size").alias("_size")), "mixing")
    order = source_order("_source")
    ranked = row_positions(sizes.groupBy("_source").agg(F.sum("_size").alias("source_size")), order, "_rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    placed = materialize(prefix_sums(ranked.withColumn("weight", weight), order, "source_size", "_start"), "mixing")
    total = float(placed.agg(F.sum("source_size")).first()[0] or 0)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    filled = materialize(water_fill(placed, share * total, passes).withColumn("_whole", whole)
                         .withColumn("_rest", F.col("target") - whole * F.col("source_size")), "mixing")
    laid = prefix_sums(sizes, [*order, F.col("_place")], "_size", "_before").withColumnRenamed("_source", "_from")
    within = F.col("_before") - F.col("_start") + F.col("_size") / 2 < F.col("_rest")
    stops = (laid.join(filled, F.col("_from").eqNullSafe(F.col("_source"))).filter(within)
             .groupBy("_from").agg(F.max("_place").alias("_stop")))
    plan = materialize(filled.join(stops, F.col("_from").eqNullSafe(F.col("_source")), "left")
                       .select("_source", "source_size", "target", "_whole", "_stop"), "mixing")
    own = [c for c in df.columns if c not in ("size", "source_size", "target", "copies")]
    extra = F.coalesce(place(F.col(key), F.col("_size")) <= F.col("_stop"), F.lit(False)).cast("long")
    return (df.withColumn("_size", size).select(*own, "_size").join(plan, F.col(source).eqNullSafe(F.col("_source")))
            .select(*own, F.col("_size").alias("size"), "source_size", "target", (F.col("_whole") + extra).alias("copies")))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    mixed = mix_sources(texts.documents(spark, base_dir), texts.word_count("text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The mix itself: every document as often as its source's target asks for."""
    mixed = mix_sources(docs, texts.word_count("text"))
    return (mixed.filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc_id", "text", "lang", "source", "n_chars"))
