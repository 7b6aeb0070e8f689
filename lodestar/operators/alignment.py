"""Aligning a text column with a corrected copy that lost, split or gained lines.

Lines are matched by content, not by counting shifts: a word sequence that occurs
once on each side ties its two lines together, wherever they stand. A line without
such a sequence takes the place that its nearest tied neighbours suggest, if the
words there agree. Any number and length of gaps costs the same single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.ordering import last_seen, row_positions
from lodestar.session import materialize

SHINGLE = 3
MIN_SHARED = 0.4


def words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def shared_words(a: Column, b: Column) -> Column:
    """Share of the distinct words of the shorter text that the other has too."""
    least = F.greatest(F.least(F.size(F.array_distinct(a)), F.size(F.array_distinct(b))), F.lit(1))
    return F.size(F.array_intersect(a, b)) / least


def _unique_shingles(lines: DataFrame, pos: str) -> DataFrame:
    """(shingle, pos) of the word sequences found exactly once in the column."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - SHINGLE + 1, F.lit(1)))
    all_ = lines.filter(F.size("_words") > 0).select(F.col("_pos").alias(pos), F.explode(
        F.transform(starts, lambda i: F.array_join(F.slice("_words", i, SHINGLE), " "))).alias("_shingle"))
    return all_.groupBy("_shingle").agg(F.min(pos).alias(pos), F.count(F.lit(1)).alias("_n")).filter("_n = 1").drop("_n")


def align_lines(original: DataFrame, corrected: DataFrame, order: str, line: str, text: str = "text",
                min_shared: float = MIN_SHARED) -> DataFrame:
    """One row per row of ``original`` with what stands beside it and what belongs to it.

    Both sides have a column ``text`` and are taken in the order of their unique keys
    ``order`` and ``line``. Adds ``position``, ``beside`` (the corrected line at the
    same position), ``aligned`` (the lines matched to the row, joined by spaces when
    one was split; null when it was lost) and ``misaligned`` (those two differ).
    """
    left = materialize(row_positions(original.select(order, text), [F.col(order)], "_pos")
                       .withColumn("_words", words(F.col(text))), "alignment")
    right = materialize(row_positions(corrected.select(line, text), [F.col(line)], "_pos")
                        .withColumn("_words", words(F.col(text))), "alignment")
    votes = (_unique_shingles(left, "i").join(_unique_shingles(right, "j"), "_shingle")
             .groupBy("j", "i").agg(F.count(F.lit(1)).alias("_votes")))
    tied = votes.groupBy("j").agg(F.max(F.struct("_votes", (-F.col("i")).alias("_i"))).alias("_best")).select(
        "j", (-F.col("_best._i")).alias("i"))
    lines = right.select(F.col("_pos").alias("j"), F.col("_words").alias("_there"), F.col(text).alias("_line")).join(tied, "j", "left")
    lines = lines.withColumn("_tie", F.when(F.col("i").isNotNull(), F.struct("j", "i")))
    near = last_seen(last_seen(lines, "j", "_tie", "_before"), "j", "_tie", "_after", descending=True)
    # after a tie come its own second half, the next row, or the row that keeps the distance
    guesses = F.when(F.col("i").isNotNull(), F.array("i")).otherwise(F.array_distinct(F.array(
        F.col("_before.i") + F.col("j") - F.col("_before.j"), F.col("_after.i") + F.col("j") - F.col("_after.j"),
        F.col("_before.i"), F.col("_after.i"))))
    tried = (near.select("j", "_line", "_there", F.explode(guesses).alias("_pos"))
             .join(left.select("_pos", "_words"), "_pos")
             .withColumn("_share", shared_words(F.col("_words"), F.col("_there"))).filter(F.col("_share") >= min_shared))
    chosen = tried.groupBy("j").agg(F.max(F.struct("_share", (-F.col("_pos")).alias("_p"), "_line")).alias("_c"))
    found = chosen.groupBy((-F.col("_c._p")).alias("_pos")).agg(
        F.array_sort(F.collect_list(F.struct("j", F.col("_c._line").alias("line")))).alias("_lines"))
    beside = right.select("_pos", F.col(text).alias("beside"))
    return (left.drop("_words").join(found, "_pos", "left").join(beside, "_pos", "left")
            .select(F.col("_pos").alias("position"), order, text, "beside",
                    F.when(F.col("_lines").isNotNull(), F.array_join("_lines.line", " ")).alias("aligned"))
            .withColumn("misaligned", ~F.col("beside").eqNullSafe(F.col("aligned"))))
