"""Classification reports from global confusion counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classification_report(df: DataFrame, label: str, pred: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Per class precision, recall, F1 and support; accuracy; macro and support-weighted means.

    One aggregate computes every count; the report rows are expressions over
    that single row. A class never predicted has precision 0, and F1 is 0 when
    precision and recall are both 0.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == F.col(pred)).alias("correct")]
    for c in classes:
        aggs += [F.count_if((F.col(label) == c) & (F.col(pred) == c)).alias(f"tp{c}"),
                 F.count_if(F.col(pred) == c).alias(f"pp{c}"), F.count_if(F.col(label) == c).alias(f"t{c}")]
    one = df.agg(*aggs)

    def prf(c):
        p = F.when(F.col(f"pp{c}") > 0, F.col(f"tp{c}") / F.col(f"pp{c}")).otherwise(0.0)
        r = F.when(F.col(f"t{c}") > 0, F.col(f"tp{c}") / F.col(f"t{c}")).otherwise(0.0)
        f = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(0.0)
        return p, r, f

    rows = []
    per = {c: prf(c) for c in classes}
    for c in classes:
        p, r, f = per[c]
        rows.append(F.struct(F.lit(str(c)).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                             F.col(f"t{c}").cast("bigint").alias("support")))
    acc = F.try_divide(F.col("correct").cast("double"), F.col("n"))
    rows.append(F.struct(F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), acc.alias("f1"),
                         F.col("n").cast("bigint").alias("support")))
    k = float(len(classes))
    rows.append(F.struct(F.lit("macro avg").alias("class"),
                         (sum(per[c][0] for c in classes) / k).alias("precision"),
                         (sum(per[c][1] for c in classes) / k).alias("recall"),
                         (sum(per[c][2] for c in classes) / k).alias("f1"), F.col("n").cast("bigint").alias("support")))

    def wavg(i):
        return F.try_divide(sum(per[c][i] * F.col(f"t{c}") for c in classes), F.col("n"))

    rows.append(F.struct(F.lit("weighted avg").alias("class"), wavg(0).alias("precision"), wavg(1).alias("recall"),
                         wavg(2).alias("f1"), F.col("n").cast("bigint").alias("support")))
    return one.select(F.inline(F.array(*rows)))
