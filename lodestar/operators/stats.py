"""Summary statistics as single-pass aggregates over wide tables.

Every operator here computes all of its columns in one aggregate over the
table as stored (no unpivot of the input), then reshapes the one result row.
Aggregates are partial, so the shuffle carries one small buffer per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SKETCH = 10_000  # rank errors are at most one in so many rows


def exact_percentiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], few: int = 100_000) -> dict[str, list[float | None]]:
    """Per column, its linearly interpolated percentiles, exact with bounded memory.

    A sketch brackets each percentile between two values. The bracket is narrowed by
    further sketches until it holds at most ``few`` rows, or no longer shrinks because
    rows share values; only what lies inside is then counted value by value. Null
    counts in no percentile, and a column without values has none.
    """
    counts = df.agg(*(F.count(c) for c in cols)).first()
    wanted = {(c, p): (n - 1) * p for c, n in zip(cols, counts) for p in probs if n}  # position from 0
    bounds: dict = {t: (None, None) for t in wanted}
    inside, below = {(c, p): n for c, n in zip(cols, counts) for p in probs}, dict.fromkeys(wanted, 0)
    open_ = set(wanted)

    def within(target) -> Column:
        value, (low, high) = F.col(target[0]).cast("double"), bounds[target]
        return value if low is None else F.when(value.between(low, high), value)

    while open_ := {t for t in open_ if inside[t] > few}:
        order = sorted(open_)
        margin = 4.0 / SKETCH
        at = [(wanted[t] - below[t]) / inside[t] for t in order]
        found = df.agg(*(F.percentile_approx(within(t), [max(0.0, a - margin), min(1.0, a + margin)], SKETCH)
                         for t, a in zip(order, at))).first()
        tried = {t: tuple(edges) for t, edges in zip(order, found)}
        sizes = df.agg(*(c for t in order for c in (F.count_if(F.col(t[0]).cast("double") < tried[t][0]),
                                                    F.count_if(F.col(t[0]).cast("double").between(*tried[t]))))).first()
        for i, t in enumerate(order):
            under, held = sizes[2 * i], sizes[2 * i + 1]
            smaller = held < inside[t] and under <= wanted[t] <= under + held - 1
            if smaller:
                bounds[t], below[t], inside[t] = tried[t], under, held
            if not smaller or tried[t][0] == tried[t][1]:
                open_.discard(t)
    if not wanted:
        return {c: [None] * len(probs) for c in cols}
    order = sorted(wanted)
    found = df.agg(*(F.percentile(within(t), (wanted[t] - below[t]) / max(inside[t] - 1, 1)) for t in order)).first()
    values = dict(zip(order, found))
    return {c: [values.get((c, p)) for p in probs] for c in cols}


def describe(df: DataFrame, cols: Sequence[str], quartiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Per column: count, mean, sample deviation, min, linearly interpolated quartiles, max."""
    exact = exact_percentiles(df, cols, quartiles)
    aggs: list[Column] = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                 F.min(x).cast("double").alias(f"lo{i}"), F.max(x).cast("double").alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"n{i}").alias("count"),
                              F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("std"),
                              F.col(f"lo{i}").alias("min"),
                              *[F.lit(v).cast("double").alias(f"p{int(round(q * 100))}") for q, v in zip(quartiles, exact[c])],
                              F.col(f"hi{i}").alias("max")) for i, c in enumerate(cols)])
    return one.select(F.inline(rows))


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     relative_error: float = 1e-4) -> DataFrame:
    """(measure, p, value) from Greenwald-Khanna sketches; rank error at most ``relative_error`` × n.

    Sketches merge across tasks, so memory is bounded by the error, not the data.
    """
    accuracy = int(math.ceil(1.0 / relative_error))
    one = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(f"q{i}")
                   for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("measure"), F.lit(p).alias("p"), F.col(f"q{i}")[j].alias("value"))
                     for i, c in enumerate(cols) for j, p in enumerate(probs)])
    return one.select(F.inline(rows))


def equal_width_histogram(df: DataFrame, key: str, value: str, bins: int = 10) -> DataFrame:
    """Per key: counts in ``bins`` equal-width bins between its min and max; the last bin is closed.

    Empty bins appear with count 0. When min = max every value falls in bin 0.
    The per-key min/max table joins back to the values (AQE broadcasts it when small).
    """
    # equal readings of a key travel as one row with their number
    vals = (df.select(key, F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
            .groupBy(key, "v").agg(F.count(F.lit(1)).alias("n")))
    stats = vals.groupBy(key).agg(F.min("v").alias("lo"), F.max("v").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / bins)
    b = F.when(F.col("w") == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")), F.lit(bins - 1))).cast("int")
    counts = vals.join(stats, key).groupBy(key, b.alias("bin")).agg(F.sum("n").alias("count"))
    grid = stats.select(key, "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, [key, "bin"], "left")
            .select(key, "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def nice_bin_width(lo: float, hi: float) -> int:
    """Bin width of about a tenth of the range, rounded to 1, 2, 2.5 or 5 × 10^(d-1), then truncated."""
    raw = int((int(hi) - lo) / 10)
    if raw == 0:
        return 1
    scale = 10 ** (len(str(abs(raw))) - 1)
    best = min((abs(raw - m * scale), -m * scale) for m in (1, 2, 2.5, 5))
    return int(-best[1])


def nice_histogram(df: DataFrame, value: str) -> DataFrame:
    """Histogram with a rounded bin width; bins start at the last multiple of the width ≤ min.

    The range is one aggregate; the two scalars then parameterise the binning,
    which is a partial aggregate on the bin number.
    """
    vals = df.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin_start double, bin_end double, count bigint")
    width = nice_bin_width(lo, hi)
    first = math.floor(lo / width) * width
    last_bin = int(math.floor((hi - first) / width))
    counts = vals.groupBy(F.floor((F.col("v") - F.lit(first)) / F.lit(width)).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = spark.range(0, last_bin + 1).select(F.col("id").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select((F.lit(float(first)) + F.col("bin") * F.lit(float(width))).alias("bin_start"),
                    (F.lit(float(first)) + (F.col("bin") + 1) * F.lit(float(width))).alias("bin_end"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    Each unordered pair is aggregated once and emitted both ways, so the matrix
    is exactly symmetric. NULL when fewer than two rows or a constant column.
    """
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        a, b = F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")
        aggs += [F.regr_count(a, b).alias(f"n_{i}_{j}"), F.regr_sxy(a, b).alias(f"sxy_{i}_{j}"),
                 F.regr_sxx(a, b).alias(f"sxx_{i}_{j}"), F.regr_syy(a, b).alias(f"syy_{i}_{j}")]
    one = df.agg(*aggs)
    structs = []
    for i, j in pairs:
        n, sxy, sxx, syy = (F.col(f"{s}_{i}_{j}") for s in ("n", "sxy", "sxx", "syy"))
        if i == j:
            corr = F.when((n >= 2) & (sxx > 0), F.lit(1.0))
        else:
            corr = F.when(n >= 2, F.try_divide(sxy, F.sqrt(sxx * syy)))
        for a, b in {(i, j), (j, i)}:
            structs.append(F.struct(F.lit(cols[a]).alias("col_a"), F.lit(cols[b]).alias("col_b"),
                                    corr.alias("corr"), n.cast("bigint").alias("n")))
    return one.select(F.inline(F.array(*structs)))


def trend_lines(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Least-squares line y = intercept + slope·x for each x, over rows where both are non-null."""
    aggs = []
    for i, x in enumerate(xs):
        yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
        aggs += [F.regr_count(yy, xx).alias(f"n{i}"), F.regr_sxy(yy, xx).alias(f"sxy{i}"),
                 F.regr_sxx(yy, xx).alias(f"sxx{i}"), F.regr_avgx(yy, xx).alias(f"ax{i}"),
                 F.regr_avgy(yy, xx).alias(f"ay{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, x in enumerate(xs):
        slope = F.when(F.col(f"sxx{i}") > 0, F.col(f"sxy{i}") / F.col(f"sxx{i}"))
        rows.append(F.struct(F.lit(x).alias("x"), slope.alias("slope"),
                             (F.col(f"ay{i}") - slope * F.col(f"ax{i}")).alias("intercept"),
                             F.col(f"n{i}").cast("bigint").alias("n")))
    return one.select(F.inline(F.array(*rows)))
