"""Relational building blocks: reshaping, keyed unions and set operations, seeded samples, corrections."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reshape_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                    drop_regex: str | None = None, rename: dict | None = None, prefix: str = "") -> DataFrame:
    """Selects and orders ``keep`` (default: all), drops by name or pattern, renames, then prefixes."""
    cols = list(keep) if keep else list(df.columns)
    cols = [c for c in cols if c not in set(drop) and not (drop_regex and re.search(drop_regex, c))]
    rename = rename or {}
    return df.select(*[F.col(c).alias(prefix + rename.get(c, c)) for c in cols])


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows (all when fewer), the ones with the smallest md5 of ``key:seed``; reproducible anywhere.

    A count per range of hashes finds the range in which the sample ends. Lower ranges
    are taken whole and only that one is ordered, so no task sends ``n`` rows of its own.
    """
    drawn = df.withColumn("_h", F.md5(F.concat_ws(":", F.col(key).cast("string"), F.lit(str(seed)))))
    leading = F.substring("_h", 1, 4)  # 65,536 ranges at most
    taken, last = 0, None
    for start, count in sorted(drawn.groupBy(leading).count().collect()):
        if taken + count > n:
            last = start
            break
        taken += count
    if last is None:
        return df
    edge = drawn.filter(leading == last).orderBy("_h", key).limit(n - taken)
    return drawn.filter(leading < last).unionByName(edge).drop("_h")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Appends by column name; columns missing from a side are NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def union_distinct(dfs: Sequence[DataFrame], keys: Sequence[str] | None = None) -> DataFrame:
    """Union without repeats; with ``keys``, a key's row comes from the earliest source that has it."""
    if not keys:
        return union_all(*dfs).distinct()
    tagged = union_all(*[d.withColumn("_src", F.lit(i)) for i, d in enumerate(dfs)])
    row = F.struct(*[F.col(c) for c in tagged.columns if c != "_src"])
    return tagged.groupBy(*keys).agg(F.min_by(row, F.col("_src")).alias("_r")).select("_r.*")


def intersect_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys present in both."""
    return a.select(*keys).intersect(b.select(*keys))


def except_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys of ``a`` absent from ``b``."""
    return a.select(*keys).subtract(b.select(*keys))


def apply_corrections(table: DataFrame, corrections: DataFrame, key: str) -> DataFrame:
    """Curated rows replace every row with the same key; other rows stay."""
    kept = table.join(corrections.select(key).distinct(), key, "left_anti")
    return kept.unionByName(corrections.select(*table.columns))
