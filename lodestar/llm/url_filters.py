"""URL filters: hand-written rules first, then a list of unwanted URLs of any size.

URLs are compared in a canonical form. A blocked Bloom filter of the list, one row of
four 64-bit words per block, tells for most URLs that they are not listed, so only
possible hits are sent to the exact join that removes the filter's false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# query parameters that tell where a visitor came from, not which page is meant
TRACKING = r"^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|$)"
WORDS, BITS_PER_URL = 4, 12
MAX_BLOCKS = 1 << 19  # 16 MB of filter; longer lists get more false positives, which the exact join removes
SALTS = 8


@dataclass(frozen=True)
class Rule:
    """Verdict for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def part(url: Column, pattern: str) -> Column:
    """The first group of ``pattern``, matched after the first ``://``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://" + pattern, 1), F.lit(""))


def url_host(url: Column) -> Column:
    return F.translate(part(url, r"([^/?#]*)"), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return part(url, r"[^/?#]*([^?#]*)")


def canonical_url(url: Column) -> Column:
    """Host, path and query of a URL without what doesn't change the page; null if it names no host.

    Leaves out the scheme, ``www.``, the usual ports, a closing slash, the fragment and
    tracking parameters, and sorts the other parameters.
    """
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^www\.", ""), r":(80|443)?$", "")
    path = F.regexp_replace(url_path(url), r"/+$", "")
    query = F.filter(F.split(part(url, r"[^?#]*\?([^#]*)"), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    whole = F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&")))
                     .otherwise(""))
    return F.when(host != "", whole)


def filter_words(url: str) -> list[Column]:
    """The bits of a URL inside its block: two in each word."""
    bits = F.xxhash64(url, F.lit(1))

    def bit(number: int) -> Column:
        at = F.shiftright(bits, 6 * number).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), at)

    return [bit(2 * w).bitwiseOR(bit(2 * w + 1)) for w in range(WORDS)]


def block_of(url: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """(block, word0, ...): a blocked Bloom filter of the column ``canonical``, empty blocks left out."""
    words = [F.bit_or(word).alias(f"word{w}") for w, word in enumerate(filter_words("canonical"))]
    return listed.groupBy(block_of("canonical", blocks).alias("block")).agg(*words)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url",
               listed_url: str = "url", max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Key, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` of every row of ``pages``.

    The longest fitting rule decides, of equally long ones that with the longer host.
    Where none fits, a URL is blocked if ``listed`` holds it in canonical form, and
    allowed otherwise. ``listed`` is null where a rule decided. A URL that is null or has no ``://`` has
    an empty host and path, and is never listed. Rows that share a key are judged one by one.
    """
    known = listed.select(canonical_url(F.col(listed_url)).alias("canonical")).filter("canonical IS NOT NULL").distinct()
    blocks = 1
    wanted = known.count() * BITS_PER_URL // (64 * WORDS)
    while blocks < min(wanted, max_blocks):
        blocks *= 2
    host, path = F.col("host"), F.col("path")
    ordered = sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host)), reverse=True)
    rule = F.coalesce(*(F.when(r.fits(host, path), F.struct(F.lit(r.host + r.path).alias("rule"),
                                                            F.lit(r.verdict).alias("verdict"))) for r in ordered),
                      F.lit(None).cast("struct<rule: string, verdict: string>"))
    judged = (pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
                           canonical_url(F.col(url)).alias("canonical"))
              .withColumn("rule", rule).withColumn("block", block_of("canonical", blocks)))
    hit = F.lit(True)
    for w, word in enumerate(filter_words("canonical")):
        hit = hit & (F.col(f"word{w}").bitwiseAND(word) == word)
    tested = (judged.join(F.broadcast(bloom_blocks(known, blocks)), "block", "left")  # at most max_blocks rows
              .withColumn("possible", F.coalesce(hit & F.col("rule").isNull() & F.col("canonical").isNotNull(), F.lit(False)))
              .select(key, "host", "path", "canonical", "rule", "possible"))
    # one URL may make up much of the table, so both sides are salted
    spread = tested.filter("possible").withColumn("salt", F.pmod(F.xxhash64(key), F.lit(SALTS)))
    copies = known.select("canonical", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")).alias("salt"),
                          F.lit(True).alias("listed"))
    exact = spread.join(copies, ["canonical", "salt"], "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    rest = tested.filter("NOT possible").withColumn("listed", F.when(F.col("rule").isNull(), F.lit(False)))
    columns = [key, "host", "path", "rule", "listed"]
    return exact.select(*columns).unionByName(rest.select(*columns)).select(
        key, "host", "path", F.col("rule.rule").alias("rule"),
        F.coalesce("rule.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")
