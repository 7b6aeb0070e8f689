"""Line-first cleaning: judge every line, drop the failing ones, reject texts that lose too much.

A line fails when it is mostly symbols or separators (tables of links, garbled
text), when it shouts, when it repeats the same word over and over, when it is a
known notice, or when it belongs to a vertical menu: three or more short lines in
a row without closing punctuation. A text is rejected when more than
``MAX_LOST`` of its words stood on failing lines.
"""

from __future__ import annotations

import re
from collections import Counter
from operator import eq

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import texts

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
MAX_LOST = 0.3
MIN_WORDS = 50
CLOSING = (".", "!", "?", ":", ";", "…", "。", "！", "？", '"', "'", "”", "’", "»", ")")
NOTICE = re.compile(rb"all rights reserved|(licensed|released) under|cookie|privacy policy|terms of (use|service)|"
                    rb"subscribe|sign up|log in|click here|read more|skip to content|javascript", re.I)
NOTICE_WORDS = 15
MENU_WORDS, MENU_LINES = 4, 3

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lost_words long, clean_text string, base_failed boolean, kept boolean")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice, its first place included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered += i + 3 - max(end, i)
            end = i + 3
    return covered


def line_fails(line: bytes, words: list[bytes]) -> bool:
    """Whether one line with words is symbols, shouting, one word repeated, or a notice."""
    n = len(words)
    if len(line) - len(line.translate(None, SYMBOLS)) > 0.25 * n:
        return True
    if n >= 5:
        capitals = sum(map(str.isupper, text := line.decode(errors="replace")))
        if line.count(b"!") > 0.5 * n or capitals > 0.6 * sum(map(str.isalpha, text)):
            return True
        if sum(map(eq, words, words[1:])) > 0.3 * n:
            return True
    return n <= NOTICE_WORDS and NOTICE.search(line) is not None


def clean(text: bytes) -> tuple[bytes, int, int]:
    """The text without failing lines, the words they held, and the number of repeated lines."""
    lines = text.split(b"\n")
    words = [line.split() for line in lines]
    short = [0 < len(w) <= MENU_WORDS and not line.rstrip(SPACES).decode(errors="replace").endswith(CLOSING)
             for line, w in zip(lines, words)]
    kept, lost, seen, repeated, run = [], 0, set(), 0, 0
    for i, (line, w) in enumerate(zip(lines, words)):
        if w:
            repeated += line in seen
            seen.add(line)
            if short[i] and run <= i:  # the menu that starts here, if it is one, ends before run
                run = next((k for k in range(i, len(lines)) if not short[k]), len(lines))
                menu = run - i >= MENU_LINES
            if short[i] and menu or line_fails(line, w):
                lost += len(w)
                continue
        kept.append(line)
    return b"\n".join(kept) if lost else text, lost, repeated


def line_quality(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with its measures, cleaned text and verdict.

    ``base_failed`` marks texts under ``MIN_WORDS`` words and texts with more than
    half of their words in repeated three-word windows; they are never kept. A null
    text counts as empty, and so fails.
    """
    def measure(batch: pa.RecordBatch) -> dict[str, list]:
        rows = []
        for raw in texts.utf8(batch.column(text)):
            words = raw.split()
            n, again = len(words), repeated_words(words)
            cleaned, lost, dup = clean(raw)
            failed = n < MIN_WORDS or 100 * again > 50 * n
            rows.append((n, len(b"".join(words).decode(errors="replace")), len(raw) - len(raw.translate(None, SYMBOLS)),
                         dup, again, lost, cleaned.decode(errors="replace"), failed,
                         not failed and lost <= MAX_LOST * n))
        names = [part.split()[0] for part in MEASURES.split(", ")]
        return dict(zip(names, map(list, zip(*rows))))

    return texts.map_batches(df.select(*dict.fromkeys([*keep, text])), measure, MEASURES, keep)


def document_line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return line_quality(texts.documents(spark, base_dir)).drop("clean_text")


def clean_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass, with their failing lines removed."""
    passed = line_quality(docs, keep=("doc_id", "lang", "source")).filter("kept")
    return passed.select("doc_id", F.col("clean_text").alias("text"), "lang", "source",
                         F.length("clean_text").cast("long").alias("n_chars"))
