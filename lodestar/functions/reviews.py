"""Review text expressions: emoji removal, sentence splitting, word counts and whole-word rewrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code point ranges deleted as emoji and pictographs, in the order the cleaner lists them.
EMOJI_RANGES = [(0x1F600, 0x1F64F), (0x1F300, 0x1F5FF), (0x1F680, 0x1F6FF), (0x1F1E0, 0x1F1FF),
                (0x2702, 0x27B0), (0x1F700, 0x1FBFF)]
EMOJI_PATTERN = "[" + "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in EMOJI_RANGES) + "]"
# A newline, a run of dots, or a single dot unless it sits between two digits.
SENTENCE_BREAK = r"\n|\.{2,}|\.(?![0-9])|(?<![0-9])\."
WORD_CHAR = r"[\p{L}\p{Nd}_]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_emoji(col: Column | str) -> Column:
    """Deletes the emoji code point ranges; U+FE0F and U+2B50 are outside them and stay."""
    return F.regexp_replace(_c(col), EMOJI_PATTERN, "")


def split_sentences(col: Column | str) -> Column:
    """Pieces between sentence breaks, empty pieces kept, so positions stay stable."""
    return F.split(_c(col), SENTENCE_BREAK, -1)


def word_count(col: Column | str) -> Column:
    """Number of words separated by Unicode whitespace (a non-breaking space separates too)."""
    return F.regexp_count(_c(col), F.lit(r"(?U)\S+"))


def trim_space(col: Column | str) -> Column:
    """Strips leading and trailing Unicode whitespace, non-breaking spaces included."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def replace_words(col: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Applies whole-word replacements in order, each on the result of the previous one.

    A word is a maximal run of Unicode letters, digits and underscores.
    """
    out = _c(col)
    for word, repl in rules:
        pattern = f"(?<!{WORD_CHAR}){word}(?!{WORD_CHAR})"
        out = F.regexp_replace(out, pattern, repl)
    return out


def terms(col: Column | str, min_len: int = 2) -> Column:
    """Lower-cased maximal runs of at least ``min_len`` word characters."""
    return F.regexp_extract_all(F.lower(_c(col)), F.lit(f"{WORD_CHAR}{{{min_len},}}"), 0)


def clean_text(col: Column | str, lower: bool = False) -> Column:
    """Line breaks and non-breaking spaces become spaces, runs of spaces collapse, ends are trimmed."""
    out = F.regexp_replace(_c(col), r"[\r\n\t ]+", " ")
    out = trim_space(F.regexp_replace(out, " {2,}", " "))
    return F.lower(out) if lower else out
