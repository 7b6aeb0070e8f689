"""String parsing expressions: money, dates, flags and address splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.functions.payloads import python_literal_to_json


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_money(col: Column | str, scale: int = 4) -> Column:
    """``$120,000`` or ``120000`` → decimal(19, scale); other text → NULL."""
    cleaned = F.regexp_replace(F.regexp_replace(_c(col), r"^\$", ""), ",", "")
    return cleaned.try_cast(f"decimal(19,{scale})")


def parse_date(col: Column | str, fmt: str) -> Column:
    """Text in the Spark datetime pattern ``fmt`` → date; unparseable text → NULL."""
    return F.try_to_timestamp(_c(col), F.lit(fmt)).cast("date")


def yes_flag(col: Column | str, truthy: tuple[str, ...] = ("Y", "Yes")) -> Column:
    """True only for the listed spellings; everything else, NULL included, is false."""
    return F.coalesce(_c(col).isin(*truthy), F.lit(False))


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, NULL when empty."""
    return F.nullif(F.trim(_c(col)), F.lit(""))


def split_street_address(col: Column | str) -> tuple[Column, Column, Column]:
    """``number street, city`` → (street_number, street, city).

    Commas and the first space become dots and the parts are taken from the
    right, as a four-part dotted name is read; more than four parts gives NULLs.
    Parts are trimmed and empty ones are NULL.
    """
    dotted = F.regexp_replace(F.regexp_replace(_c(col), ",", "."), r"^([^ ]*) ", "$1.")
    parts = F.split(dotted, r"\.", -1)
    ok = F.size(parts) <= 4

    def part(i: int) -> Column:
        return F.when(ok, blank_to_null(F.try_element_at(parts, F.lit(-i))))

    return part(3), part(2), part(1)


def split_from_right(col: Column | str, sep: str = ",") -> tuple[Column, Column, Column, Column]:
    """``detail…, ward, district, city`` → (detail, ward, district, city) taken from the right.

    Parts are trimmed; missing parts are NULL. ``detail`` re-joins every part
    before the district with ``sep``.
    """
    parts = F.transform(F.split(_c(col), sep, -1), lambda p: F.trim(p))
    n = F.size(parts)
    city = F.try_element_at(parts, F.lit(-1))
    district = F.when(n >= 2, F.try_element_at(parts, F.lit(-2)))
    ward = F.when(n >= 3, F.try_element_at(parts, F.lit(-3)))
    detail = F.when(n >= 3, F.array_join(F.slice(parts, 1, n - 2), sep))
    return detail, ward, district, city


def whole_number_id(col: Column | str) -> Column:
    """Text holding a whole number, optionally written with a ``.0`` tail → bigint; anything else → NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]+(\.0+)?$"), F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("bigint"))


def parse_price_range(col: Column | str, currency: str = "đ") -> tuple[Column, Column]:
    """``20.000đ - 55.000đ`` → (20000, 55000); one amount gives min = max; other text → NULLs.

    Amounts use ``.`` as the thousands separator.
    """
    c = _c(col)
    amount = rf"([0-9][0-9.]*){currency}"
    both = rf"^\s*{amount}\s*-\s*{amount}\s*$"
    single = rf"^\s*{amount}\s*$"

    def num(s: Column) -> Column:
        return F.regexp_replace(s, r"\.", "").try_cast("double")

    lo = (F.when(c.rlike(both), num(F.regexp_extract(c, both, 1)))
          .when(c.rlike(single), num(F.regexp_extract(c, single, 1))))
    hi = (F.when(c.rlike(both), num(F.regexp_extract(c, both, 2)))
          .when(c.rlike(single), num(F.regexp_extract(c, single, 1))))
    return lo, hi


def parse_amount(col: Column | str, symbol: str = "đ", thousands: str = ",") -> Column:
    """``15,000đ`` → 15000.0: the text before the symbol, thousands separators removed."""
    return F.replace(F.substring_index(_c(col), symbol, 1), F.lit(thousands), F.lit("")).try_cast("double")


def packed_list(col: Column | str, sep: str = "*#*") -> Column:
    """A JSON list, a Python list literal or ``sep``-joined text → array of trimmed, non-empty strings.

    Numbers inside lists keep their decimal text. NULL or empty text gives an empty array.
    """
    import re
    c = F.trim(_c(col))
    strict = F.from_json(c, "array<string>")
    literal = python_literal_to_json(F.when(c.startswith("[") & strict.isNull(), c))  # only lists that JSON rejects
    as_list = F.coalesce(strict, F.from_json(literal, "array<string>"))
    joined = F.split(c, re.escape(sep))
    raw = F.when(c.startswith("["), as_list).otherwise(joined)
    return F.coalesce(F.filter(F.transform(raw, lambda v: F.trim(v)), lambda v: v.isNotNull() & (v != "")),
                      F.array().cast("array<string>"))


def tokens_after_marker(col: Column | str, markers: list[str]) -> Column:
    """The words after the first marker word (such as a ward prefix), joined by spaces; the input when none."""
    words = F.split(F.trim(_c(col)), r"\s+")
    pos = F.array_min(F.filter(F.transform(words, lambda w, i: F.when(w.isin(*markers), i + 1)),
                               lambda x: x.isNotNull()))
    after = F.array_join(F.slice(words, pos + 1, F.size(words)), " ")
    return F.when(pos.isNull() | (pos >= F.size(words)), _c(col)).otherwise(after)


def concat_fields(cols: list[Column | str], sep: str = "") -> Column:
    """Concatenation that is NULL when any part is NULL (``concat_ws`` would skip them)."""
    parts = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(_c(c))
    return F.concat(*parts)


def reporting_calendar(run_date: Column | str) -> Column:
    """Struct of yesterday, whether the run date is a month's first day, the previous month's first day,
    and ``yyyyMMdd`` / ``yyyyMM`` keys of yesterday."""
    d = _c(run_date).cast("date")
    y = F.date_sub(d, 1)
    return F.struct(y.alias("yesterday"), (F.dayofmonth(d) == 1).alias("is_first_of_month"),
                    F.add_months(F.trunc(d, "month"), -1).alias("previous_month_start"),
                    F.date_format(y, "yyyyMMdd").alias("day_key"), F.date_format(y, "yyyyMM").alias("month_key"))


def embedded_number(col: Column | str, key: str) -> Column:
    """The integer in ``"key":123`` inside script or JSON text; NULL when absent."""
    import re
    pattern = rf'"{re.escape(key)}"\s*:\s*(-?[0-9]+)'
    return F.nullif(F.regexp_extract(_c(col), pattern, 1), F.lit("")).try_cast("bigint")


def label_values(col: Column | str, label_pattern: str, value_pattern: str) -> Column:
    """Repeated label / value blocks (``label_pattern`` and ``value_pattern`` each with one group)
    → a map from label to numeric value, paired in order of appearance."""
    labels = F.regexp_extract_all(_c(col), F.lit(label_pattern), 1)
    values = F.regexp_extract_all(_c(col), F.lit(value_pattern), 1)
    n = F.least(F.size(labels), F.size(values))
    return F.map_from_arrays(F.slice(F.transform(labels, lambda x: F.trim(x)), 1, n),
                             F.slice(F.transform(values, lambda x: x.try_cast("double")), 1, n))
