"""URL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_slug(url: Column | str, host: str) -> Column:
    """``OWNER/NAME`` from ``http(s)://HOST/OWNER/NAME...``; NULL when the URL does not have that shape.

    NAME ends before ``/``, ``#``, ``?`` or the end of the text; OWNER holds no ``/``.
    """
    url = F.col(url) if isinstance(url, str) else url
    host_re = host.replace(".", r"\.")
    pattern = rf"^https?://{host_re}/([^/]*/[^/#?]+)"
    return F.nullif(F.regexp_extract(url, pattern, 1), F.lit(""))


def nth_token(col: Column | str, sep: str, n: int) -> Column:
    """The n-th (1-based, negative from the end) piece of ``col`` split on the literal ``sep``; NULL when absent."""
    col = F.col(col) if isinstance(col, str) else col
    import re
    return F.try_element_at(F.split(col, re.escape(sep)), F.lit(n))
