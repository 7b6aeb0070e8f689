"""Spreadsheet shards: a folder of ``.xlsx`` workbooks read as one typed table.

Each workbook is one ``binaryFile`` row, parsed inside a task with the standard
library (an ``.xlsx`` file is a zip of XML parts), so the folder is read in
parallel and nothing passes through the driver.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def workbook_rows(content: bytes) -> list[list[str | None]]:
    """Cell text of the first worksheet, row by row (shared and inline strings resolved)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]
        sheets = sorted(n for n in z.namelist() if n.startswith("xl/worksheets/sheet") and n.endswith(".xml"))
        sheet = ET.fromstring(z.read(sheets[0]))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                value = v.text if v is not None else None
            cells[_col_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def ingest_workbooks(spark: SparkSession, path_glob: str, schema: T.StructType) -> DataFrame:
    """Every workbook matching ``path_glob`` as rows of ``schema``; headers map cells to columns by name.

    Cells are read as text and cast with ``try_cast``; blank rows are dropped,
    and the source file is kept in ``source_file``.
    """
    names = [f.name for f in schema.fields]
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names] +
                               [T.StructField("source_file", T.StringType())])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = workbook_rows(bytes(content))
                if not rows:
                    continue
                header = [(h or "").strip() for h in rows[0]]
                pos = {h: i for i, h in enumerate(header)}
                for r in rows[1:]:
                    if not any(x not in (None, "") for x in r):
                        continue
                    out.append([r[pos[n]] if n in pos and pos[n] < len(r) else None for n in names] + [path])
            yield pd.DataFrame(out, columns=names + ["source_file"])

    raw = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    text = raw.mapInPandas(parse, text_schema)
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields], "source_file")
