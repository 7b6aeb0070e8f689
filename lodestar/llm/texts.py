"""What the corpus operators share: reading the columns they need, and words of a text.

A word is a run of characters other than the six ASCII white-space characters.
Python's ``bytes.split`` cuts UTF-8 text at exactly those, and ``bytes.lower``
changes only A-Z, so tasks work on the UTF-8 bytes that Arrow hands over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodestar.session import table_path

WORD = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 2 << 20


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table, narrowed to its declared columns."""
    return spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text", "lang", "source", "n_chars")


def word_count(text: str) -> Column:
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def pieces(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    """A batch cut so that no piece holds over ``rows`` rows, nor more than about ``BATCH_BYTES`` beside its longest row."""
    sizes = np.zeros(batch.num_rows)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 8 * pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        elif pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            sizes += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    full = np.cumsum(sizes) // BATCH_BYTES
    start = 0
    while start < batch.num_rows:
        end = min(start + rows, int(np.searchsorted(full, full[start], "right")), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def map_batches(df: DataFrame, make: Callable[[pa.RecordBatch], dict[str, object]], schema: str,
                keep: Sequence[str] = (), rows: int = 1000) -> DataFrame:
    """Adds computed columns to the ``keep`` columns of ``df``, at most ``rows`` at a time and fewer if texts are long.

    ``make`` turns an Arrow batch into columns by name, those of ``schema``; a kept
    column of the same name gives way to the computed one. Rows stay where they
    are, so nothing is shuffled.
    """
    added = StructType.fromDDL(schema)
    kept = [c for c in dict.fromkeys(keep) if c not in added.names]
    full = StructType([*df.select(*kept).schema.fields, *added.fields])
    arrow = to_arrow_schema(full)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, rows):
                columns = {c: batch.column(c) for c in kept} | make(batch)
                yield pa.RecordBatch.from_arrays([_array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, full)


def _array(values: object, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, kind)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]
