"""Helpers that several text operators share: Arrow batches as small slices,
words of a text, and storing an intermediate table."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from advertlake.session import run_dir

#: Rows handled at a time inside a task, so that a batch of long texts does not multiply in memory.
SLICE_ROWS = 256


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; null counts as the empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def split_words(text: bytes) -> list[bytes]:
    """Words are what ASCII white space (space, tab to carriage return) separates."""
    return text.split()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table that is read more than once to the shared working folder
    and read it back: it is computed once, and losing an executor loses none of it."""
    path = os.path.join(run_dir(df.sparkSession, label), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
