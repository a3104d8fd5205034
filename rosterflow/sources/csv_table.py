"""Member CSV files landed as rows of a table: their headers and their rows.

A file is one binary value, so it is read where it lies, in one task, with the standard
library's CSV reader; rows leave that task in small Arrow batches.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_ROWS_PER_BATCH = 20_000


def _records(content: bytes | None) -> Iterator[list[str]]:
    """CSV records of a UTF-8 file without its byte-order mark; blank lines are skipped."""
    csv.field_size_limit(2**31 - 1)
    text = io.TextIOWrapper(io.BytesIO(content or b""), encoding="utf-8-sig", errors="replace", newline="")
    return (record for record in csv.reader(text) if record)


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks, columns = [], []
        for value in batch.column("content"):
            content = value.as_py() or b""
            marks.append(content.startswith(_BYTE_ORDER_MARK))
            columns.append(next(_records(content), []))
        yield pa.RecordBatch.from_arrays(
            [batch.column("file_name"), pa.array(marks, pa.bool_()), pa.array(columns, pa.list_(pa.string()))],
            ["file_name", "has_bom", "columns"])


def read_headers(files: DataFrame) -> DataFrame:
    """``(file_name, has_bom, columns)`` of each file of ``files`` (file_name, content).

    ``columns`` are the names of the first record as written; a file without one has none.
    """
    return files.select("file_name", "content").mapInArrow(
        _headers, "file_name string, has_bom boolean, columns array<string>")


def read_rows(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every row of ``files`` (file_name, content) with ``columns`` found by header name.

    A blank value, and every value of a column that the file lacks, is NULL. Other columns
    are left out.
    """

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, value in zip(batch.column("file_name").to_pylist(), batch.column("content")):
                records = _records(value.as_py())
                header = next(records, [])
                places = [header.index(c) if c in header else len(header) for c in columns]
                while rows := list(islice(records, _ROWS_PER_BATCH)):
                    values = [[row[p] or None if p < len(row) else None for row in rows] for p in places]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(rows), pa.string()), *[pa.array(v, pa.string()) for v in values]],
                        ["file_name", *columns])

    schema = ", ".join(f"{c} string" for c in ("file_name", *columns))
    return files.select("file_name", "content").mapInArrow(rows_of, schema)
