"""Downloaded batch result archives: their entries, and the members inside the data entry.

Archives are opened on executors with the standard library, one per row; Spark has no tar or
zip reader. Entries are read as streams. The data entry, a JSON array of results, is parsed one
result at a time, and its members leave the task in small Arrow batches, so neither an entry's
text nor all of its members are ever held or shuffled whole.
"""

from __future__ import annotations

import gzip
import io
import json
import tarfile
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.schemas import BATCH_COLUMN_ORDER, PRIMARY_COLUMNS

_GZIP_MAGIC = b"\x1f\x8b"
_ZIP_MAGICS = (b"PK\x03\x04", b"PK\x05\x06")
_DAMAGE = (tarfile.TarError, zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError, NotImplementedError)
_MEMBERS_PER_BATCH = 5000
_CHUNK = 1 << 16

# Numbers stay as they are written: every member value is text.
_JSON = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=str)


class DamagedArchiveError(ValueError):
    """A file that begins as an archive but cannot be read to its end, or whose data is not results."""


@dataclass(frozen=True)
class Entry:
    """A regular file inside an archive."""

    name: str
    format: str
    size: int
    open: Callable[[], IO[bytes]]


@contextmanager
def open_archive(content: bytes | None) -> Iterator[list[Entry]]:
    """The regular entries of a tar.gz or zip, told by content; none for anything else."""
    head = bytes(content[:4]) if content else b""
    if head[:2] == _GZIP_MAGIC:
        try:
            tar = tarfile.open(fileobj=io.BytesIO(content), mode="r:gz")
        except tarfile.ReadError:
            yield []  # compressed, but no tar
            return
        with tar:
            yield [Entry(m.name, "tar", m.size, partial(tar.extractfile, m)) for m in tar if m.isfile()]
    elif head in _ZIP_MAGICS:
        with zipfile.ZipFile(io.BytesIO(content)) as zipped:
            yield [Entry(i.filename, "zip", i.file_size, partial(zipped.open, i)) for i in zipped.infolist() if not i.is_dir()]
    else:
        yield []


def data_entry(entries: list[Entry]) -> Entry | None:
    """The entry with the most bytes; ties go to the greatest name."""
    return max(entries, key=lambda e: (e.size, e.name), default=None)


def array_items(text: IO[str]) -> Iterator[object]:
    """Items of the JSON array in ``text``, parsed one at a time as they are read."""
    buffer, at, done, expected = "", 0, False, "["

    def more() -> None:
        # Doubling what is held keeps the work on a long item in proportion to its length.
        nonlocal buffer, at, done
        read = text.read(max(_CHUNK, len(buffer) - at))
        buffer, at, done = buffer[at:] + read, 0, not read

    def next_mark() -> str:
        nonlocal at
        while True:
            while at < len(buffer) and buffer[at] in " \t\r\n":
                at += 1
            if at < len(buffer) or done:
                return buffer[at:at + 1]
            more()

    while (mark := next_mark()) in expected and mark:
        at += 1
        if mark == "]":
            if next_mark():
                raise ValueError("text after the array")
            return
        if next_mark() == "]" and mark == "[":
            expected = "]"
            continue
        while True:
            try:
                item, end = _JSON.raw_decode(buffer, at)
                # An item that ends where the buffer does may go on.
                if end < len(buffer) or done:
                    break
            except json.JSONDecodeError:
                if done:
                    raise
            more()
        at, expected = end, ",]"
        yield item
    raise ValueError("no complete JSON array")


def _text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def result_members(entry: Entry) -> Iterator[tuple[int, int, dict]]:
    """(result index, member index, member) of every member in a data entry.

    A result's ``response`` is itself JSON with a ``members`` array; one without gives nothing.
    """
    with entry.open() as raw:
        for number, result in enumerate(array_items(io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline=""))):
            response = result.get("response") if isinstance(result, dict) else None
            page = _JSON.decode(response) if isinstance(response, str) else response
            members = page.get("members") if isinstance(page, dict) else None
            for place, member in enumerate(members or []):
                yield number, place, member if isinstance(member, dict) else {}


def scan_batch_archives(archives: DataFrame) -> DataFrame:
    """Every regular entry of every archive: file_name, entry_name, format, size and UTF-8 text.

    ``archives`` has ``file_name`` and ``content``; files that are neither a gzip-compressed
    tar nor a zip give no rows. A damaged archive fails the job rather than give some of them.
    """

    def rows(name: str, content: bytes) -> Iterator[dict]:
        with open_archive(content) as entries:
            for e in entries:
                with e.open() as raw:
                    text = raw.read().decode("utf-8", errors="replace")
                yield {"file_name": name, "entry_name": e.name, "format": e.format, "size": e.size, "text": text}

    return _read_each(archives, rows, "file_name string, entry_name string, format string, size bigint, text string", 1)


def pick_data_entry(archives: DataFrame) -> DataFrame:
    """Each archive's largest entry (ties: greatest name): file_name, entry_name, size and format."""

    def rows(name: str, content: bytes) -> Iterator[dict]:
        with open_archive(content) as entries:
            entry = data_entry(entries)
        if entry:
            yield {"file_name": name, "entry_name": entry.name, "size": entry.size, "format": entry.format}

    return _read_each(archives, rows, "file_name string, entry_name string, size bigint, format string")


def read_members(archives: DataFrame, columns: Sequence[str] = BATCH_COLUMN_ORDER) -> DataFrame:
    """Every member of every result in each archive's data entry, as flat text ``columns``.

    A merge field that is absent or "" is NULL. Other files than archives give no rows; an
    archive that is damaged, or whose data is no JSON array of results, fails the job.
    """

    def flat(member: dict) -> dict:
        fields = member.get("merge_fields") or {}
        return {c: _text(member.get(c)) if c in PRIMARY_COLUMNS else _text(fields.get(c)) or None for c in columns}

    def rows(name: str, content: bytes) -> Iterator[dict]:
        with open_archive(content) as entries:
            if entries:
                for result, place, member in result_members(data_entry(entries)):
                    yield {"file_name": name, "result_index": result, "member_index": place, **flat(member)}

    schema = "file_name string, result_index bigint, member_index bigint, " + ", ".join(f"{c} string" for c in columns)
    return _read_each(archives, rows, schema)


def _read_each(archives: DataFrame, rows: Callable[[str, bytes], Iterator[dict]], schema: str,
               per_batch: int = _MEMBERS_PER_BATCH) -> DataFrame:
    """What ``rows`` makes of each archive, in Arrow batches of ``per_batch`` rows; damage is an error."""
    kinds = {"string": pa.string(), "bigint": pa.int64()}
    arrow = pa.schema([(column, kinds[kind]) for column, kind in map(str.split, schema.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                found = rows(name.as_py(), content.as_py())
                while True:
                    try:
                        some = list(islice(found, per_batch))
                    except _DAMAGE as error:
                        raise DamagedArchiveError(f"archive {name} is damaged: {error}") from error
                    if not some:
                        break
                    yield pa.RecordBatch.from_pylist(some, arrow)

    return archives.select("file_name", "content").mapInArrow(read, schema)


def _count_members(content: bytes | None) -> int | None:
    """Members in an archive's data entry; None for anything damaged."""
    try:
        if content and content[:2] == _GZIP_MAGIC:
            # The tar reader stops at the tar's end mark; damage can lie behind it.
            with gzip.open(io.BytesIO(content)) as packed:
                while packed.read(1 << 20):
                    pass
        with open_archive(content) as entries:
            return sum(1 for _ in result_members(data_entry(entries))) if entries else None
    except _DAMAGE:
        return None


def inspect_archives(archives: DataFrame) -> DataFrame:
    """``(file_name, modified_at, state, members)`` per file: 'read' with its members, or 'damaged'.

    A file is damaged when it is no archive, cannot be read to its end, or its largest entry
    is no JSON array of results.
    """

    @F.arrow_udf("bigint")
    def members(contents: pa.Array) -> pa.Array:
        return pa.array([_count_members(content.as_py()) for content in contents], pa.int64())

    counted = archives.select("file_name", "modified_at", members("content").alias("members"))
    return counted.select("file_name", "modified_at", F.when(F.col("members").isNull(), "damaged").otherwise("read").alias("state"), "members")


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Archive files from storage as (file_name, content, modified_at) via the binaryFile source."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.substring_index(F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B"))), "/", -1).alias("file_name"),
        "content", F.col("modificationTime").alias("modified_at"),
    )
