"""Token-id files with Elias-Fano document boundaries.

A file holds the ids of consecutive documents as one array of 16- or 32-bit integers, and
where each document ends as an Elias-Fano code: the low bits of every boundary packed, the
high bits as a unary bit vector with select samples. That takes about two bits more per
document than the low bits alone, and still returns any document's offsets at once.

The files are the ``content`` column of a Parquet table, so Spark's writer commits them, any
store that Spark reaches can hold them, and a lost task leaves no partial file behind.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.operators.common import bounded_broadcast

MAGIC = b"EFID"
SAMPLE_EVERY = 64
# Ids from which a file is closed; a longer document has a file of its own.
IDS_PER_FILE = 4_000_000
REMEMBERED_WORDS = 500_000
# Pieces that are encoded as one line.
PIECES_PER_LINE = 200
TEXTS_PER_CALL = 2000


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of integers."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low_bits = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        return cls(n, width, np.packbits(low_bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(bits, bitorder="little"), ones[::SAMPLE_EVERY].astype(np.uint32))

    def _low(self, first: int, last: int) -> np.ndarray:
        start, end = first * self.low_width, last * self.low_width
        bits = np.unpackbits(self.low[start // 8:-(-end // 8)], bitorder="little")[start % 8:][:end - start]
        return bits.reshape(last - first, self.low_width).astype(np.int64) @ (1 << np.arange(self.low_width))

    def select(self, i: int) -> int:
        """The ``i``-th value, from 0."""
        at = int(self.samples[i // SAMPLE_EVERY])
        left, byte = i % SAMPLE_EVERY, at // 8
        bits = int(self.high[byte]) >> at % 8 << at % 8
        while left >= bits.bit_count():
            left -= bits.bit_count()
            byte += 1
            bits = int(self.high[byte])
        for _ in range(left):
            bits &= bits - 1
        one = byte * 8 + (bits & -bits).bit_length() - 1
        return (one - i << self.low_width) + int(self._low(i, i + 1)[0])

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        return (ones - np.arange(self.count) << self.low_width) + self._low(0, self.count)


def pack(ids: np.ndarray, ends: np.ndarray) -> bytes:
    """File content for concatenated ``ids`` whose documents end before ``ends``."""
    bounds = EliasFano.of(ends)
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    head = struct.pack("<4s6Q", MAGIC, width, bounds.count, bounds.low_width, len(bounds.low), len(bounds.high), len(bounds.samples))
    return b"".join([head, bounds.low.tobytes(), bounds.high.tobytes(), bounds.samples.astype("<u4").tobytes(),
                     ids.astype(f"<u{width}").tobytes()])


def unpack(content: bytes) -> tuple[np.ndarray, EliasFano]:
    """Ids and document ends of a file."""
    magic, width, count, low_width, low, high, samples = struct.unpack_from("<4s6Q", content)
    if magic != MAGIC:
        raise ValueError("not a token-id file")
    at, parts = struct.calcsize("<4s6Q"), []
    for size, kind in ((low, "u1"), (high, "u1"), (samples, "<u4")):
        parts.append(np.frombuffer(content, kind, size, at))
        at += parts[-1].nbytes
    return np.frombuffer(content, f"<u{width}", offset=at), EliasFano(count, low_width, *parts)


def pieces(word: str) -> tuple[str, str]:
    """A word and the full stops and commas that close it, which the tokenizer treats apart.

    ASCII letters are put in lower case, as the tokenizer does too, so that fewer pieces differ.
    """
    body = word.rstrip(".,")
    # A capital I with a dot leaves that dot behind, which joins what follows.
    if not body.isalpha() or "\u0130" in body:
        return word, ""
    return body.lower() if body.isascii() else body, word[len(body):]


class WordTokenizer:
    """A lower-case tokenizer that drops white space, applied to each distinct piece of a word once."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {"": b""}

    def learn(self, new: list[str]) -> None:
        """Encode and remember pieces of words."""
        plain = [piece for piece in new if piece.isalpha()]
        for at in range(0, len(plain), PIECES_PER_LINE):
            some = plain[at:at + PIECES_PER_LINE]
            line = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            owners, packed = np.array(line.word_ids), np.array(line.ids, np.uint32).tobytes()
            # A piece that the tokenizer cuts, unlike others of letters, is left for below.
            if owners[-1] + 1 == len(some):
                bounds = (np.searchsorted(owners, np.arange(len(some) + 1)) * 4).tolist()
                self.known.update(zip(some, [packed[a:b] for a, b in zip(bounds, bounds[1:])]))
        rest = [piece for piece in new if piece not in self.known]
        for piece, encoding in zip(rest, self.tokenizer.encode_batch(rest, add_special_tokens=False)):
            self.known[piece] = np.array(encoding.ids, np.uint32).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Concatenated ids of ``texts``, each closed by ``end_id``, and ids per text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        parts = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = parts.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in self.known]
        cut = list(map(pieces, new))
        self.learn([piece for piece in dict.fromkeys(chain.from_iterable(cut)) if piece not in self.known])
        self.known.update(zip(new, [self.known[body] + self.known[end] for body, end in cut]))
        encoded = pa.array([self.known[word] for word in distinct], pa.binary()).take(words.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(parts.offsets, parts.offsets[0]), encoded), b"")
        closed = pc.binary_join_element_wise(joined, np.uint32(end_id).tobytes(), b"")
        counts = pc.binary_length(closed).to_numpy() // 4
        return np.frombuffer(closed.buffers()[2] or b"", np.uint32, int(counts.sum())), counts.astype(np.int64)


@lru_cache(maxsize=1)
def _tokenizer(definition: bytes) -> WordTokenizer:
    return WordTokenizer(definition)


def write_ids(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1) -> None:
    """Encode ``docs`` (doc_id, text) in ascending ``doc_id`` order into files under ``path``.

    The tokenizer file is read once, by the caller's process, and travels with the tasks. NULL
    texts count as empty: only their end id is written. NULL ids come first.
    """
    with open(tokenizer_path, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, number = _tokenizer(definition.value), TaskContext.get().partitionId(), 0
        kept: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            names = pa.concat_arrays([k[0] for k in kept])
            ids, counts = (np.concatenate([k[i] for k in kept]) for i in (1, 2))
            kept.clear()
            return pa.RecordBatch.from_pylist([{
                "part": part, "number": number, "n_ids": len(ids), "doc_ids": names.to_pylist(),
                "content": pack(ids, counts.cumsum())}], _FILES)

        for batch in batches:
            for at in range(0, len(batch), TEXTS_PER_CALL):
                rows = batch.slice(at, TEXTS_PER_CALL)
                kept.append((rows.column(0), *tokenizer.encode(rows.column(1), end_id)))
                if sum(len(k[1]) for k in kept) >= IDS_PER_FILE:
                    yield close()
                    number += 1
        if kept:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "part int, number int, n_ids long, doc_ids array<long>, content binary").write.parquet(path)


_FILES = pa.schema({"part": pa.int32(), "number": pa.int32(), "n_ids": pa.int64(),
                    "doc_ids": pa.list_(pa.int64()), "content": pa.binary()})


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under ``path``: where its ids start, and their digest.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken over the ids
    as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    # Running totals in two steps: over partitions, few rows, and over the files of each.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "number", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("file_start"))
    starts = starts.join(parts, "part").select("part", "number", (F.col("part_start") + F.col("file_start")).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, names, content in zip(*batch.columns):
                ids, bounds = unpack(content.as_buffer())
                ends = bounds.values()
                begins = np.concatenate(([0], ends[:-1]))
                digests = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(begins + start.as_py()), pa.array(ends - begins), pa.array(digests, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.join(bounded_broadcast(starts), ["part", "number"]).select("start", "doc_ids", "content").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
