"""Byte-level BPE in SQL: each partition contracts its distinct words in DuckDB.

A word starts as one row per byte. A recursive query joins neighbouring rows with the merge
table and contracts, in every word at once, the leftmost pair of the lowest rank, until no
word has a pair left; an ordered aggregation over a word's tokens decodes it. A partition sends
each distinct word to DuckDB once and assembles its documents from the results.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Rounds of one recursive query at most, and the rows that its recursion may keep; a word that
# needs more rounds goes on in the next query from where it is.
ROUNDS, RECURSION_ROWS = 24, 3_000_000
# Words of up to so many bytes contract one pair per round. Longer ones, such as rules of
# dashes, contract all pairs at once that are the lowest within the reach of a token.
SHORT_WORD = 48
# Bytes of the words in one query, and of the texts that are assembled at once.
BYTES_PER_QUERY, BYTES_PER_CALL = 250_000, 4 << 20
# Memory of a query, and per byte of a word that is longer than a query's usual share.
QUERY_MB, WORD_BYTES_KEPT = 400, 900
# Bytes of the words whose tokens a task remembers between texts.
REMEMBERED_BYTES = 5 << 20

# A token's key holds its word in the upper and its place in the lower 32 bits.
_PAIRS = """
    SELECT t.round, t.key, t.key >> 32 AS word, t.token, t.after, m.merged
    FROM (SELECT *, lead(token) OVER w AS successor, lead(key) OVER w AS after
          FROM rounds WINDOW w AS (ORDER BY key)) t
    LEFT JOIN merges m ON m.first = t.token AND m.second = t.successor AND t.key >> 32 = t.after >> 32
"""

_LAST = """
, lasts AS (SELECT key >> 32 AS word, max(round) AS round FROM rounds GROUP BY ALL)
SELECT r.key, r.token, r.round FROM rounds r JOIN lasts l ON l.word = r.key >> 32 AND l.round = r.round
"""

# One round finds each word's lowest-ranked pair, the leftmost of them, and contracts it.
CONTRACT_SHORT = f"""
WITH RECURSIVE rounds(round, key, token) AS (
    SELECT 0, key, token FROM tokens
  UNION ALL
    (WITH pairs AS ({_PAIRS}), best AS (
        SELECT word, min(merged::BIGINT << 32 | (key & 4294967295)) AS pair,
               arg_min(after, merged::BIGINT << 32 | (key & 4294967295)) AS gone
        FROM pairs WHERE merged IS NOT NULL GROUP BY word
    )
    SELECT p.round + 1, p.key,
           CASE WHEN p.key & 4294967295 = b.pair & 4294967295 THEN (b.pair >> 32)::INT ELSE p.token END
    FROM pairs p JOIN best b USING (word)
    WHERE p.key <> b.gone AND p.round < $rounds)
) {_LAST}"""

# The same for every pair that is the lowest among those within $reach, the bytes of the longest
# token. No merge further away can touch it first, so the order between such pairs is free. In
# a run such as "aaaa" pairs overlap; from the left, every second one counts.
CONTRACT_LONG = f"""
WITH RECURSIVE rounds(round, key, token) AS (
    SELECT 0, key, token FROM tokens
  UNION ALL
    (WITH pairs AS (SELECT *, row_number() OVER (ORDER BY key) AS place FROM ({_PAIRS})), near AS (
        SELECT place, word, merged, place - row_number() OVER (PARTITION BY word, merged ORDER BY place) AS run,
               merged = min(merged) OVER (PARTITION BY word ORDER BY place ROWS BETWEEN $reach PRECEDING AND $reach FOLLOWING) AS lowest
        FROM pairs
    ), chosen AS (
        SELECT place, merged FROM near WHERE merged IS NOT NULL
        WINDOW along AS (PARTITION BY word, merged, run ORDER BY place)
        QUALIFY lowest AND first_value(lowest) OVER along AND row_number() OVER along % 2 = 1
    )
    SELECT p.round + 1, p.key, coalesce(c.merged, p.token)
    FROM pairs p
    SEMI JOIN (SELECT word FROM pairs WHERE merged IS NOT NULL) b ON b.word = p.word
    LEFT JOIN chosen c ON c.place = p.place
    ANTI JOIN chosen gone ON gone.place = p.place - 1
    WHERE p.round < $rounds)
) {_LAST}"""

# Words from their tokens: the bytes that they decode to.
DECODE = """
SELECT key >> 32 AS word, string_agg(bytes, '' ORDER BY key) AS bytes
FROM done JOIN vocabulary USING (token) GROUP BY ALL ORDER BY word
"""


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the content of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


_DIGESTS = pa.struct({"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()})


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in parts of about BYTES_PER_CALL, a longer text by itself."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + BYTES_PER_CALL, "right")))
        yield texts[at:end]
        at = end


class WordEncoder:
    """Encodes texts by the rank file ``content`` and remembers the tokens of words."""

    def __init__(self, content: bytes):
        self.ranks = parse_ranks(content)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.reach = max(map(len, self.ranks))
        self.byte_ranks = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.words: dict[str, tuple[bytes, bytes]] = {}
        self.remembered = 0
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        rules = np.array([(self.ranks[t[:i]], self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                          for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks], np.int32)
        first, second, merged = rules.reshape(-1, 3).T
        self._table("merges", first=first, second=second, merged=merged)
        self._table("vocabulary", token=np.array(list(self.ranks.values()), np.int32),
                    bytes=[token.hex() for token in self.ranks])

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def contract(self, words: list[bytes], query: str) -> list[tuple[bytes, bytes]]:
        """Tokens, as packed integers, and decoded bytes of each of ``words``, none of them empty."""
        lengths = np.array([len(w) for w in words])
        starts = lengths.cumsum() - lengths
        # Only a single word can be longer than a query's usual share.
        self.db.execute(f"SET memory_limit = '{max(QUERY_MB, int(lengths.sum()) * WORD_BYTES_KEPT >> 20)}MB'")
        self._table("tokens", key=np.repeat((np.arange(len(words)) << 32) - starts, lengths) + np.arange(lengths.sum()),
                    token=self.byte_ranks[np.frombuffer(b"".join(words), np.uint8)])
        self.db.execute("CREATE OR REPLACE TABLE done (key BIGINT, token INT)")
        while left := self.db.execute("SELECT count(*) FROM tokens").fetchone()[0]:
            rounds = max(2, min(ROUNDS, RECURSION_ROWS // left))
            bounded = query.replace("$rounds", str(rounds)).replace("$reach", str(self.reach))
            self.db.execute(f"CREATE OR REPLACE TABLE reached AS {bounded}")
            self.db.execute(f"INSERT INTO done SELECT key, token FROM reached WHERE round < {rounds}")
            self.db.execute(f"CREATE OR REPLACE TABLE tokens AS SELECT key, token FROM reached WHERE round = {rounds}")
        done = self.db.execute("SELECT key, token FROM done ORDER BY key").fetchnumpy()
        packed, bounds = done["token"].tobytes(), np.searchsorted(done["key"], np.arange(len(words) + 1) << 32) * 4
        decoded = self.db.sql(DECODE).to_arrow_table().column("bytes").to_pylist()
        for name in ("tokens", "reached", "done"):
            self.db.execute(f"DROP TABLE {name}")
        return [(packed[a:b], bytes.fromhex(text)) for a, b, text in zip(bounds.tolist(), bounds[1:].tolist(), decoded)]

    def learn(self, words: set[str]) -> None:
        """Encode and remember those of ``words`` that are not known yet."""
        short, long = [], []
        for word in words:
            if word not in self.words:
                raw = word.encode("utf-8")
                self.remembered += len(raw)
                rank = self.ranks.get(raw)
                # A word that is itself a token needs no merges.
                if rank is not None:
                    self.words[word] = np.int32(rank).tobytes(), self.tokens[rank]
                else:
                    (short if len(raw) <= SHORT_WORD else long).append((word, raw))
        for query, group in ((CONTRACT_SHORT, short), (CONTRACT_LONG, long)):
            sizes = np.cumsum([len(raw) for _, raw in group])
            for some in np.split(np.arange(len(group)), np.flatnonzero(np.diff(sizes // BYTES_PER_QUERY)) + 1):
                if len(some):
                    names, raws = zip(*group[some[0]:some[-1] + 1])
                    self.words.update(zip(names, self.contract(raws, query)))

    def digests(self, parts: pa.ListArray) -> pa.Table:
        """Token counts and digests of texts that are given as lists of their chunks."""
        if self.remembered > REMEMBERED_BYTES:
            self.words, self.remembered = {}, 0
        chunked = parts.flatten().dictionary_encode()
        words = [split(chunk) for chunk in chunked.dictionary.to_numpy(zero_copy_only=False).tolist()]
        self.learn({w for ws in words for w in ws})
        ids, decoded = [], []
        for ws in words:
            tokens, raw = zip(*[self.words[w] for w in ws]) if ws else ((), ())
            ids.append("".join([f"{t}," for t in np.frombuffer(b"".join(tokens), np.int32).tolist()]))
            decoded.append(b"".join(raw))
        offsets = pc.subtract(parts.offsets, parts.offsets[0])
        joined = [pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(values, kind).take(chunked.indices)), end)
                  for values, kind, end in ((ids, pa.string(), ""), (decoded, pa.binary(), b""))]
        rows = [(text.count(","), hashlib.sha256(text[:-1].encode()).hexdigest(), hashlib.sha256(raw).hexdigest())
                for text, raw in zip(*[j.to_pylist() for j in joined])]
        return pa.Table.from_pylist([dict(zip(_DIGESTS.names, row)) for row in rows], pa.schema(_DIGESTS))

    def encode(self, texts: pa.Array) -> pa.Table:
        """Per text: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""
        texts = texts.fill_null("")
        plain = pc.invert(pc.match_substring_regex(texts, _SPACE_RUN))
        if pc.all(plain).as_py() is not False:
            return self.digests(pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0"))
        return self.digests(pa.array([_find_words(t) for t in texts.to_pylist()], pa.list_(pa.string())))


# Outside these, no match of the split pattern spans a cut before a space: there, a text can be
# cut at its spaces, and each distinct chunk split by the pattern once.
_SPACE_RUN = r" [\s\x0b\x1c-\x1f\x{85}\pZ]|\x00"
_find_words = regex.compile(SPLIT_PATTERN).findall


def split(chunk: str) -> list[str]:
    """The matches of the split pattern in ``chunk``."""
    inner = chunk.removeprefix(" ")
    if inner.isalpha():
        return [chunk]
    if inner[:-1].isalpha() and inner[-1] in ".,":
        return [chunk[:-1], inner[-1]]
    return _find_words(chunk)


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> WordEncoder:
    return WordEncoder(content)


def round_trip(docs: DataFrame, ranks_path: str) -> Column:
    """Expression over ``text``: token count, and digests of the ids and of what they decode to.

    The rank file is read once, by the caller's process, and travels with the tasks.
    """
    with open(ranks_path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        encoder = _encoder(content.value)
        parts = [encoder.encode(part) for part in slices(texts)]
        return pa.concat_tables(parts).to_struct_array().combine_chunks() if parts else pa.array([], _DIGESTS)

    return digests("text")


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its BPE ids, and their decoding, as digests.

    ``ids_sha256`` digests the decimal ids joined by commas, ``decoded_sha256`` the decoded
    bytes. A NULL or empty text has no ids and the digests of the empty string.
    """
    return docs.select("doc_id", round_trip(docs, ranks_path).alias("t")).select("doc_id", "t.*")
