"""Secret scan: fixed key patterns plus strings that a primed compressor cannot shorten.

A pattern finds the obvious secrets: assignments to names such as ``password``, access key
ids and long hexadecimal strings. Others only show by their randomness. For those, a string
that stands in a sensitive context (after words such as ``auth`` or ``credential``) is
appended to the text around it and compressed with zstandard, whose dictionary is primed with
the identifiers that the whole corpus uses in such contexts. Its marginal compressed size is
small for ordinary identifiers and about its full length for key material.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ASSIGN_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Words that open a sensitive context, alone or as parts of names like SIGNING_KEY and authToken.
SENSITIVE_WORDS = (
    "accesskey", "apikey", "auth", "authorization", "authtoken", "bearer", "credential", "key",
    "passphrase", "passwd", "password", "private", "pwd", "secret", "secretkey", "signature", "token",
)
_CONTEXT_CHARS = 80
# Where a word begins or ends: next to anything but a letter, or where the case changes.
_EDGE = "(?<=[a-z])(?=[A-Z])|(?=[A-Z][a-z])"
# The rest of the name belongs to the word, so that the context begins with the value.
_SENSITIVE_WORD = (
    rf"(?:(?<![A-Za-z])|{_EDGE})(?i:{'|'.join(SENSITIVE_WORDS)})[sS]?(?:(?![A-Za-z])|{_EDGE})"
    r"(?:[A-Z][A-Za-z0-9]*)?(?:[_-](?:[A-Za-z]+[0-9]{0,2}|[0-9]{1,4})(?![A-Za-z0-9]))*+")
_SENSITIVE = re.compile(_SENSITIVE_WORD, re.ASCII)
_PEM = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----")
_STRING = re.compile(r"[A-Za-z0-9+/][A-Za-z0-9+/_-]*={0,2}")
_HEXADECIMAL = re.compile("[0-9A-F-]*|[0-9a-f-]*")
_MIXED = re.compile(r"(?=[^0-9]*[0-9])[^A-Za-z]*[A-Za-z]")
_WORD = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{3,}")
_CONSONANTS = re.compile(r"[^aeiouy]{4}", re.IGNORECASE)
MIN_LENGTH = 16

# Identifiers in the dictionary, and characters of surrounding text on each side.
DICTIONARY_WORDS = 2000
SURROUNDINGS = 1000
# Marginal compressed bytes per character from which a name counts as random, and the share of
# what random characters of its own alphabet cost from which any other string does.
NAME_NOVELTY = 0.7
NOVELTY = 0.88


def identifier_dictionary(docs: DataFrame, words: int = DICTIONARY_WORDS) -> bytes:
    """The ``words`` identifiers most frequent in sensitive contexts of all ``docs``.

    The most frequent come last, where zstandard reaches them with the shortest offsets.
    """
    context = F.lit(f"{_SENSITIVE_WORD}(?s:.{{0,{_CONTEXT_CHARS}}})")
    contexts = docs.select(F.explode(F.regexp_extract_all("text", context, F.lit(0))).alias("context"))
    found = contexts.select(F.explode(F.regexp_extract_all("context", F.lit("[A-Za-z_]{4,32}"), F.lit(0))).alias("word"))
    top = found.groupBy("word").count().orderBy(F.desc("count"), "word").limit(words).collect()
    return " ".join(r["word"] for r in reversed(top)).encode("utf-8")


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(level=3)
    primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=primed)


def _is_name(string: str) -> bool:
    """Whether ``string`` is mostly made of pronounceable words, as identifiers are."""
    words = [w for w in _WORD.findall(string) if not _CONSONANTS.search(w)]
    return 6 * sum(map(len, words)) >= 5 * len(re.sub("[_=-]", "", string))


def novelty(text: str, start: int, end: int, dictionary: bytes) -> float:
    """Compressed bytes that ``text[start:end]`` adds to its surroundings, per character.

    Other copies there, whole or in part, only make an identifier familiar; a key that is
    repeated stays as new as it is alone.
    """
    string = text[start:end]
    around = [text[max(0, start - SURROUNDINGS):start], text[end:end + SURROUNDINGS]]
    if not _is_name(string):
        around = [_STRING.sub(lambda s: "" if s.group() in string or string in s.group() else s.group(), part) for part in around]
    around = "".join(around).encode("utf-8", "replace")
    compressor = _compressor(dictionary)
    alone = len(compressor.compress(around))
    return (len(compressor.compress(around + string.encode("utf-8"))) - alone) / (end - start)


def symbols(string: str) -> int:
    """Size of the alphabet that ``string`` seems to be drawn from."""
    if _HEXADECIMAL.fullmatch(string):
        return 16
    return sum(size for size, kind in ((10, "[0-9]"), (26, "[a-z]"), (26, "[A-Z]")) if re.search(kind, string))


def is_random(text: str, start: int, end: int, dictionary: bytes) -> bool:
    """Whether ``text[start:end]`` is about as long compressed as random characters are.

    Neighbours of the same alphabet, as in a list of keys, teach the compressor its symbols but
    not their order, so the limit depends on how many symbols there are.
    """
    string = text[start:end]
    limit = NAME_NOVELTY if _is_name(string) else NOVELTY * math.log2(symbols(string)) / 8
    return novelty(text, start, end, dictionary) >= limit


def _is_long(string: str) -> bool:
    return len(string) >= MIN_LENGTH and _MIXED.match(string) is not None


def _pem_bodies(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the key material between the BEGIN and END lines of private keys."""
    for begin in _PEM.finditer(text):
        end = text.find("-----", begin.end())
        if end < 0 or not text.startswith("-----END ", end):
            continue
        strings = [s.span() for s in _STRING.finditer(text, begin.end(), end)]
        lines = [s for s in strings if _is_long(text[slice(*s)])]
        # Header lines may come first; text that only mentions the two lines is no key.
        if lines and 2 * sum(b - a for a, b in lines) > strings[-1][1] - lines[0][0]:
            yield lines[0][0], strings[-1][1]


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Spans of private keys, and of the long strings of letters and digits that start in a
    sensitive context or directly follow such a string, as in lists and wrapped values."""
    bodies = list(_pem_bodies(text)) if "PRIVATE KEY" in text else []
    yield from bodies
    bodies.reverse()
    done = 0
    for word in _SENSITIVE.finditer(text):
        done, end = max(done, word.end()), word.end() + _CONTEXT_CHARS
        follows = False
        # The string may go on after the context.
        while (string := _STRING.search(text, done)) and (string.start() < end or follows):
            while bodies and bodies[-1][1] <= string.start():
                bodies.pop()
            if bodies and bodies[-1][0] <= string.start():
                done = bodies[-1][1]
                continue
            done = string.end()
            follows = _is_long(string.group())
            if follows:
                yield string.span()


def find_secrets(text: str | None, dictionary: bytes = b"") -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of ``text`` in code points, by start, then kind.

    ``kind`` indexes KINDS. None and "" have no spans.
    """
    if not text:
        return []
    lower = text.lower()
    spans = []
    if any(name in lower for name in _ASSIGN_NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if any(word in lower for word in SENSITIVE_WORDS):
        known = bytearray(len(text))
        for start, _, end in spans:
            known[start:end] = b"\1" * (end - start)
        spans += [(start, 3, end) for start, end in candidates(text)
                  if known.find(1, start, end) < 0 and is_random(text, start, end, dictionary)]
    return sorted(spans)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(text: Column, dictionary: bytes) -> Column:
    """Struct of span counts per pattern, the digest of the pattern spans, and all spans."""

    @F.arrow_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def spans_of(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            spans = find_secrets(value.as_py(), dictionary)
            base = [s for s in spans if s[1] < 3]
            rows.append((*(sum(s[1] == kind for s in base) for kind in range(3)),
                         hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int64()] * 3 + [pa.string()] * 2
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            ["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return spans_of(text)


def redact(text: Column, dictionary: bytes, mark: str = "[secret]") -> Column:
    """``text`` with every found span replaced by ``mark``; NULL stays NULL."""

    def clean(value: str | None) -> str | None:
        spans = find_secrets(value, dictionary)
        if not spans:
            return value
        out, at = [], 0
        for start, _, end in spans:
            if start >= at:
                out += [value[at:start], mark]
            at = max(at, end)
        return "".join([*out, value[at:]])

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array([clean(value.as_py()) for value in texts], pa.string())

    return cleaned(text)


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its secrets.

    ``spans`` lists every span as kind:start:end, ``base_sha256`` digests those of the fixed
    patterns. NULL and empty texts have zero counts and the digest of the empty string;
    repeated rows each get their own row; an empty table gives an empty result.
    """
    dictionary = identifier_dictionary(docs)
    return docs.select("doc_id", scan(F.col("text"), dictionary).alias("found")).select("doc_id", "found.*")
