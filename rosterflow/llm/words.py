"""Normalised words of a text and 64-bit hashes of word runs, as fast array operations."""

from __future__ import annotations

import numpy as np

# ASCII bytes that are neither letters nor digits separate words; others stay.
_SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def normalize(text: str | None) -> bytes:
    """Lower-cased words of ``text`` as UTF-8, one space between words; b"" for None."""
    if not text:
        return b""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_SEPARATORS).split())


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        for base, name in ((_BASE, "_powers"), (_BASE_INVERSE, "_inverse_powers")):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def run_hashes(words: bytes, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words of normalised ``words``, in order.

    A text with fewer words has one run, the whole text; an empty text has none.
    """
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(words, np.uint8)
    n = len(data)
    _grow_powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[:n], out=sums[1:])
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [n]))
    if len(starts) > length:
        starts, ends = starts[: len(starts) - length + 1], ends[length - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    return mix((sums[ends] - sums[starts]) * _inverse_powers[starts])
