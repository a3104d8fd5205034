"""Licence scan: parts of a text against licence templates by Dice coefficient of word bigrams.

A licence notice is a few sentences somewhere in a document. Two bounds keep the comparison to
the places where it can matter. A part of a text can only reach the threshold with a template
of similar size. And it must hold one of the template's anchors, so many of its bigrams that
no part without them has enough left; one automaton finds the anchors of all templates.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import normalize

THRESHOLD = 0.8
_NUMBER = re.compile(rb"[0-9]")
_UNITS = re.compile(r"\n+|(?<=[.!?:;])\s+")


# Usual wordings of short notices around the name of a licence.
NOTICES = (
    "Licensed under {}.", "Released under {}.", "Distributed under {}.", "Available under {}.", "License: {}.",
    "SPDX-License-Identifier: {}.", "This work is licensed under {}.", "This project is licensed under {}.",
    "This software is licensed under {}.", "This library is licensed under {}.", "This software is released under {}.", "The source code is licensed under {}.",
    "This project is licensed under the terms of {}.", "This project is licensed under {} - see the LICENSE file for details.",
    "This source code is licensed under {} found in the LICENSE file in the root directory of this source tree.",
)


def standard_templates() -> dict[str, str]:
    """Licence notices by name: those of ``license_templates.txt``, and the usual short ones for
    every licence of ``license_names.txt``. A name is a licence and, after a space, which notice."""
    folder = resources.files(__package__)
    sections = re.split(r"^== (.+) ==$", folder.joinpath("license_templates.txt").read_text(encoding="utf-8"), flags=re.MULTILINE)
    templates = dict(zip(sections[1::2], map(str.strip, sections[2::2])))
    for line in folder.joinpath("license_names.txt").read_text(encoding="utf-8").splitlines()[1:]:
        license, names = line.split(": ")
        notices = (notice.format(name) for name in names.split(" | ") for notice in NOTICES)
        templates.update((f"{license} notice {i}", notice) for i, notice in enumerate(notices))
    return templates


def license_of(template: str) -> str:
    """The licence that a template of this name stands for."""
    return re.sub(r" (?:header|text|notice \d+)$", "", template)


def bigrams(words: list[bytes]) -> set[bytes]:
    """Neighbouring words, joined; a lone word stands for itself."""
    return {a + b" " + b for a, b in zip(words, words[1:])} or set(words)


def _numbers(grams: set[bytes]) -> set[bytes]:
    return {word for gram in grams for word in gram.split() if _NUMBER.search(word)}


class LicenseScanner:
    def __init__(self, templates: dict[str, str], threshold: float = THRESHOLD):
        self.threshold = threshold
        self.templates = {name: bigrams(normalize(text).split()) for name, text in templates.items()}
        self.templates = {name: grams for name, grams in self.templates.items() if grams}
        common = Counter(g for grams in self.templates.values() for g in grams)
        self.anchors: dict[bytes, list[str]] = {}
        for name, grams in self.templates.items():
            # A part at the threshold shares at least this many bigrams with the template.
            shared = math.ceil(threshold / (2 - threshold) * len(grams) - 1e-9)
            for gram in sorted(grams, key=lambda g: (common[g], -len(g), g))[:len(grams) - shared + 1]:
                self.anchors.setdefault(gram, []).append(name)
        self.numbers = {name: _numbers(grams) for name, grams in self.templates.items()}
        self.automaton = ahocorasick.Automaton()
        for gram in self.anchors:
            self.automaton.add_word(f" {gram.decode()} ", True)
        if self.anchors:
            self.automaton.make_automaton()

    def scan(self, text: str | None) -> list[tuple[str, float]]:
        """Templates found in ``text`` with their best coefficients, best first, then by name."""
        best: dict[str, float] = {}
        for name, dice, *_ in self._matches(text):
            best[name] = max(dice, best.get(name, 0.0))
        return sorted(best.items(), key=lambda found: (-found[1], found[0]))

    def licenses(self, text: str | None) -> list[tuple[str, float]]:
        """Licences of ``text`` with their best coefficients, best first, then by name.

        Versions and variants of a licence have similar notices, so each part of the text goes
        to the template closest to it, and the numbers of a template must be in the part.
        """
        best: dict[str, float] = {}
        taken: dict[int, str] = {}
        matches = [m for m in self._matches(text) if m[4]]
        for name, dice, first, last, _ in sorted(matches, key=lambda m: (-m[1], m[2] - m[3], m[0])):
            license = license_of(name)
            if all(taken.get(unit, license) == license for unit in range(first, last + 1)):
                taken.update(dict.fromkeys(range(first, last + 1), license))
                best.setdefault(license, dice)
        return sorted(best.items(), key=lambda found: (-found[1], found[0]))

    def _matches(self, text: str | None) -> Iterator[tuple[str, float, int, int, bool]]:
        """Template, coefficient, first and last unit of every part of ``text`` at the threshold,
        and whether the part has all numbers of the template."""
        if not self.anchors or next(self.automaton.iter(f" {normalize(text).decode()} "), None) is None:
            return
        units = [u for u in (normalize(part).split() for part in _UNITS.split(text)) if u]
        everything = bigrams([word for unit in units for word in unit])
        near: dict[str, bool] = {}
        parts: dict[tuple[int, int], set[bytes]] = {}
        seen: set[tuple[str, int, int]] = set()
        for at in range(len(units)):
            # An anchor may span two units.
            here = bigrams(units[at] + (units[at + 1][:1] if at + 1 < len(units) else []))
            for name in {n for gram in here if gram in self.anchors for n in self.anchors[gram]}:
                grams = self.templates[name]
                least, most = (len(grams) * f for f in (self.threshold / (2 - self.threshold), (2 - self.threshold) / self.threshold))
                if name not in near:
                    near[name] = len(grams & everything) >= least - 1e-9
                if not near[name]:
                    continue
                before = 0
                for first in range(at, -1, -1):
                    # Repeats make a part longer than its set of bigrams, so twice the bound is safe.
                    before += len(units[first])
                    if before > 2 * most + 2:
                        break
                    length = before - len(units[at])
                    for last in range(at, len(units)):
                        length += len(units[last])
                        if length > 2 * most + 2:
                            break
                        if length <= least or (name, first, last) in seen:
                            continue
                        seen.add((name, first, last))
                        part = parts.get((first, last))
                        if part is None:
                            part = parts[first, last] = bigrams([word for unit in units[first:last + 1] for word in unit])
                        if least <= len(part) <= most:
                            dice = 2 * len(part & grams) / (len(part) + len(grams))
                            if dice >= self.threshold:
                                yield name, dice, first, last, self.numbers[name] <= _numbers(part)


def find_licenses(text: Column, scanner: LicenseScanner) -> Column:
    """Array of the licences in ``text`` and their coefficients, best first."""

    @F.arrow_udf("array<struct<license: string, dice: double>>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"license": pa.string(), "dice": pa.float64()}))
        return pa.array([[{"license": n, "dice": d} for n, d in scanner.licenses(t.as_py())] for t in texts], kind)

    return found(text)


def scan_documents(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): all licences found, and the best of them.

    ``license`` and ``dice`` are NULL where nothing is found, as in NULL and empty texts.
    Equal coefficients are ordered by name. Repeated rows each get their own row.
    """
    scanner = LicenseScanner(standard_templates() if templates is None else templates)
    return docs.select("doc_id", find_licenses(F.col("text"), scanner).alias("licenses")).select(
        "doc_id", F.get("licenses", F.lit(0))["license"].alias("license"),
        F.get("licenses", F.lit(0))["dice"].alias("dice"), "licenses")
