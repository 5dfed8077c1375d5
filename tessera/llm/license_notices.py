"""Licence notices: parts of a text that match a known licence notice.

A part is a line, a sentence or a paragraph.  It matches a template when the Dice
coefficient of their sets of word bigrams is high enough.  Templates are short notices,
file headers, and the paragraphs and sentences of the licences themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.license_wordings import HEADERS, IDENTIFIER, IDENTIFIER_ENDINGS, NAMES, OPENINGS

# Shorter passages of a licence's text, such as "All rights reserved.", also stand elsewhere.
PASSAGE_BIGRAMS = 10

# Short notices by which authors put a work under a licence.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
}


def words(text: str) -> list[str]:
    """Lower-case runs of ASCII letters and digits, as ``_words`` finds them on columns."""
    cleaned = "".join(c if c.isascii() and c.isalnum() else " " for c in text)
    return cleaned.lower().split()


def bigrams(text: str) -> set[str]:
    found = words(text)
    return {f"{a} {b}" for a, b in zip(found, found[1:])}


def _words(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), F.lit(0)), F.lower)


def _bigrams(found: Column) -> Column:
    follow = F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(0)))
    pairs = F.zip_with(found, follow, lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.slice(pairs, 1, F.size(follow)))


@dataclass(frozen=True)
class Template:
    """A notice's bigrams, and those among them that name the licence, which a match must all have."""

    license: str
    bigrams: frozenset[str]
    naming: frozenset[str] = frozenset()


def _named(license: str, text: str) -> Template:
    """A template that must name the licence as ``text`` does, by the longest name found there.

    A name of one word is told by the pair with the word before it.
    """
    padded = f" {' '.join(words(text))} "
    names = [name for name in (" ".join(words(name)) for name in NAMES.get(license, ())) if f" {name} " in padded]
    name = max(names, key=len, default="")
    if name and " " not in name:
        name = f"{padded.partition(f' {name} ')[0].rpartition(' ')[2]} {name}"
    return Template(license, frozenset(bigrams(text)), frozenset(bigrams(name)))


def _passages(text: str) -> Iterator[str]:
    """Paragraphs and sentences of a licence's text that are long enough to tell it."""
    for part in dict.fromkeys(re.split(r"\n\s*\n", text) + re.split(r"(?<=[.!?])\s+", text)):
        if len(bigrams(part)) >= PASSAGE_BIGRAMS:
            yield part


@cache
def known_templates() -> tuple[Template, ...]:
    """Every notice that the library knows."""
    found = [Template(license, frozenset(bigrams(text))) for license, text in TEMPLATES.items()]
    for license, names in NAMES.items():
        found += [_named(license, opening.format(name)) for opening in OPENINGS for name in names]
        found += [_named(license, IDENTIFIER.format(license + ending)) for ending in IDENTIFIER_ENDINGS]
    found += [_named(license, text) for license, text in HEADERS]
    for file in sorted(resources.files("tessera.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name):
        license = file.name.removesuffix(".txt")
        found += [_named(license, passage) for passage in _passages(file.read_text(encoding="utf-8"))]
    return tuple(dict.fromkeys(found))


def _telling(template: frozenset[str], least: float) -> list[str]:
    """Bigrams of which every match of the template has at least one.

    With Dice >= d a part shares at least d / (2 - d) of the template's bigrams, so any
    choice of more than the rest will do; those with a long first word are rare in prose,
    and a search leaves most other words at once.
    """
    spare = int(len(template) * (1 - least / (2 - least)) + 1e-9)
    return sorted(template, key=lambda b: (-b.index(" "), -len(b), b))[: spare + 1]


def _any_of(strings: Iterable[str]) -> str:
    """A regular expression for any of the strings that shares their beginnings, so a search tries few of them."""
    tree: dict = {}
    for string in strings:
        node = tree
        for character in string:
            node = node.setdefault(character, {})
        node[""] = {}

    def expression(node: dict) -> str:
        ways = [("[^a-z0-9]+" if c == " " else c) + expression(below) if c else "(?![a-z0-9])" for c, below in sorted(node.items())]
        return ways[0] if len(ways) == 1 else f"(?:{'|'.join(ways)})"

    return expression(tree)


def find_license_notices(documents: DataFrame, templates: Mapping[str, str] | None = None,
                         least_dice: float = 0.8) -> DataFrame:
    """One row per document and licence found: doc_id, license, dice, n_notices, notice.

    ``templates`` has one notice per licence; without it all of ``known_templates`` count.
    ``dice`` is the best coefficient, ``notice`` the first part that reaches it (in text
    order of the alphabet on ties) and ``n_notices`` the number of different parts at or
    above ``least_dice``.  A part counts for the licence it matches best.  Where licences
    share a passage, it counts for one that another part of the document matches alone,
    or else for the alphabetically first.  Every part of every text is considered; templates
    need two or more words.  Null and empty texts have no notices.  Rows with one id are
    judged as one document, and other columns are ignored.
    """
    if templates is None:
        known = known_templates()
    else:
        known = [Template(name, frozenset(bigrams(text))) for name, text in templates.items()]
    known = [template for template in known if template.bigrams]
    if not known:
        raise ValueError("no template has two words")
    hint = F.lit("(?i)(?<![a-z0-9])" + _any_of({b for t in known for b in _telling(t.bigrams, least_dice)}))
    # Unlike rlike, regexp_instr takes a pattern of any length into compiled code.
    suspects = documents.where(F.regexp_instr("text", hint) > 0)
    # A line without letters and digits, such as an empty line of a comment, also ends a paragraph.
    parts = F.array_distinct(F.flatten(F.array(
        F.split("text", r"\n"), F.split("text", r"\n\s*\n"), F.split("text", r"\n[^A-Za-z0-9\n]*\n"),
        F.split("text", r"(?<=[.!?])\s+"))))
    rows = (suspects.select("doc_id", F.explode(parts).alias("notice")).where(F.regexp_instr("notice", hint) > 0)
            .distinct().withColumn("bigrams", _bigrams(_words(F.col("notice"))))
            .select("doc_id", "notice", F.size("bigrams").alias("size"), F.explode("bigrams").alias("bigram")))
    held = [(b, i, t.license, len(t.bigrams), len(t.naming), int(b in t.naming)) for i, t in enumerate(known) for b in sorted(t.bigrams)]
    names = ["bigram", "template", "license", "length", "names", "naming"]
    postings = documents.sparkSession.createDataFrame(pa.table(dict(zip(names, map(list, zip(*held))))))
    # Two sets of very different sizes can't reach the coefficient.
    within = 2 * F.least("size", "length") >= least_dice * (F.col("size") + F.col("length"))
    dice = 2 * F.col("shared") / (F.col("size") + F.col("length"))
    matches = (rows.join(F.broadcast(postings), (rows["bigram"] == postings["bigram"]) & within)
               .groupBy("doc_id", "notice", "size", "template", "license", "length", "names")
               .agg(F.count(F.lit(1)).alias("shared"), F.sum("naming").alias("named"))
               .where((dice >= least_dice) & (F.col("named") == F.col("names")))
               .groupBy("doc_id", "notice").agg(F.max(dice).alias("dice"), F.collect_set(F.struct(dice.alias("dice"), "license")).alias("all")))
    best = F.array_sort(F.transform(F.filter("all", lambda one: one["dice"] == F.col("dice")), lambda one: one["license"]))
    alone = F.collect_set(F.when(F.size("best") == 1, F.get("best", F.lit(0)))).over(Window.partitionBy("doc_id"))
    license = F.coalesce(F.get(F.array_intersect("best", "alone"), F.lit(0)), F.get("best", F.lit(0)))
    return (matches.select("doc_id", "notice", "dice", best.alias("best")).withColumn("alone", alone)
            .groupBy("doc_id", license.alias("license"))
            .agg(F.max("dice").alias("dice"), F.count(F.lit(1)).alias("n_notices"),
                 F.min_by("notice", F.struct(-F.col("dice"), "notice")).alias("notice")))
