"""Finding texts that nearly equal others, or that hold a pattern, without comparing all pairs."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(length: Column, number: Column, parts: int) -> tuple[Column, Column]:
    """Start and size of one of ``parts`` nearly equal segments of a text."""
    start = F.floor(length * number / parts)
    return start, F.floor(length * (number + 1) / parts) - start


def near_pairs(texts: DataFrame, known: DataFrame, by: Sequence[str] = (), most: int = 2) -> DataFrame:
    """Pairs of ``text`` and ``known_text`` that at most ``most`` edits of one character turn into each other.

    A known text is cut into ``most + 1`` segments.  So few edits leave one of them as it was,
    moved by at most ``most`` places, so pairs are found by an equi-join on segments and only
    these are compared in full.  Rows pair up within equal ``by`` columns; nulls pair with
    nothing.  Returns ``by``, text, known_text and distance, each pair once.
    """
    parts = most + 1
    number = F.explode(F.sequence(F.lit(0), F.lit(most)))
    cut = known.select(*by, "known_text").distinct().filter("known_text IS NOT NULL").select(
        "*", F.length("known_text").alias("_length"), number.alias("_number"))
    start, size = _segment(F.col("_length"), F.col("_number"), parts)
    index = cut.select(*by, "known_text", "_length", "_number", F.substr("known_text", start + 1, size).alias("_segment"))

    own = F.length("text")
    tried = (texts.select(*by, "text").distinct().filter("text IS NOT NULL")
             .select("*", F.explode(F.sequence(F.greatest(own - most, F.lit(0)), own + most)).alias("_length"))
             .select("*", number.alias("_number"))
             .select("*", F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("_moved")))
    start, size = _segment(F.col("_length"), F.col("_number"), parts)
    tried = tried.select("*", (start + F.col("_moved")).alias("_start"), size.alias("_size")).filter(
        (F.col("_start") >= 0) & (F.col("_start") + F.col("_size") <= own)
    ).select(*by, "text", "_length", "_number", F.substr("text", F.col("_start") + 1, F.col("_size")).alias("_segment")).distinct()
    return (tried.join(index, [*by, "_length", "_number", "_segment"]).select(*by, "text", "known_text").distinct()
            .withColumn("distance", F.levenshtein("text", "known_text", most)).filter("distance >= 0"))


# Characters with a special meaning in patterns, and those beyond ASCII, some of which have
# more than two cases.
_SPECIAL = r".^$*+?()\[\]{}|\\\x{80}-\x{10FFFF}"


def required_letters(pattern: Column) -> Column:
    """Three letters in a row that every text with a match of ``pattern`` must hold, lower-cased.

    Empty where none are certain: in short patterns, and in those with alternatives, classes or
    escapes.  Groups and repeated characters are passed over, since they may match nothing.
    """
    plain = F.lower(pattern)
    for optional in (r"\(.*\)[*?]?(\{[^}]*\})?", r".\{[^}]*\}", r".[*?]"):
        plain = F.regexp_replace(plain, optional, "|")
    found = F.regexp_extract(plain, rf"[^{_SPECIAL}]{{3}}", 0)
    return F.when(pattern.rlike(r"[|\[\\]"), "").otherwise(found)


@lru_cache(10_000)
def _compiled(pattern: str) -> re.Pattern | None:
    try:
        return re.compile(pattern, re.IGNORECASE)
    except (re.error, OverflowError, RecursionError):
        return None


def pattern_pairs(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of ``pattern`` and ``text`` in which the regular expression matches, ignoring case.

    Patterns meet only texts with the letters that they require, through an equi-join; those
    that require none meet every text, so the list of texts should be a short one.  A text that is no
    valid expression, or null, matches nothing.  Each pair comes once.
    """
    wanted = patterns.select("pattern").distinct().filter("pattern IS NOT NULL").withColumn("_letters", required_letters(F.col("pattern")))
    lowered = F.lower(F.translate("text", "İıſ\u212a", "iisk"))  # these equal i, s and k but for case
    triples = F.transform(F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1))), lambda at: F.substr(lowered, at, F.lit(3)))
    index = texts.select("text").distinct().filter("text IS NOT NULL").select(
        "text", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), triples))).alias("_letters"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            compiled = pairs["pattern"].map(_compiled)
            yield pairs[[bool(found and found.search(text)) for found, text in zip(compiled, pairs["text"])]]

    return wanted.join(index, "_letters").select("pattern", "text").mapInPandas(search, "pattern string, text string")
