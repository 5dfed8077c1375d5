"""Secret scanning: credentials in texts, by pattern and by how random a string looks.

Known shapes (assignments to a password or token, access keys, long hex strings) are
found by pattern.  Any other long string is scored by two character Markov models, one
of random strings and one of ordinary words, and reported if the first explains it
better.  Both models are trained from labelled samples.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in reporting order: pattern, and the fewest characters of a finding.  The
# patterns take the longest run, so a longer minimum inside them finds the same runs.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
LEAST_VALUE = 6

# What a Markov model reads: one code per character, 0 for any other character.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/=_-"
LEAST_RANDOM = 16
CANDIDATE = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{%d,}" % LEAST_RANDOM

# Matches whose positions are summed up at once.
BLOCK = 400

SPAN = "array<struct<start:int,end:int,match:string>>"
KINDS = ("assign", "access", "hex", "random")


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio, random over ordinary, of each pair of neighbouring characters."""

    weights: tuple[float, ...]

    def score(self, string: Column) -> Column:
        """Summed log-likelihood ratio of a string; above 0 it looks random."""
        width = len(ALPHABET) + 1
        # A constant text that Spark parses once; a list would become thousands of expressions.
        weights = F.split(F.lit(",".join(f"{w:.4f}" for w in self.weights)), ",").cast("array<double>")
        codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))
        pairs = F.zip_with(codes, F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))),
                           lambda a, b: F.get(weights, a * width + b))
        return F.aggregate(pairs, F.lit(0.0), lambda total, w: total + F.coalesce(w, F.lit(0.0)))


def train_randomness(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on ``samples`` of (string, is_random); nulls are skipped.

    Counts every pair of neighbouring characters per label, with one added to each count.
    Only these counts, at most two per pair of the alphabet, reach the driver.
    """
    width = len(ALPHABET) + 1
    codes = F.transform(F.split("string", ""), lambda c: F.instr(F.lit(ALPHABET), c))
    pairs = F.zip_with(codes, F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))), lambda a, b: a * width + b)
    counts = (samples.where(F.col("string").isNotNull() & F.col("is_random").isNotNull())
              .select("is_random", F.explode(pairs).alias("pair")).where(F.col("pair").isNotNull())
              .groupBy("is_random", "pair").count())
    table = {True: [1.0] * width**2, False: [1.0] * width**2}
    for row in counts.collect():
        table[row["is_random"]][row["pair"]] += row["count"]
    rows = {label: [sum(table[label][a * width:(a + 1) * width]) for a in range(width)] for label in table}
    return RandomnessModel(tuple(
        math.log(table[True][i] / rows[True][i // width]) - math.log(table[False][i] / rows[False][i // width])
        for i in range(width**2)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed a single time, however often it is used for list elements."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def locate(text: Column, pattern: str) -> Column:
    """Every leftmost non-overlapping match: start and end in code points, and the match."""
    def ends(sizes: Column, start: Column) -> Column:
        """Where each of some parts ends.  Each step copies the list, so it must stay short."""
        return F.aggregate(sizes, F.array(start), lambda found, size: F.concat(
            found, F.array(F.try_element_at(found, F.lit(-1)) + size)))

    def place(block: Column, start: Column) -> Column:
        sizes = F.transform(block, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["match"]), F.lit(0)))
        return F.zip_with(block, F.slice(ends(sizes, start), 2, BLOCK), lambda p, end: F.struct(
            (end - F.length(p["match"])).alias("start"), end.alias("end"), p["match"].alias("match")))

    def place_all(blocks: Column) -> Column:
        # Running sums go over blocks of matches first, then within each block.
        sizes = F.transform(blocks, lambda block: F.aggregate(
            block, F.lit(0), lambda total, p: total + F.length(p["gap"]) + F.coalesce(F.length(p["match"]), F.lit(0))))
        return F.flatten(F.zip_with(blocks, F.slice(ends(sizes, F.lit(0)), 1, F.size(blocks)), place))

    # The text between matches and the matches alternate, which gives the positions.
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    located = _once(pairs, lambda pairs: _once(
        F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK)), lambda first: F.slice(pairs, first, BLOCK)), place_all))
    # After the last match comes a gap alone.
    return F.when(text.rlike(pattern), F.filter(located, lambda s: s["match"].isNotNull())).otherwise(F.array().cast(SPAN))


def labelled_strings(documents: DataFrame, sample_documents: int = 20_000) -> DataFrame:
    """Training samples (string, is_random) from about ``sample_documents`` documents.

    Values with the shape of a credential are random; words of eight or more letters are
    ordinary.  Documents are drawn by a hash of their id, so a rerun draws the same ones.
    """
    share = max(1, documents.count() // sample_documents)
    text = F.coalesce("text", F.lit(""))
    drawn = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    random = F.concat(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)),
                      F.regexp_extract_all(text, F.lit(HEX), F.lit(0)))
    words = F.regexp_extract_all(text, F.lit(r"(?<![A-Za-z0-9])[A-Za-z]{8,}(?![A-Za-z0-9])"), F.lit(0))
    return drawn.select(F.explode(F.concat(
        F.transform(random, lambda s: F.struct(s.alias("string"), F.lit(True).alias("is_random"))),
        F.transform(words, lambda s: F.struct(s.alias("string"), F.lit(False).alias("is_random"))),
    )).alias("sample")).select("sample.*")


def find_secrets(documents: DataFrame, model: RandomnessModel, threshold: float = 8.0) -> DataFrame:
    """One row per document: doc_id and ``secrets``, an array of (start, end, kind).

    Positions are code points, the end exclusive.  Kinds are those of ``KINDS``; spans
    are ordered by start, then kind.  Strings of ``LEAST_RANDOM`` or more characters whose
    score is above ``threshold`` are of kind random, unless they hold no letter (account
    and phone numbers) or touch a span found by pattern.  Null and empty texts have no secrets.  Rows are judged one by one, so
    repeated rows give repeated results; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    value = lambda match: F.regexp_extract(match, ASSIGN, 2)
    rows = documents.select(
        "doc_id",
        F.filter(locate(text, ASSIGN), lambda s: F.length(value(s["match"])) >= LEAST_VALUE).alias("assign"),
        locate(text, ACCESS).alias("access"), locate(text, HEX).alias("hex"),
        F.filter(locate(text, CANDIDATE), lambda s: s["match"].rlike("[A-Za-z]")
                 & (model.score(s["match"]) > threshold)).alias("random"),
    )
    told = F.concat("assign", "access", "hex")
    apart = F.filter("random", lambda r: ~F.exists(told, lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    ranked = lambda spans, i: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(i).alias("rank"), s["end"].alias("end"), F.lit(KINDS[i]).alias("kind")))
    ordered = F.array_sort(F.concat(ranked(F.col("assign"), 0), ranked(F.col("access"), 1),
                                    ranked(F.col("hex"), 2), ranked(apart, 3)))
    return rows.select("doc_id", F.transform(ordered, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("secrets"))


def secret_report(secrets: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the spans found by pattern, and all spans as text."""
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return secrets.select(
        "doc_id", *(count(kind) for kind in KINDS[:3]),
        F.sha2(told(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        told(F.col("secrets")).alias("spans"), count(KINDS[3]))
