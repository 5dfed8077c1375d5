"""Which words a source uses more than its language does, and which sources differ most.

Counting starts from pointers to the first byte of every word, sorted where the texts lie in
memory: no word is copied before equal ones stand side by side.  A run of equal words gives
the documents that hold it and its occurrences in each source.  Spark adds up the runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import settle
from tessera.llm.text_bytes import text_blocks

# Bytes of text whose words are sorted together.
SLICE_BYTES = 8 << 20
# Shares of words are counted in billionths.
SCALE = 1_000_000_000

# Letters are A to Z, a to z and every byte of a character beyond ASCII; others become 0.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[:65] = _LOWER[91:97] = _LOWER[123:128] = 0
# What to keep of eight bytes when a word has only so many left.
_KEEP = np.array([2**64 - 2**(64 - 8 * left) for left in range(9)], np.uint64)


def sort_words(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order pointers to words by the words, and number the runs of equal ones.

    A multikey quicksort that takes eight bytes for a character: pointers are sorted by the
    next eight bytes of their words, and only those that tie and have more are sorted again.
    Equal words keep the order of their places.  ``text`` has eight spare bytes at its end.
    """
    words = np.ndarray(len(text) - 7, ">u8", text, 0, (1,))
    order, run = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    tied, depth = order.copy(), 0
    while len(tied):
        rows, group = order[tied], run[tied]
        keys = words[starts[rows] + np.minimum(depth, sizes[rows])].astype(np.uint64)
        keys &= _KEEP[np.clip(sizes[rows] - depth, 0, 8)]
        rank = np.lexsort((keys, group)) if depth else np.argsort(keys, kind="stable")
        order[tied], keys = rows[rank], keys[rank]
        first = np.r_[True, (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])]
        # A run is known by the place of its first pointer.
        run[tied] = tied[first][np.cumsum(first) - 1]
        # Words that tie are equal if they ended, which leaves a zero byte in the key.
        tied = tied[~(first & np.r_[first[1:], True]) & (keys & np.uint64(255) != 0)]
        depth += 8
    return order, run


def count_words(text: np.ndarray, bounds: np.ndarray, groups: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Count the words of texts laid end to end: word, group, occurrences and texts that hold it.

    ``bounds`` are the ends of the texts and ``groups`` the group that each belongs to.
    """
    lower = np.concatenate([_LOWER[text], np.zeros(8, np.uint8)])
    letter = np.r_[False, lower[:len(text)] != 0, False]
    # A word never reaches into the next text.
    inner = bounds[1:-1]
    starts = np.flatnonzero(letter[1:] & ~letter[:-1])
    ends = np.flatnonzero(letter[:-1] & ~letter[1:])
    cut = inner[letter[inner] & letter[inner + 1]] if len(inner) else inner
    if len(cut):
        cut = np.unique(cut)
        starts, ends = np.sort(np.r_[starts, cut]), np.sort(np.r_[ends, cut])
    if not len(starts):
        return [], *(np.zeros(0, np.int64),) * 3
    order, run = sort_words(lower, starts, ends - starts)
    owner = np.searchsorted(bounds, starts[order], "right") - 1
    # Pointers of a run stand in the order of their texts, so those of one text are neighbours.
    held = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])])
    times = np.diff(np.r_[held, len(run)])
    run, group = run[held], groups[owner[held]]
    by_group = np.lexsort((group, run))
    run, group, times = run[by_group], group[by_group], times[by_group]
    first = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (group[1:] != group[:-1])])
    view, at = lower.tobytes(), order[run[first]]
    words = [view[i:j] for i, j in zip(starts[at].tolist(), ends[at].tolist())]
    return words, group[first], np.add.reduceat(times, first), np.diff(np.r_[first, len(run)])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, text, bounds in text_blocks(batch, "text", SLICE_BYTES):
            names = [batch.column(name).slice(first, last - first).dictionary_encode() for name in ("lang", "source")]
            langs, sources = (name.indices.to_numpy() for name in names)
            groups = langs.astype(np.int64) * len(names[1].dictionary) + sources
            words, group, times, texts = count_words(text, bounds, groups)
            lang, source = np.divmod(group, len(names[1].dictionary))
            yield pa.RecordBatch.from_arrays(
                [names[0].dictionary.take(pa.array(lang)), names[1].dictionary.take(pa.array(source)),
                 pa.array(words, pa.binary()).cast(pa.string()), pa.array(times, pa.int64()), pa.array(texts, pa.int64())],
                names=["lang", "source", "term", "times", "texts"])


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language, add up over its terms how far the shares of any two sources lie apart."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch.column("lang").unique():
            terms = batch.filter(pc.equal(batch.column("lang"), lang))
            absent = terms.column("absent")[0].values.to_numpy()
            step = max(1, (1 << 22) // len(absent))
            for part in (terms.slice(first, step) for first in range(0, len(terms), step)):
                held = part.column("held").flatten()
                shares = np.tile(absent, (len(part), 1))
                row = np.repeat(np.arange(len(part)), pc.list_value_length(part.column("held")))
                shares[row, held.field("place")] = held.field("share")
                apart = np.stack([np.abs(shares - shares[:, i:i + 1]).sum(0) for i in range(len(absent))])
                sums[lang.as_py()] = sums.get(lang.as_py(), 0) + apart
    for lang, apart in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(apart)), pa.array(range(len(apart)), pa.int32()), pa.array(list(apart), pa.list_(pa.int64()))],
            names=["lang", "place", "apart"])


def _share(times, total, terms):
    """Smoothed share of a term in billionths, never 0: whole numbers only, so it is exact."""
    return (1 + F.expr(f"cast({SCALE} as decimal(38,0)) * ({times} + 5) div ({total} + 5 * {terms})")).cast("long")


def count_terms(documents: DataFrame) -> DataFrame:
    """Occurrences of each term per language and source, and the documents that hold it.

    A term is a run of letters, A to Z in lower case; every character beyond ASCII counts as
    a letter.  Returns lang, source, term, times, texts.  Null texts, languages and sources
    count as empty ones.  Other columns are ignored, and every row counts, repeated ones too.
    """
    rows = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = rows.mapInArrow(_count, "lang string, source string, term string, times long, texts long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("texts").alias("texts"))


def audit_sources(documents: DataFrame, least_texts: int = 30, most_terms: int = 50) -> DataFrame:
    """Compare the word use of every source with its language and with the language's other sources.

    A language's terms are those that ``least_texts`` of its documents hold.  Part ``term``
    lists the ``most_terms`` terms that a source uses most above the language's own share;
    part ``pair`` lists all other sources of the language by the sum of differences in share.
    Returns lang, source, part, item, value (in billionths) and rank.

    A source without terms, or of a language without any, still has its pairs.  Ties are
    ranked by the item's bytes.  An empty table gives no rows.  See ``count_terms`` for nulls.
    One task holds the distances of a language's sources, which are as many as the result's.
    """
    counts = settle(count_terms(documents))
    kept = counts.groupBy("lang", "term").agg(F.sum("texts").alias("texts"), F.sum("times").alias("lang_times"))
    kept = kept.where(F.col("texts") >= least_texts).drop("texts")
    used = settle(counts.drop("texts").join(kept, ["lang", "term"]))
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_times").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    names = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
    sources = settle(names.join(totals, ["lang", "source"], "left").join(languages, "lang", "left").fillna(0).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))

    shares = used.join(sources, ["lang", "source"]).withColumn("share", _share("times", "total", "terms"))
    above = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                          (F.col("share") - _share("lang_times", "lang_total", "terms")).alias("value")).where("value > 0")

    absent = sources.where("terms > 0").withColumn("share", _share("0", "total", "terms")).groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "share")))["share"].alias("absent"))
    apart = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "share")).alias("held"))
             .join(absent, "lang").select("lang", "absent", "held")
             .mapInArrow(_distances, "lang string, place int, apart array<long>")
             .select("lang", "place", F.posexplode("apart").alias("other_place", "value"))
             .groupBy("lang", "place", "other_place").agg(F.sum("value").alias("value")))
    others = sources.select("lang", F.col("source").alias("item"), F.col("place").alias("other_place"))
    pairs = (sources.select("lang", "source", "place").join(others, "lang").where("place <> other_place")
             .join(apart, ["lang", "place", "other_place"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).unionByName(above.withColumn("rank", place).where(F.col("rank") <= most_terms))
