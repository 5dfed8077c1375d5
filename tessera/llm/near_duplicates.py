"""Near duplicates: documents whose sets of word shingles are nearly the same.

One hash function orders all shingles, and each document keeps its smallest hashes, a
bottom-k sketch.  Inverted lists of kept hashes bring documents together; overlaps and
the sketch of each pair's union estimate their similarity; documents with promising
partners are compared on their full sets.  Documents with equal sets go through all of
this once, and long lists are handled in pairs of blocks that report only which
documents hang together, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.graph import connected_components
from tessera.llm.storage import settle
from tessera.llm.text_bytes import text_blocks

SKETCH = 64  # hashes kept per document
# Lists are made of the first hashes of a sketch: two documents at similarity 0.8 have
# none of the first n in common with a chance of 0.2^n.
LISTED = 10
# A hash in more documents than this counts only together with the next one, for more
# places of the sketch, since such a run must be shared as a whole.
FREQUENT, LISTED_RUNS = 1_000, 24
# Largest list, and most shingles, that one task compares at a time.
BLOCK_ROWS, BLOCK_SHINGLES = 1_500, 500_000
# How far below the wanted similarity an estimate from a sketch may fall: over four
# standard deviations.
MARGIN = 0.22

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order (63 bits).

    A text with fewer words than a shingle has its whole word sequence as the only one.
    """
    solid = np.flatnonzero(~_IS_SPACE[data])
    owner = np.searchsorted(bounds, solid, "right") - 1
    new = np.r_[True, (np.diff(solid) > 1) | (np.diff(owner) > 0)] if len(solid) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    if not len(starts):
        return [np.zeros(0, np.int64)] * (len(bounds) - 1)
    sizes = np.diff(np.r_[starts, len(solid)])
    powers = np.cumprod(np.full(sizes.max(), _ODD))
    place = np.arange(len(solid)) - np.repeat(starts, sizes)
    hashed = _mix(np.add.reduceat((_FOLD[data[solid]] + np.uint64(1)) * powers[place], starts))
    runs = hashed
    for k in range(1, words):
        runs = runs[:-1] * _ODD + hashed[k:] if len(runs) > 1 else runs[:0]
    runs = (_mix(runs) >> np.uint64(1)).astype(np.int64)
    first = np.searchsorted(owner[starts], np.arange(len(bounds)))
    sets = []
    for begin, end in zip(first[:-1], first[1:]):
        if end - begin >= words:
            sets.append(np.unique(runs[begin:end - words + 1]))
        elif end > begin:
            whole = hashlib.blake2b(hashed[begin:end].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(whole, "<u8").astype(np.uint64) >> np.uint64(1))
            sets[-1] = sets[-1].astype(np.int64)
        else:
            sets.append(np.zeros(0, np.int64))
    return sets


def _sketches(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_blocks(batch, "text"):
                sets = shingle_sets(data, bounds, words)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64())),
                ], names=["doc_id", "n_shingles", "set_digest", "sketch"])
    return sketch


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The runs of equal ``key`` in a sorted stream, each in one piece."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.asarray(batch.column(key))
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if begin == end:
                continue
            if held and keys[begin] != last:
                yield pa.concat_batches(held) if len(held) > 1 else held[0]
                held = []
            held.append(batch.slice(begin, end - begin))
            last = keys[begin]
    if held:
        yield pa.concat_batches(held) if len(held) > 1 else held[0]


def overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, from products of their incidence matrix."""
    total = np.zeros((len(sets), len(sets)), np.float32)
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count[code] > 1
    code, row = (np.cumsum(count > 1) - 1)[code[shared]], row[shared]
    order = np.argsort(code, kind="stable")
    code, row = code[order], row[order]
    for start in range(0, int((count > 1).sum()), columns):
        part = slice(*np.searchsorted(code, [start, start + columns]))
        held = np.zeros((len(sets), columns if len(sets) > 64 else int(code[part][-1]) - start + 1), np.float32)
        held[row[part], code[part] - start] = 1
        total += held @ held.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def hanging_together(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row that it reaches."""
    reached = np.full(len(linked), -1)
    for seed in range(len(linked)):
        if reached[seed] < 0:
            front = np.array([seed])
            reached[seed] = seed
            while len(front):
                front = np.flatnonzero(linked[front].any(0) & (reached < 0))
                reached[front] = seed
    return reached


def estimated_links(sketches: list[np.ndarray], least: float) -> np.ndarray:
    """Pairs whose union sketch puts the share of common shingles at ``least`` or more.

    Up to the smaller of two sketches' last hashes, both documents' shingles are all
    known, so what lies below it is a fair sample of their union.
    """
    common = overlaps(sketches)
    ends = np.array([s[-1] if len(s) == SKETCH else np.iinfo(np.int64).max for s in sketches])
    known = np.array([np.searchsorted(s, np.minimum(ends, end), "right") for s, end in zip(sketches, ends)])
    return common >= least * (known + known.T - common)


def _star_links(ids: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
    """A link to the first reachable document for every other one."""
    reached = hanging_together(linked)
    others = np.flatnonzero(reached != np.arange(len(reached)))
    return pa.RecordBatch.from_arrays([pa.array(ids[others]), pa.array(ids[reached[others]])], names=["a", "b"])


def _in_blocks(members: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Deal each group's members to units such that every pair of members meets in one.

    A group of n blocks makes a unit per pair of blocks; small groups are one unit.
    """
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")), F.col("other")
    return (members.withColumn("blocks", blocks.cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("unit", F.xxhash64(key, F.least(own, other), F.greatest(own, other)))
            .drop("blocks", "other", key))


def _candidates(nodes: DataFrame, least: float) -> DataFrame:
    """Links (a, b) among ``nodes`` (node, sketch) that join all pairs that may be similar."""
    listed = nodes.select("node", F.posexplode(F.slice("sketch", 1, LISTED_RUNS)).alias("place", "value"),
                          "sketch").select("node", "place", "value", F.get("sketch", F.col("place") + 1).alias("following"))
    documents = listed.groupBy("value").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    frequent = F.col("documents") > FREQUENT
    keyed = settle(listed.join(documents, "value").where(frequent | (F.col("place") < LISTED)).select(
        "node", F.when(frequent, F.xxhash64("value", "following")).otherwise(F.col("value")).alias("key")))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    units = _in_blocks(keyed.join(sizes, "key"), "key", F.ceil(F.col("members") / BLOCK_ROWS)).drop("members")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in _groups(batches, "unit"):
            sketches = unit.column("sketch")
            bounds, values = np.asarray(sketches.offsets), np.asarray(sketches.values)
            yield _star_links(np.asarray(unit.column("node")), estimated_links(
                [values[i:j] for i, j in zip(bounds[:-1], bounds[1:])], least))

    dealt = units.join(nodes.select("node", "sketch"), "node").repartition("unit").sortWithinPartitions("unit")
    return dealt.mapInArrow(link, "a long, b long")


def _confirmed(groups: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that hold on full sets, among the nodes of each candidate group."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_ROWS), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    units = _in_blocks(groups.join(sizes, "component"), "component", blocks).select("node", "unit")
    texts = documents.select(F.col("doc_id").alias("node"), "text")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in _groups(batches, "unit"):
            sets = [s for _, _, data, bounds in text_blocks(unit, "text") for s in shingle_sets(data, bounds, words)]
            sizes, common = np.array([len(s) for s in sets]), overlaps(sets).astype(np.int64)
            union = sizes[:, None] + sizes[None, :] - common
            yield _star_links(np.asarray(unit.column("node")), 100 * common >= percent * union)

    dealt = texts.join(units, "node").repartition("unit").sortWithinPartitions("unit")
    return dealt.mapInArrow(confirm, "a long, b long")


def find_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    A document's set holds its distinct runs of ``words`` words (ASCII letters in lower
    case; words end at ASCII white space).  Two documents are linked when their sets'
    intersection is at least ``percent`` hundredths of their union.  ``component_id`` is
    the smallest doc_id reachable over links and ``kept`` marks that document.

    Null, empty and blank texts have no shingles and no links, and neither have rows
    without doc_id (their component_id is null, and they are kept).  Rows that share an id
    are one document if their texts agree.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    base = settle(texts.mapInArrow(_sketches(words), "doc_id long, n_shingles long, set_digest binary, sketch array<long>"))
    linkable = base.where("n_shingles > 0 and doc_id is not null")
    nodes = settle(linkable.groupBy("set_digest").agg(
        F.min("doc_id").alias("node"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("sketch").alias("sketch")))
    groups = connected_components(_candidates(nodes, percent / 100 - MARGIN))
    links = _confirmed(groups.join(nodes.select("node", "n_shingles"), "node"), texts, words, percent)
    components = connected_components(links)
    classes = nodes.select("set_digest", "node").join(components, "node", "left").select(
        "set_digest", F.coalesce("component", "node").alias("component_id"))
    return base.drop("sketch").join(classes, "set_digest", "left").select(
        "doc_id", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
