"""Repeated passages: bytes covered by a long string that also occurs elsewhere.

Every string of the wanted length picks an anchor inside it, the short run of bytes with
the smallest hash, so equal strings pick equal anchors wherever they stand.  Texts fall
into pieces whose strings share an anchor.  Pieces with an anchor of their own hold no
repeats, equal pieces are all repeats, and only different pieces around one anchor are
compared, by a suffix array over their bytes.  Where very many pieces share an anchor, as
around a passage that stands in countless documents, their strings are counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import settle
from tessera.llm.suffix_sort import same_as_next, suffix_order
from tessera.llm.text_bytes import text_blocks
from tessera.operators.relational import shuffled_apart

ANCHOR = 32  # bytes
# Bytes of pieces that one suffix array covers; a group of pieces is never divided.
CHUNK_BYTES = 1 << 19
# An anchor with more pieces than this may outgrow one task: its strings are dealt out one by one.
CROWD = 20_000

_PLACE_BITS = np.uint64(31)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def anchor_pieces(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the starts of all strings of ``length`` bytes into runs with a common anchor.

    Returns the first start of each run, the hash of its anchor and the owning text.
    """
    nothing = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(data) < length:
        return nothing
    words = _mix(np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), 0, (1,)).astype(np.uint64))
    hashed = words[:len(data) - ANCHOR + 1].copy()
    for offset in range(8, ANCHOR, 8):
        hashed = _mix(hashed + words[offset:offset + len(hashed)])
    # The smallest hash of each window, the first one on ties: its place rides in the low bits.
    ranked = hashed >> _PLACE_BITS << _PLACE_BITS | np.arange(len(hashed), dtype=np.uint64)
    span = length - ANCHOR + 1
    rows = np.full(-(-len(ranked) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    rows[:len(ranked)] = ranked
    rows = rows.reshape(-1, span)
    upto = np.minimum.accumulate(rows, 1).ravel()
    onward = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    anchor = (np.minimum(onward[:starts], upto[span - 1:span - 1 + starts]) & np.uint64(2**31 - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:starts]
    inside = np.arange(starts) + length <= bounds[owner + 1]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])] & inside
    first = np.flatnonzero(new)
    return first, hashed[anchor[first]], owner[first]


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, bounds in text_blocks(batch, "text"):
                first, keys, owner = anchor_pieces(data, bounds, length)
                rest = bounds[owner + 1] - length + 1
                last = np.minimum(np.r_[first[1:], len(data)], rest)
                view = data.tobytes()
                digests = np.fromiter((xxhash.xxh3_64_intdigest(view[i:j]) for i, j in
                                       zip(first.tolist(), (last + length - 1).tolist())), np.uint64, len(first))
                counts = pa.array(np.searchsorted(owner, np.arange(end - begin + 1)), pa.int32())
                lists = ((first - bounds[owner]).astype(np.int32), (last - first).astype(np.int32),
                         keys.view(np.int64), digests.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(begin, end - begin),
                     *(pa.ListArray.from_arrays(counts, pa.array(values)) for values in lists)],
                    names=["row", "start", "starts", "anchor", "piece"])
    return cut


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece the starts whose ``length`` bytes also begin somewhere else in the pieces."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(piece) for piece in pieces])
    begins = np.cumsum(sizes) - sizes
    valid = np.arange(len(data)) - np.repeat(begins, sizes) <= np.repeat(sizes, sizes) - length
    order = suffix_order(data, length)
    order = order[valid[order]]
    same = same_as_next(data, order, length)
    found = np.sort(order[np.r_[False, same] | np.r_[same, False]]) if len(order) else order
    return [part - begin for part, begin in zip(np.split(found, np.searchsorted(found, begins[1:])), begins)]


def _compare(length: int):
    """Find the repeated starts of pieces sorted by anchor, many anchors at a time."""
    def solve(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        out = []
        for (anchor, piece, _), starts in zip(rows, repeated_starts([text for *_, text in rows], length)):
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else ():
                out.append((anchor, piece, int(run[0]), len(run)))
        columns = zip(*out) if out else [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["anchor", "piece", "skip", "starts"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held > CHUNK_BYTES and row[0] != rows[-1][0]:
                    yield solve(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[2])
        if rows:
            yield solve(rows)
    return compare


def _crowded_parts(pieces: DataFrame, length: int) -> DataFrame:
    """The repeated starts of pieces (anchor, piece, text) whose anchors are too common for one task.

    Each string is counted under its own digest, so no task holds all pieces of an anchor.
    """
    strings = pieces.select(
        "anchor", "piece", "text", F.explode(F.sequence(F.lit(0), F.octet_length("text") - length)).alias("skip")
    ).select("anchor", "piece", "skip", F.xxhash64(F.substr("text", F.col("skip") + 1, F.lit(length))).alias("string"))
    repeated = strings.groupBy("anchor", "string").agg(F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")
    place = F.row_number().over(Window.partitionBy("anchor", "piece").orderBy("skip"))
    return (strings.join(repeated, ["anchor", "string"]).withColumn("run", F.col("skip") - place)
            .groupBy("anchor", "piece", "run").agg(F.min("skip").alias("skip"), F.count(F.lit(1)).cast("int").alias("starts"))
            .drop("run"))


def find_repeated_passages(documents: DataFrame, length: int = 200, crowd: int = CROWD) -> DataFrame:
    """``row`` and ``spans`` (array of start and end in bytes) of every text with repeats.

    ``row`` is the document's identity (see ``ROW_KEY``).  Spans may overlap or touch.  ``crowd`` is the
    number of pieces beyond which an anchor is not left to one task; results do not depend on it.
    """
    texts = _texts(documents)
    pieces = settle(texts.mapInArrow(_cut(length), f"row {ROW_KEY}, start array<int>, starts array<int>, "
                                                   "anchor array<long>, piece array<long>"))
    pieces = pieces.select("row", F.explode(F.arrays_zip("start", "starts", "anchor", "piece")).alias("p")).select("row", "p.*")
    anchors = pieces.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("pieces"), (F.min("piece") != F.max("piece")).alias("mixed")
    ).where("pieces > 1").withColumn("crowded", F.col("pieces") > crowd)
    shared = settle(pieces.join(shuffled_apart(anchors.drop("pieces"), "anchor"), "anchor"))
    mixed = settle(shared.where("mixed").groupBy("anchor", "piece").agg(
        F.count(F.lit(1)).alias("copies"), F.any_value("crowded").alias("crowded"),
        F.min(F.struct("row", "start", "starts")).alias("at")))

    def with_text(pieces: DataFrame) -> DataFrame:
        wanted = pieces.groupBy("at.row").agg(F.collect_list(F.struct("anchor", "piece", "at.start", "at.starts")).alias("wanted"))
        return texts.join(wanted, "row").select("text", F.explode("wanted").alias("w")).select(
            "w.anchor", "w.piece", F.substr("text", F.col("w.start") + 1, F.col("w.starts") + length - 1).alias("text"))

    parts = (with_text(mixed.where("not crowded")).repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_compare(length), "anchor long, piece long, skip int, starts int")
             .unionByName(_crowded_parts(with_text(mixed.where("crowded")), length)))
    whole = shared.where("not mixed").select("row", "start", "starts").unionByName(
        shared.where("mixed").join(mixed.where("copies > 1").select("anchor", "piece"), ["anchor", "piece"])
        .select("row", "start", "starts"))
    some = shared.drop("starts").where("mixed").join(parts, ["anchor", "piece"]).select(
        "row", (F.col("start") + F.col("skip")).alias("start"), "starts")
    return whole.unionByName(some).groupBy("row").agg(F.collect_list(F.struct(
        "start", (F.col("start") + F.col("starts") + (length - 1)).alias("end"))).alias("spans"))


# A document's identity: rows share it only if they share id and text.
ROW_KEY = "struct<doc_id:long,digest:long>"


def _texts(documents: DataFrame) -> DataFrame:
    """``row`` and ``text`` as bytes.  All joins with texts start from this, so Spark shuffles them once."""
    return documents.select(F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("row"), F.encode("text", "UTF-8").alias("text"))


def remove_repeated_passages(documents: DataFrame, length: int = 200, crowd: int = CROWD) -> DataFrame:
    """Each document without the bytes that a repeated string of ``length`` bytes covers.

    Returns doc_id, n_bytes, n_removed, spans (removed runs as start and end in bytes, in
    order) and ``kept``, the remaining bytes, which may cut a character.  Strings are
    compared as they are in the input, across and within documents, but never across the
    end of a text.  Null and short texts lose nothing; a null text counts as empty.
    Repeated rows repeat each other's text.  Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = find_repeated_passages(rows, length, crowd)
    joined = _texts(rows).join(found, "row", "left").select("row.doc_id", "text", "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part, out = batch.slice(first, 500), []
                for text, spans in zip(part.column("text"), part.column("spans")):
                    text, kept, removed, end = text.as_py(), [], [], 0
                    for span in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                        if removed and span[0] <= removed[-1]["end"]:
                            removed[-1]["end"] = max(removed[-1]["end"], span[1])
                        else:
                            removed.append({"start": span[0], "end": span[1]})
                    for span in removed:
                        kept.append(text[end:span["start"]])
                        end = span["end"]
                    kept = b"".join([*kept, text[end:]])
                    out.append((len(text), len(text) - len(kept), removed, kept))
                kinds = pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.binary()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*out), kinds)],
                                                 names=["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, "
                                     "spans array<struct<start:int,end:int>>, kept binary")


def passage_report(cleaned: DataFrame) -> DataFrame:
    """Sizes and a digest of what ``remove_repeated_passages`` keeps of each document."""
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))
