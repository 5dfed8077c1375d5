"""Best-fit packing of tokenised documents into training sequences.

Only the number of pieces per length decides a packing, so it is computed on that
histogram, which never has more entries than a sequence has tokens.  Each piece then
finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import settle

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 0
# The vocabulary's own special token: written out in a text, it counts as that token.
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256


class WordTokens(dict):
    """Token ids of words that follow a blank, as little-endian 32-bit bytes.

    Words repeat so often that looking them up is several times faster than merging
    their bytes anew.  The table starts afresh when ``most`` words are known.
    """

    def __init__(self, vocabulary_file: str, most: int = 300_000):
        import tiktoken

        with open(vocabulary_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(vocabulary_file), pat_str=SPLIT_PATTERN,
                                          mergeable_ranks=ranks, special_tokens={})
        self.most = most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        found = self[word] = self.encode(" " + word)
        return found

    def encode(self, text: str) -> bytes:
        return np.asarray(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def document(self, text: str) -> bytes:
        """Ids of a whole text.  A blank starts a new token unless white space surrounds it."""
        if SPECIAL in text:
            return SPECIAL_ID.to_bytes(4, "little").join(map(self.document, text.split(SPECIAL)))
        if re.search(r"\s \s", text):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


def cut(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first can be shorter than the others."""
    first = (tokens - 1) % capacity + 1
    return [(0, first), *((start, capacity) for start in range(first, tokens, capacity))]


def tokenize_pieces(documents: DataFrame, vocabulary_file: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and ``ids`` if asked for.

    ``task`` and ``rank`` number the pieces of equal length within each task from 0.
    """
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
              ("task", pa.int64()), ("rank", pa.int64())] + [("ids", pa.binary())] * with_ids

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen, task = WordTokens(vocabulary_file), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = batch.slice(first, 256)
                owners, out = [], []
                for row, text in enumerate(rows.column("text")):
                    ids = known.document(text.as_py() or "") + END_OF_DOCUMENT.to_bytes(4, "little")
                    for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                        own = ids[4 * start:4 * (start + length)]
                        owners.append(row)
                        out.append((piece, start, length, zlib.crc32(own), task, seen[length], own)[:len(fields)])
                        seen[length] += 1
                columns = [pa.array(values, kind) for values, (_, kind) in zip(zip(*out), fields)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(owners)), *columns],
                                                 names=["doc_id", *(name for name, _ in fields)])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(tokenize, schema + ", ids binary" * with_ids)


class CapacityTree:
    """Segment tree over remaining capacities that knows which of them have open sequences."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, capacity: int, is_open: bool) -> None:
        node = capacity + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest capacity of at least ``length`` with an open sequence."""
        node = length + self.leaves
        while not self.open[node]:
            while node % 2:  # a right child: what follows it hangs further up
                node //= 2
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last node of this level
                return None
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Pack ``counts`` pieces per length into sequences of ``capacity`` tokens, best fit decreasing.

    Each piece, longest first, goes to the open sequence with the least room that holds
    it.  Sequences with equal room are alike, so whole runs of them are filled at once;
    the packing is the one that placing pieces singly gives.  Returns runs of places
    (length, first_rank, pieces, per_sequence, first_sequence, offset): the run's i-th
    piece goes to sequence first_sequence + i // per_sequence.
    """
    tree, runs, places, sequences = CapacityTree(capacity), {}, [], 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            runs.setdefault(room, []).append((first, count))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first = capacity, sequences
                available = -(-left // (capacity // length))
                sequences += available
            else:
                first, available = runs[room].pop()
                if not runs[room]:
                    tree.mark(room, False)
            each = room // length
            full = min(available, left // each)
            rest = left - full * each if full < available else 0
            used = full + (rest > 0)
            places.append((length, rank, full * each + rest, each, first, capacity - room))
            leave(room - each * length, first, full)
            leave(room - rest * length, first + full, int(rest > 0))
            leave(room, first + used, available - used)
            rank += full * each + rest
            left -= full * each + rest
    return places


def pack_documents(documents: DataFrame, vocabulary_file: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Place every document in as few sequences of ``capacity`` tokens as best fit finds.

    A document is its token ids followed by the end-of-document id; only longer ones are
    cut.  One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset,
    and ``ids`` (little-endian 32-bit) if ``with_ids``.  Pieces fill a sequence without
    gaps from offset 0.  A null or empty text is one end-of-document id.  Every row counts
    as a document, repeated ones too; other columns are ignored.
    """
    pieces = settle(tokenize_pieces(documents, vocabulary_file, capacity, with_ids))
    per_task = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = documents.sparkSession.createDataFrame(
        best_fit(counts, capacity),
        "length long, first_rank long, pieces long, per_sequence long, first_sequence long, offset long")
    places = places.groupBy("length").agg(F.collect_list(F.struct(*places.columns[1:])).alias("places"))
    ranked = pieces.join(per_task, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    nth = F.col("rank") - F.col("place.first_rank")
    placed = ranked.join(places, "length").withColumn("place", F.get(F.filter(
        "places", lambda p: (F.col("rank") >= p["first_rank"]) & (F.col("rank") < p["first_rank"] + p["pieces"])), F.lit(0)))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("place.first_sequence") + F.floor(nth / F.col("place.per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("place.offset") + nth % F.col("place.per_sequence") * F.col("length")).cast("long").alias("offset"),
        *["ids"] * with_ids,
    )


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences of a packing made ``with_ids``: sequence_id, ids, doc_ids in order."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("pieces")).select(
        "sequence_id", F.aggregate("pieces", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"))
