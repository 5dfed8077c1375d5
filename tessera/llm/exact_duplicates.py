"""Exact duplicates: texts that are equal once white space is ignored.

Distinct texts form an extendible-hash index on shared files.  The leading bits of a
text's hash pick an entry of the directory, which points to a bucket.  The directory
doubles while a bucket holds too many texts, and only overfull buckets split.  It is
laid out from counts of hashes; then each bucket's texts go to one task, which groups
them by hash and compares them byte by byte.  Copies are combined before that, so a
text that a third of all documents repeat costs its bucket a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import settle

WHITE_SPACE = (" ", "\t", "\n", "\x0b", "\f", "\r")

# A document's rank within its group packs (code points, smallest id first) into one
# decimal, which hash aggregation can update in place.
_ID_SPAN = 2**64
_LAST_ID = 2**63 - 1


def without_white_space(text: Column) -> Column:
    """``text`` without blanks, tabs and line breaks; null becomes the empty text."""
    out = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        out = F.replace(out, F.lit(character), F.lit(""))
    return out


def text_digest() -> Column:
    """Hex digest of a document's text without white space."""
    return F.sha2(without_white_space(F.col("text")), 256)


def _big(value: int) -> Column:
    return F.lit(str(value)).cast("decimal(38,0)")


def build_directory(cell_sizes: list[int], bucket_rows: int) -> list[int]:
    """Bucket number per directory entry, for texts counted in ``len(cell_sizes)`` hash cells.

    Starts with one entry.  While a bucket holds more than ``bucket_rows`` texts the
    directory doubles, and each overfull bucket splits on the next bit of the hash; the
    other buckets are then shared by several entries.  One cell is never split further.
    """
    directory, sizes = [0], {0: sum(cell_sizes)}
    while len(directory) < len(cell_sizes) and max(sizes.values()) > bucket_rows:
        directory = [bucket for bucket in directory for _ in range(2)]
        width = len(cell_sizes) // len(directory)
        overfull = {bucket for bucket, rows in sizes.items() if rows > bucket_rows}
        for entry, bucket in enumerate(directory):
            if bucket in overfull:
                directory[entry] = len(sizes)
                sizes[len(sizes)] = sum(cell_sizes[entry * width:(entry + 1) * width])
        for bucket in overfull:
            sizes[bucket] = 0
    return directory if len(directory) > 1 else directory * 2


def _entry(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth)


def find_exact_duplicates(documents: DataFrame, bucket_rows: int = 20_000, depth: int = 12) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the document of the group with the most code points in its original
    text, the smallest doc_id on ties.  ``text_sha256`` is the hex digest of the text
    without white space.  Null, empty and blank texts are equal to each other.  A null
    doc_id gives way to every other id of its group; rows that share an id share their
    verdict.  Other columns are ignored.  An empty table gives an empty result.

    ``bucket_rows`` is the number of texts above which a bucket of the index splits, and
    2^``depth`` the largest size of the directory (buckets beyond it just grow).
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID))
    rows = documents.select(
        F.col("doc_id"),
        (F.length(F.coalesce("text", F.lit(""))).cast("decimal(38,0)") * _big(_ID_SPAN)
         + (_big(_LAST_ID) - doc_id.cast("decimal(38,0)"))).cast("decimal(38,0)").alias("rank"),
        without_white_space(F.col("text")).alias("plain"),
    )
    rows = rows.withColumn("key", F.xxhash64("plain"))
    cells = [0] * 2**depth
    for cell, size in rows.select("key").distinct().groupBy(_entry(F.col("key"), depth)).count().collect():
        cells[cell] = size
    directory = build_directory(cells, bucket_rows)
    pointers = F.split(F.lit(",".join(map(str, directory))), ",").cast("array<int>")
    bits = len(directory).bit_length() - 1
    rows = rows.withColumn("bucket", F.get(pointers, _entry(F.col("key"), bits).cast("int")))
    # One row per text and reading task, so that no bucket receives all copies of a common text.
    combined = (rows.withColumn("task", F.spark_partition_id()).groupBy("bucket", "key", "plain", "task")
                .agg(F.count(F.lit(1)).alias("copies"), F.max("rank").alias("best")))
    # Equal hash and equal bytes: hash aggregation chains colliding keys and compares them.
    index = settle(
        combined.repartition("bucket").groupBy("bucket", "key", "plain")
        .agg(F.sum("copies").alias("group_size"), F.max("best").alias("best"))
        .select("bucket", "key", F.unhex(F.sha2("plain", 256)).alias("digest"), "group_size",
                (_big(_LAST_ID) - F.col("best") % _big(_ID_SPAN)).cast("long").alias("keep_id"))
        .sortWithinPartitions("bucket", "key"))
    looked_up = rows.select("doc_id", "bucket", "key", F.unhex(F.sha2("plain", 256)).alias("digest"))
    keep_id = F.nullif(F.col("keep_id"), F.lit(_LAST_ID))
    return looked_up.join(index, ["bucket", "key", "digest"]).select(
        "doc_id", keep_id.alias("keep_id"), "group_size",
        F.col("doc_id").cast("long").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
