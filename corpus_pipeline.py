"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  Its result is written as
Parquet and read again, so a stage can be rerun alone and nothing is computed twice.

Documents without an id are judged one by one, by their texts.  Exact deduplication leaves one
row of those that repeat both id and text; in the other stages rows with the same id share a
verdict.  Empty tables, and tables without any language label, pass through.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.benchmark_overlap import find_benchmark_overlaps
from tessera.llm.exact_duplicates import find_exact_duplicates, text_digest
from tessera.llm.jobs import vocabulary_file
from tessera.llm.language_id import without_language
from tessera.llm.near_duplicates import find_near_duplicates
from tessera.llm.sequence_packing import pack_documents
from tessera.llm.storage import identified, own_id, table, without_ids_in
from tessera.workspace import job_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no known language: null texts, texts without a letter, random strings."""
    return without_ids_in(docs, without_language(identified(docs)))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, even if its rows share an id."""
    kept = find_exact_duplicates(identified(docs)).where("kept").selectExpr("doc_id AS _own_id", "text_sha256 AS _digest")
    # Repeated rows are dropped before the join, so that it never meets all copies of one row together.
    rows = docs.withColumns({"_own_id": own_id(), "_digest": text_digest()}).dropDuplicates(["_own_id", "_digest"])
    return rows.join(kept, ["_own_id", "_digest"], "left_semi").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return without_ids_in(docs, find_near_duplicates(identified(docs)).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_ids_in(docs, find_benchmark_overlaps(identified(docs), table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in training sequences, one row per piece of a document."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs, folder = table(spark, sf_dir, "documents"), job_folder(spark, "corpus", uuid.uuid4().hex[:12])
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
