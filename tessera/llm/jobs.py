"""Corpus jobs: each takes a session and a folder of tables and returns its report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.benchmark_overlap import find_benchmark_overlaps
from tessera.llm.embedding_whitening import whitening_report
from tessera.llm.exact_duplicates import find_exact_duplicates
from tessera.llm.language_id import label_languages
from tessera.llm.license_notices import find_license_notices
from tessera.llm.near_duplicates import find_near_duplicates
from tessera.llm.piece_encoding import encode_documents, encoding_report
from tessera.llm.repeated_passages import passage_report, remove_repeated_passages
from tessera.llm.secret_spans import find_secrets, labelled_strings, secret_report, train_randomness
from tessera.llm.sequence_packing import VOCABULARY, pack_documents
from tessera.llm.shuffled_shards import shard_documents
from tessera.llm.source_divergence import audit_sources
from tessera.llm.storage import table


# The SentencePiece model in the same folder as the token vocabulary.
PIECE_MODEL = "piece_bpe_32k.model"


def vocabulary_file(name: str = VOCABULARY) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles agree to 80 percent or more."""
    return find_near_duplicates(table(spark, sf_dir, "documents"), words=4)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    return pack_documents(table(spark, sf_dir, "documents"), vocabulary_file())


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with equal texts, white space aside, and which one stays."""
    return find_exact_duplicates(table(spark, sf_dir, "documents"))


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into 16 shards of equal row counts."""
    return shard_documents(table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model trained on three quarters of the labels."""
    return label_languages(table(spark, sf_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places where documents hold benchmark items, small edits included."""
    return find_benchmark_overlaps(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that documents say they are under."""
    return find_license_notices(table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur elsewhere."""
    return passage_report(remove_repeated_passages(table(spark, sf_dir, "documents")))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document, by pattern and by a model trained on those patterns."""
    documents = table(spark, sf_dir, "documents")
    return secret_report(find_secrets(documents, train_randomness(labelled_strings(documents))))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uncorrelated components of equal variance of all embeddings, up to 32."""
    return whitening_report(table(spark, sf_dir, "embeddings"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    return encoding_report(encode_documents(table(spark, sf_dir, "documents"), vocabulary_file(PIECE_MODEL)))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Terms that each source uses more than its language does, and how far sources lie apart."""
    return audit_sources(table(spark, sf_dir, "documents"))
