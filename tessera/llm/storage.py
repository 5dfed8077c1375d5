"""Small helpers the corpus operators share: stored intermediate tables and id filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.workspace import checkpoint_root


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later reads start from the stored files, so a lost executor costs a re-read and
    not a recomputation, and values that depend on task placement stay as they were.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def own_id() -> Column:
    """A document's doc_id or, where that is null, a negative one made from its text."""
    return F.coalesce(F.col("doc_id").cast("long"), -1 - F.shiftrightunsigned(F.xxhash64("text"), 1))


def identified(documents: DataFrame) -> DataFrame:
    """``documents`` with ``own_id`` as their doc_id, so that no two texts without an id share a verdict."""
    return documents.withColumn("doc_id", own_id())


def without_ids_in(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose ``own_id`` is not among ``ids``; all columns kept."""
    rows = documents.withColumn("_own_id", own_id())
    return rows.join(ids.select(F.col("doc_id").alias("_own_id")), "_own_id", "left_anti").select(*documents.columns)


def table(spark, folder: str, name: str) -> DataFrame:
    """A source table stored as Parquet below ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
