"""Staging the CSV viewing export as it arrives, on top of the legacy rows.

The legacy rows are staged first (as batch -1).  The CSV export is then read as a
file stream; each micro-batch keeps its usable rows, the first line per key, and
appends the keys not staged yet.  Every micro-batch writes only its own partition
(``batch=<id>``) with a dynamic partition overwrite, and reads the staged keys of
earlier batches only: a batch replayed after a failure replaces exactly its own
output, and the stream's checkpoint records which files each batch consumed, so a
restart loses no line and stages none twice.

The staged table is partitioned by month of the streaming date and by batch.  A
micro-batch compares against the staged keys of the months it touches only, so
the work per batch follows the batch, not the whole staging history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.keys import dedupe_by_priority
from tessera.plans import warehouse as wh
from tessera.sources.sinks import stored_rows
from tessera.sources.tables import stream_table

LEGACY_BATCH = -1
CSV_TEXT_SCHEMA = (
    "line_no long, transaction_id string, user_id string, asset_id string, streaming_date string, "
    "minutes_streamed string, device_type string"
)


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.date_format("streaming_date", "yyyy-MM"))


def _usable_first(rows: DataFrame) -> DataFrame:
    """Usable rows (no null key or minutes), the first per key by source priority and position."""
    usable = rows.filter(
        F.col("transaction_id").isNotNull() & F.col("asset_id").isNotNull()
        & F.col("streaming_date").isNotNull() & F.col("minutes_streamed").isNotNull()
    )
    return dedupe_by_priority(usable, wh.STAGE_KEY, [F.col("_priority"), F.col("source_row")])


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        _month(df.select(*wh.STAGED_COLUMNS))
        .withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "batch")
        .parquet(path)
    )


def stage_legacy(legacy: DataFrame, path: str) -> None:
    """Stage the legacy rows (users present, first row per key) as batch -1."""
    rows = wh.conform_legacy(legacy).filter(F.col("user_id").isNotNull())
    _write_batch(_usable_first(rows), path, LEGACY_BATCH)


def merge_csv_batch(spark: SparkSession, batch: DataFrame, batch_id: int, path: str) -> None:
    """Append the keys of one CSV micro-batch that no earlier batch staged."""
    rows = _month(_usable_first(wh.conform_csv(batch)))
    months = [r.month for r in rows.select("month").distinct().collect()]
    if not months:
        return
    staged = (
        spark.read.parquet(path)
        .filter(F.col("month").isin(months) & (F.col("batch") < batch_id))
        .select(*wh.STAGE_KEY)
    )
    fresh = rows.join(staged, list(wh.STAGE_KEY), "left_anti")
    _write_batch(fresh, path, batch_id)


def read_csv_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The CSV export at ``path``, one file or a folder of part files, as a stream."""
    return stream_table(spark, path, CSV_TEXT_SCHEMA, files_per_batch)


def _legacy_is_staged(spark: SparkSession, path: str) -> bool:
    return stored_rows(spark, f"{path}/_legacy_staged") is not None


def start_staging_stream(
    spark: SparkSession,
    legacy: DataFrame,
    csv_stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Stage legacy rows unless an earlier run did, then merge the CSV stream into the table at ``path``."""
    if not _legacy_is_staged(spark, path):
        stage_legacy(legacy, path)
        # Written last: its presence says that the legacy rows are complete.
        spark.range(1).write.mode("overwrite").parquet(f"{path}/_legacy_staged")
    writer = csv_stream.writeStream.foreachBatch(
        lambda df, batch_id: merge_csv_batch(spark, df, batch_id, path)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """The staged table without its storage partition columns."""
    return spark.read.parquet(path).select(*wh.STAGED_COLUMNS)
