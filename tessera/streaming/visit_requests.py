"""Applying visit requests to the restaurant model as they arrive.

Requests are read as a stream; each micro-batch runs the batch job that adds named
visits (creating missing restaurants, servers and customers) against the model as
it stands after the earlier micro-batches: the stored model plus the rows appended
by earlier batches.  Each micro-batch writes its appended rows and its per-request
results to its own partition (``batch=<id>``) with a dynamic partition overwrite
and reads only earlier partitions, so a replayed batch replaces exactly its own
output; the stream's checkpoint records progress, so a restart resumes exactly.
Because a batch sees everything earlier batches created, the final state equals the
batch job over all requests, whatever the increment sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans import ingest
from tessera.plans.restaurant import MODEL_TABLES, RestaurantModel
from tessera.sources.sinks import stored_rows
from tessera.sources.tables import stream_table

REQUEST_SCHEMA = (
    "src_ord long, rest_name string, city string, state string, has_service boolean, server_name string, "
    "server_tin string, birth_date date, work_start date, work_end date, hourly_rate decimal(5,2), "
    "cust_name string, cust_phone string, cust_email string, loyalty_member boolean, visit_date date, "
    "visit_time string, wait_time int, party_size int, gender string, meal_type int, ordered_alcohol boolean, "
    "food_bill decimal(10,2), alcohol_bill decimal(10,2), method_id int, tip decimal(10,2), "
    "discount decimal(10,2)"
)
APPENDED_TABLES = ("restaurant", "server", "restaurant_server", "customer", "visit", "order", "payment")


def _earlier(spark: SparkSession, path: str, batch_id: int, columns: list[str]) -> DataFrame | None:
    """Rows that earlier batches wrote; None if there was no earlier batch."""
    df = stored_rows(spark, path)
    return None if df is None else df.filter(F.col("batch") < batch_id).select(*columns)


def model_before(spark: SparkSession, base: RestaurantModel, folder: str, batch_id: int) -> RestaurantModel:
    """The stored model plus the rows that micro-batches before ``batch_id`` appended."""
    tables = {}
    for name in MODEL_TABLES:
        df = getattr(base, name)
        if name in APPENDED_TABLES:
            appended = _earlier(spark, f"{folder}/{name}", batch_id, df.columns)
            if appended is not None:
                df = df.unionByName(appended)
        tables[name] = df
    return RestaurantModel(**tables)


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def apply_batch(spark: SparkSession, base: RestaurantModel, batch: DataFrame, batch_id: int, folder: str) -> None:
    """Run one micro-batch of requests against the model as earlier batches left it."""
    model = model_before(spark, base, folder, batch_id)
    out = ingest.store_new_visits(model, batch)
    for name, rows in out.rows.items():
        _write(rows, f"{folder}/{name}", batch_id)
    _write(out.results, f"{folder}/results", batch_id)


def read_request_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The requests at ``path``, one file or a folder of part files, as a stream."""
    return stream_table(spark, path, REQUEST_SCHEMA, files_per_batch)


def start_request_stream(
    spark: SparkSession,
    base: RestaurantModel,
    requests: DataFrame,
    folder: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply a stream of visit requests to the model; appended rows and results go below ``folder``."""
    writer = requests.writeStream.foreachBatch(
        lambda df, batch_id: apply_batch(spark, base, df, batch_id, folder)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per-request results of every micro-batch so far."""
    return spark.read.parquet(f"{folder}/results").select(*ingest.NEW_VISIT_RESULT_COLUMNS)
