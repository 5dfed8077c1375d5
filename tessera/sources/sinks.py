"""Writing tables: full refresh, append, and the fact stored by year."""

from __future__ import annotations

import threading

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Schemas of the tables that jobs of this application stored, per path.  Reading with
# a known schema skips the footer-reading job that schema inference runs on every
# read; every write through this module forgets the path's schema.
_schemas: dict[tuple[str, str], StructType] = {}
_schemas_lock = threading.Lock()


def _schema_key(spark: SparkSession, path: str) -> tuple[str, str]:
    return (spark.sparkContext.applicationId, path.rstrip("/"))


def forget_schema(spark: SparkSession, path: str) -> None:
    """Drop the remembered schema of ``path`` (its table was just rewritten)."""
    with _schemas_lock:
        _schemas.pop(_schema_key(spark, path), None)


def refresh_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``, so a rerun gives the same table."""
    df.write.mode("overwrite").parquet(path)
    forget_schema(df.sparkSession, path)


def write_partitioned_fact(
    df: DataFrame, path: str, year_col: str = "streaming_year", order_col: str = "date_pk",
    keep_other_years: bool = False, in_place: bool = False,
) -> None:
    """Store the fact with one folder per year, replacing what was there.

    Rows are range-partitioned on the date key first, so each task writes a run of
    consecutive days and each year folder holds a few files rather than one per task;
    a report that filters on the year column reads only that year's folder.  Years that
    the new fact lacks go too, whatever overwrite mode the session prefers, unless
    ``keep_other_years`` is set: then their files are not touched.  Rows read from
    few large splits can be written ``in_place``: each task then stores its own rows of each year.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        (df if in_place else df.repartitionByRange(parts, order_col))
        .sortWithinPartitions(year_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_other_years else "static")
        .partitionBy(year_col)
        .parquet(path)
    )
    forget_schema(df.sparkSession, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table that this application stored at ``path``; its schema is inferred on the first read only."""
    key = _schema_key(spark, path)
    with _schemas_lock:
        schema = _schemas.get(key)
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.parquet(path)
    with _schemas_lock:
        _schemas[key] = df.schema
    return df


def stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 50_000,
                properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table, ``batch_size`` rows per insert round trip."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option(
        "batchsize", str(batch_size)
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()


def row_counts(spark: SparkSession, tables: dict[str, str], name_col: str = "table_name") -> DataFrame:
    """One row per stored table with the number of rows read back from storage."""
    frames = [
        read_table(spark, path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_col), "row_count"
        )
        for name, path in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
