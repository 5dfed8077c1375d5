"""Reading headered CSV exports as text, and relational sources over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keys import assign_keys


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    order_col: str = "line_no",
    null_value: str = "NA",
    multi_line: bool = True,
) -> DataFrame:
    """Read a headered CSV export with every named column as text, plus its line order.

    Columns are taken by header name, so the file's column order does not matter.
    Doubled quotes are escapes and edge blanks are kept.  ``null_value`` (``NA``) and an
    unquoted empty field read as null, a quoted empty field as an empty text; the
    cleaning rules treat both alike.  ``order_col`` numbers the lines 1, 2, 3 ... in file
    order: by file, then by position within the file, as the scan reads each split.
    A quoted field may hold line breaks; ``multi_line=False`` rules that out and lets
    Spark split large files.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", null_value)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    scanned = raw.select(
        *[F.col(f"`{c}`") for c in columns],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    # One bucket per file split keeps each numbering window small.
    files = scanned.select("_file").distinct()
    file_rank = assign_keys(files, [F.col("_file")], "_file_no", F.lit(0))
    ordered = scanned.join(file_rank, "_file")
    numbered = assign_keys(
        ordered,
        [F.col("_file_no"), F.col("_block"), F.col("_pos")],
        order_col,
        F.col("_file_no") * F.lit(1 << 40) + F.col("_block"),
    )
    return numbered.select(order_col, *columns)


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table (or a parenthesised query with an alias) from a relational database.

    With a numeric ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one.  Filters and column selections on the
    result are pushed into the database's query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
