"""Surrogate keys, priority de-duplication and per-group picks.

All of these are window or aggregate plans partitioned by a key, so no step ever runs
the whole table through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of an order bucket when numbering rows by a unique long such as a line number:
# each bucket holds at most this many rows, few enough to be put in order in memory however
# wide they are, and the table of bucket sizes stays small.
DEFAULT_BUCKET_WIDTH = 1 << 16


def value_bucket(c: Column, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Order-preserving bucket of a non-negative long: ``floor(c / width)``."""
    return F.floor(c / F.lit(width)).cast("long")


def assign_keys(
    df: DataFrame,
    order: Sequence[Column],
    key: str,
    bucket: Column,
    start: Column | int = 0,
) -> DataFrame:
    """Number rows 1, 2, 3 ... (plus ``start``) in ``order`` without a global sort window.

    ``bucket`` must never decrease along ``order`` (for example ``line_no // width`` or a
    date key).  Rows are numbered within each bucket by a window partitioned on the
    bucket; each bucket's offset is the running total of the sizes of earlier buckets,
    computed on the small table of bucket sizes.  The result is dense and gap-free and
    does not depend on how the input is partitioned.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    bucketed = df.withColumn("_bucket", bucket)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_bucket").orderBy(*order)
    # The offsets, one row per bucket, go to every task, so the rows move only once.
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(key, (F.col("_offset") + F.row_number().over(within) + start_col).cast("long"))
        .drop("_bucket", "_offset")
    )


def dedupe_by_priority(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key in ``order``.

    Planned as a window group limit, so each task keeps one row per key before the
    shuffle and the shuffle carries at most one row per key and task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add the 1-based position of each row within its key in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def first_occurrence(df: DataFrame, cols: Sequence[str], order_col: str, name: str) -> DataFrame:
    """Distinct ``cols`` tuples with the smallest ``order_col`` of each, as ``name``.

    A plain grouped ``min`` with map-side partial aggregation; null values form their
    own group as in ``DISTINCT``.
    """
    return df.groupBy(*cols).agg(F.min(order_col).alias(name))


def argmax_label(label: Column, measure: Column, tie: Column | None = None) -> Column:
    """Aggregate: the label of the row with the largest measure; ties go to the smallest ``tie``."""
    tie = label if tie is None else tie
    return F.min_by(label, F.struct(-measure, tie))
