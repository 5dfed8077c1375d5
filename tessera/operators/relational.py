"""Joins, matching and set operations used by the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_null_key(key: Column, unique: Column) -> Column:
    """A join key with nulls replaced by values that match nothing and hash evenly.

    Anonymous visits or transactions without a user all share a null key; in a left
    join they would all land in one shuffle partition.  Replacing the null by a text
    derived from a unique column (which no real key can equal, since it starts with a
    control character) spreads those rows over all tasks and still matches nothing.
    """
    return F.coalesce(key.cast("string"), F.concat(F.lit("\u0000"), unique.cast("string")))


def shuffled_apart(totals: DataFrame, *keys: str) -> DataFrame:
    """``totals`` of a grouping by ``keys``, ready to be joined on them with rows that crowd around few keys.

    Adaptive execution divides the rows of a hot key among tasks only if both sides of the
    join come straight from a shuffle.  A grouping already lies by its keys and would skip
    that shuffle, so it is dealt out in another way first.
    """
    return totals.repartition(F.hash(*keys))


def null_safe_text_key(*cols: Column) -> Column:
    """One text key for a tuple of texts in which a null equals only a null.

    ``to_json`` of an array writes a null element as ``null`` and a text as a quoted
    string, so the tuple ``(null, 'a')`` never collides with ``('null', 'a')``.
    """
    return F.to_json(F.array(*[c.cast("string") for c in cols]))


def union_sources(named: Mapping[str, DataFrame], tag: str = "source_system") -> DataFrame:
    """Concatenate sources by column name, tagging each row with its source's name."""
    frames = [df.withColumn(tag, F.lit(name)) for name, df in named.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def count_orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row with the number of child rows whose non-null key names no parent row."""
    keys = parent.select(F.col(parent_key).alias(column)).distinct()
    return (
        child.select(column)
        .filter(F.col(column).isNotNull())
        .join(keys, column, "left_anti")
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    )


def substring_pairs(master: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Every ``substring`` of each lower-cased master text with the text's id.

    This turns "which master text contains this name" into an equi-join on the
    substring instead of testing every name against every master text.  The master
    list is small and fixed, so the index size depends only on it, never on the
    number of names looked up.  The empty string is included: it is contained in
    every text.
    """
    lowered = master.select(F.col(id_col).alias("_id"), F.lower(F.col(text_col)).alias("_t"))
    starts = lowered.select(
        "_id", "_t", F.explode(F.sequence(F.lit(1), F.greatest(F.length("_t"), F.lit(1)))).alias("_s")
    )
    parts = starts.select(
        "_id",
        "_t",
        "_s",
        F.explode(F.sequence(F.lit(0), F.greatest(F.length("_t") - F.col("_s") + 1, F.lit(0)))).alias("_n"),
    )
    return parts.select(F.col("_id").alias(id_col), F.expr("substring(_t, _s, _n)").alias("substring"))


def substring_index(master: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Every substring of each lower-cased master text with the smallest id holding it."""
    return substring_pairs(master, text_col, id_col).groupBy("substring").agg(F.min(id_col).alias(id_col))


def lowest_by(df: DataFrame, keys: Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """One row per key with the smallest ``value``."""
    return df.groupBy(*keys).agg(F.min(value).alias(name or value))


def left_join_spread(df: DataFrame, other: DataFrame, key: str, unique: str) -> DataFrame:
    """``df`` left-joined to ``other`` on ``key``, with null keys spread over all tasks.

    Rows of ``df`` whose key is null match nothing; their join key is replaced by a
    value derived from ``df``'s unique column so they do not all hash to one task.
    """
    right = other.withColumnRenamed(key, "_join_key").withColumn("_join_key", F.col("_join_key").cast("string"))
    left = df.withColumn("_join_key", spread_null_key(F.col(key), F.col(unique)))
    return left.join(right, "_join_key", "left").drop("_join_key")
