"""A uniform shuffle of rows into shards of exact sizes.

How many rows each partition sends to each shard is drawn first, from the multivariate
hypergeometric distribution, which is what a perfect shuffle would show.  Partitions
then permute their rows, deal them out by these counts, and shards permute what they get.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import settle

# numpy draws exactly up to this population; beyond it the normal limit is as good.
_EXACT_POPULATION = 10**9


def _draw(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` rows drawn from good + bad ones are good."""
    total = good + bad
    if total < _EXACT_POPULATION:
        return int(rng.hypergeometric(good, bad, sample))
    mean = sample * (good / total)
    spread = (mean * (bad / total) * ((total - sample) / (total - 1))) ** 0.5
    return int(min(max(round(rng.normal(mean, spread)), sample - bad, 0), good, sample))


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; shard sizes differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(partition_rows)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = []
    for rows in partition_rows:
        sent, others = [], sum(room)
        for shard in range(shards):
            others -= room[shard]
            sent.append(_draw(rng, room[shard], others, rows - sum(sent)))
            room[shard] -= sent[shard]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 0, sort_rows: int = 1_000_000) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, a gapless random order within the shard.

    Shard sizes differ by one row at most.  All columns are kept, whatever they hold;
    existing columns named shard or slot are replaced.  Repeated rows are placed
    independently.  An empty table gives an empty result.  Within a shard, about
    ``sort_rows`` rows are ordered per task, so no task handles a whole shard.
    """
    columns = [F.col(f"`{name}`") for name in rows.columns if name not in ("shard", "slot")]
    drawn = settle(rows.select(F.struct(*columns).alias("row"), F.spark_partition_id().alias("partition"),
                               F.rand(seed).alias("first"), F.rand(seed + 1).alias("second")))
    held = [(row["partition"], row["count"]) for row in drawn.groupBy("partition").count().orderBy("partition").collect()]
    if not held:
        return drawn.select("row.*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    matrix = communication_matrix([count for _, count in held], shards, seed)
    bounds = [(partition, np.cumsum(sent).tolist()) for (partition, _), sent in zip(held, matrix)]
    bounds = rows.sparkSession.createDataFrame(bounds, "partition int, bounds array<long>")
    permuted = drawn.withColumn("nth", F.row_number().over(Window.partitionBy("partition").orderBy("first")) - 1)
    dealt = permuted.join(bounds, "partition").select(
        "row", "second", F.size(F.filter("bounds", lambda b: b <= F.col("nth"))).alias("shard"))
    spans = max(1, -(-sum(count for _, count in held) // (shards * sort_rows)))
    dealt = dealt.withColumn("span", F.floor(F.col("second") * spans).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("shard", "span").count().select(
        "shard", "span", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "span").orderBy("second")) - 1
    return (dealt.withColumn("place", place).join(before, ["shard", "span"])
            .select("row.*", "shard", (F.col("place") + F.col("before")).cast("long").alias("slot")))


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Shuffle documents into shards and describe each: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the UTF-8 length plus one.  ``law`` names what holds for the shards: their
    row counts are equal, give or take one.  Another number of shards means another
    shuffle, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    sized = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(sized, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
