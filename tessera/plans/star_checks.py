"""The five fact tests and key checks of the viewing star schema.

Each check returns a small DataFrame with the observed values and a ``passed`` flag;
a failure is reported, never raised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.plans.warehouse import Star

# Bounds of fact test 4: mean seconds per event must lie in this range, inclusive.
SECONDS_PER_EVENT_BOUNDS = (1000, 10000)
# Fact test 5: busiest country's events over the quietest's must not exceed this.
MAX_COUNTRY_RATIO = 50


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fact_test_profile(star: Star) -> DataFrame:
    """One pass over the fact computing every count and statistic of fact tests 1 to 4.

    The fact is left-joined to the distinct keys of each dimension (dimensions are
    small and broadcast), and all counts are taken in the same aggregate.
    """
    def keys(dim: DataFrame, key: str, flag: str) -> DataFrame:
        return dim.select(key).distinct().withColumn(flag, F.lit(True))

    fact = (
        star.fact.join(keys(star.dim_date, "date_pk", "_has_date"), "date_pk", "left")
        .join(keys(star.dim_country, "country_pk", "_has_country"), "country_pk", "left")
        .join(keys(star.dim_sport, "sport_pk", "_has_sport"), "sport_pk", "left")
    )
    c = F.col
    ratio = F.when(
        c("streaming_event_count") > 0,
        c("streaming_time_sec").cast("double") / c("streaming_event_count").cast("double"),
    )
    return fact.agg(
        F.count_if(c("date_pk").isNotNull() & c("_has_date").isNull()).alias("orphan_date_pk"),
        F.count_if(c("country_pk").isNotNull() & c("_has_country").isNull()).alias("orphan_country_pk"),
        F.count_if(c("sport_pk").isNotNull() & (c("sport_pk") != 0) & c("_has_sport").isNull()).alias(
            "orphan_sport_pk"),
        *[F.count_if(c(col).isNull()).alias(f"null_{col}") for col in FACT_NOT_NULL],
        F.count_if(c("streaming_time_sec") <= 0).alias("nonpositive_streaming_time_sec"),
        F.count_if(c("streaming_event_count") <= 0).alias("nonpositive_streaming_event_count"),
        F.avg(ratio).alias("avg_sec_per_event"),
        F.min(ratio).alias("min_sec_per_event"),
        F.max(ratio).alias("max_sec_per_event"),
    )


def _stacked(profile: DataFrame, names: Sequence[str], prefix: str, name_col: str, value_col: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(prefix + n).alias(value_col)) for n in names])
    return profile.select(F.explode(pairs).alias("r")).select("r.*").withColumn("passed", F.col(value_col) == 0)


FACT_KEYS = ("date_pk", "country_pk", "sport_pk")
FACT_MEASURES = ("streaming_time_sec", "streaming_event_count")
FACT_NOT_NULL = ("date_pk", "country_pk", "streaming_time_sec", "streaming_event_count")


def check_fact_orphans(star: Star) -> DataFrame:
    """Fact test 1: fact keys with no dimension row; sport 0 (unknown) is exempt."""
    return _stacked(fact_test_profile(star), FACT_KEYS, "orphan_", "key_column", "orphan_rows")


def check_fact_not_null(star: Star) -> DataFrame:
    """Fact test 2: nulls in the fact's key and measure columns."""
    return _stacked(fact_test_profile(star), FACT_NOT_NULL, "null_", "column_name", "null_count")


def check_fact_positive(star: Star) -> DataFrame:
    """Fact test 3: rows whose seconds or event count is zero or negative."""
    return _stacked(fact_test_profile(star), FACT_MEASURES, "nonpositive_", "measure", "nonpositive_rows")


def _seconds_verdict(profile: DataFrame, bounds: tuple[int, int]) -> DataFrame:
    lo, hi = bounds
    return profile.select(
        "avg_sec_per_event", "min_sec_per_event", "max_sec_per_event",
        F.coalesce(F.col("avg_sec_per_event").between(lo, hi), F.lit(False)).alias("passed"),
    )


def check_fact_seconds_per_event(star: Star, bounds: tuple[int, int] = SECONDS_PER_EVENT_BOUNDS) -> DataFrame:
    """Fact test 4: mean, min and max of per-row seconds per event (mean of ratios)."""
    return _seconds_verdict(fact_test_profile(star), bounds)


def check_country_balance(star: Star, max_ratio: float = MAX_COUNTRY_RATIO) -> DataFrame:
    """Fact test 5: events of the busiest country over the quietest, every country key included."""
    per_country = star.fact.groupBy("country_pk").agg(F.sum("streaming_event_count").alias("events"))
    stats = per_country.agg(
        F.min("events").cast("long").alias("min_country_events"),
        F.max("events").cast("long").alias("max_country_events"),
    )
    ratio = F.try_divide(F.col("max_country_events").cast("double"), F.col("min_country_events").cast("double"))
    return stats.withColumn("balance_ratio", ratio).withColumn(
        "passed", F.coalesce(F.col("balance_ratio") <= max_ratio, F.lit(False))
    ).select("min_country_events", "max_country_events", "balance_ratio", "passed")


TEST_NAMES = ("orphan_keys", "not_null", "positive_measures", "seconds_per_event", "country_balance")


def _all_zero(cols: Sequence[str]) -> Column:
    """True when every named count is 0."""
    cond = F.col(cols[0]) == 0
    for name in cols[1:]:
        cond = cond & (F.col(name) == 0)
    return cond


def validate_star(star: Star) -> DataFrame:
    """All five fact tests, one verdict each, from one profiling pass and one per-country sum."""
    profile = fact_test_profile(star)
    c = F.col
    verdicts = profile.select(
        _all_zero([f"orphan_{k}" for k in FACT_KEYS]).alias("t1"),
        _all_zero([f"null_{k}" for k in FACT_NOT_NULL]).alias("t2"),
        _all_zero([f"nonpositive_{k}" for k in FACT_MEASURES]).alias("t3"),
        F.coalesce(c("avg_sec_per_event").between(*SECONDS_PER_EVENT_BOUNDS), F.lit(False)).alias("t4"),
    )
    balance = check_country_balance(star).select(F.col("passed").alias("t5"))
    stacked = verdicts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("test_no"), F.lit(TEST_NAMES[i]).alias("test_name"), c(f"t{i + 1}").alias("passed"))
        for i in range(4)
    ])).alias("r")).select("r.*")
    fifth = balance.select(F.lit(5).alias("test_no"), F.lit(TEST_NAMES[4]).alias("test_name"), c("t5").alias("passed"))
    return stacked.unionByName(fifth)


def duplicate_key_count(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """One row: key values (with no null part) held by more than one row."""
    non_null = df.select(*keys).dropna(how="any")
    dups = non_null.groupBy(*keys).count().filter("count > 1")
    return dups.agg(F.count(F.lit(1)).alias("duplicate_keys")).select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        "duplicate_keys",
        (F.col("duplicate_keys") == 0).alias("passed"),
    )


def staged_key_check(staged: DataFrame) -> DataFrame:
    """The key check of a staging set, one row; the load records it before clearing staging."""
    return duplicate_key_count(staged, "staged", ["transaction_id", "asset_id", "streaming_date"])


def check_star_unique(star: Star, staged_check: DataFrame) -> DataFrame:
    """Primary and unique keys of the star, its staging set and its key maps.

    ``staged_check`` is the staging set's key check (see ``staged_key_check``), taken
    while the staging set existed.
    """
    checks = [
        (star.dim_country, "dim_country", ["country_pk"]),
        (star.dim_sport, "dim_sport", ["sport_pk"]),
        (star.dim_sport, "dim_sport", ["sport_name"]),
        (star.dim_date, "dim_date", ["date_pk"]),
        (star.dim_date, "dim_date", ["full_date"]),
        (star.fact, "fact", ["fact_pk", "streaming_year"]),
        (star.user_country_map, "user_country_map", ["user_id"]),
        (star.asset_sport_map, "asset_sport_map", ["asset_id"]),
    ]
    frames = [duplicate_key_count(df, t, k) for df, t, k in checks]
    return _union(frames[:6] + [staged_check] + frames[6:])
