"""The viewing star schema: staging, dimensions, key maps and the daily fact.

Two sources of viewing transactions (the legacy system's typed table and the newer
system's text export) are merged into one de-duplicated staging set in which the
legacy row wins.  The fact aggregates staged rows per day, country, sport and
device, and is stored with one folder per year.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import calendar as cal
from tessera.functions.cleaning import truncated_int
from tessera.operators.keys import dedupe_by_priority
from tessera.operators.relational import shuffled_apart, spread_null_key
from tessera.sources.sinks import read_table

# The calendar the fact is loaded against: one row per day.
CALENDAR_START = dt.date(2019, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

LEGACY = "sqlite"
CSV = "csv"
# Texts the CSV export uses for "missing".
CSV_MISSING = ("NA", "")

STAGED_COLUMNS = (
    "transaction_id", "user_id", "asset_id", "streaming_date", "minutes_streamed",
    "device_type", "source_system",
)
STAGE_KEY = ("transaction_id", "asset_id", "streaming_date")


# ---------------------------------------------------------------------------
# staging


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy rows with their source tag and position."""
    return legacy.select(
        F.col("transaction_id"), F.col("user_id"), F.col("asset_id"),
        F.col("streaming_date").cast("date").alias("streaming_date"),
        F.col("minutes_streamed").cast("int").alias("minutes_streamed"),
        F.col("device_type"),
        F.lit(LEGACY).alias("source_system"),
        F.col("row_id").cast("long").alias("source_row"),
        F.lit(0).alias("_priority"),
    )


def _csv_text(c: str) -> Column:
    return F.when(~F.col(c).isin(*CSV_MISSING), F.col(c))


def conform_csv(csv: DataFrame) -> DataFrame:
    """CSV rows typed: 'NA' and empty are missing, dates are yyyy-MM-dd, minutes truncate."""
    return csv.select(
        _csv_text("transaction_id").alias("transaction_id"),
        _csv_text("user_id").alias("user_id"),
        _csv_text("asset_id").alias("asset_id"),
        F.try_to_date(_csv_text("streaming_date"), "yyyy-MM-dd").alias("streaming_date"),
        truncated_int(_csv_text("minutes_streamed")).alias("minutes_streamed"),
        _csv_text("device_type").alias("device_type"),
        F.lit(CSV).alias("source_system"),
        F.col("line_no").cast("long").alias("source_row"),
        F.lit(1).alias("_priority"),
    )


def _with_reason(rows: DataFrame) -> DataFrame:
    """Conformed rows, each with the first reason it cannot be staged (or null)."""
    reason = (
        F.when((F.col("source_system") == LEGACY) & F.col("user_id").isNull(), F.lit("null_user"))
        .when(
            F.col("transaction_id").isNull() | F.col("asset_id").isNull() | F.col("streaming_date").isNull(),
            F.lit("null_key"),
        )
        .when(F.col("minutes_streamed").isNull(), F.lit("null_minutes"))
    )
    return rows.withColumn("_reason", reason)


def staging_candidates(legacy: DataFrame, csv: DataFrame) -> DataFrame:
    """Both sources in one frame, each row with the first reason it cannot be staged (or null)."""
    return _with_reason(conform_legacy(legacy).unionByName(conform_csv(csv)))


def _priority() -> list[Column]:
    return [F.col("_priority"), F.col("source_row")]


def usable_viewings(legacy: DataFrame, csv: DataFrame) -> DataFrame:
    """All rows of both sources that can be staged, with ``place``: of rows with one key, the smallest is staged."""
    usable = staging_candidates(legacy, csv).filter(F.col("_reason").isNull())
    return usable.select(*STAGED_COLUMNS, F.struct(*_priority()).alias("place"))


def stage_transactions(legacy: DataFrame, csv: DataFrame) -> DataFrame:
    """One row per (transaction_id, asset_id, streaming_date): legacy beats CSV, then lowest position."""
    usable = staging_candidates(legacy, csv).filter(F.col("_reason").isNull())
    # The priority tells a row's source, so the name of the source need not travel with it.
    first = dedupe_by_priority(usable.drop("source_system"), STAGE_KEY, _priority())
    source = F.when(F.col("_priority") == 0, F.lit(LEGACY)).otherwise(F.lit(CSV))
    return first.withColumn("source_system", source).select(*STAGED_COLUMNS)


def stage_export(csv: DataFrame) -> DataFrame:
    """One row per key of a CSV export on its own: the first usable line of each."""
    usable = _with_reason(conform_csv(csv)).filter(F.col("_reason").isNull())
    return dedupe_by_priority(usable, STAGE_KEY, _priority()).select(*STAGED_COLUMNS)


def in_calendar(start: dt.date, end: dt.date) -> Column:
    return F.col("streaming_date").between(F.lit(start), F.lit(end))


def viewer_years(staged: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Who watched in which calendar year: distinct (user_id, year) pairs of the staged viewings.

    Partial aggregation leaves a user with a very large share of the rows one row per
    task and year before the shuffle.
    """
    known = staged.filter(in_calendar(start, end) & F.col("user_id").isNotNull())
    return known.select("user_id", F.year("streaming_date").cast("int").alias("year")).distinct()


def staging_rejects(legacy: DataFrame, csv: DataFrame) -> DataFrame:
    """Every source row staging leaves out, with the first reason that applies.

    Copies of a key are compared with its winner one by one, never sorted together.
    """
    cand = staging_candidates(legacy, csv)
    unusable = cand.filter(F.col("_reason").isNotNull()).select(
        "source_system", "source_row", F.col("_reason").alias("reason")
    )
    usable = cand.filter(F.col("_reason").isNull()).select(
        *STAGE_KEY, "source_system", "source_row", F.struct(*_priority()).alias("_place"))
    winners = usable.groupBy(*STAGE_KEY).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    repeated = shuffled_apart(winners.filter("_rows > 1"), *STAGE_KEY)
    losers = usable.join(repeated, list(STAGE_KEY)).filter("_place > _first").select(
        "source_system", "source_row", F.lit("duplicate").alias("reason")
    )
    return unusable.unionByName(losers)


# ---------------------------------------------------------------------------
# dimensions and key maps


def build_dim_country(countries: DataFrame) -> DataFrame:
    """Country dimension keyed by the source's own country id."""
    return countries.select(
        F.col("country_id").cast("int").alias("country_pk"),
        F.col("country").alias("country_name"),
    )


def build_dim_sport(assets: DataFrame) -> DataFrame:
    """Distinct sport texts numbered 1, 2, 3 ... in code-point order; 0 stays 'unknown'.

    The sport list is a small dimension (its size follows the catalogue of sports, not
    the viewing volume), so one ordered window over the distinct names numbers it.
    """
    sports = assets.select(F.col("sport").alias("sport_name")).filter("sport_name IS NOT NULL").distinct()
    return sports.select(F.row_number().over(Window.orderBy("sport_name")).cast("int").alias("sport_pk"), "sport_name")


def build_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        cal.date_key(d).alias("date_pk"),
        d.alias("full_date"),
        cal.day_name(d).alias("day_of_week"),
        cal.monday_week(d).alias("week_of_year"),
        cal.month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
    )


def map_user_country(subscribers: DataFrame, postal_codes: DataFrame, cities: DataFrame) -> DataFrame:
    """Each subscriber's lowest country id through postal code and city.

    Subscribers with no matching postal code or city are absent; a user whose matches
    all lack a country maps to null.
    """
    return (
        subscribers.select("user_id", "postal_code")
        .join(postal_codes.select("postal_code", "city_id"), "postal_code")
        .join(cities.select("city_id", "country_id"), "city_id")
        .groupBy("user_id")
        .agg(F.min("country_id").cast("int").alias("country_id"))
    )


def map_asset_sport(assets: DataFrame) -> DataFrame:
    """One sport per asset: the smallest non-null sport text, null when it has none."""
    return assets.groupBy("asset_id").agg(F.min("sport").alias("sport_name"))


def asset_sport_conflicts(assets: DataFrame) -> DataFrame:
    """Assets recorded with two or more distinct sports, with the sports in code-point order."""
    return (
        assets.filter(F.col("sport").isNotNull())
        .groupBy("asset_id")
        .agg(F.array_sort(F.collect_set("sport")).alias("sports"))
        .withColumn("sport_count", F.size("sports").cast("long"))
        .filter("sport_count >= 2")
        .select("asset_id", "sport_count", "sports")
    )


# ---------------------------------------------------------------------------
# fact

FACT_COLUMNS = (
    "fact_pk", "streaming_year", "date_pk", "country_pk", "sport_pk",
    "streaming_time_sec", "streaming_event_count", "device_type",
)


def fact_cells(
    staged: DataFrame,
    user_country: DataFrame,
    asset_sport: DataFrame,
    dim_sport: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Seconds and event counts per day, country, sport and device (the fact without its key).

    Plan: keep staged rows inside the calendar (a range filter, pushed to the scan);
    attach the asset's sport, where adaptive execution divides a hot asset among tasks, since
    both sides come straight from a shuffle; then the user's country, with the null users
    spread so they never pile into one task.  By then a sport's number has taken the place
    of the asset, so less moves; deal the viewings by day and aggregate them to the fact's grain,
    so that the cells of a day lie together for their numbering.
    Most viewings differ in day, asset, country and device, so totals by asset would only
    move nearly every row once more.
    """
    user_key = spread_null_key(
        F.col("user_id"),
        F.xxhash64("transaction_id", "asset_id", "streaming_date"),
    )
    counted = staged.filter(in_calendar(start, end)).select(
        user_key.alias("_user_key"), "asset_id", "streaming_date", "minutes_streamed", "device_type")
    with_sport = (
        counted.join(asset_sport.select("asset_id", "sport_name"), "asset_id", "left")
        .join(F.broadcast(dim_sport), "sport_name", "left")
        .withColumn("sport_pk", F.coalesce(F.col("sport_pk"), F.lit(0)).cast("int"))
        .drop("asset_id", "sport_name")
    )
    countries = user_country.select(
        F.col("user_id").alias("_user_key"),
        F.coalesce(F.col("country_id"), F.lit(0)).alias("_country"),
    )
    with_country = with_sport.join(countries, "_user_key", "left").withColumn(
        "country_pk", F.coalesce(F.col("_country"), F.lit(0)).cast("int"))
    return (
        with_country.select(
            cal.date_key(F.col("streaming_date")).alias("date_pk"), "country_pk", "sport_pk", "device_type", "minutes_streamed")
        .repartition("date_pk")
        .groupBy("date_pk", "country_pk", "sport_pk", "device_type")
        .agg(
            F.sum(F.col("minutes_streamed").cast("long") * 60).alias("streaming_time_sec"),
            F.count(F.lit(1)).alias("streaming_event_count"),
        )
        .withColumn("streaming_year", (F.col("date_pk") / 10000).cast("int"))
    )


def place_in_days(cells: DataFrame) -> DataFrame:
    """Fact cells with their ``place`` 1, 2, 3 ... within the day: by country, sport, then device (null first)."""
    day = Window.partitionBy("date_pk").orderBy("country_pk", "sport_pk", F.col("device_type").asc_nulls_first())
    return cells.withColumn("place", F.row_number().over(day))


def number_placed(placed: DataFrame) -> DataFrame:
    """Turn places within days into ``fact_pk`` 1, 2, 3 ... over all days, without moving the cells.

    A day's keys follow those of all earlier days.  The input is read twice (sizes of the
    days, then rows), so it should be a stored table rather than the plan that produced it.
    """
    earlier = Window.orderBy("date_pk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("date_pk").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("date_pk", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    # One row per day of the calendar goes to every task.
    keyed = placed.join(F.broadcast(offsets), "date_pk").withColumn("fact_pk", F.col("_offset") + F.col("place"))
    return keyed.select(*FACT_COLUMNS)


def number_fact(cells: DataFrame) -> DataFrame:
    """Give fact cells ``fact_pk`` 1, 2, 3 ... by date, country, sport, then device (null first)."""
    return number_placed(place_in_days(cells))


def build_fact(
    staged: DataFrame,
    user_country: DataFrame,
    asset_sport: DataFrame,
    dim_sport: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """The keyed fact in one lazy plan (for small inputs; the load stores the placed cells first)."""
    return number_fact(fact_cells(staged, user_country, asset_sport, dim_sport, start, end))


# ---------------------------------------------------------------------------
# the stored star


@dataclass
class Star:
    """The stored viewing model."""

    dim_country: DataFrame
    dim_sport: DataFrame
    dim_date: DataFrame
    fact: DataFrame
    user_country_map: DataFrame
    asset_sport_map: DataFrame

    def last_calendar_year(self) -> int | None:
        """The calendar's largest year (a one-value aggregate of the small date dimension)."""
        if not hasattr(self, "_last_year"):
            self._last_year = self.dim_date.agg(F.max("year")).first()[0]
        return self._last_year


STAR_TABLES = ("dim_country", "dim_sport", "dim_date", "fact", "user_country_map", "asset_sport_map")


def star_paths(folder: str) -> dict[str, str]:
    names = STAR_TABLES + ("staged", "fact_cells", "staged_check", "load_report", "validation", "held_keys", "erased_viewers",
                           "viewer_years")
    return {name: f"{folder.rstrip('/')}/{name}" for name in names}


def read_star(spark: SparkSession, folder: str) -> Star:
    paths = star_paths(folder)
    tables = {name: read_table(spark, paths[name]) for name in STAR_TABLES}
    # The year folder name comes back as the last column; restore the declared order.
    tables["fact"] = tables["fact"].select(*FACT_COLUMNS)
    return Star(**tables)
