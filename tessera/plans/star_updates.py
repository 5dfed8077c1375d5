"""Adding newly arrived viewings to a stored star without loading everything again.

The star keeps the keys of all viewings it counts, by year.  An update first stores what it
is going to write, then marks it as ready and only then changes the star, in steps that can
be repeated.  If it stops part way, the next update finishes it, so nothing counts twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keys import assign_keys
from tessera.plans import warehouse as wh
from tessera.plans.star_checks import validate_star
from tessera.sources.sinks import read_table, refresh_table, stored_rows, write_partitioned_fact

CELL = ("date_pk", "country_pk", "sport_pk", "device_type")


def hold_viewing_keys(viewings: DataFrame, path: str, update: str) -> None:
    """Add the keys of viewings to those a star holds; repeating an ``update`` changes nothing."""
    keys = viewings.select(*wh.STAGE_KEY, F.lit(update).alias("added_by"), F.year("streaming_date").alias("streaming_year"))
    writer = keys.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
    writer.partitionBy("added_by", "streaming_year").parquet(path)


def pending_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/pending/{name}"


def mark_pending(spark: SparkSession, folder: str, update: str, ready: bool) -> None:
    state = spark.range(1).select(F.lit(update).alias("update_id"), F.lit(ready).alias("ready"))
    refresh_table(state, pending_path(folder, "state"))


def _new_viewings(spark: SparkSession, folder: str, csv: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Store and return the export's viewings that the star does not hold yet."""
    refresh_table(wh.stage_export(csv).filter(wh.in_calendar(start, end)), pending_path(folder, "export"))
    export = read_table(spark, pending_path(folder, "export"))
    # At most one value for each year of the calendar: only these years' keys are read.
    years = [row[0] for row in export.select(F.year("streaming_date")).distinct().collect()]
    held = spark.read.parquet(wh.star_paths(folder)["held_keys"]).filter(F.col("streaming_year").isin(years))
    refresh_table(export.join(held, list(wh.STAGE_KEY), "left_anti"), pending_path(folder, "viewings"))
    return read_table(spark, pending_path(folder, "viewings"))


def store_changed_years(spark: SparkSession, folder: str, star: wh.Star, changes: DataFrame) -> None:
    """Store, below ``folder``, the new state of every year of the fact in which ``changes`` has cells.

    ``changes`` holds what each cell gains, or loses as negative figures; cells without events go.
    """
    # At most one value for each year of the calendar.
    years = [row[0] for row in changes.select("streaming_year").distinct().collect()]
    both = star.fact.filter(F.col("streaming_year").isin(years)).unionByName(changes, allowMissingColumns=True)
    merged = both.groupBy("streaming_year", *CELL).agg(
        F.min("fact_pk").alias("fact_pk"), F.sum("streaming_time_sec").alias("streaming_time_sec"),
        F.sum("streaming_event_count").alias("streaming_event_count")).filter("streaming_event_count > 0")
    refresh_table(merged.select(*wh.FACT_COLUMNS), pending_path(folder, "merged"))
    merged = read_table(spark, pending_path(folder, "merged"))
    # Cells that were there keep their key; new ones are numbered after the largest.
    last = star.fact.agg(F.max("fact_pk")).first()[0] or 0
    added = assign_keys(merged.filter("fact_pk IS NULL"), [F.col(name).asc_nulls_first() for name in CELL], "fact_pk",
                        F.col("date_pk"), start=last)
    refresh_table(merged.filter("fact_pk IS NOT NULL").unionByName(added), pending_path(folder, "fact"))


def prepare_update(spark: SparkSession, folder: str, csv: DataFrame,
                   start: dt.date = wh.CALENDAR_START, end: dt.date = wh.CALENDAR_END) -> None:
    """Store the new state of every year that gains viewings from an export, and mark it as ready."""
    update, star = uuid.uuid4().hex[:12], wh.read_star(spark, folder)
    mark_pending(spark, folder, update, ready=False)
    viewings = _new_viewings(spark, folder, csv, start, end)
    refresh_table(wh.fact_cells(viewings, star.user_country_map, star.asset_sport_map, star.dim_sport, start, end),
                  pending_path(folder, "gained"))
    gained = read_table(spark, pending_path(folder, "gained"))
    store_changed_years(spark, folder, star, gained)
    mark_pending(spark, folder, update, ready=True)


def apply_update(spark: SparkSession, folder: str) -> None:
    """Carry out a prepared update; without one, or once it is done, this does nothing."""
    state = stored_rows(spark, pending_path(folder, "state"))
    state = state and state.first()
    if not state or not state["ready"]:
        return
    paths = wh.star_paths(folder)
    write_partitioned_fact(read_table(spark, pending_path(folder, "fact")), paths["fact"], keep_other_years=True)
    hold_viewing_keys(read_table(spark, pending_path(folder, "viewings")), paths["held_keys"], state["update_id"])
    refresh_table(validate_star(wh.read_star(spark, folder)), paths["validation"])
    mark_pending(spark, folder, state["update_id"], ready=False)


def _events(fact: DataFrame, name: str) -> DataFrame:
    return fact.groupBy("streaming_year").agg(F.sum("streaming_event_count").alias(name))


def add_export(spark: SparkSession, folder: str, csv: DataFrame,
               start: dt.date = wh.CALENDAR_START, end: dt.date = wh.CALENDAR_END) -> DataFrame:
    """Add a CSV export to the star in ``folder`` and report each year of its fact.

    A line counts unless the star, or an earlier line of the export, holds its viewing; so
    adding an export again changes nothing.  Only years that gain viewings are rewritten, and
    the fact tests run on the result.  The star must have been loaded with ``hold_keys``.
    """
    apply_update(spark, folder)  # what an earlier run left unfinished
    refresh_table(_events(wh.read_star(spark, folder).fact, "events_before"), pending_path(folder, "events_before"))
    prepare_update(spark, folder, csv, start, end)
    apply_update(spark, folder)
    final = wh.read_star(spark, folder).fact.groupBy("streaming_year").agg(
        F.sum("streaming_time_sec").alias("streaming_time_sec"), F.count(F.lit(1)).alias("fact_rows"))
    report = (final.join(read_table(spark, pending_path(folder, "events_before")), "streaming_year", "left")
              .join(_events(read_table(spark, pending_path(folder, "gained")), "events_added"), "streaming_year", "left"))
    return report.fillna(0).select("streaming_year", "events_before", "events_added", "streaming_time_sec", "fact_rows")
