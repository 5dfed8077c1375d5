"""Erasing viewers from a stored star without loading everything again.

Only viewings whose key an erased viewer held are looked at: what they added to the fact is
taken away, and the viewing that comes next for the same key counts instead.  As in an
update with new viewings, the new state is stored and marked as ready before the star
changes, and every step after that can be repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import warehouse as wh
from tessera.plans.star_checks import validate_star
from tessera.plans.star_updates import mark_pending, pending_path, store_changed_years
from tessera.sources.sinks import read_table, refresh_table, stored_rows, write_partitioned_fact

KEY = list(wh.STAGE_KEY)
# Pending tables that name viewers; they are emptied once the star has changed.
PERSONAL = ("named", "keys", "replaced")


def viewers_without_subscription(legacy: DataFrame, csv: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Every ``user_id`` of either source that the subscriber list lacks."""
    seen = wh.staging_candidates(legacy, csv).select("user_id").filter("user_id IS NOT NULL").distinct()
    return seen.join(subscribers.select("user_id"), "user_id", "left_anti")


def _digest() -> Column:
    return F.sha2("user_id", 256).alias("viewer")


def _replaced_viewings(spark: SparkSession, area: str, viewings: DataFrame) -> DataFrame:
    """Store, per key that an erased viewer held, the viewing counted so far (``old``) and the next one (``new``)."""
    # Digests are taken once per viewer; viewings are then found by the much shorter ids.
    seen = viewings.select("user_id").filter("user_id IS NOT NULL").distinct().withColumn("viewer", _digest())
    refresh_table(seen.join(read_table(spark, pending_path(area, "erased")), "viewer").select("user_id", "is_new"),
                  pending_path(area, "named"))
    named = read_table(spark, pending_path(area, "named"))
    refresh_table(viewings.join(named.filter("is_new"), "user_id", "left_semi").select(*KEY).distinct(), pending_path(area, "keys"))
    rivals = viewings.join(read_table(spark, pending_path(area, "keys")), KEY, "left_semi").join(named, "user_id", "left")
    row = F.struct(*wh.STAGED_COLUMNS)
    # Viewers erased earlier do not count any more; min_by skips rows whose place is null.
    counted, stays = F.when(F.coalesce("is_new", F.lit(True)), F.col("place")), F.when(F.col("is_new").isNull(), F.col("place"))
    firsts = rivals.groupBy(*KEY).agg(F.min_by(row, counted).alias("old"), F.min_by(row, stays).alias("new"))
    refresh_table(firsts.filter("NOT old <=> new").select("old", "new"), pending_path(area, "replaced"))
    return read_table(spark, pending_path(area, "replaced"))


def _prepare(spark: SparkSession, folder: str, area: str, viewings: DataFrame, viewers: DataFrame,
             start: dt.date, end: dt.date) -> None:
    update, star, paths = uuid.uuid4().hex[:12], wh.read_star(spark, folder), wh.star_paths(folder)
    mark_pending(spark, area, update, ready=False)
    asked = viewers.filter("user_id IS NOT NULL").select(_digest()).distinct()
    earlier = stored_rows(spark, paths["erased_viewers"])
    if earlier is not None:
        asked = asked.join(earlier, "viewer", "left_anti").withColumn("is_new", F.lit(True)).unionByName(
            earlier.withColumn("is_new", F.lit(False)))
    else:
        asked = asked.withColumn("is_new", F.lit(True))
    refresh_table(asked, pending_path(area, "erased"))
    listed = read_table(spark, pending_path(area, "erased"))
    replaced = _replaced_viewings(spark, area, viewings.filter(wh.in_calendar(start, end)))

    def cells(which: str, sign: int) -> DataFrame:
        found = wh.fact_cells(replaced.filter(f"{which} IS NOT NULL").select(f"{which}.*"), star.user_country_map,
                              star.asset_sport_map, star.dim_sport, start, end)
        return found.withColumns({name: F.col(name) * sign for name in ("streaming_time_sec", "streaming_event_count")})

    refresh_table(cells("old", -1).unionByName(cells("new", 1)), pending_path(area, "changes"))
    changes = read_table(spark, pending_path(area, "changes"))
    store_changed_years(spark, area, star, changes)
    refresh_table(star.user_country_map.withColumn("viewer", _digest()).join(listed, "viewer", "left_anti").drop("viewer"),
                  pending_path(area, "user_country_map"))
    before = star.fact.groupBy("streaming_year").agg(
        F.sum("streaming_event_count").alias("events_before"), F.sum("streaming_time_sec").alias("seconds_before"))
    erased = replaced.groupBy(F.year("old.streaming_date").alias("streaming_year")).agg(
        F.count_distinct("old.user_id").alias("viewers_erased"))
    refresh_table(before.join(erased, "streaming_year", "left"), pending_path(area, "before"))
    mark_pending(spark, area, update, ready=True)


def finish_erasure(spark: SparkSession, folder: str) -> None:
    """Carry out a prepared erasure; without one, or once it is done, this does nothing."""
    area, paths = f"{folder.rstrip('/')}/erasure", wh.star_paths(folder)
    state = stored_rows(spark, pending_path(area, "state"))
    state = state and state.first()
    if not state or not state["ready"]:
        return
    fact = read_table(spark, pending_path(area, "fact"))
    write_partitioned_fact(fact, paths["fact"], keep_other_years=True)
    # A year that lost all its viewings has no rows that could replace its files.
    emptied = read_table(spark, pending_path(area, "changes")).select("streaming_year").distinct().join(
        fact.select("streaming_year").distinct(), "streaming_year", "left_anti")
    for row in emptied.collect():
        refresh_table(fact.drop("streaming_year").where("false"), f"{paths['fact']}/streaming_year={row[0]}")
    refresh_table(read_table(spark, pending_path(area, "user_country_map")), paths["user_country_map"])
    refresh_table(read_table(spark, pending_path(area, "erased")).select("viewer"), paths["erased_viewers"])
    refresh_table(validate_star(wh.read_star(spark, folder)), paths["validation"])
    for name in PERSONAL:
        refresh_table(spark.createDataFrame([], read_table(spark, pending_path(area, name)).schema), pending_path(area, name))
    mark_pending(spark, area, state["update_id"], ready=False)


def erase_viewers(spark: SparkSession, folder: str, legacy: DataFrame, csv: DataFrame, viewers: DataFrame,
                  start: dt.date = wh.CALENDAR_START, end: dt.date = wh.CALENDAR_END) -> DataFrame:
    """Erase ``viewers`` (user_id) from the star in ``folder``, loaded from these sources, and report each year.

    The fact becomes what it would be if these viewers' rows had never arrived; only years that
    change are rewritten, and the fact tests run on the result.  The star remembers digests of
    erased ids, so erasing someone again, or someone unknown, changes nothing.
    """
    finish_erasure(spark, folder)  # what an earlier run left unfinished
    area = f"{folder.rstrip('/')}/erasure"
    _prepare(spark, folder, area, wh.usable_viewings(legacy, csv), viewers, start, end)
    finish_erasure(spark, folder)
    after = wh.read_star(spark, folder).fact.groupBy("streaming_year").agg(
        F.sum("streaming_event_count").alias("events_after"), F.sum("streaming_time_sec").alias("seconds_after"))
    return read_table(spark, pending_path(area, "before")).join(after, "streaming_year", "left").fillna(0).select(
        "streaming_year", "events_before", "events_after", "seconds_before", "seconds_after", "viewers_erased")
