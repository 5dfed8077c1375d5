"""Weekly viewing hours of each sport for the coming quarter.

A handful of simple rules, each the mean of some past weeks, forecast the quarters of the last
year as if they were still to come.  Each sport then uses the rule that would have done best.
Work after the first aggregation is bounded: a sport has one figure per week of the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.measures import hours_from_seconds
from tessera.plans.warehouse import CALENDAR_END, Star

FORECAST_WEEKS = 13
# First and last week whose mean is the forecast, counted from the quarter's first week or from
# the forecast week itself.  On ties the earlier rule wins.
RULES = (
    ("quarter", -52, -1),  # the last year
    ("quarter", -13, -1),  # the last quarter
    ("week", -54, -50),  # around the same week a year earlier
    ("week", -52, -52),  # the same week a year earlier
)


def _mean(weeks: Column, first: Column, last: Column) -> Column:
    """Mean of the weeks with these positions (from 0), as far as the history reaches back."""
    start = F.greatest(first, F.lit(0))
    held = F.slice(weeks, start + 1, F.greatest(last - start + 1, F.lit(0)))
    return F.try_divide(F.aggregate(held, F.lit(0.0), lambda total, hours: total + hours), F.size(held))


def weekly_seconds(star: Star, first_day: dt.date) -> DataFrame:
    """Viewing seconds per known sport and week; week 0 starts on ``first_day``, earlier ones are negative."""
    day = F.to_date(F.col("date_pk").cast("string"), "yyyyMMdd")
    return (star.fact.filter("sport_pk > 0").groupBy("sport_pk", F.floor(F.date_diff(day, F.lit(first_day)) / 7).cast("int").alias("week"))
            .agg(F.sum("streaming_time_sec").alias("seconds")))


def forecast_weeks(seconds: DataFrame) -> DataFrame:
    """Forecast hours of weeks 0 to 12 per sport, from the weeks before: sport_pk, week, forecast_hours.

    Weeks without viewing count as zero from a sport's first week on.
    """
    history = seconds.filter("week < 0").groupBy("sport_pk").agg(
        F.min("week").alias("first"), F.map_from_entries(F.collect_list(F.struct("week", F.col("seconds") / 3600))).alias("hours"))
    history = history.select("sport_pk", F.transform(
        F.sequence("first", F.lit(-1)), lambda week: F.coalesce(F.try_element_at("hours", week), F.lit(0.0))).alias("weeks"))
    rules = F.array(*[F.struct(F.lit(i).alias("rule"), F.lit(since == "week").alias("moves"), F.lit(first).alias("from"), F.lit(last).alias("to"))
                      for i, (since, first, last) in enumerate(RULES)])
    # Quarters that start 0, 13, 26, 39 and 52 weeks before the one to forecast.
    backs = F.sequence(F.lit(0), F.lit(4 * FORECAST_WEEKS), F.lit(FORECAST_WEEKS))
    cases = (history.withColumn("back", F.explode(backs)).withColumn("start", F.size("weeks") - F.col("back")).filter("start > 0")
             .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(FORECAST_WEEKS - 1)))).select("*", F.inline(rules)))
    base = F.col("start") + F.when(F.col("moves"), F.col("week")).otherwise(0)
    mean = F.coalesce(_mean(F.col("weeks"), base + F.col("from"), base + F.col("to")), _mean(F.col("weeks"), F.lit(0), F.col("start") - 1))
    tried = cases.withColumn("mean", mean).withColumn(
        "miss", F.when(F.col("back") > 0, F.col("mean") - F.get("weeks", F.col("start") + F.col("week"))))
    rated = tried.groupBy("sport_pk", "rule").agg(
        F.coalesce(F.sum(F.col("miss") * F.col("miss")), F.lit(0.0)).alias("error"),
        F.collect_list(F.when(F.col("back") == 0, F.struct("week", F.greatest("mean", F.lit(0.0)).alias("forecast_hours")))).alias("quarter"))
    best = rated.groupBy("sport_pk").agg(F.min_by("quarter", F.struct("error", "rule")).alias("quarter"))
    return best.select("sport_pk", F.inline("quarter"))


def forecast_sport_hours(star: Star, first_day: dt.date = dt.date(2025, 9, 29), end: dt.date = CALENDAR_END) -> DataFrame:
    """Forecast and actual viewing hours per known sport and week of the quarter from ``first_day``, a Monday.

    Only viewing before that day decides the forecast.  Weeks that the calendar, which stops at
    ``end``, does not hold in full have no actual hours.
    """
    seconds = weekly_seconds(star, first_day)
    start = F.date_add(F.lit(first_day), F.col("week") * 7)
    actual = F.when(F.date_add(start, 6) <= F.lit(end), hours_from_seconds(F.coalesce("seconds", F.lit(0))).cast("decimal(38,2)"))
    return (forecast_weeks(seconds).join(seconds.filter("week >= 0"), ["sport_pk", "week"], "left").join(star.dim_sport, "sport_pk")
            .select("sport_name", start.alias("week_start"), "forecast_hours", actual.alias("actual_hours"))
            .orderBy("sport_name", "week_start"))
