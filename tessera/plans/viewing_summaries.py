"""Small daily summaries of viewings that answer questions about any period.

A summary is a sketch: its size is bounded however many viewings a day has, and the sketches
of several days merge into that of the period.  New days are added without reading old ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import shuffled_apart
from tessera.plans.warehouse import CALENDAR_END, CALENDAR_START, in_calendar

# 2^13 registers count distinct viewers with a standard error of 0.9 percent.
VIEWER_REGISTERS = 13
# Quantiles of viewing times are within 0.3 percent of their rank, 99 times in 100.
TIME_ITEMS = 1000
PERIODS = (1, 7, 28, 365)


def daily_viewers(staged: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One sketch of its viewers per day with viewings by known users: day, viewers."""
    return staged.filter(in_calendar(start, end) & F.col("user_id").isNotNull()).groupBy(F.col("streaming_date").alias("day")).agg(
        F.hll_sketch_agg("user_id", VIEWER_REGISTERS).alias("viewers"))


def viewers_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """How many people watched from ``first`` to ``last``, from daily summaries: one row, viewers."""
    count = F.hll_sketch_estimate(F.hll_union_agg("viewers"))
    return daily.filter(F.col("day").between(F.lit(first), F.lit(last))).agg(F.coalesce(count, F.lit(0)).cast("long").alias("viewers"))


def _both(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def viewers_over_periods(daily: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                         periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Distinct viewers of every period of the given lengths that ends on a day of the calendar.

    Runs of 1, 2, 4, 8 ... days are merged from two runs of half that length.  A period is
    covered by two runs that may overlap, since merging counts nobody twice; so each
    takes one merge, not one for each of its days.  The calendar's days, not the viewings,
    are put in order, at one sketch a day.
    """
    by_day = Window.orderBy("day")
    days = daily.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day"))
    table, run = days.join(daily, "day", "left").withColumnRenamed("viewers", "_run"), 1
    for period in sorted(periods):
        while 2 * run <= period:
            table = table.withColumn("_run", _both(F.col("_run"), F.lag("_run", run).over(by_day)))
            run *= 2
        table = table.withColumn(f"_{period}", F.col("_run") if run == period else _both(
            F.col("_run"), F.lag("_run", period - run).over(by_day)))
        # Only the estimate is carried on, not the period's sketch.
        table = table.withColumn(f"_{period}", F.coalesce(F.hll_sketch_estimate(f"_{period}"), F.lit(0)))
    rows = F.explode(F.array(*[F.struct(F.lit(period).alias("days"), F.col(f"_{period}").cast("long").alias("viewers")) for period in periods]))
    return table.select(F.col("day").alias("last_day"), rows.alias("_row")).select("last_day", "_row.*")


def daily_viewing_times(staged: DataFrame, asset_sport: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One sketch of the minutes watched per sport and day: sport_name, day, viewings, minutes.

    Adaptive execution divides a hot asset's viewings among tasks, which is why the sports are dealt out first.
    """
    counted = staged.filter(in_calendar(start, end)).select("asset_id", F.col("streaming_date").alias("day"), "minutes_streamed")
    sports = shuffled_apart(asset_sport.filter("sport_name IS NOT NULL"), "asset_id")
    return counted.join(sports, "asset_id").groupBy("sport_name", "day").agg(
        F.count(F.lit(1)).alias("viewings"), F.kll_sketch_agg_bigint(F.col("minutes_streamed").cast("long"), TIME_ITEMS).alias("minutes"))


def viewing_time_spread(daily: DataFrame, period: Column | None = None) -> DataFrame:
    """Median and 95th percentile of the minutes watched per sport and period, from daily summaries.

    ``period`` is computed from ``day`` and is the calendar year unless given.  Both figures
    are times that occur among the viewings.
    """
    period = F.year("day") if period is None else period
    merged = daily.groupBy("sport_name", period.alias("year")).agg(
        F.sum("viewings").alias("viewings"), F.kll_merge_agg_bigint("minutes", TIME_ITEMS).alias("minutes"))
    return merged.select("sport_name", "year", "viewings", *(
        F.kll_sketch_get_quantile_bigint("minutes", F.lit(share)).cast("int").alias(name)
        for name, share in (("median_minutes", 0.5), ("p95_minutes", 0.95))))
