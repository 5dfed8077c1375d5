"""Forecasts: held-out error against last year's hours, steady and seasonal sports, and no look ahead."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.plans.viewing_forecast import forecast_sport_hours, forecast_weeks, weekly_seconds

FIRST = dt.date(2025, 9, 29)


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return jobs.stored_star(spark, small_dir)


@pytest.mark.parametrize("first_day", [FIRST, dt.date(2024, 7, 1)])
def test_beats_repeating_last_year(star, first_day):
    rows = forecast_sport_hours(star, first_day).collect()
    sports = {row.sport_pk: row.sport_name for row in star.dim_sport.collect()}
    hours = {(sports[row.sport_pk], row.week): row.seconds / 3600 for row in weekly_seconds(star, first_day).collect()}
    assert len(rows) == 13 * len({sport for sport, week in hours if week < 0})
    error = naive = 0
    for row in rows:
        week = (row.week_start - first_day).days // 7
        actual = hours.get((row.sport_name, week), 0)
        assert row.forecast_hours >= 0 and float(row.actual_hours) == pytest.approx(actual, abs=0.0051)
        error += (row.forecast_hours - actual) ** 2
        naive += (hours.get((row.sport_name, week - 52), 0) - actual) ** 2
    assert error <= naive


def test_later_viewing_changes_no_forecast(star):
    later = replace(star, fact=star.fact.withColumn(
        "streaming_time_sec", F.when(F.col("date_pk") >= 20250929, 10**7).otherwise(F.col("streaming_time_sec"))))
    first, second = (df.select("sport_name", "week_start", F.round("forecast_hours", 6)).collect()
                     for df in (forecast_sport_hours(star), forecast_sport_hours(later)))
    assert first == second


def test_steady_seasonal_and_new_sports(spark):
    def season(week):
        return 100 if week % 52 < 6 else 1

    seconds = [(1, week, 7200) for week in range(-200, 0)] + [(2, week, 3600 * season(week)) for week in range(-208, 0)]
    seconds += [(3, -1, 3600), (4, 0, 3600)]
    found = forecast_weeks(spark.createDataFrame(seconds, "sport_pk int, week int, seconds long")).collect()
    want = {(1, week): 2 for week in range(13)} | {(2, week): season(week) for week in range(13)} | {(3, week): 1 for week in range(13)}
    assert {(row.sport_pk, row.week): pytest.approx(row.forecast_hours) for row in found} == want


def test_weeks_beyond_the_calendar_have_no_actual_hours(star):
    rows = forecast_sport_hours(star, dt.date(2025, 12, 22)).collect()
    assert {row.week_start for row in rows if row.actual_hours is not None} == {dt.date(2025, 12, 22)}
