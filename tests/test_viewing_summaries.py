"""Daily summaries, streaks and totals against exact results on made-up viewings."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from data_folders import table_dir
from tessera import jobs
from tessera.plans import viewing_summaries as vs
from tessera.plans.audience_reports import viewing_streaks

START, END = dt.date(2019, 1, 1), dt.date(2025, 12, 31)
SCHEMA = "user_id string, asset_id string, streaming_date date, minutes_streamed int"


@pytest.fixture(scope="module")
def viewings() -> list[tuple]:
    """Busy and quiet days, a hot asset, users without an id, and days around the calendar's ends."""
    rng, rows = random.Random(2), []
    for day in [*range(-3, 40), *range(360, 400), 2554, 2555, 2556, 2557, 2560]:
        for _ in range(rng.choice([0, 1, 5, 400])):
            user = rng.choice([None, f"u{rng.randint(1, 3000)}", f"U{rng.randint(1, 9)}"])
            rows.append((user, rng.choice(["hot", "hot", "a", "b", "c"]), START + dt.timedelta(day), rng.choice([-5, 0, 7, rng.randint(1, 300)])))
    return rows


def in_calendar(viewings):
    return [row for row in viewings if START <= row[2] <= END]


def test_viewers_of_all_periods(spark, viewings):
    users = defaultdict(set)
    for user, _, day, _ in in_calendar(viewings):
        users[day] |= {user} - {None}
    daily = vs.daily_viewers(spark.createDataFrame(viewings, SCHEMA)).cache()
    assert daily.count() == sum(map(bool, users.values()))
    rows = vs.viewers_over_periods(daily, periods=(1, 2, 7, 28)).collect()
    assert len(rows) == 4 * ((END - START).days + 1)
    for row in rows:
        exact = len(set().union(*(users.get(row.last_day - dt.timedelta(back), ()) for back in range(row.days))))
        assert abs(row.viewers - exact) <= max(1, 0.05 * exact) and (row.viewers == 0) == (exact == 0)
    exact = len(set().union(*(users[day] for day in users if day.year == 2020)))
    assert vs.viewers_between(daily, dt.date(2020, 1, 1), dt.date(2020, 12, 31)).first()[0] == pytest.approx(exact, rel=0.05)
    assert vs.viewers_between(daily, dt.date(2018, 1, 1), dt.date(2018, 2, 1)).first()[0] == 0


def test_time_spread(spark, viewings):
    sports = spark.createDataFrame([("hot", "Chess"), ("a", "Chess"), ("b", "Golf"), ("c", None)], "asset_id string, sport_name string")
    times = defaultdict(list)
    for _, asset, day, minutes in in_calendar(viewings):
        if asset != "c":
            times["Golf" if asset == "b" else "Chess", day.year].append(minutes)
    daily = vs.daily_viewing_times(spark.createDataFrame(viewings, SCHEMA), sports)
    rows = vs.viewing_time_spread(daily).collect()
    assert {(row.sport_name, row.year): row.viewings for row in rows} == {key: len(found) for key, found in times.items()}
    for row in rows:
        found = times[row.sport_name, row.year]
        for share, value in ((0.5, row.median_minutes), (0.95, row.p95_minutes)):
            assert value in found
            assert sum(m < value for m in found) / len(found) <= share + 0.01 and sum(m <= value for m in found) / len(found) >= share - 0.01


def test_streaks(spark, viewings):
    days = defaultdict(set)
    for user, _, day, _ in in_calendar(viewings):
        days[user].add(day)
    want = {}
    for user in days.keys() - {None}:
        runs = []
        for day in sorted(days[user]):
            if runs and (day - runs[-1][-1]).days == 1:
                runs[-1].append(day)
            else:
                runs.append([day])
        longest = max(map(len, runs))
        want[user] = (len(days[user]), len(runs), longest, min(run[0] for run in runs if len(run) == longest))
    rows = viewing_streaks(spark.createDataFrame(viewings, SCHEMA)).collect()
    assert len(rows) == len(want) and {row[0]: tuple(row)[1:] for row in rows} == want


def test_totals_of_all_levels(spark):
    folder, names = table_dir("sf0.001"), ("year", "sport_name", "country_name", "device_type")
    totals = jobs.viewing_totals(spark, folder).cache()
    levels = [",".join(level) for size in range(5) for level in combinations(names, size)]
    assert {row.level for row in totals.select("level").distinct().collect()} == set(levels)
    # Every level adds up to the same events, and one row stands for all of them.
    sums = {row.level: row.events for row in totals.groupBy("level").agg(F.sum("total_events").alias("events")).collect()}
    assert len(set(sums.values())) == 1 and totals.where("level = ''").count() == 1
    report = {(row.sport_name, row.year): (row.event_count, row.total_streaming_hours) for row in jobs.hours_by_sport_year(spark, folder).collect()}
    level = totals.where("level = 'year,sport_name' AND sport_name IS NOT NULL").collect()
    assert {(row.sport_name, row.year): (row.total_events, float(row.total_streaming_hours)) for row in level} == report
    star = jobs.stored_star(spark, folder)
    days = star.fact.join(star.dim_country, "country_pk", "left").groupBy("country_name").agg(F.count_distinct("date_pk").alias("days"))
    assert {(row.country_name, row.active_days) for row in totals.where("level = 'country_name'").collect()} == {tuple(row) for row in days.collect()}
