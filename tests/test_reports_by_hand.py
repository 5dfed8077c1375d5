"""Reports on a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tessera import jobs
from tessera.plans import revenue_reports as rr
from tessera.plans.restaurant import RestaurantModel, seed_meals, seed_payment_types


@pytest.fixture(scope="module")
def viewing_dir(spark):
    """Five viewings: two countries, two sports, one asset without a sport, one user without a country."""
    folder = tempfile.mkdtemp(prefix="viewing-by-hand-")
    day = dt.date
    tables = {
        "legacy_txns": ([(1, "t1", "u1", "a1", day(2024, 1, 1), 60, "tv"), (2, "t2", "u2", "a1", day(2024, 1, 1), 30, "tv"),
                         (3, "t3", "u1", "a2", day(2025, 1, 7), 90, None), (4, "t4", "u3", "a3", day(2025, 1, 7), 10, "tv"),
                         (5, "t1", "u1", "a1", day(2024, 1, 1), 999, "tv"), (6, "t6", "u1", "a1", day(2018, 1, 1), 5, "tv")],
                        "row_id long, transaction_id string, user_id string, asset_id string, streaming_date date, "
                        "minutes_streamed int, device_type string"),
        "csv_txns": ([(1, "t7", "u1", "a1", "2024-01-01", "30.9", "tv"), (2, "t1", "u1", "a1", "2024-01-01", "61", "tv"),
                      (3, "t8", "u1", "a1", "NA", "5", "tv")],
                     "line_no long, transaction_id string, user_id string, asset_id string, streaming_date string, "
                     "minutes_streamed string, device_type string"),
        "media_assets": ([("a1", "Tennis"), ("a2", "Chess"), ("a3", None)], "asset_id string, sport string"),
        "subscribers": ([("u1", "p1"), ("u2", "p2"), ("u3", None)], "user_id string, postal_code string"),
        "postal_codes": ([("p1", 1), ("p2", 2)], "postal_code string, city_id int"),
        "cities": ([(1, 10), (2, 20)], "city_id int, country_id int"),
        "countries": ([(10, "Avaria"), (20, "Borduria")], "country_id int, country string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return [tuple(row) for row in df.collect()]


def test_fact(spark, viewing_dir):
    fact = jobs.build_fact(spark, viewing_dir).select(
        "fact_pk", "date_pk", "country_pk", "sport_pk", "device_type", "streaming_time_sec", "streaming_event_count")
    # Sports are numbered by name: Chess 1, Tennis 2; 0 is unknown.
    assert sorted(_rows(fact)) == [
        (1, 20240101, 10, 2, "tv", 90 * 60, 2),
        (2, 20240101, 20, 2, "tv", 30 * 60, 1),
        (3, 20250107, 0, 0, "tv", 10 * 60, 1),
        (4, 20250107, 10, 1, None, 90 * 60, 1),
    ]


def test_viewing_per_sport_and_year(spark, viewing_dir):
    assert sorted(_rows(jobs.hours_by_sport_year(spark, viewing_dir))) == [("Chess", 2025, 1.5, 1), ("Tennis", 2024, 2.0, 3)]
    assert _rows(jobs.events_by_sport_year(spark, viewing_dir)) == [("Tennis", 2024, 3, 2.0), ("Chess", 2025, 1, 1.5)]


def test_weekday_profiles(spark, viewing_dir):
    # 2024-01-01 is a Monday and 2025-01-07 a Tuesday.
    assert sorted(_rows(jobs.weekday_profile_sport(spark, viewing_dir))) == [
        ("Chess", "Tuesday", 1, 1.5, 1), ("Tennis", "Monday", 3, 2.0, 1)]
    assert sorted(_rows(jobs.weekday_profile_country(spark, viewing_dir))) == [
        ("Avaria", "Monday", 2, 1.5, 1), ("Avaria", "Tuesday", 1, 1.5, 1), ("Borduria", "Monday", 1, 0.5, 1)]


def test_headlines(spark, viewing_dir):
    hours, events = jobs.hours_headline(spark, viewing_dir).first(), jobs.events_headline(spark, viewing_dir).first()
    assert {2024, 2025, 3.5, "Tennis", 2.0} <= set(hours)
    assert {2024, 2025, 4, "Tennis", 3} <= set(events)


@pytest.fixture(scope="module")
def model(spark):
    """Two restaurants with visits and one without; a loyal, a plain and an anonymous guest."""
    make = spark.createDataFrame
    day = dt.date
    visits = [(1, 1, 1, day(2022, 5, 1), 2), (2, 1, 1, day(2023, 5, 1), 4), (3, 1, None, day(2024, 5, 1), 3),
              (4, 2, 2, day(2024, 6, 1), 1), (5, 2, 1, None, 5)]
    bills = [(1, "10.00", "0.00", "0.10"), (2, "20.00", "5.00", "0.00"), (3, "8.00", "0.00", "0.25"),
             (4, "7.77", "0.00", "0.50"), (5, "1.00", "1.00", "0.00")]
    d = Decimal
    return RestaurantModel(
        restaurant=make([(1, "Ash", "FL"), (2, "Birch", "GA"), (3, "Cedar", "FL")], "rest_id long, rest_name string, state string"),
        server=make([], "server_id long"), restaurant_server=make([], "rest_id long, server_id long"),
        customer=make([(1, True), (2, False)], "cust_id long, loyalty_member boolean"),
        visit=make(visits, "visit_id long, rest_id long, cust_id long, visit_date date, party_size int"),
        order=make([(i, i, d(f), d(a)) for i, f, a, _ in bills],
                   "order_id long, visit_id long, food_bill decimal(10,2), alcohol_bill decimal(10,2)"),
        payment=make([(i, i, d(off)) for i, _, _, off in bills], "payment_id long, order_id long, discount decimal(10,2)"),
        meal=seed_meals(spark), payment_type=seed_payment_types(spark))


def test_restaurant_summary(model):
    assert _rows(rr.restaurant_summary(model)) == [
        ("Ash", 3, 1, 1, Decimal("40.00")),   # 9 + 25 + 6
        ("Birch", 2, 2, 1, Decimal("5.89")),  # 3.885 + 2, rounded half-up
        ("Cedar", 0, 0, 0, None),
    ]


def test_recent_sales(model):
    # The two latest years are 2023 and 2024; visits without a date are in neither.
    assert _rows(rr.recent_sales(model)) == [
        ("Ash", Decimal("31.00"), Decimal("15.50"), Decimal("3.50")),
        ("Birch", Decimal("3.89"), Decimal("3.89"), Decimal("1.00")),
    ]


def test_state_revenue(model):
    assert _rows(rr.state_revenue_trend(model)) == [(2022, Decimal("9.0000")), (2023, Decimal("25.0000")), (2024, Decimal("6.0000"))]
