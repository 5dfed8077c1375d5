"""Audience, staffing and customer-merge jobs on rows whose results are worked out by hand, and brief visits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.plans import audience_reports as ar
from tessera.plans import ingest as ig
from tessera.plans import maintenance as mt
from tessera.plans import revenue_reports as rr
from tessera.plans.restaurant import RestaurantModel, seed_meals, seed_payment_types

day = dt.date
d = Decimal


def _rows(df):
    return sorted(tuple(row) for row in df.collect())


@pytest.fixture(scope="module")
def staged(spark):
    return spark.createDataFrame(
        [("u1", "a1", day(2024, 11, 3)), ("u1", "a1", day(2024, 11, 4)), ("u1", "a2", day(2025, 1, 31)),
         ("u2", "a1", day(2024, 11, 30)), ("u3", "a1", day(2024, 11, 1)), ("u3", "a3", day(2024, 12, 1)),
         ("u4", "a2", day(2025, 1, 1)), (None, "a2", day(2024, 11, 1)), ("u2", "a2", day(2018, 12, 31))],
        "user_id string, asset_id string, streaming_date date")


def test_viewer_retention(staged):
    assert _rows(ar.viewer_retention(staged)) == [
        (day(2024, 11, 1), 0, 3, 3, d("1.0000")), (day(2024, 11, 1), 1, 1, 3, d("0.3333")),
        (day(2024, 11, 1), 2, 1, 3, d("0.3333")), (day(2025, 1, 1), 0, 1, 1, d("1.0000"))]


def test_sport_audience_overlap(spark, staged):
    sports = spark.createDataFrame([("a1", "soccer"), ("a2", "Soccer"), ("a3", None)], "asset_id string, sport_name string")
    # u1 watches both, u2 and u3 only soccer, u4 only Soccer.
    assert _rows(ar.sport_audience_overlap(staged, sports)) == [("Soccer", "soccer", 2, 3, 1, d("0.2500"))]


@pytest.fixture(scope="module")
def model(spark):
    make = spark.createDataFrame
    # Phone numbers and addresses are made up for the test.
    customers = [(1, "Ann", "555", "a@x", False), (2, "Anne", "555", "a@x", True), (3, "A", "555", "a@x", False),
                 (4, "Bo", "555", None, False), (5, "Bob", "555", None, True), (6, "Cy", "777", "a@x", False)]
    visits = [(1, 1, 1, 1, day(2022, 1, 1)), (2, 1, 1, 2, day(2022, 1, 31)), (3, 1, 1, 2, day(2022, 7, 2)),
              (4, 1, 1, None, None), (5, 1, 2, 5, day(2019, 12, 31)), (6, 1, None, 6, day(2022, 1, 1))]
    return RestaurantModel(
        restaurant=make([(1, "Ash")], "rest_id long, rest_name string"), restaurant_server=make([], "rest_id long, server_id long"),
        server=make([(1, "Di", day(2021, 1, 1)), (2, "Ed", day(2020, 1, 1)), (3, "Di", None)],
                    "server_id long, server_name string, work_start date"),
        customer=make(customers, "cust_id long, cust_name string, cust_phone string, cust_email string, loyalty_member boolean"),
        visit=make(visits, "visit_id long, rest_id long, server_id long, cust_id long, visit_date date"),
        order=make([(i, i, d("10.00"), d("0.05")) for i in (1, 2, 3, 6)],
                   "order_id long, visit_id long, food_bill decimal(10,2), alcohol_bill decimal(10,2)"),
        payment=make([(i, i, d("0.00")) for i in (1, 2, 3, 6)], "payment_id long, order_id long, discount decimal(10,2)"),
        meal=seed_meals(spark), payment_type=seed_payment_types(spark))


def test_server_tenure_revenue(model):
    assert _rows(rr.server_tenure_revenue(model)) == [
        # 547 days of service; three dated visits in two months; 30.15 over four visits
        (1, "Di", 4, d("1.50"), d("1.50"), d("7.54")),
        (2, "Ed", 1, d("0.00"), d("1.00"), None),
        (3, "Di", 0, None, None, None)]


def test_merge_duplicate_customers(model):
    out = mt.merge_duplicate_customers(model)
    assert _rows(out.report) == [(2, 1, 2, True), (3, 1, 0, True)]
    assert _rows(out.tables["customer"].select("cust_id", "cust_name", "loyalty_member")) == [
        (1, "Ann", True), (4, "Bo", False), (5, "Bob", True), (6, "Cy", False)]
    assert {r.visit_id: r.cust_id for r in out.tables["visit"].collect()} == {1: 1, 2: 1, 3: 1, 4: None, 5: 5, 6: 6}
    merged = RestaurantModel(**{**model.tables(), **out.tables})
    assert mt.merge_duplicate_customers(merged).report.count() == 0


def test_declared_defaults_keep_supplied_nulls(spark):
    got = ig.with_declared_defaults(spark.createDataFrame([(1, None)], "src_ord long, party_size int")).first()
    assert (got.party_size, got.gender, got.visit_time, got.tip, got.ordered_alcohol) == (None, "unknown", None, 0, False)


def test_store_brief_visits(spark, small_dir):
    got = jobs.store_brief_visits(spark, small_dir)
    held = jobs.stored_model(spark, small_dir).visit.agg(F.max("visit_id")).first()[0]
    rows = sorted(got.collect())
    assert [r.visit_id for r in rows] == list(range(held + 1, held + 1 + len(rows))) and rows
    assert {(r.visit_time, r.party_size, r.gender, r.ordered_alcohol, r.alcohol_bill, r.tip, r.discount) for r in rows} == {
        (None, 1, "unknown", False, 0, 0, 0)}
    assert any(r.wait_time for r in rows)


def test_publish_reports(spark, small_dir):
    first = {r.report_name: r for r in jobs.publish_reports(spark, small_dir).collect()}
    assert len(first) == 10 and first["peak_weekday_country"].row_count == 10
    spent = jobs.restaurant_summary(spark, small_dir).agg(F.sum("total_spent")).first()[0]
    assert first["restaurant_summary"].total == spent
    assert {r.report_name: r for r in jobs.publish_reports(spark, small_dir).collect()} == first
