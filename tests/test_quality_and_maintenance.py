"""Quality checks fail on planted faults; maintenance rewrites match plain set logic."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera import jobs, workspace
from tessera.plans import maintenance as mt
from tessera.plans import restaurant_checks as rc
from tessera.plans import star_checks as sc
from tessera.plans.restaurant import RestaurantModel
from tessera.plans.warehouse import Star


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return jobs.stored_model(spark, small_dir)


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return jobs.stored_star(spark, small_dir)


def _with(model: RestaurantModel, **tables) -> RestaurantModel:
    current = model.tables()
    current.update(tables)
    return RestaurantModel(**current)


def _verdicts(df, key):
    return {r[key]: r.passed for r in df.collect()}


def test_planted_restaurant_faults_fail(spark, model):
    visit = model.visit
    dated = visit.filter(F.col("visit_date").isNotNull() & F.col("wait_time").isNotNull()).orderBy("visit_id")
    bad_visit = dated.limit(1).withColumn("visit_id", F.lit(10**9)).withColumn("party_size", F.lit(-2)) \
        .withColumn("gender", F.lit("other")).withColumn("rest_id", F.lit(10**9))
    bad_order = model.order.orderBy("order_id").limit(1).withColumn("order_id", F.lit(10**9)).withColumn("visit_id", F.lit(10**9)) \
        .withColumn("food_bill", F.lit(Decimal("-1.00")).cast("decimal(10,2)"))
    dup_payment = model.payment.orderBy("pay_id").limit(1)
    planted = _with(
        model,
        visit=visit.unionByName(bad_visit),
        order=model.order.unionByName(bad_order),
        payment=model.payment.unionByName(dup_payment),
    )
    rules = {(r.table_name, r.rule_name): r.passed for r in rc.check_row_rules(planted).collect()}
    assert not rules[("visit", "party_size_positive")]
    assert not rules[("visit", "gender_domain")]
    assert not rules[("order", "food_bill_nonnegative")]
    keys = {(r.table_name, r.key_columns): r.passed for r in rc.check_unique(planted).collect()}
    assert not keys[("payment", "pay_id")]
    fks = _verdicts(rc.check_foreign_keys(planted), "child")
    assert not fks["visit.rest_id"]
    cardinality = _verdicts(rc.check_visit_cardinality(planted), "rule_name")
    assert not cardinality["order_has_one_payment"]
    quarantined = {r.visit_id: r.failed_rules for r in rc.quarantine_invalid_visits(planted).collect()}
    assert quarantined[10**9] == ["food_bill_nonnegative", "gender_domain", "party_size_positive"]


def test_quarantine_lists_a_repeated_failure_once_and_splits_every_visit(spark, model):
    visit = model.visit.orderBy("visit_id").limit(1).withColumn("visit_id", F.lit(10**9)) \
        .withColumn("party_size", F.lit(3))
    # Two orders of the planted visit break the same rule.
    negative = F.lit(Decimal("-1.00")).cast("decimal(10,2)")
    orders = model.order.orderBy("order_id").limit(1).withColumn("visit_id", F.lit(10**9)) \
        .withColumn("food_bill", negative)
    orders = orders.withColumn("order_id", F.lit(10**9)).unionByName(orders.withColumn("order_id", F.lit(10**9 + 1)))
    planted = _with(model, visit=model.visit.unionByName(visit), order=model.order.unionByName(orders))
    rejected = rc.quarantine_invalid_visits(planted)
    failed = {r.visit_id: r.failed_rules for r in rejected.collect()}
    assert "food_bill_nonnegative" in failed[10**9]
    assert failed[10**9].count("food_bill_nonnegative") == 1
    assert all(len(rules) == len(set(rules)) for rules in failed.values())
    parts = rc.split_valid_visits(planted, rejected)
    valid = {r.visit_id for r in parts["visit"].select("visit_id").collect()}
    every = {r.visit_id for r in planted.visit.select("visit_id").collect()}
    assert valid.isdisjoint(failed) and valid | set(failed) == every
    assert parts["order"].filter(F.col("visit_id") == 10**9).count() == 0


def test_fact_tests_fail_on_planted_rows(spark, star):
    planted_row = star.fact.limit(1).withColumn("fact_pk", F.lit(10**9)) \
        .withColumn("streaming_time_sec", F.lit(-60).cast("long")).withColumn("country_pk", F.lit(999))
    planted = Star(star.dim_country, star.dim_sport, star.dim_date, star.fact.unionByName(planted_row),
                   star.user_country_map, star.asset_sport_map)
    assert not _verdicts(sc.check_fact_positive(planted), "measure")["streaming_time_sec"]
    assert not _verdicts(sc.check_fact_orphans(planted), "key_column")["country_pk"]


def test_seconds_per_event_and_balance_bounds(spark):
    dims = [spark.createDataFrame([], s) for s in (
        "country_pk int, country_name string", "sport_pk int, sport_name string",
        "date_pk int, full_date date, day_of_week string, week_of_year int, month_name string, quarter int, year int")]
    fact_schema = ("fact_pk long, streaming_year int, date_pk int, country_pk int, sport_pk int, "
                   "streaming_time_sec long, streaming_event_count long, device_type string")

    def star_of(rows):
        return Star(*dims, spark.createDataFrame(rows, fact_schema), None, None)

    # a mean of exactly 1000 seconds per event and a ratio of exactly 50 both pass
    edge = star_of([(1, 2025, 20250101, 1, 1, 1000, 1, None), (2, 2025, 20250101, 2, 1, 49000, 49, None),
                    (3, 2025, 20250101, 2, 2, 1000, 1, None)])
    assert sc.check_fact_seconds_per_event(edge).first().passed
    balance = sc.check_country_balance(edge).first()
    assert balance.balance_ratio == 50.0 and balance.passed
    over = star_of([(1, 2025, 20250101, 1, 1, 999, 1, None)])
    assert not sc.check_fact_seconds_per_event(over).first().passed


def test_delete_restaurants_cascade_matches_set_logic(spark, model):
    out = mt.delete_restaurants_cascade(spark, model)
    gone = {r.rest_id for r in mt.unmatched_restaurants(model).collect()}
    visits = {r.visit_id for r in model.visit.collect() if r.rest_id in gone}
    report = {r.table_name: (r.removed_rows, r.remaining_rows) for r in out.report.collect()}
    assert report["restaurant"][0] == len(gone)
    assert report["visit"][0] == len(visits)
    assert report["order"][0] == model.order.filter(F.col("visit_id").isin(list(visits) or [-1])).count()
    assert out.tables["payment"].join(out.tables["order"], "order_id", "left_anti").count() == 0
    assert out.tables["visit"].filter(F.col("rest_id").isin(list(gone) or [-1])).count() == 0


def test_delete_customers_sets_visit_keys_null(spark, model):
    some = [r.cust_id for r in model.customer.orderBy("cust_id").limit(3).collect()]
    out = mt.delete_customers_set_null(spark, model, some)
    report = {r.table_name: (r.removed_rows, r.updated_rows, r.remaining_rows) for r in out.report.collect()}
    expected_updates = model.visit.filter(F.col("cust_id").isin(some)).count()
    assert report["customer"][0] == 3
    assert report["visit"] == (0, expected_updates, model.visit.count())
    assert out.tables["visit"].filter(F.col("cust_id").isin(some)).count() == 0


def test_lookup_restrict_keeps_codes_in_use(spark, model):
    out = mt.delete_lookup_restrict(spark, model, {"meal": [1, 4, 9], "payment_type": []})
    rows = {(r.lookup, r.code): (r.blocking_rows, r.removed) for r in out.report.collect()}
    assert rows[("meal", 9)] == (0, False)
    assert rows[("meal", 1)][1] is False and rows[("meal", 1)][0] > 0
    assert out.tables["meal"].count() == 4


def test_update_keys_cascade_and_refusal(spark, model):
    out = mt.update_keys_cascade(spark, model)
    counts = {(r.table_name, r.column_name): r.updated_rows for r in out.report.collect()}
    assert counts[("restaurant", "rest_id")] == model.restaurant.count()
    assert counts[("visit", "rest_id")] == model.visit.count()
    assert out.tables["visit"].join(out.tables["restaurant"], "rest_id", "left_anti").count() == 0
    # two old keys onto one new key: refused, nothing counted
    clash = spark.createDataFrame([(1, 500), (2, 500)], "old_key long, new_key long")
    refused = mt.update_keys_cascade(spark, model, "restaurant", clash)
    assert all(r.updated_rows == 0 for r in refused.report.collect()) and not refused.tables
    # a new key equal to a key that stays: refused
    taken = spark.createDataFrame([(1, 2)], "old_key long, new_key long")
    assert not mt.update_keys_cascade(spark, model, "restaurant", taken).tables


def test_rejected_visits_keep_their_columns(spark, small_dir, model, monkeypatch):
    folder = workspace.job_folder(spark, "quarantine", "columns")
    monkeypatch.setattr(workspace, "new_version_folder", lambda spark, kind: folder)
    rejected = {row.visit_id: row.failed_rules for row in jobs.quarantine_invalid_visits(spark, small_dir).collect()}
    stored = spark.read.parquet(f"{folder}/rejected_visit")
    assert set(stored.columns) == {*model.visit.columns, "failed_rules"}
    assert rejected and {row.visit_id: row.failed_rules for row in stored.collect()} == rejected
    assert stored.drop("failed_rules").select(*model.visit.columns).exceptAll(model.visit).count() == 0
