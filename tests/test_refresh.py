"""Loads follow their sources: rewritten files, dropped years, part files, and added visits."""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.plans import restaurant_checks as rc
from tessera.plans import revenue_reports as rr
from tessera.plans.restaurant import read_model, store_version
from tessera.sources.sinks import write_partitioned_fact
from tessera.sources.text_files import scan_csv
from tessera.streaming import staging, visit_requests


@pytest.fixture
def own_dir(small_dir):
    """A copy of the smallest tables that a test may rewrite."""
    folder = tempfile.mkdtemp(prefix="own-sources-")
    source = os.path.join(os.path.dirname(small_dir), "sf0.001")
    for name in os.listdir(source):
        shutil.copy(os.path.join(source, name), folder)
        os.chmod(os.path.join(folder, name), 0o644)
    return folder


def _rewrite(spark, folder, name, change, files=1):
    """Replace a table by ``change`` of it, stored as a folder of part files."""
    path = os.path.join(folder, f"{name}.parquet")
    rows = change(spark.read.parquet(path))
    rows.repartition(files).write.parquet(path + ".new")
    os.rename(path, path + ".old")
    os.rename(path + ".new", path)


def test_reports_follow_a_rewritten_source(spark, own_dir):
    before = jobs.build_visits(spark, own_dir).count()
    assert before > 50
    _rewrite(spark, own_dir, "visit_extract", lambda df: df.orderBy("line_no").limit(50))
    assert jobs.build_visits(spark, own_dir).count() == 50


def test_active_users_stage_the_viewings_once(spark, own_dir, monkeypatch):
    staged, stage = [], jobs.wh.stage_transactions
    monkeypatch.setattr(jobs.wh, "stage_transactions", lambda *sources: staged.append(1) or stage(*sources))
    first = jobs.active_users_by_country_year(spark, own_dir).collect()
    assert len(staged) == 1 and first
    # A star loaded without its viewers' years gives the same report.
    _rewrite(spark, own_dir, "countries", lambda df: df)
    jobs.load_star_schema(spark, own_dir)
    assert jobs.active_users_by_country_year(spark, own_dir).collect() == first


def test_both_models_load_at_the_same_time(spark, own_dir, monkeypatch):
    both = threading.Barrier(2)

    def meeting(load):
        def run(*args, **kwargs):
            both.wait(timeout=60)  # breaks if one load waits for the other to end
            return load(*args, **kwargs)
        return run

    monkeypatch.setattr(jobs, "_load_star", meeting(jobs._load_star))
    monkeypatch.setattr(jobs.rm, "load_restaurant_model", meeting(jobs.rm.load_restaurant_model))
    assert [r for r in jobs.create_model_tables(spark, own_dir).collect() if r.conforms]


def test_star_refresh_drops_years_that_left_the_source(spark, own_dir):
    def facts():
        jobs.load_star_schema(spark, own_dir)
        return sorted(map(tuple, jobs.build_fact(spark, own_dir).collect()), key=str)

    first = facts()
    assert facts() == first
    for name in ("legacy_txns", "csv_txns"):
        _rewrite(spark, own_dir, name, lambda df: df.where(F.col("streaming_date").cast("string") >= "2024"))
    jobs.load_star_schema(spark, own_dir)
    fact = jobs.build_fact(spark, own_dir)
    assert {row[0] for row in fact.select("streaming_year").distinct().collect()} == {2024, 2025}
    assert sorted(row[0] for row in fact.select("fact_pk").collect()) == list(range(1, fact.count() + 1))


def test_fact_write_replaces_all_years(spark):
    path = tempfile.mkdtemp(prefix="fact-years-") + "/fact"
    fact = spark.createDataFrame([(2019, 20190101), (2020, 20200101)], "streaming_year int, date_pk int")
    write_partitioned_fact(fact, path)
    write_partitioned_fact(fact.where("streaming_year = 2020"), path)
    assert [tuple(row) for row in spark.read.parquet(path).select("streaming_year", "date_pk").collect()] == [(2020, 20200101)]


def test_streams_read_tables_of_many_files(spark, own_dir):
    same = lambda df: df
    _rewrite(spark, own_dir, "csv_txns", same, files=3)
    _rewrite(spark, own_dir, "visit_requests", same, files=3)
    streamed, batch = jobs.stream_stage_transactions(spark, own_dir), jobs.stage_transactions(spark, own_dir)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect()))
    streamed, batch = jobs.stream_store_new_visits(spark, own_dir), jobs.store_new_visits(spark, own_dir)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.select(streamed.columns).collect()))


def test_request_stream_resumes_after_a_stop(spark, own_dir):
    requests = spark.read.parquet(os.path.join(own_dir, "visit_requests.parquet"))
    model, work = jobs.stored_model(spark, own_dir), tempfile.mkdtemp(prefix="request-restart-")
    inbox = work + "/inbox"
    half = requests.approxQuantile("src_ord", [0.5], 0)[0]
    for part in (F.col("src_ord") <= half, F.col("src_ord") > half):
        requests.where(part).coalesce(1).write.mode("append").parquet(inbox)
        stream = visit_requests.read_request_stream(spark, inbox)
        visit_requests.start_request_stream(spark, model, stream, work + "/out", work + "/progress").awaitTermination()
    streamed, batch = visit_requests.read_results(spark, work + "/out"), jobs.store_new_visits(spark, own_dir)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.select(streamed.columns).collect()))


def test_legacy_rows_are_staged_once(spark, own_dir, monkeypatch):
    work, calls = tempfile.mkdtemp(prefix="legacy-once-"), []
    stage = staging.stage_legacy
    monkeypatch.setattr(staging, "stage_legacy", lambda *args: (calls.append(1), stage(*args)))
    legacy = spark.read.parquet(os.path.join(own_dir, "legacy_txns.parquet"))
    for _ in range(2):
        stream = staging.read_csv_stream(spark, os.path.join(own_dir, "csv_txns.parquet"))
        staging.start_staging_stream(spark, legacy, stream, work + "/staged", work + "/progress").awaitTermination()
    assert len(calls) == 1


def test_added_visits_reach_the_reports(spark, own_dir):
    before = {row.restaurant: row.total_visits for row in jobs.restaurant_summary(spark, own_dir).collect()}
    accepted = (jobs.store_visits(spark, own_dir).where("visit_id is not null").count()
                + jobs.store_new_visits(spark, own_dir).where("visit_id is not null").count())
    rows = jobs.apply_visit_requests(spark, own_dir).collect()
    assert sum(row.visits_added for row in rows) == accepted > 0
    assert all(row.total_visits == row.visits_before + row.visits_added for row in rows)
    assert {row.restaurant: row.total_visits for row in jobs.restaurant_summary(spark, own_dir).collect()} == before


def test_a_new_version_can_be_opened_and_reconciled(spark, own_dir):
    extract = spark.read.parquet(os.path.join(own_dir, "visit_extract.parquet"))
    first = jobs.stored_model(spark, own_dir)
    added = first.visit.limit(1).withColumn("visit_id", F.lit(10**9).cast("long"))
    folder = tempfile.mkdtemp(prefix="model-version-")
    store_version(spark, first.with_rows({"visit": added}), folder)
    model = read_model(spark, folder)
    assert sum(row.total_visits for row in rr.restaurant_summary(model).collect()) == first.visit.count() + 1
    assert [tuple(row) for row in rc.reconcile_visits(extract, model).where("difference = 'added'").collect()] == [(10**9, None, "added", None, None)]
    # Plant one fault of each kind; what agreed before is all that may turn up.
    known = set(map(tuple, rc.reconcile_visits(extract, first).collect()))
    model.visit = first.visit.where("visit_id <> 5")
    model.order = first.order.withColumn("food_bill", F.expr("IF(visit_id = 7, food_bill + 0.01, food_bill)"))
    model.payment = first.payment.withColumn("tip", F.expr("IF(order_id = 8, NULL, tip)"))
    new = {(row.visit_id, row.difference) for row in rc.reconcile_visits(extract, model).collect() if tuple(row) not in known}
    assert new == {(5, "lost"), (7, "food"), (8, "tip")}


@pytest.mark.parametrize("off,passed", [("0.00996", True), ("0.01", False)])
def test_amounts_are_compared_before_rounding(spark, own_dir, off, passed):
    model = jobs.stored_model(spark, own_dir)
    total = model.order.agg(F.sum("food_bill")).first()[0]
    export = spark.read.parquet(os.path.join(own_dir, "visit_extract.parquet")).limit(1)
    export = export.withColumn("FoodBill", F.lit(str(total + Decimal(off))))
    tests = {row.check_name: row.passed for row in rc.reconcile_load(export, model).collect()}
    assert tests["food"] is passed


def test_revenue_labels(spark, monkeypatch):
    trend = spark.createDataFrame([(2020, Decimal("1234567.5")), (2021, Decimal("-1234.4")), (2022, None), (2023, Decimal("980"))],
                                  "year int, total_revenue decimal(38,4)")
    monkeypatch.setattr(rr, "state_revenue_trend", lambda model, state: trend)
    assert [row.label for row in rr.label_state_revenue(None).collect()] == ["$1,234,568", "$-1,234", None, "$980"]


def test_csv_keeps_quoted_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="csv-breaks-")
    with open(os.path.join(folder, "a.csv"), "w") as file:
        file.write('a,b\n"one\ntwo",1\nthree,2\n')
    rows = scan_csv(spark, folder, ["a", "b"]).orderBy("line_no").collect()
    assert [(row.line_no, row.a, row.b) for row in rows] == [(1, "one\ntwo", "1"), (2, "three", "2")]


def test_dropping_tables_leaves_the_models(spark, own_dir):
    rows = jobs.restaurant_summary(spark, own_dir).count()
    dropped = jobs.drop_model_tables(spark, own_dir).collect()
    assert not any(row.still_present for row in dropped)
    assert jobs.restaurant_summary(spark, own_dir).count() == rows
