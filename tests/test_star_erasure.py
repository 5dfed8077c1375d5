"""Viewers erased from a stored star leave the fact of a load without their rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from data_folders import table_dir
from tessera import jobs
from tessera.plans import star_erasure as se
from tessera.plans import warehouse as wh
from tessera.plans.star_load import load_star_schema
from tessera.sources.tables import SourceTables


def load(spark, source, legacy, csv) -> str:
    folder = tempfile.mkdtemp(prefix="erased-star-")
    load_star_schema(spark, legacy, csv, source.countries, source.media_assets, source.subscribers,
                     source.postal_codes, source.cities, folder)
    return folder


def cells(spark, folder) -> list[tuple]:
    fact = wh.read_star(spark, folder).fact
    assert fact.count() == fact.select("fact_pk").distinct().count()
    return sorted(map(tuple, fact.drop("fact_pk").collect()), key=str)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_fact_is_that_of_a_load_without_the_viewers(spark, name):
    source = SourceTables(spark, table_dir(name))
    legacy, csv = source.legacy_txns, source.csv_txns
    # Rows of the export take over the keys of some legacy viewings once their viewers are gone.
    rivals = legacy.where("row_id % 5 = 0").select(
        "transaction_id", F.lit("another viewer").alias("user_id"), "asset_id", F.col("streaming_date").cast("string"),
        F.lit("7").alias("minutes_streamed"), F.lit("tv").alias("device_type"), (F.col("row_id") + 10**9).alias("line_no"))
    csv = csv.select(*rivals.columns).unionByName(rivals)
    folder = load(spark, source, legacy, csv)
    known = [row[0] for row in source.subscribers.select("user_id").where("user_id IS NOT NULL").distinct().orderBy("user_id").collect()]
    first, second = known[::3], known[::3][:2] + known[1::3] + ["nobody"]
    for viewers, gone in ((first, first), (second, first + second)):
        asked = spark.createDataFrame([(viewer,) for viewer in viewers], "user_id string")
        report = se.erase_viewers(spark, folder, legacy, csv, asked).collect()
        stay = F.col("user_id").isNull() | ~F.col("user_id").isin(gone)
        assert cells(spark, folder) == cells(spark, load(spark, source, legacy.where(stay), csv.where(stay)))
        assert any(row.viewers_erased for row in report)
    assert not wh.read_star(spark, folder).user_country_map.where(F.col("user_id").isin(first + second)).count()
    again = se.erase_viewers(spark, folder, legacy, csv, asked).collect()
    assert all((row.events_before, row.seconds_before, row.viewers_erased) == (row.events_after, row.seconds_after, 0) for row in again)


def test_a_year_can_lose_all_its_viewings(spark):
    source = SourceTables(spark, table_dir("sf0.001"))
    legacy = source.legacy_txns.withColumn("user_id", F.when(F.year("streaming_date") == 2021, "gone").otherwise(F.col("user_id")))
    csv = source.csv_txns.where("streaming_date NOT LIKE '2021%'")
    folder = load(spark, source, legacy, csv)
    if not wh.read_star(spark, folder).fact.where("streaming_year = 2021").count():
        pytest.skip("the legacy table has no viewings of that year")
    report = {row.streaming_year: row for row in se.erase_viewers(
        spark, folder, legacy, csv, spark.createDataFrame([("gone",)], "user_id string")).collect()}
    assert report[2021].events_before > 0 and report[2021].events_after == report[2021].seconds_after == 0
    assert all(row.events_before == row.events_after for year, row in report.items() if year != 2021)
    assert wh.read_star(spark, folder).fact.where("streaming_year = 2021").count() == 0


def test_viewings_of_erased_viewers_are_found_by_id(spark, monkeypatch):
    source, plans = SourceTables(spark, table_dir("sf0.001")), {}
    store = se.refresh_table

    def refresh(df, path):
        # The first write counts: tables that name viewers are emptied at the end.
        plans.setdefault(path.rsplit("/", 1)[-1], df._jdf.queryExecution().optimizedPlan().toString())
        store(df, path)

    folder = load(spark, source, source.legacy_txns, source.csv_txns)
    monkeypatch.setattr(se, "refresh_table", refresh)
    viewers = source.subscribers.select("user_id").limit(3)
    se.erase_viewers(spark, folder, source.legacy_txns, source.csv_txns, viewers)
    assert "sha2" in plans["named"] and "sha2" not in plans["keys"] + plans["replaced"]


def test_job_reports_the_years_of_the_first_fact(spark):
    folder = table_dir("sf0.001")
    report = {row.streaming_year: row.events_before for row in jobs.erase_viewers(spark, folder).collect()}
    assert report == {row[0]: row[1] for row in jobs.build_fact(spark, folder).groupBy("streaming_year").agg(
        F.sum("streaming_event_count")).collect()}
