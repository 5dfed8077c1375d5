"""Exports added to a stored star: the same fact as a full load, and only changed years rewritten."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from data_folders import table_dir
from tessera import jobs
from tessera.plans import star_updates as su
from tessera.plans import warehouse as wh
from tessera.plans.star_load import load_star_schema
from tessera.sources.tables import SourceTables


@pytest.fixture
def source(spark):
    return SourceTables(spark, table_dir("sf0.001"))


def load(spark, source, legacy, csv) -> str:
    folder = tempfile.mkdtemp(prefix="growing-star-")
    load_star_schema(spark, legacy, csv, source.countries, source.media_assets, source.subscribers,
                     source.postal_codes, source.cities, folder, hold_keys=True)
    return folder


def cells(spark, folder) -> list[tuple]:
    fact = wh.read_star(spark, folder).fact
    assert fact.count() == fact.select("fact_pk").distinct().count()
    return sorted(map(tuple, fact.drop("fact_pk").collect()), key=str)


def files(folder) -> dict[str, int]:
    """Every data file of the fact with the time it was written."""
    found = [os.path.join(where, name) for where, _, names in os.walk(f"{folder}/fact") for name in names if name.endswith(".parquet")]
    return {path: os.stat(path).st_mtime_ns for path in found}


def test_added_exports_give_the_fact_of_a_full_load(spark, source):
    csv = source.csv_txns.where("line_no % 3 > 0 OR streaming_date LIKE '2024%'").cache()
    whole = cells(spark, load(spark, source, source.legacy_txns, csv))
    folder = load(spark, source, source.legacy_txns, csv.where("false"))
    # Three exports; the last two repeat lines of the first.
    for part in ("line_no % 2 = 0", "line_no % 3 > 0", "true"):
        su.add_export(spark, folder, csv.where(part))
    assert cells(spark, folder) == whole
    before = files(folder)
    report = su.add_export(spark, folder, csv).collect()
    assert files(folder) == before and {row.events_added for row in report} == {0}
    assert spark.read.parquet(wh.star_paths(folder)["validation"]).count() == 5


def test_held_keys_are_stored_small(spark, tmp_path):
    viewings = spark.sql("SELECT 't' transaction_id, 'a' asset_id, DATE'2020-01-01' streaming_date")
    su.hold_viewing_keys(viewings, str(tmp_path), "first")
    stored = [file.name for file in tmp_path.rglob("part-*")]
    assert stored and all(".zstd." in name for name in stored)


def test_only_years_that_gain_viewings_are_rewritten(spark, source):
    folder = load(spark, source, source.legacy_txns, source.csv_txns.where("false"))
    keys = {row.fact_pk: row.date_pk for row in wh.read_star(spark, folder).fact.collect()}
    before = files(folder)
    report = {row.streaming_year: row for row in su.add_export(
        spark, folder, source.csv_txns.where("streaming_date LIKE '2025%' OR streaming_date LIKE '2018%'")).collect()}
    after = files(folder)
    kept = {path for path in before if after.get(path) == before[path]}
    assert {path for path in before if "streaming_year=2025" not in path} == kept
    assert [year for year, row in report.items() if row.events_added] == [2025]
    fact = {row.fact_pk: row.date_pk for row in wh.read_star(spark, folder).fact.collect()}
    assert keys.items() <= fact.items()  # cells keep their keys
    total = wh.read_star(spark, folder).fact.where("streaming_year = 2025").agg(F.sum("streaming_event_count")).first()[0]
    assert report[2025].events_before + report[2025].events_added == total


def test_an_update_that_stopped_part_way_is_finished_once(spark, source, monkeypatch):
    whole = cells(spark, load(spark, source, source.legacy_txns, source.csv_txns))
    folder = load(spark, source, source.legacy_txns, source.csv_txns.where("false"))

    def lost(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(su, "hold_viewing_keys", lost)  # after the fact was written
        with pytest.raises(RuntimeError):
            su.add_export(spark, folder, source.csv_txns)
    report = su.add_export(spark, folder, source.csv_txns).collect()
    assert {row.events_added for row in report} == {0} and cells(spark, folder) == whole


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_job_ends_with_the_fact_of_both_sources(spark, name):
    report = {row.streaming_year: row for row in jobs.add_export_to_star(spark, table_dir(name)).collect()}
    want = jobs.build_fact(spark, table_dir(name)).groupBy("streaming_year").agg(
        F.sum("streaming_event_count").alias("events"), F.sum("streaming_time_sec").alias("seconds"), F.count("*").alias("rows")).collect()
    assert {year: (row.events_before + row.events_added, row.streaming_time_sec, row.fact_rows) for year, row in report.items()} == {
        row.streaming_year: (row.events, row.seconds, row.rows) for row in want}
