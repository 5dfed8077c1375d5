"""Plan shape and conservation properties of the jobs."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.plans import restaurant as rm
from tessera.plans import warehouse as wh
from tessera.plans.audience_reports import viewing_streaks
from tessera.plans.star_checks import staged_key_check
from tessera.plans.star_load import store_staged
from tessera.sources.tables import SourceTables


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", [
    "stage_transactions", "staging_rejects", "clean_visit_extract", "match_restaurant_names", "hours_by_sport_year",
    "weekly_activity", "weekday_profile_sport", "restaurant_summary", "recent_sales", "reconcile_restaurant_load",
    "check_functional_dependencies", "quarantine_invalid_visits",
])
def test_no_python_in_plans(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_year_reports_prune_partitions(spark, small_dir):
    for name in ("weekly_activity", "weekday_profile_sport", "weekday_profile_country"):
        assert "PartitionFilters: [isnotnull(streaming_year" in _plan(getattr(jobs, name)(spark, small_dir))


def test_staging_limits_rows_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.stage_transactions(spark, small_dir))
    assert plan.index("WindowGroupLimit") < plan.rindex("Exchange")


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.hours_by_sport_year(spark, small_dir))
    fact_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "streaming_time_sec" in line]
    assert fact_schemas and all("device_type" not in line and "fact_pk" not in line for line in fact_schemas)


def test_line_numbering_windows_are_partitioned_by_bucket(spark, small_dir):
    plan = _plan(rm.numbered_lines(SourceTables(spark, small_dir).visit_extract))
    windows = [line for line in plan.splitlines() if "windowspecdefinition(" in line]
    # one window numbers rows within buckets; the other runs over the table of bucket sizes
    assert any("windowspecdefinition(_bucket" in w for w in windows)
    assert all("_size" in w or "windowspecdefinition(_bucket" in w for w in windows)


def test_fact_conserves_events(spark, small_dir):
    src = SourceTables(spark, small_dir)
    staged = wh.stage_transactions(src.legacy_txns, src.csv_txns)
    in_calendar = staged.filter(F.col("streaming_date").between(wh.CALENDAR_START, wh.CALENDAR_END))
    fact = jobs.stored_star(spark, small_dir).fact
    totals = fact.agg(F.sum("streaming_event_count"), F.sum("streaming_time_sec")).first()
    want = in_calendar.agg(F.count(F.lit(1)), F.sum(F.col("minutes_streamed").cast("long") * 60)).first()
    assert totals[0] == want[0] and totals[1] == want[1]
    keys = [r.fact_pk for r in fact.select("fact_pk").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_amounts_survive_normalisation(spark, small_dir):
    model = jobs.stored_model(spark, small_dir)
    lines = rm.clean_visit_extract(SourceTables(spark, small_dir).visit_extract)
    want = lines.agg(F.sum("food_bill"), F.sum("alcohol_bill"), F.sum("tip"), F.count(F.lit(1))).first()
    orders = model.order.agg(F.sum("food_bill"), F.sum("alcohol_bill")).first()
    payments = model.payment.agg(F.sum("tip"), F.count(F.lit(1))).first()
    assert (orders[0], orders[1], payments[0], payments[1]) == tuple(want)
    ids = sorted(r.visit_id for r in model.visit.select("visit_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_staged_plus_rejects_cover_every_source_row(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        src = SourceTables(spark, folder)
        staged = wh.stage_transactions(src.legacy_txns, src.csv_txns).count()
        rejected = wh.staging_rejects(src.legacy_txns, src.csv_txns).count()
        assert staged + rejected == src.legacy_txns.count() + src.csv_txns.count()


def test_visit_and_order_join_without_shuffle(spark, small_dir):
    model = jobs.stored_model(spark, small_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(model.visit.join(model.order, "visit_id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan.split("== Physical Plan ==")[1].split("\n\n")[0]


def test_staging_key_check_reads_the_rows_where_they_lie(spark, tmp_path):
    row = "'t' transaction_id, 'u' user_id, 'a' asset_id, DATE'2020-01-01' streaming_date, 5 minutes_streamed, 'd' device_type, 'csv' source_system"
    twice = spark.sql(f"SELECT {row} UNION ALL SELECT {row}")
    shuffles = []

    def check(staged):
        shuffles.append(_plan(staged.groupBy(*wh.STAGE_KEY).count()).count("Exchange"))
        return staged_key_check(staged)

    result = store_staged(spark, twice, str(tmp_path / "staged"), check).first()
    assert shuffles == [0] and (result.duplicate_keys, result.passed) == (1, False)
    assert spark.read.parquet(str(tmp_path / "staged")).count() == 2
    assert not [table.name for table in spark.catalog.listTables() if table.name.startswith("staged_")]


def test_staged_rows_are_stored_small(spark, tmp_path):
    rows = spark.range(5).selectExpr("'t' || id transaction_id", "'u' user_id", "'a' asset_id", "DATE'2020-01-01' streaming_date",
                                     "5 minutes_streamed", "'d' device_type", "'csv' source_system")
    store_staged(spark, rows, str(tmp_path / "staged"))
    assert all(".zstd." in file.name for file in (tmp_path / "staged").glob("part-*"))


def test_fact_rows_are_dealt_once_for_numbering_and_storage(spark, small_dir):
    cells = jobs.stored_star(spark, small_dir).fact.drop("fact_pk")
    tree = _plan(wh.number_fact(cells)).split("\n\n")[0]
    # The rows, the days' sizes, the running total of these, and the offsets sent to all tasks.
    assert tree.count("Exchange") == 4 and tree.count("BroadcastExchange") == 1 and "SortMergeJoin" not in tree


def test_placed_cells_are_numbered_where_they_lie(spark, small_dir):
    placed = jobs.stored_star(spark, small_dir).fact.drop("fact_pk").withColumn("place", F.lit(1))
    tree = _plan(wh.number_placed(placed)).split("\n\n")[0]
    # The days' sizes, the running total of these, and the offsets sent to all tasks.
    assert tree.count("Exchange") == 3 and tree.count("BroadcastExchange") == 1


def test_fact_cells_are_totalled_once(spark, small_dir):
    src, star = SourceTables(spark, small_dir), jobs.stored_star(spark, small_dir)
    staged = src.legacy_txns.select("transaction_id", "user_id", "asset_id", "streaming_date", "minutes_streamed", "device_type")
    tree = _plan(wh.fact_cells(staged, star.user_country_map, star.asset_sport_map, star.dim_sport)).split("\n\n")[0]
    assert tree.count("HashAggregate") == 2


def _shuffled_columns(df, key: str) -> list[str]:
    """The columns that each shuffle by ``key`` moves, when no table is small enough to go to all tasks."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        steps = _plan(df.select("*")).split("\n\n")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return [next(line for line in step.splitlines() if line.startswith("Input")) for step in steps
            if f"hashpartitioning({key}" in step]


def test_viewings_meet_their_users_without_the_asset(spark, small_dir):
    src, star = SourceTables(spark, small_dir), jobs.stored_star(spark, small_dir)
    cells = wh.fact_cells(src.legacy_txns, star.user_country_map, star.asset_sport_map, star.dim_sport)
    moved = _shuffled_columns(cells, "_user_key")
    assert len(moved) == 2 and not any("asset_id" in columns for columns in moved)


def test_staging_moves_no_source_names(spark, small_dir):
    moved = _shuffled_columns(jobs.stage_transactions(spark, small_dir), "transaction_id")
    assert len(moved) == 1 and "source_system" not in moved[0]


def test_viewing_totals_combine_no_single_days(spark, small_dir):
    steps = _plan(jobs.viewing_totals(spark, small_dir)).split("\n\n")
    combined = [step for step in steps if ") Expand" in step.strip().split("\n")[0]]
    assert combined and not any("date_pk" in step for step in combined)


def test_viewing_streaks_put_no_days_of_all_users_in_order(spark, small_dir):
    staged = SourceTables(spark, small_dir).legacy_txns
    assert "Window" not in _plan(viewing_streaks(staged))
