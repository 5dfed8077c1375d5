"""Full refresh of the viewing star schema from its sources."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import warehouse as wh
from tessera.plans.star_checks import staged_key_check, validate_star
from tessera.plans.star_updates import hold_viewing_keys
from tessera.sources.sinks import forget_schema, read_table, refresh_table, row_counts, write_partitioned_fact

STAGES = ("dim_country", "dim_sport", "dim_date", "staged", "user_country_map", "asset_sport_map", "fact")


def store_staged(spark: SparkSession, staged: DataFrame, path: str,
                 check: Callable[[DataFrame], DataFrame] = staged_key_check) -> DataFrame:
    """Store the staging set at ``path`` and return the one row of its key check.

    The files are bucketed on the staging key, by which de-duplication has dealt the rows
    already, so neither the write nor the check moves them.  The catalog knows the table
    only until the check is done.
    """
    name, buckets = f"staged_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = staged.write.mode("overwrite").option("compression", "zstd")  # the load's largest table
    writer.bucketBy(buckets, *wh.STAGE_KEY).option("path", path).saveAsTable(name)
    forget_schema(spark, path)
    try:
        found = check(spark.table(name))
        return spark.createDataFrame(found.collect(), found.schema)
    finally:
        spark.sql(f"DROP TABLE {name}")


def load_star_schema(
    spark: SparkSession,
    legacy: DataFrame,
    csv: DataFrame,
    countries: DataFrame,
    assets: DataFrame,
    subscribers: DataFrame,
    postal_codes: DataFrame,
    cities: DataFrame,
    folder: str,
    start: dt.date = wh.CALENDAR_START,
    end: dt.date = wh.CALENDAR_END,
    hold_keys: bool = False,
    hold_viewers: bool = False,
) -> DataFrame:
    """Rebuild every table of the star in ``folder`` and return rows stored per stage.

    Each table is overwritten, so a rerun (also after a stop part way) replaces
    everything and yields identical tables and keys.  The fact is built from the
    stored staging set and key maps, which cuts the lineage back to the sources.
    After the load the five fact tests run on the stored fact and their verdicts are
    stored next to it; then the staging set and the unkeyed cells are cleared.  With
    ``hold_keys`` the keys of all counted viewings stay, so that later exports can be added;
    with ``hold_viewers`` it stays known who watched in which year.
    """
    paths = wh.star_paths(folder)
    refresh_table(wh.build_dim_country(countries), paths["dim_country"])
    refresh_table(wh.build_dim_sport(assets), paths["dim_sport"])
    refresh_table(wh.build_dim_date(spark, start, end), paths["dim_date"])
    refresh_table(store_staged(spark, wh.stage_transactions(legacy, csv), paths["staged"]), paths["staged_check"])
    refresh_table(wh.map_user_country(subscribers, postal_codes, cities), paths["user_country_map"])
    refresh_table(wh.map_asset_sport(assets), paths["asset_sport_map"])

    def read(path: str) -> DataFrame:
        return read_table(spark, path)

    cells = wh.fact_cells(
        read(paths["staged"]), read(paths["user_country_map"]), read(paths["asset_sport_map"]),
        read(paths["dim_sport"]), start, end,
    )
    refresh_table(wh.place_in_days(cells), paths["fact_cells"])
    write_partitioned_fact(wh.number_placed(read(paths["fact_cells"])), paths["fact"], in_place=True)

    if hold_keys:
        hold_viewing_keys(read(paths["staged"]).filter(wh.in_calendar(start, end)), paths["held_keys"], "first")
    if hold_viewers:
        refresh_table(wh.viewer_years(read(paths["staged"]), start, end), paths["viewer_years"])

    counts = row_counts(spark, {stage: paths[stage] for stage in STAGES}, name_col="stage_name")
    refresh_table(counts, paths["load_report"])
    refresh_table(validate_star(wh.read_star(spark, folder)), paths["validation"])
    # Clear staging: the table stays, empty, as a truncated staging table would.
    for name in ("staged", "fact_cells"):
        refresh_table(spark.createDataFrame([], read(paths[name]).schema), paths[name])
    return read(paths["load_report"])
