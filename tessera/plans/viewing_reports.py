"""Viewing reports over the stored star schema, and their headline figures.

Hours are ``sum(streaming_time_sec) / 3600`` rounded half-up to 2 places; events are
``sum(streaming_event_count)``.  Year filters name the fact's partition column, so
only the needed year folders are read.  Headline figures are one-row aggregates over
the (small) report rows, computed as Spark aggregates rather than on the driver.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.measures import hours_from_seconds, ratio_half_up, round_half_up, whole_number_text
from tessera.plans.warehouse import Star

def _hours() -> Column:
    return hours_from_seconds(F.sum("streaming_time_sec")).alias("total_streaming_hours")


def _events() -> Column:
    return F.sum("streaming_event_count").cast("long")


def _sport_year_rows(star: Star) -> DataFrame:
    return (
        star.fact.filter(F.col("sport_pk") > 0)
        .join(star.dim_sport, "sport_pk")
        .join(star.dim_date.select("date_pk", "year"), "date_pk")
        .groupBy("sport_name", "year")
        .agg(_hours(), _events().alias("_events"))
    )


def hours_by_sport_year(star: Star) -> DataFrame:
    """Hours and events per known sport and year: each sport's growth series."""
    return (
        _sport_year_rows(star)
        .select("sport_name", F.col("year").cast("int"), "total_streaming_hours", F.col("_events").alias("event_count"))
        .orderBy(F.col("year"), F.col("total_streaming_hours").desc(), F.col("sport_name"))
    )


def events_by_sport_year(star: Star) -> DataFrame:
    """Events and hours per known sport and year, ranked by events within each year."""
    return (
        _sport_year_rows(star)
        .select("sport_name", F.col("year").cast("int"), F.col("_events").alias("total_events"), "total_streaming_hours")
        .orderBy(F.col("year"), F.col("total_events").desc(), F.col("sport_name"))
    )


def weekly_activity(star: Star) -> DataFrame:
    """Events, hours and active days per Monday-based week of the calendar's last year."""
    last = star.last_calendar_year()
    days = star.dim_date.filter(F.col("year") == F.lit(last)).select("date_pk", "week_of_year")
    return (
        star.fact.filter(F.col("streaming_year") == F.lit(last))
        .join(days, "date_pk")
        .groupBy("week_of_year")
        .agg(
            _events().alias("total_events"),
            _hours(),
            F.count_distinct("date_pk").alias("active_days"),
        )
        .select(F.col("week_of_year").cast("int").alias("week_number"), "total_events",
                "total_streaming_hours", "active_days")
        .orderBy("week_number")
    )


def _dimension_metrics(fact: DataFrame, name: str) -> DataFrame:
    return (
        fact.groupBy(name)
        .agg(
            _events().alias("total_streams"),
            F.count(F.lit(1)).alias("total_fact_records"),
            _hours(),
            F.sum("streaming_time_sec").alias("_seconds"),
            F.sum("streaming_event_count").alias("_events"),
        )
        .select(
            name,
            "total_streams",
            "total_fact_records",
            "total_streaming_hours",
            ratio_half_up(F.col("_seconds"), F.col("total_fact_records") * 3600, 4).alias(
                "avg_streaming_hours_per_record"
            ),
            ratio_half_up(F.col("_events"), F.col("total_fact_records"), 2).alias("avg_streams_per_record"),
        )
        .orderBy(F.col("total_streams").desc(), F.col(name))
    )


def metrics_by_sport(star: Star) -> DataFrame:
    """Per known sport: streams, fact rows, hours and means per fact row."""
    fact = star.fact.filter(F.col("sport_pk") > 0).join(star.dim_sport, "sport_pk")
    return _dimension_metrics(fact, "sport_name")


def metrics_by_country(star: Star) -> DataFrame:
    """Per known country: streams, fact rows, hours and means per fact row (unknown sports count)."""
    fact = star.fact.filter(F.col("country_pk") > 0).join(star.dim_country, "country_pk")
    return _dimension_metrics(fact, "country_name")


def _weekday_profile(star: Star, fact: DataFrame, name: str, years: int = 3) -> DataFrame:
    last = star.last_calendar_year()
    first = None if last is None else last - (years - 1)
    days = star.dim_date.filter(F.col("year") >= F.lit(first)).select("date_pk", "day_of_week")
    return (
        fact.filter(F.col("streaming_year") >= F.lit(first))
        .join(days, "date_pk")
        .groupBy(name, "day_of_week")
        .agg(_events().alias("total_events"), _hours(), F.count_distinct("date_pk").alias("number_of_days"))
        .orderBy(F.col(name), F.col("total_streaming_hours").desc(), F.col("day_of_week"))
    )


def weekday_profile_sport(star: Star) -> DataFrame:
    """Per known sport and weekday over the last three calendar years: events, hours, days."""
    fact = star.fact.filter(F.col("sport_pk") > 0).join(star.dim_sport, "sport_pk")
    return _weekday_profile(star, fact, "sport_name")


def weekday_profile_country(star: Star) -> DataFrame:
    """Per known country and weekday over the last three calendar years: events, hours, days."""
    fact = star.fact.filter(F.col("country_pk") > 0).join(star.dim_country, "country_pk")
    return _weekday_profile(star, fact, "country_name")


def country_sport_matrix(star: Star, years: int = 3) -> DataFrame:
    """Per known country and known sport over the last ``years`` calendar years: events and hours.

    The cross view behind the two weekday profiles.  The fact is reduced to one row
    per (country key, sport key) before the two dimensions are joined, and the year
    filter names the fact's partition column.
    """
    last = star.last_calendar_year()
    first = None if last is None else last - (years - 1)
    per_keys = (
        star.fact.filter(
            (F.col("streaming_year") >= F.lit(first)) & (F.col("country_pk") > 0) & (F.col("sport_pk") > 0)
        )
        .groupBy("country_pk", "sport_pk")
        .agg(
            F.sum("streaming_event_count").alias("streaming_event_count"),
            F.sum("streaming_time_sec").alias("streaming_time_sec"),
        )
    )
    return (
        per_keys.join(star.dim_country, "country_pk")
        .join(star.dim_sport, "sport_pk")
        .groupBy("country_name", "sport_name")
        .agg(_events().alias("total_events"), _hours())
        .orderBy(F.col("country_name"), F.col("total_streaming_hours").desc(), F.col("sport_name"))
    )


def active_users_by_country_year(viewer_years: DataFrame, star: Star) -> DataFrame:
    """Per known country and viewing year: distinct subscribers with any staged viewing.

    ``viewer_years`` holds one row per user and year with a viewing.  A user belongs to
    the country of the user-to-country map (one row per user), so users without a mapped,
    known country are left out, and counting rows per country counts users.
    """
    countries = star.user_country_map.select("user_id", F.col("country_id").alias("country_pk"))
    return (
        viewer_years.join(countries, "user_id")
        .join(star.dim_country, "country_pk")
        .groupBy("country_pk", "country_name", "year")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .select("country_name", "year", "active_users")
        .orderBy("year", F.col("active_users").desc(), "country_name")
    )


def peak_weekday(profile: DataFrame, name: str) -> DataFrame:
    """Each member's weekday with the most (rounded) hours, ranked by those hours.

    A tie between weekdays goes to the weekday name first in ascending order; the
    rank orders members by hours descending, then name.  The ranking window runs over
    one row per member, a table the size of a dimension.
    """
    best = profile.groupBy(name).agg(
        F.min_by(
            F.struct("day_of_week", "total_streaming_hours"),
            F.struct(-F.col("total_streaming_hours"), F.col("day_of_week")),
        ).alias("b")
    ).select(name, "b.day_of_week", "b.total_streaming_hours")
    rank = F.row_number().over(Window.orderBy(F.col("total_streaming_hours").desc(), F.col(name)))
    return best.withColumn("peak_rank", rank.cast("int")).orderBy("peak_rank")


def top_peaks(peaks: DataFrame, k: int = 10) -> DataFrame:
    """The report table: the ``k`` best-ranked peaks."""
    return peaks.filter(F.col("peak_rank") <= k).orderBy("peak_rank")


# ---------------------------------------------------------------------------
# headline figures


def _sum2(c: str) -> Column:
    """Sum of already rounded values, exact, rounded half-up to 2 places."""
    return round_half_up(F.sum(F.col(c).cast("decimal(38,10)")), 2)


def _per_sport_then_total(rows: DataFrame, measure: Column, name: str, out_total: str, out_top: str) -> DataFrame:
    """Sum ``measure`` per sport, then one row: year span, grand total and the top sport."""
    per_sport = rows.groupBy("sport_name").agg(
        F.min("year").alias("_first"), F.max("year").alias("_last"), F.sum(measure).alias("_m")
    )
    return per_sport.agg(
        F.min("_first").cast("int").alias("first_year"),
        F.max("_last").cast("int").alias("last_year"),
        F.sum("_m").alias("_total"),
        F.min_by(F.struct(F.col("sport_name").alias("s"), F.col("_m").alias("m")),
                 F.struct(-F.col("_m"), F.col("sport_name"))).alias("_top"),
    ).select(
        "first_year", "last_year", F.col("_total").alias(out_total),
        F.col("_top.s").alias("top_sport"), F.col("_top.m").alias(out_top),
    )


def hours_headline(rows: DataFrame) -> DataFrame:
    """Year span, total hours, and the sport with the most hours over all years."""
    exact = F.col("total_streaming_hours").cast("decimal(38,10)")
    out = _per_sport_then_total(rows, exact, "sport_name", "total_hours", "top_sport_hours")
    return out.select(
        "first_year", "last_year", round_half_up(F.col("total_hours")).alias("total_hours"),
        "top_sport", round_half_up(F.col("top_sport_hours")).alias("top_sport_hours"),
    )


def events_headline(rows: DataFrame) -> DataFrame:
    """Year span, total events, and the sport with the most events over all years."""
    out = _per_sport_then_total(rows, F.col("total_events"), "sport_name", "total_events", "top_sport_events")
    return out.select(
        "first_year", "last_year", F.col("total_events").cast("long"),
        "top_sport", F.col("top_sport_events").cast("long"),
    )


def weekly_headline(rows: DataFrame) -> DataFrame:
    """Weeks, totals, the peak week by events (lowest week on a tie) and means per week."""
    return rows.agg(
        F.count(F.lit(1)).alias("week_count"),
        F.sum("total_events").cast("long").alias("total_events"),
        _sum2("total_streaming_hours").alias("total_hours"),
        F.min_by(
            F.struct("week_number", "total_events", "total_streaming_hours"),
            F.struct(-F.col("total_events"), F.col("week_number")),
        ).alias("p"),
        ratio_half_up(F.sum("total_events"), F.count(F.lit(1)), 2).alias("avg_events_per_week"),
        F.round(F.try_divide(F.sum(F.col("total_streaming_hours").cast("decimal(38,10)")),
                             F.count(F.lit(1))), 2).cast("double").alias("avg_hours_per_week"),
    ).select(
        "week_count", "total_events", "total_hours",
        F.col("p.week_number").alias("peak_week"),
        F.col("p.total_events").alias("peak_week_events"),
        F.col("p.total_streaming_hours").alias("peak_week_hours"),
        "avg_events_per_week", "avg_hours_per_week",
    )


def dimension_headline(rows: DataFrame, name: str) -> DataFrame:
    """Member count, totals, the leader by streams (first name on a tie), mean hours per member."""
    return rows.agg(
        F.count(F.lit(1)).alias("member_count"),
        F.sum("total_streams").cast("long").alias("total_streams"),
        _sum2("total_streaming_hours").alias("total_hours"),
        F.min_by(
            F.struct(F.col(name).alias("n"), "total_streams", "total_streaming_hours"),
            F.struct(-F.col("total_streams"), F.col(name)),
        ).alias("l"),
        F.round(F.avg(F.col("total_streaming_hours").cast("decimal(38,10)")), 2).cast("double").alias(
            "avg_hours_per_member"
        ),
    ).select(
        "member_count", "total_streams", "total_hours",
        F.col("l.n").alias("leader"),
        F.col("l.total_streams").alias("leader_streams"),
        F.col("l.total_streaming_hours").alias("leader_hours"),
        "avg_hours_per_member",
    )


def peak_day_headline(rows: DataFrame, name: str, last_year: int | None, years: int = 3) -> DataFrame:
    """The single (member, weekday) cell with the most hours, the member count and the year span."""
    first = None if last_year is None else last_year - (years - 1)
    return rows.agg(
        F.min_by(
            F.struct("day_of_week", "total_streaming_hours"),
            F.struct(-F.col("total_streaming_hours"), F.col(name), F.col("day_of_week")),
        ).alias("p"),
        F.count_distinct(name).alias("member_count"),
    ).select(
        F.col("p.day_of_week").alias("peak_day"),
        F.col("p.total_streaming_hours").alias("peak_day_hours"),
        "member_count",
        F.lit(first).cast("int").alias("first_year"),
        F.lit(last_year).cast("int").alias("last_year"),
    )


HEADLINE_FIGURES = (
    "total_events", "total_hours", "peak_week_events", "peak_week_hours",
    "avg_events_per_week", "avg_hours_per_week",
)


def format_headline_figures(weekly: DataFrame) -> DataFrame:
    """Display texts of the weekly figures: truncated whole numbers with thousands separators."""
    pairs = F.array(
        *[F.struct(F.lit(f).alias("figure"), whole_number_text(F.col(f)).alias("display")) for f in HEADLINE_FIGURES]
    )
    return weekly.select(F.explode(pairs).alias("r")).select("r.figure", "r.display")


def device_share_by_year(star: Star) -> DataFrame:
    """Per viewing year and device: events, hours and the device's share of the year's events.

    A null device is its own group.  The share is rounded half-up to 4 places; the
    year totals come from a second aggregate over the (small) per-device rows.
    """
    per_device = star.fact.groupBy("streaming_year", "device_type").agg(
        _events().alias("total_events"), _hours()
    )
    per_year = per_device.groupBy("streaming_year").agg(F.sum("total_events").alias("_year_events"))
    return (
        per_device.join(per_year, "streaming_year")
        .select(
            F.col("streaming_year").cast("int").alias("year"), "device_type", "total_events",
            "total_streaming_hours",
            ratio_half_up(F.col("total_events"), F.col("_year_events"), 4).alias("share_of_events"),
        )
        .orderBy("year", F.col("total_events").desc(), F.col("device_type").asc_nulls_first())
    )


TOTAL_ATTRIBUTES = ("year", "sport_name", "country_name", "device_type")


def viewing_totals(star: Star) -> DataFrame:
    """Events, hours and active days for every combination of year, sport, country and device.

    All 16 choices of attributes are totalled in one pass over the fact.  ``level`` names the
    attributes of a row; the others are null.  Within a level, a null stands for an unknown
    sport, country or device.

    A year's active days are the bits of six numbers.  So the fact shrinks to one row per year,
    sport, country and device before it is totalled in every combination, and the days of
    different years, which are never the same, add up.
    """
    sports = star.dim_sport.select("sport_pk", "sport_name")
    countries = star.dim_country.select("country_pk", "country_name")
    place = "CAST((date_pk DIV 100 % 100 - 1) * 31 + date_pk % 100 - 1 AS INT)"
    words = [f"_days_{i}" for i in range(6)]
    measures = [F.sum("events").alias("events"), F.sum("seconds").alias("seconds")]
    cells = star.fact.groupBy(F.col("streaming_year").alias("year"), "sport_pk", "country_pk", "device_type").agg(
        F.sum("streaming_event_count").alias("events"), F.sum("streaming_time_sec").alias("seconds"),
        *[F.bit_or(F.expr(f"IF({place} DIV 64 = {i}, shiftleft(1L, {place} % 64), 0L)")).alias(word) for i, word in enumerate(words)])
    rows = cells.join(sports, "sport_pk", "left").join(countries, "country_pk", "left")
    others = TOTAL_ATTRIBUTES[1:]
    within_years = [["year", *some] for size in range(len(others) + 1) for some in combinations(others, size)]
    yearly = rows.groupingSets(within_years, *TOTAL_ATTRIBUTES).agg(
        F.grouping_id().alias("_others_out"), *measures, *[F.bit_or(word).alias(word) for word in words])
    days = sum((F.bit_count(word) for word in words[1:]), F.bit_count(words[0]))
    level = ["_others_out", *others]
    totals = yearly.withColumn("days", days).groupingSets([["year", *level], level], "year", *level).agg(
        (F.col("_others_out") + F.grouping("year") * 8).alias("_left_out"), F.sum("events").alias("total_events"),
        hours_from_seconds(F.sum("seconds")).cast("decimal(38,2)").alias("total_streaming_hours"),
        F.sum("days").alias("active_days"))
    # The first attribute has the highest bit; a set bit means that it is left out.
    names = [F.when(F.col("_left_out").bitwiseAND(1 << place) == 0, name) for place, name in zip((3, 2, 1, 0), TOTAL_ATTRIBUTES)]
    return totals.select(F.concat_ws(",", *names).alias("level"), *TOTAL_ATTRIBUTES, "total_events",
                         "total_streaming_hours", "active_days")
