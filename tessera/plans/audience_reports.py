"""Audience reports: who keeps watching, who watches day after day, and which sports share viewers.

All read staged viewings of identified users inside the calendar.  A user is reduced
to a set that cannot outgrow the calendar or the list of sports, so a user with very
many viewings costs no more than others after the first, partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.measures import ratio_half_up
from tessera.operators.relational import shuffled_apart
from tessera.plans.warehouse import CALENDAR_END, CALENDAR_START


def _identified(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("user_id").isNotNull() & F.col("streaming_date").between(CALENDAR_START, CALENDAR_END))


def viewer_retention(staged: DataFrame) -> DataFrame:
    """Per starting month and months since: users still watching, and their share of all who started then."""
    months = _identified(staged).groupBy("user_id").agg(F.collect_set(F.trunc("streaming_date", "month")).alias("months"))
    watched = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    cells = watched.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_users"))
    # Every user watched in the starting month, so no later month has more.
    size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "active_users",
        "cohort_size", ratio_half_up(F.col("active_users"), F.col("cohort_size"), 4).cast("decimal(5,4)").alias("retention"))


def sport_audience_overlap(staged: DataFrame, asset_sport: DataFrame) -> DataFrame:
    """Per pair of sports with a common viewer: viewers of each, of both, and the common share of all.

    Users are first counted per distinct set of sports; only those sets are paired up.
    """
    sports = shuffled_apart(asset_sport.filter(F.col("sport_name").isNotNull()), "asset_id")
    users = (
        _identified(staged).select("user_id", "asset_id").distinct().join(sports, "asset_id")
        .groupBy("user_id").agg(F.array_sort(F.collect_set("sport_name")).alias("sports"))
    )
    tastes = users.groupBy("sports").agg(F.count(F.lit(1)).alias("users"))
    first = tastes.select("sports", "users", F.explode("sports").alias("sport_a"))
    viewers = first.groupBy("sport_a").agg(F.sum("users").alias("viewers_a"))
    later = F.filter("sports", lambda sport: sport > F.col("sport_a"))
    shared = first.select("sport_a", "users", F.explode(later).alias("sport_b")).groupBy("sport_a", "sport_b").agg(
        F.sum("users").alias("shared_viewers"))
    either = F.col("viewers_a") + F.col("viewers_b") - F.col("shared_viewers")
    return (
        shared.join(viewers, "sport_a")
        .join(viewers.select(F.col("sport_a").alias("sport_b"), F.col("viewers_a").alias("viewers_b")), "sport_b")
        .select("sport_a", "sport_b", "viewers_a", "viewers_b", "shared_viewers",
                ratio_half_up(F.col("shared_viewers"), either, 4).cast("decimal(5,4)").alias("overlap"))
    )


def viewing_streaks(staged: DataFrame) -> DataFrame:
    """Each user's longest run of consecutive days with viewing, with their days and runs in all.

    Of equally long runs the earliest counts.  A user is reduced to the set of their days,
    at most one for each day of the calendar however much they watch, and each set is looked
    at on its own; so a task sorts no more than one row per user.
    """
    users = _identified(staged).groupBy("user_id").agg(F.array_sort(F.collect_set("streaming_date")).alias("days"))
    # Where runs begin: the day before is not among the days.
    begins = F.filter(
        F.sequence(F.lit(0), F.size("days") - 1),
        lambda i: (i == 0) | (F.get("days", i - 1) < F.date_sub(F.get("days", i), 1)))
    runs = users.withColumn("begins", begins)
    lengths = F.transform("begins", lambda begin, run: F.coalesce(F.get("begins", run + 1), F.size("days")) - begin)
    longest = runs.withColumn("lengths", lengths).withColumn("longest", F.array_max("lengths"))
    first_longest = F.get("begins", (F.array_position("lengths", F.col("longest")) - 1).cast("int"))
    return longest.select(
        "user_id", F.size("days").cast("long").alias("active_days"), F.size("begins").cast("long").alias("streaks"),
        F.col("longest").alias("longest_streak"), F.get("days", first_longest).alias("streak_start"))
