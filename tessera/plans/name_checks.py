"""Names that are written in unexpected ways: as patterns, or with a misspelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import cleaning as cl
from tessera.operators.relational import substring_pairs
from tessera.operators.similar_text import near_pairs, pattern_pairs
from tessera.plans.restaurant import RestaurantModel, match_restaurant_names

NO_SERVER = "N/A"


def audit_name_patterns(extract: DataFrame, master: DataFrame) -> DataFrame:
    """List entries that hold each export name as plain text and as a regular expression.

    Both ways look anywhere in an entry's name and ignore case.  ``differs`` marks names for
    which they disagree, such as ``A+B``, where the sign repeats a letter.
    """
    names = extract.select(F.col("Restaurant").alias("rest_name")).distinct().filter("rest_name IS NOT NULL")
    entries = F.array_sort(F.collect_set("entry_no"))
    literal = substring_pairs(master, "rname", "entry_no").groupBy(F.col("substring").alias("_lower")).agg(entries.alias("_literal"))
    found = pattern_pairs(names.select(F.col("rest_name").alias("pattern")), master.select(F.col("rname").alias("text")))
    pattern = found.join(master.select(F.col("rname").alias("text"), "entry_no"), "text").groupBy(
        F.col("pattern").alias("rest_name")).agg(entries.alias("_pattern"))
    none = F.array().cast("array<int>")
    return (
        names.withColumn("_lower", F.lower("rest_name")).join(literal, "_lower", "left").join(pattern, "rest_name", "left")
        .select("rest_name", F.coalesce("_literal", none).alias("literal_entries"), F.coalesce("_pattern", none).alias("pattern_entries"))
        .withColumn("differs", F.col("literal_entries") != F.col("pattern_entries"))
    )


def _uses(rows: DataFrame, column: str, kind: str) -> DataFrame:
    return rows.filter(F.col(column).isNotNull()).groupBy(F.lit(kind).alias("kind"), F.col(column).alias("name")).agg(
        F.count(F.lit(1)).alias("uses"))


def _stored(rows: DataFrame, column: str, kind: str) -> DataFrame:
    return rows.select(F.lit(kind).alias("kind"), F.col(column).alias("known_name")).filter("known_name IS NOT NULL").distinct()


def suggest_known_names(extract: DataFrame, master: DataFrame, requests: DataFrame, model: RestaurantModel, most: int = 2) -> DataFrame:
    """Known names that unknown ones may stand for, by up to ``most`` edited characters.

    Kind ``list`` holds export names that match no entry of the restaurant list; ``restaurant``
    and ``server`` hold requested names that the model doesn't have.  Case and blanks at the
    ends don't count as edits.  A name without a suggestion has an empty list.
    """
    unmatched = match_restaurant_names(extract, master).filter("match_kind = 'none' AND rest_name IS NOT NULL")
    known = _stored(master, "rname", "list").unionByName(_stored(model.restaurant, "rest_name", "restaurant")).unionByName(
        _stored(model.server, "server_name", "server"))
    asked = _uses(requests, "rest_name", "restaurant").unionByName(
        _uses(requests.filter(F.col("server_name") != NO_SERVER), "server_name", "server"))
    stored = known.select("kind", F.lower("known_name").alias("_lower")).distinct()
    names = unmatched.select(F.lit("list").alias("kind"), F.col("rest_name").alias("name"), F.col("line_count").alias("uses")).unionByName(
        asked.withColumn("_lower", F.lower("name")).join(stored, ["kind", "_lower"], "left_anti").drop("_lower"))
    names = names.withColumn("text", cl.normalized_name("name"))
    known = known.withColumn("known_text", cl.normalized_name("known_name"))
    near = near_pairs(names, known, ["kind"], most).join(known, ["kind", "known_text"]).groupBy("kind", "text").agg(
        F.min("distance").alias("distance"), F.array_sort(F.collect_set("known_name")).alias("known_names"))
    return names.join(near, ["kind", "text"], "left").select(
        "kind", "name", "uses", "distance", F.coalesce("known_names", F.array().cast("array<string>")).alias("known_names"))
