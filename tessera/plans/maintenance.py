"""Referential maintenance of the restaurant model as bulk table rewrites.

Parquet tables have no row-level delete or update, so each job computes the new
state of every affected table with semi and anti joins against the affected keys
and returns it with a per-table report; the caller writes the new state as a new
version of the tables.  The foreign-key actions follow the model's declarations:
restaurants cascade to bridge rows, visits, orders and payments; removing a customer
sets the visits' customer key to null; a meal or payment code in use cannot be
removed; a changed parent key is carried into every child column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import left_join_spread, shuffled_apart
from tessera.plans.restaurant import RestaurantModel

# The unique column of each table that can carry a null foreign key.
ROW_KEY = {
    "restaurant": "rest_id", "server": "server_id", "customer": "cust_id", "visit": "visit_id",
    "order": "order_id", "payment": "pay_id", "meal": "meal_type", "payment_type": "method_id",
    "restaurant_server": None,
}


@dataclass
class Rewrite:
    """A report and the new state of each rewritten table."""

    report: DataFrame
    tables: dict[str, DataFrame]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def _keys(spark: SparkSession, ids: Iterable[int] | DataFrame, name: str) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("long").alias(name)).distinct()
    return spark.createDataFrame([(int(i),) for i in ids], f"{name} long").distinct()


def unmatched_restaurants(model: RestaurantModel) -> DataFrame:
    """Restaurants matched to no list entry (defaulted to city 'Unknown', state 'XX')."""
    return model.restaurant.filter((F.col("city") == "Unknown") & (F.col("state") == "XX")).select("rest_id")


def delete_restaurants_cascade(
    spark: SparkSession, model: RestaurantModel, rest_ids: Iterable[int] | DataFrame | None = None
) -> Rewrite:
    """Remove restaurants with their bridge rows, visits, those visits' orders and their payments."""
    ids = _keys(spark, unmatched_restaurants(model) if rest_ids is None else rest_ids, "rest_id")
    gone_visits = model.visit.join(ids, "rest_id", "left_semi").select("visit_id")
    gone_orders = model.order.join(gone_visits, "visit_id", "left_semi").select("order_id")
    new = {
        "restaurant": model.restaurant.join(ids, "rest_id", "left_anti"),
        "restaurant_server": model.restaurant_server.join(ids, "rest_id", "left_anti"),
        "visit": model.visit.join(ids, "rest_id", "left_anti"),
        "order": model.order.join(gone_visits, "visit_id", "left_anti"),
        "payment": model.payment.join(gone_orders, "order_id", "left_anti"),
    }
    report = _union([
        _count(getattr(model, t), "_before").select(
            F.lit(t).alias("table_name"), "_before"
        ).join(_count(new[t], "remaining_rows").select(F.lit(t).alias("table_name"), "remaining_rows"), "table_name")
        for t in new
    ]).select(
        "table_name", (F.col("_before") - F.col("remaining_rows")).alias("removed_rows"), "remaining_rows"
    )
    return Rewrite(report, new)


def anonymous_customers(model: RestaurantModel) -> DataFrame:
    """Customers without a name, phone or email."""
    c = F.col
    return model.customer.filter(c("cust_name").isNull() & c("cust_phone").isNull() & c("cust_email").isNull()).select(
        "cust_id"
    )


def delete_customers_set_null(
    spark: SparkSession, model: RestaurantModel, cust_ids: Iterable[int] | DataFrame | None = None
) -> Rewrite:
    """Remove customers; their visits stay, with a null customer key."""
    ids = _keys(spark, anonymous_customers(model) if cust_ids is None else cust_ids, "cust_id")
    marked = ids.withColumn("_removed", F.lit(True))
    visits = left_join_spread(model.visit, marked, "cust_id", "visit_id")
    new_visits = visits.withColumn(
        "cust_id", F.when(F.col("_removed").isNull(), F.col("cust_id")).cast("long")
    ).select(*model.visit.columns)
    new_customers = model.customer.join(ids, "cust_id", "left_anti")
    customer_report = model.customer.agg(
        F.count(F.lit(1)).alias("_before")
    ).select(F.lit("customer").alias("table_name"), "_before")
    after = _count(new_customers, "remaining_rows").select(F.lit("customer").alias("table_name"), "remaining_rows")
    customer_row = customer_report.join(after, "table_name").select(
        "table_name", (F.col("_before") - F.col("remaining_rows")).alias("removed_rows"),
        F.lit(0).cast("long").alias("updated_rows"), "remaining_rows",
    )
    visit_row = visits.agg(
        F.count_if(F.col("_removed").isNotNull()).alias("updated_rows"), F.count(F.lit(1)).alias("remaining_rows")
    ).select(F.lit("visit").alias("table_name"), F.lit(0).cast("long").alias("removed_rows"), "updated_rows",
             "remaining_rows")
    return Rewrite(customer_row.unionByName(visit_row), {"customer": new_customers, "visit": new_visits})


def merge_duplicate_customers(model: RestaurantModel) -> Rewrite:
    """Merge customers with the same phone and email into the one with the lowest id and move their visits.

    The kept customer becomes a loyalty member when any merged one is.  Customers without
    a phone or an email stay as they are.  The report has one row per removed customer.
    """
    contact = ["cust_phone", "cust_email"]
    known = model.customer.dropna(subset=contact)
    shared = known.groupBy(*contact).agg(
        F.min("cust_id").alias("kept_cust_id"), F.max("loyalty_member").alias("_any_loyal"), F.count(F.lit(1)).alias("_rows")
    ).filter("_rows > 1")
    merged = known.join(shuffled_apart(shared, *contact), contact).select(
        "cust_id", "kept_cust_id",
        F.when(F.col("_any_loyal"), True).otherwise(F.col("loyalty_member")).alias("_loyal"))
    moved = merged.filter("cust_id <> kept_cust_id").select("cust_id", "kept_cust_id")
    kept = merged.filter("cust_id = kept_cust_id").select("cust_id", "_loyal")

    customers = (
        model.customer.join(moved, "cust_id", "left_anti").join(kept.withColumn("_merged", F.lit(True)), "cust_id", "left")
        .withColumn("loyalty_member", F.when(F.col("_merged"), F.col("_loyal")).otherwise(F.col("loyalty_member")))
        .select(*model.customer.columns)
    )
    visits = left_join_spread(model.visit, moved, "cust_id", "visit_id").withColumn(
        "cust_id", F.coalesce("kept_cust_id", "cust_id")).select(*model.visit.columns)
    held = model.visit.groupBy("cust_id").agg(F.count(F.lit(1)).alias("_visits"))
    report = (
        moved.join(held, "cust_id", "left")
        .join(kept.select(F.col("cust_id").alias("kept_cust_id"), F.col("_loyal").alias("loyalty_member")), "kept_cust_id")
        .select("cust_id", "kept_cust_id", F.coalesce("_visits", F.lit(0)).cast("long").alias("visits_moved"), "loyalty_member")
    )
    return Rewrite(report, {"customer": customers, "visit": visits})


# Lookup tables, their key, and the child column that refers to them.
LOOKUPS = {
    "meal": ("meal_type", "order", "meal_type"),
    "payment_type": ("method_id", "payment", "method_id"),
}


def delete_lookup_restrict(
    spark: SparkSession, model: RestaurantModel, codes: dict[str, Iterable[int]] | None = None
) -> Rewrite:
    """Remove lookup codes that no order or payment uses; codes in use stay."""
    frames = []
    new = {}
    for lookup, (key, child, column) in LOOKUPS.items():
        table = getattr(model, lookup)
        wanted = (
            table.select(F.col(key).cast("int").alias("code"))
            if codes is None
            else spark.createDataFrame([(int(x),) for x in codes.get(lookup, [])], "code int")
        ).distinct()
        usage = getattr(model, child).groupBy(F.col(column).alias("code")).agg(F.count(F.lit(1)).alias("_uses"))
        present = table.select(F.col(key).alias("code")).distinct().withColumn("_exists", F.lit(True))
        decided = (
            wanted.join(usage, "code", "left")
            .join(present, "code", "left")
            .select(
                F.lit(lookup).alias("lookup"),
                F.col("code").cast("int"),
                F.coalesce("_uses", F.lit(0)).cast("long").alias("blocking_rows"),
                ((F.coalesce("_uses", F.lit(0)) == 0) & F.coalesce("_exists", F.lit(False))).alias("removed"),
            )
        )
        frames.append(decided)
        removed = decided.filter("removed").select(F.col("code").alias(key))
        new[lookup] = table.join(removed, key, "left_anti")
    return Rewrite(_union(frames), new)


# Parent key of each table, and the child columns that refer to it.
REFERENCED_BY = {
    "restaurant": ("rest_id", (("restaurant_server", "rest_id"), ("visit", "rest_id"))),
    "server": ("server_id", (("restaurant_server", "server_id"), ("visit", "server_id"))),
    "customer": ("cust_id", (("visit", "cust_id"),)),
    "visit": ("visit_id", (("order", "visit_id"),)),
    "order": ("order_id", (("payment", "order_id"),)),
    "meal": ("meal_type", (("order", "meal_type"),)),
    "payment_type": ("method_id", (("payment", "method_id"),)),
}


def mapping_is_valid(model: RestaurantModel, parent: str, mapping: DataFrame) -> bool:
    """A key map is usable when it is one-to-one and no new key equals a key that stays.

    Decided by one small aggregate over the map and the parent keys.
    """
    key = REFERENCED_BY[parent][0]
    changes = mapping.filter(F.col("old_key") != F.col("new_key"))
    olds = mapping.groupBy("old_key").agg(F.count_distinct("new_key").alias("_n"))
    news = mapping.groupBy("new_key").agg(F.count_distinct("old_key").alias("_n"))
    kept = getattr(model, parent).select(F.col(key).alias("new_key")).join(
        changes.select(F.col("old_key").alias("new_key")), "new_key", "left_anti"
    )
    clashes = changes.select("new_key").join(kept, "new_key", "left_semi")
    verdict = _union([
        olds.agg(F.count_if(F.col("_n") > 1).alias("bad")),
        news.agg(F.count_if(F.col("_n") > 1).alias("bad")),
        clashes.agg(F.count(F.lit(1)).alias("bad")),
    ]).agg(F.sum("bad").alias("bad"))
    return verdict.first()["bad"] == 0


def update_keys_cascade(
    spark: SparkSession, model: RestaurantModel, parent: str = "restaurant", mapping: DataFrame | None = None
) -> Rewrite:
    """Change parent keys and carry the new keys into every child column that refers to them.

    ``mapping`` has columns ``old_key`` and ``new_key``; by default every restaurant id
    maps to itself plus 1000.  A map that is not one-to-one, or whose new keys equal
    keys that stay, is refused: nothing changes and every count is 0.
    """
    key, children = REFERENCED_BY[parent]
    if mapping is None:
        mapping = getattr(model, parent).select(
            F.col(key).alias("old_key"), (F.col(key) + 1000).alias("new_key")
        )
    mapping = mapping.select(F.col("old_key").cast("long"), F.col("new_key").cast("long")).distinct()
    valid = mapping_is_valid(model, parent, mapping)
    targets = [(parent, key)] + list(children)
    new: dict[str, DataFrame] = {}
    frames = []
    for table, column in targets:
        base = new.get(table, getattr(model, table))
        m = mapping.select(F.col("old_key").alias(column), F.col("new_key").alias("_new"))
        unique = ROW_KEY[table]
        joined = base.join(m, column, "left") if unique is None else left_join_spread(base, m, column, unique)
        changed = F.col("_new").isNotNull() & (F.col("_new") != F.col(column))
        counted = joined.agg(F.count_if(changed).alias("updated_rows"))
        frames.append(counted.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            (F.col("updated_rows") if valid else F.lit(0)).cast("long").alias("updated_rows"),
        ))
        if valid:
            cast_type = dict(base.dtypes)[column]
            new[table] = joined.withColumn(column, F.coalesce("_new", column).cast(cast_type)).select(*base.columns)
    return Rewrite(_union(frames), new)
