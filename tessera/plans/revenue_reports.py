"""Revenue reports over the stored restaurant model.

Net revenue of one joined order and payment is ``(food_bill + alcohol_bill) *
(1 - discount)``, exact and not rounded per row.  A visit with several orders or
payments contributes once per joined row, as the relational joins define it.
"""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.measures import mean_half_up, net_amount
from tessera.plans.restaurant import RestaurantModel


def _net(model: RestaurantModel, how: str) -> DataFrame:
    """Visits joined to their orders and payments (``how`` = 'inner' or 'left'), with net."""
    orders = model.order.select("order_id", "visit_id", "food_bill", "alcohol_bill")
    payments = model.payment.select("order_id", "discount")
    return (
        model.visit.select("visit_id", "rest_id", "cust_id", "visit_date", "party_size")
        .join(orders, "visit_id", how)
        .join(payments, "order_id", how)
        .withColumn("net", net_amount(F.col("food_bill"), F.col("alcohol_bill"), F.col("discount")))
    )


def restaurant_summary(model: RestaurantModel) -> DataFrame:
    """Per restaurant: visits, distinct customers, distinct loyalty customers, net spent.

    Restaurants without visits are kept with 0, 0, 0 and a null total.  Customers are
    counted from distinct (restaurant, customer) pairs of identified visits, reduced
    in each task before the shuffle, so anonymous visits (a null customer) never
    meet the customer join and no restaurant's visits gather in one task.
    """
    amounts = _net(model, "left").groupBy("rest_id").agg(
        F.count_distinct("visit_id").alias("total_visits"),
        F.round(F.sum("net"), 2).cast("decimal(38,2)").alias("total_spent"),
    )
    pairs = model.visit.filter(F.col("cust_id").isNotNull()).select("rest_id", "cust_id").distinct()
    customers = (
        pairs.join(model.customer.select("cust_id", "loyalty_member"), "cust_id", "left")
        .groupBy("rest_id")
        .agg(
            F.count(F.lit(1)).alias("unique_customers"),
            F.count_if(F.coalesce(F.col("loyalty_member"), F.lit(False))).alias("loyalty_members"),
        )
    )
    return (
        model.restaurant.select("rest_id", F.col("rest_name").alias("restaurant"))
        .join(amounts, "rest_id", "left")
        .join(customers, "rest_id", "left")
        .select(
            "restaurant",
            F.coalesce("total_visits", F.lit(0)).cast("long").alias("total_visits"),
            F.coalesce("unique_customers", F.lit(0)).cast("long").alias("unique_customers"),
            F.coalesce("loyalty_members", F.lit(0)).cast("long").alias("loyalty_members"),
            "total_spent",
        )
        .orderBy("restaurant")
    )


def growth_by_restaurant(before: RestaurantModel, after: RestaurantModel) -> DataFrame:
    """Per restaurant of ``after``: its visits in ``before``, those added since, all of them, and net spent."""
    held = before.visit.groupBy("rest_id").agg(F.count(F.lit(1)).alias("visits_before"))
    amounts = _net(after, "left").groupBy("rest_id").agg(
        F.count_distinct("visit_id").alias("total_visits"),
        F.round(F.sum("net"), 2).cast("decimal(38,2)").alias("total_spent"))
    earlier = F.coalesce("visits_before", F.lit(0)).cast("long")
    total = F.coalesce("total_visits", F.lit(0)).cast("long")
    return (
        after.restaurant.select("rest_id", F.col("rest_name").alias("restaurant"))
        .join(held, "rest_id", "left").join(amounts, "rest_id", "left")
        .select(F.col("rest_id").cast("long").alias("rest_id"), "restaurant", earlier.alias("visits_before"),
                (total - earlier).alias("visits_added"), total.alias("total_visits"), "total_spent")
    )


def latest_visit_years(model: RestaurantModel, n: int = 2) -> list[int]:
    """The ``n`` largest distinct years of non-null visit dates (a tiny aggregate)."""
    rows = (
        model.visit.filter(F.col("visit_date").isNotNull())
        .select(F.year("visit_date").alias("y"))
        .distinct()
        .orderBy(F.col("y").desc())
        .limit(n)
        .collect()
    )
    return [r.y for r in rows]


def recent_sales(model: RestaurantModel, years: int = 2) -> DataFrame:
    """Per restaurant over the latest ``years`` data years: revenue, mean net, mean party size."""
    latest = latest_visit_years(model, years)
    rows = _net(model, "left")
    if latest:
        rows = rows.filter(F.year("visit_date").isin(latest))
    per_rest = rows.groupBy("rest_id").agg(
        F.round(F.sum("net"), 2).cast("decimal(38,2)").alias("total_revenue"),
        mean_half_up(F.sum("net"), F.count("net"), 4).alias("avg_per_party"),
        mean_half_up(F.sum("party_size"), F.count("party_size"), 0).alias("avg_party_size"),
    )
    return (
        model.restaurant.select("rest_id", F.col("rest_name").alias("restaurant"))
        .join(per_rest, "rest_id")
        .select("restaurant", "total_revenue", "avg_per_party", "avg_party_size")
        .orderBy("restaurant")
    )


def state_revenue_by_year(model: RestaurantModel) -> DataFrame:
    """Unrounded net revenue and distinct visits per (restaurant state, visit year), all states at once."""
    return _state_year(model, None)


def _state_year(model: RestaurantModel, state: str | None) -> DataFrame:
    states = model.restaurant.select("rest_id", "state")
    if state is not None:
        states = states.filter(F.col("state") == F.lit(state))
    visits = model.visit.filter(F.col("visit_date").isNotNull())
    if state is not None:
        # Only the state's visits meet their orders and payments.
        visits = visits.join(states.select("rest_id"), "rest_id", "left_semi")
    rows = _net(replace(model, visit=visits), "inner").join(states, "rest_id")
    return (
        rows.groupBy("state", F.year("visit_date").cast("int").alias("year"))
        .agg(
            F.sum("net").cast("decimal(38,4)").alias("total_revenue"),
            F.count_distinct("visit_id").alias("visits"),
        )
        .orderBy("state", "year")
    )


def state_revenue_trend(model: RestaurantModel, state: str = "FL") -> DataFrame:
    """Unrounded net revenue per visit year for restaurants in one state."""
    return _state_year(model, state).select("year", "total_revenue").orderBy("year")


def label_state_revenue(model: RestaurantModel, state: str = "FL") -> DataFrame:
    """Each year's revenue in one state as a chart label: whole dollars, rounded half-up, such as $1,234,568."""
    dollars = F.format_number(F.round("total_revenue", 0).cast("decimal(38,0)"), 0)
    return state_revenue_trend(model, state).select("year", F.concat(F.lit("$"), dollars).alias("label"))


def revenue_by_meal_and_payment(model: RestaurantModel) -> DataFrame:
    """Per visit year, meal and payment method: visits, net revenue and mean tip.

    Visits with an order and a payment and a known date count; the meal and method
    names come from the lookup tables (codes without a name keep a null name).
    """
    rows = (
        model.visit.select("visit_id", "visit_date")
        .filter(F.col("visit_date").isNotNull())
        .join(model.order.select("order_id", "visit_id", "meal_type", "food_bill", "alcohol_bill"), "visit_id")
        .join(model.payment.select("order_id", "method_id", "tip", "discount"), "order_id")
        .withColumn("net", net_amount(F.col("food_bill"), F.col("alcohol_bill"), F.col("discount")))
    )
    per_cell = rows.groupBy(F.year("visit_date").cast("int").alias("year"), "meal_type", "method_id").agg(
        F.count_distinct("visit_id").alias("visits"),
        F.round(F.sum("net"), 2).cast("decimal(38,2)").alias("total_revenue"),
        mean_half_up(F.sum("tip"), F.count("tip"), 2).alias("avg_tip"),
    )
    return (
        per_cell.join(model.meal, "meal_type", "left")
        .join(model.payment_type, "method_id", "left")
        .select("year", "meal_name", "method_name", "visits", "total_revenue", "avg_tip")
        .orderBy("year", "meal_name", "method_name")
    )


def server_workload(model: RestaurantModel) -> DataFrame:
    """Per server: visits served, distinct restaurants and customers, and their net revenue.

    Visits without a server never meet the server table: they are dropped before the
    aggregation, which runs per server id before the (small) server table is joined.
    Restaurants and customers are counted from distinct pairs, not from the joined rows.
    """
    def distinct_per_server(column: str, name: str) -> DataFrame:
        pairs = served.filter(F.col(column).isNotNull()).select("server_id", column).distinct()
        return pairs.groupBy("server_id").agg(F.count(F.lit(1)).alias(name))

    served = model.visit.filter(F.col("server_id").isNotNull()).select("visit_id", "server_id", "rest_id", "cust_id")
    amounts = (
        served.join(model.order.select("order_id", "visit_id", "food_bill", "alcohol_bill"), "visit_id", "left")
        .join(model.payment.select("order_id", "discount"), "order_id", "left")
        .withColumn("net", net_amount(F.col("food_bill"), F.col("alcohol_bill"), F.col("discount")))
    )
    per_server = amounts.groupBy("server_id").agg(
        F.count_distinct("visit_id").alias("visits"),
        F.round(F.sum("net"), 2).cast("decimal(38,2)").alias("total_revenue"),
    )
    return (
        model.server.select("server_id", "server_name")
        .join(per_server, "server_id", "left")
        .join(distinct_per_server("rest_id", "restaurants"), "server_id", "left")
        .join(distinct_per_server("cust_id", "customers"), "server_id", "left")
        .select(
            "server_id", "server_name",
            F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
            F.coalesce("restaurants", F.lit(0)).cast("long").alias("restaurants"),
            F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
            "total_revenue",
        )
        .orderBy("server_id")
    )


def loyalty_revenue_split(model: RestaurantModel) -> DataFrame:
    """Per restaurant and visit year: visits and net revenue of three customer segments.

    The segments are ``loyalty`` (a customer who is a loyalty member), ``other`` (any
    other identified customer) and ``anonymous`` (no customer).  Dated visits count,
    with or without an order or payment.  Net is summed per visit first (visits and
    orders share their bucketing key), then per (restaurant, year, customer), so the
    customer join sees at most one row per customer and restaurant-year, and the
    anonymous visits collapse to one row per restaurant-year before any join.
    """
    per_visit = (
        model.visit.filter(F.col("visit_date").isNotNull())
        .select("visit_id", "rest_id", "cust_id", F.year("visit_date").cast("int").alias("year"))
        .join(model.order.select("order_id", "visit_id", "food_bill", "alcohol_bill"), "visit_id", "left")
        .join(model.payment.select("order_id", "discount"), "order_id", "left")
        .withColumn("net", net_amount(F.col("food_bill"), F.col("alcohol_bill"), F.col("discount")))
        .groupBy("visit_id", "rest_id", "cust_id", "year")
        .agg(F.sum("net").alias("net"))
    )
    per_customer = per_visit.groupBy("rest_id", "year", "cust_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("net").alias("net")
    )
    segment = (
        F.when(F.col("cust_id").isNull(), F.lit("anonymous"))
        .when(F.coalesce(F.col("loyalty_member"), F.lit(False)), F.lit("loyalty"))
        .otherwise(F.lit("other"))
    )
    per_segment = (
        per_customer.join(model.customer.select("cust_id", "loyalty_member"), "cust_id", "left")
        .groupBy("rest_id", "year", segment.alias("segment"))
        .agg(
            F.sum("visits").cast("long").alias("visits"),
            F.round(F.sum("net"), 2).cast("decimal(38,2)").alias("total_revenue"),
        )
    )
    return (
        model.restaurant.select("rest_id", F.col("rest_name").alias("restaurant"))
        .join(per_segment, "rest_id")
        .select("restaurant", "year", "segment", "visits", "total_revenue")
        .orderBy("restaurant", "year", "segment")
    )


def wait_time_by_weekday(model: RestaurantModel) -> DataFrame:
    """Per restaurant and weekday of the visit: visits, mean wait minutes, mean party size.

    The service-speed view of the model.  Dated visits count; each mean skips nulls
    and is rounded half-up to 2 places.  Visits are reduced per restaurant key and
    weekday (partial aggregation, so a busy restaurant never gathers in one task)
    before the restaurant table is joined.  Weekdays are numbered 1 (Monday) to 7.
    """
    dated = model.visit.filter(F.col("visit_date").isNotNull())
    per_day = dated.groupBy(
        "rest_id",
        (F.weekday("visit_date") + 1).cast("int").alias("weekday_no"),
        F.date_format("visit_date", "EEEE").alias("weekday"),
    ).agg(
        F.count(F.lit(1)).alias("visits"),
        mean_half_up(F.sum("wait_time"), F.count("wait_time"), 0).alias("avg_wait_minutes"),
        mean_half_up(F.sum("party_size"), F.count("party_size"), 0).alias("avg_party_size"),
    )
    return (
        model.restaurant.select("rest_id", F.col("rest_name").alias("restaurant"))
        .join(per_day, "rest_id")
        .select("restaurant", "weekday_no", "weekday", "visits", "avg_wait_minutes", "avg_party_size")
        .orderBy("restaurant", "weekday_no")
    )


def server_tenure_revenue(model: RestaurantModel) -> DataFrame:
    """Per server: years from hire to the last visit served, visits per active month, net revenue per visit.

    Tenure is negative when the last visit precedes the hire.  Figures without anything
    to divide are null.
    """
    served = model.visit.filter(F.col("server_id").isNotNull()).select("visit_id", "server_id", "visit_date")
    # The set of months is as small as the calendar, however many visits a server has.
    visits = served.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("_visits"), F.count("visit_date").alias("_dated"), F.max("visit_date").alias("_last"),
        F.size(F.collect_set(F.trunc("visit_date", "month"))).alias("_months"))
    revenue = (
        served.join(model.order.select("order_id", "visit_id", "food_bill", "alcohol_bill"), "visit_id")
        .join(model.payment.select("order_id", "discount"), "order_id")
        .groupBy("server_id")
        .agg(F.sum(net_amount(F.col("food_bill"), F.col("alcohol_bill"), F.col("discount"))).alias("_net"))
    )
    days = F.date_diff("_last", "work_start")
    return (
        model.server.select("server_id", "server_name", "work_start")
        .join(visits, "server_id", "left").join(revenue, "server_id", "left")
        .select(
            "server_id", "server_name", F.coalesce("_visits", F.lit(0)).cast("long").alias("visits"),
            mean_half_up(days, F.lit(Decimal("365.25")), 2).alias("tenure_years"),
            mean_half_up(F.col("_dated"), F.col("_months"), 0).alias("visits_per_active_month"),
            mean_half_up(F.col("_net"), F.col("_visits"), 4).alias("net_per_visit"),
        )
    )
