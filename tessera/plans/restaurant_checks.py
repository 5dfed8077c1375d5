"""Data-quality jobs for the restaurant model.

The model's declared constraints (not-null columns, keys, row rules, length limits,
references) are checked as table scans that report counts or list the failing
rows, since Parquet tables enforce none of them.  Each check returns a small frame
with a ``passed`` flag; a failure is reported, never raised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import cleaning as cl
from tessera.operators.keys import assign_keys, value_bucket
from tessera.operators.relational import count_orphans
from tessera.plans.restaurant import RestaurantModel
from tessera.plans.star_checks import duplicate_key_count

# Columns each table declares not null.
NOT_NULL = {
    "restaurant": ("rest_name", "city", "state", "has_service"),
    "server": ("server_name", "work_start", "hourly_rate"),
    "restaurant_server": ("rest_id", "server_id"),
    "customer": ("loyalty_member",),
    "visit": ("rest_id", "visit_date", "party_size"),
    "meal": ("meal_name",),
    "order": ("visit_id", "meal_type", "ordered_alcohol", "food_bill", "alcohol_bill"),
    "payment_type": ("method_name",),
    "payment": ("order_id", "method_id", "tip", "discount"),
}

# Primary and unique keys of each table.
KEYS = (
    ("restaurant", ("rest_id",)),
    ("restaurant", ("rest_name",)),
    ("server", ("server_id",)),
    ("restaurant_server", ("rest_id", "server_id")),
    ("customer", ("cust_id",)),
    ("customer", ("cust_phone", "cust_email")),
    ("visit", ("visit_id",)),
    ("meal", ("meal_type",)),
    ("meal", ("meal_name",)),
    ("order", ("order_id",)),
    ("payment_type", ("method_id",)),
    ("payment_type", ("method_name",)),
    ("payment", ("pay_id",)),
)

# Declared references: (child table, column, parent table, parent key).
REFERENCES = (
    ("restaurant_server", "rest_id", "restaurant", "rest_id"),
    ("restaurant_server", "server_id", "server", "server_id"),
    ("visit", "rest_id", "restaurant", "rest_id"),
    ("visit", "server_id", "server", "server_id"),
    ("visit", "cust_id", "customer", "cust_id"),
    ("order", "visit_id", "visit", "visit_id"),
    ("order", "meal_type", "meal", "meal_type"),
    ("payment", "order_id", "order", "order_id"),
    ("payment", "method_id", "payment_type", "method_id"),
)

# Character limits of text columns.
LENGTH_LIMITS = {
    "restaurant": (("rest_name", 100), ("city", 50), ("state", 2)),
    "server": (("server_name", 100), ("tin", 11)),
    "customer": (("cust_name", 100), ("cust_phone", 20), ("cust_email", 100)),
    "visit": (("gender", 50),),
}


def row_rules(table: str) -> list[tuple[str, Column]]:
    """Each declared row rule of ``table`` as (name, predicate that holds for a valid row).

    A predicate that evaluates to null (a null value) passes.
    """
    c = F.col
    rules = {
        "server": [
            ("hourly_rate_nonnegative", c("hourly_rate") >= 0),
            ("work_end_after_start", c("work_end").isNull() | (c("work_end") >= c("work_start"))),
        ],
        "visit": [
            ("gender_domain", c("gender").isin(*cl.GENDER_DOMAIN)),
            ("party_size_positive", c("party_size") > 0),
            ("wait_time_nonnegative", c("wait_time") >= 0),
        ],
        "order": [
            ("food_bill_nonnegative", c("food_bill") >= 0),
            ("alcohol_bill_nonnegative", c("alcohol_bill") >= 0),
        ],
        "payment": [
            ("tip_nonnegative", c("tip") >= 0),
            ("discount_fraction", c("discount").between(0, 1)),
        ],
    }.get(table, [])
    rules = list(rules)
    for col, limit in LENGTH_LIMITS.get(table, ()):
        rules.append((f"{col}_length", F.length(c(col)) <= limit))
    return rules


def _fails(rule: Column) -> Column:
    """True only when the rule evaluates to false (null passes)."""
    return F.coalesce(~rule, F.lit(False))


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _stack(counts: DataFrame, table: str, names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(f"`{n}`").alias(value_col)) for n in names])
    return counts.select(F.explode(pairs).alias("r")).select(F.lit(table).alias("table_name"), "r.*")


def check_not_null(model: RestaurantModel) -> DataFrame:
    """Nulls in every declared not-null column, one pass per table."""
    frames = []
    for table, cols in NOT_NULL.items():
        counts = getattr(model, table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(_stack(counts, table, cols, "column_name", "null_count"))
    return _union(frames).withColumn("passed", F.col("null_count") == 0)


def check_unique(model: RestaurantModel) -> DataFrame:
    """Duplicated primary and unique keys; keys with a null part never conflict."""
    return _union([duplicate_key_count(getattr(model, t), t, list(k)) for t, k in KEYS])


def check_row_rules(model: RestaurantModel) -> DataFrame:
    """Rows breaking each declared row rule or length limit, one pass per table."""
    frames = []
    for table in ("restaurant", "server", "customer", "visit", "order", "payment"):
        rules = row_rules(table)
        counts = getattr(model, table).agg(*[F.count_if(_fails(p)).alias(n) for n, p in rules])
        frames.append(_stack(counts, table, [n for n, _ in rules], "rule_name", "failed_rows"))
    return _union(frames).withColumn("passed", F.col("failed_rows") == 0)


def _failure_names(table: str) -> Column:
    """Array of the not-null and row-rule names a row of ``table`` breaks."""
    names = [F.when(F.col(c).isNull(), F.lit(f"{c}_not_null")) for c in NOT_NULL[table]]
    names += [F.when(_fails(p), F.lit(n)) for n, p in row_rules(table) if not n.endswith("_length")]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def visit_failures(model: RestaurantModel) -> DataFrame:
    """(visit_id, rule) for every rule a visit, its orders or its orders' payments break.

    A pair repeats when several orders or payments of one visit break the same rule.
    """
    visits = model.visit.select("visit_id", F.explode(_failure_names("visit")).alias("rule"))
    orders = model.order.select("visit_id", F.explode(_failure_names("order")).alias("rule"))
    payments = (
        model.payment.select("order_id", F.explode(_failure_names("payment")).alias("rule"))
        .join(model.order.select("order_id", "visit_id"), "order_id")
        .select("visit_id", "rule")
    )
    return visits.unionByName(orders).unionByName(payments).filter(F.col("visit_id").isNotNull())


def quarantine_invalid_visits(model: RestaurantModel) -> DataFrame:
    """Each visit with at least one broken rule and the sorted names of the rules it breaks.

    One shuffle on the visit key: each task collects a set of rule names per visit
    before the exchange, so a visit's set never holds more entries than there are
    rules, however many orders and payments repeat a failure.
    """
    return visit_failures(model).groupBy("visit_id").agg(F.array_sort(F.collect_set("rule")).alias("failed_rules"))


def split_valid_visits(model: RestaurantModel, rejected: DataFrame | None = None) -> dict[str, DataFrame]:
    """Valid visits, orders and payments, and the rejected visits with their rule names.

    ``rejected`` is the stored result of ``quarantine_invalid_visits`` when the caller
    has one; the three valid tables then read it instead of recomputing it.
    """
    if rejected is None:
        rejected = quarantine_invalid_visits(model)
    bad = rejected.select("visit_id")
    visits = model.visit.join(bad, "visit_id", "left_anti")
    orders = model.order.join(bad, "visit_id", "left_anti")
    payments = model.payment.join(orders.select("order_id"), "order_id", "left_semi")
    return {"visit": visits, "order": orders, "payment": payments, "rejected_visit": rejected}


def check_foreign_keys(model: RestaurantModel) -> DataFrame:
    """Child rows whose non-null key names no parent row, per declared reference."""
    frames = [
        count_orphans(getattr(model, child), col, getattr(model, parent), key).select(
            F.lit(f"{child}.{col}").alias("child"), F.lit(parent).alias("parent"), "orphan_rows",
            (F.col("orphan_rows") == 0).alias("passed"),
        )
        for child, col, parent, key in REFERENCES
    ]
    return _union(frames)


def _dependency(df: DataFrame, name: str, lhs: Sequence[str], rhs: Sequence[str]) -> DataFrame:
    usable = df
    for c in lhs:
        usable = usable.filter(~cl.is_blank(c) & (F.col(c) != "N/A"))
    per_det = usable.groupBy(*lhs).agg(F.count_distinct(F.struct(*rhs)).alias("_n"))
    return per_det.agg(
        F.count(F.lit(1)).alias("determinant_values"),
        F.count_if(F.col("_n") > 1).alias("violations"),
    ).select(F.lit(name).alias("dependency"), "determinant_values", "violations",
             (F.col("violations") == 0).alias("passed"))


EXPORT_FIELDS = (
    "Restaurant", "ServerEmpID", "ServerName", "ServerBirthDate", "StartDateHired", "EndDateHired", "HourlyRate",
    "ServerTIN", "CustomerName", "CustomerPhone", "CustomerEmail", "LoyaltyMember", "VisitDate", "VisitTime",
    "WaitTime", "PartySize", "Genders", "MealType", "orderedAlcohol", "FoodBill", "AlcoholBill", "PaymentMethod",
    "TipAmount", "DiscountApplied",
)


def check_functional_dependencies(extract: DataFrame, master: DataFrame) -> DataFrame:
    """The design's functional dependencies, tested on the raw texts."""
    visit_key = ("Restaurant", "VisitDate", "VisitTime", "ServerEmpID")
    deps = [
        (master, "restaurant", ("rname",), ("city", "state", "hasService")),
        (extract, "employee", ("ServerEmpID",),
         ("ServerName", "ServerBirthDate", "StartDateHired", "EndDateHired", "HourlyRate", "ServerTIN")),
        (extract, "phone_email", ("CustomerPhone", "CustomerEmail"), ("CustomerName", "LoyaltyMember")),
        (extract, "email", ("CustomerEmail",), ("CustomerName", "CustomerPhone", "LoyaltyMember")),
        (extract, "visit_key", visit_key, tuple(f for f in EXPORT_FIELDS if f not in visit_key)),
    ]
    return _union([_dependency(df, name, lhs, rhs) for df, name, lhs, rhs in deps])


def check_visit_cardinality(model: RestaurantModel) -> DataFrame:
    """Every visit has an order; every order has exactly one payment."""
    no_order = model.visit.select("visit_id").join(model.order.select("visit_id"), "visit_id", "left_anti").agg(
        F.count(F.lit(1)).alias("failing")
    )
    per_order = model.payment.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    wrong = (
        model.order.select("order_id")
        .join(per_order, "order_id", "left")
        .agg(F.count_if(F.coalesce(F.col("_n"), F.lit(0)) != 1).alias("failing"))
    )
    frames = [
        no_order.select(F.lit("visit_has_order").alias("rule_name"), "failing"),
        wrong.select(F.lit("order_has_one_payment").alias("rule_name"), "failing"),
    ]
    return _union(frames).withColumn("passed", F.col("failing") == 0)


def check_business_rules(model: RestaurantModel) -> DataFrame:
    """No alcohol ordered means no alcohol bill; every customer has an identifier."""
    alcohol = model.order.agg(
        F.count_if(~F.col("ordered_alcohol") & F.col("alcohol_bill").isNotNull() & (F.col("alcohol_bill") != 0))
        .alias("failed_rows")
    )
    anonymous = model.customer.agg(
        F.count_if(F.col("cust_name").isNull() & F.col("cust_phone").isNull() & F.col("cust_email").isNull())
        .alias("failed_rows")
    )
    frames = [
        alcohol.select(F.lit("no_alcohol_zero_bill").alias("rule_name"), "failed_rows"),
        anonymous.select(F.lit("customer_identified").alias("rule_name"), "failed_rows"),
    ]
    return _union(frames).withColumn("passed", F.col("failed_rows") == 0)


def duplicate_customer_contacts(model: RestaurantModel) -> DataFrame:
    """Phone and email pairs held by more than one customer row."""
    return (
        model.customer.filter(F.col("cust_phone").isNotNull() & F.col("cust_email").isNotNull())
        .groupBy("cust_phone", "cust_email")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.array_sort(F.collect_list("cust_id")).alias("cust_ids"),
            F.count_distinct("cust_name").alias("names"),
            (F.min("loyalty_member") != F.max("loyalty_member")).alias("loyalty_differs"),
        )
        .filter(F.col("customer_count") > 1)
    )


RECONCILE_TESTS = ("restaurants", "customers", "servers", "visits", "food", "alcohol", "tips", "combined")


def _stacked(agg: DataFrame, side: str, names: Sequence[str]) -> DataFrame:
    """A one-row aggregate turned into (side, check_name, value) rows."""
    pairs = F.array(
        *[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("decimal(38,18)").alias("value")) for n in names]
    )
    return agg.select(F.lit(side).alias("side"), F.explode(pairs).alias("r")).select("side", "r.*")


def reconcile_load(extract: DataFrame, model: RestaurantModel) -> DataFrame:
    """Four count tests and four amount tests of the loaded model against the export.

    Each side is computed as one-row aggregates (one pass over the export, one per
    target table), stacked into (side, check, value) rows and paired by a grouped
    pivot on the check name.  Source amounts are exact sums of the texts' numbers.
    """
    has_customer = ~(cl.is_blank("CustomerName") & cl.is_blank("CustomerPhone") & cl.is_blank("CustomerEmail"))
    has_server = ~cl.is_blank("ServerName") & (F.col("ServerName") != "N/A")
    e = extract.select(
        F.col("Restaurant"),
        F.when(has_customer, F.struct("CustomerName", "CustomerPhone", "CustomerEmail")).alias("_cust"),
        F.when(has_server & ~cl.is_blank("ServerEmpID"), F.col("ServerEmpID")).alias("_emp"),
        cl.exact_number("FoodBill").alias("_food"),
        cl.exact_number("AlcoholBill").alias("_alcohol"),
        cl.exact_number("TipAmount").alias("_tip"),
    )
    # A null restaurant text is a distinct name of its own, as the restaurant table holds it.
    source = e.agg(
        (F.count_distinct("Restaurant") + F.coalesce(F.max(F.col("Restaurant").isNull().cast("int")), F.lit(0)))
        .alias("restaurants"),
        F.count_distinct("_cust").alias("customers"),
        F.count_distinct("_emp").alias("servers"),
        F.count(F.lit(1)).alias("visits"),
        F.sum("_food").alias("food"),
        F.sum("_alcohol").alias("alcohol"),
        F.sum("_tip").alias("tips"),
    )
    rows = _union([
        _stacked(source, "source", RECONCILE_TESTS[:7]),
        _stacked(model.restaurant.agg(F.count(F.lit(1)).alias("restaurants")), "target", ["restaurants"]),
        _stacked(model.customer.agg(F.count(F.lit(1)).alias("customers")), "target", ["customers"]),
        _stacked(model.server.agg(F.count(F.lit(1)).alias("servers")), "target", ["servers"]),
        _stacked(model.visit.agg(F.count(F.lit(1)).alias("visits")), "target", ["visits"]),
        _stacked(model.order.agg(F.sum("food_bill").alias("food"), F.sum("alcohol_bill").alias("alcohol")),
                 "target", ["food", "alcohol"]),
        _stacked(model.payment.agg(F.sum("tip").alias("tips")), "target", ["tips"]),
    ])
    # Each amount row also counts toward "combined" (a missing amount as zero), so the
    # sides are aggregated in one pass: every other check has one row per side.
    amounts = ("food", "alcohol", "tips")
    tagged = rows.select(
        "side",
        F.explode(
            F.array(F.col("check_name"), F.when(F.col("check_name").isin(*amounts), F.lit("combined")))
        ).alias("check_name"),
        "value",
    ).filter(F.col("check_name").isNotNull())
    value = F.when(F.col("check_name") == "combined", F.coalesce("value", F.lit(0))).otherwise(F.col("value"))
    names = F.array(*[F.lit(t) for t in RECONCILE_TESTS])
    paired = (
        tagged.groupBy("check_name")
        .agg(
            F.sum(F.when(F.col("side") == "source", value)).alias("source_value"),
            F.sum(F.when(F.col("side") == "target", value)).alias("target_value"),
        )
        .withColumn("test_no", F.array_position(names, F.col("check_name")).cast("int"))
    )
    diff = F.abs(F.col("source_value") - F.col("target_value"))
    passed = F.when(F.col("test_no") <= 4, F.col("source_value") == F.col("target_value")).otherwise(diff < 0.01)
    # Exact sums are compared; four places are only for display.
    return paired.select(
        "test_no", "check_name", F.col("source_value").cast("decimal(38,4)").alias("source_value"),
        F.col("target_value").cast("decimal(38,4)").alias("target_value"), F.coalesce(passed, F.lit(False)).alias("passed")
    ).orderBy("test_no")


LINE_AMOUNTS = {"food": "FoodBill", "alcohol": "AlcoholBill", "tip": "TipAmount"}


def reconcile_visits(extract: DataFrame, model: RestaurantModel) -> DataFrame:
    """Every export line whose visit is missing or has another amount, and every visit without a line.

    The n-th line belongs to visit n.  Both sides are brought together by one shuffle on the
    visit; amounts are compared exactly and shown with four places.  Works on any version of
    the model, so it can also show what a maintenance job changed.
    """
    exact = "decimal(38,18)"
    lines = assign_keys(
        extract.select(F.col("line_no").cast("long").alias("line_no"), *(cl.exact_number(field).alias(f"source_{name}") for name, field in LINE_AMOUNTS.items())),
        [F.col("line_no")], "visit_id", value_bucket(F.col("line_no")))
    orders = model.order.select("visit_id", F.col("food_bill").cast(exact).alias("target_food"), F.col("alcohol_bill").cast(exact).alias("target_alcohol"))
    tips = model.payment.join(model.order.select("order_id", "visit_id"), "order_id").select("visit_id", F.col("tip").cast(exact).alias("target_tip"))
    sides = model.visit.select("visit_id", F.lit(True).alias("stored"))
    for side in (lines, orders, tips):
        sides = sides.unionByName(side, allowMissingColumns=True)
    visits = sides.groupBy("visit_id").agg(
        F.max("line_no").alias("line_no"), F.max("stored").alias("stored"),
        *(F.sum(f"{side}_{name}").alias(f"{side}_{name}") for side in ("source", "target") for name in LINE_AMOUNTS))

    def deviation(name: str, wrong: Column, source: Column | None = None, target: Column | None = None) -> Column:
        shown = [F.round(F.lit(None) if value is None else value, 4).cast("decimal(38,4)").alias(side)
                 for side, value in (("source_value", source), ("target_value", target))]
        return F.when(wrong, F.struct(F.lit(name).alias("difference"), *shown))

    line, stored = F.col("line_no").isNotNull(), F.col("stored").isNotNull()
    amounts = [deviation(name, line & stored & ~F.col(f"source_{name}").eqNullSafe(F.col(f"target_{name}")),
                         F.col(f"source_{name}"), F.col(f"target_{name}")) for name in LINE_AMOUNTS]
    found = F.array_compact(F.array(deviation("lost", line & ~stored), deviation("added", stored & ~line), *amounts))
    return visits.select("visit_id", "line_no", F.explode(found).alias("_found")).select("visit_id", "line_no", "_found.*")
