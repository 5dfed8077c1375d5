"""Adding visits to the restaurant model in bulk.

Two request forms are accepted: requests that name stored entities by key, and
requests that name entities by their attributes, creating missing restaurants,
servers and customers.  A batch is processed as if its requests arrived one by one
in ``src_ord`` order: the earliest accepted request naming a new entity creates it
and later requests reuse it.  Every step is a join, an aggregation by natural key or
a numbering by ``src_ord``, so a batch of any size is processed in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import cleaning as cl
from tessera.operators.keys import assign_keys, dedupe_by_priority, value_bucket
from tessera.operators.relational import null_safe_text_key, spread_null_key
from tessera.workspace import checkpoint_root
from tessera.plans.restaurant import ORDER_COLUMNS, PAYMENT_COLUMNS, VISIT_COLUMNS, RestaurantModel

VISIT_FIELDS = (
    "visit_date", "visit_time", "wait_time", "party_size", "gender", "meal_type", "ordered_alcohol",
    "food_bill", "alcohol_bill", "method_id", "tip", "discount",
)
REQUIRED_FIELDS = (
    "visit_date", "party_size", "meal_type", "ordered_alcohol", "food_bill", "alcohol_bill", "method_id", "tip",
    "discount",
)
RESULT_COLUMNS = ("src_ord", "accepted", "visit_id")
NEW_VISIT_RESULT_COLUMNS = ("src_ord", "accepted", "visit_id", "rest_id", "server_id", "cust_id")


def visit_fields_valid() -> Column:
    """True when a request's visit fields satisfy every rule of the visit, order and payment tables."""
    c = F.col
    rules = [c(f).isNotNull() for f in REQUIRED_FIELDS] + [
        c("party_size") > 0,
        c("wait_time").isNull() | (c("wait_time") >= 0),
        c("gender").isNull() | c("gender").isin(*cl.GENDER_DOMAIN),
        c("meal_type").between(1, 4),
        c("method_id").between(1, 3),
        c("food_bill") >= 0,
        c("alcohol_bill") >= 0,
        c("tip") >= 0,
        c("discount").between(0, 1),
    ]
    cond = rules[0]
    for rule in rules[1:]:
        cond = cond & rule
    return F.coalesce(cond, F.lit(False))


@dataclass
class Appended:
    """The outcome of a batch: one row per request, and the rows to append per table."""

    results: DataFrame
    rows: dict[str, DataFrame]


def largest_key(df: DataFrame, key: str) -> int:
    """The table's largest key, 0 when it is empty (a one-value aggregate)."""
    return df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]


def settle(df: DataFrame) -> DataFrame:
    """Store ``df`` in the session's checkpoint folder and continue from the stored copy.

    Several outputs of a batch derive from the same resolved requests; reading them
    back from storage keeps each output from recomputing the whole chain of joins,
    and a lost executor costs a re-read rather than a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _by_request_order(df: DataFrame, key: str, start: int = 0) -> DataFrame:
    return assign_keys(df, [F.col("src_ord")], key, value_bucket(F.col("src_ord")), start)


def _visit_rows(model: RestaurantModel, accepted: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Visits, orders and payments for accepted requests; each id continues its table's largest.

    All three ids follow the same request order, so one numbering serves all three.
    """
    ranked = _by_request_order(accepted, "_rank")
    keyed = (
        ranked.withColumn("visit_id", F.col("_rank") + F.lit(largest_key(model.visit, "visit_id")))
        .withColumn("order_id", F.col("_rank") + F.lit(largest_key(model.order, "order_id")))
        .withColumn("pay_id", F.col("_rank") + F.lit(largest_key(model.payment, "pay_id")))
    )
    rows = {name: keyed.select(*cols) for name, cols in _VISIT_TABLES.items()}
    return keyed, rows


_VISIT_TABLES = {"visit": VISIT_COLUMNS, "order": ORDER_COLUMNS, "payment": PAYMENT_COLUMNS}


def _exists(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(F.col(key).alias(f"{flag}_key")).distinct().withColumn(flag, F.lit(True))


def store_visits(model: RestaurantModel, requests: DataFrame) -> Appended:
    """Add visits for known restaurant, server and customer keys, with one order and payment each.

    A request is rejected whole when a visit field breaks a rule or a key names no
    stored entity (a null server or customer key is allowed).
    """
    r = requests
    checked = (
        r.join(_exists(model.restaurant, "rest_id", "_rest_ok"), r.rest_id == F.col("_rest_ok_key"), "left")
        .join(_exists(model.server, "server_id", "_server_ok"),
              spread_null_key(r.server_id, r.src_ord) == F.col("_server_ok_key").cast("string"), "left")
        .join(_exists(model.customer, "cust_id", "_cust_ok"),
              spread_null_key(r.cust_id, r.src_ord) == F.col("_cust_ok_key").cast("string"), "left")
    )
    accepted_flag = (
        visit_fields_valid()
        & F.coalesce(F.col("_rest_ok"), F.lit(False))
        & (F.col("server_id").isNull() | F.coalesce(F.col("_server_ok"), F.lit(False)))
        & (F.col("cust_id").isNull() | F.coalesce(F.col("_cust_ok"), F.lit(False)))
    )
    flagged = settle(checked.withColumn("accepted", accepted_flag).select(
        "src_ord", "accepted", "rest_id", "server_id", "cust_id", *VISIT_FIELDS
    ))
    keyed, rows = _visit_rows(model, flagged.filter("accepted"))
    keyed = settle(keyed)
    rows = {name: keyed.select(*cols) for name, cols in _VISIT_TABLES.items()}
    results = flagged.select("src_ord", "accepted").join(keyed.select("src_ord", "visit_id"), "src_ord", "left")
    return Appended(results.select(*RESULT_COLUMNS), rows)


# What a visit recorded without these fields holds, by type and value.
DECLARED_DEFAULTS = {
    "visit_time": ("string", None), "wait_time": ("int", None), "party_size": ("int", 1), "gender": ("string", "unknown"),
    "ordered_alcohol": ("boolean", False), "alcohol_bill": ("decimal(10,2)", 0), "tip": ("decimal(10,2)", 0),
    "discount": ("decimal(10,2)", 0),
}


def with_declared_defaults(requests: DataFrame) -> DataFrame:
    """Requests with a column for every omitted visit field; a supplied null stays null."""
    omitted = {name: F.lit(value).cast(kind) for name, (kind, value) in DECLARED_DEFAULTS.items()
               if name not in requests.columns}
    return requests.withColumns(omitted)


def stored_values(added: Appended) -> DataFrame:
    """One row per accepted request with the values that its visit, order and payment hold."""
    return (
        added.results.filter("accepted").select("src_ord", "visit_id")
        .join(added.rows["visit"], "visit_id").join(added.rows["order"], "visit_id").join(added.rows["payment"], "order_id")
        .select("src_ord", "visit_id", "visit_time", "wait_time", "party_size", "gender", "ordered_alcohol",
                "food_bill", "alcohol_bill", "tip", "discount")
    )


def _creators(candidates: DataFrame, key: str) -> DataFrame:
    """Per natural key, the earliest candidate request, with all its attributes."""
    return dedupe_by_priority(candidates, [key], [F.col("src_ord")])


def store_new_visits(model: RestaurantModel, requests: DataFrame) -> Appended:
    """Add visits named by entity attributes, creating missing restaurants, servers and customers.

    Names match lower-cased, other texts exactly; a customer triple matches null to
    null.  A stored entity wins (the lowest id with that name or triple); otherwise
    the earliest accepted request creates the entity, and new ids continue each
    table's largest id in the order of the creating requests.  A request that needs
    a new server but lacks its start date or hourly rate is rejected unless an earlier
    accepted request created that server.  Only new servers get a bridge row, to the
    creating request's restaurant.
    """
    c = F.col
    server_named = c("server_name").isNotNull() & (c("server_name") != "N/A")
    anonymous = c("cust_name").isNull() & c("cust_phone").isNull() & c("cust_email").isNull()
    reqs = requests.select(
        "*",
        (visit_fields_valid() & c("rest_name").isNotNull()).alias("_valid"),
        F.lower("rest_name").alias("_rkey"),
        F.when(server_named, F.lower("server_name")).alias("_skey"),
        F.when(~anonymous, null_safe_text_key(F.lower("cust_name"), c("cust_phone"), c("cust_email"))).alias("_ckey"),
    )

    # stored entities: the lowest id per natural key
    stored_rest = model.restaurant.groupBy(F.lower("rest_name").alias("_rkey")).agg(
        F.min("rest_id").alias("_stored_rest"))
    stored_server = model.server.groupBy(F.lower("server_name").alias("_skey")).agg(
        F.min("server_id").alias("_stored_server"))
    stored_cust = model.customer.groupBy(
        null_safe_text_key(F.lower("cust_name"), c("cust_phone"), c("cust_email")).alias("_ckey")
    ).agg(F.min("cust_id").alias("_stored_cust"))

    # Requests without a server or a customer share a null key; spread them so they
    # never gather in one task, then join on the spread keys.
    reqs = reqs.withColumn("_skey_j", spread_null_key(c("_skey"), c("src_ord"))).withColumn(
        "_ckey_j", spread_null_key(c("_ckey"), c("src_ord"))
    )
    with_server = reqs.join(stored_server.withColumnRenamed("_skey", "_skey_j"), "_skey_j", "left")
    # The earliest valid request able to create each new server.
    can_create = with_server.filter(
        c("_valid") & c("_skey").isNotNull() & c("_stored_server").isNull()
        & c("work_start").isNotNull() & c("hourly_rate").isNotNull()
    )
    server_creator = can_create.groupBy(c("_skey").alias("_skey_j")).agg(F.min("src_ord").alias("_server_creator"))
    flagged = with_server.join(server_creator, "_skey_j", "left").withColumn(
        "accepted",
        c("_valid") & (
            c("_skey").isNull() | c("_stored_server").isNotNull()
            | F.coalesce(c("src_ord") >= c("_server_creator"), F.lit(False))
        ),
    )
    flagged = settle(flagged)
    accepted = flagged.filter("accepted")

    # restaurants
    with_rest = accepted.join(stored_rest, "_rkey", "left")
    new_rest = _by_request_order(
        _creators(with_rest.filter(c("_stored_rest").isNull()), "_rkey"), "_new_rest",
        largest_key(model.restaurant, "rest_id"),
    )
    rest_rows = settle(new_rest.select(
        c("_new_rest").alias("rest_id"), "rest_name", "city", "state",
        F.coalesce(c("has_service"), F.lit(True)).alias("has_service"), "_rkey",
    ))
    with_rest = with_rest.join(rest_rows.select("_rkey", c("rest_id").alias("_created_rest")), "_rkey", "left") \
        .withColumn("rest_id", F.coalesce("_stored_rest", "_created_rest"))

    # servers
    new_server = _by_request_order(
        _creators(with_rest.filter(c("_skey").isNotNull() & c("_stored_server").isNull()), "_skey"),
        "_new_server", largest_key(model.server, "server_id"),
    )
    server_rows = settle(new_server.select(
        c("_new_server").alias("server_id"), "server_name", c("server_tin").alias("tin"), "birth_date",
        "work_start", "work_end", "hourly_rate", "_skey", c("rest_id").alias("_bridge_rest"),
    ))
    with_server_ids = with_rest.join(
        server_rows.select(c("_skey").alias("_skey_j"), c("server_id").alias("_created_server")), "_skey_j", "left"
    ).withColumn("server_id", F.when(c("_skey").isNotNull(), F.coalesce("_stored_server", "_created_server")))

    # customers
    with_cust = with_server_ids.join(stored_cust.withColumnRenamed("_ckey", "_ckey_j"), "_ckey_j", "left")
    new_cust = _by_request_order(
        _creators(with_cust.filter(c("_ckey").isNotNull() & c("_stored_cust").isNull()), "_ckey"),
        "_new_cust", largest_key(model.customer, "cust_id"),
    )
    cust_rows = settle(new_cust.select(
        c("_new_cust").alias("cust_id"), "cust_name", "cust_phone", "cust_email",
        F.coalesce(c("loyalty_member"), F.lit(False)).alias("loyalty_member"), "_ckey",
    ))
    resolved = with_cust.join(
        cust_rows.select(c("_ckey").alias("_ckey_j"), c("cust_id").alias("_created_cust")), "_ckey_j", "left"
    ) \
        .withColumn("cust_id", F.when(c("_ckey").isNotNull(), F.coalesce("_stored_cust", "_created_cust")))

    keyed, _ = _visit_rows(model, settle(resolved))
    keyed = settle(keyed)
    rows = {name: keyed.select(*cols) for name, cols in _VISIT_TABLES.items()}
    rows["restaurant"] = rest_rows.drop("_rkey")
    rows["server"] = server_rows.drop("_skey", "_bridge_rest")
    rows["restaurant_server"] = server_rows.select(c("_bridge_rest").alias("rest_id"), "server_id")
    rows["customer"] = cust_rows.drop("_ckey")
    results = flagged.select("src_ord", "accepted").join(
        keyed.select("src_ord", "visit_id", "rest_id", "server_id", "cust_id"), "src_ord", "left"
    )
    return Appended(results.select(*NEW_VISIT_RESULT_COLUMNS), rows)
