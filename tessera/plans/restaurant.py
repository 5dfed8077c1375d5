"""The restaurant model: the flat visit export normalised into nine relational tables.

The export carries one visit per line with restaurant, server, customer, order and
payment fields side by side.  Entities are the distinct raw tuples of their fields,
numbered by the line that first carries them; every line becomes one visit, one
order and one payment.  Bad values are kept; the quality jobs report them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import cleaning as cl
from tessera.operators.keys import assign_keys, value_bucket
from tessera.operators.relational import null_safe_text_key, spread_null_key, substring_index
from tessera.sources.sinks import forget_schema, read_table, refresh_table, row_counts

SERVER_FIELDS = (
    "ServerEmpID", "ServerName", "ServerBirthDate", "StartDateHired", "EndDateHired", "HourlyRate", "ServerTIN",
)
CUSTOMER_FIELDS = ("CustomerName", "CustomerPhone", "CustomerEmail", "LoyaltyMember")


def _number_by_first_line(df: DataFrame, key: str) -> DataFrame:
    return assign_keys(df, [F.col("_first_line")], key, value_bucket(F.col("_first_line")))


# ---------------------------------------------------------------------------
# line cleaning


def clean_visit_extract(extract: DataFrame) -> DataFrame:
    """Every export line cleaned into typed visit, order and payment values."""
    return extract.select(
        F.col("line_no").cast("long"),
        F.col("Restaurant").alias("rest_name"),
        cl.null_if_empty("ServerEmpID").alias("server_emp_id"),
        cl.null_if_missing("ServerName").alias("server_name"),
        cl.null_if_missing("CustomerName").alias("cust_name"),
        cl.null_if_missing("CustomerPhone").alias("cust_phone"),
        cl.null_if_missing("CustomerEmail").alias("cust_email"),
        cl.truthy_flag("LoyaltyMember").alias("loyalty_member"),
        cl.parse_leading_date("VisitDate").alias("visit_date"),
        cl.null_if_empty("VisitTime").alias("visit_time"),
        cl.wait_minutes("WaitTime").alias("wait_time"),
        cl.party_size("PartySize").alias("party_size"),
        cl.party_gender("Genders").alias("gender"),
        cl.encode_label("MealType", cl.MEAL_CODES, cl.MEAL_DEFAULT).alias("meal_type"),
        cl.yes_flag("orderedAlcohol").alias("ordered_alcohol"),
        cl.to_cents("FoodBill").alias("food_bill"),
        cl.to_cents("AlcoholBill").alias("alcohol_bill"),
        cl.encode_label("PaymentMethod", cl.PAYMENT_CODES, cl.PAYMENT_DEFAULT).alias("method_id"),
        cl.to_cents("TipAmount").alias("tip"),
        cl.to_cents("DiscountApplied").alias("discount"),
    )


# ---------------------------------------------------------------------------
# restaurants


def match_restaurant_names(extract: DataFrame, master: DataFrame) -> DataFrame:
    """How each distinct export name matches the restaurant list.

    Exact: the lowest ``entry_no`` whose lower-cased, edge-stripped name equals the
    export name treated the same way.  Otherwise substring: the lowest ``entry_no``
    whose name contains the export name, ignoring case, found by an equi-join on the
    list's substring index.  Otherwise none.
    """
    names = extract.groupBy(F.col("Restaurant").alias("rest_name")).agg(
        F.count(F.lit(1)).alias("line_count"), F.min("line_no").alias("_first_line")
    )
    exact = master.groupBy(cl.normalized_name("rname").alias("_norm")).agg(F.min("entry_no").alias("_exact"))
    subs = substring_index(master, "rname", "entry_no").select(
        F.col("substring").alias("_sub"), F.col("entry_no").alias("_by_sub")
    )
    matched = (
        names.join(exact, cl.normalized_name("rest_name") == F.col("_norm"), "left")
        .join(subs, F.lower(F.col("rest_name")) == F.col("_sub"), "left")
        .withColumn("entry_no", F.coalesce("_exact", "_by_sub").cast("int"))
        .withColumn(
            "match_kind",
            F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_by_sub").isNotNull(), "substring").otherwise(
                "none"
            ),
        )
    )
    entries = master.select("entry_no", F.col("rname").alias("master_name"), "city", "state", "hasService")
    return matched.join(entries, "entry_no", "left").select(
        "rest_name", "match_kind", "entry_no", "master_name", "line_count", "_first_line",
        "city", "state", "hasService",
    )


MATCH_COLUMNS = ("rest_name", "match_kind", "entry_no", "master_name", "line_count")


def build_restaurants(extract: DataFrame, master: DataFrame) -> DataFrame:
    """One restaurant per distinct export name, numbered by first line, with list attributes."""
    m = match_restaurant_names(extract, master)
    matched = F.col("entry_no").isNotNull()
    attrs = m.select(
        "rest_name",
        "_first_line",
        F.when(matched, F.col("city")).otherwise(F.lit("Unknown")).alias("city"),
        F.when(matched, F.col("state")).otherwise(F.lit("XX")).alias("state"),
        F.when(matched, F.coalesce(F.lower("hasService") == "yes", F.lit(False)))
        .otherwise(F.lit(True))
        .alias("has_service"),
    )
    return _number_by_first_line(attrs, "rest_id").select("rest_id", "rest_name", "city", "state", "has_service")


# ---------------------------------------------------------------------------
# servers


def _has_server(extract: DataFrame) -> Column:
    name = F.col("ServerName")
    return ~cl.is_blank(name) & (name != "N/A")


def server_tuples(extract: DataFrame) -> DataFrame:
    """Distinct raw server tuples (employee id included), numbered by first line."""
    tuples = extract.filter(_has_server(extract)).groupBy(*SERVER_FIELDS).agg(F.min("line_no").alias("_first_line"))
    return _number_by_first_line(tuples, "server_id")


def servers_from_tuples(tuples: DataFrame) -> DataFrame:
    """The server table: cleaned attributes of each tuple; the employee id is not kept."""
    return tuples.select(
        "server_id",
        F.col("ServerName").alias("server_name"),
        cl.null_if_missing("ServerTIN").alias("tin"),
        cl.parse_leading_date("ServerBirthDate").alias("birth_date"),
        cl.parse_leading_date("StartDateHired").alias("work_start"),
        cl.parse_leading_date("EndDateHired").alias("work_end"),
        cl.to_cents("HourlyRate", 5).alias("hourly_rate"),
    )


def build_servers(extract: DataFrame) -> DataFrame:
    """One server per distinct raw server tuple of the export."""
    return servers_from_tuples(server_tuples(extract))


def map_employees(tuples: DataFrame) -> DataFrame:
    """Each employee id's server: by its last tuple's name, the lowest server with that name."""
    by_emp = (
        tuples.filter(~cl.is_blank("ServerEmpID"))
        .groupBy(F.col("ServerEmpID").alias("emp_id"))
        .agg(F.max_by("ServerName", "server_id").alias("_name"))
    )
    by_name = tuples.groupBy(F.col("ServerName").alias("_name")).agg(F.min("server_id").alias("server_id"))
    return by_emp.join(by_name, "_name").select("emp_id", "server_id")


def build_restaurant_servers(extract: DataFrame, restaurants: DataFrame, employees: DataFrame) -> DataFrame:
    """Distinct (restaurant, server) pairs of lines that name a server with a known employee id.

    Pairs are reduced to distinct texts first (partial aggregation in each task), so a
    restaurant holding many lines contributes few rows to the joins.
    """
    pairs = extract.filter(_has_server(extract)).select(
        F.col("Restaurant").alias("rest_name"), F.col("ServerEmpID").alias("emp_id")
    ).distinct()
    return (
        pairs.join(restaurants.select("rest_id", "rest_name"), pairs.rest_name.eqNullSafe(restaurants.rest_name))
        .join(employees, "emp_id")
        .select("rest_id", "server_id")
        .distinct()
    )


# ---------------------------------------------------------------------------
# customers


def _has_customer() -> Column:
    return ~(cl.is_blank("CustomerName") & cl.is_blank("CustomerPhone") & cl.is_blank("CustomerEmail"))


def build_customers(extract: DataFrame) -> DataFrame:
    """One customer per distinct raw (name, phone, email, loyalty) tuple among identified lines."""
    tuples = extract.filter(_has_customer()).groupBy(*CUSTOMER_FIELDS).agg(F.min("line_no").alias("_first_line"))
    return _number_by_first_line(tuples, "cust_id").select(
        "cust_id",
        cl.null_if_missing("CustomerName").alias("cust_name"),
        cl.null_if_missing("CustomerPhone").alias("cust_phone"),
        cl.null_if_missing("CustomerEmail").alias("cust_email"),
        cl.truthy_flag("LoyaltyMember").alias("loyalty_member"),
    )


# ---------------------------------------------------------------------------
# visits, orders, payments

VISIT_COLUMNS = (
    "visit_id", "rest_id", "server_id", "cust_id", "visit_date", "visit_time", "wait_time", "party_size", "gender",
)
ORDER_COLUMNS = ("order_id", "visit_id", "meal_type", "ordered_alcohol", "food_bill", "alcohol_bill")
PAYMENT_COLUMNS = ("pay_id", "order_id", "method_id", "tip", "discount")


def numbered_lines(extract: DataFrame) -> DataFrame:
    """Cleaned lines with ``visit_id`` = 1, 2, 3 ... in line order."""
    lines = clean_visit_extract(extract)
    return assign_keys(lines, [F.col("line_no")], "visit_id", value_bucket(F.col("line_no")))


def customer_key_map(customers: DataFrame) -> DataFrame:
    """The highest ``cust_id`` per cleaned (name, phone, email), keyed null-safely."""
    return customers.groupBy(
        null_safe_text_key(F.col("cust_name"), F.col("cust_phone"), F.col("cust_email")).alias("_ckey")
    ).agg(F.max("cust_id").alias("cust_id"))


def build_visits(
    lines: DataFrame, restaurants: DataFrame, employees: DataFrame, customers: DataFrame
) -> DataFrame:
    """One visit per line with resolved restaurant, server and customer keys.

    Anonymous lines (no customer field) and lines without an employee id never match,
    so their join keys are replaced by values spread over all tasks; a third of all
    lines can be anonymous.  The restaurant table is one row per name and small, so
    adaptive execution broadcasts it and the busiest restaurant causes no skew.
    """
    anonymous = F.col("cust_name").isNull() & F.col("cust_phone").isNull() & F.col("cust_email").isNull()
    ckey = F.when(
        ~anonymous, null_safe_text_key(F.col("cust_name"), F.col("cust_phone"), F.col("cust_email"))
    )
    keyed = lines.withColumn("_ckey", spread_null_key(ckey, F.col("line_no"))).withColumn(
        "_ekey", spread_null_key(F.col("server_emp_id"), F.col("line_no"))
    )
    r = restaurants.select(F.col("rest_id"), F.col("rest_name").alias("_rname"))
    e = employees.select(F.col("emp_id").alias("_ekey"), "server_id")
    return (
        keyed.join(r, keyed.rest_name.eqNullSafe(r._rname), "left")
        .join(e, "_ekey", "left")
        .join(customer_key_map(customers), "_ckey", "left")
        .select(*VISIT_COLUMNS)
    )


def build_orders(lines: DataFrame) -> DataFrame:
    """One order per visit; the order id equals the visit id."""
    return lines.select(
        F.col("visit_id").alias("order_id"), "visit_id", "meal_type", "ordered_alcohol", "food_bill", "alcohol_bill"
    )


def build_payments(lines: DataFrame) -> DataFrame:
    """One payment per order; the payment id equals the order id."""
    return lines.select(F.col("visit_id").alias("pay_id"), F.col("visit_id").alias("order_id"), "method_id", "tip",
                        "discount")


def seed_meals(spark: SparkSession) -> DataFrame:
    """The meal lookup."""
    rows = [(code, name) for name, code in cl.MEAL_CODES.items()]
    return spark.createDataFrame(rows, "meal_type int, meal_name string")


def seed_payment_types(spark: SparkSession) -> DataFrame:
    """The payment-method lookup."""
    rows = [(code, name) for name, code in cl.PAYMENT_CODES.items()]
    return spark.createDataFrame(rows, "method_id int, method_name string")


# ---------------------------------------------------------------------------
# the stored model

MODEL_TABLES = (
    "restaurant", "server", "restaurant_server", "customer", "visit", "order", "payment", "meal", "payment_type",
)


@dataclass
class RestaurantModel:
    """The nine stored tables of the restaurant model."""

    restaurant: DataFrame
    server: DataFrame
    restaurant_server: DataFrame
    customer: DataFrame
    visit: DataFrame
    order: DataFrame
    payment: DataFrame
    meal: DataFrame
    payment_type: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MODEL_TABLES}

    def with_rows(self, added: dict[str, DataFrame]) -> RestaurantModel:
        """A version of the model that also holds ``added`` rows; this one stays as it is."""
        tables = self.tables()
        for name, rows in added.items():
            tables[name] = tables[name].unionByName(rows.select(*tables[name].columns))
        return RestaurantModel(**tables)


def model_paths(folder: str) -> dict[str, str]:
    folder = folder.rstrip("/")
    names = MODEL_TABLES + ("employee_map", "server_tuples", "numbered_lines", "load_report")
    return {name: f"{folder}/{name}" for name in names}


# Tables stored bucketed on their join key, so that visit and order join without a
# shuffle and payments meet orders partitioned the same way.
BUCKET_KEYS = {"visit": "visit_id", "order": "visit_id", "payment": "order_id"}


def model_database(folder: str) -> str:
    """The catalog database that holds the bucketed tables of the model stored in ``folder``."""
    import hashlib

    return "tessera_" + hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:16]


def write_model_table(spark: SparkSession, df: DataFrame, folder: str, name: str, buckets: int | None = None) -> None:
    """Store one model table; visit, order and payment are bucketed on their join keys.

    Bucketed tables are catalog tables whose files live at the model's own path, so
    reading them through the catalog lets joins on the bucket key skip the shuffle,
    and reading the folder directly still works.
    """
    path = model_paths(folder)[name]
    key = BUCKET_KEYS.get(name)
    if key is None:
        refresh_table(df, path)
        return
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    database = model_database(folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder.rstrip('/')}/_catalog'")
    (
        df.repartition(buckets, key)
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(f"`{database}`.`{name}`")
    )
    forget_schema(spark, path)


def read_model(spark: SparkSession, folder: str) -> RestaurantModel:
    paths = model_paths(folder)
    database = model_database(folder)
    tables = {}
    for name in MODEL_TABLES:
        if name in BUCKET_KEYS and spark.catalog.tableExists(f"{database}.{name}"):
            tables[name] = spark.table(f"`{database}`.`{name}`")
        else:
            tables[name] = read_table(spark, paths[name])
    return RestaurantModel(**tables)


def store_version(spark: SparkSession, model: RestaurantModel, folder: str) -> RestaurantModel:
    """Store a whole version of the model, which ``read_model`` opens later; the one it came from stays."""
    for name, rows in model.tables().items():
        write_model_table(spark, rows, folder, name)
    return read_model(spark, folder)


def load_restaurant_model(spark: SparkSession, extract: DataFrame, master: DataFrame, folder: str) -> DataFrame:
    """Build and store the nine tables from the export and the list; return rows stored per table.

    Entity tables are stored first and read back for key resolution, which cuts the
    lineage and lets each later join see the entity tables' real sizes.  Every table
    is overwritten, so a rerun on the same input yields the same rows and ids.
    """
    paths = model_paths(folder)

    def read(path: str) -> DataFrame:
        return read_table(spark, path)

    refresh_table(seed_meals(spark), paths["meal"])
    refresh_table(seed_payment_types(spark), paths["payment_type"])
    refresh_table(build_restaurants(extract, master), paths["restaurant"])
    refresh_table(server_tuples(extract), paths["server_tuples"])
    tuples = read(paths["server_tuples"])
    refresh_table(servers_from_tuples(tuples), paths["server"])
    refresh_table(map_employees(tuples), paths["employee_map"])
    refresh_table(build_customers(extract), paths["customer"])
    restaurants, employees = read(paths["restaurant"]), read(paths["employee_map"])
    refresh_table(build_restaurant_servers(extract, restaurants, employees), paths["restaurant_server"])
    # Numbering reads and sorts the export, so the three tables share one stored result.
    refresh_table(numbered_lines(extract), paths["numbered_lines"])
    lines = read(paths["numbered_lines"])
    write_model_table(spark, build_visits(lines, restaurants, employees, read(paths["customer"])), folder, "visit")
    write_model_table(spark, build_orders(lines), folder, "order")
    write_model_table(spark, build_payments(lines), folder, "payment")
    counts = row_counts(spark, {name: paths[name] for name in MODEL_TABLES})
    refresh_table(counts, paths["load_report"])
    return read(paths["load_report"])
