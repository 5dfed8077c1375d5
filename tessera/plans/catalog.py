"""Typed tables of both models in the session catalog: create, seed, and tear down.

Tables are created with explicit locations below a folder the caller names, so
dropping one removes its catalog entry only.  The relational tables are created
only when absent; the star tables are dropped and recreated at a fresh location,
so they start empty.  Constraints are not declared in the DDL, since Parquet
tables do not enforce them; the quality jobs check them instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.restaurant import seed_meals, seed_payment_types

# Column definitions of the restaurant model, parents before children.
RESTAURANT_DDL = {
    "restaurant": "rest_id BIGINT, rest_name STRING, city STRING, state STRING, has_service BOOLEAN",
    "server": (
        "server_id BIGINT, server_name STRING, tin STRING, birth_date DATE, work_start DATE, work_end DATE, "
        "hourly_rate DECIMAL(5,2)"
    ),
    "restaurant_server": "rest_id BIGINT, server_id BIGINT",
    "customer": "cust_id BIGINT, cust_name STRING, cust_phone STRING, cust_email STRING, loyalty_member BOOLEAN",
    "visit": (
        "visit_id BIGINT, rest_id BIGINT, server_id BIGINT, cust_id BIGINT, visit_date DATE, visit_time STRING, "
        "wait_time INT, party_size INT, gender STRING"
    ),
    "meal": "meal_type INT, meal_name STRING",
    "order": (
        "order_id BIGINT, visit_id BIGINT, meal_type INT, ordered_alcohol BOOLEAN, food_bill DECIMAL(10,2), "
        "alcohol_bill DECIMAL(10,2)"
    ),
    "payment_type": "method_id INT, method_name STRING",
    "payment": "pay_id BIGINT, order_id BIGINT, method_id INT, tip DECIMAL(10,2), discount DECIMAL(10,2)",
}

# Column definitions of the star schema and its staging tables.
STAR_DDL = {
    "dim_country": "country_pk INT, country_name STRING",
    "dim_sport": "sport_pk INT, sport_name STRING",
    "dim_date": (
        "date_pk INT, full_date DATE, day_of_week STRING, week_of_year INT, month_name STRING, quarter INT, year INT"
    ),
    "fact": (
        "fact_pk BIGINT, date_pk INT, country_pk INT, sport_pk INT, streaming_time_sec BIGINT, "
        "streaming_event_count BIGINT, device_type STRING, streaming_year INT"
    ),
    "staged": (
        "transaction_id STRING, user_id STRING, asset_id STRING, streaming_date DATE, minutes_streamed INT, "
        "device_type STRING, source_system STRING"
    ),
    "user_country_map": "user_id STRING, country_id INT",
    "asset_sport_map": "asset_id STRING, sport_name STRING",
}

# Children before parents, for tear-down.
DROP_ORDER = (
    "payment", "order", "visit", "restaurant_server", "customer", "server", "restaurant", "meal", "payment_type",
    "fact", "dim_date", "dim_sport", "dim_country", "staged", "user_country_map", "asset_sport_map",
)


def _name(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_model_tables(spark: SparkSession, database: str, folder: str) -> DataFrame:
    """Create both models' tables; seed the lookups; one row per table with what was done."""
    folder = folder.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")
    report = []
    for table, cols in RESTAURANT_DDL.items():
        existed = spark.catalog.tableExists(f"{database}.{table}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_name(database, table)} ({cols}) USING parquet "
            f"LOCATION '{folder}/{table}'"
        )
        report.append((table, "restaurant", "kept" if existed else "created"))
    for table, cols in STAR_DDL.items():
        existed = spark.catalog.tableExists(f"{database}.{table}")
        spark.sql(f"DROP TABLE IF EXISTS {_name(database, table)}")
        partition = " PARTITIONED BY (streaming_year)" if table == "fact" else ""
        spark.sql(
            f"CREATE TABLE {_name(database, table)} ({cols}) USING parquet{partition} "
            f"LOCATION '{folder}/{table}-{uuid.uuid4().hex[:12]}'"
        )
        report.append((table, "star", "recreated" if existed else "created"))
    seed_lookups(spark, database)
    return spark.createDataFrame(report, "table_name string, model string, action string")


def seed_lookups(spark: SparkSession, database: str) -> None:
    """Add the meal and payment codes that are missing; stored codes are kept as they are."""
    for table, seed, key in (("meal", seed_meals(spark), "meal_type"),
                             ("payment_type", seed_payment_types(spark), "method_id")):
        stored = spark.table(_name(database, table))
        missing = seed.join(stored.select(key), key, "left_anti")
        missing.select(*stored.columns).write.insertInto(_name(database, table))


def declared_columns(spark: SparkSession, database: str, table: str) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in spark.table(_name(database, table)).schema.fields]


def drop_model_tables(spark: SparkSession, database: str) -> DataFrame:
    """Drop both models' tables, children first; report dropped, absent and still present."""
    report = []
    for table in DROP_ORDER:
        existed = spark.catalog.tableExists(f"{database}.{table}")
        rows = spark.table(_name(database, table)).count() if existed else None
        spark.sql(f"DROP TABLE IF EXISTS {_name(database, table)}")
        present = spark.catalog.tableExists(f"{database}.{table}")
        report.append((table, "dropped" if existed else "absent", rows, present))
    return spark.createDataFrame(report, "table_name string, status string, rows_at_drop long, still_present boolean")


def schema_conformance(spark: SparkSession, database: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: whether a built table's columns and types equal the declared ones."""
    rows = []
    for table, df in tables.items():
        built = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        declared = declared_columns(spark, database, table)
        rows.append((table, len(declared), sorted(built) == sorted(declared)))
    return spark.createDataFrame(rows, "table_name string, declared_columns int, conforms boolean")


def register_tables(spark: SparkSession, database: str, folder: str, tables: dict[str, DataFrame]) -> None:
    """Point the catalog's tables at stored files; dropping them leaves the files in place."""
    for table, df in tables.items():
        place = df.inputFiles()
        root = place[0].split(f"/{table}/")[0] if place else None
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        partition = " PARTITIONED BY (streaming_year)" if table == "fact" else ""
        location = f"{root}/{table}" if root else f"{folder.rstrip('/')}/{table}"
        spark.sql(f"DROP TABLE IF EXISTS {_name(database, table)}")
        spark.sql(f"CREATE TABLE {_name(database, table)} ({columns}) USING parquet{partition} LOCATION '{location}'")
        if partition:
            spark.sql(f"MSCK REPAIR TABLE {_name(database, table)}")
