"""One server row per employee, in place of rows that namesakes share or that repeat an employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import is_blank
from tessera.operators.keys import assign_keys, value_bucket
from tessera.operators.relational import spread_null_key
from tessera.plans import restaurant as rm
from tessera.sources.sinks import read_table, refresh_table


def one_server_per_employee(extract: DataFrame) -> DataFrame:
    """Each employee id with its server row, numbered by the first line that names the employee with a server.

    The attributes are those of the employee's last such line.
    """
    staffed = extract.filter(~is_blank("ServerEmpID") & ~is_blank("ServerName") & (F.col("ServerName") != "N/A"))
    employees = staffed.groupBy(F.col("ServerEmpID").alias("emp_id")).agg(
        F.min("line_no").alias("first_line"), F.max_by(F.struct(*rm.SERVER_FIELDS), "line_no").alias("last"))
    return assign_keys(employees, [F.col("first_line")], "server_id", value_bucket(F.col("first_line"))).select(
        "server_id", "emp_id", "last.*")


def _visits_per_server(visits: DataFrame, name: str) -> DataFrame:
    return visits.filter("server_id IS NOT NULL").groupBy("server_id").agg(F.count(F.lit(1)).alias(name))


def repair_server_keys(spark: SparkSession, model: rm.RestaurantModel, extract: DataFrame, lines: DataFrame,
                       employees: DataFrame, folder: str) -> DataFrame:
    """Store the server, restaurant_server and visit tables with one server per employee, and report each server.

    ``lines`` are the model's numbered export lines and ``employees`` the map by which it was loaded.
    ``visits_before`` counts the visits of the row that an employee had there, perhaps with others.
    """
    refresh_table(one_server_per_employee(extract), f"{folder}/employees")
    found = read_table(spark, f"{folder}/employees")
    keys = found.select("emp_id", "server_id")
    refresh_table(rm.servers_from_tuples(found), f"{folder}/server")
    refresh_table(rm.build_restaurant_servers(extract, model.restaurant, keys), f"{folder}/restaurant_server")
    # Lines without an employee match nothing; spread out, they do not meet in one task.
    served = lines.select("visit_id", spread_null_key(F.col("server_emp_id"), F.col("visit_id")).alias("emp_id")).join(keys, "emp_id")
    visits = model.visit.drop("server_id").join(served.select("visit_id", "server_id"), "visit_id", "left")
    refresh_table(visits.select(*rm.VISIT_COLUMNS), f"{folder}/visit")

    now = _visits_per_server(read_table(spark, f"{folder}/visit"), "visits")
    before = employees.join(_visits_per_server(model.visit, "visits_before"), "server_id").select("emp_id", "visits_before")
    report = keys.join(read_table(spark, f"{folder}/server"), "server_id").join(now, "server_id", "left").join(before, "emp_id", "left")
    return report.fillna(0, ["visits", "visits_before"]).select(
        "server_id", "emp_id", "server_name", "tin", "birth_date", "work_start", "work_end", "hourly_rate", "visits", "visits_before")
