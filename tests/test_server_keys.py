"""One server row per employee: equal to a plain loop over the export's lines."""

from __future__ import annotations

from collections import Counter

import pytest

from data_folders import table_dir
from tessera import jobs, workspace
from tessera.plans import server_keys as sk
from tessera.sources.tables import SourceTables


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_report_and_tables_equal_a_plain_loop(spark, name, monkeypatch):
    folder = table_dir(name)
    lines = sorted(SourceTables(spark, folder).visit_extract.collect(), key=lambda line: line.line_no)
    employees = {}
    for line in lines:
        if line.ServerEmpID and line.ServerName and line.ServerName != "N/A":
            number, _ = employees.get(line.ServerEmpID, (len(employees) + 1, None))
            employees[line.ServerEmpID] = number, line.ServerName
    served = [employees.get(line.ServerEmpID, (None, None))[0] for line in lines]
    before = {row.visit_id: row.server_id for row in jobs.build_visits(spark, folder).collect()}
    rows_before = {row.emp_id: row.server_id for row in jobs.map_employees(spark, folder).collect()}
    counts, counts_before = Counter(served), Counter(before.values())

    written = f"{workspace.job_folder(spark, 'server-keys')}/{name}"
    monkeypatch.setattr(workspace, "new_version_folder", lambda spark, kind: written)
    report = jobs.repair_server_keys(spark, folder).collect()
    assert sorted((row.server_id, row.emp_id, row.server_name, row.visits, row.visits_before) for row in report) == sorted(
        (number, emp_id, held, counts[number], counts_before[rows_before[emp_id]]) for emp_id, (number, held) in employees.items())
    visits = {row.visit_id: row.server_id for row in spark.read.parquet(f"{written}/visit").collect()}
    assert visits == dict(enumerate(served, 1))
    assert {visit for visit, server in visits.items() if server} == {visit for visit, server in before.items() if server}
    restaurants = {row.rest_name: row.rest_id for row in jobs.build_restaurants(spark, folder).collect()}
    bridge = [tuple(row) for row in spark.read.parquet(f"{written}/restaurant_server").select("rest_id", "server_id").collect()]
    assert sorted(bridge) == sorted({(restaurants[line.Restaurant], employees[line.ServerEmpID][0]) for line in lines
                                     if line.ServerEmpID and line.ServerName and line.ServerName != "N/A"})


def test_attributes_come_from_the_last_line(spark):
    # Made-up staff: one employee whose rate changed, and a namesake.
    rows = [(1, "7", "Ann", "1/2/1990", "1/1/2020", "", "10.00", "N/A"), (2, "8", "Ann", "", "", "", "11", "5"),
            (3, "7", "Ann B.", "1/2/1990", "1/1/2020", "0000-00-00", "12.50", "6"), (4, "7", "N/A", "", "", "", "99", "7"),
            (5, None, "Bob", "", "", "", "1", "1"), (6, "", "Bob", "", "", "", "1", "1")]
    extract = spark.createDataFrame(rows, "line_no long, ServerEmpID string, ServerName string, ServerBirthDate string, "
                                          "StartDateHired string, EndDateHired string, HourlyRate string, ServerTIN string")
    found = sk.one_server_per_employee(extract).orderBy("server_id").collect()
    assert [(row.server_id, row.emp_id, row.ServerName, row.HourlyRate) for row in found] == [(1, "7", "Ann B.", "12.50"), (2, "8", "Ann", "11")]
