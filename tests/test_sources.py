"""Sources and sinks: CSV round trip, partitioned fact layout, catalog tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera import jobs
from tessera.plans import catalog
from tessera.sources.sinks import read_table, refresh_table, write_partitioned_fact
from tessera.sources.tables import VISIT_EXPORT_FIELDS, SourceTables
from tessera.sources.text_files import scan_csv


def test_csv_export_round_trip(spark, odd_dir):
    export = SourceTables(spark, odd_dir).visit_extract
    folder = tempfile.mkdtemp(prefix="csv-export-")
    path = os.path.join(folder, "export")
    # Texts with commas, quotes and accents survive quoting; missing is written as NA,
    # so missing and empty texts stay apart.
    export.orderBy("line_no").coalesce(1).select(*VISIT_EXPORT_FIELDS).write.option("header", True).option(
        "escape", '"').option("nullValue", "NA").option("emptyValue", '""').option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    back = scan_csv(spark, path, list(VISIT_EXPORT_FIELDS))
    want = export.withColumn("line_no", F.row_number().over(Window.orderBy("line_no")).cast("long"))
    cols = ["line_no", *VISIT_EXPORT_FIELDS]
    assert sorted(tuple(r) for r in back.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())


def test_csv_header_order_does_not_matter(spark):
    folder = tempfile.mkdtemp(prefix="csv-order-")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('b,a\n"x, y",1\n,2\n"say ""hi""",3\nNA,4\n')
    rows = scan_csv(spark, folder, ["a", "b"]).orderBy("line_no").collect()
    assert [(r.line_no, r.a, r.b) for r in rows] == [
        (1, "1", "x, y"), (2, "2", None), (3, "3", 'say "hi"'), (4, "4", None)]


def test_partitioned_fact_layout(spark, small_dir):
    fact = jobs.stored_star(spark, small_dir).fact
    folder = tempfile.mkdtemp(prefix="fact-layout-")
    write_partitioned_fact(fact, folder)
    years = sorted(d for d in os.listdir(folder) if d.startswith("streaming_year="))
    assert years == [f"streaming_year={y}" for y in range(2019, 2026)]
    back = spark.read.parquet(folder)
    assert back.count() == fact.count()
    assert back.filter(F.col("streaming_year") == 2025).count() == fact.filter(F.col("streaming_year") == 2025).count()
    # each year folder holds a few files, not one per task and year
    files = [f for f in os.listdir(os.path.join(folder, years[0])) if f.endswith(".parquet")]
    assert len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_catalog_create_is_idempotent(spark):
    folder = tempfile.mkdtemp(prefix="catalog-")
    first = {r.table_name: r.action for r in catalog.create_model_tables(spark, "catalog_test", folder).collect()}
    second = {r.table_name: r.action for r in catalog.create_model_tables(spark, "catalog_test", folder).collect()}
    assert first["restaurant"] == "created" and second["restaurant"] == "kept"
    assert second["fact"] == "recreated"
    assert spark.table("catalog_test.meal").count() == 4
    assert spark.table("catalog_test.payment_type").count() == 3
    dropped = {r.table_name: (r.status, r.still_present) for r in catalog.drop_model_tables(spark, "catalog_test").collect()}
    assert dropped["payment"] == ("dropped", False)
    again = {r.table_name: r.status for r in catalog.drop_model_tables(spark, "catalog_test").collect()}
    assert set(again.values()) == {"absent"}


def test_read_table_sees_a_rewritten_schema(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="schema-"), "t")
    refresh_table(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    assert read_table(spark, path).columns == ["k", "v"]
    # The second read reuses the remembered schema and still returns the rows.
    assert [tuple(r) for r in read_table(spark, path).collect()] == [(1, "a")]
    refresh_table(spark.createDataFrame([(2.5,)], "w double"), path)
    back = read_table(spark, path)
    assert back.columns == ["w"]
    assert [tuple(r) for r in back.collect()] == [(2.5,)]
