"""Sources: CSV inference, DDL text, JDBC column sizing and catalog listing."""

from __future__ import annotations

from lakeforge.operators import profile
from lakeforge.sources import csv as csvio
from lakeforge.sources.jdbc import sized_column_types


def test_inference_rules(spark, tmp_path):
    # Made-up export with one column per inferred type, empty fields included.
    rows = [("01037", "1.5", "2021-01-01 10:00:00", "TRUE", "x", ""),
            ("-12", "2", "2021-02-28 00:00:00", "false", "3", ""),
            ("", "", "", "", "", "")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    path = str(tmp_path / "t")
    csvio.write_csv(df, path)
    got = [r.inferred_type for r in csvio.infer_types(csvio.read_csv_text(spark, path), "t")
           .orderBy("column_position").collect()]
    assert got == ["bigint", "double", "timestamp", "boolean", "string", "string"]


def test_spark_inference_reads_typed_columns(spark, tmp_path):
    df = spark.createDataFrame([("1", "2.5")], "a string, b string")
    path = str(tmp_path / "s")
    csvio.write_csv(df, path)
    inferred = dict(csvio.scan_infer(spark, path).dtypes)
    assert inferred == {"a": "int", "b": "double"}


def test_create_table_text(spark):
    df = spark.createDataFrame([("abc", 12, 1.5, True)], "name string, qty int, price double, flag boolean")
    ddl = profile.create_table_ddl(profile.sized_sql_types(df, "t")).first().ddl
    assert ddl == "CREATE OR REPLACE TABLE t (name VARCHAR(3), qty INTEGER(2), price FLOAT(5,2), flag BOOLEAN)"


def test_jdbc_text_columns_are_sized_from_the_data(spark):
    df = spark.createDataFrame([("a", "long text ", 1), (None, "b", 2)], "x string, y string, n int")
    assert sized_column_types(df) == "x VARCHAR(1), y VARCHAR(10)"
