"""Reading from and writing to relational databases over JDBC.

Reads push the query to the database; large tables are read in parallel slices of a
numeric column.  Writes size text columns from the data so the target table is created
with ``VARCHAR(n)`` columns that fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def jdbc_scan(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """Result of ``query`` on the source database; a failing query raises."""
    return (spark.read.format("jdbc").option("url", url).option("query", query)
                 .option("preferTimestampNTZ", "true").options(**(properties or {})).load())


def jdbc_scan_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                          partitions: int, properties: dict | None = None) -> DataFrame:
    """A table read in ``partitions`` parallel range slices of a numeric ``column``.

    The bounds only set the stride; rows outside them are still read (first and last
    slices are open-ended)."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
                 .option("partitionColumn", column).option("lowerBound", lower)
                 .option("upperBound", upper).option("numPartitions", partitions)
                 .option("preferTimestampNTZ", "true").options(**(properties or {})).load())


def sized_column_types(df: DataFrame) -> str:
    """``createTableColumnTypes`` text giving every text column ``VARCHAR(n)``, n the
    longest value (at least 1), measured in one aggregation."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text:
        return ""
    row = df.agg(*[F.max(F.length(c)).alias(c) for c in text]).first()
    return ", ".join(f"{c} VARCHAR({max(int(row[c] or 0), 1)})" for c in text)


def jdbc_sink(df: DataFrame, url: str, table: str, mode: str, properties: dict | None = None) -> None:
    """Create (``overwrite``) or extend (``append``) a database table from ``df``."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    if mode == "overwrite":
        types = sized_column_types(df)
        if types:
            writer = writer.option("createTableColumnTypes", types)
    writer.options(**(properties or {})).save()
