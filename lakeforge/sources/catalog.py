"""Catalog registration of source tables.

Sources are registered as external tables over their existing files, so registering a
table never copies its data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{location}'")


def register_external(spark: SparkSession, schema: str, name: str, path: str, fmt: str = "parquet") -> None:
    """Register files at ``path`` as the permanent table ``schema.name``."""
    spark.catalog.createTable(f"{schema}.{name}", path=path, source=fmt)


def list_tables(spark: SparkSession, schema: str) -> DataFrame:
    """Permanent tables of a schema, names in lower case; temporary views are left out."""
    return (spark.sql(f"SHOW TABLES IN `{schema}`").where(~F.col("isTemporary"))
                 .select(F.lower("tableName").alias("table_name")))
