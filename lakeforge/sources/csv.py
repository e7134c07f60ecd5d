"""CSV exports, bulk loads and type inference for raw text files.

Writing: one header line, fields holding commas, quotes or line breaks enclosed in
double quotes with inner quotes doubled, text kept untrimmed, nulls as empty fields and
empty text as ``""``, timestamps as ``yyyy-MM-dd HH:mm:ss`` with fraction digits only
when non-zero.  Reading back with the table's schema returns the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options shared by writer and reader: RFC 4180 quoting, no trimming.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading only: an unquoted empty field is null and a quoted empty field is empty text (the
# null marker itself never occurs in data).
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}
REJECTED = "rejected_text"


def as_export_text(df: DataFrame) -> DataFrame:
    """Timestamps rendered as ``yyyy-MM-dd HH:mm:ss[.fraction]`` text; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.col(f.name).cast("timestamp_ntz").cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
              header_names: Sequence[str] | None = None) -> None:
    """Write ``df`` as CSV with a header; ``overwrite`` replaces earlier output.

    With ``partition_by`` and dynamic partition overwrite, only the partitions present
    in ``df`` are replaced.  ``header_names`` renames the columns in the header line.
    """
    out = as_export_text(df)
    if header_names:
        out = out.toDF(*header_names, *partition_by) if partition_by else out.toDF(*header_names)
    writer = out.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read CSV written by :func:`write_csv` with an explicit schema (fields by position;
    the header line is skipped, its names are not checked).

    Turn ``multi_line`` off for files whose text holds no line breaks: they are then read by as many
    tasks as their size asks for, others by one task each.
    """
    return (spark.read.schema(schema).options(**READ_OPTIONS).option("enforceSchema", "true")
            .option("multiLine", multi_line).csv(path))


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read every field of a CSV file as text, with the header's column names."""
    return spark.read.options(**READ_OPTIONS).option("inferSchema", "false").option("multiLine", multi_line).csv(path)


def scan_infer(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a CSV file with a header and let Spark infer column types (profiling only:
    inference costs an extra pass over the data)."""
    return spark.read.options(**READ_OPTIONS).option("inferSchema", "true").option("multiLine", multi_line).csv(path)


def read_csv_checked(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read CSV with an explicit schema and a column ``rejected_text``.

    A record with more or fewer fields than the schema, or a value that its column cannot hold, has
    its text there and null in every other column.  Timestamps have six digits of fraction.
    """
    checked = T.StructType([*schema.fields, T.StructField(REJECTED, T.StringType())])
    rows = (spark.read.schema(checked).options(**READ_OPTIONS).option("enforceSchema", "true").option("multiLine", multi_line)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", REJECTED)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
    return rows.select(*[F.when(F.col(REJECTED).isNull(), F.col(c)).alias(c) for c in schema.names], REJECTED)


# Patterns of the type inference, tried in this order on every non-empty field.
_BIGINT = r"^-?[0-9]+\z"
_DOUBLE = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_BOOLEAN = r"^(?i)(true|false)\z"


def infer_types(text: DataFrame, table_name: str) -> DataFrame:
    """Type of each text column from its non-empty fields, in one aggregation.

    bigint if every field is an optional minus and digits (leading zeros allowed), else
    double if every field is a decimal number, else timestamp if every field has the form
    ``yyyy-MM-dd HH:mm:ss``, else boolean if every field is true or false in any case,
    else string.  A column without non-empty fields is string.
    """
    names = text.columns
    aggs = []
    for i, n in enumerate(names):
        c = F.col(f"`{n}`")
        filled = c.isNotNull() & (c != "")
        aggs += [F.count_if(filled).alias(f"n{i}")]
        aggs += [F.count_if(filled & ~c.rlike(p)).alias(f"{k}{i}")
                 for k, p in (("i", _BIGINT), ("d", _DOUBLE), ("t", _TIMESTAMP), ("b", _BOOLEAN))]
    row = text.agg(*aggs)
    entries = []
    for i, n in enumerate(names):
        kind = (f"CASE WHEN n{i} = 0 THEN 'string' WHEN i{i} = 0 THEN 'bigint' WHEN d{i} = 0 THEN 'double' "
                f"WHEN t{i} = 0 THEN 'timestamp' WHEN b{i} = 0 THEN 'boolean' ELSE 'string' END")
        entries.append(f"{i + 1}, '{n}', {kind}")
    out = row.selectExpr(f"stack({len(names)}, {', '.join(entries)}) AS (column_position, column_name, inferred_type)")
    return out.select(F.lit(table_name).alias("table_name"), F.col("column_position").cast("int"),
                      "column_name", "inferred_type")


def bulk_load(spark: SparkSession, path: str, target_table: str, multi_line: bool = True) -> None:
    """Append a CSV file with one header line to a typed catalog table by column position.

    Fields map to the target's columns in order whatever the header says; quoted fields
    lose their quotes.  Loading the same file twice appends its rows twice.
    """
    schema = spark.table(target_table).schema
    rows = read_csv(spark, path, schema, multi_line)
    rows.write.insertInto(target_table, overwrite=False)
