"""Profiling aggregates: distinct counts, frequencies, period counts and column sizing.

Each profile of a table is a single aggregation over one scan, reshaped afterwards to a
row per column with ``stack`` so that wide tables still cost one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.functions.numbers import double_width, integer_width
from lakeforge.functions.timestamps import month_start

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _unpivot(row: DataFrame, names: Sequence[str], value: str, value_type: str,
             extra: dict[str, Column] | None = None) -> DataFrame:
    """Turn a one-row frame with a column per name into one row per name."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS {value_type})" for n in names)
    out = row.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, {value})")
    if extra:
        out = out.select(*[c.alias(k) for k, c in extra.items()], "*")
    return out


def count_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact number of distinct non-null values of each column: (column_name, distinct_count)."""
    row = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in columns])
    return _unpivot(row, columns, "distinct_count", "bigint")


def approx_distinct(df: DataFrame, columns: Sequence[str], lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog sketch estimate of distinct non-null values per column.

    Each task builds one compact sketch per column (2^lg_config_k registers; relative
    standard error about 1.04 / 2^(lg_config_k / 2), 0.4% at the default) and the sketches
    are merged, so the cost does not depend on how many distinct values there are.
    """
    row = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k)).alias(c) for c in columns])
    return _unpivot(row, columns, "approx_distinct", "double")


def value_counts(df: DataFrame, column: str, count_name: str = "row_count") -> DataFrame:
    """Rows per non-null value, most frequent first, ties by value."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias(count_name))
              .orderBy(F.col(count_name).desc(), F.col(column).asc()))


def period_counts(df: DataFrame, ts: str, key: str | None = None,
                  count_name: str = "row_count") -> DataFrame:
    """Rows (or distinct ``key`` values) per calendar month ``yyyy-MM`` of ``ts``, in time
    order; null times are left out and empty months are absent."""
    dated = df.where(F.col(ts).isNotNull()).select(
        F.date_format(F.col(ts), "yyyy-MM").alias("month"), *([key] if key else []))
    agg = F.count_distinct(F.col(key)) if key else F.count("*")
    return dated.groupBy("month").agg(agg.alias(count_name)).orderBy("month")


def year_month_counts(df: DataFrame, ts: str) -> DataFrame:
    """Rows per (year, month) of ``ts``; rows with a null time form one null group."""
    return (df.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
              .agg(F.count("*").alias("row_count")))


def date_parts(df: DataFrame, ts: str, keep: Sequence[str]) -> DataFrame:
    """Year, month, ``yyyy-MM`` period and first instant of the month of ``ts``."""
    c = F.col(ts)
    return df.select(*keep, F.year(c).alias("purchase_year"), F.month(c).alias("purchase_month"),
                     F.date_format(c, "yyyy-MM").alias("period"), month_start(c).alias("month_start"))


def sorted_first_n(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Sort ascending on ``keys`` (nulls first) and keep the first ``n`` rows."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (*_INTEGER_TYPES, T.DoubleType, T.FloatType))]


def _width(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, _INTEGER_TYPES):
        return integer_width(name)
    return double_width(name)


def max_string_length(df: DataFrame, table_name: str) -> DataFrame:
    """Longest value in code points of every text column (null when all values are null)."""
    cols = _text_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, max_length int")
    row = df.agg(*[F.max(F.length(c)).alias(c) for c in cols])
    return _unpivot(row, cols, "max_length", "int", {"table_name": F.lit(table_name)})


def max_numeric_width(df: DataFrame, table_name: str) -> DataFrame:
    """Longest printed form of every int, bigint or double column (null when all are null)."""
    cols = _numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, max_width int")
    row = df.agg(*[F.max(_width(df, c)).alias(c) for c in cols])
    return _unpivot(row, cols, "max_width", "int", {"table_name": F.lit(table_name)})


def sized_sql_types(df: DataFrame, table_name: str, float_scale: int = 2) -> DataFrame:
    """Sized SQL column type of every column, in table order, from one scan.

    Timestamps give TIMESTAMP, booleans BOOLEAN, text VARCHAR(n), integers INTEGER(n)
    and doubles FLOAT(n+2, scale), where n is the greatest length of the value's text
    (0 when the column holds no value).
    """
    fields = df.schema.fields
    measures = []
    for f in fields:
        if isinstance(f.dataType, T.StringType):
            measures.append(F.max(F.length(f.name)))
        elif isinstance(f.dataType, (*_INTEGER_TYPES, T.DoubleType, T.FloatType)):
            measures.append(F.max(_width(df, f.name)))
        else:
            measures.append(F.lit(0))
    names = [f"c{i}" for i in range(len(fields))]
    row = df.agg(*[F.coalesce(m, F.lit(0)).alias(n) for m, n in zip(measures, names)])
    entries = []
    for i, f in enumerate(fields):
        n = f"`c{i}`"
        if isinstance(f.dataType, T.StringType):
            sql_type = f"concat('VARCHAR(', {n}, ')')"
        elif isinstance(f.dataType, _INTEGER_TYPES):
            sql_type = f"concat('INTEGER(', {n}, ')')"
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            sql_type = f"concat('FLOAT(', {n} + 2, ',{float_scale})')"
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            sql_type = "'TIMESTAMP'"
        elif isinstance(f.dataType, T.BooleanType):
            sql_type = "'BOOLEAN'"
        elif isinstance(f.dataType, T.DateType):
            sql_type = "'DATE'"
        else:
            sql_type = f"'{f.dataType.simpleString().upper()}'"
        entries.append(f"{i + 1}, '{f.name}', {sql_type}")
    out = row.selectExpr(
        f"stack({len(fields)}, {', '.join(entries)}) AS (column_position, column_name, sql_type)")
    return out.select(F.lit(table_name).alias("table_name"),
                      F.col("column_position").cast("int"), "column_name", "sql_type")


def create_table_ddl(sized: DataFrame) -> DataFrame:
    """``CREATE OR REPLACE TABLE`` text per table from :func:`sized_sql_types` rows."""
    return (sized.groupBy("table_name")
                 .agg(F.sort_array(F.collect_list(F.struct("column_position", "column_name", "sql_type")))
                      .alias("cols"))
                 .select("table_name", F.concat(
                     F.lit("CREATE OR REPLACE TABLE "), F.col("table_name"), F.lit(" ("),
                     F.array_join(F.transform("cols", lambda s: F.concat_ws(" ", s["column_name"], s["sql_type"])), ", "),
                     F.lit(")")).alias("ddl")))
