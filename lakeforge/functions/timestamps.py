"""Turning date and time text into ``timestamp_ntz`` values.

Parsing is done with a shape check (regular expression) followed by Spark's cast, so
that only real calendar instants in the accepted layouts convert; the cast alone is
lenient (it accepts one-digit months, a ``T`` separator and so on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeforge.functions.text import strip_space

# Accepted layouts: yyyy-MM-dd HH:mm:ss and yyyy-MM-dd.
DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_datetime_text(c: Column | str) -> Column:
    """Timestamp of text that is exactly ``yyyy-MM-dd HH:mm:ss`` and a real instant, else null."""
    c = _as_column(c)
    return F.when(c.rlike(DATETIME_SHAPE), c.try_cast("timestamp_ntz"))


def coerce_timestamp(c: Column | str) -> Column:
    """Trimmed text in ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight) form, else null.

    Impossible dates such as 2021-02-30, other layouts, empty text and ``NA`` become null.
    """
    t = strip_space(_as_column(c))
    return (F.when(t.rlike(DATETIME_SHAPE), t.try_cast("timestamp_ntz"))
             .when(t.rlike(DATE_SHAPE), t.try_cast("date").cast("timestamp_ntz")))


def strict_timestamp(c: Column | str, name: str) -> Column:
    """Like :func:`coerce_timestamp`, but a non-null value that does not convert fails the job."""
    raw = _as_column(c)
    converted = coerce_timestamp(raw)
    return (F.when(raw.isNotNull() & converted.isNull(),
                   F.raise_error(F.concat(F.lit(f"invalid timestamp in column {name}: "), raw)))
             .otherwise(converted))


def month_start(c: Column | str) -> Column:
    """First instant of the calendar month of a timestamp, as ``timestamp_ntz``."""
    return F.trunc(_as_column(c), "month").cast("timestamp_ntz")


def day_start(c: Column | str) -> Column:
    return F.to_date(_as_column(c)).cast("timestamp_ntz")


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime, date or ``yyyy-MM-dd[ HH:mm:ss]`` text.

    Built from text so the value never passes through a time zone; Catalyst folds it to
    a constant that Parquet filters can use.
    """
    text = value if isinstance(value, str) else value.isoformat(sep=" ") \
        if hasattr(value, "hour") else value.isoformat()
    return F.lit(text).cast("timestamp_ntz")


def in_range(c: Column | str, start, end) -> Column:
    """Half-open range test ``start <= c < end``; nulls never match."""
    c = _as_column(c)
    return (c >= ntz(start)) & (c < ntz(end))
