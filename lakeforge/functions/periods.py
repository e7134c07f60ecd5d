"""Calendar periods of a fixed length in days or months, counted from an aligned start."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = {"day": "DAY", "month": "MONTH"}


def unit_of(duration_type: str) -> str:
    try:
        return UNITS[duration_type.strip().lower()]
    except KeyError as exc:
        raise ValueError(f"unknown duration type {duration_type!r}") from exc


def align(c: Column, duration_type: str) -> Column:
    """Truncate a timestamp to the start of its day or month, as ``timestamp_ntz``."""
    fmt = "month" if unit_of(duration_type) == "MONTH" else "dd"
    if fmt == "dd":
        return F.to_date(c).cast("timestamp_ntz")
    return F.trunc(c, "month").cast("timestamp_ntz")


def period_index(ts: Column, start: Column, duration: int, duration_type: str) -> Column:
    """Number of whole periods between ``start`` and ``ts`` (``ts >= start``)."""
    unit = unit_of(duration_type)
    steps = F.timestamp_diff(unit, start, ts)
    return F.floor(steps / F.lit(duration)).cast("bigint")


def shift(start: Column, steps: Column, duration_type: str) -> Column:
    """``start`` moved by ``steps`` days or months."""
    return F.timestamp_add(unit_of(duration_type), steps, start)


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """First instant of a month and of the next month."""
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + month // 12, month % 12 + 1, 1)
    return start, end
