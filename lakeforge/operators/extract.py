"""Slicing source rows by time: months, business dates and driving-table chunks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.periods import month_bounds
from lakeforge.functions.timestamps import in_range


def month_filter(df: DataFrame, ts: str, year: int, month: int) -> DataFrame:
    """Rows whose ``ts`` lies in the calendar month, as a half-open range that the
    Parquet scan can use (``year(ts) = y AND month(ts) = m`` would not be pushed)."""
    start, end = month_bounds(year, month)
    return df.where(in_range(ts, start, end))


def date_ranges(dates: Iterable[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Merge a set of dates into sorted half-open ``[first, last + 1 day)`` runs."""
    runs: list[tuple[dt.date, dt.date]] = []
    for d in sorted(set(dates)):
        if runs and runs[-1][1] == d:
            runs[-1] = (runs[-1][0], d + dt.timedelta(days=1))
        else:
            runs.append((d, d + dt.timedelta(days=1)))
    return runs


def business_date_filter(df: DataFrame, ts: str, dates: Iterable[dt.date]) -> DataFrame:
    """Rows whose ``ts`` falls on one of ``dates`` (midnight inclusive to next midnight
    exclusive).  Consecutive dates are merged into ranges so the scan gets few, pushable
    range predicates."""
    runs = date_ranges(dates)
    if not runs:
        return df.limit(0)
    cond = None
    for start, end in runs:
        part = in_range(ts, start, end)
        cond = part if cond is None else cond | part
    return df.where(cond)


def customers_of_month(customers: DataFrame, orders: DataFrame, key: str, ts: str,
                       year: int, month: int) -> DataFrame:
    """Customer rows of everyone with an order in the month (left semi join: several
    orders do not repeat a customer; null keys never match)."""
    ordered = month_filter(orders.select(key, ts), ts, year, month).select(key)
    return customers.join(ordered, on=key, how="left_semi")


def related_chunks(children: DataFrame, driving: DataFrame, key: str, ts: str,
                   period_col: str = "month") -> DataFrame:
    """Tag each child row with every ``yyyy-MM`` month of the driving rows it refers to.

    The driving side is reduced to distinct (key, month) pairs first; a child row whose
    key has several months appears once per month, one without months is dropped.
    """
    months = (driving.where(F.col(ts).isNotNull())
                     .select(key, F.date_format(ts, "yyyy-MM").alias(period_col))
                     .distinct())
    return children.join(months, on=key, how="inner")
