"""Printed widths of numbers, used to size numeric SQL columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_width(c: Column | str) -> Column:
    """Characters of the decimal form of an integer, minus sign included."""
    c = F.col(c) if isinstance(c, str) else c
    return F.length(c.cast("string"))


def double_width(c: Column | str) -> Column:
    """Characters of the shortest round-trip decimal form of a double, written without
    exponent and with ``.0`` on whole numbers (``-12.0`` is 5, ``1.0E-4`` is ``0.0001``, 6).

    Spark prints large and small doubles in scientific notation; the plain length is
    derived from the significant digits and the exponent instead of building the text.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.abs(c).cast("string")
    sign = F.when(c < 0, 1).otherwise(0)
    mantissa = F.substring_index(text, "E", 1)
    exponent = F.substring_index(text, "E", -1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "0+$", "")
    n = F.greatest(F.length(digits), F.lit(1))
    point = exponent + 1  # digits before the decimal point in plain notation
    scientific = (F.when(point >= n, point + 2)
                   .when(point > 0, n + 1)
                   .otherwise(2 - point + n))
    plain = F.when(text.contains("E"), scientific).otherwise(F.length(text))
    return F.when(c.isNotNull(), plain + sign)
