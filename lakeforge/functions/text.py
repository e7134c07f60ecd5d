"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of text: space, tab, line feed, vertical tab,
# form feed and carriage return.
_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"

# Accented Latin letters and the plain letters they fold to, position by position.
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñýÿÁÀÂÃÄÅÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑÝ"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuucnyyAAAAAAEEEEIIIIOOOOOUUUUCNY"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, including tabs and line breaks."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c: Column | str) -> Column:
    """Strip white space at both ends; text that ends up empty becomes null."""
    return F.nullif(strip_space(c), F.lit(""))


def has_text(c: Column | str) -> Column:
    """True when the value holds at least one character other than white space."""
    return F.coalesce(_col(c).rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))


def fold_accents(c: Column | str) -> Column:
    """Replace accented Latin letters by their plain letters."""
    return F.translate(_col(c), ACCENTED, UNACCENTED)


def zip_prefix(c: Column | str) -> Column:
    """Five-digit zip prefix: trimmed, one to five digits left-padded with zeros, else null."""
    t = strip_space(c)
    return F.when(t.rlike(r"^[0-9]{1,5}$"), F.lpad(t, 5, "0"))


def state_code(c: Column | str) -> Column:
    """Trimmed, upper-case state code; empty becomes null."""
    return F.upper(clean_text(c))
