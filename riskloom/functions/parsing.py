"""Strict parsers for text cells landed by feeds, as column expressions.

Everything here stays inside Spark's generated code: a regular expression
decides whether the text has the accepted shape and a ``try_cast`` does the
conversion, so malformed text becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. A comma is never a decimal point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A trading day: yyyy-mm-dd, optionally followed by a time of day.
TRADE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"

# Text that begins with a yyyy-mm-dd date.
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

# An ISO instant with a zone: 'Z' or a +hh:mm / -hh:mm offset.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(c: str | Column) -> Column:
    """Decimal text to double; any other text (or NULL) to NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def trade_date(c: str | Column) -> Column:
    """A landed trade_date to a date, NULL unless it is a valid calendar day."""
    c = _col(c)
    return F.when(c.rlike(TRADE_DATE_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def date_prefix(c: str | Column) -> Column:
    """The first ten characters as a calendar date, with no zone conversion."""
    c = _col(c)
    return F.when(c.rlike(DATE_PREFIX_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def instant_utc(c: str | Column) -> Column:
    """An ISO instant with 'Z' or an offset to a UTC timestamp, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INSTANT_PATTERN), c.try_cast("timestamp"))


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL or holds only Unicode white space."""
    c = _col(c)
    return c.isNull() | ~c.rlike(r"(?U)\S")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    ts = _col(ts)
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))
