"""Statistics as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def correlation(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation; NULL where one side never changes, for which Spark's own
    ``corr`` fails with a division by zero."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
