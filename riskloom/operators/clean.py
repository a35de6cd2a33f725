"""Gap handling on typed bars: forward fill within a symbol, then drop what is
still incomplete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.bars import VALUE_COLS


def series_window(key: str = "symbol", order: str = "date"):
    return Window.partitionBy(key).orderBy(order)


def forward_fill(df: DataFrame, cols: Sequence[str] = VALUE_COLS, key: str = "symbol",
                 order: str = "date") -> DataFrame:
    """NULLs take the latest earlier non-NULL value of the same column and key."""
    running = series_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(*[
        F.last(c, ignorenulls=True).over(running).alias(c) if c in cols else F.col(c)
        for c in df.columns])


def drop_incomplete(df: DataFrame, cols: Sequence[str] = VALUE_COLS) -> DataFrame:
    """Keep rows with no NULL among ``cols``."""
    return df.na.drop(how="any", subset=list(cols))


def complete_bars(typed: DataFrame) -> DataFrame:
    """Typed bars filled forward and stripped of still-incomplete rows."""
    return drop_incomplete(forward_fill(typed))
