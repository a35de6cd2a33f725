"""Daily technical indicators per symbol, all on one partitioning.

Every indicator is a window over ``partitionBy(symbol).orderBy(date)``; frames
count rows, not calendar days, and include the current row. Spark plans the
stacked windows behind a single exchange on ``symbol``: a series runs in one
task, and its length is bounded by the trading calendar, not by the data size.
"n latest" aggregates are NULL until all n rows exist and are non-NULL, as in
a plain rolling window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.ewm import with_adjusted_ewms

KEY, ORDER = "symbol", "date"
MARKET_FEATURES = ("returns", "rv_21", "ema12", "ema26", "ema_signal", "volume_z", "atr", "atr_norm")
EXTENDED_FEATURES = ("volatility_20d", "momentum_10d", "volume_anomaly", "bb_width", "trend_ema_50")


def _w():
    return Window.partitionBy(KEY).orderBy(ORDER)


def _latest(n: int):
    return _w().rowsBetween(-(n - 1), Window.currentRow)


def full_window(n: int, x: Column, agg) -> Column:
    """``agg(x)`` over the n latest rows, NULL unless all n are present and non-NULL."""
    return F.when(F.count(x).over(_latest(n)) == n, agg(x).over(_latest(n)))


def with_returns(df: DataFrame) -> DataFrame:
    """returns = close / previous close - 1; NULL on the first row or a zero previous close."""
    return df.withColumn("returns", F.try_divide(F.col("close"), F.lag("close").over(_w())) - 1.0)


def with_realized_vol(df: DataFrame, n: int = 21) -> DataFrame:
    """rv_21: root of the summed squared returns of the n latest rows."""
    r = F.col("returns")
    return df.withColumn(f"rv_{n}", F.sqrt(full_window(n, r * r, F.sum)))


def with_emas(df: DataFrame) -> DataFrame:
    """ema12, ema26 (adjusted exponential means of close) and their difference."""
    out = with_adjusted_ewms(df, [("close", 12, "ema12"), ("close", 26, "ema26")], [KEY], ORDER)
    return out.withColumn("ema_signal", F.col("ema12") - F.col("ema26"))


def with_volume_z(df: DataFrame, n: int = 20) -> DataFrame:
    """(volume - mean) / sample deviation of the n latest volumes; NULL on zero deviation."""
    v = F.col("volume")
    return df.withColumn("volume_z", F.try_divide(v - full_window(n, v, F.avg),
                                                  full_window(n, v, F.stddev_samp)))


def with_true_range_atr(df: DataFrame, n: int = 14) -> DataFrame:
    """tr, its simple n-row mean atr, and atr / close."""
    pc = F.lag("close").over(_w())
    tr = F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - pc), F.abs(F.col("low") - pc))
    atr = full_window(n, F.col("tr"), F.avg)
    return df.withColumn("tr", tr).withColumns({"atr": atr, "atr_norm": F.try_divide(atr, F.col("close"))})


def rolling_indicators(bars: DataFrame) -> DataFrame:
    """The indicators of complete bars that look at most 21 rows back.

    Columns that do not depend on each other are added in one step, which
    keeps the plan shallow; Spark still groups the windows by specification.
    """
    v = F.col("volume")
    pc = F.lag("close").over(_w())
    tr = F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - pc), F.abs(F.col("low") - pc))
    out = bars.withColumns({
        "returns": F.try_divide(F.col("close"), pc) - 1.0,
        "volume_z": F.try_divide(v - full_window(20, v, F.avg), full_window(20, v, F.stddev_samp)),
        "tr": tr,
    })
    r = F.col("returns")
    atr = full_window(14, F.col("tr"), F.avg)
    return out.withColumns({"rv_21": F.sqrt(full_window(21, r * r, F.sum)), "atr": atr,
                            "atr_norm": F.try_divide(atr, F.col("close"))})


def market_indicators(bars: DataFrame) -> DataFrame:
    """All daily indicators of complete bars, before any fill or warm-up drop."""
    return with_emas(rolling_indicators(bars))


def fill_and_trim(df: DataFrame, cols=MARKET_FEATURES) -> DataFrame:
    """Every feature takes its last non-NULL value, then rows still missing one are dropped."""
    running = _w().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = df.select(*[
        F.last(c, ignorenulls=True).over(running).alias(c) if c in cols else F.col(c)
        for c in df.columns])
    return filled.na.drop(how="any", subset=list(cols))


def market_features(bars: DataFrame) -> DataFrame:
    """The indicator table of complete bars: indicators, fill, warm-up drop."""
    ind = market_indicators(bars)
    out = fill_and_trim(ind.select(KEY, ORDER, "open", "high", "low", "close", "volume",
                                   *MARKET_FEATURES))
    return out


def extended_indicators(bars: DataFrame) -> DataFrame:
    """volatility_20d, momentum_10d, volume_anomaly, bb_width, trend_ema_50."""
    out = with_returns(bars)
    out = with_adjusted_ewms(out, [("close", 50, "ema_50")], [KEY], ORDER)
    r, v, c = F.col("returns"), F.col("volume"), F.col("close")
    return out.withColumns({
        "volatility_20d": full_window(20, r, F.stddev_samp),
        "momentum_10d": F.try_divide(c, F.lag("close", 10).over(_w())) - 1.0,
        "volume_anomaly": F.try_divide(v, full_window(20, v, F.avg)),
        "bb_width": F.try_divide(4.0 * full_window(20, c, F.stddev_samp), full_window(20, c, F.avg)),
        "trend_ema_50": F.try_divide(c, F.col("ema_50")) - 1.0,
    })
