"""Reports over bars and indicator tables: chart tables, events, risk statistics,
data-quality figures.

Per-symbol statistics are windows or group-bys on ``symbol``, which reuse the
partitioning of the indicator table. Joins against the benchmark or the
trading calendar join a table bounded by the calendar (one row per day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.parsing import decimal_or_null, trade_date, utc_date
from riskloom.functions.stats import correlation
from riskloom.sources.bars import VALUE_COLS

BENCHMARK = "^ZXC50"


def _w(key="symbol", order="date"):
    return Window.partitionBy(key).orderBy(order)


def price_risk_series(features: DataFrame, symbols: Sequence[str] | None = None,
                      start=None, end=None) -> DataFrame:
    """close, rv_21 and atr_norm by date, optionally for some symbols and an inclusive range."""
    out = features
    if symbols is not None:
        out = out.filter(F.col("symbol").isin(list(symbols)))
    if start is not None:
        out = out.filter(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(F.col("date") <= F.lit(end).cast("date"))
    return out.select("symbol", "date", "close", "rv_21", "atr_norm")


def filter_date_window(features: DataFrame, start, end) -> DataFrame:
    """Rows with start <= date <= end. Apply to an indicator table computed over
    the full history, so the range never changes a row's warm-up."""
    return features.filter(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def ema_crossovers(features: DataFrame) -> DataFrame:
    """Rows whose ema_signal sign differs from the previous row's; 'up' or 'down'."""
    w = _w()
    prev = F.lag("ema_signal").over(w)
    marked = features.select("symbol", "date", "ema_signal", prev.alias("prev_signal"))
    s, p = F.signum("ema_signal"), F.signum("prev_signal")
    return (marked.filter(F.col("prev_signal").isNotNull() & (s != p))
            .select("symbol", "date", "ema_signal", "prev_signal",
                    F.when(s > p, F.lit("up")).otherwise(F.lit("down")).alias("direction")))


def volume_shocks(features: DataFrame, band: float = 2.0) -> DataFrame:
    """Rows with |volume_z| strictly above ``band``; side 'high' or 'low'."""
    z = F.col("volume_z")
    return (features.filter(F.abs(z) > band)
            .select("symbol", "date", "volume", "volume_z",
                    F.when(z > band, F.lit("high")).otherwise(F.lit("low")).alias("side")))


def preview(features: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by (symbol, date): a top-n that never depends on partitioning."""
    return (features.select("symbol", "date", "close", "rv_21", "ema_signal", "volume_z", "atr_norm")
            .orderBy("symbol", "date").limit(n))


def index_beta(returns: DataFrame, benchmark: str = BENCHMARK, min_days: int = 60) -> DataFrame:
    """Beta and correlation of each symbol's daily returns against the benchmark's.

    The benchmark's returns are one row per trading day; joining them on date
    is a join to a calendar-sized table. Beta is cov/var over common days.
    """
    r = returns.filter(F.col("returns").isNotNull())
    bench = (r.filter(F.col("symbol") == benchmark)
              .select("date", F.col("returns").alias("__rb")))
    others = r.filter(F.col("symbol") != benchmark).select("symbol", "date", "returns")
    joined = others.join(bench, on="date", how="left")
    both = F.col("__rb").isNotNull()
    x, y = F.when(both, F.col("returns")), F.when(both, F.col("__rb"))
    agg = joined.groupBy("symbol").agg(
        F.count(y).alias("common_days"), F.covar_samp(x, y).alias("__cov"),
        F.var_samp(y).alias("__var"), correlation(x, y).alias("__corr"))
    ok = (F.col("common_days") >= min_days) & (F.col("__var") > 0)
    return agg.select(
        "symbol", "common_days",
        F.when(ok, F.col("__cov") / F.col("__var")).alias("beta"),
        F.when(ok, F.col("__corr")).alias("correlation"))


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Largest fall from a running closing peak, with the peak and trough dates."""
    running = _w().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("symbol")
    peaked = bars.select("symbol", "date", "close", F.max("close").over(running).alias("peak"))
    dd = peaked.withColumn("dd", F.when(F.col("peak") != 0, 1.0 - F.col("close") / F.col("peak")))
    with_max = dd.withColumn("mdd", F.max("dd").over(whole))
    with_trough = with_max.withColumn(
        "trough_date", F.min(F.when(F.col("dd") == F.col("mdd"), F.col("date"))).over(whole))
    with_tpeak = with_trough.withColumn(
        "trough_peak", F.max(F.when(F.col("date") == F.col("trough_date"), F.col("peak"))).over(whole))
    return with_tpeak.groupBy("symbol").agg(
        F.first("mdd").alias("max_drawdown"),
        F.min(F.when((F.col("date") <= F.col("trough_date")) & (F.col("close") == F.col("trough_peak")),
                     F.col("date"))).alias("peak_date"),
        F.first("trough_date").alias("trough_date"))


def historical_var(returns: DataFrame) -> DataFrame:
    """One-day historical VaR at 95% and 99% and expected shortfall at 95%."""
    r = returns.filter(F.col("returns").isNotNull()).select("symbol", "returns")
    whole = Window.partitionBy("symbol")
    q05 = F.percentile("returns", F.lit(0.05)).over(whole)
    q01 = F.percentile("returns", F.lit(0.01)).over(whole)
    marked = r.withColumn("__q05", q05).withColumn("__q01", q01)
    return marked.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_returns"),
        (-F.first("__q05")).alias("var_95"), (-F.first("__q01")).alias("var_99"),
        (-F.avg(F.when(F.col("returns") <= F.col("__q05"), F.col("returns")))).alias("es_95"))


def missing_trading_days(bars: DataFrame) -> DataFrame:
    """Calendar days inside each symbol's first..last date on which it has no bar.

    The calendar (every date any symbol traded) is numbered once; each bar gets
    its day number by a join to that calendar-sized table, a gap between two
    consecutive bars of a symbol becomes the range of numbers between them, and
    only those ranges are expanded. Work is proportional to bars plus gaps.
    """
    days = bars.select("date").distinct()
    calendar = days.select("date", (F.row_number().over(Window.orderBy("date"))).alias("day_no"))
    numbered = bars.select("symbol", "date").join(calendar, on="date", how="inner")
    gaps = (numbered.select("symbol", "day_no", F.lag("day_no").over(_w("symbol", "day_no")).alias("prev_no"))
            .filter(F.col("day_no") - F.col("prev_no") > 1))
    missing = gaps.select("symbol", F.explode(F.sequence(F.col("prev_no") + 1, F.col("day_no") - 1)).alias("day_no"))
    return missing.join(calendar, on="day_no", how="inner").select("symbol", "date")


def bars_quality_report(raw: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per symbol: copies, bad dates, restatements, bad cells, late rows, coverage.

    Landed rows are first folded into distinct rows with their copy count (a
    group-by on all columns, partially aggregated before the shuffle), so the
    many re-deliveries of a hot symbol shrink before anything is keyed by symbol.
    """
    cols = raw.columns
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    bad_cells = sum((F.when(decimal_or_null(c).isNull(), 1).otherwise(0) for c in VALUE_COLS), F.lit(0))
    d = distinct_rows.withColumn("date", trade_date("trade_date"))
    per_symbol = d.groupBy("symbol").agg(
        F.sum("copies").alias("landed_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(F.col("date").isNull(), F.col("copies"))), F.lit(0)).alias("rejected_dates"),
        F.sum(bad_cells * F.col("copies")).alias("null_cells"),
        F.coalesce(F.sum(F.when(F.datediff(utc_date("landed_at"), F.col("date")) > late_after_days,
                                F.col("copies"))), F.lit(0)).alias("late_rows"))
    versions = (d.filter(F.col("date").isNotNull())
                 .groupBy("symbol", "date").agg(F.count_distinct(F.struct(*VALUE_COLS)).alias("__v")))
    per_day = versions.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("symbol_days"),
        F.sum((F.col("__v") >= 2).cast("long")).alias("restated_days"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    out = per_symbol.join(per_day, on="symbol", how="left")
    return out.select(
        "symbol", "landed_rows", "duplicate_rows", "rejected_dates",
        F.coalesce("symbol_days", F.lit(0)).alias("symbol_days"),
        F.coalesce("restated_days", F.lit(0)).alias("restated_days"),
        F.col("null_cells").cast("long").alias("null_cells"), "late_rows", "first_date", "last_date")


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per top-level column: SQL type name, all rows, non-NULL rows.

    A single aggregate of ``count`` expressions, partially aggregated on every
    task; only the one-row result is reshaped.
    """
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f"__nn{i}") for i, f in enumerate(fields)])
    cells = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"__nn{i}").alias("non_null"), F.lit(i).alias("pos"))
        for i, f in enumerate(fields)]))
    return agg.select("__rows", cells.alias("c")).select(
        F.lit(table_name).alias("table_name"), F.col("c.column_name").alias("column_name"),
        F.col("c.data_type").alias("data_type"), F.col("__rows").alias("rows"),
        F.col("c.non_null").alias("non_null"))


def sector_risk_breadth(labels: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per day and sector: labelled symbols, High ones, and their share.

    Symbols missing from the instrument master join the NULL-sector group.
    """
    inst = instruments.select("symbol", "sector")
    joined = labels.select("symbol", "date", "risk_label").join(inst, on="symbol", how="left")
    return joined.groupBy("date", "sector").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.sum((F.col("risk_label") == 2).cast("long")).alias("high_symbols")
    ).withColumn("high_share", F.col("high_symbols") / F.col("symbols"))
