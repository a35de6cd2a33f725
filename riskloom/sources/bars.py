"""Landed exchange bars: typing, deduplication, quarantine, selection, snapshot.

Bars arrive as text, several times over: whole batches are re-delivered, a day
can be restated later and the benchmark index is re-downloaded by every daily
run. The typed table keeps one row per (symbol, day): the latest delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from riskloom.functions.parsing import decimal_or_null, trade_date

VALUE_COLS = ("open", "high", "low", "close", "volume")
TYPED_COLS = ("symbol", "date", *VALUE_COLS, "batch_id", "landed_at")
REJECT_REASON = "unparseable trade_date"


def coerce_bar_values(raw: DataFrame) -> DataFrame:
    """Each landed row with its five text cells as doubles; nothing dropped."""
    return raw.select(
        "symbol", "trade_date",
        *[decimal_or_null(c).alias(c) for c in VALUE_COLS],
        "batch_id", "landed_at")


def _dated(raw: DataFrame) -> DataFrame:
    return raw.withColumn("date", trade_date("trade_date"))


def rejected_bars(raw: DataFrame) -> DataFrame:
    """The landed rows whose trade_date is not a valid day, with a reason."""
    return (_dated(raw).filter(F.col("date").isNull()).drop("date")
            .withColumn("reason", F.lit(REJECT_REASON)))


def latest_deliveries(raw: DataFrame, *more_keys: str) -> DataFrame:
    """(symbol, date, latest): the delivery of each bar that counts, its values typed. With
    ``more_keys`` there is one for each of their values.

    The one with the largest (landed_at, batch_id) wins. Where several tie on both, each
    column takes its largest value among them, and is NULL only if none has one. Every column
    is a grouped ``max`` of its own, led by (landed_at, batch_id): partial aggregation on the
    map side folds the many re-deliveries of a hot symbol before the shuffle,
    which is keyed by (symbol, date) so a hot symbol spreads over its days.
    """
    dated = _dated(raw).filter(F.col("date").isNotNull())
    best = dated.groupBy("symbol", "date", *more_keys).agg(*[
        F.max(F.struct("landed_at", "batch_id", decimal_or_null(c).alias("value"))).alias(c) for c in VALUE_COLS])
    return best.select("symbol", "date", *more_keys, F.struct(
        "open.landed_at", "open.batch_id", *[F.col(f"{c}.value").alias(c) for c in VALUE_COLS]).alias("latest"))


def later_delivery(one: str, other: str) -> Column:
    """Of two structs as in :func:`latest_deliveries`, the one that counts; either may be NULL."""
    a, b = F.col(one), F.col(other)
    tied = (a["landed_at"] == b["landed_at"]) & (a["batch_id"] == b["batch_id"])
    merged = F.struct(a["landed_at"].alias("landed_at"), a["batch_id"].alias("batch_id"),
                      *[F.greatest(a[c], b[c]).alias(c) for c in VALUE_COLS])
    return F.when(tied, merged).otherwise(F.greatest(a, b))


def typed_values(delivery: str) -> list[Column]:
    """The five text values of a delivery as doubles."""
    return [decimal_or_null(F.col(f"{delivery}.{c}")).alias(c) for c in VALUE_COLS]


def scan_bars(raw: DataFrame) -> DataFrame:
    """Typed daily bars: one row per (symbol, date), the latest delivery winning (see
    :func:`latest_deliveries`). Nothing is filled."""
    return latest_deliveries(raw).select(
        "symbol", "date", *[f"latest.{c}" for c in VALUE_COLS], "latest.batch_id", "latest.landed_at")


def select_bars(bars: DataFrame, symbols: Sequence[str] | None = ("^ZXC50",),
                start=None, end=None) -> DataFrame:
    """Typed bars of the chosen symbols, start inclusive and end exclusive.

    ``symbols=None`` keeps every symbol; an absent bound is unbounded. The
    filters sit directly above the scan so they push down.
    """
    out = bars
    if symbols is not None:
        out = out.filter(F.col("symbol").isin(list(symbols)))
    if start is not None:
        out = out.filter(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(F.col("date") < F.lit(end).cast("date"))
    return out.select("symbol", "date", *VALUE_COLS)


def _has_table(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def snapshot_once(spark: SparkSession, produce, target: str) -> DataFrame:
    """Write ``produce()`` to ``target`` only when no table is stored there.

    An existing snapshot is never overwritten, and an empty folder counts as no
    table; the result is always read back from the target.
    """
    if not _has_table(spark, target):
        produce().write.mode("append").parquet(target)
    return spark.read.parquet(target)
