"""Indicator tables extended as bars land, with per-symbol state.

Bars arrive in (landed_at, batch_id) order. A bar is accepted when its date is
later than every date already accepted for its symbol, so copies, restatements
and late rows of earlier days are ignored and the first delivery of a day
wins.

Each micro-batch is first reduced to one row per (symbol, date), which spreads
a symbol that is delivered again and again over its days. Only then do rows meet
their symbol's state, one row in a table beside the checkpoint:

* the last 21 bars with filled values, from which the rolling windows go on;
* the numbers of complete rows and the two exponential sums, which go on exactly:
  S_(t+j) = b^j S_t + the sum over the new rows alone;
* the last known value of every feature.

All of it is column expressions. State and results are written per micro-batch
id, so the replay of a batch after a restart rewrites the same folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from riskloom.functions.ewm import decay, with_adjusted_ewms
from riskloom.functions.parsing import trade_date
from riskloom.operators.dataset import MODEL_FEATURES
from riskloom.operators.indicators import MARKET_FEATURES, rolling_indicators
from riskloom.session import plan_unions_safely, remove_own
from riskloom.sources.bars import VALUE_COLS, rejected_bars, typed_values

#: Bars kept for each symbol; the longest window takes 21 returns.
TAIL_ROWS = 21
SPANS = {"ema12": 12, "ema26": 26}
_TAIL = "array<struct<date:date," + ",".join(f"{c}:double" for c in VALUE_COLS) + ">>"
_KNOWN = "struct<" + ",".join(f"{c}:double" for c in MARKET_FEATURES) + ">"
_STATE = f"symbol string, last_date date, tail {_TAIL}, n bigint, ema12 double, ema26 double, known {_KNOWN}"
_FEATURE_COLS = ("symbol", "date", *VALUE_COLS, *MARKET_FEATURES)


def _first_deliveries(raw: DataFrame) -> DataFrame:
    """(symbol, date, first): of each day the delivery that landed first."""
    dated = raw.withColumn("date", trade_date("trade_date")).where("date is not null")
    return dated.groupBy("symbol", "date").agg(F.min(F.struct("landed_at", "batch_id", *VALUE_COLS)).alias("first"))


def _in_order(firsts: DataFrame) -> DataFrame:
    """The deliveries whose date is later than all that landed before them. Later deliveries of
    a day never are, so the first of each are enough."""
    before = Window.partitionBy("symbol").orderBy("first.landed_at", "first.batch_id", "date").rowsBetween(
        Window.unboundedPreceding, -1)
    return firsts.withColumn("newest", F.max("date").over(before)).where("newest is null or date > newest").drop("newest")


def accepted_bars(raw: DataFrame) -> DataFrame:
    """The bars that a stream over all of ``raw`` accepts, typed."""
    return _in_order(_first_deliveries(raw)).select("symbol", "date", *typed_values("first"), "first.batch_id", "first.landed_at")


def _running(c: str | Column) -> Column:
    up_to_now = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(c, ignorenulls=True).over(up_to_now)


def _all_known(prefix: str = "") -> Column:
    return F.expr(" and ".join(f"{prefix}{c} is not null" for c in MARKET_FEATURES))


def extend_series(raw: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take landed rows into the series that ``state`` describes.

    Returns the new rows and the symbols' new states. Rows have the indicators, ``emitted``
    (all indicators are known), ``landed_at`` and the model features of the row before.
    """
    firsts = _first_deliveries(raw).join(state.select("symbol", "last_date"), "symbol", "left")
    fresh = _in_order(firsts.where("last_date is null or date > last_date").drop("last_date"))
    fresh = fresh.select("symbol", "date", *typed_values("first"), "first.landed_at", F.lit(True).alias("fresh"))
    touched = state.join(fresh.select("symbol").distinct(), "symbol", "left_semi")
    tail = touched.select("symbol", F.inline("tail")).withColumns({"landed_at": F.lit(None).cast("timestamp"), "fresh": F.lit(False)})
    bars = tail.unionByName(fresh)
    bars = bars.select("symbol", "date", *[_running(c).alias(c) for c in VALUE_COLS], "landed_at", "fresh")

    rows = rolling_indicators(bars.na.drop(subset=list(VALUE_COLS)))
    # Exponential means of the new rows alone, numbered from 1, to which the earlier sums are added.
    rows = with_adjusted_ewms(rows, [("close", span, name) for name, span in SPANS.items()], ["symbol", "fresh"], "date")
    number = F.row_number().over(Window.partitionBy("symbol", "fresh").orderBy("date"))
    before = touched.select("symbol", "known", F.col("n").alias("n0"), *[F.col(c).alias(f"{c}_sum0") for c in SPANS])
    rows = rows.withColumn("j", number).where("fresh").join(before, "symbol", "left")
    total = F.coalesce("n0", F.lit(0)) + F.col("j")
    for name, span in SPANS.items():
        b = decay(span)
        weight = lambda n: (1 - F.pow(F.lit(b), n)) / (1 - b)
        rows = rows.withColumn(f"{name}_sum", F.col(name) * weight(F.col("j")) + F.pow(F.lit(b), "j") * F.coalesce(f"{name}_sum0", F.lit(0.0)))
        rows = rows.withColumn(name, F.col(f"{name}_sum") / weight(total))
    rows = rows.withColumns({"ema_signal": F.col("ema12") - F.col("ema26"), "n": total})
    rows = rows.withColumns({c: F.coalesce(_running(c), F.col(f"known.{c}")) for c in MARKET_FEATURES})
    rows = rows.withColumn("emitted", _all_known())
    series = Window.partitionBy("symbol").orderBy("date")
    earlier = F.when(_all_known("known."), F.col("known"))
    own = F.when(F.col("emitted"), F.struct(*MARKET_FEATURES))
    previous = F.coalesce(F.lag(own).over(series), F.when(F.row_number().over(series) == 1, earlier))
    rows = rows.withColumn("previous", previous).select(
        *_FEATURE_COLS, "landed_at", "emitted", "n", *[f"{c}_sum" for c in SPANS],
        *[F.col(f"previous.{c}").alias(f"prev_{c}") for c in MODEL_FEATURES])

    tails = bars.groupBy("symbol").agg(F.max("date").alias("last_date"), F.expr(
        f"slice(reverse(array_sort(collect_list(struct(date, {', '.join(VALUE_COLS)})))), 1, {TAIL_ROWS})").alias("tail"))
    sums = rows.groupBy("symbol").agg(F.max_by(F.struct("n", *[F.col(f"{c}_sum").alias(c) for c in SPANS],
                                                        F.struct(*MARKET_FEATURES).alias("known")), "date").alias("s"))
    # A symbol may have new bars but no complete one yet; it then has no sums.
    ended = tails.join(sums, "symbol", "left").select("symbol", "last_date", "tail", "s.*")
    return rows, state.join(ended.select("symbol"), "symbol", "left_anti").unionByName(ended)


def start_feature_stream(stream: DataFrame, checkpoint: str, take: Callable[[DataFrame, DataFrame, int], None],
                         trigger: dict | None = None) -> StreamingQuery:
    """Extend every symbol's series as bars land.

    ``take(rows, landed, batch_id)`` gets the new indicator rows of each micro-batch and the
    landed rows themselves. It may be called again for the last batch after a restart.
    """
    spark, states, written = stream.sparkSession, f"{checkpoint}/series", []
    plan_unions_safely(spark)

    def run(landed: DataFrame, batch_id: int) -> None:
        try:
            last = spark.read.parquet(states).where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
        except AnalysisException:  # the first batch
            last = None
        state = spark.createDataFrame([], _STATE) if last is None else spark.read.schema(_STATE).parquet(f"{states}/batch={last}")
        rows, state = extend_series(landed, state)
        rows = rows.persist()
        take(rows.where("emitted"), landed, batch_id)
        state.write.mode("overwrite").parquet(f"{states}/batch={batch_id}")
        rows.unpersist()
        written.append(f"{states}/batch={batch_id}")
        if len(written) > 2:  # a replay needs only the state before the last batch
            remove_own(spark, written.pop(0))

    return (stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{checkpoint}/query")
            .trigger(**(trigger or {"availableNow": True})).start())


def start_market_features(stream: DataFrame, features_path: str, rejects_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append new indicator rows to one table, and rows with an unparseable date to another.
    Both have a folder for each micro-batch."""

    def take(rows: DataFrame, landed: DataFrame, batch_id: int) -> None:
        rows.select(*_FEATURE_COLS).write.mode("overwrite").parquet(f"{features_path}/batch={batch_id}")
        rejected_bars(landed).write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")

    return start_feature_stream(stream, checkpoint, take, trigger)


def volume_alerts(features: DataFrame, band: float = 2.0) -> DataFrame:
    z = F.col("volume_z")
    return (features.filter(F.abs(z) > band)
            .select("symbol", "date", "volume", "volume_z",
                    F.when(z > band, F.lit("high")).otherwise(F.lit("low")).alias("side")))


def start_volume_alerts(stream: DataFrame, alerts_path: str, checkpoint: str, band: float = 2.0,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the alert stream: one row per (symbol, day) whose volume_z leaves the band."""

    def take(rows: DataFrame, landed: DataFrame, batch_id: int) -> None:
        volume_alerts(rows, band).write.mode("overwrite").parquet(f"{alerts_path}/batch={batch_id}")

    return start_feature_stream(stream, checkpoint, take, trigger)
