"""Bars that cannot be right, and what hangs on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.clean import complete_bars
from riskloom.operators.indicators import market_features
from riskloom.operators.labels import risk_labels


def with_reasons(typed: DataFrame) -> DataFrame:
    """Add ``reasons``: all rules that a typed bar breaks. Missing values break none."""
    low, high = F.col("low"), F.col("high")
    outside = lambda c: (F.col(c) < low) | (F.col(c) > high)
    rules = {
        "a price of 0 or less": F.least("open", "high", "low", "close") <= 0,
        "a volume below 0": F.col("volume") < 0,
        "a high below the low": high < low,
        "an open outside low to high": outside("open"),
        "a close outside low to high": outside("close"),
    }
    return typed.withColumn("reasons", F.array_compact(F.array(*[F.when(broken, reason) for reason, broken in rules.items()])))


def implausible_bar_impact(typed: DataFrame) -> DataFrame:
    """Per symbol: how many risk labels change once implausible bars are set aside.

    Filling, features and thresholds are worked out again without these bars, but only for
    symbols that have some. ``labelled_days`` are the dates that have a label both times.
    """
    marked = with_reasons(typed)
    bars = marked.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.count_if(F.size("reasons") > 0).alias("implausible_bars"))
    labels = lambda rows: risk_labels(market_features(complete_bars(rows))).select("symbol", "date", "risk_label")
    hit = bars.where("implausible_bars > 0").select("symbol")
    cleaned = labels(marked.where(F.size("reasons") == 0).drop("reasons").join(hit, "symbol", "left_semi"))
    both = labels(typed).join(cleaned.withColumnRenamed("risk_label", "new_label"), ["symbol", "date"], "left")
    days = both.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("all_days"), F.count("new_label").alias("common_days"),
        F.count_if(F.col("risk_label") != F.col("new_label")).alias("relabelled_days"))
    common = F.when(F.col("implausible_bars") == 0, F.col("all_days")).otherwise(F.col("common_days"))
    return bars.join(days, "symbol", "left").select(
        "symbol", "bars", "implausible_bars", F.coalesce(common, F.lit(0)).alias("labelled_days"),
        F.coalesce("relabelled_days", F.lit(0)).alias("relabelled_days"))
