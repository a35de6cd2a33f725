"""Sentiment against market returns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.stats import correlation
from riskloom.operators.sentiment import SIGNALS


def lead_lag_correlation(daily: DataFrame, bench_returns: DataFrame, max_lag: int = 5) -> DataFrame:
    """Pearson correlation of sent_mean on trading day T_i with the return at T_(i+k).

    The benchmark's return rows are numbered in date order (one per trading
    day, a calendar-sized table), the first, which has no return, included; sentiment joins on the date, and each lag
    pairs row i with row i+k by an equi-join on the shifted number. One global
    aggregate per lag follows; only eleven rows come out.
    """
    r = bench_returns.select("date", "returns")
    numbered = r.select("date", "returns", F.row_number().over(Window.orderBy("date")).alias("i"))
    sent = numbered.join(daily.select("date", "sent_mean"), on="date", how="inner").select("i", "sent_mean")
    lags = sent.select("i", "sent_mean", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag"))
    target = numbered.filter(F.col("returns").isNotNull()).select(F.col("i").alias("j"), "returns")
    pairs = lags.join(target, lags["i"] + lags["lag"] == target["j"], "inner")
    g = pairs.groupBy("lag").agg(F.count(F.lit(1)).alias("n_pairs"), correlation("sent_mean", "returns").alias("c"),
                                 F.var_samp("sent_mean").alias("vx"), F.var_samp("returns").alias("vy"))
    all_lags = lags.sparkSession.range(-max_lag, max_lag + 1).select(F.col("id").cast("int").alias("lag"))
    out = all_lags.join(g, on="lag", how="left")
    ok = (F.col("n_pairs") >= 3) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return out.select(F.col("lag").cast("int"), F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
                      F.when(ok, F.col("c")).alias("correlation"))


def signal_validity(bench_returns: DataFrame, weightings: Mapping[str, DataFrame], least_pairs: int = 30) -> DataFrame:
    """Does a news signal go with larger benchmark moves on the next trading day?

    ``weightings`` names tables of daily signals, one for each way of weighting headlines.
    One row per weighting and signal: the pairs of a signal's value on a trading day and the
    size of the next one's return, and their Pearson correlation. It is NULL with fewer than
    ``least_pairs`` pairs or when one side never changes.
    """
    after = F.abs(F.lead("returns").over(Window.orderBy("date")))  # one row per trading day
    pairs = bench_returns.select("date", after.alias("move")).where("move is not null")
    columns = []
    for i, (name, table) in enumerate(weightings.items()):
        pairs = pairs.join(table.select("date", *[F.col(s).alias(f"{s}_{i}") for s in SIGNALS]), "date")
        columns += [(name, s, f"{s}_{i}") for s in SIGNALS]
    varies = lambda c: F.min(c) < F.max(c)
    found = pairs.agg(*[
        F.struct(F.lit(name).alias("weighting"), F.lit(signal).alias("signal"), F.count(F.lit(1)).alias("n_pairs"),
                 F.when((F.count(F.lit(1)) >= least_pairs) & varies(c) & varies("move"), correlation(c, "move")).alias("correlation")).alias(c)
        for name, signal, c in columns])
    return found.select(F.inline(F.array(*[c for _, _, c in columns])))


def price_divergence(bench_returns: DataFrame, daily: DataFrame, return_band: float = 0.01,
                     sentiment_band: float = 0.1) -> DataFrame:
    """Days on which the benchmark and the day's news point in opposite directions, both by
    more than their band."""
    r, mood = F.col("returns"), F.col("sent_mean")
    direction = (F.when((r > return_band) & (mood < -sentiment_band), "price_up")
                 .when((r < -return_band) & (mood > sentiment_band), "price_down"))
    both = bench_returns.select("date", "returns").join(daily.select("date", "sent_mean", "headline_count"), "date")
    return both.withColumn("direction", direction).where("direction is not null")
