"""The risk history: an append-only log of daily predictions and its current view.

Daily runs append records; a rerun of a day appends new records for the same
(symbol, day). The current view keeps the latest record per key. Every
operator here is a group-by on (symbol, as_of_date) or a join on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.labels import risk_name

HISTORY_COLS = ("symbol", "as_of_date", "run_id", "predicted_class", "p_low", "p_medium", "p_high",
                "model_version", "run_ts")
KEY = ("symbol", "as_of_date")


def current_records(history: DataFrame, with_count: bool = True) -> DataFrame:
    """One row per (symbol, as_of_date): the latest run_ts wins, ties to the larger run_id.

    A grouped ``max`` over a struct led by (run_ts, run_id); it is partially
    aggregated before the shuffle, so a key repeated by many reruns stays cheap.
    """
    rest = [c for c in HISTORY_COLS if c not in (*KEY, "run_ts", "run_id")]
    aggs = [F.max(F.struct("run_ts", "run_id", *rest)).alias("w")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("records"))
    g = history.groupBy(*KEY).agg(*aggs)
    cols = [F.col("symbol"), F.col("as_of_date")] + [F.col(f"w.{c}").alias(c) for c in HISTORY_COLS[2:]]
    if with_count:
        cols.append(F.col("records"))
    return g.select(*cols)


def upsert_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History after merging ``batch``: the batch's record replaces a key it has.

    Within the batch the latest run_ts per key wins. Keys the batch does not
    touch keep their current record. Idempotent: merging the same batch again
    yields the same rows.
    """
    b = current_records(batch.select(*HISTORY_COLS), with_count=False)
    kept = current_records(history.select(*HISTORY_COLS), with_count=False).join(
        b.select(*KEY), on=list(KEY), how="left_anti")
    return kept.unionByName(b)


def align_predictions(current: DataFrame, labels: DataFrame) -> DataFrame:
    """Current predictions matched with the same day's actual label and rv_21."""
    lab = labels.select("symbol", "date", "risk_label", "rv_21")
    pred = current.select("symbol", F.col("as_of_date").alias("date"), "predicted_class",
                          "p_low", "p_medium", "p_high", "model_version")
    joined = lab.join(pred, on=["symbol", "date"], how="inner")
    return joined.select("symbol", "date", "risk_label", "rv_21", "predicted_class",
                         "p_low", "p_medium", "p_high", "model_version")


def latest_verdict(current: DataFrame) -> DataFrame:
    """Each symbol's most recent record: class, its name and P(High)."""
    g = current.groupBy("symbol").agg(
        F.max(F.struct("as_of_date", "predicted_class", "p_high")).alias("w"))
    return g.select("symbol", F.col("w.as_of_date").alias("as_of_date"),
                    F.col("w.predicted_class").alias("predicted_class"),
                    risk_name(F.col("w.predicted_class")).alias("risk_name"),
                    F.col("w.p_high").alias("p_high"))


def daily_prediction_mix(current: DataFrame) -> DataFrame:
    """Per day: symbols, counts per predicted class, High share, mean P(High)."""
    c = F.col("predicted_class")
    return current.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.sum((c == 0).cast("long")).alias("n_low"),
        F.sum((c == 1).cast("long")).alias("n_medium"),
        F.sum((c == 2).cast("long")).alias("n_high"),
        F.avg("p_high").alias("mean_p_high")
    ).select("as_of_date", "symbols", "n_low", "n_medium", "n_high",
             (F.col("n_high") / F.col("symbols")).alias("high_share"), "mean_p_high")


def risk_regime_series(features: DataFrame, current: DataFrame) -> DataFrame:
    """Close and recorded P(High) by date, for days with both."""
    pred = current.select("symbol", F.col("as_of_date").alias("date"), "p_high")
    return features.select("symbol", "date", "close").join(pred, on=["symbol", "date"], how="inner")
