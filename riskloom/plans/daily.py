"""The daily entry point: features and signals, model, predictions, attributions,
history record and an optional crisis back-test for one as-of date."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.dataset import MODEL_FEATURES, SIGNALS, merge_signals, training_set
from riskloom.operators.history import align_predictions, current_records
from riskloom.operators.labels import risk_labels
from riskloom.operators.metrics import crisis_backtest
from riskloom.operators.model import predict
from riskloom.plans.history import HistoryStore
from riskloom.plans.model import explain, load_or_train


@dataclass
class DailyRun:
    records: DataFrame
    attributions_location: str
    backtest_location: str | None
    action: str


def daily_risk_run(spark: SparkSession, features: DataFrame, signals: DataFrame | None, as_of,
                   model_location: str, history: HistoryStore, output_location: str,
                   retrain: bool = False, use_sentiment: bool = True, backtest: bool = False,
                   crisis_windows: DataFrame | None = None, run_ts: dt.datetime | None = None) -> DailyRun:
    """Score ``as_of`` for every symbol that has a training row that day.

    With ``use_sentiment`` the five news signals are merged into the market
    rows and, like the market features, lagged one row. The model comes from
    the store (trained only when forced or when its feature list differs).
    The day's records replace that day in the history store, so afterwards the
    current history of the day is exactly this run's rows; a rerun replaces them.
    """
    names = list(MODEL_FEATURES)
    base = features
    if use_sentiment:
        if signals is None:
            raise ValueError("use_sentiment needs the daily signal table")
        base = merge_signals(features, signals)
        names += list(SIGNALS)
    training = training_set(base, names).persist()
    fitted = load_or_train(spark, training, model_location, names, retrain=retrain)
    model = fitted.model
    day = training.filter(F.col("date") == F.lit(as_of).cast("date"))
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    run_id_row = history.read().agg(F.max("run_id")).first()
    run_id = (run_id_row[0] or 0) + 1
    scored = predict(model, day)
    records = scored.select(
        "symbol", F.col("date").alias("as_of_date"), F.col("prediction").alias("predicted_class"),
        "risk_name", "p_low", "p_medium", "p_high", F.lit(model.version).alias("model_version"),
        F.lit(run_ts).cast("timestamp").alias("run_ts"), F.lit(run_id).cast("long").alias("run_id"))
    records = records.persist()
    attr_loc = f"{output_location}/attributions/as_of={as_of}"
    explain(model, day).write.mode("overwrite").parquet(attr_loc)
    history.upsert(records.drop("risk_name"), replace_days=True)
    bt_loc = None
    if backtest and crisis_windows is not None:
        current = current_records(history.read())
        aligned = align_predictions(current, risk_labels(features))
        bt_loc = f"{output_location}/crisis_backtest"
        crisis_backtest(aligned, crisis_windows).write.mode("overwrite").parquet(bt_loc)
    out = records.select("symbol", "as_of_date", "predicted_class", "risk_name", "p_low", "p_medium", "p_high",
                         "model_version", "run_ts")
    training.unpersist()
    return DailyRun(out, attr_loc, bt_loc, fitted.action)
