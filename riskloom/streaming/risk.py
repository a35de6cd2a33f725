"""Risk records written as trading days complete.

Each feature row of the bar stream carries the previous feature row's model
features (the lagged features of the training set). Every micro-batch scores
the rows that have them with one fixed stored model and upserts the records
into the file-backed history by (symbol, day). The upsert is keyed, and the
record's run_ts is derived from the batch's own data (its latest landing
time), so replaying a batch after a restart rewrites identical records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.model import RiskModel, predict
from riskloom.plans.history import HistoryStore
from riskloom.streaming.market import start_feature_stream


def score_batch(batch: DataFrame, batch_id: int, model: RiskModel, history: HistoryStore) -> None:
    rows = batch.filter(F.col("prev_ema_signal").isNotNull() & F.col("prev_volume_z").isNotNull()
                        & F.col("prev_atr_norm").isNotNull())
    lagged = rows.select("symbol", "date", F.col("prev_ema_signal").alias("ema_signal"),
                         F.col("prev_volume_z").alias("volume_z"), F.col("prev_atr_norm").alias("atr_norm"),
                         "landed_at").persist()
    if lagged.isEmpty():
        lagged.unpersist()
        return
    run_ts = lagged.agg(F.max("landed_at")).first()[0]
    scored = predict(model, lagged)
    records = scored.select(
        F.lit(1_000_000_000 + batch_id).cast("long").alias("run_id"), "symbol",
        F.col("date").alias("as_of_date"), F.col("prediction").alias("predicted_class"),
        "p_low", "p_medium", "p_high", F.lit(model.version).alias("model_version"),
        F.lit(run_ts).cast("timestamp").alias("run_ts"))
    history.upsert(records, number=batch_id)
    lagged.unpersist()


def start_risk_history(stream: DataFrame, model: RiskModel, history: HistoryStore, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that scores each completed day into the history store."""
    return start_feature_stream(
        stream, checkpoint, lambda rows, _, batch_id: score_batch(rows, batch_id, model, history), trigger)
