"""The modelling table and what each model fit needs from it.

Nothing looks ahead: features are those of the previous trading row of the
same symbol, thresholds come from the unshifted rows, and walk-forward folds
split on dates so a day of every symbol sits on one side of a split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.labels import risk_labels

MODEL_FEATURES = ("ema_signal", "volume_z", "atr_norm")
SIGNALS = ("news_impact", "news_uncertainty", "negative_shock", "sent_momentum", "headline_intensity")
N_FOLDS = 5


def require_columns(df: DataFrame, cols: Sequence[str], what: str = "input") -> None:
    """Fail, naming them, when columns are missing (checks the schema only)."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing columns: {missing}")


def select_features(df: DataFrame, cols: Sequence[str] = MODEL_FEATURES,
                    label: str = "risk_label") -> DataFrame:
    """Keys, the feature columns in order and the label; fails naming missing ones."""
    require_columns(df, ["symbol", "date", *cols, label], "feature table")
    return df.select("symbol", "date", *cols, label)


def neutral_sentiment(df: DataFrame, col: str = "sentiment_neg_prob") -> DataFrame:
    """A constant 0.0 sentiment column, for market rows when no news is used."""
    return df.withColumn(col, F.lit(0.0))


def lag_features(df: DataFrame, cols: Sequence[str] = MODEL_FEATURES, key: str = "symbol",
                 order: str = "date") -> DataFrame:
    """``cols`` take the preceding row's values within a key; nothing else moves."""
    require_columns(df, cols, "feature table")
    w = Window.partitionBy(key).orderBy(order)
    return df.select(*[F.lag(c).over(w).alias(c) if c in cols else F.col(c) for c in df.columns])


def training_set(features: DataFrame, cols: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Label each day, lag the features one row, drop rows without all features."""
    require_columns(features, ["symbol", "date", "rv_21", *cols], "feature table")
    labelled = risk_labels(features).select("symbol", "date", *cols, "risk_label")
    return lag_features(labelled, cols).na.drop(how="any", subset=list(cols))


def merge_signals(features: DataFrame, signals: DataFrame,
                  signal_cols: Sequence[str] = SIGNALS) -> DataFrame:
    """Attach the day's news signals to every market row; 0.0 when there was none.

    The signal table has one row per calendar day with news, so it is bounded
    by the calendar; Spark's size-checked broadcast (or AQE at run time)
    decides whether it is shipped whole or joined by shuffle.
    """
    sig = signals.select("date", *signal_cols)
    joined = features.join(sig, on="date", how="left")
    return joined.select(*features.columns,
                         *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in signal_cols])


def walk_forward_folds(dates: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """(fold, date, role) for ``n_folds`` expanding train/validation splits.

    ``dates`` holds one column ``date``; its distinct values are numbered in
    order. That numbering runs in a single partition, which is safe because the
    distinct trading dates are bounded by the calendar (about 250 a year),
    whatever the number of symbols or rows.
    """
    parts = n_folds + 1
    d = dates.select("date").distinct()
    numbered = d.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("i"),
                        F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
    t = F.floor(F.col("n") / parts)
    k = F.explode(F.sequence(F.lit(1), F.lit(n_folds))).alias("fold")
    start = F.col("n") - (parts - F.col("fold")) * t
    end = F.col("n") - (n_folds - F.col("fold")) * t
    folds = numbered.filter(F.floor(F.col("n") / parts) > 0).select("date", "i", "n", k)
    role = (F.when(F.col("i") < start, F.lit("train"))
             .when(F.col("i") < end, F.lit("validation")))
    return (folds.withColumn("role", role).filter(F.col("role").isNotNull())
            .select(F.col("fold").cast("int").alias("fold"), "date", "role"))


def class_weights(training: DataFrame, folds: DataFrame) -> DataFrame:
    """Balanced weights n / (classes present x class count) for every fit.

    Rows are first reduced to counts per (date, label), so the join to the fold
    table touches a calendar-sized table, not the training rows.
    """
    per_day = training.groupBy("date", "risk_label").agg(F.count(F.lit(1)).alias("c"))
    train_dates = folds.filter(F.col("role") == "train").select("fold", "date")
    in_folds = per_day.join(train_dates, on="date", how="inner").select("fold", "risk_label", "c")
    all_rows = per_day.select(F.lit(0).alias("fold"), "risk_label", "c")
    counts = in_folds.unionByName(all_rows).groupBy("fold", "risk_label").agg(F.sum("c").alias("rows"))
    fit = Window.partitionBy("fold")
    return counts.select(
        F.col("fold").cast("int").alias("fold"), F.col("risk_label").cast("int").alias("risk_label"),
        "rows",
        (F.sum("rows").over(fit) / (F.count(F.lit(1)).over(fit) * F.col("rows"))).alias("weight"))


def scale_features(training: DataFrame, cols: Sequence[str] = MODEL_FEATURES, fit_until=None,
                   per_symbol: bool = False, key: str = "symbol") -> DataFrame:
    """z-score ``cols`` with mean and population deviation of the fitted rows.

    Fitted rows are those dated on or before ``fit_until`` (all rows when
    None). Pooled statistics are a handful of numbers brought to the driver;
    per-symbol statistics are window aggregates over the symbol partition.
    A zero deviation, or no fitted rows, gives NULL.
    """
    fitted = F.lit(True) if fit_until is None else (F.col("date") <= F.lit(fit_until).cast("date"))
    if per_symbol:
        w = Window.partitionBy(key)
        stats = {c: (F.avg(F.when(fitted, F.col(c))).over(w),
                     F.stddev_pop(F.when(fitted, F.col(c))).over(w)) for c in cols}
    else:
        row = training.filter(fitted).agg(
            *[F.avg(c).alias(f"m_{c}") for c in cols],
            *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
        stats = {c: (F.lit(row[f"m_{c}"]).cast("double"), F.lit(row[f"s_{c}"]).cast("double"))
                 for c in cols}
    return training.select(*[
        F.try_divide(F.col(c) - stats[c][0], stats[c][1]).alias(c) if c in cols else F.col(c)
        for c in training.columns])


def monthly_feature_drift(training: DataFrame, cols: Sequence[str] = MODEL_FEATURES,
                          key: str = "symbol") -> DataFrame:
    """Per symbol and calendar month: rows, each feature's mean, and its shift
    from the symbol's whole-history mean in units of the symbol's population
    deviation (NULL when that deviation is 0).

    Whole-history statistics are window aggregates over the symbol partition,
    so the monthly group-by reuses that partitioning and nothing is joined.
    """
    whole = Window.partitionBy(key)
    stats = training.select(key, F.trunc("date", "month").alias("month"), *cols,
                            *[F.avg(c).over(whole).alias(f"__m_{c}") for c in cols],
                            *[F.stddev_pop(c).over(whole).alias(f"__s_{c}") for c in cols])
    g = stats.groupBy(key, "month").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(c).alias(f"{c}_mean") for c in cols],
        *[F.first(f"__m_{c}").alias(f"__m_{c}") for c in cols],
        *[F.first(f"__s_{c}").alias(f"__s_{c}") for c in cols])
    return g.select(key, "month", "rows", *[F.col(f"{c}_mean") for c in cols],
                    *[F.try_divide(F.col(f"{c}_mean") - F.col(f"__m_{c}"), F.col(f"__s_{c}")).alias(f"{c}_shift")
                      for c in cols])
