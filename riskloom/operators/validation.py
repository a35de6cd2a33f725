"""How well risk models do on days that they could not know.

Labels depend on volatility thresholds, and thresholds on history. Here every fit has its own
ones, from the days before its cut-off only, as has anything else that it learns. Any number
of overlapping cut-offs is worked out in the same jobs, each row carrying the number of its fit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.dataset import MODEL_FEATURES, lag_features, training_set, walk_forward_folds
from riskloom.operators.labels import HIGH_Q, LOW_Q, label_expr, risk_labels
from riskloom.operators.metrics import log_loss
from riskloom.operators.model import BoostingParams, fit_cells, merged_cells, score_by_fit


def _each_day(spans: DataFrame, start: Column, end: Column) -> DataFrame:
    """One row per day of each span; none where it ends before it starts."""
    return spans.where(start <= end).withColumn("date", F.explode(F.sequence(start, end)))


def thresholds_as_of(features: DataFrame, cuts: DataFrame) -> DataFrame:
    """(fit, symbol, q33, q66) over the feature rows dated up to each fit's ``until``."""
    start = F.lit(features.agg(F.min("date")).first()[0]).cast("date")
    days = _each_day(cuts.select("fit", "until"), start, F.col("until")).select("fit", "date")
    quantiles = F.percentile("rv_21", F.array(F.lit(LOW_Q), F.lit(HIGH_Q)))
    found = features.select("symbol", "date", "rv_21").join(days, "date").groupBy("fit", "symbol").agg(quantiles.alias("q"))
    return found.select("fit", "symbol", F.col("q")[0].alias("q33"), F.col("q")[1].alias("q66"))


def _relabelled(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Rows (fit, symbol, rv_21 ...) with their fit's label; without thresholds there is no row."""
    return rows.join(thresholds, ["fit", "symbol"]).withColumn("risk_label", label_expr()).drop("q33", "q66")


def _accuracy() -> Column:
    return F.avg((F.col("prediction") == F.col("risk_label")).cast("double"))


def validate_without_lookahead(features: DataFrame, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Walk-forward validation in which thresholds and scaling, like the model, know nothing
    dated after the training days of their fold.

    One row per fold. ``relabelled`` counts validation rows whose label differs from the one
    that the whole history gives; ``majority_share`` is what always guessing the commonest
    label would get right.
    """
    names = list(MODEL_FEATURES)
    labelled = risk_labels(features).select("symbol", "date", "rv_21", *names, F.col("risk_label").alias("later_label"))
    rows = lag_features(labelled, names).na.drop(subset=names).persist()
    folds = walk_forward_folds(rows.select("date")).withColumnRenamed("fold", "fit").withColumn("fit", F.col("fit").cast("long"))
    ends = folds.where("role = 'train'").groupBy("fit").agg(F.max("date").alias("until")).persist()
    own = _relabelled(rows.join(folds, "date"), thresholds_as_of(features, ends))
    known, series = F.col("role") == "train", Window.partitionBy("fit", "symbol")
    scaled = {c: F.try_divide(F.col(c) - F.avg(F.when(known, F.col(c))).over(series),
                              F.stddev_pop(F.when(known, F.col(c))).over(series)) for c in names}
    own = own.withColumns(scaled).na.drop(subset=names).persist()

    models = fit_cells([merged_cells(own.where(known), names, params)], params)
    scored = score_by_fit(own.where(~known & F.col("fit").isin(list(models))), models, names, F.col("fit"))
    commonest = F.greatest(*[F.count_if(F.col("risk_label") == c) for c in (0, 1, 2)])
    quality = scored.groupBy("fit").agg(
        F.count(F.lit(1)).alias("validation_rows"),
        F.count_if(F.col("risk_label") != F.col("later_label")).alias("relabelled"),
        (commonest / F.count(F.lit(1))).alias("majority_share"),
        _accuracy().alias("accuracy"), log_loss(scored).alias("log_loss"))
    trained = own.where(known).groupBy("fit").agg(F.count(F.lit(1)).alias("train_rows"))
    return ends.join(trained, "fit").join(quality, "fit").select(
        F.col("fit").cast("int").alias("fold"), F.col("until").alias("train_end"), "train_rows", "validation_rows",
        "relabelled", "majority_share", "accuracy", "log_loss")


def replay_crises(features: DataFrame, windows: DataFrame, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Would a model trained before each crisis have warned of its High days?

    Every window of ``windows`` (window_id, name, start_date, end_date) has a model that saw
    only earlier days. Rows of symbols without earlier days are left out. ``status`` is
    ``no_data`` without rows in the window and ``no_training`` with fewer than two classes
    before it; ``caught`` and ``false_alarms`` are NULL then.
    """
    names = list(MODEL_FEATURES)
    start, end = F.col("start_date"), F.col("end_date")
    spans = windows.select(F.col("window_id").alias("fit"), "name", "start_date", "end_date")
    span = features.agg(F.min("date"), F.max("date")).first()
    low, high = (F.lit(d).cast("date") for d in span)
    before = _each_day(spans, low, F.least(high, F.date_sub(start, 1))).select("fit", "date", F.lit(True).alias("known"))
    inside = _each_day(spans, F.greatest(low, start), F.least(high, end)).select("fit", "date", F.lit(False).alias("known"))
    rows = lag_features(features.select("symbol", "date", "rv_21", *names), names).na.drop(subset=names)
    thresholds = thresholds_as_of(features, spans.select("fit", F.least(high, F.date_sub(start, 1)).alias("until")))
    own = _relabelled(rows.join(before.unionByName(inside), "date"), thresholds).persist()

    known, is_high = F.col("known"), F.col("risk_label") == 2
    facts = own.groupBy("fit").agg(
        F.count_if(known).alias("train_rows"), F.count_if(~known).alias("window_rows"),
        F.count_if(~known & is_high).alias("high_rows"),
        F.count_distinct(F.when(known, F.col("risk_label"))).alias("classes")).persist()
    ready = [r.fit for r in facts.where("classes > 1 and window_rows > 0").select("fit").collect()]  # one number a window
    own_ready = own.where(F.col("fit").isin(ready))
    models = fit_cells([merged_cells(own_ready.where(known), names, params)], params)
    scored = score_by_fit(own_ready.where(~known), models, names, F.col("fit"))
    warned = F.col("prediction") == 2
    warnings = scored.groupBy("fit").agg(F.count_if(warned & is_high).alias("caught"), F.count_if(warned & ~is_high).alias("false_alarms"))
    status = F.when(F.coalesce("window_rows", F.lit(0)) == 0, "no_data").when(F.col("classes") < 2, "no_training").otherwise("ok")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("train_rows", "window_rows", "high_rows")]
    return spans.join(facts, "fit", "left").join(warnings, "fit", "left").select(
        F.col("fit").alias("window_id"), "name", status.alias("status"), *counts, "caught", "false_alarms")


def compare_feature_sets(features: DataFrame, sets: Mapping[str, Sequence[str]], news: str = "headline_intensity",
                         params: BoostingParams = BoostingParams()) -> DataFrame:
    """Walk-forward scores of models on several lists of features, on the same rows and folds.

    ``features`` holds all columns of ``sets``. Features are those of the preceding row, so
    none is of its own date. ``news_rows`` counts the validation rows for which ``news`` was
    above 0 then.
    """
    every = list(dict.fromkeys([c for names in sets.values() for c in names] + [news]))
    rows = training_set(features, every).persist()
    folds = walk_forward_folds(rows.select("date")).persist()
    parts = {}
    for i, (name, names) in enumerate(sets.items()):
        own = rows.join(folds.withColumn("fit", F.col("fold") + F.lit(1000 * i).cast("long")), "date")
        parts[name] = (own, list(names), merged_cells(own.where("role = 'train'"), names, params))
    models = fit_cells([cells for _, _, cells in parts.values()], params)
    out = None
    for name, (own, names, _) in parts.items():
        scored = score_by_fit(own.where("role = 'validation'"), models, names, F.col("fit"))
        quality = scored.groupBy(F.lit(name).alias("feature_set"), F.col("fold").cast("int").alias("fold")).agg(
            F.count(F.lit(1)).alias("validation_rows"), F.count_if(F.col(news) > 0).alias("news_rows"),
            _accuracy().alias("accuracy"), log_loss(scored).alias("log_loss"))
        out = quality if out is None else out.unionByName(quality)
    return out
