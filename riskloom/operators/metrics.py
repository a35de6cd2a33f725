"""Evaluation of predictions against actual risk labels.

Every metric is computed from one pass of conditional counts (partially
aggregated on each task); the 3x3 grid and report rows are built from those
few numbers without joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.labels import CLASSES

EPS = 1e-15


def accuracy_by_version(aligned: DataFrame, pred: str = "predicted_class") -> DataFrame:
    """rows, correct and accuracy per model_version plus a NULL-version total."""
    g = aligned.rollup("model_version").agg(
        F.grouping("model_version").alias("__g"),
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col(pred) == F.col("risk_label")).cast("long")).alias("correct"))
    return g.select("model_version", "rows", F.coalesce("correct", F.lit(0)).alias("correct"),
                    (F.col("correct") / F.col("rows")).alias("accuracy"))


def true_class_probability(label: str = "risk_label"):
    y = F.col(label)
    return (F.when(y == 0, F.col("p_low")).when(y == 1, F.col("p_medium"))
             .when(y == 2, F.col("p_high")))


def log_loss_by_version(aligned: DataFrame) -> DataFrame:
    """Mean -ln(max(p_true, 1e-15)) per model_version and overall; NULL-probability
    rows are skipped and counted."""
    usable = F.col("p_low").isNotNull() & F.col("p_medium").isNotNull() & F.col("p_high").isNotNull()
    loss = -F.log(F.greatest(true_class_probability(), F.lit(EPS)))
    g = aligned.rollup("model_version").agg(
        F.sum(usable.cast("long")).alias("rows"),
        F.sum((~usable).cast("long")).alias("skipped_rows"),
        F.avg(F.when(usable, loss)).alias("log_loss"))
    return g.select("model_version", F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce("skipped_rows", F.lit(0)).alias("skipped_rows"), "log_loss")


def log_loss(predictions: DataFrame, label: str = "risk_label") -> F.Column:
    return F.avg(-F.log(F.greatest(true_class_probability(label), F.lit(EPS))))


def confusion_matrix(aligned: DataFrame, actual: str = "risk_label",
                     pred: str = "predicted_class") -> DataFrame:
    """Nine rows of (actual, predicted, rows), zero cells included."""
    counts = aligned.agg(*[
        F.coalesce(F.sum(((F.col(actual) == i) & (F.col(pred) == j)).cast("long")), F.lit(0)).alias(f"n{i}{j}")
        for i in CLASSES for j in CLASSES])
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("actual"), F.lit(j).alias("predicted"), F.col(f"n{i}{j}").alias("rows"))
        for i in CLASSES for j in CLASSES]))
    return counts.select(cells.alias("c")).select(
        F.col("c.actual").cast("int").alias("actual"), F.col("c.predicted").cast("int").alias("predicted"),
        F.col("c.rows").alias("rows"))


def classification_report(aligned: DataFrame, actual: str = "risk_label",
                          pred: str = "predicted_class") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    Any 0/0 counts as 0. Built from the nine confusion counts of one aggregate.
    """
    n = {(i, j): F.col(f"n{i}{j}") for i in CLASSES for j in CLASSES}
    counts = aligned.agg(*[
        F.coalesce(F.sum(((F.col(actual) == i) & (F.col(pred) == j)).cast("long")), F.lit(0)).alias(f"n{i}{j}")
        for i in CLASSES for j in CLASSES])

    def safe(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    total = sum((n[(i, j)] for i in CLASSES for j in CLASSES), F.lit(0))
    correct = sum((n[(c, c)] for c in CLASSES), F.lit(0))
    per_class = []
    for c in CLASSES:
        predicted = sum((n[(i, c)] for i in CLASSES), F.lit(0))
        support = sum((n[(c, j)] for j in CLASSES), F.lit(0))
        p = safe(n[(c, c)], predicted)
        r = safe(n[(c, c)], support)
        f1 = safe(2 * p * r, p + r)
        per_class.append((str(c), p, r, f1, support))
    acc = safe(correct, total)
    macro = [sum((pc[k] for pc in per_class), F.lit(0.0)) / 3.0 for k in (1, 2, 3)]
    weighted = [safe(sum((pc[k] * pc[4] for pc in per_class), F.lit(0.0)), total) for k in (1, 2, 3)]
    rows = [F.struct(F.lit(lbl).alias("label"), p.alias("precision"), r.alias("recall"),
                     f1.alias("f1"), s.cast("long").alias("support"))
            for lbl, p, r, f1, s in per_class]
    rows.append(F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                         acc.alias("f1"), total.cast("long").alias("support")))
    rows.append(F.struct(F.lit("macro avg").alias("label"), macro[0].alias("precision"),
                         macro[1].alias("recall"), macro[2].alias("f1"), total.cast("long").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("label"), weighted[0].alias("precision"),
                         weighted[1].alias("recall"), weighted[2].alias("f1"),
                         total.cast("long").alias("support")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


WINDOW_TYPE = "array<struct<window_id:bigint,name:string,start_date:date,end_date:date>>"


def crisis_backtest(aligned: DataFrame, windows: DataFrame) -> DataFrame:
    """Per crisis window and symbol: first predicted High, first actual High, lead.

    Crisis windows are a short curated list, and the report has a row for each of
    them and every symbol. The list goes into the plan as a literal array, so one
    pass over the aligned rows tags each with the windows holding its date
    (``explode_outer`` keeps rows outside every window, so each symbol is seen).
    Symbols with aligned rows but none inside a window get status 'no_data'.
    """
    listed = windows.select("window_id", "name", "start_date", "end_date").collect()
    arr = F.array(*[F.struct(F.lit(r.window_id).cast("long").alias("window_id"),
                             F.lit(r.name).cast("string").alias("name"),
                             F.lit(r.start_date).cast("date").alias("start_date"),
                             F.lit(r.end_date).cast("date").alias("end_date")) for r in listed]).cast(WINDOW_TYPE)
    d = F.col("date")
    marked = aligned.select("symbol", "date", "predicted_class", "risk_label", F.explode_outer(
        F.filter(arr, lambda w: (d >= w["start_date"]) & (d <= w["end_date"]))).alias("__w"))
    per = marked.groupBy("symbol", F.col("__w.window_id").alias("window_id")).agg(
        F.count("__w").alias("rows"),
        F.min(F.when(F.col("predicted_class") == 2, F.col("date"))).alias("first_signal_date"),
        F.min(F.when(F.col("risk_label") == 2, F.col("date"))).alias("__first_high"))
    grid = per.select("symbol").distinct().select("symbol", F.explode(arr).alias("__w")).select(
        "symbol", "__w.window_id", "__w.name")
    per = per.filter(F.col("window_id").isNotNull())
    out = grid.join(per, on=["window_id", "symbol"], how="left")
    status = (F.when(F.coalesce(F.col("rows"), F.lit(0)) == 0, F.lit("no_data"))
               .when(F.col("first_signal_date").isNull(), F.lit("no_signal"))
               .when(F.col("__first_high").isNull(), F.lit("no_high_regime"))
               .otherwise(F.lit("ok")))
    return out.select(
        "window_id", "name", "symbol", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "first_signal_date", F.col("__first_high").alias("actual_start_date"), status.alias("status"),
        F.when(status == "ok", F.datediff(F.col("__first_high"), F.col("first_signal_date")))
         .cast("int").alias("lead_days"))


def crisis_lead_summary(report: DataFrame) -> DataFrame:
    """Per window: symbols, count of each status, mean and median lead of the 'ok' rows."""
    ok = F.col("status") == "ok"
    return report.groupBy("window_id").agg(
        F.first("name").alias("name"), F.count(F.lit(1)).alias("symbols"),
        *[F.sum((F.col("status") == s).cast("long")).alias(s)
          for s in ("ok", "no_signal", "no_high_regime", "no_data")],
        F.avg(F.when(ok, F.col("lead_days"))).alias("mean_lead_days"),
        F.percentile(F.when(ok, F.col("lead_days")), F.lit(0.5)).alias("median_lead_days"))


def monthly_drift(aligned: DataFrame) -> DataFrame:
    """Per model_version and calendar month: aligned rows, accuracy and log loss
    (rows without all three probabilities are left out of the loss)."""
    usable = F.col("p_low").isNotNull() & F.col("p_medium").isNotNull() & F.col("p_high").isNotNull()
    loss = -F.log(F.greatest(true_class_probability(), F.lit(EPS)))
    return aligned.groupBy("model_version", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted_class") == F.col("risk_label")).cast("double")).alias("accuracy"),
        F.avg(F.when(usable, loss)).alias("log_loss"))


def probability_calibration(aligned: DataFrame) -> DataFrame:
    """Predicted against observed frequency of each risk class, in ten bands of probability.

    A row gives one case per class, unless that probability is missing or not from 0 to 1.
    Band b holds probabilities from b/10 to below (b+1)/10; 1 belongs to the last.
    """
    cases = aligned.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("risk_class"), F.col(p).alias("p"), (F.col("risk_label") == c).cast("int").alias("hit"))
        for c, p in zip(CLASSES, ("p_low", "p_medium", "p_high"))]))).where("p between 0 and 1")
    band = sum(((F.col("p") >= b / 10).cast("int") for b in range(1, 10)), F.lit(0))
    return cases.groupBy("risk_class", band.alias("band")).agg(
        F.count(F.lit(1)).alias("cases"), F.avg("p").alias("mean_probability"), F.avg("hit").alias("observed_share"))
