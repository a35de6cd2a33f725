"""Risk labels from realised volatility, and statistics of the label sequence.

Thresholds are per-symbol quantiles of rv_21 with linear interpolation at
position (n-1)*p. They are computed as a window aggregate over the symbol's
partition, so labelling needs no join and no extra exchange beyond the one the
indicators already paid for. An exact quantile buffers one symbol's values,
which the trading calendar bounds; :func:`approx_thresholds` is the sketch
alternative for histories too long to buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOW_Q, HIGH_Q = 0.33, 0.66
RISK_NAMES = ("Low", "Medium", "High")
CLASSES = (0, 1, 2)


def risk_name(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(c == 0, F.lit("Low")).when(c == 1, F.lit("Medium"))
             .when(c == 2, F.lit("High")))


def with_thresholds(features: DataFrame, value: str = "rv_21", key: str = "symbol",
                    low_q: float = LOW_Q, high_q: float = HIGH_Q) -> DataFrame:
    whole = Window.partitionBy(key)
    qs = F.percentile(F.col(value), F.array(F.lit(low_q), F.lit(high_q))).over(whole)
    return (features.withColumn("__q", qs)
            .withColumns({"q33": F.col("__q")[0], "q66": F.col("__q")[1]}).drop("__q"))


def risk_thresholds(features: DataFrame, value: str = "rv_21", key: str = "symbol") -> DataFrame:
    """One row per symbol: n_rows, q33, q66."""
    return features.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile(F.col(value), F.lit(LOW_Q)).alias("q33"),
        F.percentile(F.col(value), F.lit(HIGH_Q)).alias("q66"))


def approx_thresholds(features: DataFrame, value: str = "rv_21", key: str = "symbol",
                      accuracy: int = 10000) -> DataFrame:
    """Sketch-based thresholds: each is a member of the data with rank error
    at most about n/accuracy (accuracy 10000 gives 0.01% of n)."""
    return features.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(F.col(value), F.array(F.lit(LOW_Q), F.lit(HIGH_Q)), accuracy).alias("__q")
    ).select(key, "n_rows", F.col("__q")[0].alias("q33"), F.col("__q")[1].alias("q66"))


def label_expr(value: str = "rv_21") -> F.Column:
    v = F.col(value)
    return (F.when(v < F.col("q33"), F.lit(0)).when(v < F.col("q66"), F.lit(1))
             .otherwise(F.lit(2))).cast("int")


def risk_labels(features: DataFrame) -> DataFrame:
    """Every feature row with its symbol's thresholds, risk_label and risk_name.

    A value equal to a threshold goes to the higher class. An existing
    ``risk_label`` column is kept as it is.
    """
    out = with_thresholds(features)
    if "risk_label" not in features.columns:
        out = out.withColumn("risk_label", label_expr())
    return out.withColumn("risk_name", risk_name("risk_label"))


def label_distribution(labels: DataFrame, key: str = "symbol") -> DataFrame:
    """Three rows per symbol (classes 0, 1, 2) with rows and share, zeros included."""
    counts = labels.groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum((F.col("risk_label") == c).cast("long")).alias(f"__c{c}") for c in CLASSES])
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("risk_label"), F.col(f"__c{c}").alias("rows")) for c in CLASSES]))
    return (counts.select(key, "__n", cells.alias("cell"))
            .select(key, F.col("cell.risk_label").cast("int").alias("risk_label"),
                    F.col("cell.rows").alias("rows"),
                    (F.col("cell.rows") / F.col("__n")).alias("share")))


def regime_transitions(labels: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Nine rows: transitions between consecutive labelled days, pooled over symbols.

    One global aggregate of nine conditional counts (partially aggregated on
    every task) replaces a group-by plus a join to the 3x3 grid.
    """
    w = Window.partitionBy(key).orderBy(order)
    pairs = labels.select(F.col("risk_label").alias("f"),
                          F.lead("risk_label").over(w).alias("t")).filter(F.col("t").isNotNull())
    sums = pairs.agg(*[
        F.coalesce(F.sum(((F.col("f") == i) & (F.col("t") == j)).cast("long")), F.lit(0)).alias(f"n{i}{j}")
        for i in CLASSES for j in CLASSES])
    rows = []
    for i in CLASSES:
        total = sum((F.col(f"n{i}{j}") for j in CLASSES), F.lit(0))
        for j in CLASSES:
            rows.append(F.struct(F.lit(i).alias("from_label"), F.lit(j).alias("to_label"),
                                 F.col(f"n{i}{j}").alias("transitions"),
                                 F.try_divide(F.col(f"n{i}{j}").cast("double"), total).alias("probability")))
    return sums.select(F.explode(F.array(*rows)).alias("r")).select(
        F.col("r.from_label").cast("int").alias("from_label"),
        F.col("r.to_label").cast("int").alias("to_label"),
        F.col("r.transitions").alias("transitions"), F.col("r.probability").alias("probability"))


def regime_spells(labels: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Maximal runs of consecutive rows sharing a risk_label (gaps and islands).

    The group-by on (symbol, spell) reuses the window's partitioning on symbol,
    so it adds no exchange.
    """
    w = Window.partitionBy(key).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = labels.select(key, order, "risk_label",
                            F.when(F.lag("risk_label").over(w) == F.col("risk_label"), 0)
                             .otherwise(1).alias("__new"))
    spells = flagged.withColumn("__spell", F.sum("__new").over(running))
    return spells.groupBy(key, "__spell").agg(
        F.min(order).alias("spell_start"), F.max(order).alias("spell_end"),
        F.first("risk_label").alias("risk_label"), F.count(F.lit(1)).alias("days")
    ).select(key, "spell_start", "spell_end", F.col("risk_label").cast("int"), "days")
