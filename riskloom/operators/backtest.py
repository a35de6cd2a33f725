"""What recorded warnings were worth to someone who had acted on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import plan_unions_safely


def positive_returns(bars: DataFrame) -> DataFrame:
    """(symbol, date, r): returns between neighbouring closes above 0."""
    series = Window.partitionBy("symbol").orderBy("date")
    r = F.col("close") / F.lag("close").over(series) - 1
    return bars.where("close > 0").select("symbol", "date", r.alias("r")).where("r is not null")


def risk_off_backtest(bars: DataFrame, current: DataFrame) -> DataFrame:
    """Holding a symbol always, against leaving it after each High prediction.

    ``bars`` are complete daily bars and ``current`` the current risk records. A day's return
    meets the latest prediction of an earlier day, as that is known only the next morning.
    This as-of join is a union of both in date order and one window, with no range join.
    Bars with a close of 0 or less are left out, and days without a return or a prediction.
    No costs or interest.
    """
    plan_unions_safely(bars.sparkSession)
    # On one date the return comes before the prediction and so doesn't see it.
    days = positive_returns(bars).select("symbol", "date", F.lit(0).alias("after"), "r", F.lit(None).cast("struct<high:boolean>").alias("said"))
    high = F.struct(F.coalesce(F.col("predicted_class") == 2, F.lit(False)).alias("high"))
    said = current.select("symbol", F.col("as_of_date").alias("date"), F.lit(1).alias("after"), F.lit(None).cast("double").alias("r"), high.alias("said"))
    so_far = Window.partitionBy("symbol").orderBy("date", "after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    used = days.unionByName(said).withColumn("out", F.last("said", ignorenulls=True).over(so_far)["high"])
    used = used.where("after = 0 and out is not null")

    used = used.withColumns({"hold": F.product(F.col("r") + 1).over(so_far),
                             "guarded": F.product(F.when(F.col("out"), 1.0).otherwise(F.col("r") + 1)).over(so_far)})
    falls = {f"{way}_fall": 1 - F.col(way) / F.greatest(F.lit(1.0), F.max(way).over(so_far)) for way in ("hold", "guarded")}
    return used.withColumns(falls).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"), F.count_if("out").alias("days_out"),
        *[(F.max_by(way, "date") - 1).alias(f"{way}_return") for way in ("hold", "guarded")],
        *[F.max(f"{way}_fall").alias(f"{way}_drawdown") for way in ("hold", "guarded")])
