"""Keep the stored indicator table up to date without rebuilding it.

Each refresh takes only the new deliveries. It finds the bars that they add or change, and
works out the indicators of a symbol again from its first such bar on. The rows before it
give the rolling windows and exponential means their start: so many that what lies further
back no longer shows in a double.

A store holds the latest delivery of every bar, with its filled values, and the indicators.
Both are written as one new version; readers take the newest version that is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.ewm import block_length
from riskloom.operators.indicators import MARKET_FEATURES, market_indicators
from riskloom.session import newest_version, plan_unions_safely
from riskloom.sources.bars import VALUE_COLS, later_delivery, latest_deliveries, rejected_bars
from riskloom.sources.tables import SCHEMAS
from riskloom.sources.versions import new_version

#: Rows before the first changed one that indicators start from.
CONTEXT_ROWS = block_length([12, 26]) + 42
_KEYS = ["symbol", "date"]


def _last_known(value: str | Column) -> Column:
    running = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(value, ignorenulls=True).over(running)


def _newest(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    found = newest_version(spark, f"{store}/v*/changes")
    return None if found is None else spark.read.parquet(f"{found.removesuffix('/changes')}/{table}")


def read_features(spark: SparkSession, store: str) -> DataFrame:
    """The indicator table of the store; it is an error if there is none."""
    found = _newest(spark, store, "features")
    if found is None:
        raise FileNotFoundError(f"no indicator table is stored at {store}")
    return found


def _merged_bars(old: DataFrame | None, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All bars after the deliveries, and the ones whose values these add or change."""
    new = latest_deliveries(deliveries)
    values = F.struct(*[F.lit(None).cast("double").alias(c) for c in VALUE_COLS])
    if old is None:
        bars = new.withColumn("filled", values)
        return bars, bars.select(*_KEYS, F.lit(True).alias("added"))
    both = new.withColumnRenamed("latest", "new").join(old, _KEYS, "left")
    before, after = [F.struct(*[F.col(f"{side}.{c}") for c in VALUE_COLS]) for side in ("latest", "current")]
    current = both.withColumn("current", later_delivery("new", "latest"))
    changed = current.where(F.col("latest").isNull() | ~before.eqNullSafe(after))
    touched = current.select(*_KEYS, F.col("current").alias("latest"), "filled")
    bars = old.join(new.select(*_KEYS), _KEYS, "left_anti").unionByName(touched)
    return bars, changed.select(*_KEYS, F.col("latest").isNull().alias("added"))


def _from_change_on(table: DataFrame, first: DataFrame, rows_before: int) -> DataFrame:
    """The rows of each symbol in ``first`` from that date on, and the last ones before it."""
    later = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = F.sum((F.col("date") < F.col("first")).cast("int")).over(later)
    return table.join(first, "symbol").withColumn("before", before).where(F.col("before") <= rows_before).drop("before")


def _filled_bars(bars: DataFrame, first: DataFrame) -> DataFrame:
    known = [F.when(F.col("date") < F.col("first"), F.col(f"filled.{c}")).otherwise(F.col(f"latest.{c}"))
             for c in VALUE_COLS]
    filled = [_last_known(v).alias(c) for c, v in zip(VALUE_COLS, known)]
    own = _from_change_on(bars, first, 1).withColumn("filled", F.struct(*filled))
    return own.where("date >= first").select(*_KEYS, "latest", "filled")


def _indicators(bars: DataFrame, first: DataFrame, old: DataFrame | None) -> DataFrame:
    own = _from_change_on(bars, first, CONTEXT_ROWS).select(*_KEYS, "first", "filled.*")
    found = market_indicators(own.na.drop(subset=list(VALUE_COLS)))
    features = {c: _last_known(c) for c in MARKET_FEATURES}
    if old is not None:  # a feature may have had its last value before the rows taken here
        last = old.join(first, "symbol").where("date < first").groupBy("symbol").agg(
            F.max_by(F.struct(*MARKET_FEATURES), "date").alias("last"))
        found = found.join(last, "symbol", "left")
        features = {c: F.coalesce(v, F.col(f"last.{c}")) for c, v in features.items()}
    features = found.select(*_KEYS, "first", *VALUE_COLS, *[v.alias(c) for c, v in features.items()])
    return features.where("date >= first").drop("first").na.drop(subset=list(MARKET_FEATURES))


def refresh_features(spark: SparkSession, deliveries: DataFrame, store: str) -> DataFrame:
    """Take landed rows into the store and return what changed.

    One row per symbol with bars added or changed: their numbers, the first such date and
    the symbol's indicator rows afterwards. A bar delivered again with equal values is no
    change, and older deliveries that arrive late replace nothing. Rows with an unparseable
    date are set aside. The first refresh of an empty store builds it.
    """
    plan_unions_safely(spark)
    deliveries = deliveries.select(*SCHEMAS["bars_raw"].fieldNames())
    old_bars, old_features = _newest(spark, store, "bars"), _newest(spark, store, "features")
    bars, changed = _merged_bars(old_bars, deliveries)
    version = new_version(store)
    changed.groupBy("symbol").agg(
        F.count_if("added").alias("new_bars"), F.count_if(~F.col("added")).alias("changed_bars"),
        F.min("date").alias("first_changed_date")).write.parquet(f"{version}/changed")
    changes = spark.read.parquet(f"{version}/changed")
    first = changes.select("symbol", F.col("first_changed_date").alias("first"))

    def kept(table: DataFrame) -> DataFrame:
        return table.join(first, "symbol", "left").where("first is null or date < first").drop("first")

    kept(bars).unionByName(_filled_bars(bars, first)).write.parquet(f"{version}/bars")
    features = _indicators(spark.read.parquet(f"{version}/bars"), first, old_features)
    features = features if old_features is None else kept(old_features).unionByName(features)
    features.write.parquet(f"{version}/features")
    rejected_bars(deliveries).write.parquet(f"{version}/rejects")
    rows = spark.read.parquet(f"{version}/features").groupBy("symbol").agg(F.count(F.lit(1)).alias("feature_rows"))
    changes.join(rows, "symbol", "left").select(
        *changes.columns, F.coalesce("feature_rows", F.lit(0)).alias("feature_rows")).write.parquet(f"{version}/changes")
    return spark.read.parquet(f"{version}/changes")
