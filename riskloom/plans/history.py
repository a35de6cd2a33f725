"""A risk history with keyed upserts that leave the landed log as it is.

An upsert writes only its own records, as a folder of their own. Reading puts them over the
log: of each (symbol, day) the last upsert counts, and an upsert may own whole days. So a
daily run writes one day, however long the history, and a stopped write is never read.
Once upserts are many, :meth:`HistoryStore.read` can be written out as the new log.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.history import HISTORY_COLS, KEY, current_records
from riskloom.session import newest_version, plan_unions_safely


@dataclass(frozen=True)
class HistoryStore:
    """The log ``base`` and the upserts below ``path``. One writer at a time is assumed."""

    base: DataFrame
    path: str

    def upsert(self, batch: DataFrame, replace_days: bool = False, number: int | None = None) -> None:
        """Put ``batch`` over the history; of repeated keys in it, the latest record counts.

        By default a record replaces that (symbol, day) and others of the day stay. With
        ``replace_days`` the batch owns its days, as when a daily run is rerun. Upserts are
        ordered by ``number``, the time unless it is given; the same number replaces.
        """
        rows = current_records(batch.select(*HISTORY_COLS), with_count=False).withColumn("whole_day", F.lit(replace_days))
        number = time.time_ns() if number is None else number
        rows.write.mode("overwrite").parquet(f"{self.path}/upsert={number:020d}")

    def read(self) -> DataFrame:
        """The log without what upserts replaced, and their records."""
        spark, base = self.base.sparkSession, self.base.select(*HISTORY_COLS)
        plan_unions_safely(spark)
        if newest_version(spark, f"{self.path}/upsert=*") is None:
            return base
        rows = spark.read.parquet(self.path).withColumn("upsert", F.col("upsert").cast("decimal(20,0)"))
        of_day = F.max(F.when(F.col("whole_day"), F.col("upsert"))).over(Window.partitionBy("as_of_date"))
        last = F.max("upsert").over(Window.partitionBy(*KEY))
        rows = rows.withColumns({"of_day": of_day, "last": last})
        rows = rows.where("upsert = last and (of_day is null or upsert >= of_day)")
        days = rows.where("of_day is not null").select("as_of_date").distinct()
        kept = base.join(days, "as_of_date", "left_anti").join(rows.select(*KEY), list(KEY), "left_anti")
        return kept.select(*HISTORY_COLS).unionByName(rows.select(*HISTORY_COLS))
