"""Holes in the news history: days that no successful search call covered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.parsing import utc_date
from riskloom.session import plan_unions_safely


def _call_ranges(responses: DataFrame) -> DataFrame:
    """(query_id, ok, first, last, calls): the days that calls asked for, equal ranges counted.

    There are no more of them than pairs of calendar days, however many calls a query had.
    """
    calls = responses.select("response_id", "query_id", "status", "from_date", "requested_at").dropDuplicates(["response_id"])
    last, since = utc_date("requested_at"), F.when(F.col("from_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("from_date").try_cast("date"))
    ranges = calls.select("query_id", F.coalesce(F.col("status") == "ok", F.lit(False)).alias("ok"), last.alias("last"),
                          F.when(since <= last, since).otherwise(last).alias("first"))
    return ranges.groupBy("query_id", "ok", "first", "last").agg(F.count(F.lit(1)).alias("calls"))


def coverage_gaps(responses: DataFrame, queries: DataFrame) -> DataFrame:
    """Per active query, the maximal runs of days that none of its ok calls covered.

    Days count from the first to the last one that any active query covered; without ok
    calls there is no row. A call covers the days from its ``from_date`` to the day it was made, or
    that day alone if ``from_date`` is no date or a later one. ``failed_calls`` counts the query's
    failed calls that asked for a day of the run.
    """
    spark = responses.sparkSession
    plan_unions_safely(spark)
    active = queries.where("active").select("query_id", "query_text")
    ranges = _call_ranges(responses).join(active.select("query_id"), "query_id", "left_semi").persist()
    ok = ranges.where("ok").select("query_id", "first", "last")
    start, end = ok.agg(F.min("first"), F.max("last")).first()
    start, end = F.lit(start).cast("date"), F.lit(end).cast("date")

    # A run ends where a range starts that no earlier one reaches; the last may end with the span.
    stop = active.select("query_id", F.date_add(end, 1).alias("first"), F.date_add(end, 1).alias("last"))
    before = Window.partitionBy("query_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("last").over(before), F.date_sub(start, 1))
    runs = ok.unionByName(stop).withColumn("reached", reached).where(F.date_add("reached", 1) < F.col("first")).select(
        "query_id", F.date_add("reached", 1).alias("first_day"), F.date_sub("first", 1).alias("last_day"))

    # Failed calls that share a day with a run: those begun by its end less those over before it.
    failed = ranges.where("not ok")
    marks = failed.selectExpr("query_id", "inline(array(named_struct('day', first, 'begun', calls, 'over', 0L), "
                                          "named_struct('day', last, 'begun', 0L, 'over', calls)))")
    asked = runs.selectExpr("query_id", "first_day", "inline(array(named_struct('day', last_day, 'at_end', true), "
                                                     "named_struct('day', date_sub(first_day, 1), 'at_end', false)))")
    up_to = Window.partitionBy("query_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = marks.unionByName(asked, allowMissingColumns=True).withColumn(
        "calls", F.when(F.col("at_end"), F.sum("begun").over(up_to)).otherwise(-F.sum("over").over(up_to)))
    counted = counted.where("first_day is not null").groupBy("query_id", "first_day").agg(
        F.coalesce(F.sum("calls"), F.lit(0)).alias("failed_calls"))
    days = (F.date_diff("last_day", "first_day") + 1).cast("long").alias("days")
    return runs.join(counted, ["query_id", "first_day"]).join(active, "query_id").select(
        "query_id", "query_text", "first_day", "last_day", days, "failed_calls")
