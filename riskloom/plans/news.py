"""The news jobs: stored search responses to daily sentiment and signals."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.news import dedup_headlines, filter_blank_headlines
from riskloom.operators.sentiment import daily_sentiment, geo_weighted_scores, score_headlines, sentiment_signals
from riskloom.session import newest_version
from riskloom.sources.news import failed_calls, scan_news
from riskloom.sources.tables import read_table
from riskloom.sources.versions import replace_table


def scored_headlines(headlines: DataFrame, terms: DataFrame) -> DataFrame:
    """Deduplicate first (scoring is the expensive step), then drop blanks, then score."""
    return score_headlines(filter_blank_headlines(dedup_headlines(headlines)), terms)


def daily_from_headlines(headlines: DataFrame, terms: DataFrame) -> DataFrame:
    return daily_sentiment(scored_headlines(headlines, terms))


def signals_from_headlines(headlines: DataFrame, terms: DataFrame, queries: DataFrame) -> DataFrame:
    """Daily sentiment of geo-weighted scores, then the five signals."""
    weighted = geo_weighted_scores(scored_headlines(headlines, terms), queries)
    return sentiment_signals(daily_sentiment(weighted, "weighted_score"))


@dataclass
class NewsJobOutput:
    table: DataFrame
    failed_calls: DataFrame


def news_to_daily_sentiment(spark: SparkSession, base_dir: str, location: str) -> NewsJobOutput:
    """Responses -> headlines -> dedup -> blank filter -> scores -> daily table (replaced)."""
    responses = read_table(spark, base_dir, "news_responses")
    terms = read_table(spark, base_dir, "polarity_terms")
    daily = daily_from_headlines(scan_news(responses), terms)
    failures = failed_calls(responses).groupBy("query_id", "query_text", "code", "message").agg(
        F.count(F.lit(1)).alias("calls"))
    return NewsJobOutput(replace_table(daily, location), replace_table(failures, f"{location}_failed_calls"))


def daily_signals(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """The daily sentiment signals; written (replacing) when ``location`` is given."""
    responses = read_table(spark, base_dir, "news_responses")
    terms = read_table(spark, base_dir, "polarity_terms")
    queries = read_table(spark, base_dir, "search_queries")
    sig = signals_from_headlines(scan_news(responses), terms, queries)
    return sig if location is None else replace_table(sig, location)


def replay_daily_runs(headlines: DataFrame, terms: DataFrame, queries: DataFrame, runs: DataFrame,
                      days_back: int = 7, language: str = "en") -> DataFrame:
    """What a store holds after the daily runs of ``runs`` (columns seq, as_of), in seq order.

    Run r sees the headlines of filter_recent_news(as_of_r, days_back),
    deduplicates them within its own window, scores them and aggregates per
    date; a later run replaces the dates it yields. Rather than looping over
    runs, every headline is paired with the runs whose window holds its date
    (at most days_back + 1 of them, by an equi-join on the candidate as_of
    dates), deduplicated and aggregated per (run, date), and each date keeps
    the row of its last run. One job, whatever the number of runs.
    """
    lang = queries.filter(F.col("language") == language).select("query_id")
    h = headlines.join(lang, on="query_id", how="left_semi")
    scored = score_headlines(filter_blank_headlines(h.filter(F.col("headline").isNotNull())), terms)
    cand = scored.withColumn("as_of", F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), days_back))))
    in_run = cand.join(runs.select("seq", "as_of"), on="as_of", how="inner")
    first = in_run.groupBy("seq", "as_of", "headline").agg(
        F.min(F.struct("requested_at", "response_id", "position", "date", "sentiment_score")).alias("w"))
    per_run = first.groupBy("seq", "as_of", F.col("w.date").alias("date")).agg(
        F.avg("w.sentiment_score").alias("sent_mean"),
        F.coalesce(F.stddev_samp("w.sentiment_score"), F.lit(0.0)).alias("sent_volatility"),
        F.count(F.lit(1)).alias("headline_count"))
    last = per_run.groupBy("date").agg(
        F.max(F.struct("seq", "as_of", "sent_mean", "sent_volatility", "headline_count")).alias("w"))
    return last.select("date", "w.sent_mean", "w.sent_volatility", "w.headline_count", "w.as_of")


def accumulate_daily_sentiment(spark: SparkSession, headlines: DataFrame, terms: DataFrame,
                               queries: DataFrame, store: str, runs, days_back: int = 7) -> DataFrame:
    """Merge the daily runs ``runs`` (a list of as_of dates, or a DataFrame of
    (seq, as_of)) into the sentiment store, keyed by date.

    Dates the runs yield replace the stored rows; other stored dates stay. The
    merged table is written as a new version, and readers take the newest
    complete one, so a failed run leaves the previous version readable. Repeating a run with the same input changes nothing.
    """
    if not isinstance(runs, DataFrame):
        runs = spark.createDataFrame([(i, d) for i, d in enumerate(runs)], "seq int, as_of date")
    fresh = replay_daily_runs(headlines, terms, queries, runs, days_back)
    current = read_store(spark, store)
    if current is None:
        merged = fresh
    else:
        merged = current.join(fresh.select("date"), on="date", how="left_anti").unionByName(fresh)
    merged.write.parquet(f"{store}/v{time.time_ns():020d}")
    return read_store(spark, store)


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest complete version of a sentiment store, or None."""
    found = newest_version(spark, f"{store}/v*")
    return None if found is None else spark.read.parquet(found)
