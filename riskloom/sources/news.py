"""Stored news-search responses flattened into headline rows.

A response row holds one search call and up to fifty articles. A retried call
can be stored twice as an identical row, so responses are first reduced to one
row per response_id. Only the article fields the engine uses are read: nested
column pruning keeps descriptions and contents out of the scan and the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.parsing import date_prefix

HEADLINE_COLS = ("response_id", "position", "query_id", "sector_tag", "requested_at", "date",
                 "headline", "source")
FETCH_ORDER = ("requested_at", "response_id", "position")


def slim_responses(responses: DataFrame) -> DataFrame:
    """Responses with only the article fields used, as parallel arrays.

    Plain nested field access (``articles.title`` ...) is what Parquet nested
    column pruning understands, so descriptions and contents are never read.
    """
    return responses.select(
        "response_id", "query_id", "query_text", "requested_at", "status", "code", "message",
        F.col("articles.title").alias("titles"), F.col("articles.publishedAt").alias("published"),
        F.col("articles.source.name").alias("sources"))


def zipped_articles(df: DataFrame) -> F.Column:
    """The slim arrays as one array of (title, publishedAt, source) structs."""
    return F.arrays_zip(F.col("titles").alias("title"), F.col("published").alias("publishedAt"),
                        F.col("sources").alias("source"))


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id (identical copies collapse), articles slimmed."""
    slim = slim_responses(responses).dropDuplicates(["response_id"])
    return slim.withColumn("articles", zipped_articles(slim)).drop("titles", "published", "sources")


def _articles(responses: DataFrame) -> DataFrame:
    ok = distinct_responses(responses).filter(F.col("status") == "ok")
    exploded = ok.select("response_id", "query_id", F.col("query_text").alias("sector_tag"), "requested_at",
                         F.posexplode("articles").alias("pos", "a"))
    return exploded.select(
        "response_id", (F.col("pos") + 1).cast("int").alias("position"), "query_id", "sector_tag",
        "requested_at", date_prefix(F.col("a.publishedAt")).alias("date"),
        F.col("a.title").alias("headline"), F.col("a.source").alias("source"),
        F.col("a.publishedAt").alias("published_at_text"))


def scan_news(responses: DataFrame) -> DataFrame:
    """One headline row per article of an ok response that has a usable date."""
    return _articles(responses).filter(F.col("date").isNotNull()).select(*HEADLINE_COLS)


def undated_articles(responses: DataFrame) -> DataFrame:
    """Articles of ok responses rejected for lack of a valid publishedAt date."""
    return (_articles(responses).filter(F.col("date").isNull())
            .select("response_id", "position", "query_id", "sector_tag", "requested_at", "headline",
                    "published_at_text", F.lit("no valid publishedAt date").alias("reason")))


def failed_calls(responses: DataFrame) -> DataFrame:
    """Search calls whose status is not 'ok', with their query, code and message."""
    return (distinct_responses(responses).filter(~F.coalesce(F.col("status") == "ok", F.lit(False)))
            .select("response_id", "query_id", "query_text", "requested_at", "status", "code", "message"))


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Concatenate headline tables of several searches, keeping duplicates
    (deduplication is a separate, explicit step)."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out
