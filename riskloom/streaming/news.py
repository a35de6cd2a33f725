"""Headlines and daily sentiment kept current as search responses land.

Responses arrive in requested_at order. A re-delivered response is an
identical row, so copies are dropped with ``dropDuplicates`` under a
watermark on requested_at (the state for old ids is evicted). Articles whose
date lies more than ``late_days`` days before the UTC day of their request are
dropped as late; failed calls, undated and late articles go to a rejects
table with a reason, so nothing disappears uncounted.

Sinks written from ``foreachBatch`` are keyed by the micro-batch id
(``.../batch=<id>``, overwritten as a whole), so the replay of a batch after a
restart rewrites the same folder instead of adding rows.

Daily sentiment counts each exact headline once over the whole stream, at its
first fetch. A streaming aggregate keeps that fetch for every headline, and when the
headline was first and last taken; both are equal in the one micro-batch in which it
is new. The daily store keeps, per date, the
count, mean and sum of squared deviations, merged per batch with the parallel
variance formula, and is written as a new version per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from riskloom.functions.parsing import date_prefix, is_blank, utc_date
from riskloom.operators.sentiment import score_headlines
from riskloom.sources.news import HEADLINE_COLS, slim_responses, zipped_articles

LATE_DAYS = 7


def distinct_stream(responses: DataFrame, watermark: str = "7 days") -> DataFrame:
    """Slim responses with re-delivered copies removed (state bounded by the watermark)."""
    return (slim_responses(responses).withWatermark("requested_at", watermark)
            .dropDuplicates(["response_id", "requested_at"]))


def articles_of(responses: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """One row per article of an ok response with its status: kept, undated or late."""
    ok = responses.filter(F.col("status") == "ok")
    ex = ok.select("response_id", "query_id", F.col("query_text").alias("sector_tag"), "requested_at",
                   F.posexplode(zipped_articles(ok)).alias("pos", "a"))
    rows = ex.select(
        "response_id", (F.col("pos") + 1).cast("int").alias("position"), "query_id", "sector_tag",
        "requested_at", date_prefix(F.col("a.publishedAt")).alias("date"),
        F.col("a.title").alias("headline"), F.col("a.source").alias("source"))
    late = F.datediff(utc_date("requested_at"), F.col("date")) > late_days
    return rows.withColumn("reason", F.when(F.col("date").isNull(), F.lit("no valid publishedAt date"))
                           .when(late, F.lit("late")))


def rejected_articles(responses: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Failed calls, and undated and late articles, each with its reason."""
    failed = responses.filter(~F.coalesce(F.col("status") == "ok", F.lit(False))).select(
        "response_id", F.lit(None).cast("int").alias("position"), "query_id",
        F.col("query_text").alias("sector_tag"), "requested_at", F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("string").alias("headline"), F.concat_ws(": ", F.lit("failed call"), F.col("code"),
                                                                  F.col("message")).alias("reason"))
    return failed.unionByName(articles_of(responses, late_days).where("reason is not null").select(*failed.columns))


def write_ingest_batch(batch: DataFrame, batch_id: int, headlines_path: str, rejects_path: str,
                       late_days: int = LATE_DAYS) -> None:
    """One micro-batch of responses: headlines and rejects, idempotent per batch id."""
    batch = batch.persist()
    articles_of(batch, late_days).where("reason is null").select(*HEADLINE_COLS).write.mode("overwrite").parquet(
        f"{headlines_path}/batch={batch_id}")
    rejected_articles(batch, late_days).write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")
    batch.unpersist()


def start_news_ingest(responses: DataFrame, headlines_path: str, rejects_path: str, checkpoint: str,
                      trigger: dict | None = None):
    """Start the ingest stream; returns the StreamingQuery."""
    w = distinct_stream(responses).writeStream.option("checkpointLocation", checkpoint)
    w = w.foreachBatch(lambda df, bid: write_ingest_batch(df, bid, headlines_path, rejects_path))
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_batched(spark: SparkSession, path: str, cols) -> DataFrame:
    try:
        return spark.read.parquet(path).select(*cols)
    except AnalysisException:
        return None


# ------------------------------------------------------------ daily sentiment

def first_fetches(responses: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Streaming aggregate: every headline's first fetch by (requested_at, response_id,
    position), and when it was first and last taken."""
    kept = articles_of(slim_responses(responses), late_days).where(F.col("reason").isNull() & ~is_blank("headline"))
    fetch = F.struct("requested_at", "response_id", "position", "date", "query_id")
    # The current time is one and the same throughout a micro-batch, also when it is run again.
    return kept.withColumn("taken", F.current_timestamp()).groupBy("headline").agg(
        F.min(fetch).alias("fetch"), F.min("taken").alias("first_taken"), F.max("taken").alias("last_taken"))


def _latest_version(spark: SparkSession, store: str) -> int | None:
    try:
        rows = spark.read.parquet(f"{store}/_versions").agg(F.max("v")).collect()
    except AnalysisException:
        return None
    return rows[0][0]


def read_daily_store(spark: SparkSession, store: str) -> DataFrame | None:
    v = _latest_version(spark, store)
    if v is None:
        return None
    t = spark.read.parquet(f"{store}/v={v}")
    return t.select("date", F.col("mean").alias("sent_mean"),
                    F.when(F.col("n") > 1, F.sqrt(F.col("m2") / (F.col("n") - 1))).otherwise(F.lit(0.0))
                    .alias("sent_volatility"), F.col("n").alias("headline_count"))


def update_daily_store(batch: DataFrame, batch_id: int, store: str, terms: DataFrame) -> None:
    """Merge one batch of first-fetch headlines into the versioned daily store."""
    spark = batch.sparkSession
    scored = score_headlines(batch, terms)
    delta = scored.groupBy("date").agg(F.count(F.lit(1)).alias("nb"), F.avg("sentiment_score").alias("mb"),
                                       (F.coalesce(F.var_pop("sentiment_score"), F.lit(0.0))
                                        * F.count(F.lit(1))).alias("m2b"))
    # versions strictly before this batch: a replayed batch recomputes the same version
    try:
        prev = (spark.read.parquet(f"{store}/_versions").filter(F.col("v") < batch_id)
                .agg(F.max("v")).collect()[0][0])
    except AnalysisException:
        prev = None
    if prev is None:
        base = spark.createDataFrame([], "date date, n long, mean double, m2 double")
    else:
        base = spark.read.parquet(f"{store}/v={prev}")
    j = base.join(delta, on="date", how="full_outer")
    na, nb = F.coalesce("n", F.lit(0)), F.coalesce("nb", F.lit(0))
    ma, mb = F.coalesce("mean", F.lit(0.0)), F.coalesce("mb", F.lit(0.0))
    n = na + nb
    d = mb - ma
    merged = j.select("date", n.alias("n"), ((ma * na + mb * nb) / n).alias("mean"),
                      (F.coalesce("m2", F.lit(0.0)) + F.coalesce("m2b", F.lit(0.0)) + d * d * na * nb / n).alias("m2"))
    merged.write.mode("overwrite").parquet(f"{store}/v={batch_id}")
    spark.createDataFrame([(batch_id,)], "v long").write.mode("overwrite").parquet(
        f"{store}/_versions/batch={batch_id}")


def start_daily_sentiment(responses: DataFrame, terms: DataFrame, store: str, rejects_path: str, checkpoint: str,
                          late_days: int = LATE_DAYS, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the stream that keeps the daily store, and one that records what it leaves out."""

    def count(batch: DataFrame, batch_id: int) -> None:
        update_daily_store(batch.where("first_taken = last_taken").select("headline", "fetch.*"), batch_id, store, terms)

    def reject(batch: DataFrame, batch_id: int) -> None:
        rejected_articles(batch, late_days).write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")

    counted = first_fetches(responses, late_days).writeStream.outputMode("update").foreachBatch(count)
    rejected = distinct_stream(responses).writeStream.foreachBatch(reject)
    return [query.option("checkpointLocation", f"{checkpoint}/{name}").trigger(**(trigger or {"availableNow": True})).start()
            for name, query in (("headlines", counted), ("rejects", rejected))]
