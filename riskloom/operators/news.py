"""Headline operators: blank filter, recency window, deduplication, query tags,
ordering, per-query top-k, ingest and source statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.parsing import date_prefix, instant_utc, is_blank
from riskloom.session import work_dir
from riskloom.functions.text import word_tokens
from riskloom.sources.news import FETCH_ORDER, HEADLINE_COLS, _articles, distinct_responses



def filter_blank_headlines(headlines: DataFrame) -> DataFrame:
    """Drop headlines that are NULL or only Unicode white space."""
    return headlines.filter(~is_blank("headline"))


def filter_recent_news(headlines: DataFrame, queries: DataFrame, as_of, days_back: int = 5,
                       language: str = "en") -> DataFrame:
    """Headlines of queries in ``language`` dated as_of - days_back .. as_of.

    The date predicate sits on the headline table itself, so it is applied
    before the join to the (small) preset table.
    """
    as_of_c = F.lit(as_of).cast("date")
    recent = headlines.filter(F.col("date").between(F.date_sub(as_of_c, days_back), as_of_c))
    q = queries.filter(F.col("language") == language).select("query_id")
    return recent.join(q, on="query_id", how="left_semi").select(*HEADLINE_COLS)


def dedup_headlines(headlines: DataFrame) -> DataFrame:
    """One row per exact headline text: the first fetched, by (requested_at, response_id, position).

    A grouped ``min`` over a struct led by the fetch order. Syndicated titles
    repeat thousands of times; partial aggregation folds the copies on each
    task before the shuffle, so a hot headline never lands whole on one task.
    """
    rest = [c for c in HEADLINE_COLS if c not in (*FETCH_ORDER, "headline")]
    g = (headlines.filter(F.col("headline").isNotNull())
         .groupBy("headline").agg(F.min(F.struct(*FETCH_ORDER, *rest)).alias("w")))
    return g.select(*[F.col("headline") if c == "headline" else F.col(f"w.{c}").alias(c)
                      for c in HEADLINE_COLS])


def tag_by_query(headlines: DataFrame, queries: DataFrame) -> DataFrame:
    """(headline, query) pairs where every word of the active query occurs in the headline.

    Words are runs of letters or digits, lower-cased. The exploded headline
    words are equi-joined to the query words (a small preset table, broadcast
    by Spark's size check), then a pair matches when all of the query's distinct
    words were found.
    """
    active = queries.filter(F.col("active")).select("query_id", "query_text", "category")
    qwords = (active.select("query_id", F.explode(F.array_distinct(word_tokens("query_text"))).alias("word"))
              .distinct())
    qsize = qwords.groupBy("query_id").agg(F.count(F.lit(1)).alias("__need"))
    texts = filter_blank_headlines(headlines).select("headline").distinct()
    hwords = texts.select("headline", F.explode(F.array_distinct(word_tokens("headline"))).alias("word"))
    hits = hwords.join(qwords, on="word", how="inner").groupBy("headline", "query_id").agg(
        F.count(F.lit(1)).alias("__found"))
    matched = hits.join(qsize, on="query_id").filter(F.col("__found") == F.col("__need"))
    return matched.join(active, on="query_id").select("headline", "query_id", "query_text", "category")


def sort_headlines(deduped: DataFrame) -> DataFrame:
    """Newest date first, ties by fetch order, with a gap-free 1-based ordinal.

    A total order over all rows: Spark range-partitions the rows by the sort
    key, and the ordinal is each row's rank within its partition plus the
    sizes of the partitions before it (one small count per partition goes to
    the driver), so no single task ever holds all rows.
    """
    cols = ["response_id", "position", "date", "headline", "sector_tag", "source", "requested_at"]
    ordered = deduped.select(*cols).orderBy(F.col("date").desc(), *[F.col(c).asc() for c in FETCH_ORDER])
    # The range partitioning of a sort is sampled; materialise it once so the
    # partition sizes and the rows come from the same partitioning.
    work_dir(deduped.sparkSession)
    tagged = (ordered.withColumn("__pid", F.spark_partition_id())
              .withColumn("__in", F.monotonically_increasing_id())).checkpoint()
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__in").alias("__first"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = sizes.select("__pid", "__first", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    numbered = tagged.join(F.broadcast(offsets), on="__pid")
    return numbered.select(
        (F.col("__off") + (F.col("__in") - F.col("__first")) + 1).cast("long").alias("ordinal"),
        "response_id", "position", "date", "headline", "sector_tag", "source")


def latest_per_query(responses: DataFrame, k: int = 50) -> DataFrame:
    """Each query's k most recently published articles (before any deduplication).

    ``row_number() <= k`` per query is planned as a window group limit, which
    keeps only the top k per query on each task before the exchange.
    """
    arts = _articles(responses).filter(F.col("date").isNotNull())
    timed = arts.withColumn("published_at", instant_utc("published_at_text")).filter(
        F.col("published_at").isNotNull())
    w = Window.partitionBy("query_id").orderBy(F.col("published_at").desc(), "response_id", "position")
    ranked = timed.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "response_id", "position", "published_at",
                         "headline")


def ingest_counts(responses: DataFrame) -> DataFrame:
    """Per query and overall: calls, failed calls, kept and rejected articles, distinct headlines.

    Responses are deduplicated once; each response is then reduced to its
    counts and its set of kept headline texts with array functions, so the
    call and article figures come from one pass. Distinct headlines are
    counted after reducing to one row per (query, headline), a partially
    aggregated group-by, so a hot query never holds its headlines in one task.
    """
    resp = distinct_responses(responses)
    ok = F.coalesce(F.col("status") == "ok", F.lit(False))

    def dated(a):
        return date_prefix(a["publishedAt"]).isNotNull()

    arts = F.coalesce(F.col("articles"), F.array().cast(resp.schema["articles"].dataType.simpleString()))
    per_resp = resp.select(
        "query_id", "query_text", ok.alias("__ok"),
        F.when(ok, F.size(F.filter(arts, dated))).otherwise(F.lit(0)).alias("__kept"),
        F.when(ok, F.size(F.filter(arts, lambda a: ~dated(a)))).otherwise(F.lit(0)).alias("__rej"),
        F.when(ok, F.array_distinct(F.transform(
            F.filter(arts, lambda a: dated(a) & a["title"].isNotNull()), lambda a: a["title"])))
        .alias("__heads"))
    counts = per_resp.groupBy("query_id").agg(
        F.first("query_text").alias("query_text"), F.count(F.lit(1)).alias("responses"),
        F.sum((~F.col("__ok")).cast("long")).alias("failed_responses"),
        F.sum(F.col("__kept").cast("long")).alias("articles"),
        F.sum(F.col("__rej").cast("long")).alias("rejected_articles"))
    per_q_head = per_resp.select("query_id", F.explode("__heads").alias("headline")).distinct()
    dq = per_q_head.groupBy("query_id").agg(F.count(F.lit(1)).alias("distinct_headlines"))
    per_query = counts.join(dq, on="query_id", how="left").select(
        "query_id", "query_text", "responses", "failed_responses", "articles", "rejected_articles",
        F.coalesce("distinct_headlines", F.lit(0)).cast("long").alias("distinct_headlines"))
    # The total row is one global aggregate over per-query counts plus one
    # marker row per distinct headline, so it needs no join.
    names = ["responses", "failed_responses", "articles", "rejected_articles"]
    tagged = per_query.select(*[F.col(c).cast("long").alias(c) for c in names],
                              F.lit(0).cast("long").alias("distinct_headlines")).unionByName(
        per_q_head.select("headline").distinct().select(
            *[F.lit(0).cast("long").alias(c) for c in names], F.lit(1).cast("long").alias("distinct_headlines")))
    total = tagged.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                         for c in (*names, "distinct_headlines")]).select(
        F.lit(None).cast("bigint").alias("query_id"), F.lit(None).cast("string").alias("query_text"),
        *names, "distinct_headlines")
    return per_query.select(
        "query_id", "query_text", *[F.col(c).cast("long") for c in names],
        "distinct_headlines").unionByName(total)


def source_activity(headlines: DataFrame) -> DataFrame:
    """Per (date, source): articles, distinct headlines, share of the day, rank in the day."""
    kept = filter_blank_headlines(headlines)
    per_src_head = kept.groupBy("date", "source", "headline").agg(F.count(F.lit(1)).alias("__n"))
    per_src = per_src_head.groupBy("date", "source").agg(
        F.sum("__n").alias("articles"), F.count(F.lit(1)).alias("distinct_headlines"))
    day = Window.partitionBy("date")
    return per_src.select(
        "date", "source", F.col("articles").cast("long"), F.col("distinct_headlines").cast("long"),
        (F.col("articles") / F.sum("articles").over(day)).alias("share"),
        F.rank().over(day.orderBy(F.col("articles").desc())).cast("int").alias("rank"))


def approx_distinct_headlines(headlines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact article rows and a HyperLogLog++ estimate of distinct headlines.

    With a relative standard deviation of 1% the estimate stays within 5% of
    the exact count with overwhelming probability, and HyperLogLog++ is exact
    (linear counting) for small cardinalities.
    """
    kept = filter_blank_headlines(headlines)
    return kept.groupBy("date").agg(F.count(F.lit(1)).alias("articles"),
                                    F.approx_count_distinct("headline", rsd).alias("distinct_estimate"))
