"""Headlines that tell the same story in nearly the same words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.text import WORD_RUN
from riskloom.operators.news import dedup_headlines, filter_blank_headlines
from riskloom.session import plan_unions_safely, work_dir
from riskloom.sources.news import FETCH_ORDER

#: Copies of a story are printed at most this many days apart.
DAYS_APART = 7


def connected(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of ``edges`` (a, b) is connected with.

    Every step ties a node's neighbours to its smallest one, larger neighbours first, then the
    others. That halves long chains, and no task ever holds a whole component.
    """
    plan_unions_safely(edges.sparkSession)
    work_dir(edges.sparkSession)
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    facts = None
    while True:
        found = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == facts:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        facts = found
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lower = pairs.groupBy("a").agg(F.min("b").alias("m"))
        larger = larger.unionByName(lower.select("a", F.col("m").alias("b"))).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        others = larger.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = others.unionByName(low.select("a", F.col("m").alias("b"))).distinct().checkpoint()


def _weeks(first: Column, last: Column) -> Column:
    week = lambda day: F.floor(F.unix_date(day) / (DAYS_APART + 1)).cast("int")
    return F.explode(F.sequence(week(first), week(last))).alias("week")


def _links(groups: DataFrame) -> DataFrame:
    """Pairs of groups (node, words, low, high) that share 0.8 of their words within the days allowed.

    Two such sets share one of their rarest words, already among the first fifth and one more.
    Only groups with such a word in common, in the same days, are compared.
    """
    words = groups.select("node", F.explode("words").alias("word"))
    rare = words.join(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word").groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("rare"))
    size = F.size("rare")
    seeds = groups.join(rare, "node").withColumn(
        "word", F.explode(F.slice("rare.word", F.lit(1), size - F.ceil(size * 4 / 5).cast("int") + 1))).drop("rare")
    one = seeds.select("*", _weeks(F.col("low"), F.col("high")))
    other = seeds.select(*[F.col(c).alias(c if c == "word" else f"{c}2") for c in seeds.columns],
                         _weeks(F.date_sub("low", DAYS_APART), F.date_add("high", DAYS_APART)))
    a, b, shared = F.size("words"), F.size("words2"), F.size(F.array_intersect("words", "words2"))
    near = (F.col("low2") <= F.date_add("high", DAYS_APART)) & (F.col("high2") >= F.date_sub("low", DAYS_APART))
    pairs = one.join(other, ["word", "week"]).where((F.col("node") < F.col("node2")) & near & (5 * F.least(a, b) >= 4 * F.greatest(a, b)))
    return pairs.where(5 * shared >= 4 * (a + b - shared)).select(F.col("node").alias("a"), F.col("node2").alias("b")).distinct()


def news_stories(headlines: DataFrame) -> DataFrame:
    """One row per story: its first headline in fetch order, and how widely it was printed.

    Two headlines are linked when their dates are at most 7 days apart and they share at least
    0.8 of the words found in either, whatever their case. Links of links belong to the same
    story. A headline without words stands alone.
    """
    work_dir(headlines.sparkSession)
    kept = filter_blank_headlines(headlines)
    words = F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all("headline", F.lit(WORD_RUN), 0), F.lower)))
    texts = dedup_headlines(kept).select(F.struct(*FETCH_ORDER).alias("id"), "date", "headline", words.alias("words"))
    # Headlines of the same words are one group for as long as no gap between their dates is too long.
    texts = texts.withColumn("same", F.when(F.size("words") > 0, F.col("words")).otherwise(F.array("headline")))
    dates = Window.partitionBy("same").orderBy("date", "id")
    texts = texts.withColumn("gap", (F.date_diff("date", F.lag("date").over(dates)) > DAYS_APART).cast("int"))
    texts = texts.withColumn("run", F.coalesce(F.sum("gap").over(dates), F.lit(0)))
    texts = texts.withColumn("node", F.min("id").over(Window.partitionBy("same", "run"))).drop("same", "gap", "run").checkpoint()
    groups = texts.where(F.size("words") > 0).groupBy("node").agg(
        F.first("words").alias("words"), F.min("date").alias("low"), F.max("date").alias("high"))
    placed = texts.join(connected(_links(groups)), "node", "left").select(
        "headline", F.coalesce("root", "node").alias("story"), F.struct("id", "date", "headline").alias("text"))

    printed = kept.groupBy("headline", "source").agg(F.count(F.lit(1)).alias("n"), F.max("date").alias("last"))
    return printed.join(placed, "headline").groupBy("story").agg(
        F.min("text").alias("first"), F.count_distinct("headline").alias("headlines"), F.sum("n").alias("articles"),
        F.count_distinct("source").alias("sources"), F.max("last").alias("last_date")).select(
        "first.id.response_id", "first.id.position", "first.date", "first.headline", "headlines", "articles", "sources", "last_date")
