"""URL filtering: stated rules first, then rules mined from pages of known quality.

A page takes its quality from labelled documents that hold the same runs of words.
Spark's FP-growth finds combinations of URL parts that go with one verdict. Rules
with enough support and confidence are indexed by their rarest part, so a URL meets
only the few rules that it can fulfil.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.shared import read_table, stored

#: (verdict, host and path) of the stated rules; a host stands for its subdomains too.
STATED_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.8
#: With fewer pages than this, a rule could be chance.
MIN_PAGES = 5
#: Size of the largest table of known runs, 128 MB.
MOST_BITS = 30
#: Words in a run that a page and a document can share.
RUN_WORDS = 8
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_ARTICLE = r"(?is)<article\b.*</article"
_MARKUP = r"(?is)<(script|style)\b.*?</\1|<[^>]*>|&#?\w+;"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The host after the first ``://``, A-Z in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path between the host and the first ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def url_parts(host: Column, path: Column) -> Column:
    """The distinct parts a rule can name: host labels (``host:www``) and path
    segments (``path:en``)."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda x: ~x.isin("host:", "path:")))


def stated_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as struct (verdict, rule), or null."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, _, below = rule.partition("/")
        inside = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(inside & path.startswith(f"/{below}"), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(words: Column, step: int) -> Column:
    """Hashes of the different runs of ``RUN_WORDS`` words that start at every ``step``-th word."""
    starts = F.when(F.size(words) >= RUN_WORDS, F.sequence(F.lit(0), F.size(words) - RUN_WORDS, F.lit(step)))
    # slice() would copy the whole array for every run.
    return F.array_distinct(F.transform(starts, lambda at: F.xxhash64(*[F.get(words, at + i) for i in range(RUN_WORDS)])))


def only_known(rows: DataFrame, known: DataFrame, column: str = "run") -> DataFrame:
    """``rows`` without most of those whose hash is not in ``known``; none that is in it goes.

    The hashes become one bit each in a table of at most ``2**MOST_BITS`` bits, which is
    small enough to send to every executor whatever the number of hashes. It spares rows the
    way to an exact join that follows.
    """
    bits = min(MOST_BITS, max(18, (8 * known.count()).bit_length()))
    slot = F.shiftrightunsigned(column, 64 - bits)
    masks = known.select(F.shiftright(slot, 6).alias("at"), F.expr("1L").alias("one"), slot.bitwiseAND(63).cast("int").alias("bit"))
    masks = masks.groupBy("at").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("mask"))
    every = known.sparkSession.range(2 ** (bits - 6)).withColumnRenamed("id", "at").join(masks, "at", "left")
    pages = every.groupBy(F.shiftright("at", 12).alias("__page")).agg(
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("mask", F.lit(0)).alias("mask"))))["mask"].alias("__masks"))
    marked = rows.withColumn("__slot", slot).withColumn("__page", F.shiftright("__slot", 18))
    mask = F.get("__masks", F.shiftright("__slot", 6).bitwiseAND(4095).cast("int"))
    met = marked.join(F.broadcast(stored(pages, "known-bits")), "__page").withColumn("__mask", mask)
    return met.where("getbit(__mask, cast(__slot & 63 as int)) = 1").select(*rows.columns)


def page_verdicts(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(page_id, verdict) of the pages whose text labelled documents hold: "allow" where
    it is mostly good (quality 1), else "block".

    Documents are cut into runs of eight words, which are looked for at every word of a
    page's articles, or of the whole page if it has none. They must cover more than half
    of its words. A run in several documents has their mean quality, so copies do not
    multiply rows. Case, punctuation, markup and character references do not matter.
    Rows of one page id count as one page; those without an id are left out.
    """
    # explode() would first filter by the size of the runs, and that filter splits the text anew for each run.
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    held = documents.select("doc_id", _words(F.col("text")).alias("words")).select("doc_id", _runs(F.col("words"), RUN_WORDS).alias("runs"))
    held = held.join(known, "doc_id").select(F.explode_outer("runs").alias("run"), "quality")
    held = stored(held.groupBy("run").agg(F.avg("quality").alias("quality")), "labelled-runs")

    article = F.regexp_extract("html", _ARTICLE, 0)
    text = F.regexp_replace(F.when(article != "", article).otherwise(F.col("html")), _MARKUP, " ")
    read = pages.where("page_id is not null").select("page_id", _words(text).alias("words"))
    read = read.select("page_id", F.size("words").alias("n_words"), _runs(F.col("words"), 1).alias("runs"))
    met = only_known(read.select("page_id", "n_words", F.explode_outer("runs").alias("run")), held)
    shared = met.join(held, "run").groupBy("page_id", "run").agg(F.max("n_words").alias("n_words"), F.first("quality").alias("quality"))
    page = shared.groupBy("page_id").agg(F.max("n_words").alias("n_words"), F.count("*").alias("n_runs"), F.avg("quality").alias("quality"))
    verdict = F.when(F.col("quality") > 0.5, "allow").otherwise("block")
    return page.where(F.col("n_runs") * RUN_WORDS * 2 > F.col("n_words")).select("page_id", verdict.alias("verdict"))


def mine_rules(judged: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules from rows (parts, verdict): (part, parts, verdict, confidence, support),
    ``part`` being the rarest of the rule's parts. Fewer than ``MIN_PAGES`` rows give no rules."""
    verdict = F.concat(F.lit("verdict:"), "verdict")
    baskets = stored(judged.select(F.array_append("parts", verdict).alias("items")), "judged-urls")
    pages = baskets.count()
    if pages < MIN_PAGES:
        return judged.select(F.lit("").alias("part"), "parts", "verdict", F.lit(0.0).alias("confidence"), F.lit(0.0).alias("support")).limit(0)
    model = FPGrowth(itemsCol="items", minSupport=max(min_support, MIN_PAGES / pages), minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("verdict:"))
    rules = rules.select(
        F.array_sort("antecedent").alias("parts"), F.substring(F.col("consequent")[0], 9, 100).alias("verdict"), "confidence", "support"
    )
    common = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("part"), "freq")
    rarest = rules.select("*", F.explode("parts").alias("part")).join(common, "part").groupBy("parts", "verdict", "confidence", "support")
    return stored(rarest.agg(F.min_by("part", F.struct("freq", "part")).alias("part")).select("part", "parts", "verdict", "confidence", "support"), "url-rules")


def mined_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, verdict) for each row (page_id, parts) that fulfils a rule. The most
    confident rule decides, then the better supported one; "block" wins full ties."""
    index = rules.select("part", F.col("parts").alias("needed"), F.struct("confidence", "support", "verdict").alias("vote"))
    met = urls.select("page_id", "parts", F.explode("parts").alias("part")).join(index, "part")
    met = met.where(F.size(F.array_except("needed", "parts")) == 0)
    return met.groupBy("page_id").agg(F.max("vote")["verdict"].alias("verdict"))


def judge_urls(pages: DataFrame, known: DataFrame, rules: list[tuple[str, str]] = STATED_RULES) -> DataFrame:
    """Allow or block each page: (page_id, host, path, rule, verdict).

    URLs that no stated rule decides are judged by rules learnt from ``known``, the
    verdicts (page_id, verdict) on the text of some pages; a URL that fits no rule at
    all is allowed. Null URLs and those without ``://`` have an empty host and path. Repeated page ids are judged
    row by row, and rows of one id that no stated rule decides share a mined verdict.
    """
    host_path = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    stated = stated_rule(F.col("host"), F.col("path"), rules)
    read = host_path.select("*", stated.alias("stated"), url_parts(F.col("host"), F.col("path")).alias("parts"))
    mined = mine_rules(read.join(known, "page_id").select("parts", "verdict"))
    learnt = mined_verdicts(read.where("stated is null"), mined).withColumnRenamed("verdict", "learnt")
    verdict = F.coalesce("stated.verdict", "learnt", F.lit("allow"))
    return read.join(learnt, "page_id", "left").select("page_id", "host", "path", F.col("stated.rule").alias("rule"), verdict.alias("verdict"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the URL of every crawled page."""
    pages, documents, labels = (read_table(spark, sf_dir, name) for name in ("pages", "documents", "labels"))
    return judge_urls(pages, page_verdicts(pages, documents, labels))
