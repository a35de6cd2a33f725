"""Headline polarity, daily sentiment and the five daily news signals.

The built-in scorer counts polarity terms among a headline's letter tokens
and turns the logits (negatives, 0.5, positives) into P(positive) -
P(negative) with a softmax. A caller-supplied text model runs through :func:`score_with_model` instead.

Daily tables have one row per calendar day with news; the signals that look
across days (momentum, intensity) are windows over that calendar-sized table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.ewm import with_adjusted_ewms
from riskloom.functions.text import letter_tokens, polarity_from_logits

NEUTRAL_LOGIT = 0.5
GEO_WEIGHT = 1.5
SIGNALS = ("news_impact", "news_uncertainty", "negative_shock", "sent_momentum", "headline_intensity")


def score_headlines(headlines: DataFrame, terms: DataFrame) -> DataFrame:
    """Add n_positive, n_negative and sentiment_score to every headline row.

    Each distinct headline's tokens meet the term table in one equi-join, so any
    number of terms will do; syndicated copies are counted once and get the same score.
    """
    tokens = headlines.select("headline").distinct().select("headline", F.explode(letter_tokens("headline")).alias("term"))
    hits = tokens.join(terms.select("term", "polarity").distinct(), on="term").groupBy("headline").agg(
        *[F.count_if(F.col("polarity") == side).cast("int").alias(f"n_{side}") for side in ("positive", "negative")])
    counted = headlines.join(hits, on="headline", how="left").select(
        *headlines.columns, *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_positive", "n_negative")])
    return counted.withColumn("sentiment_score", polarity_from_logits(
        F.col("n_negative").cast("double"), F.lit(NEUTRAL_LOGIT), F.col("n_positive").cast("double")))


def geo_weighted_scores(scored: DataFrame, queries: DataFrame, weight: float = GEO_WEIGHT) -> DataFrame:
    """weighted_score = weight x score for geopolitical queries, else the score (not clipped)."""
    cats = queries.select("query_id", "category")
    joined = scored.join(cats, on="query_id", how="left")
    return joined.withColumn("weighted_score", F.when(F.col("category") == "geopolitical",
                                                      F.col("sentiment_score") * weight)
                             .otherwise(F.col("sentiment_score")))


def daily_sentiment(scored: DataFrame, score_col: str = "sentiment_score") -> DataFrame:
    """Per date: mean, sample deviation (0 for one headline) and count of scores."""
    return scored.filter(F.col("date").isNotNull()).groupBy("date").agg(
        F.avg(score_col).alias("sent_mean"),
        F.coalesce(F.stddev_samp(score_col), F.lit(0.0)).alias("sent_volatility"),
        F.count(F.lit(1)).alias("headline_count"))


def sentiment_momentum(daily: DataFrame, span: float = 3) -> DataFrame:
    """Adjusted exponential mean of sent_mean over the dated rows (rows, not days)."""
    keyed = daily.withColumn("__all", F.lit(0))
    return with_adjusted_ewms(keyed, [("sent_mean", span, "sent_momentum")], ["__all"], "date").drop("__all")


def headline_intensity(daily: DataFrame, n: int = 30) -> DataFrame:
    """headline_count over its mean across the current and up to n-1 preceding rows."""
    w = Window.partitionBy(F.lit(0)).orderBy("date").rowsBetween(-(n - 1), Window.currentRow)
    return daily.withColumn("headline_intensity", F.col("headline_count") / F.avg("headline_count").over(w))


def sentiment_signals(daily: DataFrame) -> DataFrame:
    """Daily sentiment plus news_impact, news_uncertainty, negative_shock,
    sent_momentum and headline_intensity.

    The cross-day signals run on the daily table, which has one row per
    calendar day with news, so its single ordered partition is bounded by the
    calendar and not by the volume of news.
    """
    n = F.col("headline_count")
    out = daily.withColumns({
        "news_impact": F.col("sent_mean") * F.log1p(n),
        "news_uncertainty": F.col("sent_volatility") * F.sqrt(n),
        "negative_shock": F.greatest(-F.col("sent_mean"), F.lit(0.0)) * F.log1p(n),
    })
    out = headline_intensity(sentiment_momentum(out))
    return out.select("date", "sent_mean", "sent_volatility", "headline_count", *SIGNALS)


def signal_ranges(signals: DataFrame) -> DataFrame:
    """Minimum, maximum and mean of each signal (NULLs ignored)."""
    long = signals.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("v")) for s in SIGNALS])).alias("x"))
    return long.groupBy(F.col("x.signal").alias("signal")).agg(
        F.min("x.v").alias("min_value"), F.max("x.v").alias("max_value"), F.avg("x.v").alias("mean_value"))


def score_with_model(headlines: DataFrame, make_predict: Callable[[], Callable[[np.ndarray], np.ndarray]],
                     label_order: Sequence[str], batch_size: int = 32,
                     text_col: str = "headline") -> DataFrame:
    """Score headlines with a caller-supplied three-class text model.

    ``make_predict()`` runs once per Python worker and returns a function from
    a batch of texts (a NumPy array of str) to logits of shape (batch, 3). The
    model is applied through ``predict_batch_udf`` in Arrow batches of
    ``batch_size``; the logits are turned into P(positive) - P(negative) by a
    softmax in column expressions. ``label_order`` names the three logits in
    their order and must hold "positive" and "negative". Blank headlines are
    removed first.
    """
    order = list(label_order)
    if not {"positive", "negative"} <= set(order):
        raise ValueError(f"label_order lacks 'positive' or 'negative': {order}")
    from pyspark.ml.functions import predict_batch_udf

    from riskloom.operators.news import filter_blank_headlines

    from riskloom.session import ship_package

    ship_package(headlines.sparkSession)
    pos, neg = order.index("positive"), order.index("negative")
    udf = predict_batch_udf(make_predict, return_type=T.ArrayType(T.DoubleType()),
                            batch_size=batch_size, input_tensor_shapes=None)
    kept = filter_blank_headlines(headlines)
    scored = kept.withColumn("__logits", udf(F.col(text_col)))
    m = F.array_max("__logits")
    probs = F.transform("__logits", lambda x: F.exp(x - m))
    total = F.aggregate(probs, F.lit(0.0), lambda acc, x: acc + x)
    return scored.withColumn("__p", probs).withColumn(
        "sentiment_score", (F.col("__p")[pos] - F.col("__p")[neg]) / total
    ).drop("__logits", "__p")


def keyword_logits_model(positive: list[str], negative: list[str]):
    """A tiny NumPy stand-in text model (term counts as logits), for wiring tests."""
    import re

    pos, neg = set(positive), set(negative)

    def make():
        def predict(texts: np.ndarray) -> np.ndarray:
            out = np.zeros((len(texts), 3))
            for i, t in enumerate(texts):
                toks = re.findall(r"[^\W\d_]+", str(t).lower())
                out[i] = (sum(x in neg for x in toks), NEUTRAL_LOGIT, sum(x in pos for x in toks))
            return out
        return predict
    return make

