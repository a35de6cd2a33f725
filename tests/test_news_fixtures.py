"""Headline flattening, deduplication, scoring and daily signals on small inputs.

The search responses, titles and sources below are made up for the tests.
"""
import datetime as dt

import pytest

from riskloom.operators.news import dedup_headlines, filter_blank_headlines, tag_by_query
from riskloom.operators.sentiment import daily_sentiment, score_headlines, sentiment_signals
from riskloom.sources.news import failed_calls, scan_news, undated_articles
from riskloom.sources.tables import SCHEMAS

TERMS = [("rally", "positive"), ("strong", "positive"), ("growth", "positive"), ("plunge", "negative"),
         ("weak", "negative"), ("crisis", "negative")]


def _terms(spark):
    return spark.createDataFrame(TERMS, "term string, polarity string")


def _art(title, published, source="Wire"):
    return {"source": {"id": None, "name": source}, "author": None, "title": title, "description": None,
            "url": f"u/{title}", "publishedAt": published, "content": None}


def _responses(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["news_responses"])


def _resp(rid, qid, text, ts, status="ok", articles=(), code=None, message=None):
    return (rid, qid, text, ts, "2024-01-01", status, code, message, len(articles) if status == "ok" else None,
            list(articles) if status == "ok" else None)


def test_scan_news_flattens_skips_failures_and_rejects_undated(spark):
    t0 = dt.datetime(2024, 3, 6, 9)
    rows = [
        _resp(1, 10, "q", t0, articles=[_art("A", "2024-03-05T23:10:00+05:30"), _art("B", None),
                                        _art("C", "2019-02-30T01:00:00Z"), _art("D", "unknown")]),
        _resp(1, 10, "q", t0, articles=[_art("A", "2024-03-05T23:10:00+05:30"), _art("B", None),
                                        _art("C", "2019-02-30T01:00:00Z"), _art("D", "unknown")]),
        _resp(2, 11, "r", t0, status="error", code="rateLimited", message="slow down"),
    ]
    df = _responses(spark, rows)
    out = scan_news(df).collect()
    assert [(r.response_id, r.position, r.date, r.headline) for r in out] == [(1, 1, dt.date(2024, 3, 5), "A")]
    assert undated_articles(df).count() == 3
    assert [(r.query_id, r.code) for r in failed_calls(df).collect()] == [(11, "rateLimited")]


def test_blank_filter(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "   "), (4, "\t"), (5, " "), (6, "[Removed]"),
                                (7, " x ")], "response_id long, headline string")
    assert sorted(r.response_id for r in filter_blank_headlines(df).collect()) == [6, 7]


def test_dedup_keeps_first_fetched_and_respects_case(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(5, 1, 1, "q", t + dt.timedelta(hours=2), dt.date(2024, 1, 2), "Same title", "s"),
            (3, 2, 2, "q", t + dt.timedelta(hours=1), dt.date(2024, 1, 1), "Same title", "s"),
            (3, 1, 2, "q", t + dt.timedelta(hours=1), dt.date(2024, 1, 1), "SAME TITLE", "s"),
            (4, 1, 2, "q", t + dt.timedelta(hours=1), dt.date(2024, 1, 1), "Same title ", "s")]
    df = spark.createDataFrame(rows, "response_id long, position int, query_id long, sector_tag string, "
                                     "requested_at timestamp, date date, headline string, source string")
    out = {r.headline: (r.response_id, r.position) for r in dedup_headlines(df.repartition(3)).collect()}
    assert out == {"Same title": (3, 2), "SAME TITLE": (3, 1), "Same title ": (4, 1)}


def test_scores(spark):
    df = spark.createDataFrame([("Shares RALLY on strong growth!",), ("plunge, weak crisis",), ("board meets",),
                                ("rally and plunge",)], "headline string")
    got = {r.headline: (r.n_positive, r.n_negative, r.sentiment_score)
           for r in score_headlines(df, _terms(spark)).collect()}
    p = got["Shares RALLY on strong growth!"]
    assert p[:2] == (3, 0)
    import math
    e = [math.exp(0), math.exp(0.5), math.exp(3)]
    assert p[2] == pytest.approx((e[2] - e[0]) / sum(e))
    assert got["board meets"][2] == pytest.approx(0.0)
    assert got["rally and plunge"][2] == pytest.approx(0.0)
    assert got["plunge, weak crisis"][2] < 0


def test_one_headline_day_has_zero_volatility(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 0.5)], "date date, sentiment_score double")
    r = daily_sentiment(df).first()
    assert r.sent_volatility == 0.0 and r.headline_count == 1


def test_six_day_signal_fixture(spark):
    daily = spark.createDataFrame([
        (dt.date(2026, 2, 13), 0.13480689, 0.42975587105582713, 6),
        (dt.date(2026, 2, 14), -8.004654e-05, 0.0, 1),
        (dt.date(2026, 2, 15), 0.20250174, 0.4002995641587636, 6),
        (dt.date(2026, 2, 16), 0.05348226, 0.6739797643426395, 26),
        (dt.date(2026, 2, 17), 0.15857695, 0.6873375002200087, 53),
        (dt.date(2026, 2, 18), 0.21898884, 0.5823697689224636, 107)],
        "date date, sent_mean double, sent_volatility double, headline_count long")
    out = sentiment_signals(daily).orderBy("date").toPandas()
    expected = [
        (0.262322, 1.052683, 0.0, 0.134807, 1.0),
        (-0.000055, 0.0, 0.000055, 0.044882, 0.285714),
        (0.394050, 0.980530, 0.0, 0.134951, 1.384615),
        (0.176269, 3.436636, 0.0, 0.091501, 2.666667),
        (0.632561, 5.003893, 0.0, 0.126121, 2.880435),
        (1.025334, 6.024080, 0.0, 0.173292, 3.226131)]
    cols = ["news_impact", "news_uncertainty", "negative_shock", "sent_momentum", "headline_intensity"]
    for i, row in enumerate(expected):
        for c, v in zip(cols, row):
            assert out[c].iloc[i] == pytest.approx(v, abs=1e-6), (i, c)


def test_tag_by_query(spark):
    heads = spark.createDataFrame([("Bank shares slide; BANK-shares rally",), ("Bond yields: jump",),
                                   ("bank rally",)], "headline string")
    queries = spark.createDataFrame([(1, "bank shares", "market", "en", True, dt.date(2020, 1, 1)),
                                     (2, "bond yields", "market", "en", True, dt.date(2020, 1, 1)),
                                     (3, "shares", "market", "en", False, dt.date(2020, 1, 1))],
                                    SCHEMAS["search_queries"])
    got = sorted((r.headline, r.query_id) for r in tag_by_query(heads, queries).collect())
    assert got == [("Bank shares slide; BANK-shares rally", 1), ("Bond yields: jump", 2)]
