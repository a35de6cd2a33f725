"""Stated error bounds and invariants of queries without an exact reference."""
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from riskloom import queries as q
from riskloom.operators.news import filter_blank_headlines


def test_approx_thresholds_rank_error(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    feats = q._features(spark, d).select("symbol", "rv_21").toPandas()
    approx = q.approx_risk_thresholds(spark, d).toPandas().set_index("symbol")
    for sym, g in feats.groupby("symbol"):
        x = np.sort(g["rv_21"].to_numpy())
        n = len(x)
        assert approx.loc[sym, "n_rows"] == n
        for col, p in (("q33", 0.33), ("q66", 0.66)):
            js = np.nonzero(x == approx.loc[sym, col])[0] + 1
            assert len(js) > 0
            assert min(abs(j - p * n) for j in js) <= 0.01 * n + 1


def test_approx_distinct_headlines_error(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    est = q.approx_distinct_headlines(spark, d).toPandas().set_index("date")
    heads = filter_blank_headlines(q._headlines(spark, d))
    exact = heads.groupBy("date").agg(F.count(F.lit(1)).alias("a"), F.count_distinct("headline").alias("c"))
    exact = exact.toPandas().set_index("date")
    assert sorted(est.index) == sorted(exact.index)
    for day, r in exact.iterrows():
        e = est.loc[day]
        assert e["articles"] == r["a"]
        if r["c"] < 20:
            assert abs(e["distinct_estimate"] - r["c"]) <= 1
        else:
            assert abs(e["distinct_estimate"] - r["c"]) <= 0.05 * r["c"]


def test_snapshot_is_written_once(spark, data_dir, scratch):
    from riskloom.sources.bars import snapshot_once

    d = f"{data_dir}/sf0.001"
    target = f"{scratch}/snap"
    first = snapshot_once(spark, lambda: q._typed(spark, d), target).count()
    # a changed producer must not replace the stored snapshot
    again = snapshot_once(spark, lambda: q._typed(spark, d).limit(3), target).count()
    assert first == again and first > 3


def test_sort_headlines_is_gap_free(spark, data_dir):
    out = q.sort_headlines(spark, f"{data_dir}/sf0.001").toPandas()
    assert sorted(out["ordinal"]) == list(range(1, len(out) + 1))
    ordered = out.sort_values("ordinal")
    assert ordered["date"].is_monotonic_decreasing


def test_accumulate_matches_sequential_runs(spark, data_dir, scratch):
    """One-job replay of several daily runs equals running them one by one."""
    import datetime as dt

    from riskloom.operators.news import filter_recent_news
    from riskloom.plans.news import accumulate_daily_sentiment, daily_from_headlines

    d = f"{data_dir}/sf0.001"
    h, terms, queries = q._headlines(spark, d), q._terms(spark, d), q._queries(spark, d)
    last = h.agg(F.max("date")).first()[0]
    runs = [last - dt.timedelta(days=k) for k in (20, 12, 9, 3, 0)]
    got = accumulate_daily_sentiment(spark, h, terms, queries, f"{scratch}/store", runs).toPandas()
    expected = {}
    for as_of in runs:
        for r in daily_from_headlines(filter_recent_news(h, queries, as_of, 7), terms).collect():
            expected[r.date] = (r.sent_mean, r.sent_volatility, r.headline_count, as_of)
    assert len(got) == len(expected)
    for r in got.itertuples(index=False):
        e = expected[r.date]
        assert math.isclose(r.sent_mean, e[0], abs_tol=1e-12) and r.headline_count == e[2] and r.as_of == e[3]
    again = accumulate_daily_sentiment(spark, h, terms, queries, f"{scratch}/store", runs[-1:]).toPandas()
    assert len(again) == len(got)
    pd.testing.assert_frame_equal(got.sort_values("date").reset_index(drop=True),
                                  again.sort_values("date").reset_index(drop=True))


def test_many_terms_give_the_same_scores(spark, data_dir):
    from riskloom.operators.sentiment import score_headlines

    d = f"{data_dir}/sf0.001"
    h, terms = q._headlines(spark, d), q._terms(spark, d)
    more = spark.range(100_001).selectExpr("concat('zz', id, 'q') term", "'positive' polarity")
    cols = ["response_id", "position", "n_positive", "n_negative", "sentiment_score"]
    few = score_headlines(h, terms).select(*cols)
    many = score_headlines(h, terms.select("term", "polarity").union(more)).select(*cols)
    assert few.count() == h.count() and few.exceptAll(many).count() == 0


def test_stopped_run_leaves_the_sentiment_store_readable(spark, data_dir, scratch):
    from riskloom.plans.news import accumulate_daily_sentiment, read_store

    d = f"{data_dir}/sf0.001"
    h = q._headlines(spark, d)
    stored = accumulate_daily_sentiment(spark, h, q._terms(spark, d), q._queries(spark, d), f"{scratch}/s",
                                        [h.agg(F.max("date")).first()[0]]).count()
    stored_later = f"{scratch}/s/v99999999999999999999"  # a version that was never completed
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stored_later)
    assert read_store(spark, f"{scratch}/s").count() == stored > 0


def test_sentiment_return_lead_lag_matches_brute_force(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    got = q.sentiment_return_lead_lag(spark, d).toPandas().set_index("lag")
    daily = q.daily_sentiment(spark, d).toPandas().set_index("date")["sent_mean"]
    rets = q.daily_returns(spark, d).filter(F.col("symbol") == "^ZXC50").toPandas()
    rets = rets.sort_values("date").reset_index(drop=True)
    assert sorted(got.index) == list(range(-5, 6))
    for k in range(-5, 6):
        xs, ys = [], []
        for i, day in enumerate(rets["date"]):
            j = i + k
            if day in daily.index and 0 <= j < len(rets) and not np.isnan(rets["returns"][j]):
                xs.append(daily[day])
                ys.append(rets["returns"][j])
        assert got.loc[k, "n_pairs"] == len(xs)
        if len(xs) >= 3 and np.std(xs) > 0 and np.std(ys) > 0:
            assert math.isclose(got.loc[k, "correlation"], np.corrcoef(xs, ys)[0, 1], rel_tol=1e-9, abs_tol=1e-12)
        else:
            assert got.loc[k, "correlation"] is None or math.isnan(got.loc[k, "correlation"])
