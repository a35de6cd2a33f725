"""Reports worked out by hand on a few made-up rows."""
import datetime as dt

import pytest

from riskloom.operators.dataset import merge_signals, neutral_sentiment, scale_features, select_features
from riskloom.operators.labels import regime_spells, regime_transitions
from riskloom.operators.market import historical_var, index_beta, max_drawdown, missing_trading_days
from riskloom.sources.news import union_feeds

DAY = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)


def series(spark, column, **values):
    kind = float if column.endswith("double") else int
    rows = [(symbol, DAY(i), v if v is None else kind(v)) for symbol, own in values.items() for i, v in enumerate(own) if v is not ...]
    return spark.createDataFrame(rows, f"symbol string, date date, {column}")


def test_beta_against_the_index(spark):
    moves = [0.01, -0.02, 0.03, None] * 2
    found = {r.symbol: r for r in index_beta(series(
        spark, "returns double", INDEX=moves, TWICE=[m and 2 * m for m in moves], FLAT=[0.0] * 8, NEW=moves[:2]), "INDEX", 6).collect()}
    assert (found["TWICE"].common_days, found["TWICE"].beta, found["TWICE"].correlation) == (6, pytest.approx(2), pytest.approx(1))
    assert (found["FLAT"].beta, found["FLAT"].correlation) == (0, None) and found["NEW"].beta is None


def test_drawdown(spark):
    found = {r.symbol: tuple(r)[1:] for r in max_drawdown(series(spark, "close double", A=[10.0, 20, 15, 16, 8, 30, 20], UP=[1.0, 2])).collect()}
    assert found["A"] == (pytest.approx(0.6), DAY(1), DAY(4)) and found["UP"][0] == 0


def test_value_at_risk(spark):
    row, = historical_var(series(spark, "returns double", A=[None, *[i / 100 for i in range(-50, 51)]])).collect()
    assert (row.n_returns, row.var_95, row.var_99) == (101, pytest.approx(0.45), pytest.approx(0.49))
    assert row.es_95 == pytest.approx(0.475)


def test_missing_days_lie_between_bars(spark):
    bars = series(spark, "close double", ALL=[1.0] * 6, GAPS=[..., 1.0, ..., ..., 1.0])
    assert sorted(map(tuple, missing_trading_days(bars).collect())) == [("GAPS", DAY(2)), ("GAPS", DAY(3))]


def test_regimes(spark):
    labels = series(spark, "risk_label int", A=[0, 0, 2, 2, 2, 0], B=[1])
    assert sorted(map(tuple, regime_spells(labels).collect())) == [
        ("A", DAY(0), DAY(1), 0, 2), ("A", DAY(2), DAY(4), 2, 3), ("A", DAY(5), DAY(5), 0, 1), ("B", DAY(0), DAY(0), 1, 1)]
    found = {(r.from_label, r.to_label): (r.transitions, r.probability) for r in regime_transitions(labels).collect()}
    assert len(found) == 9 and found[0, 0] == (1, 0.5) and found[2, 2] == (2, pytest.approx(2 / 3)) and found[1, 0] == (0, None)


def test_features_are_scaled_by_earlier_rows(spark):
    rows = series(spark, "x double", A=[1.0, 3, 8], B=[2.0, 2, 2], LATE=[..., ..., 5.0])
    found = {(r.symbol, r.date): r.x for r in scale_features(rows, ["x"], fit_until=DAY(1), per_symbol=True).collect()}
    assert [found["A", DAY(i)] for i in range(3)] == [-1, 1, 6]
    assert {v for (symbol, _), v in found.items() if symbol != "A"} == {None}
    pooled = {(r.symbol, r.date): r.x for r in scale_features(rows, ["x"], fit_until=DAY(1)).collect()}
    assert pooled["B", DAY(0)] == 0 and pooled["LATE", DAY(2)] == pytest.approx(3 / 0.5 ** 0.5)


def test_market_rows_without_news_are_neutral(spark):
    market = series(spark, "x double", A=[1.0, 2.0], B=[3.0])
    news = spark.createDataFrame([(DAY(1), 0.5), (DAY(9), 0.7)], "date date, impact double")
    assert sorted(map(tuple, merge_signals(market, news, ["impact"]).collect())) == [
        ("A", DAY(0), 1, 0), ("A", DAY(1), 2, 0.5), ("B", DAY(0), 3, 0)]
    assert {tuple(r)[3:] for r in neutral_sentiment(market).collect()} == {(0.0,)}
    assert select_features(neutral_sentiment(market, "risk_label"), ["x"]).columns == ["symbol", "date", "x", "risk_label"]
    with pytest.raises(ValueError, match="y.*risk_label"):
        select_features(market, ["x", "y"])


def test_feeds_keep_repeated_headlines(spark):
    one, two = (spark.createDataFrame([r], s) for r, s in ((("a", 1), "headline string, n int"), ((1, "a"), "n int, headline string")))
    assert list(map(tuple, union_feeds(one, two, one).collect())) == [("a", 1)] * 3
