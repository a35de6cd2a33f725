"""Models and reports that may know only what was known on the day.

The series are made up for the tests.
"""
import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.backtest import risk_off_backtest
from riskloom.operators.metrics import probability_calibration
from riskloom.operators.model import BoostingParams, train_risk_model
from riskloom.operators.dataset import MODEL_FEATURES, training_set
from riskloom.operators.plausibility import with_reasons
from riskloom.operators.sentiment_market import price_divergence, signal_validity
from riskloom.operators.validation import compare_feature_sets, replay_crises, thresholds_as_of, validate_without_lookahead

FAST = BoostingParams(rounds=10, max_depth=3, min_rows_per_leaf=5)
DAY = lambda i: dt.date(2015, 1, 1) + dt.timedelta(days=i)


@pytest.fixture(scope="module")
def features(spark):
    """Volatility goes through three levels; yesterday's range tells today's level."""
    rng, rows = np.random.default_rng(3), []
    for symbol, first in (("A", 0), ("B", 0), ("NEW", 500)):
        for i in range(first, 600):
            level = (i // 40) % 3
            vol = [0.01, 0.02, 0.05][level] * (1 + 0.1 * rng.random())
            rows.append((symbol, DAY(i), vol, *map(float, rng.normal(size=2)), vol / 4, float(i % 7 == 0)))
    return spark.createDataFrame(rows, "symbol string, date date, rv_21 double, ema_signal double, volume_z double, "
                                       "atr_norm double, headline_intensity double").persist()


def test_later_days_change_no_crisis(spark, features):
    windows = spark.createDataFrame([
        (1, "seen", DAY(300), DAY(380)), (2, "overlaps", DAY(340), DAY(460)), (3, "one day", DAY(365), DAY(365)),
        (4, "before", DAY(-50), DAY(-3)), (5, "first days", DAY(-3), DAY(20)), (6, "one class", DAY(1), DAY(20)),
        (7, "after", DAY(700), DAY(720))], "window_id bigint, name string, start_date date, end_date date")
    found = {r.window_id: r for r in replay_crises(features, windows, FAST).collect()}
    assert {i: r.status for i, r in found.items()} == {1: "ok", 2: "ok", 3: "ok", 4: "no_data", 5: "no_data", 6: "no_training", 7: "no_data"}
    assert (found[1].train_rows, found[1].window_rows) == (2 * 299, 2 * 81) and found[7].train_rows == 2 * 599 + 99
    high = sum(r.high_rows for r in found.values() if r.status == "ok")
    others = sum(r.window_rows - r.high_rows for r in found.values() if r.status == "ok")
    assert sum(r.caught or 0 for r in found.values()) / high > 0.8 > 0.2 > sum(r.false_alarms or 0 for r in found.values()) / others
    changed = features.withColumn("rv_21", F.when(F.col("date") > DAY(380), F.col("rv_21") * 9).otherwise(F.col("rv_21")))
    changed = changed.withColumn("atr_norm", F.when(F.col("date") > DAY(380), 0.5).otherwise(F.col("atr_norm")))
    again = {r.window_id: r for r in replay_crises(changed, windows, FAST).collect()}
    assert all(again[i] == found[i] for i in (1, 3, 4, 5, 6)) and again[2] != found[2]


def test_thresholds_are_those_of_earlier_days(spark, features):
    cuts = spark.createDataFrame([(1, DAY(99)), (2, DAY(550)), (3, DAY(-1))], "fit bigint, until date")
    found = {(r.fit, r.symbol): (r.q33, r.q66) for r in thresholds_as_of(features, cuts).collect()}
    rows = features.toPandas()
    assert set(found) == {(1, "A"), (1, "B"), (2, "A"), (2, "B"), (2, "NEW")}
    for (fit, symbol), q in found.items():
        own = rows[(rows.symbol == symbol) & (rows.date <= (DAY(99) if fit == 1 else DAY(550)))].rv_21
        assert q == pytest.approx(tuple(np.quantile(own, [0.33, 0.66])))


def test_validation_knows_only_training_days(features):
    found = {r.fold: r for r in validate_without_lookahead(features, FAST).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5]
    assert np.mean([r.accuracy - r.majority_share for r in found.values()]) > 0.1
    later = F.col("date") > found[3].train_end
    changed = features.withColumn("rv_21", F.when(later, F.col("rv_21") * 3).otherwise(F.col("rv_21")))
    again = {r.fold: r for r in validate_without_lookahead(changed, FAST).collect()}
    # Up to fold 2 all days are the same; only the labels that the whole history gives have moved.
    for fold in (1, 2):
        assert [again[fold][c] for c in ("train_rows", "accuracy", "log_loss", "majority_share")] == pytest.approx([
            found[fold][c] for c in ("train_rows", "accuracy", "log_loss", "majority_share")])
        assert again[fold].relabelled != found[fold].relabelled


def test_feature_sets_share_rows_and_folds(features):
    sets = {"market": MODEL_FEATURES, "market_news": [*MODEL_FEATURES, "headline_intensity"]}
    found = {(r.feature_set, r.fold): r for r in compare_feature_sets(features, sets, params=FAST).collect()}
    alone = train_risk_model(training_set(features), params=FAST).fold_metrics.collect()
    assert len(found) == 10 and len(alone) == 5
    for r in alone:
        one, other = found["market", r.fold], found["market_news", r.fold]
        assert (one.validation_rows, one.accuracy, one.log_loss) == pytest.approx((r.validation_rows, r.accuracy, r.log_loss))
        assert (other.validation_rows, other.news_rows) == (one.validation_rows, one.news_rows) and one.news_rows > 0


def test_leaving_after_warnings(spark):
    # Closes of 0 and days before the first prediction are left out; a prediction counts from the next day on.
    closes = [(0, 100.0), (1, 110.0), (2, 0.0), (3, 99.0), (6, 49.5), (7, 99.0), (8, 79.2)]
    bars = spark.createDataFrame([("S", DAY(i), c) for i, c in closes] + [("T", DAY(1), 1.0)], "symbol string, date date, close double")
    said = spark.createDataFrame([("S", DAY(1), 0), ("S", DAY(3), 1), ("S", DAY(4), 2), ("S", DAY(7), None), ("S", DAY(8), 2)],
                                 "symbol string, as_of_date date, predicted_class int")
    row, = risk_off_backtest(bars, said).collect()
    # Returns -10 %, -50 % (out), +100 % (out), -20 %.
    assert (row.symbol, row.days, row.days_out) == ("S", 4, 2)
    assert row.hold_return == pytest.approx(0.9 * 0.5 * 2 * 0.8 - 1) and row.guarded_return == pytest.approx(0.9 * 0.8 - 1)
    assert row.hold_drawdown == pytest.approx(0.55) and row.guarded_drawdown == pytest.approx(0.28)


def test_calibration_bands(spark):
    rows = [(2, 0.3, 0.0, 1.0), (0, 0.29999999999999993, 0.7, None), (0, float("nan"), -0.1, 1.1), (1, 0.0, 0.75, 0.95)]
    found = probability_calibration(spark.createDataFrame(rows, "risk_label int, p_low double, p_medium double, p_high double"))
    assert {(r.risk_class, r.band): (r.cases, r.observed_share) for r in found.collect()} == {
        (0, 3): (1, 0), (0, 2): (1, 1), (0, 0): (1, 0), (1, 0): (1, 0), (1, 7): (2, 0.5), (2, 9): (2, 0.5)}


def test_reasons_of_implausible_bars(spark):
    rows = [("fine", 2.0, 3.0, 1.0, 2.0, 0.0), ("gap", None, 3.0, 1.0, None, None), ("zero", 2.0, 3.0, 1.0, 0.0, 1.0),
            ("turned", 2.0, 1.0, 3.0, 2.0, -1.0), ("half", 5.0, None, 1.0, 2.0, 1.0), ("above", 5.0, 3.0, None, 2.0, 1.0)]
    found = with_reasons(spark.createDataFrame(rows, "symbol string, open double, high double, low double, close double, volume double"))
    assert {r.symbol: len(r.reasons) for r in found.collect()} == {"fine": 0, "gap": 0, "zero": 2, "turned": 4, "half": 0, "above": 1}


def test_news_against_the_next_day(spark):
    days = [(DAY(i), None if i == 0 else 0.01 * (i % 5) * (-1) ** i) for i in range(60)]
    returns = spark.createDataFrame(days, "date date, returns double")
    tomorrow = {d: abs(r) for (d, _), (_, r) in zip(days, days[1:])}
    news = [(d, m * 3, -m, 1.0, float(i % 2), m) for i, (d, m) in enumerate(tomorrow.items())] + [(DAY(59), 9.0, 9.0, 9.0, 9.0, 9.0)]
    signals = spark.createDataFrame(news, "date date, news_impact double, news_uncertainty double, negative_shock double, "
                                          "sent_momentum double, headline_intensity double")
    found = {(r.weighting, r.signal): r for r in signal_validity(returns, {"a": signals, "b": signals.limit(29)}).collect()}
    assert len(found) == 10 and {r.n_pairs for r in found.values()} == {29}
    assert all(r.correlation is None for r in found.values())
    found = {r.signal: r for r in signal_validity(returns, {"a": signals}).collect()}
    assert found["news_impact"].correlation == pytest.approx(1) and found["news_uncertainty"].correlation == pytest.approx(-1)
    assert found["negative_shock"].correlation is None and found["news_impact"].n_pairs == 59


def test_divergence_is_strict(spark):
    returns = spark.createDataFrame([(DAY(i), r) for i, r in enumerate([0.01, 0.02, -0.02, -0.02, 0.02, None])], "date date, returns double")
    daily = spark.createDataFrame([(DAY(i), m, 3) for i, m in enumerate([-0.5, -0.5, 0.1, 0.2, 0.9, 0.9])], "date date, sent_mean double, headline_count bigint")
    assert [(r.date, r.direction) for r in price_divergence(returns, daily).orderBy("date").collect()] == [(DAY(1), "price_up"), (DAY(3), "price_down")]
