"""Indicator, cleaning and label rules on small hand-built series."""
import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.functions.ewm import with_adjusted_ewms
from riskloom.operators.clean import complete_bars, forward_fill
from riskloom.operators.indicators import market_features, with_volume_z
from riskloom.operators.labels import risk_labels, risk_thresholds
from riskloom.sources.bars import coerce_bar_values, scan_bars

D0 = dt.date(2020, 1, 1)


def _bars(spark, closes, symbol="S", highs=None, lows=None, opens=None, volumes=None):
    rows = []
    for i, c in enumerate(closes):
        rows.append((symbol, D0 + dt.timedelta(days=i), float(opens[i] if opens else c), float(highs[i] if highs else c),
                     float(lows[i] if lows else c), float(c), float(volumes[i] if volumes else 1000.0)))
    return spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, volume double")


def test_adjusted_ewm_small_example(spark):
    df = _bars(spark, [1, 2, 3])
    out = with_adjusted_ewms(df, [("close", 3, "e")], ["symbol"], "date").orderBy("date").toPandas()
    assert out["e"].round(6).tolist() == [1.0, 1.666667, 2.428571]


def test_adjusted_ewm_matches_pandas_over_long_series(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    closes = list(100 + np.cumsum(rng.normal(0, 1, 2500)))
    df = _bars(spark, closes)
    out = with_adjusted_ewms(df, [("close", 3, "e3"), ("close", 12, "e12"), ("close", 50, "e50")],
                             ["symbol"], "date").orderBy("date").toPandas()
    s = pd.Series(closes)
    for span, col in ((3, "e3"), (12, "e12"), (50, "e50")):
        ref = s.ewm(span=span).mean()
        assert max(abs(out[col] - ref) / ref.abs()) < 1e-12


def test_thirty_bar_fixture(spark):
    closes = [100 + i + 3 * (i % 4) for i in range(30)]
    df = _bars(spark, closes, highs=[c + 2 for c in closes], lows=[c - 1 for c in closes],
               opens=[c - 1 for c in closes], volumes=[1000 + 100 * (i % 5) for i in range(30)])
    out = market_features(df).orderBy("date").toPandas()
    assert len(out) == 9
    first = out.iloc[0]
    expect = {"returns": 0.033333, "rv_21": 0.206912, "ema12": 120.174704, "ema26": 117.682205,
              "ema_signal": 2.492499, "volume_z": -0.689202, "atr": 6.857143, "atr_norm": 0.055300}
    for k, v in expect.items():
        assert round(first[k], 6) == pytest.approx(v, abs=1e-6), k
    last = out.iloc[-1]
    assert round(last["rv_21"], 6) == 0.193492
    assert round(last["atr_norm"], 6) == 0.051948


def test_series_of_21_rows_gives_no_features(spark):
    df = _bars(spark, [100 + i for i in range(21)])
    assert market_features(df).count() == 0


def test_coerce_and_forward_fill(spark):
    # made-up landed rows with junk cells
    raw = spark.createDataFrame(
        [("S", f"2020-01-0{i + 1}", v, v, v, v, "10", 1, dt.datetime(2020, 1, 9)) for i, v in
         enumerate(["x", "10", "", "NaN", "12"])],
        "symbol string, trade_date string, open string, high string, low string, close string, volume string, "
        "batch_id bigint, landed_at timestamp")
    typed = coerce_bar_values(raw).toPandas()
    assert typed["close"].isna().tolist() == [True, False, True, True, False]
    filled = forward_fill(scan_bars(raw)).orderBy("date").toPandas()
    assert filled["close"].tolist()[1:] == [10.0, 10.0, 10.0, 12.0]
    assert math.isnan(filled["close"].iloc[0]) or filled["close"].iloc[0] is None
    assert complete_bars(scan_bars(raw)).count() == 4


def test_decimal_rule(spark):
    # cells made up for the test, junk text included on purpose
    cells = ["1.234500e+03", "-2", "+3.5", ".5", "1,0", "#VALUE!", "-", "null", "n/a", "", None, "0"]
    raw = spark.createDataFrame([("S", "2020-01-01", c, c, c, c, c, 1, dt.datetime(2020, 1, 2)) for c in cells],
                                "symbol string, trade_date string, open string, high string, low string, "
                                "close string, volume string, batch_id bigint, landed_at timestamp")
    got = [r.close for r in coerce_bar_values(raw).collect()]
    assert got[:4] == [1234.5, -2.0, 3.5, 0.5]
    assert got[4:11] == [None] * 7
    assert got[11] == 0.0


def test_scan_bars_latest_delivery_and_quarantine(spark):
    from riskloom.sources.bars import rejected_bars

    # deliveries made up for the test: a restatement, an exact copy and unparseable dates
    rows = [
        ("S", "2020-01-02", "1", "1", "1", "1", "1", 1, dt.datetime(2020, 1, 3)),
        ("S", "2020-01-02 00:00:00", "2", "2", "2", "2", "2", 2, dt.datetime(2020, 1, 4)),
        ("S", "2020-01-02", "3", "3", "3", "3", "3", 1, dt.datetime(2020, 1, 4)),
        ("S", "2020-01-02", "1", "1", "1", "1", "1", 1, dt.datetime(2020, 1, 3)),  # exact copy
        ("S", "2019-02-30", "9", "9", "9", "9", "9", 3, dt.datetime(2020, 1, 5)),
        ("S", "31/12/2018", "9", "9", "9", "9", "9", 3, dt.datetime(2020, 1, 5)),
        ("S", "", "9", "9", "9", "9", "9", 3, dt.datetime(2020, 1, 5)),
        ("s", "2020-01-02", "7", "7", "7", "7", "7", 3, dt.datetime(2020, 1, 5)),
    ]
    raw = spark.createDataFrame(rows, "symbol string, trade_date string, open string, high string, low string, "
                                      "close string, volume string, batch_id bigint, landed_at timestamp")
    out = {(r.symbol, r.date): r.close for r in scan_bars(raw).collect()}
    assert out == {("S", dt.date(2020, 1, 2)): 2.0, ("s", dt.date(2020, 1, 2)): 7.0}
    assert rejected_bars(raw).count() == 3


def test_volume_z_zero_deviation_is_null(spark):
    df = _bars(spark, [10] * 5, volumes=[1, 5, 5, 5, 5])
    out = with_volume_z(df, n=3).orderBy("date").toPandas()["volume_z"].tolist()
    assert out[0] is None or math.isnan(out[0])
    assert round(out[2], 6) == 0.57735
    assert all(v is None or math.isnan(v) for v in (out[3], out[4]))


def test_thresholds_and_labels(spark):
    df = spark.createDataFrame([("S", D0 + dt.timedelta(days=i), float(i + 1)) for i in range(10)],
                               "symbol string, date date, rv_21 double")
    thr = risk_thresholds(df).first()
    assert round(thr.q33, 6) == 3.97 and round(thr.q66, 6) == 6.94
    labels = [r.risk_label for r in risk_labels(df).orderBy("date").collect()]
    assert labels.count(0) == 3 and labels.count(1) == 3 and labels.count(2) == 4
    const = spark.createDataFrame([("S", D0 + dt.timedelta(days=i), 0.5) for i in range(5)],
                                  "symbol string, date date, rv_21 double")
    assert {r.risk_label for r in risk_labels(const).collect()} == {2}


def test_features_never_mix_symbols_and_ignore_partitioning(spark):
    a = _bars(spark, [100 + (i % 7) for i in range(60)], symbol="A")
    b = _bars(spark, [50 + (i % 5) * 2 for i in range(60)], symbol="B")
    both = a.unionByName(b)
    only_a = market_features(a).toPandas().sort_values("date").reset_index(drop=True)
    mixed = market_features(both.repartition(7)).filter(F.col("symbol") == "A").toPandas()
    mixed = mixed.sort_values("date").reset_index(drop=True)
    pd.testing.assert_frame_equal(only_a, mixed, check_exact=False, rtol=1e-12)


def test_later_bar_never_changes_earlier_features(spark):
    closes = [100 + (i * 37 % 11) for i in range(80)]
    full = market_features(_bars(spark, closes)).toPandas().set_index("date")
    changed = closes[:-1] + [closes[-1] * 3]
    alt = market_features(_bars(spark, changed)).toPandas().set_index("date")
    common = full.index[:-1]
    pd.testing.assert_frame_equal(full.loc[common], alt.loc[common], check_exact=False, rtol=1e-12)
