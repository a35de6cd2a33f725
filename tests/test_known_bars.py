"""Features known on the day against the whole feature job over the bars landed by then."""
import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators.clean import complete_bars
from riskloom.operators.indicators import market_features
from riskloom.operators.known_bars import point_in_time_features
from riskloom.sources.bars import scan_bars
from riskloom.sources.tables import SCHEMAS

DAY = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)


def test_features_use_only_landed_bars(spark):
    # Made-up bars: late, restated, with gaps, closes of 0 and long runs of equal volume.
    rng, rows = random.Random(2), []
    for symbol in "AB":
        for i in range(90):
            for again in range(rng.choice([1, 1, 1, 2, 3])):
                close = rng.uniform(50, 60) if rng.random() > 0.02 else 0
                volume = 500 if 40 < i < 65 else rng.randrange(100, 900)
                cells = [close + 1, close + 2, close - 1, close, volume]
                cells = [None if rng.random() < 0.03 else "n/a" if rng.random() < 0.02 else repr(c) for c in cells]
                late = again * rng.randrange(9) + (rng.randrange(20) if rng.random() < 0.1 else 0)
                landed = dt.datetime.combine(DAY(i + late), dt.time(23, 59, 59))
                rows.append((symbol, DAY(i).isoformat(), *cells, again, landed))
    raw = spark.createDataFrame(rows, SCHEMAS["bars_raw"]).persist()
    asked = spark.createDataFrame([(s, DAY(i), i % 3) for s in "ABC" for i in range(0, 92, 1)], "symbol string, date date, risk_label int")
    found = {(r.symbol, r.date): r for r in point_in_time_features(raw, asked).collect()}
    assert len(found) == 3 * 92 and found["A", DAY(4)].risk_label == 1
    assert all(r.feature_date is None and r.ema_signal is None for (s, _), r in found.items() if s == "C")
    for i in (5, 23, 30, 44, 66, 91):
        by_then = raw.where(F.col("landed_at") < F.lit(DAY(i + 1)).cast("timestamp"))
        known = market_features(complete_bars(scan_bars(by_then))).where(F.col("date") < F.lit(DAY(i)))
        last = {r.symbol: r.last for r in known.groupBy("symbol").agg(
            F.max(F.struct("date", "ema_signal", "volume_z", "atr_norm")).alias("last")).collect()}
        for symbol in "AB":
            row = found[symbol, DAY(i)]
            got = (row.feature_date, row.ema_signal, row.volume_z, row.atr_norm)
            if symbol not in last:
                assert got == (None,) * 4
            else:
                assert got[0] == last[symbol][0] and got[1:] == pytest.approx(tuple(last[symbol])[1:], rel=1e-6, abs=1e-9)
    assert sum(r.feature_date is not None for r in found.values()) > 80
    assert not any(isinstance(r.ema_signal, float) and math.isnan(r.ema_signal) for r in found.values())
