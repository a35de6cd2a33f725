"""The refreshed indicator table equals one built from all deliveries at once.

The bars are made up for the test: random walks with late, restated, repeated and broken rows.
"""
import datetime as dt
import random

import numpy as np
import pytest

from riskloom.operators.clean import complete_bars
from riskloom.operators.indicators import market_features
from riskloom.plans import refresh
from riskloom.plans.refresh import read_features, refresh_features
from riskloom.sources.bars import scan_bars
from riskloom.sources.tables import SCHEMAS

START = dt.datetime(2020, 1, 1)


def deliveries():
    """Rows (symbol, day, open .. volume, batch_id, landed_at) in landing order."""
    rng, rows = random.Random(8), []
    for symbol, days in (("LONG", 900), ("SHORT", 60), ("NEW", 30), ("FLAT", 700)):
        price = 100.0
        for i in range(days):
            price *= 1 + rng.gauss(0, 0.01)
            day = START + dt.timedelta(days=i + (870 if symbol == "NEW" else 0))
            cells = [price, price * 1.01, price * 0.99, price, 5000 if symbol == "FLAT" and i > 40 else rng.randrange(1000, 9000)]
            cells = [None if rng.random() < 0.02 or (i < 3 and j == 2) else repr(c) for j, c in enumerate(cells)]
            late = rng.choice([0, 0, 0, 0, 40])
            rows.append((symbol, day.date().isoformat(), *cells, i, day + dt.timedelta(days=late, microseconds=5)))
            if rng.random() < 0.02:  # restated or repeated later on
                changed = [*cells[:3], repr(price * rng.choice([1, 1.02])), cells[4]]
                rows.append((symbol, day.date().isoformat(), *changed, i + 1, day + dt.timedelta(days=rng.randrange(1, 300))))
    rows.append(("LONG", "n/a", "1", "1", "1", "1", "1", 1, START + dt.timedelta(days=890)))
    return sorted(rows, key=lambda r: r[-1])


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["bars_raw"])


def bars(spark, rows):
    table = scan_bars(frame(spark, rows)).select("symbol", "date", "open", "high", "low", "close", "volume")
    return {tuple(r[:2]): tuple(r[2:]) for r in table.collect()}


def test_equals_a_full_rebuild_after_every_refresh(spark, scratch):
    rows = deliveries()
    cuts = [0, len(rows) // 2, len(rows) - 60, len(rows) - 5, len(rows)]
    previous = {}
    for low, high in zip(cuts, cuts[1:]):
        changes = {r.symbol: r for r in refresh_features(spark, frame(spark, rows[low:high]), scratch).collect()}
        before, after = bars(spark, rows[:low]) if low else {}, bars(spark, rows[:high])
        moved = {key for key in after if key not in before or after[key] != before[key]}
        assert set(changes) == {symbol for symbol, _ in moved}
        full = market_features(complete_bars(scan_bars(frame(spark, rows[:high])))).toPandas().set_index(["symbol", "date"]).sort_index()
        found = read_features(spark, scratch).toPandas().set_index(["symbol", "date"]).sort_index()
        assert full.index.equals(found.index)
        assert np.allclose(full, found[full.columns], rtol=1e-9, atol=1e-10)
        for symbol, r in changes.items():
            own = [key for key in moved if key[0] == symbol]
            assert r.new_bars == sum(key not in before for key in own) and r.changed_bars == len(own) - r.new_bars
            assert r.first_changed_date == min(own)[1] and r.feature_rows == sum(key[0] == symbol for key in full.index)
        now = dict(zip(found.index, found.itertuples(index=False, name=None)))
        for (symbol, date), row in previous.items():
            if symbol not in changes or date < changes[symbol].first_changed_date:
                assert now[symbol, date] == row
        previous = now
    assert refresh_features(spark, frame(spark, rows[-300:]), scratch).count() == 0


def test_a_stopped_refresh_leaves_the_table(spark, scratch, monkeypatch):
    with pytest.raises(FileNotFoundError):
        read_features(spark, scratch)
    rows = deliveries()
    refresh_features(spark, frame(spark, rows[:500]), scratch)
    before = read_features(spark, scratch).count()
    monkeypatch.setattr(refresh, "rejected_bars", lambda raw: 1 / 0)  # after bars and features are written
    with pytest.raises(ZeroDivisionError):
        refresh_features(spark, frame(spark, rows[500:]), scratch)
    assert read_features(spark, scratch).count() == before
