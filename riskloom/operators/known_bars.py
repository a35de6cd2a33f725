"""Features as they were known on the day.

Bars land late and are restated. A model that learns from today's version of old days knows
more than anyone did then. Here every day's features come from the bars that had landed by its end.
"""

from __future__ import annotations

from bisect import bisect_left
from math import isnan, nan, sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.ewm import decay
from riskloom.functions.parsing import utc_date
from riskloom.session import ship_package
from riskloom.sources.bars import VALUE_COLS, latest_deliveries

_FAST, _SLOW = decay(12), decay(26)
_OUT = "symbol string, date date, feature_date date, ema_signal double, volume_z double, atr_norm double, risk_label int"


class KnownSeries:
    """One symbol's bars as known so far, and the indicators of each.

    A new or restated bar costs the rows from its date on, which are few as a rule. Days are
    numbers. Values are filled forward, and so are indicators once they have had a value.
    """

    def __init__(self) -> None:
        self.bars: dict[int, tuple[float, ...]] = {}
        self.days: list[int] = []  # of all bars
        self.rows: list[dict] = []  # of complete bars
        self.row_days: list[int] = []

    def take(self, deliveries: dict[int, tuple[float, ...]]) -> None:
        """Take bars by day, each replacing what was known of its day."""
        changed = [day for day, bar in deliveries.items() if day not in self.bars or repr(self.bars[day]) != repr(bar)]
        if not changed:
            return
        for day in changed:
            if day not in self.bars:
                self.days.insert(bisect_left(self.days, day), day)
            self.bars[day] = deliveries[day]
        keep = bisect_left(self.row_days, min(changed))
        del self.rows[keep:], self.row_days[keep:]
        # Without a complete bar before, values may still have to be filled from incomplete ones.
        start = bisect_left(self.days, min(changed)) if keep else 0
        values = self.rows[-1]["bar"] if keep else (nan,) * len(VALUE_COLS)
        for day in self.days[start:]:
            values = tuple(old if isnan(new) else new for old, new in zip(values, self.bars[day]))
            if not any(map(isnan, values)):
                self._append(day, values)

    def _append(self, day: int, bar: tuple[float, ...]) -> None:
        _, high, low, close, volume = bar
        last = self.rows[-1] if self.rows else {"bar": (0.0,) * 5, "fast": 0.0, "slow": 0.0, "run": 0,
                                                "volume_z": nan, "atr_norm": nan, "volatile": False}
        n, before = len(self.rows) + 1, last["bar"][3]
        row = {"bar": bar, "fast": last["fast"] * _FAST + close, "slow": last["slow"] * _SLOW + close}
        row["ema_signal"] = row["fast"] * (1 - _FAST) / (1 - _FAST ** n) - row["slow"] * (1 - _SLOW) / (1 - _SLOW ** n)
        row["range"] = max(high - low, abs(high - before), abs(low - before)) if n > 1 else high - low
        row["run"] = last["run"] + 1 if n > 1 and before != 0 else 0  # returns in a row
        row["volatile"] = last["volatile"] or row["run"] >= 21
        row["volume_z"], row["atr_norm"] = last["volume_z"], last["atr_norm"]
        self.rows.append(row)
        self.row_days.append(day)
        if n >= 20:
            volumes = [r["bar"][4] for r in self.rows[-20:]]
            if min(volumes) != max(volumes):
                mean = sum(volumes) / 20
                row["volume_z"] = (volume - mean) / sqrt(sum((v - mean) ** 2 for v in volumes) / 19)
        if n >= 14 and close != 0:
            row["atr_norm"] = sum(r["range"] for r in self.rows[-14:]) / 14 / close

    def features_before(self, day: int) -> tuple:
        """(day, ema_signal, volume_z, atr_norm) of the last row before ``day`` with all
        indicators, or four NULLs."""
        at = bisect_left(self.row_days, day) - 1
        row = self.rows[at] if at >= 0 else None
        if row is None or not row["volatile"] or isnan(row["volume_z"]) or isnan(row["atr_norm"]):
            return None, nan, nan, nan
        return self.row_days[at], row["ema_signal"], row["volume_z"], row["atr_norm"]


def point_in_time_features(raw: DataFrame, training: DataFrame) -> DataFrame:
    """The rows of ``training`` (symbol, date, risk_label) with the features known on their date.

    They are those of the latest earlier day that had any, ``feature_date``. Landed rows are
    first reduced to the last delivery of each bar on each landing day. A symbol's series is then
    followed in one task, as its days are bounded by the calendar.
    """
    ship_package(raw.sparkSession)
    by_day = raw.withColumn("landed", F.unix_date(utc_date("landed_at")))
    known = latest_deliveries(by_day, "landed").select("symbol", "landed", F.unix_date("date").alias("day"),
                                                       *[f"latest.{c}" for c in VALUE_COLS])
    asked = training.select("symbol", F.unix_date("date").alias("day"), "risk_label")

    def follow(rows: pd.DataFrame, bars: pd.DataFrame) -> pd.DataFrame:
        rows, series, out = rows.sort_values("day"), KnownSeries(), []
        bars = bars.sort_values(["landed", "day"])
        values = list(zip(bars["day"].tolist(), zip(*[bars[c].astype(float).tolist() for c in VALUE_COLS])))
        landed_on, done = bars["landed"].tolist(), 0
        for day in rows["day"].tolist():
            upto = bisect_left(landed_on, day + 1, done)
            series.take(dict(values[done:upto]))
            done = upto
            out.append(series.features_before(day))
        found = pd.DataFrame(out, columns=["feature_date", "ema_signal", "volume_z", "atr_norm"], index=rows.index)
        as_date = lambda days: pd.to_datetime(pd.to_numeric(days), unit="D").dt.date
        return found.assign(symbol=rows["symbol"], date=as_date(rows["day"]), feature_date=as_date(found["feature_date"]),
                            risk_label=rows["risk_label"])[[c.split()[0] for c in _OUT.split(", ")]]

    return asked.groupBy("symbol").cogroup(known.groupBy("symbol")).applyInPandas(follow, _OUT)
