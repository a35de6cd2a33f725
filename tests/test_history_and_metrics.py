"""Risk history, evaluation metrics, folds and back-test rules on small inputs.

Prediction records below are made up for the tests.
"""
import datetime as dt

import pytest

from riskloom.operators.dataset import class_weights, walk_forward_folds
from riskloom.operators.history import current_records, upsert_history
from riskloom.operators.metrics import classification_report, confusion_matrix, crisis_backtest
from riskloom.sources.tables import SCHEMAS

D = dt.date(2024, 1, 1)


def _hist(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["risk_history"])


def test_current_and_upsert(spark):
    ts = dt.datetime(2024, 1, 2, 6)
    h = _hist(spark, [(1, "A", D, 0, 0.8, 0.1, 0.1, "v1", ts),
                      (2, "A", D, 2, 0.1, 0.1, 0.8, "v1", ts + dt.timedelta(hours=1)),
                      (3, "B", D, 1, 0.1, 0.8, 0.1, "v1", ts),
                      (4, "B", D, 0, 0.8, 0.1, 0.1, "v1", ts)])
    cur = {r.symbol: (r.run_id, r.predicted_class, r.records) for r in current_records(h).collect()}
    assert cur == {"A": (2, 2, 2), "B": (4, 0, 2)}
    batch = _hist(spark, [(9, "A", D, 1, 0.2, 0.6, 0.2, "v2", ts + dt.timedelta(days=1))])
    once = sorted(map(tuple, upsert_history(h, batch).collect()))
    twice = sorted(map(tuple, upsert_history(upsert_history(h, batch), batch).collect()))
    assert once == twice
    assert {(r[0], r[2]) for r in once} == {("A", 9), ("B", 4)}


def test_confusion_and_report(spark):
    rows = [(0, 0)] * 3 + [(0, 1)] + [(1, 1)] * 2 + [(2, 0)]
    df = spark.createDataFrame(rows, "risk_label int, predicted_class int")
    cm = {(r.actual, r.predicted): r.rows for r in confusion_matrix(df).collect()}
    assert len(cm) == 9 and sum(cm.values()) == 7 and cm[(2, 2)] == 0
    rep = {r.label: r for r in classification_report(df).collect()}
    assert rep["0"].precision == pytest.approx(0.75) and rep["0"].recall == pytest.approx(0.75)
    assert rep["2"].precision == 0.0 and rep["2"].f1 == 0.0 and rep["2"].support == 1
    assert rep["accuracy"].f1 == pytest.approx(5 / 7)
    assert rep["macro avg"].support == 7


def test_folds_for_twenty_dates(spark):
    dates = spark.createDataFrame([(D + dt.timedelta(days=i),) for i in range(20)], "date date")
    f = walk_forward_folds(dates).toPandas()
    sizes = [len(f[(f.fold == k) & (f.role == "train")]) for k in range(1, 6)]
    assert sizes == [5, 8, 11, 14, 17]
    assert all(len(f[(f.fold == k) & (f.role == "validation")]) == 3 for k in range(1, 6))
    for k in range(1, 6):
        tr = f[(f.fold == k) & (f.role == "train")].date.max()
        va = f[(f.fold == k) & (f.role == "validation")].date.min()
        assert tr < va
    few = spark.createDataFrame([(D + dt.timedelta(days=i),) for i in range(5)], "date date")
    assert walk_forward_folds(few).count() == 0


def test_class_weights(spark):
    rows = [("S", D + dt.timedelta(days=i), lbl) for i, lbl in enumerate([0] * 6 + [1] * 3 + [2] * 3)]
    t = spark.createDataFrame(rows, "symbol string, date date, risk_label int")
    w = class_weights(t, walk_forward_folds(t.select("date")))
    fit0 = {r.risk_label: r.weight for r in w.collect() if r.fold == 0}
    assert fit0 == {0: pytest.approx(2 / 3), 1: pytest.approx(4 / 3), 2: pytest.approx(4 / 3)}


def test_crisis_lead(spark):
    # signal on a Friday, first actual High on the Monday after: lead 3 days; the reverse gives -3
    fri, mon = dt.date(2020, 2, 7), dt.date(2020, 2, 10)
    aligned = spark.createDataFrame(
        [("A", fri, 0, 2), ("A", mon, 2, 2), ("B", fri, 2, 0), ("B", mon, 2, 2), ("C", dt.date(2021, 1, 4), 0, 0)],
        "symbol string, date date, risk_label int, predicted_class int")
    windows = spark.createDataFrame([(1, "w", dt.date(2020, 2, 1), dt.date(2020, 3, 1))], SCHEMAS["crisis_windows"])
    out = {r.symbol: (r.status, r.lead_days) for r in crisis_backtest(aligned, windows).collect()}
    assert out == {"A": ("ok", 3), "B": ("ok", -3), "C": ("no_data", None)}
