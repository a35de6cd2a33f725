"""Boosted-tree model, storage and attributions on small synthetic data.

The data are made up for the test: random walks whose daily volatility cycles
through three regimes, so yesterday's normalised range predicts today's class.
"""
import datetime as dt
import itertools
import math
import os
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators.explain import leaf_table, shapley_values
from riskloom.operators.model import BoostingParams, load_model, predict, save_model, train_risk_model
from riskloom.operators import trees
from riskloom.operators.trees import Question, fit_classes

FEATURES = ("ema_signal", "volume_z", "atr_norm")
FAST = BoostingParams(rounds=15, max_depth=3, min_rows_per_leaf=5)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(3)
    rows = []
    start = dt.date(2015, 1, 1)
    for s in ("A", "B"):
        vol_cycle = [0.005, 0.01, 0.025]
        for i in range(720):
            regime = (i // 120) % 3
            vol = vol_cycle[regime]
            rows.append((s, start + dt.timedelta(days=i), float(rng.normal(0, 1)), float(rng.normal(0, 1)),
                         float(vol * (1 + 0.1 * rng.normal())), regime))
    return spark.createDataFrame(rows, "symbol string, date date, ema_signal double, volume_z double, "
                                       "atr_norm double, risk_label int").persist()


@pytest.fixture(scope="module")
def trained(planted):
    return train_risk_model(planted, FEATURES, FAST)


def test_planted_regimes_are_learned(trained, planted):
    m = trained.fold_metrics.toPandas()
    assert len(m) == 5
    assert m["accuracy"].between(0, 1).all()
    majority = planted.groupBy("risk_label").count().agg(F.max("count")).first()[0] / planted.count()
    assert m["accuracy"].mean() > majority + 0.10


def test_probabilities_sum_to_one_and_argmax(trained, planted):
    out = predict(trained.model, planted).toPandas()
    p = out[["p_low", "p_medium", "p_high"]].to_numpy()
    assert np.allclose(p.sum(axis=1), 1.0, atol=1e-9)
    assert (p >= 0).all() and (p <= 1).all()
    assert (np.argmax(p, axis=1) == out["prediction"].to_numpy()).all()


def test_save_and_load_give_identical_rows(spark, trained, planted, scratch):
    loc = f"{scratch}/model"
    save_model(spark, trained, loc)
    again = load_model(spark, loc)
    assert again.feature_names == list(FEATURES)
    a = predict(trained.model, planted).orderBy("symbol", "date").select("p_low", "p_medium", "p_high").collect()
    b = predict(again, planted).orderBy("symbol", "date").select("p_low", "p_medium", "p_high").collect()
    assert a == b


def _brute_force(nodes, weights, x, m):
    by_tree = {t: {int(r.id): r for r in g.itertuples(index=False)} for t, g in nodes.groupby("treeID")}

    def value(tree, nid, known):
        n = tree[nid]
        if n.leftChild < 0:
            return n.prediction
        left, right = tree[int(n.leftChild)], tree[int(n.rightChild)]
        if int(n.featureIndex) in known:
            return value(tree, int(n.leftChild) if x[int(n.featureIndex)] <= n.threshold else int(n.rightChild), known)
        return (left.rawCount * value(tree, int(n.leftChild), known)
                + right.rawCount * value(tree, int(n.rightChild), known)) / n.rawCount

    def v(known):
        return sum(weights[t] * value(tree, min(tree), known) for t, tree in by_tree.items())

    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(m):
            for S in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                phi[i] += w * (v(set(S) | {i}) - v(set(S)))
    return phi, v(set())


def test_unused_feature_gets_zero(spark):
    nodes = pd.DataFrame({
        "treeID": [0, 0, 0], "id": [0, 1, 2], "prediction": [0.0, -1.0, 1.0], "rawCount": [10, 4, 6],
        "leftChild": [1, -1, -1], "rightChild": [2, -1, -1], "featureIndex": [0, -1, -1],
        "threshold": [0.5, 0.0, 0.0]})
    leaves = leaf_table(nodes, [1.0], 3)
    phi = shapley_values(np.array([[0.1, 5.0, -3.0], [0.9, 1.0, 2.0]]), leaves)
    assert np.allclose(phi[:, 1:], 0.0)
    assert np.allclose(leaves.base_value + phi.sum(axis=1), [-1.0, 1.0])


def test_every_row_is_fitted_when_cells_are_few(planted):
    model = train_risk_model(planted, params=replace(FAST, max_cells=300), validate=False).model
    for m in model.models:
        assert len(m.rows) == FAST.rounds + 1 and (m.rows[:, 0] == planted.count()).all()
    # Four bins a feature still tell most of the three equally common classes apart.
    right = predict(model, planted).where("prediction = risk_label").count()
    assert right > 0.8 * planted.count()


def test_tiny_changes_of_features_change_no_prediction(trained, planted):
    moved = planted.select("symbol", "date", *[(F.col(c) * (1 + 1e-12)).alias(c) for c in FEATURES])
    a, b = (predict(trained.model, rows).orderBy("symbol", "date").select("p_low", "p_high").collect()
            for rows in (planted, moved))
    assert a == b


def test_trees_respect_their_limits(trained):
    for ensemble in trained.model.models:
        nodes = ensemble.nodes()
        assert nodes["treeID"].nunique() == FAST.rounds + 1
        assert nodes["rawCount"].min() >= FAST.min_rows_per_leaf and nodes["id"].max() < 2 ** (FAST.max_depth + 1) - 1


def test_out_of_fold_rows_cover_validation_dates_once(trained, planted):
    rows = trained.out_of_fold.toPandas()
    assert not rows.duplicated(["symbol", "date"]).any()
    m = trained.fold_metrics.toPandas().set_index("fold")
    for fold, own in rows.groupby("fold"):
        assert len(own) == m.validation_rows[fold] and own["date"].min() > m.train_end[fold]
        assert (own.prediction == own.risk_label).mean() == pytest.approx(m.accuracy[fold])


def test_fits_side_by_side_are_those_alone():
    rng = np.random.default_rng(5)
    params = BoostingParams(rounds=8, max_depth=4, min_rows_per_leaf=3, max_bins=8)
    questions = []
    for rows in (40, 3000):  # the larger one fills most of the grid of bins
        cells, n = np.unique(np.column_stack([rng.integers(0, 8, (rows, 3)), rng.integers(0, 3, rows)]), axis=0, return_counts=True)
        questions += [Question(cells[:, :3], [np.arange(7) + 0.5] * 3, cells[:, 3], n, one) for one in range(3)]
    for question, together in zip(questions, fit_classes(questions, 3, params)):
        alone, = fit_classes([question], 3, params)
        assert (alone.feature == together.feature).all() and (alone.rows == together.rows).all()
        assert np.allclose(alone.value, together.value) and (alone.threshold == together.threshold).all()


def test_large_fits_count_only_the_smaller_of_two_sisters(monkeypatch):
    rng = np.random.default_rng(7)
    params = BoostingParams(rounds=3, max_depth=4, min_rows_per_leaf=3, max_bins=8)
    bins, label = rng.integers(0, 8, (4000, 5)), rng.integers(0, 3, 4000)
    label[bins[:, 1] > 4] = 2
    question = Question(bins, [np.arange(7) + 0.5] * 5, label, np.ones(4000, dtype=int), 2)
    plain, = fit_classes([question], 3, params)
    counted, sums = [], trees._Parted._sums
    monkeypatch.setattr(trees, "_MANY_CELLS", 1000)
    monkeypatch.setattr(trees._Parted, "_sums", lambda self, cells: counted.append(0 if cells is None else len(cells)) or sums(self, cells))
    parted, = fit_classes([question], 3, params)
    assert (parted.feature == plain.feature).all() and (parted.threshold == plain.threshold).all()
    assert (parted.rows == plain.rows).all() and np.allclose(parted.value, plain.value)
    assert 0 < sum(counted) <= params.rounds * (params.max_depth - 1) * 4000 / 2


def test_many_small_calls_are_looked_up_like_a_large_one(monkeypatch, trained):
    """Rows of many fits come mixed, so that each call has few of any one."""
    walked, walk = [], trees.Ensemble._walk
    monkeypatch.setattr(trees.Ensemble, "_walk", lambda self, x: walked.append(len(x)) or walk(self, x))
    one, x = replace(trained.model.models[2]), np.random.default_rng(1).normal(size=(20_000, 3))
    found = np.concatenate([one.margins(x[i:i + 250]) for i in range(0, len(x), 250)])
    assert sum(walked) < 4096 and (found == replace(one).margins(x)).all()


def test_nodes_too_small_for_two_leaves_are_not_counted(monkeypatch):
    rng = np.random.default_rng(9)
    params = BoostingParams(rounds=5, max_depth=5, min_rows_per_leaf=20, max_bins=8)
    question = Question(rng.integers(0, 8, (100, 3)), [np.arange(7) + 0.5] * 3, rng.integers(0, 3, 100), np.ones(100, dtype=int), 1)
    least, up_to_each = [], trees._up_to_each
    monkeypatch.setattr(trees, "_up_to_each", lambda total: least.append(total[2].sum(axis=2).min()) or up_to_each(total))
    fit_classes([question] * 2, 3, params)
    assert len(least) > params.rounds and min(least) >= 40
