"""Volatility regimes found in the returns themselves.

Returns are normal with mean 0 and one of three deviations, between which a Markov chain
switches. Expectation-maximisation fits a symbol's chain in one task; a series is bounded by
the calendar.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.backtest import positive_returns
from riskloom.session import ship_package

MIN_RETURNS = 250
MIN_DEVIATION = 0.001
_VOLS = ("vol_low", "vol_medium", "vol_high")
_DAYS = ("symbol string, date date, p_low double, p_medium double, p_high double, vol_low double, vol_medium double, "
         "vol_high double, transitions array<double>, log_likelihood double")


def _carried(start: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """``start`` times the first 1, 2, ... matrices of ``steps``, each scaled to sum to 1.

    The steps are cut into about as many blocks as a block has steps, and all blocks are
    multiplied up side by side.
    """
    n, k = len(steps), steps.shape[1]
    length = isqrt(max(n - 1, 0)) + 1
    blocks = -(-n // length)
    padded = np.concatenate([steps, np.broadcast_to(np.eye(k), (blocks * length - n, k, k))]).reshape(blocks, length, k, k)
    products = np.empty_like(padded)
    so_far = np.broadcast_to(np.eye(k), (blocks, k, k))
    for i in range(length):
        so_far = so_far @ padded[:, i]
        so_far = so_far / so_far.sum(axis=(1, 2), keepdims=True)
        products[:, i] = so_far
    starts = np.empty((blocks, k))
    for i in range(blocks):
        starts[i] = start
        start = start @ products[i, -1]
        start = start / start.sum()
    out = np.einsum("bi,blij->blj", starts, products).reshape(-1, k)[:n]
    return out / out.sum(axis=1, keepdims=True)


def switching_model(r: np.ndarray, tolerance: float = 1e-5, max_steps: int = 5000):
    """Deviations in ascending order, transitions, log-likelihood and each day's state probabilities.

    Fitting stops when a step adds less than ``tolerance`` to the log-likelihood.
    """
    vol = np.maximum(np.sqrt(np.mean(r ** 2)) * np.array([0.5, 1, 2]), MIN_DEVIATION)
    move, before = np.full((3, 3), 0.01) + 0.97 * np.eye(3), -np.inf
    for _ in range(max_steps):
        log_density = -0.5 * (r[:, None] / vol) ** 2 - np.log(vol) - 0.5 * np.log(2 * np.pi)
        largest = log_density.max(axis=1)
        density = np.maximum(np.exp(log_density - largest[:, None]), 1e-200)
        steps = move * density[1:, None, :]
        first = density[0] / 3
        past = np.vstack([first / first.sum(), _carried(first / first.sum(), steps)])
        ahead = _carried(np.full(3, 1 / 3), steps[::-1].transpose(0, 2, 1))[::-1]
        ahead = np.vstack([ahead, np.full(3, 1 / 3)])
        likelihood = largest.sum() + np.log(first.sum()) + np.log(np.einsum("ti,tij->t", past[:-1], steps)).sum()
        state = past * ahead
        state /= state.sum(axis=1, keepdims=True)
        if likelihood - before < tolerance:
            break
        before = likelihood
        pairs = past[:-1, :, None] * steps * ahead[1:, None, :]
        moved = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        left, stayed = moved.sum(axis=1, keepdims=True), state.sum(axis=0)
        fitted = move, vol, likelihood, state
        move = np.where(left > 0, moved / np.where(left > 0, left, 1), move)
        vol = np.where(stayed > 0, np.sqrt((state * r[:, None] ** 2).sum(axis=0) / np.where(stayed > 0, stayed, 1)), vol)
        vol = np.maximum(vol, MIN_DEVIATION)
    else:
        move, vol, likelihood, state = fitted
    order = np.argsort(vol, kind="stable")
    return vol[order], move[np.ix_(order, order)], likelihood, state[:, order]


def fit_regimes(bars: DataFrame) -> DataFrame:
    """Each day's state probabilities per symbol, with the symbol's model on every row.

    Symbols with fewer than 250 returns are left out.
    """
    ship_package(bars.sparkSession)

    def fit(own: pd.DataFrame) -> pd.DataFrame:
        columns = [c.split()[0] for c in _DAYS.split(", ")]
        if len(own) < MIN_RETURNS:
            return pd.DataFrame(columns=columns)
        own = own.sort_values("date", ignore_index=True)
        vol, move, likelihood, state = switching_model(own["r"].to_numpy())
        own[["p_low", "p_medium", "p_high"]] = state
        own[list(_VOLS)] = vol
        own["transitions"], own["log_likelihood"] = [move.ravel().tolist()] * len(own), likelihood
        return own[columns]

    return positive_returns(bars).groupBy("symbol").applyInPandas(fit, _DAYS)


def regime_summary(days: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per symbol of :func:`fit_regimes`: its model, and on what share of labelled
    days the likeliest state is the risk label."""
    top = F.greatest("p_low", "p_medium", "p_high")
    state = F.when(F.col("p_low") == top, 0).when(F.col("p_medium") == top, 1).otherwise(2)
    both = days.join(labels.select("symbol", "date", "risk_label"), ["symbol", "date"], "left")
    model = [F.first(c).alias(c) for c in (*_VOLS, "transitions", "log_likelihood")]
    return both.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_returns"), *model,
                                      F.avg((state == F.col("risk_label")).cast("double")).alias("agreement"))
