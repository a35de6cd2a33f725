"""Switching models against a plain forward and backward pass, day by day. Returns are made up."""
import numpy as np
import pytest

from riskloom.operators.regimes import switching_model


def _plain_fit(r, steps):
    vol, move = np.sqrt(np.mean(r ** 2)) * np.array([0.5, 1, 2]), np.full((3, 3), 0.01) + 0.97 * np.eye(3)
    for _ in range(steps):
        density = np.exp(-0.5 * (r[:, None] / vol) ** 2) / vol / np.sqrt(2 * np.pi)
        past, ahead, scale = np.zeros((len(r), 3)), np.ones((len(r), 3)), np.zeros(len(r))
        for t in range(len(r)):
            now = density[t] * (np.full(3, 1 / 3) if t == 0 else past[t - 1] @ move)
            scale[t] = now.sum()
            past[t] = now / scale[t]
        for t in range(len(r) - 2, -1, -1):
            ahead[t] = move @ (density[t + 1] * ahead[t + 1]) / scale[t + 1]
        state = past * ahead
        moved = sum(past[t][:, None] * move * density[t + 1] * ahead[t + 1] / scale[t + 1] for t in range(len(r) - 1))
        move, vol = moved / moved.sum(axis=1, keepdims=True), np.sqrt((state * r[:, None] ** 2).sum(axis=0) / state.sum(axis=0))
    return np.log(scale).sum(), state


def test_fit_equals_plain_passes():
    rng = np.random.default_rng(4)
    levels = np.repeat(rng.integers(0, 3, 16), 25)
    r = rng.normal(size=400) * np.array([0.004, 0.012, 0.04])[levels]
    vol, move, likelihood, state = switching_model(r)
    wanted, plain_state = _plain_fit(r, 400)
    assert likelihood == pytest.approx(wanted, abs=0.1)
    assert np.abs(state - plain_state).max() < 0.05
    assert list(vol) == sorted(vol) and move.sum(axis=1) == pytest.approx(1)
    assert (state.argmax(axis=1) == levels).mean() > 0.8


def test_flat_and_wild_series():
    for r in (np.zeros(300), np.where(np.arange(300) == 150, 40.0, 0.001)):
        vol, move, likelihood, state = switching_model(r)
        assert vol.min() >= 0.001 and np.isfinite([likelihood, *move.ravel(), *state.ravel()]).all()
