"""Shapley attributions of the High-versus-rest margin (path-dependent TreeSHAP).

For one tree, leaving a feature out means following every branch on it in
proportion to the training rows that went each way (the node row counts
stored with the model). Each leaf then contributes

    g(S) = v * prod_{u in S} I_u(x) * prod_{u not in S} c_u

where I_u(x) says whether x satisfies every split on feature u along the
leaf's path (an interval test, lo_u < x_u <= hi_u) and c_u is the product of
the cover fractions of those splits (1 for a feature not on the path). The
Shapley value of feature i is then

    phi_i = v * (I_i - c_i) * sum_k k!(M-k-1)!/M! * [z^k] prod_{u != i} (c_u + I_u z),

the polynomial form of Lundberg et al. (2018), evaluated here for whole
blocks of rows and leaves at once with NumPy. The tree table (leaves x
features) is bounded by the model's size, not the data; it is shipped to the
executors once, and rows stream by in Arrow batches. base_value is sum_leaves v * prod_u c_u, so base_value + sum_i phi_i
equals the ensemble margin (sum of tree weight x tree output).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from math import factorial, prod

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.trees import MAX_GRID, cell_of

HIGH = 2
LEAF_BLOCK = 256


@dataclass
class LeafTable:
    """Every leaf of an ensemble as interval bounds, cover fractions and value."""

    lo: np.ndarray      # (L, M) lower bounds (exclusive)
    hi: np.ndarray      # (L, M) upper bounds (inclusive)
    cover: np.ndarray   # (L, M) product of cover fractions per feature
    value: np.ndarray   # (L,) tree weight x leaf output
    n_features: int

    @property
    def base_value(self) -> float:
        return float(np.sum(self.value * np.prod(self.cover, axis=1)))


def leaf_table(nodes: pd.DataFrame, tree_weights: Sequence[float], n_features: int) -> LeafTable:
    """Build the leaf table from a stored tree ensemble's node rows.

    ``nodes`` has one row per node: treeID, id, prediction, rawCount,
    leftChild, rightChild, featureIndex, threshold (continuous splits only).
    """
    lo, hi, cov, val = [], [], [], []
    for tree_id, tnodes in nodes.groupby("treeID"):
        by_id = {int(r.id): r for r in tnodes.itertuples(index=False)}
        w = float(tree_weights[int(tree_id)])
        root = int(tnodes["id"].min())
        stack = [(root, np.full(n_features, -np.inf), np.full(n_features, np.inf), np.ones(n_features))]
        while stack:
            nid, l, h, c = stack.pop()
            node = by_id[nid]
            if node.leftChild < 0:
                lo.append(l)
                hi.append(h)
                cov.append(c)
                val.append(w * float(node.prediction))
                continue
            f, t = int(node.featureIndex), float(node.threshold)
            total = float(node.rawCount)
            for child, go_left in ((int(node.leftChild), True), (int(node.rightChild), False)):
                frac = float(by_id[child].rawCount) / total if total > 0 else 0.0
                l2, h2, c2 = l.copy(), h.copy(), c.copy()
                if go_left:
                    h2[f] = min(h2[f], t)
                else:
                    l2[f] = max(l2[f], t)
                c2[f] *= frac
                stack.append((child, l2, h2, c2))
    return LeafTable(np.array(lo), np.array(hi), np.array(cov), np.array(val), n_features)


def shapley_values(x: np.ndarray, leaves: LeafTable) -> np.ndarray:
    """Attributions (rows x features) of the ensemble margin for the rows of ``x``."""
    n, m = x.shape
    weights = np.array([factorial(k) * factorial(m - k - 1) / factorial(m) for k in range(m)])
    phi = np.zeros((n, m))
    for start in range(0, len(leaves.value), LEAF_BLOCK):
        sl = slice(start, start + LEAF_BLOCK)
        lo, hi, cov, v = leaves.lo[sl], leaves.hi[sl], leaves.cover[sl], leaves.value[sl]
        # inside[u]: (n, L) indicator that row satisfies the leaf's splits on u
        inside = [((x[:, u][:, None] > lo[None, :, u]) & (x[:, u][:, None] <= hi[None, :, u])).astype(float)
                  for u in range(m)]
        for i in range(m):
            coef = [np.ones((n, lo.shape[0]))]
            for u in range(m):
                if u == i:
                    continue
                c_u, i_u = cov[None, :, u], inside[u]
                nxt = [coef[0] * c_u]
                for k in range(1, len(coef)):
                    nxt.append(coef[k] * c_u + coef[k - 1] * i_u)
                nxt.append(coef[-1] * i_u)
                coef = nxt
            mix = sum(weights[k] * coef[k] for k in range(m))
            phi[:, i] += np.sum((inside[i] - cov[None, :, i]) * mix * v[None, :], axis=1)
    return phi


def attribution_grid(leaves: LeafTable) -> tuple[list[np.ndarray], np.ndarray] | None:
    """The thresholds of each feature, and the attributions in every cell between them.

    All rows of a cell have the same ones, which makes this the way for many rows. It is None
    when there are too many cells. For each set of known features, every leaf adds its value, times
    the cover of the unknown ones, to its box; attributions are weighted differences of these sums.
    """
    m = leaves.n_features
    bounds = [np.concatenate([leaves.lo[:, u], leaves.hi[:, u]]) for u in range(m)]
    cuts = [np.unique(own[np.isfinite(own)]) for own in bounds]
    if prod(len(own) + 1 for own in cuts) > MAX_GRID:
        return None
    start = np.column_stack([np.searchsorted(own, leaves.lo[:, u], side="right") for u, own in enumerate(cuts)]).tolist()
    stop = np.column_stack([np.where(np.isinf(leaves.hi[:, u]), len(own) + 1, np.searchsorted(own, leaves.hi[:, u], side="right"))
                            for u, own in enumerate(cuts)]).tolist()
    expected = {}
    for known in product((False, True), repeat=m):
        sums = np.zeros([len(own) + 1 if k else 1 for own, k in zip(cuts, known)])
        amounts = leaves.value * np.prod(leaves.cover[:, ~np.array(known)], axis=1)
        for first, end, amount in zip(start, stop, amounts.tolist()):
            sums[tuple(slice(a, b) if k else slice(None) for a, b, k in zip(first, end, known))] += amount
        expected[known] = sums
    phi = np.zeros([*(len(own) + 1 for own in cuts), m])
    for known, sums in expected.items():
        k = sum(known)
        for i in (i for i in range(m) if not known[i]):
            more = expected[(*known[:i], True, *known[i + 1:])]
            phi[..., i] += factorial(k) * factorial(m - k - 1) / factorial(m) * (more - sums)
    return cuts, phi


def feature_attributions(rows: DataFrame, leaves: LeafTable, feature_names: Sequence[str],
                         cls: int = HIGH) -> DataFrame:
    """Long-form attributions: one row per input row and feature.

    Columns: symbol, date, class, feature, feature_value, attribution, base_value.
    """
    from riskloom.session import ship_package

    ship_package(rows.sparkSession)
    names = list(feature_names)
    sent = rows.sparkSession.sparkContext.broadcast((leaves, attribution_grid(leaves)))

    @F.pandas_udf(", ".join(f"a{i} double" for i in range(len(names))))
    def explain(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        table, grid = sent.value
        for columns in batches:
            x = np.column_stack([c.to_numpy(dtype=float) for c in columns])
            phi = grid[1][tuple(cell_of(x[:, u], own) for u, own in enumerate(grid[0]))] if grid else shapley_values(x, table)
            yield pd.DataFrame(phi, columns=[f"a{i}" for i in range(len(names))])

    values = [F.col(c).cast("double") for c in names]
    each = [F.struct(F.lit(c).alias("feature"), value.alias("feature_value"), F.col(f"__a.a{i}").alias("attribution"))
            for i, (c, value) in enumerate(zip(names, values))]
    found = rows.select("symbol", "date", *names, explain(*values).alias("__a")).select("symbol", "date", F.inline(F.array(*each)))
    return found.select("symbol", "date", F.lit(cls).cast("int").alias("class"), "feature", "feature_value", "attribution",
                        F.lit(leaves.base_value).alias("base_value"))


def attribution_importance(attributions: DataFrame) -> DataFrame:
    """Features ranked by mean |attribution|; ties share a rank."""
    from pyspark.sql import Window

    g = attributions.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    return g.select("feature", "mean_abs_attribution",
                    F.rank().over(Window.orderBy(F.col("mean_abs_attribution").desc())).cast("int").alias("rank"))
