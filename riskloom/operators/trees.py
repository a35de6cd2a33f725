"""Boosted decision trees for one yes-or-no question, on NumPy histograms.

Training rows come as cells: rows whose features fall into the same bins and that share a
label are one cell with a count, which changes nothing for a learner on histograms. One
call fits one ensemble in memory; Spark runs many such fits side by side. Trees are stored
as full binary heaps: the children of node i are 2i + 1 and 2i + 2.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from math import prod

import numpy as np
import pandas as pd

#: Sums over all trees are kept for every cell between thresholds if there are at most so many.
MAX_GRID = 1 << 20
#: A box of so many features has 4,096 corners; with more, walking through the trees is faster.
MAX_GRID_FEATURES = 12
#: From so many rows on, in one or many calls, working them out is faster than walking through the trees.
_MANY_ROWS = 4096
#: From so many cells on, a fit has its cells parted node by node.
_MANY_CELLS = 1 << 16


def cell_of(x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The number of cuts below each value. Missing values are below all, as they go left in trees."""
    return np.searchsorted(cuts, np.where(np.isnan(x), -np.inf, x))


def summable(w: np.ndarray, times: int = 1) -> np.ndarray:
    """``w`` rounded to multiples of a tiny step, so that all sums of them are exact, each number
    being used up to ``times`` times. Sums then don't depend on their order, and what is left of
    a sum can be had by subtraction."""
    far = 1.5 * 2.0 ** np.ceil(np.log2(np.abs(w).sum() * times + 1e-300))
    w = w + far
    w -= far
    return w


@dataclass(frozen=True)
class BoostingParams:
    """Boosted-tree settings: 500 rounds, rate 0.05, depth 5, 20 rows per leaf, 64 bins.

    A fit has at most ``max_cells`` cells, whatever the number of its rows. Three features
    of 64 bins never have more; with many features, bins are joined in pairs until it holds.
    """

    rounds: int = 500
    learning_rate: float = 0.05
    max_depth: int = 5
    min_rows_per_leaf: int = 20
    max_bins: int = 64
    max_cells: int = 1 << 20


@dataclass(frozen=True)
class Ensemble:
    """Trees x nodes: the split feature (-1 in leaves), its threshold (up to it rows go
    left), the leaf value, and the training rows in the node (0: no such node)."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """The sum of the leaf values that each row of ``x`` reaches, tree by tree."""
        self.asked[0] += len(x)
        if self.asked[0] >= _MANY_ROWS:
            if self._grid is not None:
                cuts, sums = self._grid
                return np.zeros(len(x)) + sums[tuple(cell_of(x[:, f], own) for f, own in enumerate(cuts))]
        return np.concatenate([self._walk(x[i:i + 256]) for i in range(0, len(x), 256)] or [np.zeros(0)])

    @cached_property
    def asked(self) -> list[int]:
        """The number of rows for which margins were asked so far."""
        return [0]

    @cached_property
    def _summable_value(self) -> np.ndarray:
        """Leaf values whose sums don't depend on the order in which they are added up."""
        return summable(self.value, 2 ** (int(self.feature.max()) + 1))

    @cached_property
    def _grid(self) -> tuple[list[np.ndarray], np.ndarray] | None:
        """All thresholds, and the sum in each cell between them; None if there are too many cells."""
        cuts = [np.unique(self.threshold[self.feature == f]) for f in range(self.feature.max() + 1)]
        shape = tuple(len(own) + 1 for own in cuts)
        if prod(shape) > MAX_GRID or sum(n > 1 for n in shape) > MAX_GRID_FEATURES:
            return None
        # Every leaf is a box of cells. Its value is noted at the corners only, with changing signs, and
        # adding up along each feature then fills the box.
        trees, size = self.feature.shape
        low = np.zeros((len(cuts), trees, size), dtype=np.int64)
        high = np.empty_like(low)
        high[:, :, 0] = np.array(shape)[:, None]
        at = np.zeros((trees, size), dtype=np.int64)
        for f, own in enumerate(cuts):
            here = self.feature == f
            at[here] = np.searchsorted(own, self.threshold[here]) + 1
        for node in range(size // 2):
            left, right = 2 * node + 1, 2 * node + 2
            low[:, :, left] = low[:, :, right] = low[:, :, node]
            high[:, :, left] = high[:, :, right] = high[:, :, node]
            tree = np.flatnonzero(self.feature[:, node] >= 0)
            f = self.feature[tree, node]
            high[f, tree, left] = low[f, tree, right] = at[tree, node]
        leaf = (self.feature < 0) & (self.rows > 0)
        low, high, value = low[:, leaf], high[:, leaf], self._summable_value[leaf]
        sums = np.zeros(prod(shape))
        for ends in product(*[(0, 1) if n > 1 else (0,) for n in shape]):
            cell, inside = np.zeros(len(value), dtype=np.int64), np.ones(len(value), dtype=bool)
            for n, end, one, other in zip(shape, ends, low, high):
                cell, inside = cell * n + (other if end else one), inside & (not end or other < n)
            np.add.at(sums, cell[inside], value[inside] * (-1) ** sum(ends))
        sums = sums.reshape(shape)
        for axis in range(len(shape)):
            np.cumsum(sums, axis=axis, out=sums)
        return cuts, sums

    @cached_property
    def _full(self) -> tuple[np.ndarray, ...]:
        """The trees with all leaves moved down to the last level, always to the left."""
        trees, used = self.feature.shape
        extra = ((0, 0), (0, 2 ** used.bit_length() - 1 - used))
        feature, threshold, value = (np.pad(table, extra, constant_values=fill)
                                     for table, fill in ((self.feature, -1), (self.threshold, 0), (self._summable_value, 0)))
        for node in range(feature.shape[1] // 2):
            leaf = feature[:, node] < 0
            value[leaf, 2 * node + 1] = value[leaf, node]
        return np.maximum(feature, 0), np.where(feature < 0, np.inf, threshold), value

    def _walk(self, x: np.ndarray) -> np.ndarray:
        feature, threshold, value = self._full
        trees, size = feature.shape
        tree, row = np.arange(trees)[:, None] * size, np.arange(len(x)) * x.shape[1]
        node, x = np.zeros((trees, len(x)), dtype=np.int64), np.ascontiguousarray(x)
        for _ in range(size.bit_length() - 1):
            at = tree + node
            node = 2 * node + 1 + (x.take(row + feature.take(at)) > threshold.take(at))
        return value.take(tree + node).sum(axis=0)

    def after(self, rounds: int) -> Ensemble:
        """The ensemble as it was after the first ``rounds`` trees."""
        return Ensemble(*(table[:rounds + 1] for table in (self.feature, self.threshold, self.value, self.rows)))

    def nodes(self) -> pd.DataFrame:
        """One row per node that exists."""
        tree, node = np.nonzero(self.rows)
        feature = self.feature[tree, node]
        child = np.where(feature < 0, -1, 2 * node + 1)
        return pd.DataFrame({
            "treeID": tree, "id": node, "prediction": self.value[tree, node], "rawCount": self.rows[tree, node],
            "leftChild": child, "rightChild": np.where(child < 0, -1, child + 1),
            "featureIndex": feature, "threshold": self.threshold[tree, node]})

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame) -> Ensemble:
        """The ensemble whose :meth:`nodes` these are."""
        shape = (int(nodes["treeID"].max()) + 1, int(nodes["id"].max()) + 1)
        at = (nodes["treeID"].to_numpy(), nodes["id"].to_numpy())
        out = [np.full(shape, -1), np.zeros(shape), np.zeros(shape), np.zeros(shape, dtype=np.int64)]
        for table, column in zip(out, ("featureIndex", "threshold", "prediction", "rawCount")):
            table[at] = nodes[column]
        return cls(*out)


class _Listed:
    """The cells of any number of fits, one after the other, each with its node of the growing trees."""

    def __init__(self, bins: np.ndarray, fit: np.ndarray, params: BoostingParams):
        self.bins, self.fit, self.b = [np.ascontiguousarray(own) for own in bins.T], fit, params.max_bins

    def start(self, *weights: np.ndarray) -> None:
        self.weights, self.node = weights, self.fit

    def count(self, nodes: int, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums of the weights up to each bin but the last, and in all bins: weights x nodes x features x bins.
        Only the nodes in ``alive`` are counted, out of ``nodes``."""
        self.place = np.full(nodes, len(alive))  # the cells of all other nodes share one place
        self.place[alive] = np.arange(len(alive))
        start, size = self.place.take(self.node) * self.b, (len(alive) + 1) * self.b
        self.places = [start + own for own in self.bins]
        total = np.empty((len(self.weights), len(alive), len(self.bins), self.b))
        for part, w in zip(total, self.weights):
            for f, place in enumerate(self.places):
                part[:, f] = np.bincount(place, w, size)[:-self.b].reshape(-1, self.b)
        return _up_to_each(total)

    def split(self, splits: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> None:
        over = np.zeros(len(self.node), dtype=bool)
        counted = np.flatnonzero(splits)
        for f, place in enumerate(self.places):
            own = counted[feature[counted] == f]
            if len(own):
                moves = np.zeros((self.place.max() + 2, self.b), dtype=bool)
                moves[self.place[own]] = np.arange(self.b) > cut[own, None]
                over |= moves.ravel().take(place)
        self.node = 2 * self.node + over

    def whole(self, nodes: int) -> list[np.ndarray]:
        """Sums of the weights in each node."""
        return [np.bincount(self.node, w, nodes) for w in self.weights]

    def add(self, margin: np.ndarray, values: np.ndarray) -> None:
        """Add to every cell the value of its node."""
        margin += values.take(self.node)


def _up_to_each(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(total, axis=3)[..., :-1], total.sum(axis=3, keepdims=True)


def _columns(bins: np.ndarray, max_bins: int, limit: int) -> list[tuple[np.ndarray, np.ndarray, list[int]]]:
    """Join neighbouring features as long as they have at most ``limit`` combinations of bins:
    the combination in each cell, the bins of each combination, and the features."""
    out = []
    for feature, own in enumerate(bins.T):
        if out:
            code, known, features = out[-1]
            found, both = np.unique(code * max_bins + own, return_inverse=True)
            if len(found) <= limit:
                out[-1] = both, np.column_stack([known[found // max_bins], found % max_bins]), [*features, feature]
                continue
        out.append((np.ascontiguousarray(own), np.arange(max_bins)[:, None], [feature]))
    return out


class _Parted:
    """The many cells of one fit, parted node by node.

    Of two sister nodes only the smaller is counted; the larger has what is left of their parent.
    Features with few combinations of bins are counted together."""

    def __init__(self, bins: np.ndarray, params: BoostingParams):
        self.b, self.bins = params.max_bins, [own.astype(np.min_scalar_type(params.max_bins)) for own in bins.T]
        self.columns = _columns(bins, params.max_bins, len(bins) // 64)

    def start(self, slope: np.ndarray, curve: np.ndarray, rows: np.ndarray) -> None:
        self.weights, self.total = (summable(slope), summable(curve), rows), None
        self.cells = [np.arange(len(rows))]

    def _sums(self, cells: np.ndarray | None) -> np.ndarray:
        weights = self.weights if cells is None else [w.take(cells) for w in self.weights]
        out = np.empty((len(weights), len(self.bins), self.b))
        for code, known, features in self.columns:
            own = code if cells is None else code.take(cells)
            for part, w in zip(out, weights):
                sums = np.bincount(own, w, len(known))
                for f, at in zip(features, known.T):
                    part[f] = np.bincount(at, sums, self.b)
        return out

    def count(self, nodes: int, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        before, self.total = self.total, np.zeros((len(self.weights), nodes, len(self.bins), self.b))
        if nodes == 1:
            self.total[:, 0] = self._sums(None)
        for left in np.unique(alive // 2).tolist() if nodes > 1 else []:
            few, many = sorted((2 * left, 2 * left + 1), key=lambda node: len(self.cells[node]))
            self.total[:, few] = self._sums(self.cells[few])
            self.total[:, many] = before[:, left] - self.total[:, few]
        return _up_to_each(self.total[:, alive])

    def split(self, splits: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> None:
        parts = []
        for cells, splits_here, f, at in zip(self.cells, splits.tolist(), feature.tolist(), cut.tolist()):
            if splits_here:
                over = self.bins[f].take(cells) > at
                parts += [cells[~over], cells[over]]
            else:
                parts += [cells, cells[:0]]
        self.cells = parts

    def whole(self, nodes: int) -> list[np.ndarray]:
        return [np.array([w.take(cells).sum() for cells in self.cells]) for w in self.weights]

    def add(self, margin: np.ndarray, values: np.ndarray) -> None:
        for cells, value in zip(self.cells, values.tolist()):
            margin[cells] += value


class _Grid:
    """The cells of one fit as a grid of all bins, in which every node of a tree is a box.

    Weights are added up from the grid's first corner to every other once for each tree. The sum
    in any box is then a few of these, added and subtracted. Slope and curve are the two parts of
    complex numbers, so that both are added and looked up at once. Bins without rows have no weights."""

    def __init__(self, features: int, used: np.ndarray, rows: np.ndarray, params: BoostingParams):
        self.shape, self.b, self.used = (params.max_bins,) * features, params.max_bins, used
        self.steps = (self.b + 1) ** np.arange(features)[::-1]
        corners = [n + 1 for n in self.shape]
        self.rows, self.pull, self.both = np.zeros(corners), np.zeros(corners, dtype=complex), np.zeros(self.shape, dtype=complex)
        self.leaf = np.zeros(self.shape, dtype=np.min_scalar_type(2 ** params.max_depth))
        self.both.ravel()[used] = rows
        self._add_up(self.rows, self.both.real)

    @staticmethod
    def _add_up(corners: np.ndarray, w: np.ndarray) -> None:
        inner = corners[(slice(1, None),) * w.ndim]
        np.cumsum(w, axis=-1, out=inner)
        for axis in range(w.ndim - 1):
            layers = np.moveaxis(inner, axis, 0)
            for one, before in zip(layers[1:], layers):  # whole layers at once are faster than cumsum
                one += before

    def start(self, slope: np.ndarray, curve: np.ndarray, rows: np.ndarray) -> None:
        weights = np.empty(len(slope), dtype=complex)
        weights.real, weights.imag = summable(slope), summable(curve)
        self.both.ravel()[self.used] = weights
        self._add_up(self.pull, self.both)
        self.low, self.high = np.zeros((1, len(self.shape)), dtype=int), np.full((1, len(self.shape)), self.b)

    def _boxes(self, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Sums of slope, curve and rows between ``low`` and ``high`` (boxes x features), from the corners
        ``at`` (boxes x any number) of the other features on."""
        pull, rows = 0, 0
        for ends in product((0, 1), repeat=low.shape[1]):
            corner = at + sum((high if end else low)[:, f, None] for f, end in enumerate(ends))
            sign = -1 if ends.count(0) % 2 else 1
            pull, rows = pull + sign * self.pull.take(corner), rows + sign * self.rows.take(corner)
        return np.stack([pull.real, pull.imag, rows])

    def count(self, nodes: int, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high, features = self.low[alive], self.high[alive], len(self.shape)
        found = np.empty((3, len(alive), features, self.b + 1))
        for f, step in enumerate(self.steps):
            up_to = np.minimum(np.maximum(np.arange(self.b + 1), low[:, f, None]), high[:, f, None])
            others = np.arange(features) != f
            found[:, :, f] = self._boxes(up_to * step, (low * self.steps)[:, others], (high * self.steps)[:, others])
        found -= found[..., :1].copy()
        return found[..., 1:-1], found[..., -1:]

    def split(self, splits: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> None:
        node = np.arange(len(splits))
        low, high = self.low.repeat(2, axis=0), self.high.repeat(2, axis=0)
        high[2 * node, feature] = low[2 * node + 1, feature] = np.where(splits, cut + 1, self.high[node, feature])
        self.low, self.high = low, high

    def whole(self, nodes: int) -> np.ndarray:
        return self._boxes(np.zeros((nodes, 1), dtype=int), self.low * self.steps, self.high * self.steps)[:, :, 0]

    def add(self, margin: np.ndarray, values: np.ndarray) -> None:
        for node in np.flatnonzero((self.low < self.high).all(axis=1)).tolist():
            self.leaf[tuple(map(slice, self.low[node].tolist(), self.high[node].tolist()))] = node
        margin += values.take(self.leaf.take(self.used))


def _grow(cells: _Listed | _Parted | _Grid, fits: int, edges: np.ndarray, params: BoostingParams) -> tuple[np.ndarray, ...]:
    """One tree for each fit, all level by level; also returns what each node of the last level adds.

    The weights of ``cells`` are slope, curve and rows. A node that is not split hands all its
    cells to its left child, which is then not split either.
    """
    b, depth, least = params.max_bins, params.max_depth, params.min_rows_per_leaf
    size = 2 ** (depth + 1) - 1
    feature, threshold, value = np.full((fits, size), -1), np.zeros((fits, size)), np.zeros((fits, size))
    rows, exists = np.zeros((fits, size), dtype=np.int64), np.zeros((fits, size), dtype=bool)
    exists[:, 0] = True
    alive = np.arange(fits)  # the nodes that have rows enough for two leaves
    for level in range(depth):
        if not len(alive):
            cells.split(*np.zeros((3, fits << level), dtype=int))
            continue
        width, here = 2 ** level, slice(2 ** level - 1, 2 ** (level + 1) - 1)
        nodes, own = fits * width, np.arange(len(alive))
        left, whole = cells.count(nodes, alive)
        right = whole - left
        few = (left[2] < least) | (right[2] < least)
        gain = left[0] ** 2
        gain /= left[1] + 1e-9
        right[0] *= right[0]
        right[1] += 1e-9
        right[0] /= right[1]
        gain += right[0]
        gain -= whole[0] ** 2 / (whole[1] + 1e-9)
        np.copyto(gain, 0, where=few)
        gain = gain.reshape(len(alive), -1)
        best = gain.argmax(axis=1)
        good = gain[own, best] > 1e-9
        split_here, own, best = alive[good], own[good], best[good]
        splits, split_feature, cut = np.zeros(nodes, dtype=bool), np.zeros(nodes, dtype=int), np.zeros(nodes, dtype=int)
        splits[split_here] = True
        split_feature[split_here], cut[split_here] = np.divmod(best, b - 1)
        feature[:, here] = np.where(splits, split_feature, -1).reshape(fits, width)
        own_edges = edges[np.repeat(np.arange(fits), width), split_feature, cut]
        threshold[:, here] = np.where(splits, own_edges, 0).reshape(fits, width)
        exists[:, 2 * width - 1:4 * width - 1] = np.repeat(splits, 2).reshape(fits, 2 * width)
        cells.split(splits, split_feature, cut)
        at = own, split_feature[split_here], cut[split_here]
        children = np.stack([left[2][at], right[2][at]], axis=1).ravel()
        alive = np.stack([2 * split_here, 2 * split_here + 1], axis=1).ravel()[children >= 2 * least]
    slope, curve, count = (w.reshape(fits, -1) for w in cells.whole(fits << depth))
    last = -slope / (curve + 1e-9) * params.learning_rate
    for level in range(depth + 1):
        here, step = slice(2 ** level - 1, 2 ** (level + 1) - 1), 2 ** (depth - level)
        value[:, here] = np.where(exists[:, here] & (feature[:, here] < 0), last[:, ::step], 0)
        rows[:, here] = np.where(exists[:, here], count.reshape(fits, -1, step).sum(axis=2), 0)
    return feature, threshold, value, rows, last.ravel()


def _pull(margin: np.ndarray, whole: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curve of each cell's loss."""
    p = np.exp(-margin)
    p += 1
    np.divide(1, p, out=p)
    slope, curve = p - y, whole * p
    slope *= whole
    curve *= np.subtract(1, p, out=p)
    return slope, curve


@dataclass
class Question:
    """Training cells of one fit, and the label to tell from the others.

    ``bins`` (cells x features) numbers the bin of every feature; a value above
    ``edges[feature][i]`` is in a later bin than i. ``count`` is the rows of each cell.
    """

    bins: np.ndarray
    edges: list[np.ndarray]
    label: np.ndarray
    count: np.ndarray
    one: int

    def cells(self, classes: int) -> tuple[np.ndarray, ...]:
        """Bins, rows, weight and answer (0 or 1) of each cell, in order. Rows are weighted so
        that the labels present count the same."""
        order = np.lexsort((self.label, *self.bins.T))  # sums, and so the trees, don't depend on the order of the cells
        bins, label, count = self.bins[order].astype(np.int64), self.label[order], self.count[order].astype(float)
        rows = np.bincount(label, count, classes)
        return bins, count, count * (count.sum() / ((rows > 0).sum() * rows[label])), (label == self.one).astype(float)


def fit_classes(questions: Sequence[Question], classes: int, params: BoostingParams) -> list[Ensemble]:
    """An ensemble for every question, boosted towards the log-odds of its label.

    The trees of all grow side by side, which saves time when there are many small ones. The
    first tree is a single leaf with the weighted log-odds of all rows.
    """
    fits, b = len(questions), params.max_bins
    parts = [q.cells(classes) for q in questions]
    share = np.clip([np.average(y, weights=whole) for _, _, whole, y in parts], 1e-6, 1 - 1e-6)
    fit = np.repeat(np.arange(fits), [len(part[0]) for part in parts])
    bins, count, whole, y = (np.concatenate(part) for part in zip(*parts))
    edges = np.array([[np.append(cuts, np.full(b - len(cuts), np.inf)) for cuts in q.edges] for q in questions])
    m = bins.shape[1]
    if fits == 1 and b ** m <= 4 * len(bins):
        at = np.ravel_multi_index(tuple(bins.T), (b,) * m)
        count, whole, yes = (np.bincount(at, w, b ** m) for w in (count, whole, whole * y))
        used = np.flatnonzero(count)
        count, whole, y = count[used], whole[used], yes[used] / whole[used]
        fit, cells = np.zeros(len(used), dtype=np.int64), _Grid(m, used, count, params)
    elif fits == 1 and len(bins) >= _MANY_CELLS:
        cells = _Parted(bins, params)
    else:
        cells = _Listed(bins, fit, params)
    size = 2 ** (params.max_depth + 1) - 1
    start = [np.full((fits, size), -1), np.zeros((fits, size)), np.zeros((fits, size)), np.zeros((fits, size), dtype=np.int64)]
    start[2][:, 0], start[3][:, 0] = np.log(share / (1 - share)), np.bincount(fit, count, fits)
    trees, margin = [start], start[2][fit, 0]
    for _ in range(params.rounds):
        cells.start(*_pull(margin, whole, y), count)
        *tree, added = _grow(cells, fits, edges, params)
        cells.add(margin, added)
        trees.append(tree)
    tables = [np.stack(part, axis=1) for part in zip(*trees)]
    return [Ensemble(*(table[i] for table in tables)) for i in range(fits)]
