"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

Codebooks are fitted with Lloyd's rounds in whole numbers, so every run gives the same
ones. Vectors are kept in blocks, each with a tree of boxes over its parts, and a second
tree spans the entries. Walking both together, bounds on the distance between two boxes
rule out most entries for many parts at once. A box with one entry left is assigned whole,
by its cached sum; only the parts in undecided leaves are compared one by one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.shared import read_table, stored
from riskloom.llm.words import ranges
from riskloom.session import ship_package

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: A component x becomes floor(SCALE * x).
SCALE = 4096
#: Components in a block of vectors, at most.
BLOCK_VALUES = 1 << 20
LEAF = 32


class BoxTree:
    """Points under a balanced binary tree. Level d has ``2**d`` nodes, whose points are
    neighbours in ``points``; every node has its box, and the sum of its points."""

    def __init__(self, points: np.ndarray, depth: int):
        self.points = points
        self.cuts = [(np.arange(2**d + 1) * len(points)) >> d for d in range(depth + 1)]
        first = self.cuts[-1][:-1]
        levels = [tuple(pick.reduceat(points, first) for pick in (np.minimum, np.maximum, np.add))]
        for _ in range(depth):
            low, high, total = levels[-1]
            levels.append((np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), total[::2] + total[1::2]))
        self.levels = levels[::-1]

    @staticmethod
    def order(points: np.ndarray, depth: int) -> np.ndarray:
        """An order of points for a tree: each node is halved along its widest side."""
        order = np.arange(len(points))
        for d in range(depth):
            cuts = (np.arange(2**d + 1) * len(points)) >> d
            now = points[order]
            widest = (np.maximum.reduceat(now, cuts[:-1]) - np.minimum.reduceat(now, cuts[:-1])).argmax(1)
            node = np.repeat(np.arange(2**d), np.diff(cuts))
            order = order[np.lexsort((now[np.arange(len(now)), widest[node]], node))]
        return order


def nearest(tree: BoxTree, entries: np.ndarray) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """The nearest entry of every point, the first of equals.

    Returns nodes whose points all have the same one, as (level, nodes, entries), then the
    remaining points and their entries.
    """
    depth = (len(entries) - 1).bit_length()
    number = np.minimum(np.arange(2**depth), len(entries) - 1)  # copies of the last entry fill the tree
    number = number[BoxTree.order(entries[number], depth)]
    others = BoxTree(entries[number], depth)
    whole, d, e = [], 0, 0
    node, other = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while True:
        (low, high, _), (other_low, other_high, _) = tree.levels[d], others.levels[e]
        gap = np.maximum(0, np.maximum(other_low[other] - high[node], low[node] - other_high[other]))
        reach = np.maximum(high[node] - other_low[other], other_high[other] - low[node])
        limit = np.full(len(low), np.iinfo(np.int64).max)
        np.minimum.at(limit, node, (reach * reach).sum(1))
        near = (gap * gap).sum(1) <= limit[node]
        node, other = node[near], other[near]
        if e == depth:
            alone = np.bincount(node, minlength=len(low))[node] == 1
            whole.append((d, node[alone], number[other[alone]]))
            node, other = node[~alone], other[~alone]
            if d == len(tree.levels) - 1 or not len(node):
                break
        if d < len(tree.levels) - 1:
            d, node, other = d + 1, np.concatenate([2 * node, 2 * node + 1]), np.tile(other, 2)
        if e < depth:
            e, node, other = e + 1, np.tile(node, 2), np.concatenate([2 * other, 2 * other + 1])
    cuts = tree.cuts[d]
    sizes = (cuts[1:] - cuts[:-1])[node]
    point, entry = ranges(cuts[node], sizes), np.repeat(number[other], sizes)
    open_, row = np.unique(point, return_inverse=True)
    distance = np.full((len(open_), len(entries)), np.iinfo(np.int64).max)
    distance[row, entry] = ((tree.points[point] - entries[entry]) ** 2).sum(1)
    return whole, open_, distance.argmin(1)


def _totals(tree: BoxTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count and sum of the points nearest to each entry."""
    whole, points, choice = nearest(tree, entries)
    count, total = np.bincount(choice, minlength=len(entries)), np.zeros_like(entries)
    np.add.at(total, choice, tree.points[points])
    for d, nodes, chosen in whole:
        np.add.at(count, chosen, np.diff(tree.cuts[d])[nodes])
        np.add.at(total, chosen, tree.levels[d][2][nodes])
    return count, total


def _choices(tree: BoxTree, entries: np.ndarray) -> np.ndarray:
    whole, points, choice = nearest(tree, entries)
    out = np.empty(len(tree.points), np.int64)
    out[points] = choice
    for d, nodes, chosen in whole:
        sizes = np.diff(tree.cuts[d])[nodes]
        out[ranges(tree.cuts[d][nodes], sizes)] = np.repeat(chosen, sizes)
    return out


def _whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of ``PARTS * width`` whole numbers; shorter vectors end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), PARTS * width))
    out[np.repeat(np.arange(len(vectors)), sizes), ranges(np.zeros(len(sizes), np.int64), sizes)] = vectors.flatten().to_numpy(zero_copy_only=False)
    most = math.isqrt((2**63 - 1) // max(1, out.shape[1])) // 2  # keeps squared distances within 64 bits
    return np.clip(np.floor(out * SCALE), -most, most).astype(np.int64)


def _trees(row: dict, width: int) -> Iterator[tuple[np.ndarray, BoxTree]]:
    """Order and tree of each part of a stored block."""
    n = len(row["rows"])
    depth = max(0, (n // LEAF).bit_length() - 1)
    orders = np.frombuffer(row["orders"].as_buffer(), np.int32).reshape(PARTS, n)
    points = np.frombuffer(row["points"].as_buffer(), np.int32).reshape(PARTS, n, width)
    for order, own in zip(orders, points):
        yield order, BoxTree(own.astype(np.int64), depth)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def encode_vectors(vectors: DataFrame, column: str = "embedding", key: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to ``vectors`` and encode them.

    Returns the other columns with ``code`` (two hexadecimal digits a part) and ``error``
    (squared distance to the entries), and the codebooks by part, entry and component.

    Rows whose vector is null or holds null, infinite or undefined components are left out;
    the others count as often as they occur. Vectors are cut into 8 equal parts, after
    zeros that bring all to one length. Codebooks start as the vectors of the 16 smallest
    keys, or of fewer where there are no more. Components are limited so that squared
    distances fit 64 bits (to about 45,000 either way for 64 components).
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.where(F.col(column).isNotNull() & finite)
    width = max(1, -(-(kept.agg(F.max(F.size(column))).first()[0] or 0) // PARTS))
    start = kept.orderBy(F.col(key).isNull(), key, column).select(column).limit(ENTRIES).toArrow()[column].combine_chunks()
    books = _whole_numbers(start, width).reshape(len(start), PARTS, width).swapaxes(0, 1)
    others = [name for name in vectors.columns if name != column]
    kind = kept.select(F.array(F.struct(*others)).alias("rows")).schema["rows"].dataType.simpleString()

    def build(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        rows = pa.StructArray.from_arrays([table[name].combine_chunks() for name in others], others)
        parts = _whole_numbers(table[column].combine_chunks(), width).reshape(len(table), PARTS, width).swapaxes(0, 1)
        orders = [BoxTree.order(part, max(0, (len(part) // LEAF).bit_length() - 1)) for part in parts]
        points = np.stack([part[order] for part, order in zip(parts, orders)]).astype(np.int32)
        whole = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
        return pa.RecordBatch.from_arrays([whole, pa.array([np.stack(orders).astype(np.int32).tobytes()]), pa.array([points.tobytes()])], ["rows", "orders", "points"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, room = [], max(1, BLOCK_VALUES // (PARTS * width))
        for batch in batches:
            while len(batch):
                part = batch.slice(0, room - sum(map(len, held)))
                held, batch = [*held, part], batch.slice(len(part))
                if sum(map(len, held)) == room:
                    yield build(held)
                    held = []
        if held:
            yield build(held)

    blocks = stored(kept.select(*others, column).mapInArrow(gather, f"rows {kind}, orders binary, points binary"), "vector-blocks")
    for _ in range(ROUNDS if len(start) else 0):
        now = books

        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                for part, (_, tree) in enumerate(_trees(row, width)):
                    count, total = _totals(tree, now[part])
                    columns = [np.full(len(count), part), np.arange(len(count)), count]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(list(total))], ["part", "entry", "n", "total"])

        sums = blocks.mapInArrow(totals, "part bigint, entry bigint, n bigint, total array<bigint>")
        sums = sums.select("part", "entry", "n", F.posexplode("total").alias("at", "x")).groupBy("part", "entry", "at").agg(
            F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x"))
        books = now.copy()
        for part, entry, at, n, x in sums.where("n > 0").collect():  # one row for each component of the codebooks
            books[part, entry, at] = int(x) // n

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            codes, error = np.empty((len(row["rows"]), PARTS), np.uint8), np.zeros(len(row["rows"]), np.int64)
            for part, (order, tree) in enumerate(_trees(row, width)):
                choice = _choices(tree, books[part])
                codes[order, part] = choice
                error[order] += ((tree.points - books[part][choice]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([row["rows"].values, pa.array([code.tobytes().hex() for code in codes]), pa.array(error)], ["row", "code", "error"])

    element = kind.removeprefix("array<").removesuffix(">")
    coded = blocks.mapInArrow(encode, f"row {element}, code string, error bigint")
    return coded.select("row.*", "code", "error"), books


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The codes of all embeddings, with the summed error of each label's vectors and a
    digest of the codebooks."""
    codes, books = encode_vectors(read_table(spark, sf_dir, "embeddings").select("vec_id", "label", "embedding"))
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(stored(by_label, "label-errors"), F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
