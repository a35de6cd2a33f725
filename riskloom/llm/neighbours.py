"""Approximate nearest neighbours by multi-index hashing.

Learned rotations turn vectors into binary codes. Each byte of the codes has its own
index. A code within Hamming radius r of a query agrees with it up to r / m bits in at
least one of its m bytes, so probing those buckets finds every code in the radius; the
original vectors then decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.shared import read_table, stored
from riskloom.llm.words import ranges
from riskloom.session import ship_package

#: Vectors to learn rotations and radius from at most, chosen by a hash of their id.
SAMPLE_ROWS = 8000
ROTATIONS = 2
#: Share of true neighbours in the sample that the radius must cover.
COVERED = 0.98
SHARD_ROWS = 8192
QUERY_ROWS = 4096
_BITS = np.array([[bin(a ^ b).count("1") for b in range(256)] for a in range(256)], dtype=np.uint8)
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products in double precision, the same for equal vectors wherever they stand."""
    return (vectors * query).sum(axis=1)


@dataclass(frozen=True)
class Codes:
    """Binary codes from rotated vectors, and the search radius."""

    centre: np.ndarray
    rotations: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.rotations > 0, axis=1)


def learn_codes(sample: np.ndarray, k: int) -> Codes:
    """Iterative quantisation: rotate the sample until its signs lose little, from
    different starts. The radius covers most of the sample's own k nearest neighbours."""
    rng = np.random.default_rng(7)
    centre, width = sample.mean(axis=0), sample.shape[1]
    centred, parts = sample - centre, []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ turn))
            turn = left @ right
        parts.append(turn)
    codes = Codes(centre, np.hstack(parts), 0)
    signs, asked = codes.of(sample), np.arange(0, len(sample), max(1, len(sample) // 200))
    far = []
    for i in asked:
        score = _products(sample, sample[i])
        score[i] = -np.inf
        near = np.argpartition(-score, min(k, len(sample) - 1) - 1)[:k] if len(sample) > 1 else np.array([i])
        far.append(_BITS[signs[near], signs[i]].sum(axis=1))
    return Codes(centre, codes.rotations, int(np.quantile(np.concatenate(far), COVERED)))


class _Index:
    """One index for every byte of the codes of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: Codes):
        self.ids, self.vectors, self.codes = ids, vectors, codes
        self.signs = codes.of(vectors)
        self.order = np.argsort(self.signs, axis=0, kind="stable")
        self.bounds = np.stack([np.searchsorted(np.sort(column), np.arange(257)) for column in self.signs.T])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The positions of all codes within the radius."""
        share, rest = divmod(radius, len(code))
        seen = np.zeros(len(self.ids), dtype=bool)
        for byte, value in enumerate(code.tolist()):
            # Were every byte further off than this, the sum would exceed the radius.
            reach = share if byte <= rest else share - 1
            buckets = np.flatnonzero(_BITS[value] <= reach)
            low = self.bounds[byte, buckets]
            seen[self.order[ranges(low, self.bounds[byte, buckets + 1] - low), byte]] = True
        found = np.flatnonzero(seen)
        return found[_BITS[self.signs[found], code].sum(axis=1, dtype=np.int64) <= radius]

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors, ties to smaller ids. The radius grows
        until it holds k others, or all."""
        code, radius = self.codes.of(query[None])[0], self.codes.radius
        while True:
            found = self.within(code, radius)
            found = found[self.ids[found] != query_id]
            if len(found) >= k or radius >= 8 * len(code):
                break
            radius = min(8 * len(code), radius + len(code))
        scores = _products(self.vectors[found], query)
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found][best], scores[best]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, width)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that ``queries``
    selects, among all other rows: (query_id, rank from 1, vec_id, score).

    Only ``vec_id`` and ``embedding`` are read. Vectors take no part if they are null, zero,
    hold null or non-finite components, or are not as long as most. Queries are compared
    with the corpus in blocks; each block's index is built where it is searched. Rows
    that share a query's id are not its neighbours, and a repeated query is asked once.
    """
    ship_package(vectors.sparkSession)
    usable = stored(vectors.select(F.col("vec_id").cast("bigint"), "embedding").where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull()), "vectors")
    common = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    width, usable = common["n"], usable.where(F.size("embedding") == common["n"])
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    codes = vectors.sparkSession.sparkContext.broadcast(learn_codes(_matrix(sample.column(0), width), k))

    asked = usable.where(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    shards, blocks = -(-common["count"] // SHARD_ROWS), max(1, -(-asked.count() // QUERY_ROWS))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    corpus = usable.select("vec_id", "embedding", deal(shards).alias("shard"), every(blocks).alias("block"))
    asked = asked.select("vec_id", "embedding", every(shards).alias("shard"), deal(blocks).alias("block"))

    def search(there: pa.Table, wanted: pa.Table) -> pa.Table:
        if not there.num_rows or not wanted.num_rows:
            return _FOUND.empty_table()
        index = _Index(there.column("vec_id").to_numpy(), _matrix(there.column("embedding"), width), codes.value)
        ids, out = wanted.column("vec_id").to_numpy(), []
        for query_id, query in zip(ids.tolist(), _matrix(wanted.column("embedding"), width)):
            near, scores = index.nearest(query_id, query, k)
            out.append((np.full(len(near), query_id), near, scores))
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], schema=_FOUND)

    found = corpus.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
