import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import neighbours
from riskloom.llm.neighbours import embedding_neighbours, nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force(rows, is_query, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], dtype=np.float32).astype(float)
    out = {}
    for i, v in zip(ids, vectors):
        if is_query(i):
            scores = (vectors * v).sum(axis=1)
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), scores[j]) for j in order]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


@pytest.mark.parametrize("shard,block", [(8192, 4096), (150, 9)])
def test_recall_ties_and_odd_vectors(spark, monkeypatch, shard, block):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", shard)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", block)
    rng = np.random.default_rng(1)
    made = rng.normal(size=(900, 20))
    rows = list(enumerate((made / np.linalg.norm(made, axis=1)[:, None]).tolist()))
    rows += [(i, rows[0][1]) for i in range(1000, 1100)]
    odd = [(2000, None), (2020, [0.0] * 20), (2040, [None] + [1.0] * 19), (2060, [float("nan")] + [1.0] * 19), (2080, [1.0] * 3), (2100, [float("inf")] * 20)]
    got = found(nearest_neighbours(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 20 == 0, 10))
    expected = brute_force(rows, lambda i: i % 20 == 0, 10)
    assert got.keys() == expected.keys() and all(len(v) == 10 for v in got.values())
    assert got[0] == expected[0] and [i for i, _ in got[0]] == list(range(1000, 1010))
    assert np.mean([len(set(got[q]) & set(expected[q])) / 10 for q in expected]) >= 0.9


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [0.0, 1.0])], SCHEMA)
    assert found(nearest_neighbours(few, F.col("vec_id") == 0)) == {0: [(1, 4.0), (2, 2.0)]}
    assert nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_recall_on_stored_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    expected, got = brute_force(rows, lambda i: i % 20 == 0, 20), found(embedding_neighbours(spark, folder))
    recall = np.mean([len({i for i, _ in got[q]} & {i for i, _ in near}) / 20 for q, near in expected.items()])
    assert recall >= 0.9
