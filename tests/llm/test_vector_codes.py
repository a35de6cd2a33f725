import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import vector_codes
from riskloom.llm.vector_codes import BoxTree, embedding_codes, nearest


def brute_force(rows):
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 8
    cut = lambda v, p: v[p * width : (p + 1) * width]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v, p) for _, v, _ in sorted(kept)[:16]] for p in range(8)]
    pick = lambda v, p: min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e))
    for _ in range(6):
        for p in range(8):
            own = {}
            for _, v, _ in kept:
                own.setdefault(pick(v, p), []).append(cut(v, p))
            for e, parts in own.items():
                books[p][e] = [sum(x) // len(parts) for x in zip(*parts)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    out, labels = [], Counter()
    for i, v, label in kept:
        code = [pick(v, p) for p in range(8)]
        error = sum(far(cut(v, p), books[p][c]) for p, c in enumerate(code))
        labels[label] += error
        out.append((i, "".join(f"{c:02x}" for c in code), error, label))
    return sorted((i, code, error, labels[label], digest) for i, code, error, label in out)


def store(spark, folder, rows):
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    table.repartition(3).write.mode("overwrite").parquet(f"{folder}/embeddings.parquet")
    return folder


def vectors(n):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(9, 16))
    rows = [(i, (centres[i % 9] + rng.normal(size=16) * 0.2 * (i % 3)).astype(np.float32).tolist(), i % 4 or None) for i in range(n)]
    odd = [(n, None, 1), (n + 1, [None] + [0.5] * 15, 1), (n + 2, [math.nan] * 16, 2), (n + 3, [math.inf] + [0.0] * 15, 2), (n + 4, [0.0] * 16, 3)]
    return rows + odd + rows[:40]


@pytest.mark.parametrize("n, block", [(400, 1 << 20), (400, 1600), (9, 1 << 20)])
def test_equals_comparing_every_part_with_every_entry(spark, scratch, corpus, monkeypatch, n, block):
    corpus([])
    monkeypatch.setattr(vector_codes, "BLOCK_VALUES", block)
    rows = vectors(n)
    random.Random(1).shuffle(rows)
    assert sorted(map(tuple, embedding_codes(spark, store(spark, scratch, rows)).collect())) == brute_force(rows)


def test_no_usable_vectors(spark, scratch, corpus):
    corpus([])
    assert embedding_codes(spark, store(spark, scratch, [(1, None, 1), (2, [math.nan], None)])).count() == 0


def test_clustered_points_are_assigned_as_whole_boxes():
    rng = np.random.default_rng(3)
    entries = rng.integers(-5000, 5000, (16, 4))
    points = entries[rng.integers(0, 16, 5000)] + rng.integers(-30, 30, (5000, 4))
    points = points[BoxTree.order(points, 7)]
    whole, open_, _ = nearest(BoxTree(points, 7), entries)
    assert len(open_) < 2500 and sum(len(nodes) for _, nodes, _ in whole) > 30
