import random

from pyspark.sql import functions as F

from riskloom.llm.sharding import assign_shards, write_shards


def check_limit(rows, limit):
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
    for shard, own in shards.items():
        assert sum(r.n_bytes for r in own) == own[0].shard_bytes
        assert own[0].shard_bytes <= limit or len(own) == 1
    return shards


def test_shards_fit_and_hold_every_document_once(spark, corpus, scratch):
    rng = random.Random(2)
    texts = {i: "é" * rng.randrange(400) for i in range(3000)} | {5000: None, 5001: "", 5002: "x" * 50_000}
    docs = corpus(texts).withColumn("shard", F.lit("clash")).withColumn("source", F.lit("s"))
    rows = write_shards(docs, f"{scratch}/shards", 20_000).collect()
    assert {r.doc_id: r.text for r in rows} == texts and len(rows) == len(texts)
    shards = check_limit(rows, 20_000)
    names = sorted(shards)
    assert len(names) > 40 and not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_only_a_full_shard_splits(spark, corpus):
    docs = corpus(["ten bytes."] * 100)
    assert {r.shard for r in assign_shards(docs, 1000).collect()} == {"b"}
    assert len({r.shard for r in assign_shards(docs, 999).collect()}) == 2


def test_copies_of_one_row_and_empty_table(spark, corpus):
    copies = corpus({7: "y" * 100}).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(95)))).drop("n")
    shards = check_limit(assign_shards(copies.union(corpus(["z" * 10] * 50)), 1000).collect(), 1000)
    assert sum(map(len, shards.values())) == 145
    assert assign_shards(corpus([])).count() == 0
