import random

from pyspark.sql import functions as F

from riskloom.llm.quality import ACCEPTED, quality_scores, train_quality


def made_up(n, seed=3):
    """Invented prose and, as every third text, the same with symbols for blanks."""
    rng = random.Random(seed)
    words = ["the", "river", "was", "calm", "when", "they", "came", "home", "and", "rested", "by", "light"]
    texts = {}
    for i in range(n):
        picked = [rng.choice(words) for _ in range(rng.randrange(20, 200))]
        texts[i] = (" | %% ".join(picked), 0) if i % 3 == 0 else (" ".join(picked), 1)
    return texts


def test_separates_unseen_texts_and_defines_odd_ones(spark, corpus):
    texts = made_up(600)
    labels = spark.createDataFrame([(i, q) for i, (_, q) in texts.items()] + [(5, None), (99999, 1)], "doc_id bigint, quality int")
    model = train_quality(corpus({i: t for i, (t, _) in texts.items()}), labels)
    unseen = made_up(200, seed=8) | {900: (None, 1), 901: ("", 1), 902: ("the river " * 50_000, 0)}
    rows = corpus({i: t for i, (t, _) in unseen.items()}).withColumn("score", F.lit("other")).select("doc_id", model.column("text").alias("s")).collect()
    scores = {r.doc_id: r.s for r in rows}
    assert len(scores) == 203 and all(0 <= s <= 1 for s in scores.values())
    assert scores[900] == scores[901]
    assert sum((scores[i] >= ACCEPTED) == unseen[i][1] for i in range(200)) >= 196


def test_learns_from_whole_long_texts(spark, corpus):
    # Made up for the test: bad texts that open cleanly and turn into junk after 10,000 bytes.
    texts = ["the river was calm " * 550 + ("" if i % 2 else "$$ win %% now || " * 600) for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, quality int")
    model = train_quality(corpus(texts), labels)
    assert b"$$ win %% now ||" in model.bad and b"$$ win" not in model.good


def test_without_labels(spark, corpus):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    model = train_quality(corpus(["some text"]), none)
    assert corpus(["some text", None]).select(model.column("text")).distinct().first()[0] == 0.5
    assert corpus([]).select(model.column("text")).count() == 0


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = quality_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.94
    assert scored.predicted[scored.quality == 1].mean() > 0.97
