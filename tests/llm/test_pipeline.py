import random

import corpus_pipeline


def test_stages_remove_what_they_are_for_and_keep_the_rest(spark, corpus, scratch):
    rng = random.Random(12)
    words = ["river", "calm", "when", "they", "came", "home", "and", "rested", "by", "light", "of", "é"]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "s", "ed", "ing", "er"]) for _ in range(n))
    item, passage = prose(20), prose(60)
    texts = {i: prose(150) for i in range(200)}
    texts |= {i: " | %%$ ".join(prose(80).split()) for i in range(200, 300)}  # made-up junk
    texts |= {300: texts[0], 301: texts[1] + " more", 302: prose(80) + " " + passage, 303: passage + " " + prose(90), 304: prose(50) + " " + item + " " + prose(50)}
    corpus(texts).selectExpr("doc_id", "text", "'en' lang", "'s' source", "0L n_chars").write.parquet(f"{scratch}/documents.parquet")
    corpus({1: item}, "item_id").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(300)], "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        kept.append({r.doc_id: r for r in docs.collect()})
    quality, single, unique, clean, tokens = kept
    assert quality.keys() == texts.keys() - set(range(200, 300))
    assert single.keys() == quality.keys() - {300, 301}
    assert passage not in unique[302].text + unique[303].text and unique[5].text == texts[5]
    assert item not in clean[304].text and clean[6].text == texts[6]
    assert tokens.keys() == single.keys() and all(len(r.ids) == r.n_tokens for r in tokens.values())

    none = spark.read.parquet(f"{scratch}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        none = stage(spark, none, scratch)
    assert none.count() == 0


def test_one_row_of_each_group_stays_whole(spark, scratch):
    rng = random.Random(5)
    prose = lambda: " ".join(f"word{rng.randrange(5000)}" for _ in range(80))
    twice, unnamed, near, other, revised = (prose() for _ in range(5))
    rows = [(1, twice), (1, twice), (None, twice), (None, unnamed), (None, unnamed), (7, near), (None, near + " more"), (4, near), (3, other), (3, revised), (8, ""), (8, ""), (9, "")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id bigint, text string, row string")
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    expected = {(1, twice), (None, unnamed), (4, near), (3, other), (3, revised), (8, ""), (9, "")}
    kept = [(r.doc_id, r.text) for r in single.where("row = 'own'").collect()]
    assert len(kept) == len(expected) and set(kept) == expected
    assert {r.text for r in corpus_pipeline.cut_repeated_passages(spark, single, scratch).collect()} == {text for _, text in expected}
