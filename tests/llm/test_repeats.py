import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm import repeats
from riskloom.llm.repeats import documents_without_repeats, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts, window):
    split = {doc: WORD.findall(text or "") for doc, text in texts}
    starts = Counter(tuple(w[i : i + window]) for w in split.values() for i in range(len(w) - window + 1))
    out = {}
    for doc, w in split.items():
        gone = {j for i in range(len(w) - window + 1) if starts[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out[doc] = (len(w), len(gone), [x for j, x in enumerate(w) if j not in gone])
    return out


def small_corpus():
    rng = random.Random(11)
    text = lambda n: [rng.choice(["a", "b", "c", "é", "d,", "\xa0x"]) + rng.choice(["", "1", "2"]) for _ in range(n)]
    shared = [text(n) for n in (34, 35, 36, 60, 90)]
    texts = []
    for i in range(80):
        words = text(rng.randrange(80))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts += texts[:6] + ["of " * 36, "x y z " * 13, " ".join(shared[4] + ["z"] + shared[4]), "one two " * 20_000, None, "", "   "]
    return list(enumerate(texts))


@pytest.mark.parametrize("limit", [4000, 3])
def test_equals_brute_force(spark, corpus, monkeypatch, limit):
    monkeypatch.setattr(repeats, "SHARD_SEGMENTS", limit)
    texts = small_corpus()
    docs = corpus(dict(texts)).withColumn("n_words", F.lit("clash")).withColumn("source", F.lit("s")).repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text)) for r in remove_repeats(docs).collect()}
    assert got == brute_force(texts, 35)


def test_report_digests_kept_words(spark, corpus, scratch):
    texts = small_corpus()
    corpus(dict(texts)).write.parquet(f"{scratch}/documents.parquet")
    expected = {d: (n, k, hashlib.sha256(" ".join(w).encode()).hexdigest()) for d, (n, k, w) in brute_force(texts, 35).items()}
    assert {r[0]: tuple(r)[1:] for r in documents_without_repeats(spark, scratch).collect()} == expected


def test_clean_texts_stay_and_empty_tables_work(spark, corpus):
    assert remove_repeats(corpus(["Some  text,\nas it was. "])).first().text == "Some  text,\nas it was. "
    assert remove_repeats(corpus([])).count() == 0
