import random
import re

from riskloom.llm.notices import BASE_NOTICES, MORE_NOTICES, find_notices, licence_notices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def places(text):
    own = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    found = []
    for n in BASE_NOTICES:
        w = n.phrase.split()
        found += [(i, n.label) for i in range(len(own)) if own[i : i + len(w)] == w]
    return len(own), sorted(found)


def test_base_places_equal_brute_force(spark, corpus, scratch):
    rng = random.Random(6)
    parts = ["CC", "by", "BY,", "cc", "General", "Public", "License.", "all", "rights", "reserved", "É", "accby", "(C)", "\n", "x"]
    texts = {i: " ".join(rng.choice(parts) for _ in range(rng.randrange(40))) for i in range(1500)}
    texts |= {9000: None, 9001: "", 9002: "cc by", 9003: "all rights", 9004: "reserved", 9005: "cc by " * 40_000}
    corpus(texts).write.parquet(f"{scratch}/documents.parquet")
    for r in licence_notices(spark, scratch).collect():
        n, found = places(texts[r.doc_id])
        starts = [i for i, _ in found]
        expected = (n, len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found})))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_misspelt_notices_are_found_with_their_spans(spark, corpus):
    # Typing errors made up for the test.
    texts = [
        "Before it. All rihts reservd, after",
        "Licensed under teh Apache License; Version 2",
        "Permission is hereby granted, free of charge",
        "All the rights of way were reserved for trains",
        "x general publik license y All Rights Reserved.",
    ]
    rows = {r.doc_id: [(n.label, n.first_word, n.last_word, n.errors) for n in r.notices] for r in find_notices(corpus(texts), BASE_NOTICES + MORE_NOTICES).collect()}
    assert rows == {
        0: [("reserved", 2, 4, 2)], 1: [("apache", 0, 4, 2)], 2: [("mit", 0, 6, 0)], 3: [],
        4: [("gpl", 1, 3, 1), ("reserved", 5, 7, 0)],
    }


def test_empty_table(spark, corpus):
    assert find_notices(corpus([]), BASE_NOTICES).count() == 0


def test_errors_may_be_letters_of_several_bytes(spark, corpus):
    # Typing errors made up for the test.
    texts = ["genéèeral public license", "x general public licéènse y", "x al😀😀l rights reserved"]
    found = [r.notices for r in find_notices(corpus(texts), BASE_NOTICES).orderBy("doc_id").collect()]
    assert [[(n.label, n.first_word, n.last_word, n.errors) for n in own] for own in found] == [[("gpl", 0, 2, 2)], [("gpl", 1, 3, 2)], [("reserved", 1, 3, 2)]]
