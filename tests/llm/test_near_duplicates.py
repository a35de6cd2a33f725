import random
import re

import pytest

from riskloom.llm import near_duplicates as nd
from riskloom.llm.near_duplicates import near_duplicate_groups
from riskloom.llm.shared import linked_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts, n=3, percent=90):
    sets = {}
    for doc, text in texts.items():
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        k = min(n, len(w))
        sets[doc] = {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if k else set()
    group = {doc: doc for doc in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in texts}


def small_corpus():
    rng = random.Random(9)
    word = lambda: rng.choice("abcdefgh") + rng.choice("XYZé1")
    texts = []
    for size in (1, 2, 3, 11, 12, 13, 21, 22, 30, 60, 61, 100, 250):
        base = [word() for _ in range(size)]
        texts.append(" ".join(base))
        for _ in range(24):
            base = list(base) if rng.random() < 0.5 else texts[-1].split()
            for _ in range(rng.randrange(1 + size // 40 + 2)):
                at = rng.randrange(len(base) + 1)
                base[at : at + rng.randrange(2)] = [word()] * rng.randrange(2)
            texts.append(rng.choice([" ", "\n"]).join(base))
    texts += ["many " * 30_000, "many " * 20_000, None, "", None, " \n", "Solo", "solo"]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("block,n,percent", [(8000, 3, 90), (7, 5, 80)])
def test_equals_brute_force(spark, corpus, monkeypatch, block, n, percent):
    monkeypatch.setattr(nd, "BLOCK_SETS", block)
    texts = small_corpus()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(corpus(texts).repartition(3), n, percent / 100).collect()}
    expected = brute_force(texts, n, percent)
    assert len({g for _, g in expected.values()}) < len(texts) - 50
    assert got == expected


def test_empty_table(spark, corpus):
    assert near_duplicate_groups(corpus([])).count() == 0


def test_linked_groups_follow_chains_and_hubs(spark, corpus):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(5, i) for i in range(300, 340)] + [(5, 5), (5, 300)]
    links = spark.createDataFrame(chain + hub + [(7, 6)], "a bigint, b bigint")
    got = {r.id: r.group for r in linked_groups(links).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(300, 340)]} | {6: 6, 7: 6}
