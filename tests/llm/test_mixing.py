import itertools
import random
import re
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from riskloom.llm import mixing
from riskloom.llm.mixing import mix_documents, mixed_documents, weighted_targets, words_per_set

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_targets_stop_at_twice_the_size():
    sizes, weights = {"a": 10, "b": 60, "c": 130, None: 0}, {"a": 5, "b": 2, "c": 1, None: 5}
    # Of 300 words, a may give 20 and the unnamed source none; 280 are left for b and c, and b stops at 120.
    assert weighted_targets(sizes, weights) == {"a": 20, "b": 120, "c": 160, None: 0}
    assert weighted_targets({}, {}) == {}


def test_flow_meets_targets_with_the_fewest_repeats():
    rng = random.Random(4)
    for _ in range(60):
        sets = [("a",), ("b",), ("a", "b"), ("b", "c")]
        sizes = {own: rng.randrange(1, 4) for own in sets}
        targets = {s: rng.randrange(5) for s in "abc"}
        found = words_per_set(sizes, targets)

        def outcome(given):
            """The most words that targets can take of ``given``, and the words read again."""
            best = 0
            for a, b in itertools.product(range(given[2] + 1), range(given[3] + 1)):
                best = max(best, min(targets["a"], given[0] + a) + min(targets["b"], given[1] + given[2] - a + b) + min(targets["c"], given[3] - b))
            return best, -sum(max(0, n - sizes[own]) for own, n in zip(sets, given))

        used = [g for g in itertools.product(*(range(2 * sizes[own] + 1) for own in sets)) if outcome(g)[0] == sum(g)]
        given = tuple(found[own] for own in sets)
        assert outcome(given) == max(outcome(g) for g in used) and sum(given) == outcome(given)[0]


def documents():
    rng = random.Random(9)
    rows = [(i, "w " * rng.choice([0, 3, 50, 700]), rng.choice(["s1", "s1", "s1", "s2", "é", None])) for i in range(600)]
    return rows + rows[:7] + [(None, "a b c", "s2"), (900, None, "s1"), (901, " \t", "s3"), (902, "one\xa0word " * 20_000, "s1")]


def test_every_source_gives_its_target(spark, scratch, corpus, monkeypatch):
    corpus([])
    table = spark.createDataFrame([(*r, "x") for r in documents()], "doc_id bigint, text string, source string, taken string")
    table.repartition(4).write.parquet(f"{scratch}/documents.parquet")
    rows = mixed_documents(spark, scratch).collect()
    assert sorted(r.size for r in rows) == sorted(len(WORD.findall(text or "")) for _, text, _ in documents())
    source = {doc: s for doc, _, s in documents()} | {None: "s2"}
    taken, partly = defaultdict(int), defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        partly[source[r.doc_id]] += r.size > 0 and r.taken % r.size > 0
    target = {source[r.doc_id]: r.target for r in rows}
    assert all(abs(taken[s] - target[s]) <= 1 for s in target) and max(partly.values()) <= 1
    assert sum(target.values()) == 1.5 * sum(r.size for r in rows) and len(rows) == len(documents())
    monkeypatch.setattr(mixing, "SLOT_BITS", 3)
    order = lambda rows: sorted(rows, key=str)
    assert order(mixed_documents(spark, scratch).collect()) == order(rows)


def test_documents_of_several_sources(spark, corpus):
    corpus([])
    rows = [(i, 10, own, i) for i, own in enumerate([["a"], ["b", "a"], ["a", "b"], ["b"], [], None, ["other"]] * 30)]
    table = spark.createDataFrame(rows, "doc_id int, size int, sources array<string>, pick bigint")
    mixed = mix_documents(table, {"a": 700, "b": Fraction(655)})
    found = dict(mixed.groupBy(F.array_join(F.array_sort("sources"), "+")).agg(F.sum("taken")).collect())
    # 1,200 words are there to read once; the other 155 come from second readings.
    assert sum(n or 0 for n in found.values()) == 1355 and found["other"] == found[""] == 0
    assert mix_documents(table, {}).agg(F.sum("taken")).first()[0] == 0
    assert mix_documents(table.limit(0), {"a": 5}).count() == 0
