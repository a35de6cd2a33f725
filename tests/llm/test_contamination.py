import hashlib
import random
import re

from riskloom.llm.contamination import contamination_report, covered_words, find_contamination, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, size=10):
    """Hit words and items per document, by trying every window at every place."""
    out = {}
    for doc, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item, wanted in items.items():
            w = words(wanted)
            n = min(size, len(w))
            windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
            for i in range(len(own) - n + 1 if n else 0):
                if tuple(own[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(item)
        out[doc] = (len(own), len(hit), sorted(map(str, found)))
    return out


def small_corpus():
    rng = random.Random(5)
    word = lambda: rng.choice(["Ab", "cd", "é", "x1", "of", "the", "ZZ", "q-r"])
    items = {i: " ".join(word() for _ in range(rng.choice([3, 9, 10, 11, 25]))) for i in range(12)}
    items |= {90: None, 91: "", 92: "...", 93: items[4], 94: "solo"}
    texts = {}
    for i in range(60):
        body = [word() for _ in range(rng.randrange(60))]
        if i % 3:
            donor = (items[i % 12] or "").split()
            body[5:5] = donor[rng.randrange(3) :][: rng.choice([9, 10, 14])]
        texts[i] = rng.choice([" ", ", ", "\n"]).join(body)
    texts |= {900: None, 901: "", 902: "%%%", 903: "Solo " * 4000, 904: texts[4], 905: texts[4]}
    return texts, items


def test_equals_brute_force(spark, corpus):
    texts, items = small_corpus()
    counts, spans = find_contamination(corpus(texts), corpus(items, "item_id"))
    hit = {r.doc_id: r.n_hit for r in covered_words(spans).collect()}
    found = {}
    for r in spans.select("doc_id", "item_id").distinct().collect():
        found.setdefault(r.doc_id, []).append(str(r.item_id))
    got = {r.doc_id: (r.n_words, hit.get(r.doc_id, 0), sorted(found.get(r.doc_id, []))) for r in counts.collect()}
    assert got == brute_force(texts, items)


def test_empty_tables(spark, corpus):
    texts, items = small_corpus()
    counts, spans = find_contamination(corpus(texts), corpus({}, "item_id"))
    assert counts.count() == len(texts) and spans.count() == 0
    assert find_contamination(corpus({}), corpus(items, "item_id"))[0].count() == 0


def test_report_digests_sorted_item_ids(spark, corpus, scratch):
    texts, items = small_corpus()
    corpus(texts).write.parquet(f"{scratch}/documents.parquet")
    corpus(items, "item_id").write.parquet(f"{scratch}/benchmark.parquet")
    expected = {d: (n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0) for d, (n, h, i) in brute_force(texts, items).items()}
    got = {r[0]: tuple(r)[1:] for r in contamination_report(spark, scratch).collect()}
    assert got == expected


def test_cuts_only_shared_words(spark, corpus):
    item = "One two, three four five six seven eight nine ten eleven"
    texts = {1: f"Before. {item}; after it", 2: "Clean  text\nstays.", 3: None, 4: item.upper()}
    rows = remove_contamination(corpus(texts), corpus({1: item}, "item_id")).collect()
    assert {r.doc_id: r.text for r in rows} == {1: "Before. after it", 2: "Clean  text\nstays.", 3: "", 4: ""}
