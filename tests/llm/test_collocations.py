import random
import re
from collections import Counter

import numpy as np

from riskloom.llm.collocations import Summary, collocations


def brute_force(rows, least, top=2000):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    kept = {key: a for key, a in f.items() if len(key) > 2 and a >= least}
    inside = {(key[0], *key[i:j]) for key, a in kept.items() for i in range(1, len(key)) for j in range(i + 2, len(key) + 1)
              if j - i < len(key) - 1 and 100 * a >= 80 * f[(key[0], *key[i:j])]}
    out = []
    for key, a in kept.items():
        if key not in inside:
            score, k = min((2000000 * a // (f[key[: k + 1]] + f[(key[0], *key[k + 1 :])]), k) for k in range(1, len(key) - 1))
            out.append((key[0], score, a, " ".join(key[1:]), f[key[: k + 1]], f[(key[0], *key[k + 1 :])], n[key[0]]))
    out.sort(key=lambda r: (r[0], -r[1], -r[2], r[3].encode()))
    rank = Counter()
    ranked = []
    for lang, score, a, phrase, l, r, total in out:
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase, a, l, r, total, score))
    return ranked


def rows():
    rng = random.Random(5)
    fixed = ["new york city", "in spite of", "state of the art", "Ünder é"]
    out = []
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice("abcdefgh") + rng.choice(["", "X"]) for _ in range(rng.randrange(40))]
        text = "".join(p + rng.choice([" ", " ", "\t ", ", ", "\n", "? "]) for p in parts)
        out.append((rng.choice(["en", "en", "de", None, "und"]), text))
    return out + [("en", None), ("fr", ""), ("fr", " ,. \t"), (None, "la " * 30_000), ("de", "x" * 100_000)] + out[:5]


def test_equals_counting_everything(spark, corpus):
    corpus([])
    table = spark.createDataFrame([(*r, 0) for r in rows()], "lang string, text string, size int").repartition(5)
    for top in (2000, 3):
        found = sorted(map(tuple, collocations(table, least=6, top=top).collect()))
        assert found == brute_force(rows(), 6, top) and found
    assert collocations(table.limit(0)).count() == 0


def test_a_full_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(2)
    keys = np.append(rng.integers(0, 50_000, 60_000), np.repeat(np.arange(90_000, 90_040), 30)).astype(np.uint32)
    rng.shuffle(keys)
    summary = Summary(len(keys), 30)
    for part in np.array_split(keys, 37):
        summary.merge(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= summary.room
    assert 0 < summary.lost < 30 and np.isin(np.arange(90_000, 90_040), summary.survivors()).all()
