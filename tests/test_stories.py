"""Stories against a comparison of every pair of headlines. All headlines are made up."""
import datetime as dt
import random
import re

from riskloom.operators.stories import connected, news_stories

DAY = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)


def test_chains_have_one_root(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(chain, "a int, b int")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {95: 90, 100: 90}


def test_stories_match_all_pairs(spark):
    rng, rows = random.Random(5), []
    stock = "bank rate rises again as market waits for word from central council on new rules".split()
    for i in range(260):
        n = rng.choice([1, 2, 4, 5, 9, 10, 15])
        words = stock[:n] if rng.random() < 0.6 else rng.sample(stock, n)
        if rng.random() < 0.4:
            words = [w for w in words if rng.random() > 0.1] + [f"x{rng.randrange(4)}"]
        text = rng.choice([" ", "  ", ", "]).join(words)
        text = rng.choice([str, str.upper, str.title])(text)
        rows.append((i // 3, i % 3 + 1, dt.datetime(2024, 6, 1), DAY(rng.randrange(70)), text, rng.choice(["a", "b", None]), 1, "q"))
    rows += [(900, i, dt.datetime(2024, 6, 1), DAY(3), text, None, 1, "q") for i, text in enumerate(["!!!", "?!", "?!", " ", None])]
    table = spark.createDataFrame(rows, "response_id bigint, position int, requested_at timestamp, date date, headline string, "
                                        "source string, query_id bigint, sector_tag string")
    first = {}
    for row in sorted(r for r in rows if r[4] and r[4].strip()):
        first.setdefault(row[4], row)
    texts = list(first)
    sets, root = [set(re.findall(r"[^\W_]+", t.lower())) for t in texts], list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            near = abs((first[texts[i]][3] - first[texts[j]][3]).days) <= 7
            if near and sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    wanted = {}
    for i, text in enumerate(texts):
        wanted.setdefault(top(i), set()).add(text)
    expected = set()
    for i, own in wanted.items():
        printed = [r for r in rows if r[4] in own]
        expected.add((*first[texts[i]][:2], first[texts[i]][3], texts[i], len(own), len(printed),
                      len({r[5] for r in printed} - {None}), max(r[3] for r in printed)))
    found = [tuple(r) for r in news_stories(table).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(r[4] > 5 for r in found)
