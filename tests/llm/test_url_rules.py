import random

from riskloom.llm.url_rules import judge_urls, only_known, page_verdicts


def judged(spark, urls, known=()):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rows = judge_urls(pages, spark.createDataFrame(list(known), "page_id bigint, verdict string")).collect()
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}


def test_stated_rules_and_odd_urls(spark):
    got = judged(spark, [
        "https://Blog.Example.COM/en/1?x=http://a.net/es/",
        "https://www.example.com/en/1",
        "http://a.www.example.com/en/#t",
        "http://b.net/es/2",
        "http://notnet/es/2",
        "http://shop.com",
        "http://shop.com?q=/en/",
        None,
        "no scheme.com/",
        "",
        "://x.com/a#b?c",
    ])
    assert got == {
        0: ("blog.example.com", "/en/1", "example.com/en/", "block"),
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("b.net", "/es/2", "net/es/", "block"),
        4: ("notnet", "/es/2", None, "allow"),
        5: ("shop.com", "", None, "allow"),
        6: ("shop.com", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("", "", None, "allow"),
        10: ("x.com", "/a", "com/", "allow"),
    }


def test_learns_from_page_verdicts_and_not_from_stated_rules(spark):
    # Made up for the test: pages on hosts named "bets" are bad, whatever a stated rule says of their URL.
    urls = [f"http://bets.example.com/{c}/{i}" for i in range(40) for c in ("es", "fr")]
    urls += [f"http://news.example.net/{c}/{i}" for i in range(40) for c in ("es", "fr")]
    known = [(i, "block" if i < 80 else "allow") for i in range(160)]
    urls += ["http://bets.example.org/it/1", "http://news.example.org/it/1", "http://other.example.net/it/1", "http://bets.example.com/it/1"]
    got = judged(spark, urls, known)
    assert [got[i][3] for i in (160, 161, 162, 163)] == ["block", "allow", "allow", "allow"]
    assert {got[i][3] for i in range(80, 160)} == {"block"}


def test_pages_take_the_quality_of_documents_with_their_text(spark, corpus):
    rng = random.Random(4)
    prose = lambda n: [rng.choice("river calm when they came home and rested by light é".split()) + str(rng.randrange(50)) for _ in range(n)]
    good, bad, unknown = prose(200), prose(200), prose(200)
    page = lambda words: f"<nav>{' '.join(prose(300))}</nav><article><h1>{' '.join(words[:9]).upper()}</h1><p>{' &amp; '.join(words[9:])}.</p></article>"
    html = [page(good), page(bad), page(bad[50:]), page(unknown), page(good[:60] + unknown), f"<p>{' '.join(good)}", page(prose(3)), "", None, page(bad)]
    pages = spark.createDataFrame([*enumerate(html), (1, html[1]), (None, html[0])], "page_id bigint, html string")
    documents = corpus([" ".join(good), ", ".join(bad), " ".join(unknown), ", ".join(bad), None, "short"])
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None), (3, 0), (4, 1), (5, 1), (99, 1)], "doc_id bigint, quality int")
    got = sorted(map(tuple, page_verdicts(pages, documents, labels).collect()))
    assert got == [(0, "allow"), (1, "block"), (2, "block"), (5, "allow"), (9, "block")]


def test_known_hashes_are_never_left_out(spark, corpus):
    corpus([])
    rows = spark.range(60_000).selectExpr("id", "xxhash64(id) run")
    for every, most in ((7, 0.35), (10**6, 0.01)):
        known = rows.where(f"id % {every} = 3")
        found = only_known(rows, known)
        assert known.join(found, "id", "left_anti").count() == 0 and found.count() < most * 60_000
    assert only_known(rows, rows.limit(0)).count() == 0


def test_empty_table(spark):
    assert judged(spark, []) == {}
