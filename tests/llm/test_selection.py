"""Benchmark leaks, source mixing and address verdicts against plain Python."""

import pytest
from pyspark.sql import functions as F

from loanstar.llm.decontamination import drop_contaminated, find_items
from loanstar.llm.mixing import mix_sources, repetitions
from loanstar.llm.url_filter import judge_urls
from tests.llm.conftest import edited, prose
from tests.llm.test_near_duplicates import shingles


def test_items_are_found_in_long_documents(spark, documents, corpus):
    items = [(i, prose(900 + i, 12 + i)) for i in range(30)] + [(50, "short item"), (51, None), (52, ""), (None, prose(7, 30))]
    planted = [(5000 + i, prose(i, 3000 if i % 2 else 40) + " " + edited(text, i, i % 3) + " " + prose(i + 1, 50)) for i, text in items[:30]]
    docs = documents.select("doc_id", "text", "matches").union(spark.createDataFrame([(*p, None) for p in planted], "doc_id bigint, text string, matches string"))
    table = spark.createDataFrame(items, "item_id bigint, text string")
    own = {i: shingles(t) for i, t in items if t}
    expected = set()
    for doc_id, text in [(i, t) for i, t, *_ in corpus] + planted:
        whole = shingles(text)
        expected |= {(doc_id, i, len(s & whole)) for i, s in own.items() if 100 * len(s & whole) >= 75 * len(s)}
    assert len(expected) > 15
    for options in ({}, {"block_chars": 1000}):
        found = find_items(docs, table, **options)
        assert found.columns == ["doc_id", "text", "matches", "matches_"]
        assert {(r.doc_id, m.item_id, m.shared) for r in found.collect() for m in r.matches_} == expected
    clean = drop_contaminated(docs, table)
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in docs.collect()} - {d for d, *_ in expected}
    assert drop_contaminated(docs, table.limit(0)).count() == docs.count()


def test_short_items_are_always_found(spark):
    """Items of one to seven words, each inside a longer text."""
    items = [(i, " ".join(f"item{i}x{k}" for k in range(1 + i % 7))) for i in range(140)]
    docs = [(i, f"{prose(i, 60 + i)} {text} {prose(i + 1, 60)}") for i, text in items] + [(500, "item6x0 item6x2 item6x1"), (501, "item1x0")]
    found = find_items(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {r.doc_id: [m.item_id for m in r.matches] for r in found.collect()} == {i: [i] for i, _ in items} | {500: [], 501: []}


def fill(sizes, weights, budget, epochs):
    """Clamp and share out again until nothing is above its limit."""
    clamped = {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in clamped}
        left = budget - sum(clamped.values())
        targets = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: epochs * sizes[s] for s in rest if targets[s] > epochs * sizes[s] + 1e-9}
        if not over:
            return clamped | targets
        clamped |= over


def test_mix_meets_its_targets(documents, corpus, nulls, nothing):
    rows = repetitions(documents).collect()
    words = {i: len((t or "").encode().split()) for i, t, *_ in corpus}
    sources = {i: s for i, _, _, s in corpus}
    sizes = {s: sum(words[i] for i in words if sources[i] == s) for s in set(sources.values())}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = fill(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 1.5 * sum(words.values()), 2)
    assert len(rows) == len(corpus)
    for r in rows:
        assert (r.size, r.source_size) == (words[r.doc_id], sizes[r.source])
        assert r.target == pytest.approx(targets[r.source]) and 0 <= r.copies <= 2
    for source, target in targets.items():
        taken = sum(r.size * r.copies for r in rows if r.source == source)
        largest = max(words[i] for i in words if sources[i] == source)
        assert abs(taken - target) <= largest
    copies = {r.doc_id: r.copies for r in repetitions(documents.repartition(2)).collect()}
    assert copies == {r.doc_id: r.copies for r in rows}
    mixed = mix_sources(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(copies.values())
    assert repetitions(nulls).count() == 4 and repetitions(nothing).count() == 0 and mix_sources(nothing).count() == 0


RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def test_longest_rule_wins(spark):
    urls = {
        "http://Example.com/en/x?a=1": ("example.com", "/en/x", "example.com/en/", "block"),
        "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://x.net/es/1#top": ("x.net", "/es/1", "net/es/", "block"),
        "http://example.com": ("example.com", "", None, None),
        "ftp://b.org?x=/y://z/": ("b.org", "", None, None),
        "no address": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    judged = judge_urls(pages, RULES)
    assert judged.columns == ["page_id", "url", "rule", "host", "path", "rule_", "verdict"]
    rows = {r.url: r for r in judged.collect()}
    for url, (host, path, rule, verdict) in urls.items():
        assert (rows[url].host, rows[url].path, rows[url].rule_) == (host, path, rule)
        assert rows[url].verdict == verdict if verdict else rows[url].verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_trees_learn_from_labelled_addresses(spark):
    """Held-out addresses made up here: blocked ones have long paths full of digits."""
    def url(i):
        bad = i % 3 == 0
        return f"http://site{i % 17}.org/{'9' * (i % 7 + 8) if bad else 'page'}/{i if bad else 'text'}", int(bad)

    labelled = spark.createDataFrame([url(i) for i in range(300)], "url string, blocked int")
    pages = spark.createDataFrame([url(i) for i in range(300, 500)], "url string, blocked int")
    rows = judge_urls(pages, [], labelled).collect()
    assert len(rows) == 200 and sum((r.verdict == "block") == bool(r.blocked) for r in rows) >= 190
    only = judge_urls(pages, [], labelled.where("blocked = 1")).select("verdict").distinct().collect()
    assert [r.verdict for r in only] == ["block"]


def test_copies_of_an_address_do_not_crowd_out_others(spark):
    """Addresses made up here: one is repeated more often than the trees take addresses."""
    def url(i):
        return f"http://page{i}.{'bad' if i % 2 else 'good'}.org/text", i % 2

    labelled = [url(i) for i in range(400)]
    most = spark.createDataFrame(labelled, "url string, blocked int")
    # The address with the least hash comes first, with all its copies.
    first = most.orderBy(F.xxhash64("url")).first()
    pages = spark.createDataFrame([url(i) for i in range(400, 500)], "url string, blocked int")
    rows = judge_urls(pages, [], most.union(spark.createDataFrame([tuple(first)] * 300, most.schema)), max_labelled=200).collect()
    assert all((r.verdict == "block") == bool(r.blocked) for r in rows)
