"""Near duplicates, against comparing every pair."""

import re

import numpy as np
import pyarrow as pa

from loanstar.llm.connected import connected_components
from loanstar.llm.near_duplicates import drop_near_duplicates, near_duplicates, true_links
from loanstar.llm.words import shingle_sets, split_words


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def components(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = least
    return group


def brute_force(rows):
    sets = {i: shingles(t) for i, t, *_ in rows}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in components(ids, links).items()}


def test_equals_all_pairs(documents, corpus):
    expected = brute_force(corpus)
    for options in ({}, {"block_docs": 5}):
        rows = near_duplicates(documents, **options).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
        assert len(rows) == len(expected) and all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_shingle_sets_are_those_of_tuples(corpus):
    texts = [t for _, t, *_ in corpus]
    assert [len(s) for s in shingle_sets(split_words(pa.array(texts)))] == [len(shingles(t)) for t in texts]


def test_drops_all_but_one_of_a_group(documents, corpus, nulls, nothing):
    kept = drop_near_duplicates(documents)
    assert kept.schema.names == documents.schema.names
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in brute_force(corpus).values()})
    assert sorted((r.doc_id for r in drop_near_duplicates(nulls).collect()), key=str) == [1, None, None]
    assert near_duplicates(nothing).count() == 0


def test_links_across_sides_only():
    sets = [np.arange(100, dtype=np.uint64) * np.uint64(2**50)] * 4
    assert len(true_links(np.arange(4), sets, np.zeros(4, int), 75)) == 3
    assert all((a < 2) != (b < 2) for a, b in true_links(np.arange(4), sets, np.array([0, 0, 1, 1]), 75))


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == components({n for link in links for n in link}, links)
