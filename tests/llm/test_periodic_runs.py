"""Runs of repeated text against a search through all periods."""

import hashlib
import random
import re

import numpy as np
import pytest

from loanstar.llm.periodic_runs import SuffixTree, find_runs, runs_of
from loanstar.llm.queries import periodic_text
from tests.llm.conftest import prose


def all_runs(words, min_words=6, min_repeats=4):
    """Runs by their definition, trying every period."""
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i + period - start
                own = words[start : start + length]
                primitive = all(own[:-q] != own[q:] for q in range(1, period))
                if length >= max(min_words, min_repeats * period) and primitive:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_text(rng, symbols):
    text = [rng.randrange(symbols) for _ in range(rng.randrange(1, 40))]
    root = [rng.randrange(symbols) for _ in range(rng.randrange(1, 7))]
    at = rng.randrange(len(text))
    return text[:at] + root * rng.randrange(1, 8) + text[at:]


def test_leaves_of_the_tree_are_in_suffix_order():
    rng = random.Random(0)
    for _ in range(200):
        text = random_text(rng, 3)
        order, shared = SuffixTree(text).tour()
        suffixes = sorted(range(len(text) + 1), key=lambda i: text[i:])
        assert order.tolist() == suffixes
        for a, b, depth in zip(suffixes, suffixes[1:], shared[1:].tolist()):
            common = next((k for k, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), len(text) - max(a, b))
            assert depth == common


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (9, 3)])
def test_runs_by_definition(limits):
    rng = random.Random(1)
    for _ in range(400):
        text = random_text(rng, rng.choice([1, 2, 3, 9]))
        assert list(map(tuple, runs_of(np.array(text), *limits).tolist())) == all_runs(text, *limits)


#: Made-up texts that repeat themselves: within lines, at the edges, in nested and overlapping runs.
REPEATING = [
    "ha " * 6, "ha " * 5, "a b c d " * 4 + "a", "x " + "a b c d " * 4, ("ho ho ho ho ho ho hum " * 5).strip(), "No no no no no no NO",
    "a b a b a b a b a c a c a c a c", prose(3, 900) + " again and again " * 50 + prose(4, 900), prose(5, 300) * 3, (prose(6, 300) + " ") * 5,
]


def test_documents(spark, documents):
    docs = documents.select("doc_id", "text", "kept").union(spark.createDataFrame([(-1 - i, t, "") for i, t in enumerate(REPEATING)], "doc_id bigint, text string, kept string"))
    rows, digests = find_runs(docs).collect(), {r.doc_id: r for r in periodic_text(docs).collect()}
    assert len(rows) == docs.count() and sum(bool(r.repeats.runs) for r in rows) >= 8
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = all_runs(words) if len(words) < 4000 else []
        assert list(map(tuple, row.repeats.runs)) == runs
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in again)
        assert row.repeats.collapsed == left
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        lines = "".join("%d,%d,%d\n" % run for run in runs)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        exponent = 1000 * top[1] // top[2] if runs else None
        assert tuple(digests[row.doc_id])[1:] == (len(runs), *top, exponent, sha(lines), sha(left))


def test_clashing_names_nulls_and_nothing(documents, nulls, nothing):
    clash = find_runs(documents.withColumnRenamed("kept", "repeats"))
    assert clash.columns[-1] == "repeats_" and clash.where("repeats = 'clash'").count() == documents.count()
    assert sorted((len(r.repeats.runs), r.repeats.collapsed) for r in find_runs(nulls).collect()) == [(0, "")] * 2 + [(0, "a b c d e f")] * 2
    assert find_runs(nothing).count() == 0
    with pytest.raises(ValueError):
        find_runs(documents, min_repeats=1)
