"""Counts behind the quality rules against plain Python, and what the cutoffs guarantee."""

import math
import re

import pytest

from loanstar.llm.quality_rules import LEVELS, at_most, judge_documents
from tests.llm.conftest import prose


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts(documents, corpus):
    labels = documents.selectExpr("doc_id", "1 AS quality").limit(0)
    judged = judge_documents(documents, labels)
    assert judged.columns == [*documents.columns, "measures", "kept_"]
    short = {i: t for i, t, *_ in corpus if len(t or "") < 20_000}
    rows = {r.doc_id: r for r in judged.collect()}
    assert len(rows) == len(corpus)
    for i, text in short.items():
        expected = counts(text)
        assert tuple(rows[i].measures)[:5] == expected
        failed = expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        assert (rows[i].measures.base_failed, rows[i].kept_) == (failed, not failed)


@pytest.mark.parametrize("k, n, share", [(0, 10, 0.3), (3, 50, 0.05), (12, 200, 0.1), (50, 50, 0.5)])
def test_binomial_tail_is_exact(k, n, share):
    exact = sum(math.comb(n, i) * share**i * (1 - share) ** (n - i) for i in range(k + 1))
    assert at_most(k, n, share) == pytest.approx(exact, rel=1e-9)


def test_cutoffs_need_proof(spark):
    """Junk goes only where enough good documents show that good ones would stay."""
    good = [(i, prose(i, 60), "en") for i in range(300)] + [(1000 + i, prose(i, 60), "fr") for i in range(20)]
    junk = [(2000 + i, " ".join(w + "###" for w in prose(i, 60).split()), lang) for i, lang in enumerate(["en", "fr"])]
    docs = spark.createDataFrame(good + junk, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i, *_ in good] + [(None, None)], "doc_id bigint, quality int")
    dropped = [r.doc_id for r in judge_documents(docs, labels).where("NOT kept").collect()]
    assert dropped == [2000]


def test_a_level_that_costs_good_documents_is_not_used(spark):
    """A tenth of the good texts are full of symbols, so no level that rejects those is proven."""
    texts = [prose(i, 60) if i % 10 else " ".join(w + "##" for w in prose(i, 60).split()) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    labels = docs.selectExpr("doc_id", "1 AS quality")
    judged = judge_documents(docs, labels)
    assert judged.where("NOT kept").count() == 0 and judged.where(f"measures.reject_level < {LEVELS}").count() == 40


def test_nulls_and_no_rows(nulls, nothing, documents):
    labels = documents.selectExpr("doc_id", "1 AS quality")
    assert judge_documents(nulls, labels).count() == 4
    assert judge_documents(nothing, labels).count() == 0
