"""Learned models: exact parts against plain Python, the rest by held-out accuracy. And chat formatting."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanstar.llm.chat_format import chat_tokenizer, format_conversations, loss_text, read_turns
from loanstar.llm.co_training import keep_good, score_quality
from loanstar.llm.pitman_yor import score_texts, seat
from loanstar.llm.tokenizer import read_description
from tests.llm.conftest import ODD_TEXTS, prose


def test_counts_and_base_scores(documents, corpus):
    held = F.col("doc_id") % 10 == 0
    rows = {r.doc_id: r for r in score_texts(documents, held, block_bytes=20_000).collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) + ["\n"] for i, t, *_ in corpus}
    counts = Counter(w for i, own in tokens.items() if i % 10 for w in own)
    total, known = sum(counts.values()), len(counts)
    assert len(rows) == len(corpus)
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (known + 1))) for w in own)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 10 == 0, len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0


def test_context_helps_on_held_out_texts(spark):
    """Word endings predict the next word's ending in these made-up texts, which single words can't show."""
    rng = random.Random(3)
    def text():
        words, kind = [], 0
        for _ in range(80):
            kind = (kind + 1) % 4
            words.append(f"{rng.choice('abcdefgh')}{rng.choice('stuvw')}{'klmn'[kind]}o")
        return " ".join(words)

    docs = spark.createDataFrame([(i, text()) for i in range(200)], "doc_id bigint, text string")
    rows = score_texts(docs, F.col("doc_id") % 5 == 0).where("held_out").collect()
    per_token = lambda c: sum(r[c] for r in rows) / sum(r.n_tokens for r in rows)
    assert per_token("score") > per_token("base_score") + 0.4


def test_the_word_before_predicts_the_next(spark):
    """In these made-up texts each word has two followers, and all words end alike."""
    rng = random.Random(4)
    def text():
        at, words = rng.randrange(100), []
        for _ in range(80):
            at = (7 * at + rng.choice([1, 2])) % 100
            words.append(f"{at}same")
        return " ".join(words)

    docs = spark.createDataFrame([(i, text()) for i in range(200)], "doc_id bigint, text string")
    for options in ({}, {"block_bytes": 20_000, "bucket_tokens": 1000}):
        rows = score_texts(docs, F.col("doc_id") % 5 == 0, **options).where("held_out").collect()
        per_token = lambda c: sum(r[c] for r in rows) / sum(r.n_tokens for r in rows)
        assert len(rows) == 40 and per_token("score") > per_token("base_score") + 1.2


@pytest.mark.parametrize("bucket_tokens", [2 << 20, 5])
def test_probabilities_sum_to_one(spark, bucket_tokens):
    """All words that could follow the first, one unknown and the end are scored as texts of their own."""
    train = [(i, "b a b c a") for i in range(1, 4)]
    firsts = [(10 + i, w) for i, w in enumerate(["a", "b", "c", "new", ""])]
    docs = spark.createDataFrame(train + firsts, "doc_id bigint, text string")
    rows = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") >= 10, bucket_tokens=bucket_tokens).collect()}
    after = spark.createDataFrame(train + [(20, "b a b c a")], "doc_id bigint, text string")
    assert all(s < 0 for s in rows.values()) and sum(10**s for s in rows.values()) <= 1 + 1e-6
    assert score_texts(after, F.lit(None).cast("boolean")).where("held_out").count() == 0


def test_seating_keeps_within_bounds():
    parties = np.array([0, 1, 2, 5, 1000, 10**6])
    tables, weight = seat(parties, np.full(6, 0.5), 0.5, np.random.default_rng(0))
    assert (tables <= parties).all() and (tables[1:] >= 1).all() and np.isfinite(weight).all()


def test_language_model_on_nulls_and_nothing(nulls, nothing):
    assert score_texts(nulls, F.lit(False)).count() == 4
    assert score_texts(nothing, F.lit(False)).count() == 0


def test_quality_on_documents_never_labelled(spark, nothing):
    """Junk is upper-case words with marks; only half of the documents have labels."""
    def row(i):
        text = prose(i, 40 + i % 50)
        return i, text if i % 4 else "!! ".join(text.upper().split()), "en", f"s{i % 3}"

    docs = spark.createDataFrame([row(i) for i in range(600)], "doc_id bigint, text string, lang string, source string")
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 4 > 0) AS quality")
    rows = score_quality(docs, labels).collect()
    assert len(rows) == 600 and all(r.kept == (r.doc_id % 4 > 0) for r in rows)
    assert {r.doc_id % 4 for r in keep_good(docs, labels).collect()} == {1, 2, 3}
    assert all(r.score == 1 for r in score_quality(docs.limit(5), labels.limit(0)).collect())
    assert score_quality(nothing, labels).count() == 0


def test_all_unlabelled_documents_teach(spark):
    """Made-up texts: two documents share words that no other has, and only their source tells what these are worth."""
    def row(i):
        good = i // 2 % 2
        words = [f"{'fair' if good else 'poor'}{k}" for k in range(12)] if i < 400 else [f"w{i // 2:05}{k:02}" for k in range(12)]
        return i, " ".join(words), "en", "ab"[good]

    docs = spark.createDataFrame([row(i) for i in range(10_000)], "doc_id bigint, text string, lang string, source string")
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "int(source = 'b') AS quality")
    rows = score_quality(docs, labels).where("doc_id >= 400").collect()
    assert sum((r.text_score > 0.5) == (r.doc_id // 2 % 2 == 1) for r in rows) > 0.98 * len(rows)


def test_quality_of_odd_rows(documents, nulls):
    labels = documents.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    assert score_quality(documents, labels).where("score BETWEEN 0 AND 1").count() == documents.count()
    assert score_quality(nulls, labels).count() == 4


def test_chat_round_trip(spark):
    """Turns are odd texts, some of which hold the format's own marks."""
    rng = random.Random(1)
    rows = [
        (c, t, rng.choice(["user", "assistant", "system", None]), rng.choice(ODD_TEXTS) if t else (rng.choice(ODD_TEXTS) or "") + "<")
        for c in [None, *range(80)] for t in range(rng.randint(1, 6))
    ]
    description = read_description(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), description)
    tokenizer = chat_tokenizer(description)
    seen = found.collect()
    assert len(seen) == 81
    for r in seen:
        turns = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert tokenizer.decode(r.token_ids, skip_special_tokens=False) == r.formatted and read_turns(r.formatted) == turns
        assert loss_text(r.token_ids, r.loss_mask, tokenizer) == "".join(text for role, text in turns if role == "assistant")
    assert format_conversations(found.selectExpr("conv_id", "1L AS turn", "'user' AS role", "formatted AS text").limit(0), description).count() == 0
