"""Byte-pair encoding equals the tokenizers library, and decoding brings its text back."""

import hashlib
import json
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanstar.llm.pair_merging import PairMerger, decode_tokens, encode_texts
from loanstar.llm.queries import token_round_trip
from loanstar.llm.tokenizer import read_description

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Made up: control strings inside words, repeated symbols, contractions, letters that change when normalized.
TRICKY = ["a<|endoftext|>b <|startoftext|><|endoftext|> c<|end", "aaaaaaaaaaa aaaa hahahahaha", "don't I'LL we've ŉ ﬁ ß ẞ Å Å 12½٣"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


def test_equals_the_library(spark, documents, corpus, tokenizer):
    extra = spark.createDataFrame([(-i, text) for i, text in enumerate(TRICKY, 1)], "doc_id bigint, text string")
    docs = documents.select("doc_id", "text").union(extra)
    description = read_description(VOCABULARY)
    rows = decode_tokens(encode_texts(docs, description), "token_ids", description).collect()
    assert len(rows) == len(corpus) + len(TRICKY)
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_forgotten_words_change_nothing(corpus):
    texts = pa.array([text for _, text, *_ in corpus])
    long, short = PairMerger(read_description(VOCABULARY)), PairMerger(read_description(VOCABULARY), remembered=50)
    for start in (0, 30, 60):
        for a, b in zip(long.encode(texts[start : start + 30]), short.encode(texts[start : start + 30])):
            assert np.array_equal(a, b)


def test_a_new_pair_of_lower_rank_goes_first():
    # A made-up vocabulary in which merging "b" and "c" creates the pair that ranks first.
    letters = ["a", "b", "c", "bc", "abc", "bca"]
    merges = ["a bc", "b c", "bc a"]
    model = {"type": "BPE", "vocab": {t: i for i, t in enumerate(letters)}, "merges": merges, "dropout": None, "unk_token": None,
             "continuing_subword_prefix": None, "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False, "ignore_merges": False}
    own = {"version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "post_processor": None, "decoder": None, "model": model,
           "normalizer": {"type": "NFC"}, "pre_tokenizer": {"type": "WhitespaceSplit"}}
    text = "abca bcabca abcabcbca bcbcbcaabc"
    ids, _ = PairMerger(json.dumps(own)).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_str(json.dumps(own)).encode(text).ids


def test_clashing_names_nulls_and_nothing(documents, nulls, nothing):
    description = read_description(VOCABULARY)
    clash = encode_texts(documents.withColumnRenamed("kept", "token_ids"), description)
    assert clash.columns[-1] == "token_ids_" and clash.where("token_ids = 'clash'").count() == documents.count()
    assert sorted(len(r.token_ids) for r in encode_texts(nulls, description).collect()) == [0, 0, 6, 6]
    assert encode_texts(nothing, description).count() == 0


def test_checksums_of_a_table(spark, documents, corpus, tokenizer, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    expected = {}
    for doc_id, text, *_ in corpus:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[doc_id] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    found = token_round_trip(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in found} == expected
