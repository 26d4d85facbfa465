"""Token files and shards: round trips, and the promises on order and place."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanstar.llm.elias_fano import EliasFano, encode
from loanstar.llm.sharding import shard_of, shuffle_into_shards, write_shards
from loanstar.llm.token_files import Segment, read_token_files, write_token_files
from loanstar.llm.tokenizer import read_description

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("top", [0, 3, 1000, 2**40, 2**62])
def test_elias_fano_returns_every_value(top):
    for n in (0, 1, 2, 700, 2000):
        values = np.sort(np.random.default_rng(n).integers(-9, top + 1, n))
        data = b"head" + encode(values) + b"tail"
        read = EliasFano(data, 4)
        assert read.end == len(data) - 4 and read.all().tolist() == values.tolist()
        assert [read.select(i) for i in range(0, n, 13)] == values[::13].tolist()
    assert len(encode(np.arange(10_000) * 3000)) < 10_000 * 14 / 8 + 100
    with pytest.raises(IndexError):
        EliasFano(encode(np.arange(3))).select(3)


def test_tokens_equal_encoding_whole_texts(spark, documents, corpus, tmp_path):
    path = f"file://{tmp_path}/tokens"
    write_token_files(documents, path, read_description(VOCABULARY), end_id=1, segment_texts=20, parts=4)
    tokenizer, start, expected = Tokenizer.from_file(VOCABULARY), 0, []
    for doc_id, text in sorted((i, t) for i, t, *_ in corpus):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, path).collect())) == expected
    content = spark.read.parquet(path).orderBy("part", "number").first().content
    segment = Segment(bytes(content))
    assert [zlib.crc32(segment.document(i).astype("<u4")) for i in range(len(segment))] == [x[3] for x in expected[: len(segment)]]


def test_tokens_of_nulls_and_nothing(spark, nulls, nothing, tmp_path):
    for name, docs, ids in (("nulls", nulls, [None, None, 1, 1]), ("nothing", nothing, [])):
        path = f"file://{tmp_path}/{name}"
        write_token_files(docs, path, read_description(VOCABULARY), end_id=1)
        rows = read_token_files(spark, path).orderBy("start").collect()
        assert [r.doc_id for r in rows] == ids and [r.start for r in rows][:3] == list(range(len(ids)))[:3]


def test_shards_hold_every_row_once(spark, documents, nulls, nothing, tmp_path):
    written = write_shards(documents, f"file://{tmp_path}/shards", 4, bucket_bytes=5000)
    assert sorted(map(str, written.select(documents.columns).collect())) == sorted(map(str, documents.collect()))
    rows = written.collect()
    for shard in range(4):
        slots = [r.slot for r in rows if r.shard == shard]
        assert sorted(slots) == list(range(len(slots)))
    again = shuffle_into_shards(documents.repartition(3), 4, bucket_bytes=5000).collect()
    place = lambda rows: {r.doc_id: (r.shard, r.slot) for r in rows}
    assert place(again) == place(rows)
    other = shuffle_into_shards(documents, 4, bucket_bytes=5000, seed=1).collect()
    assert place(other) != place(rows)
    assert shuffle_into_shards(nulls, 4).count() == 4 and shuffle_into_shards(nothing, 4).count() == 0


def test_a_further_shard_only_takes(spark):
    ids = spark.range(4000)
    moved = ids.select(shard_of(ids.id, 8).alias("a"), shard_of(ids.id, 9).alias("b")).collect()
    assert all(r.b in (r.a, 8) for r in moved)
    assert 300 < sum(r.b == 8 for r in moved) < 600
    assert all(380 < sum(r.a == k for r in moved) < 620 for k in range(8))
