"""Tokenized corpora: one long array of token ids, with document bounds beside it.

Documents are put in ascending order of id, encoded, and written as segments. A
segment is a block of bytes of its own:

    4 bytes "TOK1", width of an id in bytes (2 or 4), 3 unused bytes,
    documents with a null id (64 bits), number of ids (64 bits),
    the other documents' ids in Elias-Fano coding,
    the offset at which each document ends, in Elias-Fano coding,
    the token ids, little endian, without gaps.

Segments are rows of a Parquet table (part, number, before, n_tokens, content),
which Spark commits as a whole and reads from any store. `before` counts the
part's tokens ahead of the segment.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstar.llm import elias_fano
from loanstar.llm.tokenizer import load_tokenizer
from loanstar.llm.words import split_words

_HEADER = struct.Struct("<4sB3xqq")
_SEGMENTS = "part int, number int, before bigint, n_tokens bigint, content binary"


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    This equals encoding whole texts for a tokenizer that drops white space and
    never joins characters across it. The memory is cleared when it holds
    `remembered` words, which costs time but changes nothing.
    """

    def __init__(self, description: str, remembered: int = 1_500_000):
        self.tokenizer = load_tokenizer(description)
        self.remembered = remembered
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = None
        if suffix:
            self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.used = np.zeros(1 << 16, self.dtype), 0
        self.first, self.lengths = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, and how many each has.

        A word of letters alone is one piece, and its last id is one that ends a
        word. So such words are encoded as one text, which takes half the time,
        and told apart by those ids.
        """
        if self.ends_word is not None and all(map(str.isalpha, words)):
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.dtype)
            last = np.flatnonzero(self.ends_word[ids])
            if len(last) == len(words):
                return ids, np.diff(last, prepend=-1)
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in encoded for i in ids], self.dtype), np.array([len(ids) for ids in encoded], np.int64)

    def _learn(self, words: list[str]) -> None:
        """Append the ids of words not yet known."""
        words = sorted(words, key=str.isalpha)
        for start in range(0, len(words), 1000):
            chunk = words[start : start + 1000]
            ids, lengths = self._encode_words(chunk)
            n = len(self.known)
            if self.used + len(ids) > len(self.flat):
                self.flat = np.concatenate([self.flat, np.zeros(len(self.flat) + len(ids), self.dtype)])
            if n + len(chunk) > len(self.first):
                more = np.zeros(len(self.first) + len(chunk), np.int64)
                self.first, self.lengths = np.concatenate([self.first, more]), np.concatenate([self.lengths, more])
            self.flat[self.used : self.used + len(ids)] = ids
            self.lengths[n : n + len(chunk)] = lengths
            self.first[n : n + len(chunk)] = self.used + np.cumsum(lengths) - lengths
            self.known.update(zip(chunk, range(n, n + len(chunk))))
            self.used += len(ids)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text followed by `end_id`, and where each text ends."""
        words = split_words(texts, lower=False)
        vocabulary = words.vocabulary.to_pylist()
        if len(self.known) + len(vocabulary) > self.remembered:
            self._forget()
        self._learn([w for w in vocabulary if w not in self.known])
        own = np.fromiter(map(self.known.__getitem__, vocabulary), np.int64, len(vocabulary))
        sizes = self.lengths[own][words.codes]
        before = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(before[-1]) + np.repeat(self.first[own][words.codes] - before[:-1], sizes)
        edges = before[words.bounds[1:]]
        return np.insert(self.flat[places], edges, end_id), edges + np.arange(1, len(edges) + 1)


@lru_cache(maxsize=1)
def _encoder(description: str) -> WordEncoder:
    """One encoder for a process, so that later tasks find the words that earlier ones met."""
    return WordEncoder(description)


def pack_segment(doc_ids: np.ndarray, n_null: int, ends: np.ndarray, tokens: np.ndarray) -> bytes:
    header = _HEADER.pack(b"TOK1", tokens.dtype.itemsize, n_null, len(tokens))
    return header + elias_fano.encode(doc_ids) + elias_fano.encode(ends) + tokens.astype(tokens.dtype.newbyteorder("<")).tobytes()


class Segment:
    """Reads a segment; documents are numbered from 0, those with a null id first."""

    def __init__(self, content: bytes):
        mark, width, self.n_null, self.n_tokens = _HEADER.unpack_from(content)
        if mark != b"TOK1":
            raise ValueError("not a token segment")
        self.doc_ids = elias_fano.EliasFano(content, _HEADER.size)
        self.ends = elias_fano.EliasFano(content, self.doc_ids.end)
        self.tokens = np.frombuffer(content, f"<u{width}", self.n_tokens, self.ends.end)

    def __len__(self) -> int:
        return len(self.ends)

    def document(self, i: int) -> np.ndarray:
        """Token ids of document i."""
        return self.tokens[self.ends.select(i - 1) if i else 0 : self.ends.select(i)]


def write_token_files(
    docs: DataFrame, path: str, description: str, end_id: int, segment_texts: int = 2000, parts: int | None = None
) -> None:
    """Encode `docs` (doc_id, text) and write the segments below `path`.

    A null text has the end id only; documents with a null id come first, and
    rows that repeat an id follow each other. Other columns are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranged = rows.repartitionByRange(parts, "doc_id") if parts else rows.repartitionByRange("doc_id")
    ordered = ranged.sortWithinPartitions("doc_id", "text")
    sent = docs.sparkSession.sparkContext.broadcast(description)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, before = _encoder(sent.value), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for start in range(0, len(batch), segment_texts):
                own = batch.slice(start, segment_texts)
                tokens, ends = encoder.encode(own.column(1), end_id)
                ids = own.column(0)
                content = pack_segment(ids.drop_null().to_numpy(), ids.null_count, ends, tokens)
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "before": [before], "n_tokens": [len(tokens)], "content": pa.array([content], pa.binary())}
                )
                number, before = number + 1, before + len(tokens)

    ordered.mapInArrow(segments, _SEGMENTS).write.parquet(path)


def read_token_files(spark, path: str) -> DataFrame:
    """A row for each document: doc_id, start, n_tokens, ids_crc32.

    start counts the tokens of all documents before it; the checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(_SEGMENTS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part written, so its size is bounded by the number of write tasks.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")
    )
    located = segments.join(F.broadcast(parts), "part").select((F.col("part_start") + F.col("before")).alias("start"), "content")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                segment = Segment(content.as_py())
                ends = segment.ends.all()
                starts = np.concatenate([[0], ends[:-1]])
                tokens = segment.tokens.astype("<u4")
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                ids = pa.concat_arrays([pa.nulls(segment.n_null, pa.int64()), pa.array(segment.doc_ids.all())])
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": ids, "start": starts + start, "n_tokens": ends - starts, "ids_crc32": pa.array(sums, pa.int64())}
                )

    return located.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
