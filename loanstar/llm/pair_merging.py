"""Byte-pair encoding of whole corpora through an index of pair occurrences.

A task gathers the words that it has not met before and lays their symbols in one
row. An index maps each pair of neighbours that the vocabulary can merge to all
its places in that row. The pairs' ranks are then applied in ascending order, each
at all its places, and every merge enters the pairs that it creates. A word that
occurs a million times is merged once.

The vocabulary comes from a file of the tokenizers library, whose normalizer and
pre-tokenizer cut words into pieces; merging is done here. Results equal that
library's for tokenizers that drop white space, as texts are handled word by word.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.llm.frames import free_name, send_short_batches
from loanstar.llm.tokenizer import load_tokenizer
from loanstar.llm.words import in_slices, split_words

_SHIFT = 32


class PairMerger:
    """Encodes texts with the merges of a vocabulary.

    `description` is the text of a tokenizer's file. The ids of up to `remembered`
    words are kept between calls; beyond that they are forgotten, which costs time
    but changes nothing.
    """

    def __init__(self, description: str, remembered: int = 1_500_000):
        self.tokenizer = load_tokenizer(description)
        model, special = json.loads(description)["model"], json.loads(description)["added_tokens"]
        if model["type"] != "BPE" or model["continuing_subword_prefix"] or model["ignore_merges"] or model["dropout"]:
            raise ValueError("this needs a plain byte-pair vocabulary")
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in special):
            raise ValueError("control strings must match as they are")
        self.ids, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in special}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.control = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]
        self.ranks = {a << _SHIFT | b: rank for rank, (a, b, _) in enumerate(self.merges)}
        self.gap = self.tokenizer.get_vocab_size()
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.pieces = {text: np.array([i], "<u4").tobytes() for text, i in self.special.items()}

    def _cut(self, word: str, normal: str | None = None) -> list[str]:
        """Pieces that merges stay within; a control string is one of its own. `normal` is the normalized word, if known."""
        if normal is not None and not self.control.search(word):
            # Plain letters are one piece, whatever else the pre-tokenizer does.
            plain = normal.isascii() and normal.isalpha()
            return [normal] if plain else [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        pieces, start = [], 0
        for found in [*self.control.finditer(word), None]:
            text = self.tokenizer.normalizer.normalize_str(word[start : found.start() if found else None])
            pieces += [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if found:
                pieces.append(found.group())
                start = found.end()
        return pieces

    def merge(self, symbols: list[int]) -> np.ndarray:
        """Apply all merges to a row of symbols; places that were merged away hold -1."""
        row = np.array([self.gap, *symbols, self.gap], np.int64)
        codes, places = np.unique((row[:-1] << _SHIFT) | row[1:], return_inverse=True)
        order = np.argsort(places, kind="stable")
        bounds = np.searchsorted(places[order], np.arange(len(codes) + 1))
        index = {}
        for i, rank in enumerate(map(self.ranks.get, codes.tolist())):
            if rank is not None:
                index[rank] = order[bounds[i] : bounds[i + 1]].tolist()
        active, row = sorted(index), row.tolist()
        after, before = list(range(1, len(row) + 1)), list(range(-1, len(row) - 1))
        while active:
            rank = heappop(active)
            (left, right, merged), found = self.merges[rank], sorted(index.pop(rank))
            for done, i in enumerate(found, 1):
                j = after[i]
                if row[i] != left or row[j] != right:
                    continue  # a merge before this one took part of the pair
                h, k = before[i], after[j]
                row[i], row[j], after[i], before[k] = merged, -1, k, i
                for place, pair in ((h, row[h] << _SHIFT | merged), (i, merged << _SHIFT | row[k])):
                    new = self.ranks.get(pair)
                    if new in index:
                        index[new].append(place)
                    elif new is not None:
                        index[new] = [place]
                        heappush(active, new)
                if active and active[0] < rank and done < len(found):
                    # A pair that ranks before this one has come up, so it goes first.
                    index[rank] = index.get(rank, []) + found[done:]
                    heappush(active, rank)
                    break
        return np.array(row[1:-1], np.int64)

    def _learn_pieces(self, pieces: list[str]) -> None:
        """Merge the characters of new pieces, the last one with the mark of a word's end."""
        ids, row, ends = self.ids, [], []
        for piece in pieces:
            row += [ids[c] for c in piece[:-1]]
            row += (ids[piece[-1] + self.suffix], self.gap)
            ends.append(len(row))
        merged = self.merge(row)
        kept = (merged >= 0) & (merged != self.gap)
        data, stops = merged[kept].astype("<u4").tobytes(), 4 * np.concatenate([[0], np.cumsum(kept)])[ends]
        start = 0
        for piece, stop in zip(pieces, stops.tolist()):
            self.pieces[piece] = data[start:stop]
            start = stop

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before and keep their ids."""
        normal = self.tokenizer.normalizer.normalize_str(" ".join(words)).split(" ")
        if len(normal) != len(words):
            normal = [None] * len(words)
        cut = list(map(self._cut, words, normal))
        new = {piece for pieces in cut for piece in pieces if piece not in self.pieces}
        self._learn_pieces(sorted(new))
        for word, pieces in zip(words, cut):
            self.known[word] = self.pieces[pieces[0]] if len(pieces) == 1 else b"".join([self.pieces[p] for p in pieces])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and the bounds of each text's."""
        words = split_words(texts, lower=False)
        vocabulary = words.vocabulary.to_pylist()
        if len(self.known) + len(vocabulary) > self.remembered:
            self._forget()
        new = [w for w in vocabulary if w not in self.known]
        if new:
            self._learn(new)
        own = [self.known[w] for w in vocabulary]
        lengths = np.fromiter(map(len, own), np.int64, len(own)) // 4
        flat, first = np.frombuffer(b"".join(own), "<u4"), np.cumsum(lengths) - lengths
        sizes = lengths[words.codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(ends[-1]) + np.repeat(first[words.codes] - ends[:-1], sizes)
        return flat[places], ends[words.bounds]


class TokenTexts:
    """Turns token ids back into text, for vocabularies without a decoder of their own: tokens joined by spaces."""

    def __init__(self, description: str):
        if json.loads(description)["decoder"]:
            raise ValueError("this vocabulary has rules of its own for decoding")
        tokens = load_tokenizer(description).get_vocab()
        texts = [None] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            texts[i] = token
        self.texts = pa.array(texts, pa.string())

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The text of each range of ids."""
        tokens = self.texts.take(pa.array(ids.astype(np.int64)))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), tokens), " ")


@lru_cache(maxsize=1)
def _coders(description: str) -> tuple[PairMerger, TokenTexts]:
    """One pair for a process, so that later tasks find the words that earlier ones met."""
    return PairMerger(description), TokenTexts(description)


def encode_texts(docs: DataFrame, description: str) -> DataFrame:
    """`docs` with a column token_ids, the ids of each whole text.

    A null or empty text has no ids. Repeated rows stay, and a column already
    named token_ids is kept: the new one, always the last, then ends in underscores.
    """
    send_short_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(description)

    @in_slices
    def encoded(texts: pa.Array) -> pa.Array:
        ids, bounds = _coders(sent.value)[0].encode(texts)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))

    return docs.withColumn(free_name(docs, "token_ids"), F.arrow_udf(encoded, "array<int>")("text"))


def decoded_texts(lists: pa.Array, description: str) -> pa.Array:
    """The text that each list of ids stands for; null and empty lists give an empty text."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    ids, texts = lists.flatten().to_numpy(zero_copy_only=False), _coders(description)[1]
    # A million tokens at a time: their texts take many times the space of the ids.
    cuts = [0, *(np.flatnonzero(np.diff(bounds[1:] // 1_000_000)) + 1).tolist(), len(lists)]
    return pa.concat_arrays([texts.decode(ids[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]) for a, b in zip(cuts[:-1], cuts[1:])])


def decode_tokens(docs: DataFrame, ids: str, description: str) -> DataFrame:
    """`docs` with a last column decoded, the text that the ids in column `ids` stand for; no ids give an empty text."""
    send_short_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(description)

    def decoded(lists: pa.Array) -> pa.Array:
        return decoded_texts(lists, sent.value)

    return docs.withColumn(free_name(docs, "decoded"), F.arrow_udf(decoded, "string")(ids))
