"""A hierarchical Pitman-Yor language model, trained and applied in Spark.

Words are dishes. The word before a token decides in which restaurant it is
served; the first word of a text has the end of a text before it. For each table
they open, these restaurants send a customer to one of 256 shared by all words
with a like ending, which helps after words that are rare. Those send customers
to a parent in the same way, and the parent falls back on equal chances for all
known words and one unknown. Restaurants with long tails keep many tables,
which is what discounts counts and smooths the model.

Seating is sampled by Gibbs sweeps. A sweep seats all customers of a dish in a
restaurant anew, given all else, and accepts the new seating by the ratio of
its weights (Metropolis within Gibbs). Large parties are seated in groups that
grow with the party, so a sweep over a count c takes about log c steps.
Probabilities of the shared restaurants come from seatings averaged over sweeps. Given
those, the words' own restaurants are sampled again, and the chances that they give a
word are averaged over the samples.

How the work is spread: documents are packed into blocks with a vocabulary
each. Blocks send their counts of word pairs to context buckets by the hash of the
first word; a first word with more than a bucket's share is dealt over several by
the second. A context bucket seats its pairs, taking the chance of a word from all
contexts it has, and sends the tables per word and ending to dish buckets by word
hash. These sample on their own, given the totals of all restaurants from the
round before, and answer the context buckets, which answer the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.llm.frames import send_short_batches, settings, stored_alone, stored_meanwhile
from loanstar.llm.words import hash_strings, split_words

CLASSES = 256
_FIRST = CLASSES - 1
_BLOCKS = (
    "block bigint, doc_ids array<bigint>, held array<boolean>, ends array<bigint>, hashes binary, classes binary, codes binary"
)
_PLACES = {"own": np.uint32, "parts": np.uint32, "draw": np.uint16}
_PLACED = "block bigint, doc_ids array<bigint>, held array<boolean>, ends array<bigint>, codes binary, own binary, parts binary, draw binary"
_PAIRS = "bucket bigint, block bigint, contexts binary, classes binary, followers binary, words binary, counts binary"
_CONTEXTS = (
    "bucket bigint, blocks array<bigint>, n_contexts array<int>, n_pairs array<int>, context_at binary, pair_at binary, "
    "hashes binary, classes binary, context binary, word binary, count binary, tables binary, sums array<double>, "
    "split_at array<int>, split array<struct<word: bigint, customers: double, tables: double>>"
)
_COUNTS = "bucket bigint, block bigint, hashes binary, pairs binary, contexts binary, counts binary"
_DISHES = (
    "bucket bigint, blocks array<bigint>, n_words array<int>, n_pairs array<int>, "
    "word_at binary, pair_at binary, dish binary, context binary, count binary"
)
_SEATED = "block bigint, bucket bigint, parents binary, pairs binary, totals array<double>"
_ANSWERS = "block bigint, bucket bigint, customers binary, logs binary"
_SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def _bytes(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, as all of them are stored and shuffled.

    All first bytes come before all second ones, and so on: the upper ones are much alike.
    """
    values = np.ascontiguousarray(values)
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 3)


def _numbers(data: bytes, kind) -> np.ndarray:
    plain, size = np.frombuffer(zstandard.decompress(data), np.uint8), np.dtype(kind).itemsize
    return np.ascontiguousarray(plain.reshape(size, len(plain) // size).T).view(kind).ravel()


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) * buckets >> 32


def _discount(once: float, twice: float) -> float:
    """The usual estimate, from how many parties have one and two customers."""
    return float(np.clip(once / max(once + 2 * twice, 1), 0.05, 0.95))


class Spread(NamedTuple):
    """Where word pairs go: `words` are the sorted hashes of first words dealt over several buckets, `parts` over how many."""

    buckets: int
    words: np.ndarray
    parts: np.ndarray

    def parts_of(self, contexts: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.ones(len(contexts), np.int64)
        at = np.minimum(np.searchsorted(self.words, contexts), len(self.words) - 1)
        return np.where(self.words[at] == contexts, self.parts[at], 1)


    def places(self, hashes: np.ndarray) -> dict[str, np.ndarray]:
        """What decides a pair's bucket: the first word's own bucket and parts, and the second word's draw among them."""
        own = _bucket_of(hashes, self.buckets).astype(np.uint32)
        return {"own": own, "parts": self.parts_of(hashes).astype(np.uint32), "draw": hashes.astype(np.uint16)}


class Totals(NamedTuple):
    """What a bucket has to know about all others."""

    tables: np.ndarray
    customers: np.ndarray
    parent_customers: float
    parent_tables: float
    words: float
    discount: float
    parent_discount: float

    @classmethod
    def read(cls, sums: np.ndarray) -> Totals:
        """From the sums over buckets."""
        rest = sums[2 * CLASSES :]
        return cls(sums[:CLASSES], sums[CLASSES : 2 * CLASSES], *rest[:3], _discount(*rest[3:5]), _discount(*rest[5:7]))


def pack_block(doc_ids: pa.Array, held: pa.Array, texts: pa.Array, block: int) -> pa.RecordBatch:
    """Texts as codes of a vocabulary that is sorted by hash; each text ends with an end token."""
    words = split_words(texts)
    vocabulary = pa.concat_arrays([words.vocabulary.cast(pa.large_string()), pa.array(["\n"], pa.large_string())])
    hashes = hash_strings(vocabulary)
    classes = hash_strings(pc.utf8_slice_codeunits(vocabulary, -2, None)) % np.uint64(_FIRST)
    classes[-1] = _FIRST
    order = np.argsort(hashes)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    codes = rank[np.insert(words.codes.astype(np.int64), words.bounds[1:], len(vocabulary) - 1)]
    ends = words.bounds[1:] + np.arange(1, len(words.bounds))
    listed = {"doc_ids": doc_ids, "held": held, "ends": pa.array(ends)}
    columns = {name: pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()), x) for name, x in listed.items()}
    blobs = {"hashes": hashes[order], "classes": classes[order].astype(np.uint8), "codes": codes}
    return pa.RecordBatch.from_pydict(
        {"block": [block]} | columns | {name: pa.array([_bytes(x)], pa.binary()) for name, x in blobs.items()}
    )


class Block:
    """A packed block: its tokens, and its distinct pairs of a word and the one before, in the order of their buckets."""

    def __init__(self, row: dict, places: dict[str, np.ndarray], buckets: int):
        self.codes, self.words = _numbers(row["codes"], np.int32), len(places["own"])
        self.ends = np.asarray(row["ends"], np.int64)
        self.held = np.asarray(row["held"], bool)
        # The last token is an end token, which is also what stands before the first.
        self.pair = np.roll(self.codes, 1).astype(np.int64) * self.words + self.codes
        keys = self.pair * 2 + np.repeat(self.held, np.diff(self.ends, prepend=0))
        keys.sort()
        first = np.flatnonzero(np.diff(keys >> 1, prepend=-1))
        self.pairs = keys[first] >> 1
        self.counts = np.add.reduceat(1 - (keys & 1), first) if len(first) else np.zeros(0, np.int64)
        context, word = np.divmod(self.pairs, max(self.words, 1))
        bucket = (places["own"][context].astype(np.int64) + places["draw"][word] % places["parts"][context]) % buckets
        self.order = np.argsort(bucket, kind="stable")
        self.buckets, first = np.unique(bucket[self.order], return_index=True)
        self.edges = np.append(first, len(bucket))

    def slices(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Each bucket with a pair of the block, its pairs, their first words, and how many pairs each of these has."""
        for bucket, start, end in zip(self.buckets.tolist(), self.edges[:-1], self.edges[1:]):
            at = self.order[start:end]
            yield bucket, at, *np.unique(self.pairs[at] // self.words, return_counts=True)


def _frequent(buckets: int):
    """Words with at least half a bucket's share of a block, and their counts."""

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, codes in zip(batch.column("hashes"), batch.column("codes")):
                counts = np.bincount(_numbers(codes.as_py(), np.int32))
                many = np.flatnonzero(counts * 2 * buckets >= counts.sum())
                own = _numbers(hashes.as_py(), np.uint64)[many].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(counts[many])], names=["word", "n"])

    return frequent


def _spread(blocks: DataFrame, tokens: int, buckets: int) -> Spread:
    """At most 2 * `buckets` words can have half a bucket's share of all tokens."""
    found = blocks.select("hashes", "codes").mapInArrow(_frequent(buckets), "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    rows = found.where(F.col("n") * 2 * buckets >= tokens).toPandas()
    words = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    parts = np.minimum(-(-2 * buckets * rows["n"].to_numpy(np.int64) // tokens), buckets)
    return Spread(buckets, words[order], parts[order])


def _send_pairs(sent):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = _numbers(row["hashes"], np.uint64)
                block = Block(row, sent.value.places(hashes), sent.value.buckets)
                classes = _numbers(row["classes"], np.uint8)
                for bucket, at, contexts, followers in block.slices():
                    blobs = [
                        hashes[contexts], classes[contexts], followers.astype(np.uint32),
                        hashes[block.pairs[at] % block.words], block.counts[at].astype(np.uint32),
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([bucket]), pa.array([row["block"]]), *[pa.array([_bytes(x)], pa.binary()) for x in blobs]],
                        names=["bucket", "block", "contexts", "classes", "followers", "words", "counts"],
                    )

    return send


def _leave_hashes(sent):
    """Blocks with the places of their words instead of the hashes, which are long."""

    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [sent.value.places(_numbers(x.as_py(), np.uint64)) for x in batch.column("hashes")]
            columns = {name: batch.column(name) for name in ("block", "doc_ids", "held", "ends", "codes")}
            columns |= {name: pa.array([_bytes(x[name]) for x in places], pa.binary()) for name in _PLACES}
            yield pa.RecordBatch.from_pydict(columns)

    return leave


def _seat_contexts(sent, sweeps: int, seed: int):
    """Add up the pairs that blocks sent to a bucket, seat them, and note where each block's went."""

    def seat_contexts(rows: pa.Table) -> pa.Table:
        read = lambda name, kind: [_numbers(x.as_py(), kind) for x in rows.column(name)]
        contexts, words = read("contexts", np.uint64), read("words", np.uint64)
        n_contexts, n_pairs = list(map(len, contexts)), list(map(len, words))
        known, context_at = np.unique(np.concatenate(contexts), return_inverse=True)
        classes = np.zeros(len(known), np.uint8)
        classes[context_at] = np.concatenate(read("classes", np.uint8))
        hashes, word_at = np.unique(np.concatenate(words), return_inverse=True)
        del contexts, words
        keys = np.repeat(context_at, np.concatenate(read("followers", np.uint32))) * len(hashes) + word_at
        found, pair_at = np.unique(keys, return_inverse=True)
        del keys, word_at
        count = np.bincount(pair_at, np.concatenate(read("counts", np.uint32)), len(found)).astype(np.int64)
        context, word = np.divmod(found, len(hashes))

        bucket = rows.column("bucket")[0].as_py()
        rng, parts = np.random.default_rng([seed, bucket]), sent.value.parts_of(known)
        once, twice = float((count == 1).sum()), float((count == 2).sum())
        discount, tables, weight = _discount(once, twice), (count > 0).astype(np.float64), np.full(len(count), -np.inf)
        for _ in range(sweeps):
            opened = np.bincount(context, tables, len(known)) * parts
            served = np.bincount(word, tables, len(hashes))
            base = (1 + discount * opened)[context] * (served / max(served.sum(), 1))[word]
            tables, weight = Restaurants._accept(count, base, discount, tables, weight, rng)

        split = np.flatnonzero(parts > 1)
        sums = np.bincount(context, count, len(known))[split], np.bincount(context, tables, len(known))[split]
        shared = [{"word": w, "customers": n, "tables": t} for w, n, t in zip(known[split].view(np.int64).tolist(), *map(np.ndarray.tolist, sums))]
        blobs = {
            "context_at": context_at.astype(np.int32), "pair_at": pair_at.astype(np.int32), "hashes": hashes, "classes": classes,
            "context": context.astype(np.int32), "word": word.astype(np.int32), "count": count.astype(np.uint32), "tables": tables.astype(np.uint32),
        }
        lists = {
            "blocks": (rows.column("block").to_pylist(), pa.int64()), "n_contexts": (n_contexts, pa.int32()), "n_pairs": (n_pairs, pa.int32()),
            "sums": ([float(count.sum()), once, twice], pa.float64()), "split_at": (split.tolist(), pa.int32()),
            "split": (shared, pa.struct([("word", pa.int64()), ("customers", pa.float64()), ("tables", pa.float64())])),
        }
        table = {"bucket": pa.array([bucket])} | {k: pa.array([v], pa.list_(kind)) for k, (v, kind) in lists.items()}
        table |= {k: pa.array([_bytes(v)], pa.binary()) for k, v in blobs.items()}
        return pa.table(table)

    return seat_contexts


class Contexts:
    """The seated pairs of a context bucket, and its distinct pairs of a word and the ending before."""

    def __init__(self, row: dict):
        self.classes = _numbers(row["classes"], np.uint8)
        self.context, self.word = _numbers(row["context"], np.int32), _numbers(row["word"], np.int32)
        self.count, self.tables = _numbers(row["count"], np.uint32), _numbers(row["tables"], np.uint32)
        self.shared, self.shared_at = np.unique(self.word.astype(np.int64) * CLASSES + self.classes[self.context], return_inverse=True)


def _send_tables(buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, hashes, out = Contexts(row), _numbers(row["hashes"], np.uint64), []
                tables = np.bincount(own.shared_at, own.tables, len(own.shared)).astype(np.uint32)
                per_word = np.bincount(own.shared // CLASSES, minlength=len(hashes)).astype(np.uint16)
                found, first = np.unique(_bucket_of(hashes, buckets), return_index=True)
                edges = np.append(first, len(hashes))
                pair_edges = np.searchsorted(own.shared, edges * CLASSES)
                for i, bucket in enumerate(found.tolist()):
                    words, pairs = slice(edges[i], edges[i + 1]), slice(pair_edges[i], pair_edges[i + 1])
                    out.append((
                        bucket, row["bucket"], _bytes(hashes[words]), _bytes(per_word[words]),
                        _bytes((own.shared[pairs] % CLASSES).astype(np.uint8)), _bytes(tables[pairs]),
                    ))
                kinds = [pa.int64(), pa.int64()] + [pa.binary()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["bucket", "block", "hashes", "pairs", "contexts", "counts"])

    return send


def _gather(rows: pa.Table) -> pa.Table:
    """Add up what context buckets sent to a dish bucket, and note where each one's words and pairs went."""
    read = lambda name, kind: [_numbers(x.as_py(), kind) for x in rows.column(name)]
    hashes, pairs, contexts, counts = (read(*x) for x in (("hashes", np.uint64), ("pairs", np.uint16), ("contexts", np.uint8), ("counts", np.uint32)))
    _, word_at = np.unique(np.concatenate(hashes), return_inverse=True)
    keys = np.repeat(word_at, np.concatenate(pairs)) * CLASSES + np.concatenate(contexts)
    found, pair_at = np.unique(keys, return_inverse=True)
    count = np.bincount(pair_at, weights=np.concatenate(counts), minlength=len(found)).astype(np.int64)
    blobs = {
        "word_at": word_at.astype(np.int32), "pair_at": pair_at.astype(np.int32), "dish": (found // CLASSES).astype(np.int32),
        "context": (found % CLASSES).astype(np.uint8), "count": count,
    }
    lists = {"blocks": rows.column("block").to_pylist(), "n_words": list(map(len, hashes)), "n_pairs": list(map(len, contexts))}
    kinds = {"blocks": pa.int64(), "n_words": pa.int32(), "n_pairs": pa.int32()}
    return pa.table(
        {"bucket": rows.column("bucket")[:1]} | {k: pa.array([v], pa.list_(kinds[k])) for k, v in lists.items()} | {k: pa.array([_bytes(v)], pa.binary()) for k, v in blobs.items()}
    )


def seat(customers: np.ndarray, base: np.ndarray, discount: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seat each party anew: its number of tables, and the log weight of the seating.

    With n seated at t tables, the next customer opens one with weight `base` and
    joins one with weight n - discount * t. Groups of n / 16 are seated at once.
    """
    order = np.argsort(-customers, kind="stable")
    parties, base = customers[order], base[order]
    tables, weight = (parties > 0).astype(np.float64), np.zeros(len(parties))
    n = 1
    while (active := int(np.searchsorted(-parties, -n, side="left"))) > 0:
        group = np.minimum(max(1, n // 16), parties[:active] - n)
        total = base[:active] + n - discount * tables[:active]
        chance = np.clip(base[:active] / total, 0.0, 1.0)
        weight[:active] += group * np.log(total)
        tables[:active] += rng.random(active) < chance if n < 32 else rng.binomial(group, chance)
        n += max(1, n // 16)
    out = np.empty((2, len(order)))
    out[:, order] = tables, weight
    return out[0], out[1]


class Restaurants:
    """The seating of a bucket's words in all restaurants and their parent."""

    def __init__(self, row: dict):
        self.dish, self.context = _numbers(row["dish"], np.int32), _numbers(row["context"], np.uint8)
        self.count = _numbers(row["count"], np.int64)
        self.words = int(self.dish.max()) + 1
        self.tables = (self.count > 0).astype(np.float64)
        self.sent = np.bincount(self.dish, self.tables, self.words)
        self.parent = (self.sent > 0).astype(np.float64)
        self.weight, self.parent_weight = np.full(len(self.count), -np.inf), np.full(self.words, -np.inf)

    def sweep(self, totals: Totals, rng: np.random.Generator) -> None:
        strength = 1 + totals.parent_discount * totals.parent_tables
        fallback = np.full(self.words, strength / (totals.words + 1))
        chance = (self.sent - totals.parent_discount * self.parent + fallback) / (1 + totals.parent_customers)
        base = (1 + totals.discount * totals.tables)[self.context] * chance[self.dish]
        self.tables, self.weight = self._accept(self.count, base, totals.discount, self.tables, self.weight, rng)
        sent = np.bincount(self.dish, self.tables, self.words)
        # A party of another size has no earlier seating to compare with.
        self.parent_weight[sent != self.sent] = -np.inf
        self.sent = sent
        self.parent, self.parent_weight = self._accept(
            sent.astype(np.int64), fallback, totals.parent_discount, self.parent, self.parent_weight, rng
        )

    @staticmethod
    def _accept(customers, base, discount, tables, weight, rng):
        many = np.flatnonzero(customers > 1)
        tables, weight = np.minimum(tables, customers), weight.copy()
        tables[customers == 1] = 1
        new, new_weight = seat(customers[many], base[many], discount, rng)
        taken = np.log(rng.random(len(many))) < new_weight - weight[many]
        tables[many[taken]], weight[many[taken]] = new[taken], new_weight[taken]
        return tables, weight

    def sums(self, tables: np.ndarray, sent: np.ndarray, parent: np.ndarray) -> np.ndarray:
        per_word = np.bincount(self.dish, self.count, self.words)
        rest = [sent.sum(), parent.sum(), (per_word > 0).sum()]
        rest += [(self.count == 1).sum(), (self.count == 2).sum(), (self.sent == 1).sum(), (self.sent == 2).sum()]
        return np.concatenate([np.bincount(self.context, x, CLASSES) for x in (tables, self.count)] + [rest])


def _sample(totals: Totals | None, burn_in: int, samples: int, answer: bool, seed: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, rng = Restaurants(row), np.random.default_rng([seed, row["bucket"]])
                seen = [own.tables, own.sent, own.parent]
                if totals is not None:
                    for _ in range(burn_in):
                        own.sweep(totals, rng)
                    seen = [np.zeros_like(x) for x in seen]
                    for _ in range(samples):
                        own.sweep(totals, rng)
                        seen = [x + y / samples for x, y in zip(seen, (own.tables, own.sent, own.parent))]
                out = [(None, row["bucket"], None, None, own.sums(*seen))]
                if answer:
                    tables, sent, parent = seen
                    word_at, pair_at = _numbers(row["word_at"], np.int32), _numbers(row["pair_at"], np.int32)
                    left = (sent - totals.parent_discount * parent).astype(np.float32)
                    paired = (own.count - totals.discount * tables).astype(np.float32)
                    words, pairs = np.cumsum([0, *row["n_words"]]), np.cumsum([0, *row["n_pairs"]])
                    for i, block in enumerate(row["blocks"]):
                        w, p = word_at[words[i] : words[i + 1]], pair_at[pairs[i] : pairs[i + 1]]
                        out.append((block, row["bucket"], _bytes(left[w]), _bytes(paired[p]), None))
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.float64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["block", "bucket", "parents", "pairs", "totals"]
                )

    return sample


def _sum_totals(seated: DataFrame) -> np.ndarray:
    """One number for each restaurant and total, added up over the buckets."""
    each = seated.where("block IS NULL").select(F.posexplode("totals").alias("i", "x"))
    out = np.zeros(2 * CLASSES + 7)
    for i, x in each.groupBy("i").agg(F.sum("x")).collect():
        out[i] = x
    return out


def _answer(totals: Totals, discounts: tuple[float, float, float], sent, burn_in: int, samples: int, seed: int):
    """Log probabilities of a context bucket's pairs, and how often its first words occur, for each block that asked."""
    own_discount, discount, parent_discount = discounts
    strength = 1 + parent_discount * totals.parent_tables
    fresh = 1 + discount * totals.tables

    def answer(contexts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        parents, pairs = (np.concatenate([_numbers(x, np.float32) for x in answers.column(name).to_pylist()]) for name in ("parents", "pairs"))
        row = contexts.to_pylist()[0]
        own = Contexts(row)
        chance = (parents + strength / (totals.words + 1)) / (1 + totals.parent_customers)
        word, ending = np.divmod(own.shared, CLASSES)
        base = (pairs + fresh[ending] * chance[word]) / (1 + totals.customers[ending])
        customers, tables = (np.bincount(own.context, x, len(own.classes)) for x in (own.count, own.tables))
        elsewhere = np.zeros(len(tables))
        for at, part in zip(row["split_at"], row["split"]):
            customers[at], all_tables = sent.value[part["word"]]
            elsewhere[at] = all_tables - tables[at]
        # Now that the restaurants above are seated, these are sampled again given what they expect of each word.
        rng, expected = np.random.default_rng([seed, row["bucket"]]), base[own.shared_at]
        seated, weight, chances = own.tables.astype(np.float64), np.full(len(own.count), -np.inf), np.zeros(len(own.count))
        for turn in range(burn_in + samples):
            fresh_table = ((1 + own_discount * (tables + elsewhere))[own.context]) * expected
            seated, weight = Restaurants._accept(own.count.astype(np.int64), fresh_table, own_discount, seated, weight, rng)
            tables = np.bincount(own.context, seated, len(tables))
            if turn >= burn_in:
                fresh_table = ((1 + own_discount * (tables + elsewhere))[own.context]) * expected
                chances += (own.count - own_discount * seated + fresh_table) / samples
        logs = np.log10(chances / (1 + customers)[own.context]).astype(np.float32)
        context_at, pair_at = _numbers(row["context_at"], np.int32), _numbers(row["pair_at"], np.int32)
        ends = [np.cumsum(row[name])[:-1] for name in ("n_contexts", "n_pairs")]
        return pa.table({
            "block": pa.array(row["blocks"], pa.int64()),
            "bucket": pa.array([row["bucket"]] * len(row["blocks"]), pa.int64()),
            "customers": pa.array([_bytes(customers[at].astype(np.int64)) for at in np.split(context_at, ends[0])], pa.binary()),
            "logs": pa.array([_bytes(logs[at]) for at in np.split(pair_at, ends[1])], pa.binary()),
        })

    return answer


def _score(tokens: int, words: float, buckets: int):
    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        customers, logs = (np.concatenate([_numbers(x, kind) for x in answers.column(name).to_pylist()]) for name, kind in (("customers", np.int64), ("logs", np.float32)))
        row = blocks.to_pylist()[0]
        block = Block(row, {name: _numbers(row[name], kind) for name, kind in _PLACES.items()}, buckets)
        # A word is followed by another, or by the end, as often as it occurs.
        counts, per_pair = np.zeros(block.words, np.int64), np.empty(len(block.pairs))
        counts[np.concatenate([contexts for _, _, contexts, _ in block.slices()])] = customers
        per_pair[block.order] = logs
        base = np.log10((counts + 0.1) / (tokens + 0.1 * (words + 1)))
        starts = np.concatenate([[0], block.ends[:-1]])
        per_text = lambda values: np.add.reduceat(values, starts)
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "held_out": pa.array(row["held"], pa.bool_()),
            "n_tokens": block.ends - starts,
            "n_known": per_text((counts > 0).astype(np.int64)[block.codes]),
            "train_tokens": np.full(len(starts), tokens),
            "base_score": per_text(base[block.codes]),
            "score": per_text(per_pair[np.searchsorted(block.pairs, block.pair)]),
        })

    return score


def score_texts(
    docs: DataFrame, held_out, block_bytes: int = 12 << 20, burn_in: int = 3, samples: int = 4, seed: int = 0, bucket_tokens: int = 2 << 20
) -> DataFrame:
    """Log10 probabilities of all texts under a model learned from those not held out.

    `held_out` is a boolean column over `docs` (doc_id, text); null counts as false.
    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (of single
    words with 0.1 added to each count) and score (of this model). Perplexity is
    10 ** (-score / n_tokens). A-Z counts as a-z; an end token follows each text, and
    a null text has that alone. There is a row for every row of `docs`, in no
    particular order. If all texts are held out, every word is unknown.
    """
    spark = docs.sparkSession
    send_short_batches(spark)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held"), "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, number = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                waiting, size = [*waiting, part], size + part.nbytes
                if size >= block_bytes:
                    yield _packed(waiting, number)
                    waiting, size, number = [], 0, number + 1
                    pa.default_memory_pool().release_unused()
        if sum(map(len, waiting)):
            yield _packed(waiting, number)

    blocks = stored_alone(spark, rows.mapInArrow(pack, _BLOCKS), "lm-blocks")
    tokens = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0]
    if not tokens:
        return spark.createDataFrame([], _SCORES)
    buckets = max(1, -(-tokens // bucket_tokens))
    spread = spark.sparkContext.broadcast(_spread(blocks, tokens, buckets))
    pairs = blocks.mapInArrow(_send_pairs(spread), _PAIRS)
    contexts = pairs.groupBy("bucket").applyInArrow(_seat_contexts(spread, burn_in, seed), _CONTEXTS)
    # Each row from here on is megabytes long.
    few_rows = settings(spark, spark__sql__execution__arrow__maxRecordsPerBatch="2")
    with few_rows, stored_meanwhile(spark, contexts, "lm-contexts") as contexts:
        train_tokens, once, twice = contexts.agg(*[F.sum(F.col("sums")[i]) for i in range(3)]).first()
        split = contexts.select(F.explode("split").alias("s")).groupBy("s.word").agg(F.sum("s.customers"), F.sum("s.tables")).collect()
        split = spark.sparkContext.broadcast({word: (customers, tables) for word, customers, tables in split})

        dishes = contexts.mapInArrow(_send_tables(buckets), _COUNTS).groupBy("bucket").applyInArrow(_gather, _DISHES)
        with stored_meanwhile(spark, dishes, "lm-counts") as dishes:
            totals = Totals.read(_sum_totals(dishes.mapInArrow(_sample(None, 0, 0, False, seed), _SEATED)))
            totals = Totals.read(_sum_totals(dishes.mapInArrow(_sample(totals, burn_in, 1, False, seed), _SEATED)))
            seated = stored_alone(spark, dishes.mapInArrow(_sample(totals, burn_in, samples, True, seed + 1), _SEATED), "lm-seated")
        final = Totals.read(_sum_totals(seated))

        discounts = _discount(once, twice), totals.discount, totals.parent_discount
        above = seated.where("block IS NOT NULL").drop("totals").groupBy("block")
        answer = _answer(final, discounts, split, burn_in, samples, seed + 2)
        answers = stored_alone(spark, contexts.drop("hashes").groupBy("bucket").cogroup(above).applyInArrow(answer, _ANSWERS), "lm-answers")
    placed = blocks.mapInArrow(_leave_hashes(spread), _PLACED)
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(int(train_tokens), final.words, buckets), _SCORES)


def _packed(batches: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    return pack_block(*(table.column(i).combine_chunks() for i in range(3)), number)
