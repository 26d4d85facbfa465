"""Finding benchmark items inside longer documents.

An item is in a document if the document has at least `percent` of the item's
distinct word shingles. Plain MinHash fails here, as the two sets differ so
much in size. So documents are partitioned by size, and each size class has a
sketch of its own resolution: the shingle hashes fall into bins by their high
bits, twice as many bins as a document of the class has shingles at most, and
the least hash of each bin is kept. An item is sketched at every resolution.
A bin then seldom holds more than one or two shingles of a document, so even
one shared shingle is found more often than not, and an item with a dozen of
them nearly always. Items with few shingles are looked up by every shingle of a
document instead, so none is missed. An item with fewer words than a shingle is in a
document that has all its words in a row. Every pair that shares a bin's least hash is then checked by
counting the item's shingles in the document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.llm.frames import free_name, send_short_batches
from loanstar.llm.words import in_slices, shingle_sets, split_words

#: Items with at most so many shingles are looked up exactly.
FEW = 16
MATCH = "array<struct<item_id: bigint, shared: int, item_shingles: int>>"


def size_class(n: int) -> int:
    """Bits of the bin number for a set of n shingles: 2 to 4 bins a shingle."""
    return int(n).bit_length() + 1


def sketch(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Least hash of each filled bin of a sorted set; the high `bits` of a hash are its bin."""
    bins = shingles >> np.uint64(64 - bits)
    return shingles[np.concatenate([[True], bins[1:] != bins[:-1]])]


def _sorted_hashes(sets: list[np.ndarray], items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of the sets in order, with the item that each is of."""
    values = np.concatenate([np.zeros(0, np.uint64), *sets])
    order = np.argsort(values, kind="stable")
    return values[order], np.repeat(items, [len(s) for s in sets])[order]


def _items_with(hashes: np.ndarray, index: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    values, items = index
    if not len(values):
        return []
    start, end = np.searchsorted(values, hashes, "left"), np.searchsorted(values, hashes, "right")
    return [items[start[i] : end[i]] for i in np.flatnonzero(end > start)]


class ItemIndex:
    """Items' shingle sets, searchable by a document's sketch, or by all its shingles for items that have few."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], percent: int):
        self.ids, self.sets, self.percent = ids, sets, percent
        self.by_class: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        few = np.array([len(s) <= FEW for s in sets], bool)
        self.many = np.flatnonzero(~few)
        self.exact = _sorted_hashes([s for s in sets if len(s) <= FEW], np.flatnonzero(few))

    def _sketches(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Sketches of the items with many shingles at one resolution."""
        if bits not in self.by_class:
            self.by_class[bits] = _sorted_hashes([sketch(self.sets[k], bits) for k in self.many], self.many)
        return self.by_class[bits]

    def search(self, document: np.ndarray) -> list[dict]:
        if not len(document) or not self.sets:
            return []
        bits = size_class(len(document))
        hits = _items_with(sketch(document, bits), self._sketches(bits)) + _items_with(document, self.exact)
        if not hits:
            return []
        found = []
        for k in np.unique(np.concatenate(hits)).tolist():
            at = np.searchsorted(document, self.sets[k])
            at[at == len(document)] = 0
            shared = int((document[at] == self.sets[k]).sum())
            if 100 * shared >= self.percent * len(self.sets[k]):
                found.append({"item_id": self.ids[k], "shared": shared, "item_shingles": len(self.sets[k])})
        return found


def find_items(
    docs: DataFrame, items: DataFrame, percent: int = 75, shingle: int = 5, block_chars: int = 20_000_000
) -> DataFrame:
    """`docs` with a last column `matches`: the items that each text has, with shared and own shingles.

    The items are sent to the executors in blocks of about `block_chars` characters,
    one pass over the documents for all blocks; a usual benchmark is one block.
    An item with fewer than `shingle` words has one shingle, all its words in a row,
    and matches every text with these; a very common word as an item matches most texts.
    Null texts and texts without words match nothing, on either side; a null
    item_id is reported as null; repeated items are reported each. The column
    gets underscores added if `docs` has its name.
    """
    send_short_batches(docs.sparkSession)
    matches = free_name(docs, "matches")
    usable = items.where(F.length("text") > 0).select("item_id", "text")
    chars = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    context = docs.sparkSession.sparkContext
    found = None
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows.sort(key=lambda r: (r.item_id is None, r.item_id or 0, r.text))
        words = split_words(pa.array([r.text for r in rows], pa.string()))
        lengths = np.minimum(np.diff(words.bounds), shingle)
        # Items by the length of their shingles, which is that of the item if it is short.
        own = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            sets = shingle_sets(words, length)
            own[length] = [rows[i].item_id for i in np.flatnonzero(lengths == length)], [sets[i] for i in np.flatnonzero(lengths == length)]
        sent = context.broadcast(own)
        part = _search(sent, percent)(F.col("text"))
        found = part if found is None else F.concat(found, part)
    return docs.withColumn(matches, found)


def _search(sent, percent: int):
    @F.arrow_udf(MATCH)
    def search(texts: pa.Array) -> pa.Array:
        indexes = {length: ItemIndex(*items, percent) for length, items in sent.value.items()}
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("shared", pa.int32()), ("item_shingles", pa.int32())]))

        def own(part: pa.Array) -> pa.Array:
            words, found = split_words(part), [[] for _ in range(len(part))]
            for length, index in indexes.items():
                for matches, document in zip(found, shingle_sets(words, length)):
                    matches += index.search(document)
            return pa.array(found, kind)

        return in_slices(own)(texts)

    return search


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """`docs` without the documents that hold an item."""
    found = find_items(docs, items, **options)
    return found.where(F.size(found.columns[-1]) == 0).select(*docs.columns)
