"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation of the shingle hashes gives two signature values, the
smallest and the largest, so a signature costs half the hash evaluations of
plain MinHash at the same length. Both ends agree between two documents with
the probability of their Jaccard similarity, and their errors partly cancel.

1. Documents with equal shingle sets become one class, whose smallest id stands
   for it from here on: thousands of copies cost one row.
2. Signatures are cut into bands. Classes that share a band are hung on the
   smallest of them, and the components of that graph hold every pair that
   shares any band, without listing pairs.
3. Within each such component, full shingle sets are compared, block against
   block, so a large component is spread over many tasks. A pair whose
   signatures rule out the threshold is passed over, as is one that verified
   links already join. What comes out is a spanning forest of true links.
4. Its components are the groups of near duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.llm.connected import connected_components
from loanstar.llm.frames import free_name, send_short_batches, stored
from loanstar.llm.words import in_slices, scramble, shingle_sets, split_words

BANDS, ROWS = 32, 4
_MULTIPLIERS = np.random.default_rng(17).integers(1, 2**63, BANDS * ROWS // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: At similarity 0.75, 128 signature values agree this rarely about once in ten million pairs.
_HOPELESS = 0.55


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value of a non-empty set of hashes under each permutation."""
    permuted = (shingles[None, :] * _MULTIPLIERS[:, None]) >> np.uint64(32)
    return np.stack([permuted.min(axis=1), permuted.max(axis=1)], axis=1).ravel()


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of the signature."""
    rows, keys = signature.reshape(BANDS, ROWS), np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = scramble(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return keys.view(np.int64)


def _profile(texts: pa.Array, size: int) -> pa.Array:
    """Number of shingles, a 128-bit fingerprint of the set, and band keys."""
    sets = shingle_sets(split_words(texts), size)
    weights = np.uint64(0xD6E8FEB86659FD93)
    prints = np.zeros((len(sets), 2), np.uint64)
    keys = []
    for i, own in enumerate(sets):
        if len(own):
            prints[i] = own.sum(dtype=np.uint64), scramble(own ^ weights).sum(dtype=np.uint64)
            keys.append(band_keys(min_max_signature(own)))
    filled = np.array([len(own) > 0 for own in sets], bool)
    edges = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
    flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
    return pa.StructArray.from_arrays(
        [
            pa.array([len(own) for own in sets], pa.int64()),
            pa.array(prints[:, 0].view(np.int64)),
            pa.array(prints[:, 1].view(np.int64)),
            pa.ListArray.from_arrays(pa.array(edges), pa.array(flat)),
        ],
        names=["n", "p1", "p2", "keys"],
    )


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Values that two sorted arrays without repeats have in common."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def true_links(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between documents with 100 * shared >= percent * united shingles, as a spanning forest.

    Only pairs across the two sides are compared, or all if there is one side.
    """
    signatures = np.stack([min_max_signature(own) for own in sets]).astype(np.uint32)
    sizes = np.array([len(own) for own in sets])
    group = np.arange(len(ids))
    left, right = (np.flatnonzero(side == s) for s in (0, 1))
    whole = len(right) == 0
    found, pairs = [], []
    for i in left:
        others = left[left > i] if whole else right
        others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
        alike = (signatures[others] == signatures[i]).mean(axis=1)
        likely = alike >= _HOPELESS
        pairs.append(np.column_stack([np.full(likely.sum(), i), others[likely], -1000 * alike[likely]]).astype(np.int64))
    pairs = np.concatenate(pairs) if pairs else np.zeros((0, 3), np.int64)
    pairs = pairs[np.argsort(pairs[:, 2], kind="stable"), :2]
    while len(pairs):
        pairs = pairs[group[pairs[:, 0]] != group[pairs[:, 1]]]
        for i, j in pairs[:500]:
            if group[i] != group[j]:
                both = _shared(sets[i], sets[j])
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    found.append((int(ids[i]), int(ids[j])))
                    group[group == group[j]] = group[i]
        pairs = pairs[500:]
    return found


def _grouped_classes(
    docs: DataFrame, percent: int = 75, shingle: int = 5, block_docs: int = 400, block_shingles: int = 2_000_000
) -> tuple[DataFrame, DataFrame]:
    """A profile for each document, and the classes of equal shingle sets with the group of each.

    A class has the smallest id in it as doc_id, and the smallest id of its group as component_id.
    """
    spark = docs.sparkSession
    send_short_batches(spark)
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    @F.arrow_udf("struct<n: bigint, p1: bigint, p2: bigint, keys: array<bigint>>")
    def profile(batch: pa.Array) -> pa.Array:
        return in_slices(lambda texts: _profile(texts, shingle))(batch)

    profiles = texts.select("doc_id", profile("text").alias("p"), F.xxhash64("text").alias("h")).select("doc_id", "h", "p.*")
    profiles = stored(spark, profiles.groupBy("doc_id").agg(F.max(F.struct("h", "n", "p1", "p2", "keys")).alias("p")).select("doc_id", "p.*"), "profiles")

    filled = profiles.where("n > 0")
    classes = stored(
        spark,
        filled.groupBy("n", "p1", "p2").agg(F.min(F.struct("doc_id", "h", "keys")).alias("first")).select("n", "p1", "p2", "first.*"),
        "classes",
    )
    bands = classes.select("doc_id", F.explode("keys").alias("key"))
    shared = bands.groupBy("key").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("members")).where("members > 1")
    candidates = connected_components(bands.join(shared, "key").select(F.col("doc_id").alias("a"), F.col("least").alias("b")))

    members = candidates.join(classes.select(F.col("doc_id").alias("node"), "n", "h"), "node")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / block_docs, F.sum("n") / block_shingles)).cast("int")
    sized = members.groupBy("component").agg(blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = members.join(sized, "component").withColumn("own", own)
    # Each block meets every other one once, and itself.
    faced = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", "node", "h",
        F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
    )

    def verify(rows: pa.Table) -> pa.Table:
        sets = shingle_sets(split_words(rows.column("text")), shingle)
        links = true_links(rows.column("node").to_numpy(), sets, rows.column("side").to_numpy(), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    compared = texts.join(faced, (texts["doc_id"] == faced["node"]) & (F.xxhash64(texts["text"]) == faced["h"]))
    links = compared.select("component", "i", "j", "side", "node", "text").groupBy("component", "i", "j").applyInArrow(
        verify, "a bigint, b bigint"
    )
    groups = connected_components(links)

    grouped = classes.join(groups, classes["doc_id"] == groups["node"], "left").select(
        "doc_id", "n", "p1", "p2", F.coalesce("component", "doc_id").alias("component_id")
    )
    return profiles, grouped


def near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Group near duplicates: doc_id, n_shingles, component_id, kept; one row per id.

    Two documents are linked if their sets of distinct word shingles have a
    Jaccard similarity of at least `percent` / 100; component_id is the smallest
    id that links reach, and only the document with that id is kept. A text
    without words is linked with nothing and kept. Rows with a null id are left
    out. Of rows that repeat an id, the greatest text counts. Options are
    `percent` (75), `shingle` (5 words), and the size of the blocks that are
    compared in one task, `block_docs` and `block_shingles`.
    """
    profiles, classes = _grouped_classes(docs, **options)
    members = profiles.where("n > 0").join(classes.drop("doc_id"), ["n", "p1", "p2"])
    grouped = members.select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    empty = profiles.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return grouped.union(empty).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """`docs` with one row for each group of near duplicates, the one with the smallest id.

    Rows with a null id can't be told apart and stay; of rows that repeat an id one stays.
    """
    own = free_name(docs, "kept_id")
    profiles, classes = _grouped_classes(docs, **options)
    # The smallest id of a group is that of a class, so the members of the classes aren't needed.
    kept = classes.where("doc_id = component_id").select("doc_id").union(profiles.where("n = 0").select("doc_id"))
    kept = kept.select(F.col("doc_id").alias(own))
    found = docs.join(kept, docs["doc_id"].cast("long") == kept[own]).dropDuplicates([own]).select(*docs.columns)
    return found.union(docs.where("doc_id IS NULL"))
