"""Shuffling a corpus into shards in two passes.

The first pass scatters the documents into buckets small enough for memory:
a seeded hash of the id picks the shard, another the bucket within it. The
second pass shuffles each bucket on its own (Fisher-Yates) and writes it. Every
order of a shard's documents is then reachable, yet no task holds more than a
bucket, and a lost task is redone with the same seed and the same outcome.

The shard is the one whose seeded hash with the id is highest, so it depends on
the id and the number of shards alone, and a further shard takes documents only
into itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanstar.llm.frames import free_name


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard from 0 to `shards` - 1 whose hash with the key is highest; a null key has one too."""
    return F.array_max(
        F.array(*[F.struct(F.xxhash64(F.lit(seed), key, F.lit(i)).alias("h"), F.lit(i).alias("i")) for i in range(shards)])
    )["i"]


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its end; a null text has the end only."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffle_into_shards(
    docs: DataFrame, shards: int = 16, bucket_bytes: int = 24 << 20, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """`docs` with the columns shard and slot, each bucket's rows in their new order.

    Slots count from 0 within a shard without gaps. Texts may be null, empty or
    long; rows that repeat an id go to the same bucket and get slots of their
    own. The new columns get underscores added if `docs` has their names.
    """
    shard, slot, bucket, first = (free_name(docs, c) for c in ("shard", "slot", "bucket", "first_slot"))
    size = docs.agg(F.sum(text_size(F.col("text")))).first()[0] or 0
    buckets = max(1, -(-size // (shards * bucket_bytes)))
    placed = docs.withColumn(shard, shard_of(F.col(key), shards, seed)).withColumn(
        bucket, F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key)), F.lit(buckets)).cast("int")
    )
    # One row per bucket, whatever the number of documents.
    counts = placed.groupBy(shard, bucket).agg(F.count(F.lit(1)).alias(first))
    before = Window.partitionBy(shard).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn(first, F.coalesce(F.sum(first).over(before), F.lit(0)))

    out = placed.withColumn(slot, F.lit(0).cast("long"))
    order_by = [key, *[c for c, kind in docs.dtypes if c != key and not kind.startswith(("map", "array", "struct"))]]

    def fisher_yates(rows: pa.Table, start: pa.Table) -> pa.Table:
        if len(rows) == 0:
            return rows
        # Rows arrive in any order; sorting first makes the outcome depend on the seed alone.
        rows = rows.take(pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in order_by]))
        own = rows.column(shard)[0].as_py() * buckets + rows.column(bucket)[0].as_py()
        order = np.random.default_rng([seed, own]).permutation(len(rows))
        slots = np.arange(len(rows), dtype=np.int64) + start.column(first)[0].as_py()
        return rows.take(pa.array(order)).set_column(rows.schema.get_field_index(slot), slot, pa.array(slots))

    together = out.groupBy(shard, bucket).cogroup(starts.groupBy(shard, bucket))
    return together.applyInArrow(fisher_yates, out.schema).select(*docs.columns, shard, slot)


def write_shards(docs: DataFrame, path: str, shards: int = 16, **options) -> DataFrame:
    """Write the shuffled documents below `path`, a folder per shard, and return them as read back."""
    spark: SparkSession = docs.sparkSession
    shuffled = shuffle_into_shards(docs, shards, **options)
    shard = shuffled.columns[-2]
    shuffled.write.partitionBy(shard).parquet(path)
    return spark.read.schema(shuffled.schema).parquet(path).select(*shuffled.columns)
