"""Mixing sources to target weights, with a limit on how often a source repeats.

A budget of words is divided among the sources by weight. No source may give
more than `max_epochs` times its own words: where its share would be larger,
it is clamped there and the excess goes to the others in proportion to their
weights, until none is above its limit. That state has a closed form: with
the sources ordered by limit per weight, a source is clamped exactly if the
clamped ones before it plus all others at its own rate fit the budget.

A source's target is met with whole repetitions of all its documents and one
more repetition of some: those whose seeded hash lies below a threshold, which
is found from sums over ranges of the hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstar.llm.frames import free_name, stored

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 4096


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, budget: Column, max_epochs: float) -> DataFrame:
    """Targets for `sources` (source, source_size, weight): one row per source, plus target."""
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_rate = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_rate.rowsBetween(Window.unboundedPreceding, -1)
    after = by_rate.rowsBetween(0, Window.unboundedFollowing)
    filled = (
        sources.withColumn("cap", cap)
        .withColumn("clamped_before", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(after))
        .withColumn("budget", budget)
        .withColumn("clamped", F.col("clamped_before") + F.col("cap") / F.col("weight") * F.col("open_weight") <= F.col("budget"))
    )
    everywhere = Window.partitionBy()
    clamped = F.coalesce(F.sum(F.when(F.col("clamped"), F.col("cap"))).over(everywhere), F.lit(0.0))
    weights = F.sum(F.when(~F.col("clamped"), F.col("weight"))).over(everywhere)
    open_target = (F.col("budget") - clamped) * F.col("weight") / weights
    return filled.select(
        "source", "source_size", F.when(F.col("clamped"), F.col("cap")).otherwise(open_target).alias("target")
    )


def repetitions(
    docs: DataFrame, weights=(5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    Size counts words; a null text has none. Sources are ordered by code point,
    the documents without one last, and get the weights in turn. The budget is
    `share` times all words. Rows that repeat an id are taken equally often.
    """
    measured = docs.select(
        "doc_id",
        "source",
        count_words(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    ).withColumn("range", F.shiftrightunsigned("draw", 64 - 12).cast("int"))
    sized = stored(docs.sparkSession, measured, "mix-sizes")
    # The sums are per source and range, at most RANGES rows a source.
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("size"))
    per_source = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    targets = water_fill(weighted, F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy()), max_epochs)

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(ratio + 1e-9)).withColumn(
        "rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    )
    targets = targets.select(F.col("source").alias("of"), "source_size", "target", "whole", "rest")
    upto = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.select(F.col("source").alias("ranged"), "range", F.sum("size").over(upto).alias("upto"))
    below = F.col("upto") <= F.col("rest")
    plan = (
        targets.join(summed, F.col("of").eqNullSafe(F.col("ranged")))
        .groupBy("of", "source_size", "target", "whole", "rest")
        .agg(
            F.coalesce(F.max(F.when(below, F.col("range"))), F.lit(-1)).alias("last_range"),
            F.coalesce(F.max(F.when(below, F.col("upto"))), F.lit(0)).alias("last_size"),
            F.min(F.when(~below, F.col("range"))).alias("cut_range"),
        )
        .withColumn("open", F.col("rest") - F.col("last_size"))
    )
    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
    # Only the range that holds a source's threshold is looked at document by document.
    edge = (
        planned.where(F.col("range") == F.col("cut_range"))
        .withColumn("upto", F.sum("size").over(Window.partitionBy("of").orderBy("draw", "doc_id")))
        .where(F.col("upto") - F.col("size") / 2 <= F.col("open"))
        .groupBy(F.col("of").alias("edge_of"))
        .agg(F.max("draw").alias("last_draw"))
    )
    drawn = planned.join(edge, F.col("of").eqNullSafe(F.col("edge_of")), "left")
    at_edge = (F.col("range") == F.col("cut_range")) & (F.col("draw") <= F.col("last_draw"))
    extra = (F.col("range") <= F.col("last_range")) | F.coalesce(at_edge, F.lit(False))
    copies = F.least(F.col("whole") + extra.cast("long"), F.lit(int(max_epochs)))
    return drawn.select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """`docs` with each row as often as the mix takes it, under its own columns."""
    counted = repetitions(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    copies, own = free_name(docs, "copies"), free_name(docs, "copied_id")
    counted = counted.select(F.col("doc_id").alias(own), F.col("copies").alias(copies)).where(F.col(copies) > 0)
    return (
        docs.join(counted, docs["doc_id"].eqNullSafe(counted[own]))
        .withColumn(copies, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies))))
        .select(*docs.columns)
    )
