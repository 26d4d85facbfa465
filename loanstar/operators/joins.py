"""A lookup join that stays balanced when one key holds a large share of the rows.

A left join of monthly rows to a per-loan table shuffles every row by loan,
so a loan holding a third of all rows would send a third of the data to one
task. Here the rows are counted per key first (an aggregate that combines
map-side). Keys holding more than `hot_share` of the rows are "hot"; there
can be at most 1 / hot_share of them, so that list has a proven size bound.
Rows of hot keys are dealt round-robin over `salts` salted keys by their
position, so even identical copies spread, and the lookup rows of hot keys
are repeated once per salt; all other keys join as usual. Because every salt
of a hot key carries the same lookup row, which salt a row gets affects only
the balance, never the result. Rows without a key match nothing and are
spread the same way.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

SALT = "_salt"


def hot_keys(rows: DataFrame, key: str, hot_share: float) -> list:
    """Keys holding more than `hot_share` of the rows (at most 1 / hot_share of them), from one count per key."""
    total = Observation()
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).observe(total, F.sum("rows").alias("rows"))
    largest = counts.orderBy(F.col("rows").desc()).limit(math.ceil(1 / hot_share)).collect()
    return [r[key] for r in largest if r[key] is not None and r["rows"] > hot_share * total.get["rows"]]


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, hot_share: float = 0.01, salts: int = 64) -> DataFrame:
    """Left join `rows` to `lookup` (unique on `key`), spreading hot keys over `salts` tasks.

    The result has the columns of `rows` followed by the other columns of
    `lookup`, one output row per input row.
    """
    hot = F.col(key).isin(hot_keys(rows, key, hot_share))
    none = F.lit(0).cast("long")
    spread = F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("long")
    every_salt = F.sequence(none, F.lit(salts - 1).cast("long"))
    salted_rows = rows.withColumn(SALT, F.when(hot | F.col(key).isNull(), spread).otherwise(none))
    salted_lookup = lookup.withColumn(SALT, F.explode(F.when(hot, every_salt).otherwise(F.array(none))))
    others = [c for c in lookup.columns if c != key]
    return salted_rows.join(salted_lookup, [key, SALT], "left").select(*rows.columns, *others)
