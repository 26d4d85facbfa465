"""Tasks' shares of rows keep their size when tables grow."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from loanstar.operators.dealing import shares
from loanstar.plans.star import Star
from loanstar.sources.layouts import ORIGINATION_FIELDS, SERVICING_FIELDS


def landed(spark, rows):
    """Made-up records that are planned but not read: `rows` of each kind."""
    tags = [F.lit("a.txt").alias("file_name"), F.lit(2019).alias("file_vintage"), F.lit(dt.datetime(2020, 1, 1)).alias("loaded_at")]
    kind = lambda fields: spark.range(rows).select(*[F.col("id").cast("string").alias(f) for f in fields], *tags)
    return Star(kind(ORIGINATION_FIELDS), kind(SERVICING_FIELDS))


def test_small_and_unmeasured_tables_keep_the_usual_shares(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert shares(spark.range(5)) == shares(spark.createDataFrame([(1, "a")], "a int, b string")) == usual
