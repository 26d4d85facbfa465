"""The lookup join keeps results whole and spreads a hot key."""

from pyspark.sql import functions as F

from loanstar.operators.joins import lookup_join
from tests.conftest import assert_same_rows, rows_of_spark


def test_matches_plain_left_join_with_a_hot_key(spark):
    # Invented rows: key H holds most rows, including identical copies; key Z has no lookup row.
    rows = spark.createDataFrame(
        [("H", i % 3) for i in range(400)] + [("A", 1), ("B", 2), ("B", 2), ("Z", 5)] + [(None, 9)] * 200,
        "k string, v int",
    )
    lookup = spark.createDataFrame([("H", "h"), ("A", "a"), ("B", "b")], "k string, tag string")
    got = lookup_join(rows, lookup, "k", hot_share=0.2, salts=8)
    assert got.columns == ["k", "v", "tag"]
    assert_same_rows(rows_of_spark(got), rows_of_spark(rows.join(lookup, "k", "left").select("k", "v", "tag")))


def test_hot_rows_are_spread(spark):
    rows = spark.createDataFrame([("H", 0)] * 800 + [("A", 1)], "k string, v int").repartition(4)
    lookup = spark.createDataFrame([("H", "h"), ("A", "a")], "k string, tag string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup_join(rows, lookup, "k", hot_share=0.1, salts=8).withColumn("part", F.spark_partition_id())
        per_part = [r["count"] for r in joined.where("k = 'H'").groupBy("part").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(per_part) > 1 and max(per_part) < 800
