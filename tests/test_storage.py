"""Stored marts, partitioned exports and the quarantine table."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanstar.plans import build, quality, servicing
from loanstar.plans.storage import publish_table
from tests.conftest import assert_same_rows, duck_over, rows_of_duck, rows_of_spark


def test_build_marts_counts_and_rerun(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="marts-")
    first = rows_of_spark(build.build_marts(spark, odd_dir, root=root, database="marts_test"))
    assert_same_rows(first, rows_of_duck(duck_over(odd_dir), build.BUILD_MARTS_SQL))
    second = rows_of_spark(build.build_marts(spark, odd_dir, root=root, database="marts_test"))
    assert_same_rows(second, first)
    assert spark.table("marts_test.fct_loan_payments").count() == dict(first)["fct_loan_payments"]
    assert spark.table("marts_test.data_quality_results").count() == 11
    retested = rows_of_spark(quality.data_quality_tests(spark, odd_dir, database="marts_test", rebuild=False))
    assert_same_rows(retested, rows_of_spark(spark.table("marts_test.data_quality_results")))
    assert spark.table("stg_loan_performance").count() == dict(first)["fct_loan_payments"]


def test_files_of_the_payment_fact_cover_separate_loans(spark, medium_dir):
    root = tempfile.mkdtemp(prefix="marts-")
    # So few rows would otherwise be joined into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        build.build_marts(spark, medium_dir, root=root, database="marts_ranges")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = spark.table("marts_ranges.fct_loan_payments")
    key = F.struct(F.coalesce("loan_sequence_number", F.lit("")).alias("loan"), F.coalesce("monthly_reporting_period", F.lit(dt.date(1900, 1, 1))).alias("month"))
    ranges = stored.groupBy(F.input_file_name().alias("file")).agg(F.min(key).alias("low"), F.max(key).alias("high")).orderBy("low").collect()
    assert len(ranges) > 1
    assert all(a.high < b.low for a, b in zip(ranges, ranges[1:]))


def test_jobs_on_delivered_files_take_prepared_tables(spark, odd_dir):
    from loanstar.plans import landing
    from loanstar.plans.star import Star

    star = Star.from_folder(spark, odd_dir)
    for job in (quality.reconcile_row_counts, landing.validate_inbound_files):
        assert_same_rows(rows_of_spark(job(spark, star)), rows_of_spark(job(spark, odd_dir)))
    with pytest.raises(ValueError):
        quality.reconcile_row_counts(spark, Star(star.raw_originations, star.raw_servicing))


def test_failed_rebuild_keeps_previous_table(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    publish_table(spark, spark.range(5), "keep_test", "t", root)
    broken = spark.range(3).select(F.raise_error(F.lit("rebuild failed")).alias("id"))
    with pytest.raises(Exception):
        publish_table(spark, broken, "keep_test", "t", root)
    assert spark.table("keep_test.t").count() == 5
    publish_table(spark, spark.range(7), "keep_test", "t", root)
    assert spark.table("keep_test.t").count() == 7


def test_partitioned_table_follows_its_last_version(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    rows = lambda n: spark.range(n).withColumn("part", F.col("id") % 3)
    publish_table(spark, rows(5), "keep_test", "parts", root, partition_by=("part",))
    publish_table(spark, rows(20).where("part > 0"), "keep_test", "parts", root, partition_by=("part",))
    assert sorted(r.id for r in spark.table("keep_test.parts").collect()) == [i for i in range(20) if i % 3]
    with pytest.raises(Exception):
        publish_table(spark, rows(3).withColumn("id", F.raise_error(F.lit("failed")).cast("bigint")), "keep_test", "parts", root, partition_by=("part",))
    assert spark.table("keep_test.parts").where("part = 1").count() == 7


def test_export_partitions_by_vintage_in_key_order(spark, medium_dir):
    root = tempfile.mkdtemp(prefix="export-")
    got = rows_of_spark(build.export_payments_by_vintage(spark, medium_dir, root=root, database="export_test"))
    assert_same_rows(got, rows_of_duck(duck_over(medium_dir), build.EXPORT_PAYMENTS_BY_VINTAGE_SQL))
    files = [os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")]
    assert files
    for path in files:
        keys = pq.ParquetFile(path).read(columns=["loan_sequence_number", "monthly_reporting_period"]).to_pylist()
        ordered = [(k["loan_sequence_number"], k["monthly_reporting_period"] or dt.date.min) for k in keys]
        assert ordered == sorted(ordered)


def test_quarantine_matches_sql_and_is_stored(spark, odd_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="quarantine-"), "values")
    got = rows_of_spark(quality.quarantine_malformed_values(spark, odd_dir, target=target))
    assert got
    assert_same_rows(got, rows_of_duck(duck_over(odd_dir), quality.QUARANTINE_MALFORMED_VALUES_SQL))
    assert spark.read.parquet(target).count() == len(got)


def test_reports_read_stored_marts(spark, odd_dir):
    from loanstar.plans import lifecycle, reports
    from loanstar.plans.star import Star

    build.build_marts(spark, odd_dir, root=tempfile.mkdtemp(prefix="marts-"), database="marts_read")
    stored = Star.from_marts(spark, odd_dir, database="marts_read")
    plan = stored.fct_loan_payments._jdf.queryExecution().analyzed().toString()
    assert "marts_read" in plan or "v-" in plan
    for job in (reports.default_rate_by_credit_band, reports.portfolio_summary, reports.default_rate_rollup,
                lifecycle.first_default, lifecycle.defaults_by_calendar_quarter):
        assert_same_rows(rows_of_spark(job(spark, stored)), rows_of_spark(job(spark, odd_dir)))

    merged = os.path.join(tempfile.mkdtemp(prefix="merged-"), "payments")
    Star.from_folder(spark, odd_dir).merged_payments.write.parquet(merged)
    with_history = Star.from_marts(spark, odd_dir, database="marts_read", merged=merged)
    for job in (servicing.roll_rate_matrix, servicing.monthly_payoff_rate, servicing.cure_rate_by_band):
        assert_same_rows(rows_of_spark(job(spark, with_history)), rows_of_spark(job(spark, odd_dir)))


def test_failed_write_repoints_no_table(spark):
    from loanstar.plans.storage import publish_tables

    root = tempfile.mkdtemp(prefix="publish-many-")
    publish_tables(spark, {"a": spark.range(2), "b": spark.range(3)}, "many_test", root)
    broken = spark.range(1).select(F.raise_error(F.lit("rebuild failed")).alias("id"))
    with pytest.raises(Exception):
        publish_tables(spark, {"a": spark.range(9), "b": broken}, "many_test", root)
    assert (spark.table("many_test.a").count(), spark.table("many_test.b").count()) == (2, 3)


def test_merged_table_is_maintained_across_runs(spark, odd_dir, tmp_path):
    target = str(tmp_path / "merged")
    first = rows_of_spark(servicing.merge_servicing_corrections(spark, odd_dir, target=target))
    again = rows_of_spark(servicing.merge_servicing_corrections(spark, odd_dir, target=target))
    assert_same_rows(again, first)
    assert_same_rows(first, rows_of_duck(duck_over(odd_dir), servicing.MERGE_SERVICING_CORRECTIONS_SQL))
