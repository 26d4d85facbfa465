"""Tables kept by reporting month, in which months are replaced together.

A run writes the new version of each month that it changes beside the old ones, and
then adds them to the table's list of versions. The list grows by one rename, so
readers see either all old months or all new ones; a run that stops before that has
changed nothing. Overwriting months in place would delete the old rows first.

    <table>/data/version=<run's own name>/monthly_reporting_period=<month>/
    <table>/versions/landing_run=<number>/

Versions that no reader needs any more are left for you to clear.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.sources.tables import RUN_COLUMN, append_run, next_run, read_if_stored

MONTH = "monthly_reporting_period"
_VERSION = "version"


def replace_months(rows: DataFrame, table: str, months: list | None = None, order: tuple = (), laid_out: bool = False) -> DataFrame:
    """Let `rows` take the place of all rows of `months`, by default those that they have; return them as stored.

    Months are dates, or None; a listed month without rows becomes empty. `rows` may come from the table itself. Files
    are sorted by the columns of `order`. Rows that are `laid_out` have few months in a partition already.
    """
    spark, version = rows.sparkSession, uuid.uuid4().hex
    path = f"{table}/data/{_VERSION}={version}"
    # The hint lets adaptive execution give each task few months, and split a month too large for one.
    dealt = rows if laid_out else rows.hint("rebalance", MONTH)
    dealt.sortWithinPartitions(MONTH, *order).write.partitionBy(MONTH).parquet(path)
    written = spark.read.schema(rows.schema).parquet(path)
    filled = {r[0] for r in written.select(MONTH).distinct().collect()}
    versions = [(m, version if m in filled else None) for m in (filled if months is None else months)]
    if versions:
        listed = spark.createDataFrame(versions, f"{MONTH} date, {_VERSION} string")
        append_run(listed.coalesce(1), f"{table}/versions", next_run(read_if_stored(spark, f"{table}/versions")))
    return written


def read_months(spark: SparkSession, table: str, months: list | None = None) -> DataFrame | None:
    """The current version of each month, or of the given `months`; None if nothing has been stored yet.

    A folder of plain Parquet files is read as it is.
    """
    listed = read_if_stored(spark, f"{table}/versions")
    if listed is None:
        plain = read_if_stored(spark, table)
        return plain if plain is None or months is None else plain.where(_is_in(months))
    # One row for each month, so this stays small.
    newest = listed.groupBy(MONTH).agg(F.max_by(_VERSION, RUN_COLUMN).alias(_VERSION)).collect()
    folders = [
        f"{table}/data/{_VERSION}={r[_VERSION]}/{MONTH}={r[MONTH] or '__HIVE_DEFAULT_PARTITION__'}"
        for r in newest
        if r[_VERSION] and (months is None or r[MONTH] in months)
    ]
    reader = spark.read.option("basePath", f"{table}/data")
    rows = reader.parquet(*folders) if folders else reader.parquet(f"{table}/data").where("false")
    return rows.drop(_VERSION).withColumn(MONTH, F.col(MONTH).cast("date"))


def _is_in(months: list) -> F.Column:
    """Rows of one of `months`, those without a month included when None is listed."""
    found = F.col(MONTH).isin([m for m in months if m is not None])
    return found | F.col(MONTH).isNull() if None in months else found
