"""Readers for the landed raw tables.

A landing folder holds one Parquet dataset per table, named `<table>.parquet`.
Readers return lazy DataFrames so Catalyst can prune columns and push filters
into the scan; nothing is read until an action runs.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanstar.sources.layouts import KINDS, text_schema

ORIGINATION_RECORDS = "orig_records"
SERVICING_RECORDS = "svcg_records"
INBOUND_LINES = "inbound_lines"
FILE_MANIFEST = "file_manifest"
OUTCOMES = "landing_outcomes"

# Partition column naming the run that added a row.
RUN_COLUMN = "landing_run"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`; None if nothing has been stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table, without the rows of a landing run that isn't recorded as finished."""
    table = spark.read.parquet(table_path(folder, name))
    if RUN_COLUMN not in table.columns:
        return table
    outcomes = read_if_stored(spark, table_path(folder, OUTCOMES))
    last = None if outcomes is None else outcomes.agg(F.max(RUN_COLUMN)).first()[0]
    return table.where(F.col(RUN_COLUMN) <= F.lit(-1 if last is None else last)).drop(RUN_COLUMN)


def next_run(stored: DataFrame | None) -> int:
    """Number of the run after those that a table has."""
    last = None if stored is None else stored.agg(F.max(RUN_COLUMN)).first()[0]
    return 0 if last is None else last + 1


def append_run(rows: DataFrame, table: str, run: int) -> DataFrame:
    """Add a run's folder to a table once it is complete, and read it back.

    Spark's readers pass over names with a leading underscore, so rows that are still being
    written can't be seen. What a failed try of the same run left is replaced.
    """
    spark = rows.sparkSession
    pending, final = f"{table}/_pending-{uuid.uuid4().hex}", f"{table}/{RUN_COLUMN}={run}"
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(final).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path(final)):
        rows.write.mode("overwrite").parquet(final)
    else:
        rows.write.parquet(pending)
        if not files.rename(path(pending), path(final)):
            raise OSError(f"could not rename {pending} to {final}")
    return spark.read.schema(rows.schema).parquet(final)


def origination_records(spark: SparkSession, folder: str, vintages=None) -> DataFrame:
    """Landed origination records: 32 text fields plus file_name, file_vintage, loaded_at.

    `vintages` restricts the scan to the given file vintages; the filter is
    pushed into the Parquet reader.
    """
    df = read_table(spark, folder, ORIGINATION_RECORDS)
    if vintages is not None:
        df = df.where(F.col("file_vintage").isin(list(vintages)))
    return df


def servicing_records(spark: SparkSession, folder: str, vintages=None) -> DataFrame:
    """Landed monthly servicing records: 32 text fields plus the file tags."""
    df = read_table(spark, folder, SERVICING_RECORDS)
    if vintages is not None:
        df = df.where(F.col("file_vintage").isin(list(vintages)))
    return df


def union_vintages(frames: dict) -> DataFrame:
    """Bag union of raw tables kept one per vintage, each tagged with its vintage.

    `frames` maps a vintage year to that vintage's raw table. The tag comes
    from which table a row is in, not from its dates or its loan id. Any
    number of vintages may be given; repeated rows are kept.
    """
    tagged = [df.withColumn("file_vintage", F.lit(int(year))) for year, df in sorted(frames.items())]
    result = tagged[0]
    for df in tagged[1:]:
        result = result.unionByName(df)
    return result


def vintage_tables(spark: SparkSession, folder: str, kind: str, named: list) -> DataFrame:
    """Raw tables of one kind (orig or svcg), named `vintage:table`, taken together; no tables give no rows."""
    if not named:
        return spark.createDataFrame([], text_schema(KINDS[kind]).add("file_vintage", T.IntegerType()))
    pairs = [name.split(":", 1) for name in named]
    return union_vintages({int(year): spark.read.parquet(table_path(folder, table)).select(*KINDS[kind]) for year, table in pairs})


def inbound_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of delivered files that are not landed yet."""
    return read_table(spark, folder, INBOUND_LINES)


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The provider's list of delivered files and their stated row counts."""
    return read_table(spark, folder, FILE_MANIFEST)
