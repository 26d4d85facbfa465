"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanstar.session import new_work_dir


def free_name(df: DataFrame, base: str) -> str:
    """`base`, with underscores added until no column of `df` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def send_short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python at most `rows` rows at a time from now on, as texts can be long.

    Spark's own limit counts rows alone, and its buffers stay allocated between tasks.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """`df` written below the shared folder and read again.

    This computes it once and cuts its lineage; the files outlive any executor.
    """
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(spark: SparkSession, df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """`df` as `stored_alone` keeps it, but removed at the end of the block; nothing computed later may read it."""
    path = new_work_dir(spark, purpose)
    with _shuffles_removed(spark):
        df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def settings(spark: SparkSession, **values) -> Iterator[None]:
    """Session settings for the queries that this block runs, with dots written as double underscores."""
    before = {key: spark.conf.get(key.replace("__", ".")) for key in values}
    for key, value in values.items():
        spark.conf.set(key.replace("__", "."), value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key.replace("__", "."), value)


def _shuffles_removed(spark: SparkSession):
    """Queries run in this block remove what they shuffled as they end."""
    return settings(spark, spark__sql__classic__shuffleDependency__fileCleanup__enabled="true")


def stored_alone(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Like `stored`, and what was shuffled on the way is removed at once, which a long job's disks may need."""
    with _shuffles_removed(spark):
        return stored(spark, df, purpose)
