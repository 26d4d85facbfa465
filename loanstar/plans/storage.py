"""Storing tables so a failed rebuild never destroys the previous version.

A rebuild writes to a fresh folder. Only after the write has completed does
the catalog entry move to the new folder, so readers see either the old
complete table or the new complete table. Overwriting a folder in place
would delete the old files before the new ones exist.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def version_path(root: str, database: str, name: str) -> str:
    return f"{root.rstrip('/')}/{database}/{name}/v-{uuid.uuid4().hex}"


def point_table(spark: SparkSession, database: str, name: str, path: str, schema) -> None:
    """Make `database.name` read the Parquet folder `path`."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    qualified = f"{database}.{name}"
    if spark.catalog.tableExists(qualified):
        # A moved table would keep its partitions in the old folder, so a partitioned one is named anew.
        partitioned = any(c.isPartition for c in spark.catalog.listColumns(qualified))
        if not partitioned and spark.table(qualified).schema == schema:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            spark.catalog.refreshTable(qualified)
            return
        spark.sql(f"DROP TABLE {qualified}")
    spark.catalog.createTable(qualified, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(qualified)):
        spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")


def _stored_at(spark: SparkSession, qualified: str) -> tuple | None:
    """Folder and schema that a catalog table has now; None if there is no such table."""
    if not spark.catalog.tableExists(qualified):
        return None
    (found,) = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'").select("data_type").collect()
    return found[0], spark.table(qualified).schema


def point_tables(spark: SparkSession, database: str, paths: dict) -> None:
    """Make several tables read new folders; if one can't, all read their old folders again."""
    before = {}
    try:
        for name, path in paths.items():
            before[name] = _stored_at(spark, f"{database}.{name}")
            point_table(spark, database, name, path, spark.read.parquet(path).schema)
    except Exception:
        for name, old in before.items():
            if old is None:
                spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
            else:
                point_table(spark, database, name, *old)
        raise


def write_version(df: DataFrame, database: str, name: str, root: str, partition_by=()) -> str:
    """Write `df` to a new version folder of `database.name` below `root`; return the folder."""
    path = version_path(root, database, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish_tables(spark: SparkSession, frames: dict, database: str, root: str) -> dict:
    """Write several tables concurrently, then repoint all of them.

    The writes run as concurrent Spark jobs, so small dimensions do not wait
    behind the large fact. No table is repointed unless every write
    succeeded, and a failure while repointing takes back what was done, so a failed
    rebuild leaves all previous tables readable and consistent with each other.
    Returns the folder written per table.
    """
    names = list(frames)
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {name: pool.submit(write_version, frames[name], database, name, root) for name in names}
        paths = {name: futures[name].result() for name in names}
    point_tables(spark, database, paths)
    return paths


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    name: str,
    root: str,
    partition_by=(),
) -> str:
    """Write `df` to a new version folder below `root`, then repoint the table.

    Returns the folder written. Earlier version folders are left in place for
    readers that still hold them; removing old versions is a retention policy
    outside this job.
    """
    path = write_version(df, database, name, root, partition_by)
    point_table(spark, database, name, path, spark.read.parquet(path).schema)
    return path
