"""The whole chain from newly delivered files to stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanstar.operators import portfolio, staging
from loanstar.plans.build import build_marts
from loanstar.plans.star import Star
from loanstar.sources import delivered, tables
from loanstar.sources.layouts import KINDS

STAGING_VIEWS = {"orig": "stg_loan_originations", "svcg": "stg_loan_performance"}


def refresh_warehouse(
    spark: SparkSession, folder: str, deliveries, landed: str, root: str = None, database: str = "warehouse"
) -> DataFrame:
    """Land new files, then rebuild the marts from all raw rows and test them.

    `folder` holds the raw tables so far and the manifest. Files of `deliveries` not
    landed before are added to the raw tables in `landed`. Both staging results
    become views of `database`, next to the five marts and the results of their
    quality tests, so any session that shares the catalog can query them. Returns
    the rows per mart.
    """
    delivered.land_files(spark, deliveries, landed, tables.file_manifest(spark, folder))
    counts = build_marts(spark, Star.from_folders(spark, folder, landed), root, database)
    store_staging_views(spark, [folder, landed], database)
    return counts


def store_staging_views(spark: SparkSession, folders, database: str) -> None:
    """Views that type the raw tables of all `folders` when read; later landings show up in them."""
    for kind, view in STAGING_VIEWS.items():
        columns = ", ".join([*KINDS[kind], "file_vintage"])
        parts = []
        for folder in folders:
            path = tables.table_path(folder, f"{kind}_records")
            part = f"SELECT {columns} FROM parquet.`{path}`"
            if tables.RUN_COLUMN in spark.read.parquet(path).columns:
                finished = f"SELECT {tables.RUN_COLUMN} FROM parquet.`{tables.table_path(folder, tables.OUTCOMES)}`"
                part += f" WHERE {tables.RUN_COLUMN} IN ({finished})"
            parts.append(part)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {staging.staging_sql(kind, '(' + ' UNION ALL '.join(parts) + ')')}")


def vintage_volumes(spark: SparkSession, database: str = "warehouse") -> DataFrame:
    """Rows, loans and default rate of each vintage, from the stored marts."""
    return portfolio.vintage_volumes(
        spark.table(f"{database}.fct_loan_payments"), spark.table(f"{database}.fct_loan_originations")
    )
