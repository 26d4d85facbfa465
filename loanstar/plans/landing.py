"""Landing jobs: check delivered files and land them into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.plans.star import Star
from loanstar.sources import delivered, tables


def validate_inbound_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each delivered file not yet landed, with its line counts.

    Reads the lines of the inbound table and the provider's manifest; a file
    is accepted when every non-blank line has exactly 32 fields.
    """
    star = Star.from_folder(spark, folder)
    lines = star.inbound_lines.select(
        "file_name", delivered.strip_carriage_return(F.col("line_text")).alias("line")
    )
    return delivered.validate_lines(lines, star.file_manifest).orderBy("file_name")


def land_delivered_files(spark: SparkSession, paths, target: str, manifest: DataFrame = None) -> DataFrame:
    """Land delivered files into the raw tables under `target`; return the landed rows."""
    landing = delivered.land_files(spark, paths, target, manifest)
    return landing.rows.select(*delivered.LANDED_COLUMNS)


def landing_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What each delivered file held, whether it was accepted, the rows it has in the raw tables, and since when."""
    landed = [
        tables.read_table(spark, folder, name).groupBy("file_name").agg(F.count(F.lit(1)).alias("landed_rows"))
        for name in (tables.ORIGINATION_RECORDS, tables.SERVICING_RECORDS)
    ]
    return (
        tables.read_table(spark, folder, tables.OUTCOMES)
        .join(landed[0].unionByName(landed[1]), "file_name", "left")
        .select(
            "file_name", "lines", "blank_lines", "bad_lines", "accepted",
            F.coalesce("landed_rows", F.lit(0).cast("bigint")).alias("landed_rows"),
            "landed_at",
        )
    )


# Plain-SQL statement (DuckDB dialect) of the inbound file check.
VALIDATE_INBOUND_FILES_SQL = r"""
WITH lines AS (
    SELECT file_name, regexp_replace(line_text, '\r$', '') AS line FROM inbound_lines
),
per_file AS (
    SELECT file_name, count(*) AS lines,
           count(*) FILTER (WHERE line = '') AS blank_lines,
           count(*) FILTER (WHERE line <> '' AND len(string_split(line, '|')) <> 32) AS bad_lines
    FROM lines GROUP BY 1
)
SELECT p.file_name, p.lines, p.blank_lines, p.bad_lines, m.expected_rows,
       p.bad_lines = 0 AS accepted, m.expected_rows = p.lines AS count_matches
FROM per_file p LEFT JOIN file_manifest m ON p.file_name = m.file_name
ORDER BY 1
"""
