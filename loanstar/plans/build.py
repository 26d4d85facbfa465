"""The build run: staging views, the five stored marts, and partitioned exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.functions.parsing import year_month
from loanstar.operators import marts as operators
from loanstar.operators import portfolio, quality, staging
from loanstar.operators.dealing import shares
from loanstar.operators.joins import lookup_join
from loanstar.operators.servicing import latest_versions
from loanstar.plans.star import Star
from loanstar.plans.star_sql import MERGED_PAYMENTS_CTE, ORIGINATION_TIE_ORDER, STAR_SCHEMA_SQL
from loanstar.plans.storage import publish_table, publish_tables
from loanstar.session import shared_dir
from loanstar.sources import tables

MART_NAMES = ("dim_date", "dim_borrower", "dim_loan_terms", "fct_loan_originations", "fct_loan_payments")
BY_LOAN = ("loan_sequence_number", "monthly_reporting_period")


def stage_originations(spark: SparkSession, folder: str, vintages=None) -> DataFrame:
    """Typed origination records of the given vintages (all by default), exposed as a view."""
    star = Star.from_folder(spark, folder, vintages)
    star.stg_originations.createOrReplaceTempView("stg_loan_originations")
    return spark.table("stg_loan_originations")


def stage_performance(spark: SparkSession, folder: str, vintages=None) -> DataFrame:
    """Typed servicing records of the given vintages (all by default), exposed as a view."""
    star = Star.from_folder(spark, folder, vintages)
    star.stg_performance.createOrReplaceTempView("stg_loan_performance")
    return spark.table("stg_loan_performance")


def dim_borrower(spark: SparkSession, folder: str) -> DataFrame:
    """Borrower dimension: distinct score, DTI and their bands per loan."""
    return Star.from_folder(spark, folder).dim_borrower


def dim_loan_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Loan-terms dimension: distinct product codes with descriptions per loan."""
    return Star.from_folder(spark, folder).dim_loan_terms


def fct_loan_originations(spark: SparkSession, folder: str) -> DataFrame:
    """Origination fact: origination-time measures of every staged record."""
    return Star.from_folder(spark, folder).fct_loan_originations


def fct_loan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly payment fact with delinquency, loss and default flags."""
    return Star.from_folder(spark, folder).fct_loan_payments


def build_marts(
    spark: SparkSession,
    folder: str,
    root: str = None,
    database: str = "marts",
    vintages=None,
) -> DataFrame:
    """Stage the raw tables and rebuild the five marts, each replaced whole.

    Staging is published as session views. Each mart is written to a new
    folder below `root` (default: the shared working folder), the five
    writes running as concurrent jobs, and the catalog tables
    `database.<mart>` are repointed only after all writes succeed, so a
    failed rebuild leaves the previous tables readable. The payment fact is
    range-partitioned and sorted by loan and month, so a single-loan lookup
    opens few files, and a very large loan is still spread by month.
    The declared quality tests then run on the stored tables and are stored
    as `database.data_quality_results`. Returns (table_name, row_count) of
    the stored marts.
    """
    star = Star.from_folder(spark, folder, vintages)
    star.publish_staging_views()
    stored = _store_marts(spark, _marts_by_loan(star), database, root)
    counts = [
        stored[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in MART_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)


def _marts_by_loan(star: Star) -> dict:
    """The five marts, the payments dealt out by ranges of loans and months.

    Finding the ranges reads all records once more, so they are dealt out as raw text and typed afterwards.
    """
    raw = star.raw_servicing.repartitionByRange(shares(star.fct_loan_payments), "loan_sequence_number", year_month("monthly_reporting_period"))
    return star.marts() | {"fct_loan_payments": operators.fct_loan_payments(staging.stage_performance(raw))}


def _merged_by_loan(star: Star) -> DataFrame:
    """The merged payments, dealt out by ranges of loans and months."""
    return star.merged_payments.drop("loaded_at").repartitionByRange(shares(star.merged_payments), *BY_LOAN)


def _store_marts(spark: SparkSession, marts: dict, database: str, root: str = None, others: dict = None) -> dict:
    """Store the five marts, and any `others`, as one set; run the quality tests on them; return the stored marts.

    The payments come dealt out by ranges of `BY_LOAN`.
    """
    root = root or shared_dir(spark)
    payments = marts["fct_loan_payments"].sortWithinPartitions(*BY_LOAN)
    publish_tables(spark, {name: marts[name] for name in MART_NAMES} | {"fct_loan_payments": payments} | (others or {}), database, root)
    stored = {name: spark.table(f"{database}.{name}") for name in MART_NAMES}
    publish_table(spark, quality.data_quality_tests(stored), database, "data_quality_results", root)
    return stored


def dim_date(spark: SparkSession, folder: str, root: str = None, database: str = "marts", rebuild: bool = True) -> DataFrame:
    """The calendar as a build run stores it; `rebuild=False` reads the one stored last."""
    if rebuild:
        build_marts(spark, folder, root, database)
    return spark.table(f"{database}.dim_date").orderBy("date_day")


def build_corrected_marts(spark: SparkSession, folder: str, root: str = None, database: str = "corrected_marts") -> DataFrame:
    """Build marts in which each loan and each loan-month counts once, and list the loans.

    Of a loan's origination records the one loaded last counts, then the one in the
    greatest file, then the greatest by its staged columns. Loans whose record has no
    original balance go to `loans_set_aside` instead. Payments are the merged ones. So
    all declared tests hold, and loading files in another order, or twice, gives the same
    marts.
    """
    star = Star.from_folder(spark, folder)
    records = latest_versions(staging.stage_originations(star.raw_originations, keep_tags=True), keys=("loan_sequence_number",))
    complete = records.where("original_upb IS NOT NULL")
    marts = star.marts() | {
        "dim_borrower": operators.dim_borrower(complete),
        "dim_loan_terms": operators.dim_loan_terms(complete),
        "fct_loan_originations": operators.fct_loan_originations(complete),
        "fct_loan_payments": _merged_by_loan(star),
    }
    stored = _store_marts(spark, marts, database, root, {"loans_set_aside": records.where("original_upb IS NULL")})
    loans = stored["fct_loan_originations"].join(stored["dim_borrower"].select("loan_sequence_number", "credit_score_band", "dti_band"), "loan_sequence_number", "left")
    return loans.join(portfolio.loan_outcomes(stored["fct_loan_payments"]), "loan_sequence_number", "left").select(
        "loan_sequence_number",
        F.col("source_vintage_year").alias("vintage_year"),
        "original_upb",
        "credit_score_band",
        "dti_band",
        F.coalesce("months_observed", F.lit(0)).cast("bigint").alias("months_reported"),
        F.coalesce("ever_defaulted", F.lit(False)).alias("ever_defaulted"),
    )


def build_from_vintage_tables(
    spark: SparkSession, folder: str, originations: list, servicing: list, root: str = None, database: str = "vintage_marts"
) -> DataFrame:
    """Build the marts from one raw table per vintage and kind, and list each vintage's loans.

    `originations` and `servicing` name the tables as `vintage:table`, such as
    `2019:orig_2019`; each is a Parquet dataset `<table>.parquet` in `folder` with the 32
    fields of its layout. A table's vintage is the one it is named with, whatever its
    rows say. A vintage may lack either table, and their order doesn't matter.
    """
    star = Star(*[tables.vintage_tables(spark, folder, kind, named) for kind, named in (("orig", originations), ("svcg", servicing))])
    star.publish_staging_views()
    stored = _store_marts(spark, _marts_by_loan(star), database, root)
    loans = stored["fct_loan_originations"].groupBy(F.col("source_vintage_year").alias("vintage_year"), "loan_sequence_number")
    outcomes = portfolio.loan_outcomes(stored["fct_loan_payments"])
    return loans.agg(F.count(F.lit(1)).alias("origination_rows")).join(outcomes, "loan_sequence_number", "left").select(
        "vintage_year",
        "loan_sequence_number",
        "origination_rows",
        F.coalesce("months_observed", F.lit(0)).cast("bigint").alias("payment_rows"),
        F.coalesce("ever_defaulted", F.lit(False)).alias("ever_defaulted"),
    )


def export_payments_by_vintage(
    spark: SparkSession, folder: str, root: str = None, database: str = "exports", partitions: int = None
) -> DataFrame:
    """Write the payment fact partitioned by vintage, files ordered by loan and month.

    Each row's vintage_year is the smallest vintage of its loan (NULL for
    loans without an origination record), attached with a lookup join that
    spreads any loan holding a large share of the rows over many tasks.
    Rows are then range-partitioned on (vintage, loan, month), so every file
    covers a narrow, sorted key range and a very large loan still spans
    several tasks. The folder is new for each run and the catalog table
    `database.payments_by_vintage` moves to it only after a complete write.
    Returns rows and distinct loans per vintage, read back from the folder.
    """
    root = root or shared_dir(spark)
    star = Star.from_folder(spark, folder)
    vintages = star.fct_loan_originations.groupBy("loan_sequence_number").agg(
        F.min("source_vintage_year").alias("vintage_year")
    )
    rows = lookup_join(star.fct_loan_payments, vintages, "loan_sequence_number")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = rows.repartitionByRange(
        n, "vintage_year", "loan_sequence_number", "monthly_reporting_period"
    ).sortWithinPartitions("vintage_year", "loan_sequence_number", "monthly_reporting_period")
    path = publish_table(spark, laid_out, database, "payments_by_vintage", root, partition_by=("vintage_year",))
    return (
        spark.read.parquet(path)
        .groupBy("vintage_year")
        .agg(F.count(F.lit(1)).alias("rows_written"), F.count_distinct("loan_sequence_number").alias("loans"))
        .orderBy(F.col("vintage_year").asc_nulls_last())
    )



# Plain-SQL statements of the staged tables and marts (DuckDB dialect), used
# to cross-check the DataFrame jobs.

STAGE_ORIGINATIONS_SQL = STAR_SCHEMA_SQL + "SELECT * FROM stg_originations"
STAGE_PERFORMANCE_SQL = STAR_SCHEMA_SQL + "SELECT * EXCLUDE (file_name, loaded_at) FROM stg_performance"
DIM_BORROWER_SQL = STAR_SCHEMA_SQL + "SELECT * FROM dim_borrower"
DIM_LOAN_TERMS_SQL = STAR_SCHEMA_SQL + "SELECT * FROM dim_loan_terms"
FCT_LOAN_ORIGINATIONS_SQL = STAR_SCHEMA_SQL + "SELECT * FROM fct_loan_originations"
FCT_LOAN_PAYMENTS_SQL = STAR_SCHEMA_SQL + "SELECT * FROM fct_loan_payments"

BUILD_MARTS_SQL = STAR_SCHEMA_SQL + """
SELECT 'dim_date' AS table_name,
       CAST(date_diff('day', DATE '1999-01-01', DATE '2026-12-31') AS BIGINT) AS row_count
UNION ALL SELECT 'dim_borrower', count(*) FROM dim_borrower
UNION ALL SELECT 'dim_loan_terms', count(*) FROM dim_loan_terms
UNION ALL SELECT 'fct_loan_originations', count(*) FROM fct_loan_originations
UNION ALL SELECT 'fct_loan_payments', count(*) FROM fct_loan_payments
"""

BUILD_CORRECTED_MARTS_SQL = STAR_SCHEMA_SQL + MERGED_PAYMENTS_CTE + f""",
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY loan_sequence_number ORDER BY loaded_at DESC, file_name DESC, {ORIGINATION_TIE_ORDER}) AS version_rank
    FROM tagged_originations
),
payments AS (
    SELECT loan_sequence_number, count(*) AS months, bool_or(is_default_event) AS defaulted FROM merged_payments GROUP BY 1
)
SELECT r.loan_sequence_number, source_vintage_year AS vintage_year, original_upb, b.credit_score_band, b.dti_band,
       coalesce(months, 0) AS months_reported, coalesce(defaulted, false) AS ever_defaulted
FROM ranked r
JOIN dim_borrower b
  ON b.loan_sequence_number = r.loan_sequence_number AND b.credit_score IS NOT DISTINCT FROM r.credit_score
 AND b.original_dti IS NOT DISTINCT FROM r.original_dti AND b.number_of_borrowers IS NOT DISTINCT FROM r.number_of_borrowers
 AND b.first_time_homebuyer_flag IS NOT DISTINCT FROM r.first_time_homebuyer_flag
LEFT JOIN payments p ON p.loan_sequence_number = r.loan_sequence_number
WHERE version_rank = 1 AND original_upb IS NOT NULL
"""

BUILD_FROM_VINTAGE_TABLES_SQL = STAR_SCHEMA_SQL + """,
payments AS (
    SELECT loan_sequence_number, count(*) AS rows, bool_or(is_default_event) AS defaulted FROM fct_loan_payments GROUP BY 1
)
SELECT source_vintage_year AS vintage_year, o.loan_sequence_number, count(*) AS origination_rows,
       coalesce(any_value(rows), 0) AS payment_rows, coalesce(any_value(defaulted), false) AS ever_defaulted
FROM fct_loan_originations o LEFT JOIN payments p ON p.loan_sequence_number = o.loan_sequence_number
GROUP BY 1, 2
"""

EXPORT_PAYMENTS_BY_VINTAGE_SQL = STAR_SCHEMA_SQL + """,
vintages AS (
    SELECT loan_sequence_number, min(source_vintage_year) AS vintage_year
    FROM fct_loan_originations GROUP BY 1
)
SELECT v.vintage_year, count(*) AS rows_written, count(DISTINCT p.loan_sequence_number) AS loans
FROM fct_loan_payments p LEFT JOIN vintages v ON p.loan_sequence_number = v.loan_sequence_number
GROUP BY 1 ORDER BY 1 NULLS LAST
"""
