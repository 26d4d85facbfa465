"""Data-quality jobs over the marts and the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanstar.operators import quality
from loanstar.operators.quality import SENTINELS
from loanstar.plans import build
from loanstar.plans.star import Star
from loanstar.plans.star_sql import STAR_SCHEMA_SQL, month_sql, num_sql
from loanstar.session import new_work_dir
from loanstar.sources.layouts import (
    ORIGINATION_FIELDS,
    ORIGINATION_MONTHS,
    ORIGINATION_NUMBERS,
    SERVICING_MONTHS,
    SERVICING_NUMBERS,
)


def data_quality_tests(
    spark: SparkSession, folder, database: str = "marts", root: str = None, rebuild: bool = True
) -> DataFrame:
    """The eleven declared unique and not-null tests with failures and a verdict.

    The marts are built and stored first (see `build_marts`), then every test
    runs on the stored tables, each one whether or not another failed; the
    results are stored as `database.data_quality_results` and returned. With
    `rebuild=False` the tests run again on the marts already stored in
    `database` without building them.
    """
    if rebuild:
        build.build_marts(spark, folder, root=root, database=database)
        return spark.table(f"{database}.data_quality_results")
    stored = {name: spark.table(f"{database}.{name}") for name in build.MART_NAMES}
    return quality.data_quality_tests(stored)


def duplicate_loan_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Loan ids repeated in the loan-grain marts."""
    return quality.duplicate_loan_ids(Star.from_folder(spark, folder).marts())


def null_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows with an empty required column."""
    return quality.null_required_fields(Star.from_folder(spark, folder).marts())


def check_payment_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Loan-months with more than one payment row, exact repeats told from conflicts."""
    return quality.check_payment_grain(Star.from_folder(spark, folder).fct_loan_payments)


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Servicing loans without an origination record."""
    star = Star.from_folder(spark, folder)
    return quality.orphan_payments(star.fct_loan_payments, star.fct_loan_originations)


def orphan_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Origination ids one edit away from a servicing loan without an origination record."""
    star = Star.from_folder(spark, folder)
    return quality.orphan_matches(star.fct_loan_payments, star.fct_loan_originations)


def loans_without_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Originated loans never seen in servicing."""
    star = Star.from_folder(spark, folder)
    return quality.loans_without_payments(star.fct_loan_originations, star.fct_loan_payments)


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed per file against the provider's stated counts."""
    star = Star.from_folder(spark, folder)
    return quality.reconcile_row_counts(star.raw_originations, star.raw_servicing, star.file_manifest)


def quarantine_malformed_values(spark: SparkSession, folder: str, target: str = None) -> DataFrame:
    """Write every raw value that staging types to NULL to its own table and return it.

    `target` defaults to a fresh folder below the shared working folder.
    """
    star = Star.from_folder(spark, folder)
    target = target or new_work_dir(spark, "quarantine")
    quality.quarantine_malformed_values(star.raw_originations, star.raw_servicing).write.mode(
        "errorifexists"
    ).parquet(target)
    return spark.read.parquet(target)


def sentinel_values_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of 'not available' sentinels in numeric fields."""
    star = Star.from_folder(spark, folder)
    return quality.sentinel_values_report(spark, star.raw_originations, star.raw_servicing)


def conflicting_originations(spark: SparkSession, folder: str) -> DataFrame:
    """Loans whose origination records disagree, with the differing fields and files."""
    return quality.conflicting_originations(Star.from_folder(spark, folder).raw_originations)


# Plain-SQL statements (DuckDB dialect) of the quality jobs.

def _typed_fields_sql(source: str, numbers, months, period: str) -> str:
    checks = [
        f"SELECT '{source}' AS source, file_name, loan_sequence_number, {period} AS reporting_period, "
        f"'{f}' AS field, {f} AS raw_value FROM {'orig_records' if source == 'orig' else 'svcg_records'} "
        f"WHERE {f} IS NOT NULL AND {num_sql(f)} IS NULL"
        for f in numbers
    ] + [
        f"SELECT '{source}', file_name, loan_sequence_number, {period}, '{f}', {f} "
        f"FROM {'orig_records' if source == 'orig' else 'svcg_records'} "
        f"WHERE {f} IS NOT NULL AND {month_sql(f)} IS NULL"
        for f in months
    ]
    return "\nUNION ALL ".join(checks)


QUARANTINE_MALFORMED_VALUES_SQL = (
    _typed_fields_sql("orig", ORIGINATION_NUMBERS, ORIGINATION_MONTHS, "CAST(NULL AS VARCHAR)")
    + "\nUNION ALL "
    + _typed_fields_sql("svcg", SERVICING_NUMBERS, SERVICING_MONTHS, "monthly_reporting_period")
)

ORPHAN_MATCHES_SQL = STAR_SCHEMA_SQL + """,
known AS (SELECT DISTINCT loan_sequence_number AS loan FROM fct_loan_originations),
orphans AS (SELECT DISTINCT loan_sequence_number AS loan FROM fct_loan_payments WHERE loan_sequence_number NOT IN (SELECT loan FROM known))
SELECT o.loan AS loan_sequence_number, k.loan AS likely_loan FROM orphans o JOIN known k ON levenshtein(o.loan, k.loan) = 1
"""

_DATE_SPINE = """,
dim_date AS (
    SELECT CAST(range AS DATE) AS date_day
    FROM range(TIMESTAMP '1999-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY)
)
"""

DATA_QUALITY_TESTS_SQL = STAR_SCHEMA_SQL + _DATE_SPINE + """,
results AS (
    SELECT 'dim_date' AS table_name, 'date_day' AS column_name, 'unique' AS test,
           (SELECT count(*) FROM (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'dim_date', 'date_day', 'not_null', (SELECT count(*) FROM dim_date WHERE date_day IS NULL)
    UNION ALL SELECT 'dim_borrower', 'loan_sequence_number', 'unique',
           (SELECT count(*) FROM (SELECT loan_sequence_number FROM dim_borrower WHERE loan_sequence_number IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_borrower', 'loan_sequence_number', 'not_null',
           (SELECT count(*) FROM dim_borrower WHERE loan_sequence_number IS NULL)
    UNION ALL SELECT 'dim_loan_terms', 'loan_sequence_number', 'unique',
           (SELECT count(*) FROM (SELECT loan_sequence_number FROM dim_loan_terms WHERE loan_sequence_number IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_loan_terms', 'loan_sequence_number', 'not_null',
           (SELECT count(*) FROM dim_loan_terms WHERE loan_sequence_number IS NULL)
    UNION ALL SELECT 'fct_loan_originations', 'loan_sequence_number', 'unique',
           (SELECT count(*) FROM (SELECT loan_sequence_number FROM fct_loan_originations
                                  WHERE loan_sequence_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'fct_loan_originations', 'loan_sequence_number', 'not_null',
           (SELECT count(*) FROM fct_loan_originations WHERE loan_sequence_number IS NULL)
    UNION ALL SELECT 'fct_loan_originations', 'original_upb', 'not_null',
           (SELECT count(*) FROM fct_loan_originations WHERE original_upb IS NULL)
    UNION ALL SELECT 'fct_loan_payments', 'loan_sequence_number', 'not_null',
           (SELECT count(*) FROM fct_loan_payments WHERE loan_sequence_number IS NULL)
    UNION ALL SELECT 'fct_loan_payments', 'monthly_reporting_period', 'not_null',
           (SELECT count(*) FROM fct_loan_payments WHERE monthly_reporting_period IS NULL)
)
SELECT table_name, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM results
"""

DUPLICATE_LOAN_IDS_SQL = STAR_SCHEMA_SQL + """
SELECT 'dim_borrower' AS table_name, loan_sequence_number, count(*) AS row_count
FROM dim_borrower WHERE loan_sequence_number IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'dim_loan_terms', loan_sequence_number, count(*)
FROM dim_loan_terms WHERE loan_sequence_number IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'fct_loan_originations', loan_sequence_number, count(*)
FROM fct_loan_originations WHERE loan_sequence_number IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

NULL_REQUIRED_FIELDS_SQL = STAR_SCHEMA_SQL + """
SELECT 'dim_borrower' AS table_name, 'loan_sequence_number' AS column_name, loan_sequence_number
FROM dim_borrower WHERE loan_sequence_number IS NULL
UNION ALL SELECT 'dim_loan_terms', 'loan_sequence_number', loan_sequence_number
FROM dim_loan_terms WHERE loan_sequence_number IS NULL
UNION ALL SELECT 'fct_loan_originations', 'loan_sequence_number', loan_sequence_number
FROM fct_loan_originations WHERE loan_sequence_number IS NULL
UNION ALL SELECT 'fct_loan_originations', 'original_upb', loan_sequence_number
FROM fct_loan_originations WHERE original_upb IS NULL
UNION ALL SELECT 'fct_loan_payments', 'loan_sequence_number', loan_sequence_number
FROM fct_loan_payments WHERE loan_sequence_number IS NULL
UNION ALL SELECT 'fct_loan_payments', 'monthly_reporting_period', loan_sequence_number
FROM fct_loan_payments WHERE monthly_reporting_period IS NULL
"""

CHECK_PAYMENT_GRAIN_SQL = STAR_SCHEMA_SQL + """
SELECT loan_sequence_number, monthly_reporting_period, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fct_loan_payments q
         WHERE q.loan_sequence_number IS NOT DISTINCT FROM p.loan_sequence_number
           AND q.monthly_reporting_period = p.monthly_reporting_period)) AS distinct_rows
FROM fct_loan_payments p WHERE monthly_reporting_period IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""

ORPHAN_PAYMENTS_SQL = STAR_SCHEMA_SQL + """
SELECT loan_sequence_number, count(*) AS payment_rows,
       min(monthly_reporting_period) AS first_month, max(monthly_reporting_period) AS last_month
FROM fct_loan_payments p
WHERE NOT EXISTS (SELECT 1 FROM fct_loan_originations o WHERE o.loan_sequence_number = p.loan_sequence_number)
GROUP BY 1
"""

LOANS_WITHOUT_PAYMENTS_SQL = STAR_SCHEMA_SQL + """
SELECT loan_sequence_number, source_vintage_year, max(original_upb) AS original_upb
FROM fct_loan_originations o
WHERE NOT EXISTS (SELECT 1 FROM fct_loan_payments p WHERE p.loan_sequence_number = o.loan_sequence_number)
GROUP BY 1, 2
"""

RECONCILE_ROW_COUNTS_SQL = """
WITH landed AS (
    SELECT file_name, count(*) AS loaded_rows, min(kind) AS landed_kind FROM (
        SELECT file_name, 'orig' AS kind FROM orig_records
        UNION ALL SELECT file_name, 'svcg' FROM svcg_records) GROUP BY 1
),
files AS (
    SELECT file_name FROM landed UNION SELECT file_name FROM file_manifest
)
SELECT f.file_name, coalesce(m.file_kind, l.landed_kind) AS file_kind,
       CAST(coalesce(l.loaded_rows, 0) AS BIGINT) AS loaded_rows, m.expected_rows,
       CAST(coalesce(l.loaded_rows, 0) - m.expected_rows AS BIGINT) AS difference,
       CASE WHEN m.file_name IS NULL THEN 'unlisted'
            WHEN coalesce(l.loaded_rows, 0) = 0 THEN 'missing'
            WHEN coalesce(l.loaded_rows, 0) = m.expected_rows THEN 'match'
            WHEN coalesce(l.loaded_rows, 0) > m.expected_rows THEN 'extra'
            ELSE 'short' END AS status
FROM files f LEFT JOIN landed l ON f.file_name = l.file_name LEFT JOIN file_manifest m ON f.file_name = m.file_name
"""

SENTINEL_VALUES_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{source}' AS source, '{field}' AS field, CAST({value} AS BIGINT) AS sentinel, "
    f"count(*) AS rows, count(DISTINCT loan_sequence_number) AS loans "
    f"FROM {'orig_records' if source == 'orig' else 'svcg_records'} WHERE {num_sql(field)} = {value}"
    for source, field, value in SENTINELS
)

CONFLICTING_ORIGINATIONS_SQL = (
    "WITH per_loan AS (SELECT loan_sequence_number, count(*) AS records, "
    "count(DISTINCT (" + ", ".join(f"coalesce({f}, chr(0))" for f in ORIGINATION_FIELDS) + ")) AS versions, "
    "list(DISTINCT file_name ORDER BY file_name) AS file_names, "
    + ", ".join(
        f"(count(DISTINCT {f}) + max(CASE WHEN {f} IS NULL THEN 1 ELSE 0 END) > 1) AS {f}__differs"
        for f in ORIGINATION_FIELDS
        if f != "loan_sequence_number"
    )
    + " FROM orig_records GROUP BY 1) "
    "SELECT loan_sequence_number, records, versions, list_sort(list_filter(["
    + ", ".join(
        f"CASE WHEN {f}__differs THEN '{f}' END" for f in ORIGINATION_FIELDS if f != "loan_sequence_number"
    )
    + "], lambda x: x IS NOT NULL)) AS differing_fields, file_names FROM per_loan WHERE versions > 1"
)
