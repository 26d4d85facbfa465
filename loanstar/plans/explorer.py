"""Loan explorer jobs: the state filter list, profile search and payment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanstar.operators import explorer
from loanstar.plans.star import Star
from loanstar.plans.star_sql import STAR_SCHEMA_SQL


def distinct_states(spark: SparkSession, folder: str) -> DataFrame:
    """Property states offered as a filter, exactly as stored."""
    return explorer.distinct_states(Star.from_folder(spark, folder).stg_originations)


def loan_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per loan (per matching combination of its records)."""
    star = Star.from_folder(spark, folder)
    return explorer.loan_profile(star.fct_loan_originations, star.dim_borrower, star.dim_loan_terms)


def search_loans(spark: SparkSession, folder: str, state: str = None, band: str = None, vintage: int = None) -> DataFrame:
    """Loans matching optional state, credit band and vintage filters; at most 200 rows."""
    star = Star.from_folder(spark, folder)
    return explorer.search_loans(
        star.fct_loan_originations, star.dim_borrower, star.dim_loan_terms, state=state, band=band, vintage=vintage
    )


def loan_history(spark: SparkSession, folder: str, loan_id: str) -> DataFrame:
    """Every monthly payment row of one loan, in month order."""
    return explorer.loan_history(Star.from_folder(spark, folder).fct_loan_payments, loan_id)


# Plain-SQL statements (DuckDB dialect) of the parameter-free explorer jobs.

DISTINCT_STATES_SQL = STAR_SCHEMA_SQL + """
SELECT DISTINCT property_state FROM dim_loan_terms WHERE property_state IS NOT NULL ORDER BY 1
"""

LOAN_PROFILE_SQL = STAR_SCHEMA_SQL + """
SELECT o.loan_sequence_number, o.source_vintage_year, o.original_upb, o.original_interest_rate,
       o.original_dti, o.original_loan_term, b.credit_score, b.credit_score_band, b.dti_band,
       t.loan_purpose_description, t.occupancy_status_description, t.property_type_description,
       t.channel_description, t.property_state
FROM fct_loan_originations o
JOIN dim_borrower b ON o.loan_sequence_number = b.loan_sequence_number
JOIN dim_loan_terms t ON o.loan_sequence_number = t.loan_sequence_number
"""

# The unfiltered search: the first 200 profile rows in full column order.
SEARCH_ALL_LOANS_SQL = STAR_SCHEMA_SQL + """
SELECT o.loan_sequence_number, t.property_state, b.credit_score, b.credit_score_band,
       t.loan_purpose_description, t.occupancy_status_description, o.original_upb,
       o.original_interest_rate, o.source_vintage_year AS vintage_year
FROM fct_loan_originations o
JOIN dim_borrower b ON o.loan_sequence_number = b.loan_sequence_number
JOIN dim_loan_terms t ON o.loan_sequence_number = t.loan_sequence_number
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST, 5 NULLS LAST, 6 NULLS LAST,
         7 NULLS LAST, 8 NULLS LAST, 9 NULLS LAST
LIMIT 200
"""
