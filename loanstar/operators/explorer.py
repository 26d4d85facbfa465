"""Loan explorer: filter lists, profile search and single-loan history.

Filter values and loan ids are compared as literal column values, never
spliced into query text, so no input can change the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAN = "loan_sequence_number"
MONTH = "monthly_reporting_period"

SEARCH_COLUMNS = (
    "loan_sequence_number",
    "property_state",
    "credit_score",
    "credit_score_band",
    "loan_purpose_description",
    "occupancy_status_description",
    "original_upb",
    "original_interest_rate",
    "vintage_year",
)

HISTORY_COLUMNS = (
    "monthly_reporting_period",
    "current_actual_upb",
    "delinquency_months",
    "is_severely_delinquent",
    "is_default_event",
)

SEARCH_LIMIT = 200


def distinct_states(stg_originations: DataFrame) -> DataFrame:
    """Distinct non-NULL property states exactly as stored, sorted.

    The states of the loan-terms dimension are those of the staged records,
    so this reads one column of the raw table.
    """
    return (
        stg_originations.select("property_state")
        .where(F.col("property_state").isNotNull())
        .distinct()
        .orderBy("property_state")
    )


def loan_profile(originations: DataFrame, borrower: DataFrame, terms: DataFrame) -> DataFrame:
    """One wide row per matching (origination, borrower, terms) combination of a loan.

    Loans that never reported a payment are included.
    """
    o = originations.select(
        LOAN,
        "source_vintage_year",
        "original_upb",
        "original_interest_rate",
        "original_dti",
        "original_loan_term",
    )
    b = borrower.select(LOAN, "credit_score", "credit_score_band", "dti_band")
    t = terms.select(
        LOAN,
        "loan_purpose_description",
        "occupancy_status_description",
        "property_type_description",
        "channel_description",
        "property_state",
    )
    return o.join(b, LOAN).join(t, LOAN)


def search_loans(
    originations: DataFrame,
    borrower: DataFrame,
    terms: DataFrame,
    state: str = None,
    band: str = None,
    vintage: int = None,
    limit: int = SEARCH_LIMIT,
) -> DataFrame:
    """Loans matching the given filters (None means all), at most `limit` rows.

    Filters apply to each input before the joins, so state and vintage reach
    the Parquet scan. The result is ordered by every output column, NULLs
    last, and the top rows are taken with a bounded per-task top-k.
    """
    o = originations.select(
        LOAN, "original_upb", "original_interest_rate", F.col("source_vintage_year").alias("vintage_year")
    )
    b = borrower.select(LOAN, "credit_score", "credit_score_band")
    t = terms.select(LOAN, "property_state", "loan_purpose_description", "occupancy_status_description")
    if state is not None:
        t = t.where(F.col("property_state") == F.lit(state))
    if band is not None:
        b = b.where(F.col("credit_score_band") == F.lit(band))
    if vintage is not None:
        o = o.where(F.col("vintage_year") == F.lit(int(vintage)))
    rows = o.join(b, LOAN).join(t, LOAN).select(*SEARCH_COLUMNS)
    return rows.orderBy(*[F.col(c).asc_nulls_last() for c in SEARCH_COLUMNS]).limit(limit)


def loan_history(payments: DataFrame, loan_id: str) -> DataFrame:
    """Every payment row of one loan, repeats kept, in month order (NULL last)."""
    return (
        payments.where(F.col(LOAN) == F.lit(loan_id))
        .select(*HISTORY_COLUMNS)
        .orderBy(F.col(MONTH).asc_nulls_last())
    )
