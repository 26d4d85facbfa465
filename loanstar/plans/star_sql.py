"""The staged tables and marts written as plain SQL (DuckDB dialect).

These statements restate the typing and default rules independently of the
DataFrame code, over tables registered under their landed names
(orig_records, svcg_records). Tests run them next to the Spark jobs and
compare results. `STAR_SCHEMA_SQL` is a WITH clause defining
stg_originations, stg_performance, dim_borrower, dim_loan_terms,
fct_loan_originations and fct_loan_payments; a query appends its SELECT.
"""

from __future__ import annotations

from loanstar.sources.layouts import (
    ORIGINATION_FIELDS,
    ORIGINATION_MONTHS,
    ORIGINATION_NUMBERS,
    SERVICING_FIELDS,
    SERVICING_MONTHS,
    SERVICING_NUMBERS,
)

NUMERAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
YEAR_MONTH = r"[0-9]{4}(0[1-9]|1[0-2])"


def num_sql(x: str) -> str:
    """Whole number of a raw text, NULL unless a plain numeral."""
    return (
        f"(CASE WHEN regexp_full_match(trim({x}, ' '), '{NUMERAL}') "
        f"THEN TRY_CAST(trim({x}, ' ') AS DECIMAL(38,0)) END)"
    )


def month_sql(x: str) -> str:
    """First day of a yyyyMM text, NULL unless exactly six digits with a valid month."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{YEAR_MONTH}') "
        f"THEN make_date(CAST(substr({x}, 1, 4) AS INTEGER), CAST(substr({x}, 5, 2) AS INTEGER), 1) END)"
    )


def _typed(field: str, numbers, months) -> str:
    if field in numbers:
        return f"{num_sql(field)} AS {field}"
    if field in months:
        return f"{month_sql(field)} AS {field}"
    return field


STG_ORIGINATIONS_SELECT = (
    "SELECT loan_sequence_number, CAST(file_vintage AS INTEGER) AS source_vintage_year, "
    + ", ".join(
        _typed(f, ORIGINATION_NUMBERS, ORIGINATION_MONTHS)
        for f in ORIGINATION_FIELDS
        if f != "loan_sequence_number"
    )
    + ", file_name, loaded_at FROM orig_records"
)

# Order of staged origination columns after the loan and the load tags.
ORIGINATION_TIE_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in ("source_vintage_year", *[f for f in ORIGINATION_FIELDS if f != "loan_sequence_number"])
)

STG_PERFORMANCE_SELECT = (
    "SELECT "
    + ", ".join(_typed(f, SERVICING_NUMBERS, SERVICING_MONTHS) for f in SERVICING_FIELDS)
    + ", file_name, loaded_at FROM svcg_records"
)

PAYMENT_FLAGS_SQL = f"""
    CASE WHEN current_loan_delinquency_status = 'R' THEN NULL
         ELSE {num_sql('current_loan_delinquency_status')} END AS delinquency_months,
    COALESCE(current_loan_delinquency_status = 'R'
             OR {num_sql('current_loan_delinquency_status')} >= 3, false) AS is_severely_delinquent,
    CASE zero_balance_code
         WHEN 1 THEN 'Prepaid or Matured' WHEN 2 THEN 'Third Party Sale'
         WHEN 3 THEN 'Short Sale/Charge-off' WHEN 6 THEN 'Repurchased'
         WHEN 9 THEN 'REO Disposition' WHEN 15 THEN 'Non-Performing/Reperforming'
         WHEN 16 THEN 'Reperforming Loan Removal' END AS zero_balance_description,
    COALESCE(zero_balance_code IN (3, 9), false) AS is_loss_event
"""

STAR_SCHEMA_SQL = f"""
WITH tagged_originations AS ({STG_ORIGINATIONS_SELECT}),
stg_originations AS (SELECT * EXCLUDE (file_name, loaded_at) FROM tagged_originations),
stg_performance AS ({STG_PERFORMANCE_SELECT}),
dim_borrower AS (
    SELECT DISTINCT loan_sequence_number, credit_score,
        CASE WHEN credit_score IS NULL THEN 'Unknown'
             WHEN credit_score >= 740 THEN 'Excellent (740+)'
             WHEN credit_score >= 670 THEN 'Good (670-739)'
             WHEN credit_score >= 580 THEN 'Fair (580-669)'
             ELSE 'Poor (<580)' END AS credit_score_band,
        first_time_homebuyer_flag, number_of_borrowers, original_dti,
        CASE WHEN original_dti IS NULL THEN 'Unknown'
             WHEN original_dti <= 36 THEN 'Low DTI (<=36%)'
             WHEN original_dti <= 43 THEN 'Moderate DTI (37-43%)'
             ELSE 'High DTI (>43%)' END AS dti_band
    FROM stg_originations
),
dim_loan_terms AS (
    SELECT DISTINCT loan_sequence_number,
        loan_purpose,
        CASE loan_purpose WHEN 'P' THEN 'Purchase' WHEN 'C' THEN 'Cash-Out Refinance'
             WHEN 'N' THEN 'No Cash-Out Refinance' WHEN 'R' THEN 'Refinance (Not Specified)'
             ELSE 'Unknown' END AS loan_purpose_description,
        amortization_type,
        property_type,
        CASE property_type WHEN 'SF' THEN 'Single Family' WHEN 'PU' THEN 'PUD' WHEN 'CO' THEN 'Condo'
             WHEN 'CP' THEN 'Co-op' WHEN 'MH' THEN 'Manufactured Housing'
             ELSE 'Unknown' END AS property_type_description,
        occupancy_status,
        CASE occupancy_status WHEN 'P' THEN 'Primary Residence' WHEN 'S' THEN 'Second Home'
             WHEN 'I' THEN 'Investment Property' ELSE 'Unknown' END AS occupancy_status_description,
        channel,
        CASE channel WHEN 'R' THEN 'Retail' WHEN 'B' THEN 'Broker' WHEN 'C' THEN 'Correspondent'
             WHEN 'T' THEN 'Third Party Originator (Not Specified)'
             ELSE 'Unknown' END AS channel_description,
        property_state, original_loan_term, interest_only_indicator
    FROM stg_originations
),
fct_loan_originations AS (
    SELECT loan_sequence_number, source_vintage_year, first_payment_date, maturity_date,
        original_upb, original_interest_rate, original_ltv, original_cltv, original_dti,
        original_loan_term, mi_percent, number_of_units, super_conforming_flag,
        harp_indicator, program_indicator
    FROM stg_originations
),
flagged AS (
    SELECT *, {PAYMENT_FLAGS_SQL} FROM stg_performance
),
tagged_payments AS (
    SELECT loan_sequence_number, monthly_reporting_period, current_actual_upb,
        current_loan_delinquency_status, loan_age, remaining_months_to_maturity,
        current_interest_rate, modification_flag, zero_balance_code,
        zero_balance_effective_date, delinquency_months, is_severely_delinquent,
        zero_balance_description, is_loss_event,
        (is_severely_delinquent OR is_loss_event) AS is_default_event,
        file_name, loaded_at
    FROM flagged
),
fct_loan_payments AS (
    SELECT * EXCLUDE (file_name, loaded_at) FROM tagged_payments
)
"""

# Columns of the payment fact after the key and the load tags, in the order the
# DataFrame merge compares them to break remaining ties.
_PAYMENT_TIE_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "current_actual_upb", "current_loan_delinquency_status", "loan_age", "remaining_months_to_maturity",
        "current_interest_rate", "modification_flag", "zero_balance_code", "zero_balance_effective_date",
        "delinquency_months", "is_severely_delinquent", "zero_balance_description", "is_loss_event",
        "is_default_event",
    )
)

# Merged payments: one row per (loan, non-NULL month), the latest load winning,
# then the greatest file name. Appended to STAR_SCHEMA_SQL as a further CTE.
MERGED_PAYMENTS_CTE = f""",
merged_payments AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY loan_sequence_number, monthly_reporting_period
            ORDER BY loaded_at DESC, file_name DESC, {_PAYMENT_TIE_ORDER}) AS version_rank
        FROM tagged_payments WHERE monthly_reporting_period IS NOT NULL
    ) WHERE version_rank = 1
)
"""

# Order of staged servicing columns after the key and the load tags: those of the
# payment fact first, so that ties go to the row that the merged payments keep.
_FACT_MEASURES = (
    "current_actual_upb", "current_loan_delinquency_status", "loan_age", "remaining_months_to_maturity",
    "current_interest_rate", "modification_flag", "zero_balance_code", "zero_balance_effective_date",
)
STAGED_TIE_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        *_FACT_MEASURES,
        *[f for f in SERVICING_FIELDS if f not in (*_FACT_MEASURES, "loan_sequence_number", "monthly_reporting_period")],
    )
)
