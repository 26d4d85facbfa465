"""Fixed positional layouts of the delivered loan files.

Both file kinds are headerless and pipe-delimited with exactly 32 fields per
line. Position is the only thing that names a field, so these tuples are the
single definition of what each field means. Every raw field is text.
"""

from __future__ import annotations

from pyspark.sql import types as T

FIELD_COUNT = 32
DELIMITER = "|"

# Origination layout: the 32 field names in file order.
ORIGINATION_FIELDS = (
    "credit_score",
    "first_payment_date",
    "first_time_homebuyer_flag",
    "maturity_date",
    "msa_or_metro_division",
    "mi_percent",
    "number_of_units",
    "occupancy_status",
    "original_cltv",
    "original_dti",
    "original_upb",
    "original_ltv",
    "original_interest_rate",
    "channel",
    "ppm_flag",
    "amortization_type",
    "property_state",
    "property_type",
    "postal_code",
    "loan_sequence_number",
    "loan_purpose",
    "original_loan_term",
    "number_of_borrowers",
    "seller_name",
    "servicer_name",
    "super_conforming_flag",
    "pre_harp_loan_sequence_number",
    "program_indicator",
    "harp_indicator",
    "property_valuation_method",
    "interest_only_indicator",
    "mi_cancellation_indicator",
)

# Monthly servicing layout: the 32 field names in file order.
SERVICING_FIELDS = (
    "loan_sequence_number",
    "monthly_reporting_period",
    "current_actual_upb",
    "current_loan_delinquency_status",
    "loan_age",
    "remaining_months_to_maturity",
    "defect_settlement_date",
    "modification_flag",
    "zero_balance_code",
    "zero_balance_effective_date",
    "current_interest_rate",
    "current_deferred_upb",
    "ddlpi",
    "mi_recoveries",
    "net_sales_proceeds",
    "non_mi_recoveries",
    "expenses",
    "legal_costs",
    "maintenance_preservation_costs",
    "taxes_and_insurance",
    "miscellaneous_expenses",
    "actual_loss_calculation",
    "modification_cost",
    "step_modification_flag",
    "deferred_payment_plan",
    "estimated_ltv",
    "zero_balance_removal_upb",
    "delinquent_accrued_interest",
    "delinquency_due_to_disaster",
    "borrower_assistance_status_code",
    "current_month_modification_cost",
    "interest_bearing_upb",
)

# Origination fields typed as whole numbers by staging.
ORIGINATION_NUMBERS = (
    "credit_score",
    "mi_percent",
    "number_of_units",
    "original_cltv",
    "original_dti",
    "original_upb",
    "original_ltv",
    "original_interest_rate",
    "original_loan_term",
    "number_of_borrowers",
)

# Origination fields typed as year-months by staging.
ORIGINATION_MONTHS = ("first_payment_date", "maturity_date")

# Servicing fields typed as whole numbers by staging.
SERVICING_NUMBERS = (
    "current_actual_upb",
    "loan_age",
    "remaining_months_to_maturity",
    "zero_balance_code",
    "current_interest_rate",
    "current_deferred_upb",
    "mi_recoveries",
    "non_mi_recoveries",
    "expenses",
    "legal_costs",
    "maintenance_preservation_costs",
    "taxes_and_insurance",
    "miscellaneous_expenses",
    "actual_loss_calculation",
    "modification_cost",
    "estimated_ltv",
    "zero_balance_removal_upb",
    "delinquent_accrued_interest",
    "current_month_modification_cost",
    "interest_bearing_upb",
)

# Servicing fields typed as year-months by staging.
SERVICING_MONTHS = (
    "monthly_reporting_period",
    "defect_settlement_date",
    "zero_balance_effective_date",
    "ddlpi",
)

# Tags every landed row carries besides its 32 fields.
FILE_TAGS = ("file_name", "file_vintage", "loaded_at")

KINDS = {"orig": ORIGINATION_FIELDS, "svcg": SERVICING_FIELDS}

# Position (0-based) of the loan id in each layout.
LOAN_ID_POSITION = {kind: fields.index("loan_sequence_number") for kind, fields in KINDS.items()}


def text_schema(fields) -> T.StructType:
    """All-text schema of one layout, every field nullable."""
    return T.StructType([T.StructField(name, T.StringType(), True) for name in fields])
