"""The star schema: two loan-grain dimensions, a calendar and two facts.

Dimensions keep whole distinct rows, never one row per loan: when a loan's
records disagree, every distinct version survives so the quality checks can
report it instead of an arbitrary one being silently chosen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.functions import rules

# The calendar covers these days, the end excluded.
CALENDAR_START = dt.date(1999, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)


def dim_borrower(stg_originations: DataFrame, null_sentinels: bool = False) -> DataFrame:
    """Borrower attributes with credit-score and debt-to-income bands.

    `null_sentinels` bands the 'not available' codes (score 9999, DTI 999)
    as 'Unknown' instead of as values.
    """
    return stg_originations.select(
        "loan_sequence_number",
        "credit_score",
        rules.credit_score_band("credit_score", null_sentinels).alias("credit_score_band"),
        "first_time_homebuyer_flag",
        "number_of_borrowers",
        "original_dti",
        rules.dti_band("original_dti", null_sentinels).alias("dti_band"),
    ).distinct()


def dim_loan_terms(stg_originations: DataFrame) -> DataFrame:
    """Loan product codes with their descriptions, state, term and IO flag."""
    return stg_originations.select(
        "loan_sequence_number",
        "loan_purpose",
        rules.loan_purpose_description("loan_purpose").alias("loan_purpose_description"),
        "amortization_type",
        "property_type",
        rules.property_type_description("property_type").alias("property_type_description"),
        "occupancy_status",
        rules.occupancy_status_description("occupancy_status").alias("occupancy_status_description"),
        "channel",
        rules.channel_description("channel").alias("channel_description"),
        "property_state",
        "original_loan_term",
        "interest_only_indicator",
    ).distinct()


FCT_LOAN_ORIGINATIONS_COLUMNS = (
    "loan_sequence_number",
    "source_vintage_year",
    "first_payment_date",
    "maturity_date",
    "original_upb",
    "original_interest_rate",
    "original_ltv",
    "original_cltv",
    "original_dti",
    "original_loan_term",
    "mi_percent",
    "number_of_units",
    "super_conforming_flag",
    "harp_indicator",
    "program_indicator",
)


def fct_loan_originations(stg_originations: DataFrame) -> DataFrame:
    """Origination-time measures of every staged record; repeats kept."""
    return stg_originations.select(*FCT_LOAN_ORIGINATIONS_COLUMNS)


PAYMENT_MEASURES = (
    "loan_sequence_number",
    "monthly_reporting_period",
    "current_actual_upb",
    "current_loan_delinquency_status",
    "loan_age",
    "remaining_months_to_maturity",
    "current_interest_rate",
    "modification_flag",
    "zero_balance_code",
    "zero_balance_effective_date",
)

PAYMENT_FLAGS = (
    "delinquency_months",
    "is_severely_delinquent",
    "zero_balance_description",
    "is_loss_event",
    "is_default_event",
)

FCT_LOAN_PAYMENTS_COLUMNS = PAYMENT_MEASURES + PAYMENT_FLAGS


def payment_flags(df: DataFrame, reo_codes=(rules.REO_STATUS,)) -> DataFrame:
    """Add the five default-rule columns to staged servicing rows.

    Each month is judged alone: a cured loan's later months are not flagged.
    `reo_codes` lists the status codes that mean REO.
    """
    status = F.col("current_loan_delinquency_status")
    code = F.col("zero_balance_code")
    return (
        df.withColumn("delinquency_months", rules.delinquency_months(status, reo_codes))
        .withColumn("is_severely_delinquent", rules.is_severely_delinquent(status, reo_codes))
        .withColumn("zero_balance_description", rules.zero_balance_description(code))
        .withColumn("is_loss_event", rules.is_loss_event(code))
        .withColumn(
            "is_default_event",
            rules.is_default_event("is_severely_delinquent", "is_loss_event"),
        )
    )


def fct_loan_payments(stg_performance: DataFrame, extra=(), reo_codes=(rules.REO_STATUS,)) -> DataFrame:
    """The monthly payment fact with the default rule; one row per staged row.

    A row-wise projection: no shuffle. `extra` keeps further staged columns
    (such as file tags) after the fact's own columns.
    """
    return payment_flags(stg_performance.select(*PAYMENT_MEASURES, *extra), reo_codes).select(
        *FCT_LOAN_PAYMENTS_COLUMNS, *extra
    )


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day in [start, end) with its calendar attributes."""
    days = (end - start).days
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, days, 1, numPartitions=1).select(day.alias("date_day")).select(
        "date_day",
        F.year("date_day").alias("year_number"),
        F.month("date_day").alias("month_number"),
        F.dayofmonth("date_day").alias("day_number"),
        F.quarter("date_day").alias("quarter_number"),
        F.trunc("date_day", "month").alias("month_start_date"),
        F.trunc("date_day", "quarter").alias("quarter_start_date"),
        F.date_format("date_day", "EEE").alias("day_name"),
        F.date_format("date_day", "MMM").alias("month_name"),
    )
