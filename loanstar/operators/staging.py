"""Staging: type the landed raw records without dropping any row.

Each function is one projection over the raw table, so staging adds no
shuffle and Catalyst computes only the typed columns a later query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.functions.parsing import whole_number, whole_number_sql, year_month, year_month_sql
from loanstar.sources.layouts import (
    ORIGINATION_FIELDS,
    ORIGINATION_MONTHS,
    ORIGINATION_NUMBERS,
    SERVICING_FIELDS,
    SERVICING_MONTHS,
    SERVICING_NUMBERS,
)


# Fractional digits to keep when staging with `keep_fractions`: rates to
# three places, money to cents. Every other number stays whole.
FRACTION_SCALES = {
    "original_interest_rate": 3,
    "current_interest_rate": 3,
    "mi_percent": 3,
    "current_actual_upb": 2,
    "current_deferred_upb": 2,
    "mi_recoveries": 2,
    "non_mi_recoveries": 2,
    "expenses": 2,
    "legal_costs": 2,
    "maintenance_preservation_costs": 2,
    "taxes_and_insurance": 2,
    "miscellaneous_expenses": 2,
    "actual_loss_calculation": 2,
    "modification_cost": 2,
    "zero_balance_removal_upb": 2,
    "delinquent_accrued_interest": 2,
    "current_month_modification_cost": 2,
    "interest_bearing_upb": 2,
}


def _typed(field: str, numbers, months, keep_fractions: bool = False):
    if field in numbers:
        scale = FRACTION_SCALES.get(field, 0) if keep_fractions else 0
        return whole_number(field, scale).alias(field)
    if field in months:
        return year_month(field).alias(field)
    return F.col(field)


def stage_originations(raw: DataFrame, keep_tags: bool = False, keep_fractions: bool = False) -> DataFrame:
    """Typed origination records, one per raw row, repeats kept.

    Columns: loan_sequence_number, source_vintage_year (the vintage of the
    file the row came from), then the other 31 layout fields in layout
    order. With `keep_tags`, file_name and loaded_at follow. Numbers are
    whole by default (4.625 becomes 5); `keep_fractions` keeps rates to three
    places instead.
    """
    others = [f for f in ORIGINATION_FIELDS if f != "loan_sequence_number"]
    cols = [
        F.col("loan_sequence_number"),
        F.col("file_vintage").cast("int").alias("source_vintage_year"),
        *[_typed(f, ORIGINATION_NUMBERS, ORIGINATION_MONTHS, keep_fractions) for f in others],
    ]
    if keep_tags:
        cols += [F.col("file_name"), F.col("loaded_at")]
    return raw.select(*cols)


def stage_performance(raw: DataFrame, keep_tags: bool = False, keep_fractions: bool = False) -> DataFrame:
    """Typed monthly servicing records, one per raw row, repeats kept.

    The 32 layout fields in layout order; the delinquency status and the
    other code fields stay text. With `keep_tags`, file_name, file_vintage
    and loaded_at follow. `keep_fractions` keeps rates to three places and
    money to cents instead of whole numbers.
    """
    cols = [_typed(f, SERVICING_NUMBERS, SERVICING_MONTHS, keep_fractions) for f in SERVICING_FIELDS]
    if keep_tags:
        cols += [F.col("file_name"), F.col("file_vintage"), F.col("loaded_at")]
    return raw.select(*cols)


def publish_staging_views(stg_originations: DataFrame, stg_performance: DataFrame) -> None:
    """Expose both staging results as session views (not stored tables)."""
    stg_originations.createOrReplaceTempView("stg_loan_originations")
    stg_performance.createOrReplaceTempView("stg_loan_performance")


def staging_sql(kind: str, raw: str) -> str:
    """Staging of one kind of records as Spark SQL text over the relation `raw`."""
    typed = lambda field, numbers, months: (
        whole_number_sql(field) if field in numbers else year_month_sql(field) if field in months else field
    )
    if kind == "orig":
        columns = {"loan_sequence_number": "loan_sequence_number", "source_vintage_year": "CAST(file_vintage AS INT)"}
        others = [f for f in ORIGINATION_FIELDS if f != "loan_sequence_number"]
        columns |= {f: typed(f, ORIGINATION_NUMBERS, ORIGINATION_MONTHS) for f in others}
    else:
        columns = {f: typed(f, SERVICING_NUMBERS, SERVICING_MONTHS) for f in SERVICING_FIELDS}
    return "SELECT " + ", ".join(f"{value} AS {name}" for name, value in columns.items()) + f" FROM {raw}"
