"""Lenient typing of raw text fields.

Raw values arrive as text exactly as delivered. Staging types them without
ever failing a row: a value that is not well formed becomes NULL. Both rules
are plain Column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers are stored with no fractional digits: 4.625 becomes 5.
WHOLE_NUMBER = "decimal(38,0)"

# A plain decimal numeral: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
NUMERAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A year-month written as exactly six digits, yyyyMM, month 01 to 12.
YEAR_MONTH_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c, scale: int = 0) -> Column:
    """Text to decimal(38,0), rounding halves away from zero.

    Leading and trailing spaces are ignored. Anything that is not a plain
    numeral ('N/A', '1,000', 'NaN', empty text) becomes NULL, as does a value
    too large for 38 digits. `scale` keeps that many fractional digits
    instead (decimal(38,scale)), for rates and money where whole numbers
    lose information.
    """
    kind = WHOLE_NUMBER if scale == 0 else f"decimal(38,{scale})"
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(NUMERAL_PATTERN), trimmed.try_cast(kind)).cast(kind)


def is_malformed_number(c) -> Column:
    """True where a non-NULL raw value does not type as a whole number."""
    return _col(c).isNotNull() & whole_number(c).isNull()


def year_month(c) -> Column:
    """Text `yyyyMM` to the first day of that month; anything else is NULL."""
    raw = _col(c)
    return F.when(
        raw.rlike(YEAR_MONTH_PATTERN),
        F.make_date(
            F.substring(raw, 1, 4).cast("int"),
            F.substring(raw, 5, 2).cast("int"),
            F.lit(1),
        ),
    )


def whole_number_sql(field: str) -> str:
    """`whole_number` of a field as Spark SQL text, for stored views."""
    return (
        f"CAST(CASE WHEN trim({field}) RLIKE r'{NUMERAL_PATTERN}' "
        f"THEN try_cast(trim({field}) AS {WHOLE_NUMBER}) END AS {WHOLE_NUMBER})"
    )


def year_month_sql(field: str) -> str:
    """`year_month` of a field as Spark SQL text, for stored views."""
    return (
        f"CASE WHEN {field} RLIKE r'{YEAR_MONTH_PATTERN}' "
        f"THEN make_date(CAST(substring({field}, 1, 4) AS INT), CAST(substring({field}, 5, 2) AS INT), 1) END"
    )


def is_malformed_month(c) -> Column:
    """True where a non-NULL raw value does not type as a year-month."""
    return _col(c).isNotNull() & ~_col(c).rlike(YEAR_MONTH_PATTERN)
