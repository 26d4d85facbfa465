"""Business rules of the mortgage-risk model, as Column expressions.

Rules are evaluated in order and the first match wins. Codes are compared
exactly as stored: no trimming and no case folding, so ' C' or 'p' are not
recognised codes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanstar.functions.parsing import whole_number

# Credit-score bands: (lower bound, label), checked from the top.
CREDIT_SCORE_BANDS = (
    (740, "Excellent (740+)"),
    (670, "Good (670-739)"),
    (580, "Fair (580-669)"),
)
CREDIT_SCORE_FLOOR_BAND = "Poor (<580)"

# Debt-to-income bands: (upper bound, label), checked from the bottom.
DTI_BANDS = (
    (36, "Low DTI (<=36%)"),
    (43, "Moderate DTI (37-43%)"),
)
DTI_CEILING_BAND = "High DTI (>43%)"

UNKNOWN = "Unknown"

# Original loan-to-value bands: (upper bound, label), checked from the bottom.
LTV_BANDS = (
    (80, "LTV <=80%"),
    (90, "LTV 81-90%"),
    (95, "LTV 91-95%"),
)
LTV_CEILING_BAND = "LTV >95%"

# Loan-to-value code meaning 'not available'.
LTV_NOT_AVAILABLE = 999

# Credit-score and debt-to-income codes meaning 'not available'.
CREDIT_SCORE_NOT_AVAILABLE = 9999
DTI_NOT_AVAILABLE = 999

# Loan purpose codes and their descriptions.
LOAN_PURPOSES = {
    "P": "Purchase",
    "C": "Cash-Out Refinance",
    "N": "No Cash-Out Refinance",
    "R": "Refinance (Not Specified)",
}

# Property type codes and their descriptions.
PROPERTY_TYPES = {
    "SF": "Single Family",
    "PU": "PUD",
    "CO": "Condo",
    "CP": "Co-op",
    "MH": "Manufactured Housing",
}

# Occupancy status codes and their descriptions.
OCCUPANCY_STATUSES = {
    "P": "Primary Residence",
    "S": "Second Home",
    "I": "Investment Property",
}

# Origination channel codes and their descriptions.
CHANNELS = {
    "R": "Retail",
    "B": "Broker",
    "C": "Correspondent",
    "T": "Third Party Originator (Not Specified)",
}

# Zero-balance (exit) codes and their descriptions; other codes have none.
ZERO_BALANCE_CODES = {
    1: "Prepaid or Matured",
    2: "Third Party Sale",
    3: "Short Sale/Charge-off",
    6: "Repurchased",
    9: "REO Disposition",
    15: "Non-Performing/Reperforming",
    16: "Reperforming Loan Removal",
}

# Exit codes that realise a credit loss: short sale or charge-off, REO disposition.
LOSS_CODES = (3, 9)

# Delinquency status meaning the property is real estate owned by the lender.
REO_STATUS = "R"

# Months past due from which a loan-month is severely delinquent (90+ days).
SEVERE_DELINQUENCY_MONTHS = 3


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def credit_score_band(score, null_sentinels: bool = False) -> Column:
    """Band of a staged credit score; NULL is 'Unknown'.

    By default there is no range check, so the 'not available' code 9999
    lands in the top band; `null_sentinels` sends it to 'Unknown'.
    """
    s = _col(score)
    unknown = s.isNull() | (s == CREDIT_SCORE_NOT_AVAILABLE) if null_sentinels else s.isNull()
    expr = F.when(unknown, F.lit(UNKNOWN))
    for floor, label in CREDIT_SCORE_BANDS:
        expr = expr.when(s >= floor, F.lit(label))
    return expr.otherwise(F.lit(CREDIT_SCORE_FLOOR_BAND))


def dti_band(dti, null_sentinels: bool = False) -> Column:
    """Band of a staged debt-to-income ratio; NULL is 'Unknown'.

    By default the 'not available' code 999 is 'High DTI (>43%)';
    `null_sentinels` sends it to 'Unknown'.
    """
    d = _col(dti)
    unknown = d.isNull() | (d == DTI_NOT_AVAILABLE) if null_sentinels else d.isNull()
    expr = F.when(unknown, F.lit(UNKNOWN))
    for ceiling, label in DTI_BANDS:
        expr = expr.when(d <= ceiling, F.lit(label))
    return expr.otherwise(F.lit(DTI_CEILING_BAND))


def ltv_band(ltv) -> Column:
    """Band of a staged original LTV; NULL and the 'not available' code are 'Unknown'."""
    v = _col(ltv)
    expr = F.when(v.isNull() | (v == LTV_NOT_AVAILABLE), F.lit(UNKNOWN))
    for ceiling, label in LTV_BANDS:
        expr = expr.when(v <= ceiling, F.lit(label))
    return expr.otherwise(F.lit(LTV_CEILING_BAND))


def decode(code, mapping: dict, default=UNKNOWN) -> Column:
    """Map a code to its description by exact match; anything else gets `default`."""
    c = _col(code)
    expr = None
    for key, label in mapping.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if default is None:
        return expr
    return expr.otherwise(F.lit(default))


def loan_purpose_description(code) -> Column:
    return decode(code, LOAN_PURPOSES)


def property_type_description(code) -> Column:
    return decode(code, PROPERTY_TYPES)


def occupancy_status_description(code) -> Column:
    return decode(code, OCCUPANCY_STATUSES)


def channel_description(code) -> Column:
    return decode(code, CHANNELS)


def zero_balance_description(code) -> Column:
    """Description of a numeric exit code; unknown codes and NULL give NULL."""
    return decode(code, ZERO_BALANCE_CODES, default=None).cast("string")


def delinquency_months(status, reo_codes=(REO_STATUS,)) -> Column:
    """Months past due: NULL for REO, otherwise the status as a whole number."""
    s = _col(status)
    return F.when(s.isin(*reo_codes), F.lit(None).cast("decimal(38,0)")).otherwise(whole_number(s))


def is_severely_delinquent(status, reo_codes=(REO_STATUS,)) -> Column:
    """REO, or three or more months past due. Never NULL.

    Only the exact code 'R' means REO by default; `reo_codes` admits others
    (such as 'RA' in some data releases).
    """
    s = _col(status)
    return F.coalesce(
        s.isin(*reo_codes) | (whole_number(s) >= SEVERE_DELINQUENCY_MONTHS),
        F.lit(False),
    )


def is_loss_event(code) -> Column:
    """The loan exits with a loss-bearing zero-balance code. Never NULL."""
    return F.coalesce(_col(code).isin(*LOSS_CODES), F.lit(False))


def is_default_event(severe, loss) -> Column:
    """Default event for one month alone: severe delinquency or a loss exit."""
    return _col(severe) | _col(loss)


def delinquency_bucket(zero_balance_code, status, months) -> Column:
    """Delinquency bucket of one loan-month.

    'exited' when the loan has a zero-balance code, 'REO' for the REO status,
    then 'current', '30', '60' or '90+' by months past due, else 'unknown'.
    """
    m = _col(months)
    return (
        F.when(_col(zero_balance_code).isNotNull(), F.lit("exited"))
        .when(_col(status) == F.lit(REO_STATUS), F.lit("REO"))
        .when(m == 0, F.lit("current"))
        .when(m == 1, F.lit("30"))
        .when(m == 2, F.lit("60"))
        .when(m >= 3, F.lit("90+"))
        .otherwise(F.lit("unknown"))
    )


def rate_pct(part, whole) -> Column:
    """part / whole × 100 as a double; NULL when whole is 0 or NULL."""
    p, w = _col(part), _col(whole)
    return F.when(w > 0, p.cast("double") / w.cast("double") * F.lit(100.0))
