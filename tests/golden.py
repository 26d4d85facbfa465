"""A ten-loan portfolio, invented for the tests, that reaches every rule.

Rows are in the raw landed layout (32 text fields plus file tags). The
expected results in the tests follow from reading the rules by hand.
"""

import datetime as dt

from loanstar.sources.layouts import ORIGINATION_FIELDS, SERVICING_FIELDS

LOADED = dt.datetime(2021, 6, 1, tzinfo=dt.timezone.utc)

# loan, vintage, score, dti, upb, purpose, occupancy, property type, channel, state
ORIGINATIONS = [
    ("L01", 2018, "740", "36", "100000", "P", "P", "SF", "R", "CA"),
    ("L02", 2018, "739", "37", "200000", "C", "S", "PU", "B", "CA"),
    ("L03", 2018, "670", "43", "300000", "N", "I", "CO", "C", "TX"),
    ("L04", 2019, "669", "44", "150000", "R", "P", "CP", "T", "TX"),
    ("L05", 2019, "580", "20", "250000", "P", "P", "MH", "R", "NY"),
    ("L06", 2019, "579", "50", "120000", "C", "I", "SF", "R", "NY"),
    ("L07", 2020, None, None, "180000", None, None, None, None, None),
    ("L08", 2020, "9999", "999", "220000", "P", "P", "SF", "R", "CA"),
    ("L09", 2020, "abc", "x", "80000", "9", "9", "99", "9", "FL"),
    ("L10", 2020, "800", "30", "500000", "P", "P", "SF", "R", "CA"),
]

# loan, month, status, zero-balance code; L10 never reports and L99 has no origination.
PERFORMANCE = [
    ("L01", "202101", "0", None),
    ("L01", "202102", "0", "01"),
    ("L02", "202101", "2", None),
    ("L02", "202102", "3", None),
    ("L02", "202103", "4", None),
    ("L02", "202104", "0", None),
    ("L03", "202101", "1", None),
    ("L03", "202102", "2", "02"),
    ("L04", "202102", "R", None),
    ("L04", "202103", "R", "09"),
    ("L05", "202103", "0", "03"),
    ("L06", "202102", "3", "01"),
    ("L07", "202101", "RA", None),
    ("L07", "202102", None, "15"),
    ("L08", "202101", "0", "06"),
    ("L09", "202101", "0", "16"),
    ("L99", "202103", "5", "96"),
]


def _schema(fields):
    return ", ".join(f"{f} string" for f in fields) + ", file_name string, file_vintage int, loaded_at timestamp"


def origination_rows():
    rows = []
    for loan, vintage, score, dti, upb, purpose, occupancy, ptype, channel, state in ORIGINATIONS:
        values = dict.fromkeys(ORIGINATION_FIELDS)
        values.update(
            loan_sequence_number=loan, credit_score=score, original_dti=dti, original_upb=upb,
            loan_purpose=purpose, occupancy_status=occupancy, property_type=ptype, channel=channel,
            property_state=state, original_interest_rate="4.625", original_loan_term="360",
            seller_name="Other sellers",
        )
        rows.append((*[values[f] for f in ORIGINATION_FIELDS], f"orig_{vintage}Q1_p000.txt", vintage, LOADED))
    return rows


def servicing_rows():
    rows = []
    for age, (loan, month, status, code) in enumerate(PERFORMANCE):
        values = dict.fromkeys(SERVICING_FIELDS)
        values.update(
            loan_sequence_number=loan, monthly_reporting_period=month, current_loan_delinquency_status=status,
            zero_balance_code=code, current_actual_upb="1000.00", loan_age=str(age % 4),
        )
        rows.append((*[values[f] for f in SERVICING_FIELDS], f"svcg_2021_{month}_p000.txt", 2021, LOADED))
    return rows


def write_golden(spark, folder):
    """Write the portfolio as landed tables below `folder`."""
    spark.createDataFrame(origination_rows(), _schema(ORIGINATION_FIELDS)).write.parquet(f"{folder}/orig_records.parquet")
    spark.createDataFrame(servicing_rows(), _schema(SERVICING_FIELDS)).write.parquet(f"{folder}/svcg_records.parquet")
    return folder


def write_with_faults(spark, folder):
    """The portfolio with planted faults, made up for the quality tests.

    L01's origination appears twice exactly, L02's a second time with another
    score, L03's balance is 'abc'; one L02 month is repeated exactly and one
    L05 month is the malformed '202113'.
    """
    orig = origination_rows()
    by_loan = {row[ORIGINATION_FIELDS.index("loan_sequence_number")]: row for row in orig}
    restated = list(by_loan["L02"])
    restated[ORIGINATION_FIELDS.index("credit_score")] = "600"
    broken = list(by_loan["L03"])
    broken[ORIGINATION_FIELDS.index("original_upb")] = "abc"
    orig = [r for r in orig if r is not by_loan["L03"]] + [by_loan["L01"], tuple(restated), tuple(broken)]
    svcg = servicing_rows()
    month_at = SERVICING_FIELDS.index("monthly_reporting_period")
    loan_at = SERVICING_FIELDS.index("loan_sequence_number")
    repeat = next(r for r in svcg if r[loan_at] == "L02" and r[month_at] == "202102")
    bad_month = list(next(r for r in svcg if r[loan_at] == "L05"))
    bad_month[month_at] = "202113"
    svcg = [r for r in svcg if r[loan_at] != "L05"] + [repeat, tuple(bad_month)]
    spark.createDataFrame(orig, _schema(ORIGINATION_FIELDS)).write.parquet(f"{folder}/orig_records.parquet")
    spark.createDataFrame(svcg, _schema(SERVICING_FIELDS)).write.parquet(f"{folder}/svcg_records.parquet")
    return folder


def write_servicing(spark, folder, rows):
    """Landed servicing rows made up by a test, next to the portfolio's originations.

    Each row is a dict of raw fields; `file_name` and `loaded_at` have defaults.
    """
    landed = []
    for row in rows:
        values = dict.fromkeys(SERVICING_FIELDS) | {"current_actual_upb": "1000"} | row
        landed.append((*[values[f] for f in SERVICING_FIELDS], row.get("file_name", "svcg_a.txt"), 2021, row.get("loaded_at", LOADED)))
    spark.createDataFrame(origination_rows(), _schema(ORIGINATION_FIELDS)).write.parquet(f"{folder}/orig_records.parquet")
    spark.createDataFrame(landed, _schema(SERVICING_FIELDS)).write.parquet(f"{folder}/svcg_records.parquet")
    return folder
