"""Typing rules and business rules on every boundary, code, NULL and junk value.

The raw values below, junk included, are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanstar.functions import parsing, rules


def evaluate(spark, values, expr, kind="string"):
    if kind.startswith("decimal"):
        values = [None if v is None else Decimal(v) for v in values]
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("03", 3), ("  7  ", 7), ("1e2", 100), ("1E+2", 100), ("+3", 3), (".5", 1), ("5.", 5),
        ("4.625", 5), ("2.5", 3), ("-2.5", -3), ("0.49", 0), ("250000", 250000),
        ("", None), ("RA", None), ("NaN", None), ("1,000", None), ("1_000", None), ("-", None),
        ("\t5", None), ("1,000.00", None), ("N/A", None), (None, None),
    ],
)
def test_whole_number(spark, raw, expected):
    (value,) = evaluate(spark, [raw], parsing.whole_number)
    assert value == (None if expected is None else Decimal(expected))


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("201803", dt.date(2018, 3, 1)), ("202412", dt.date(2024, 12, 1)),
        ("", None), ("201813", None), ("201800", None), ("20180301", None), ("20183", None),
        ("2019-04", None), (" 201803", None), (None, None),
    ],
)
def test_year_month(spark, raw, expected):
    assert evaluate(spark, [raw], parsing.year_month) == [expected]


def test_malformed_flags_ignore_null(spark):
    assert evaluate(spark, [None, "", "x", "5"], parsing.is_malformed_number) == [False, True, True, False]
    assert evaluate(spark, [None, "", "201813", "201812"], parsing.is_malformed_month) == [False, True, True, False]


def test_credit_score_band(spark):
    scores = [740, 739, 670, 669, 580, 579, 0, 9999, None]
    assert evaluate(spark, scores, rules.credit_score_band, "decimal(38,0)") == [
        "Excellent (740+)", "Good (670-739)", "Good (670-739)", "Fair (580-669)", "Fair (580-669)",
        "Poor (<580)", "Poor (<580)", "Excellent (740+)", "Unknown",
    ]


def test_dti_band(spark):
    assert evaluate(spark, [36, 37, 43, 44, 999, None], rules.dti_band, "decimal(38,0)") == [
        "Low DTI (<=36%)", "Moderate DTI (37-43%)", "Moderate DTI (37-43%)", "High DTI (>43%)",
        "High DTI (>43%)", "Unknown",
    ]


def test_decodes_compare_codes_exactly(spark):
    codes = ["P", "C", "N", "R", "p", " C", "9", None]
    assert evaluate(spark, codes, rules.loan_purpose_description) == [
        "Purchase", "Cash-Out Refinance", "No Cash-Out Refinance", "Refinance (Not Specified)",
        "Unknown", "Unknown", "Unknown", "Unknown",
    ]
    assert evaluate(spark, ["SF", "PU", "CO", "CP", "MH", "99", None], rules.property_type_description) == [
        "Single Family", "PUD", "Condo", "Co-op", "Manufactured Housing", "Unknown", "Unknown",
    ]
    assert evaluate(spark, ["P", "S", "I", "9", None], rules.occupancy_status_description) == [
        "Primary Residence", "Second Home", "Investment Property", "Unknown", "Unknown",
    ]
    assert evaluate(spark, ["R", "B", "C", "T", "9", None], rules.channel_description) == [
        "Retail", "Broker", "Correspondent", "Third Party Originator (Not Specified)", "Unknown", "Unknown",
    ]


STATUSES = ["0", "2", "3", "4", "R", "RA", "XX", " 1", "3 ", None]


def test_delinquency_months(spark):
    assert evaluate(spark, STATUSES, rules.delinquency_months) == [
        Decimal(0), Decimal(2), Decimal(3), Decimal(4), None, None, None, Decimal(1), Decimal(3), None,
    ]


def test_severe_delinquency_is_never_null(spark):
    assert evaluate(spark, STATUSES, rules.is_severely_delinquent) == [
        False, False, True, True, True, False, False, False, True, False,
    ]


def test_zero_balance_rules(spark):
    codes = [1, 2, 3, 6, 9, 15, 16, 96, None]
    assert evaluate(spark, codes, rules.zero_balance_description, "decimal(38,0)") == [
        "Prepaid or Matured", "Third Party Sale", "Short Sale/Charge-off", "Repurchased", "REO Disposition",
        "Non-Performing/Reperforming", "Reperforming Loan Removal", None, None,
    ]
    assert evaluate(spark, codes, rules.is_loss_event, "decimal(38,0)") == [
        False, False, True, False, True, False, False, False, False,
    ]


def test_delinquency_bucket(spark):
    rows = [(1, "0", 0), (None, "R", None), (None, "0", 0), (None, "1", 1), (None, "2", 2), (None, "5", 5),
            (None, "RA", None), (None, "-1", -1)]
    df = spark.createDataFrame(rows, "code int, status string, months int")
    got = [r[0] for r in df.select(rules.delinquency_bucket("code", "status", "months")).collect()]
    assert got == ["exited", "REO", "current", "30", "60", "90+", "unknown", "unknown"]


def test_rate_pct_handles_zero(spark):
    df = spark.createDataFrame([(1, 4), (0, 0)], "a long, b long")
    assert [r[0] for r in df.select(rules.rate_pct("a", "b")).collect()] == [25.0, None]


def test_ltv_band(spark):
    assert evaluate(spark, [80, 81, 90, 91, 95, 96, 999, None], rules.ltv_band, "decimal(38,0)") == [
        "LTV <=80%", "LTV 81-90%", "LTV 81-90%", "LTV 91-95%", "LTV 91-95%", "LTV >95%", "Unknown", "Unknown",
    ]


def test_correction_options(spark):
    assert evaluate(spark, [9999, 800], lambda c: rules.credit_score_band(c, null_sentinels=True), "decimal(38,0)") == [
        "Unknown", "Excellent (740+)",
    ]
    assert evaluate(spark, [999, 30], lambda c: rules.dti_band(c, null_sentinels=True), "decimal(38,0)") == [
        "Unknown", "Low DTI (<=36%)",
    ]
    assert evaluate(spark, ["RA", "R", "2"], lambda c: rules.is_severely_delinquent(c, reo_codes=("R", "RA"))) == [
        True, True, False,
    ]
    assert evaluate(spark, ["4.625", " 150814.33 "], lambda c: parsing.whole_number(c, 3)) == [
        Decimal("4.625"), Decimal("150814.330"),
    ]


def test_staging_can_keep_fractions(spark, small_dir):
    from loanstar.operators.staging import stage_performance
    from loanstar.sources.tables import servicing_records

    staged = stage_performance(servicing_records(spark, small_dir), keep_fractions=True)
    assert dict(staged.dtypes)["current_actual_upb"] == "decimal(38,2)"
    assert dict(staged.dtypes)["loan_age"] == "decimal(38,0)"
    assert staged.where("current_actual_upb % 1 <> 0").count() > 0
