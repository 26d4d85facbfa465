"""The invented ten-loan portfolio taken from raw rows through every report."""

import datetime as dt
import tempfile

import pytest

from loanstar.plans import explorer, lifecycle, quality, reports
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark):
    return write_golden(spark, tempfile.mkdtemp(prefix="golden-"))


def as_map(df, key, *values):
    return {r[key]: tuple(r[v] for v in values) for r in df.collect()}


def test_portfolio_summary(spark, golden):
    (row,) = reports.portfolio_summary(spark, golden).collect()
    assert (row.total_loans, row.defaulted_loans) == (9, 4)
    assert row.default_rate == pytest.approx(400 / 9)
    assert row.total_upb == 2_930_000
    assert row.originated_upb == 1_600_000


def test_rate_by_credit_band(spark, golden):
    df = reports.default_rate_by_credit_band(spark, golden)
    assert as_map(df, "credit_score_band", "defaulted_loans", "total_loans") == {
        "Excellent (740+)": (0, 2), "Good (670-739)": (1, 2), "Fair (580-669)": (2, 2),
        "Poor (<580)": (1, 1), "Unknown": (0, 2),
    }
    assert [r.credit_score_band for r in df.collect()][0] == "Fair (580-669)"


def test_rate_by_vintage(spark, golden):
    df = reports.default_rate_by_vintage(spark, golden)
    assert [(r.vintage_year, r.defaulted_loans, r.total_loans) for r in df.collect()] == [
        (2018, 1, 3), (2019, 3, 3), (2020, 0, 3),
    ]


def test_rate_by_purpose_and_occupancy(spark, golden):
    assert as_map(reports.default_rate_by_purpose(spark, golden), "loan_purpose_description", "defaulted_loans", "total_loans") == {
        "Purchase": (1, 3), "Cash-Out Refinance": (2, 2), "No Cash-Out Refinance": (0, 1),
        "Refinance (Not Specified)": (1, 1), "Unknown": (0, 2),
    }
    assert as_map(
        reports.default_rate_by_occupancy(spark, golden), "occupancy_status_description", "defaulted_loans", "total_loans"
    ) == {"Primary Residence": (2, 4), "Second Home": (1, 1), "Investment Property": (1, 2), "Unknown": (0, 2)}


def test_defaults_over_time_keeps_zero_months(spark, golden):
    df = reports.defaults_over_time(spark, golden)
    assert [(r.monthly_reporting_period.month, r.defaulted_loans) for r in df.collect()] == [
        (1, 0), (2, 3), (3, 4), (4, 0),
    ]


def test_overview_is_the_union_of_segment_reports(spark, golden):
    overview = {(r.dimension, r.segment): (r.defaulted_loans, r.total_loans) for r in reports.portfolio_overview(spark, golden).collect()}
    assert overview[("vintage_year", "2019")] == (3, 3)
    assert overview[("credit_score_band", "Poor (<580)")] == (1, 1)
    assert overview[("occupancy_status", "Second Home")] == (1, 1)
    assert len(overview) == 5 + 3 + 5 + 4


def test_explorer(spark, golden):
    assert [r.property_state for r in explorer.distinct_states(spark, golden).collect()] == ["CA", "FL", "NY", "TX"]
    assert len(explorer.search_loans(spark, golden).collect()) == 10
    hits = explorer.search_loans(spark, golden, state="CA", band="Excellent (740+)", vintage=2020).collect()
    assert [r.loan_sequence_number for r in hits] == ["L08", "L10"]
    assert explorer.search_loans(spark, golden, state="CA' OR '1'='1").collect() == []
    history = explorer.loan_history(spark, golden, "L02").collect()
    assert [r.is_default_event for r in history] == [False, True, True, False]
    assert explorer.loan_history(spark, golden, "nope' OR 1=1 --").collect() == []


def test_quality_passes_and_orphans(spark, golden):
    assert all(r.passed for r in quality.data_quality_tests(spark, golden).collect())
    assert [r.loan_sequence_number for r in quality.orphan_payments(spark, golden).collect()] == ["L99"]
    assert [r.loan_sequence_number for r in quality.loans_without_payments(spark, golden).collect()] == ["L10"]


def test_first_default(spark, golden):
    got = as_map(lifecycle.first_default(spark, golden), "loan_sequence_number", "first_default_month")
    feb, mar = dt.date(2021, 2, 1), dt.date(2021, 3, 1)
    assert got == {"L02": (feb,), "L04": (feb,), "L06": (feb,), "L05": (mar,), "L99": (mar,)}


def test_quality_checks_catch_planted_faults(spark):
    from tests.golden import write_with_faults

    faulty = write_with_faults(spark, tempfile.mkdtemp(prefix="faulty-"))
    duplicates = {(r.table_name, r.loan_sequence_number): r.row_count for r in quality.duplicate_loan_ids(spark, faulty).collect()}
    assert duplicates == {
        ("fct_loan_originations", "L01"): 2,
        ("fct_loan_originations", "L02"): 2,
        ("dim_borrower", "L02"): 2,
    }
    nulls = sorted((r.table_name, r.column_name, r.loan_sequence_number) for r in quality.null_required_fields(spark, faulty).collect())
    assert nulls == [
        ("fct_loan_originations", "original_upb", "L03"),
        ("fct_loan_payments", "monthly_reporting_period", "L05"),
    ]
    grain = [(r.loan_sequence_number, r.row_count, r.distinct_rows) for r in quality.check_payment_grain(spark, faulty).collect()]
    assert grain == [("L02", 2, 1)]
    tests = {(r.table_name, r.column_name, r.test): r.failures for r in quality.data_quality_tests(spark, faulty, database="faulty_marts").collect()}
    assert tests[("fct_loan_originations", "loan_sequence_number", "unique")] == 2
    assert tests[("dim_borrower", "loan_sequence_number", "unique")] == 1
    assert tests[("dim_loan_terms", "loan_sequence_number", "unique")] == 0
    assert tests[("fct_loan_originations", "original_upb", "not_null")] == 1
    assert tests[("fct_loan_payments", "monthly_reporting_period", "not_null")] == 1
    assert sum(tests.values()) == 5
    quarantined = {(r.source, r.loan_sequence_number, r.field, r.raw_value) for r in quality.quarantine_malformed_values(spark, faulty).collect()}
    assert ("orig", "L03", "original_upb", "abc") in quarantined
    assert ("svcg", "L05", "monthly_reporting_period", "202113") in quarantined
