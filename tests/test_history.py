"""Changes over time, on invented loans with results worked out by hand."""

import datetime as dt
import tempfile

import pytest

from loanstar.operators import movements, portfolio, servicing
from loanstar.operators.marts import payment_flags
from loanstar.plans.servicing import LOSS_AMOUNTS_BY_VINTAGE_SQL, loss_amounts_by_vintage, merge_servicing_corrections
from loanstar.plans.star import Star
from loanstar.sources.monthly import read_months
from loanstar.sources.layouts import SERVICING_FIELDS
from tests.conftest import assert_same_rows, duck_over, rows_of_duck, rows_of_spark
from tests.golden import _schema, write_golden, write_servicing

MEASURES = (
    "loan_sequence_number string, monthly_reporting_period date, current_actual_upb bigint, "
    "current_loan_delinquency_status string, loan_age bigint, zero_balance_code bigint"
)


def merged(spark, rows):
    """Rows are (loan, month of 2020 or later, balance, status, age, exit code)."""
    full = [(loan, dt.date(2020 + (m - 1) // 12, (m - 1) % 12 + 1, 1), *rest) for loan, m, *rest in rows]
    return payment_flags(spark.createDataFrame(full, MEASURES))


def test_balance_rollforward(spark):
    rows = [
        ("pays", 1, 100, "0", 1, None), ("pays", 2, 90, "0", 2, None), ("pays", 4, 70, "0", 4, None),
        ("leaves", 1, 50, "0", 1, None), ("leaves", 2, 0, "0", 2, 1),
        ("lost", 1, 40, "5", 1, None), ("lost", 2, None, "6", 2, 9),
        ("sold", 1, 30, "2", 1, None), ("sold", 2, 5, "2", 2, 2),
        ("new", 2, 20, "0", 1, None),
    ]
    found = {r[0].month: tuple(map(int, r[1:])) for r in movements.balance_rollforward_by_month(merged(spark, rows)).collect()}
    # opening, entered, paydown, payoff, loss exit, other exit, unreported, closing; nobody reports in March.
    assert found == {
        1: (0, 220, 0, 0, 0, 0, 0, 220),
        2: (220, 20, 10, 50, 40, 25, 0, 115),
        4: (0, 70, 0, 0, 0, 0, 0, 70),
    }


def test_one_year_default_rate(spark):
    rows = [
        ("soon", 1, 1, "0", 1, None), ("soon", 13, 1, "3", 13, None),
        ("late", 1, 1, "0", 1, None), ("late", 14, 1, "3", 14, None),
        ("gone", 1, 1, "1", 1, None), ("gone", 2, 0, "0", 2, 1),
        ("already", 1, 1, "3", 1, None),
    ]
    found = [tuple(r) for r in movements.one_year_default_rate(merged(spark, rows)).collect()]
    january = dt.date(2020, 1, 1)
    assert found == [(january, "30", 1, 0, 0.0), (january, "current", 2, 1, 50.0)]


def test_servicing_inconsistencies(spark):
    rows = [
        ("a", 1, 9, "0", 1, None), ("a", 3, 9, "2", 3, None), ("a", 4, 9, "4", 4, None), ("a", 5, 9, "R", 7, None),
        ("b", 1, 9, "0", 1, 1), ("b", 2, 0, "0", None, None),
    ]
    found = {(r[0], r[1].month, r[2], r[3] and r[3].month) for r in movements.servicing_inconsistencies(merged(spark, rows)).collect()}
    assert found == {
        ("a", 4, "delinquency_jump", 3), ("a", 5, "age_mismatch", 4),
        ("b", 1, "balance_after_exit", None), ("b", 2, "reported_after_exit", 1),
    }


def test_loss_severity_turns_the_sign_and_reads_the_latest_version(spark):
    kind = MEASURES + (
        ", remaining_months_to_maturity bigint, current_interest_rate bigint, modification_flag string, "
        "zero_balance_effective_date date, file_name string, loaded_at timestamp, "
        "actual_loss_calculation bigint, zero_balance_removal_upb bigint"
    )
    row = lambda loan, day, code, loss, removed: (
        loan, dt.date(2020, 1, 1), 0, "0", 1, code, None, None, None, None, "f", dt.datetime(2020, 2, day), loss, removed
    )
    staged = spark.createDataFrame(
        [row("x", 1, 9, -999, 999), row("x", 2, 9, -30, 100), row("y", 1, 3, 10, 100), row("z", 1, 9, -5, 50), row("z", 2, 1, -5, 50)],
        kind,
    )
    loans = spark.createDataFrame([(loan, 2018) for loan in "xyyz"], "loan_sequence_number string, source_vintage_year int")
    assert [tuple(r) for r in servicing.loss_severity_by_vintage(staged, loans).collect()] == [(2018, 2, 20, 200, 10.0)]


def test_default_drivers_rank_what_separates(spark):
    fields = "credit_score, original_dti, loan_purpose, occupancy_status, property_type, channel, property_state"
    kind = "loan_sequence_number string, source_vintage_year int, credit_score int, original_dti int, " + ", ".join(
        f"{name} string" for name in fields.split(", ")[2:]
    )
    loans = [("a", 2018, 800, 10, "P", "P", "SF", "R", "CA"), ("b", 2018, 800, 10, "C", "P", "SF", "R", None),
             ("c", 2018, 500, 10, "P", "P", "SF", "R", "CA"), ("d", 2018, 500, 10, "C", "P", "SF", "R", None)]
    payments = spark.createDataFrame([("a", False), ("b", False), ("c", True), ("d", True)], "loan_sequence_number string, is_default_event boolean")
    found = portfolio.default_drivers(payments, spark.createDataFrame(loans, kind)).collect()
    assert (found[0].attribute, found[0].groups, found[0].strength) == ("credit_score_band", 2, pytest.approx(1))
    assert {r.attribute: r.groups for r in found}["property_state"] == 2
    assert [r.strength for r in found[1:]] == [0.0] * 7


def test_merge_rewrites_only_the_months_of_new_loads(spark):
    path, target = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="merged-") + "/payments"
    write_golden(spark, path)
    merge_servicing_corrections(spark, path, target)
    files = lambda: {(f.split("/")[-2], f) for f in read_months(spark, target).inputFiles()}
    before = files()
    merge_servicing_corrections(spark, path, target)
    assert files() == before
    # A made-up load that is older than the stored rows, and so changes none of them, but adds a loan.
    loan, month, status = (SERVICING_FIELDS.index(f) for f in ("loan_sequence_number", "monthly_reporting_period", "current_loan_delinquency_status"))
    rows = []
    for name in ("L01", "L77"):
        row = [None] * len(SERVICING_FIELDS)
        row[loan], row[month], row[status] = name, "202101", "9"
        rows.append((*row, "svcg_late", 2021, dt.datetime(2021, 1, 1)))
    spark.createDataFrame(rows, _schema(SERVICING_FIELDS)).write.mode("append").parquet(f"{path}/svcg_records.parquet")
    again = merge_servicing_corrections(spark, path, target)
    assert {part for part, _ in files() ^ before} == {"monthly_reporting_period=2021-01-01"}
    assert_same_rows(rows_of_spark(again), rows_of_spark(Star.from_folder(spark, path).merged_payments))
    assert {r[0]: r[1] for r in again.where("monthly_reporting_period = '2021-01-01'").select("loan_sequence_number", "delinquency_months").collect()}["L77"] == 9


def test_losses_follow_the_merge_when_versions_tie(spark):
    # Made up: two versions alike in load time and file; the merge keeps the higher rate, which has no loss exit.
    month = {"monthly_reporting_period": "202101", "current_loan_delinquency_status": "4"}
    loss = {"zero_balance_code": "03", "actual_loss_calculation": "-500", "expenses": "-20", "zero_balance_removal_upb": "900"}
    folder = write_servicing(spark, tempfile.mkdtemp(prefix="ties-"), [
        {"loan_sequence_number": "L01", "current_interest_rate": "5", **month},
        {"loan_sequence_number": "L01", "current_interest_rate": "4", **month, **loss},
        {"loan_sequence_number": "L02", "current_interest_rate": "4", **month, **loss},
    ])
    assert [tuple(r)[:2] for r in loss_amounts_by_vintage(spark, folder).collect()] == [(2018, 1)]
    assert [r[:2] for r in rows_of_duck(duck_over(folder), LOSS_AMOUNTS_BY_VINTAGE_SQL)] == [(2018, 1)]
