"""Spells of default, competing ends and expected losses: worked out by hand, and against plain SQL."""

import datetime as dt

import pytest

from loanstar.operators import endings
from loanstar.plans import endings as jobs
from tests.conftest import assert_same_rows, duck_over, rows_of_duck, rows_of_spark
from tests.test_history import merged


@pytest.mark.parametrize("name", ["default_spells", "exit_incidence_by_vintage", "expected_credit_loss"])
@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_jobs_equal_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    expected = rows_of_duck(duck_over(data), getattr(jobs, f"{name.upper()}_SQL"))
    assert expected
    assert_same_rows(rows_of_spark(getattr(jobs, name)(spark, data)), expected)


def test_spells_end_in_three_ways(spark):
    rows = [
        # Two spells: a month is missing in the first, the second is still open.
        ("again", 1, 9, "3", 1, None), ("again", 3, 9, "4", 3, None), ("again", 4, 9, "0", 4, None), ("again", 5, 9, "3", 5, None),
        ("sold", 1, 9, "3", 1, None), ("sold", 2, 0, "0", 2, 1),
        ("lost", 1, 9, "0", 1, None), ("lost", 2, 9, "0", 2, 9), ("fine", 1, 9, "2", 1, None),
    ]
    found = sorted(tuple(r) for r in endings.default_spells(merged(spark, rows)).collect())
    month = lambda m: dt.date(2020, m, 1)
    assert found == [
        ("again", 1, month(1), month(3), 2, 3, "recovered", None), ("again", 2, month(5), month(5), 1, 1, "open", None),
        ("lost", 1, month(2), month(2), 1, 1, "exited", 9), ("sold", 1, month(1), month(1), 1, 1, "exited", 1),
    ]


def test_competing_ends_by_hand(spark):
    rows = [
        ("a", 1, 9, "3", 1, None), ("b", 1, 9, "0", 1, None), ("b", 2, 0, "0", 2, 1), ("c", 1, 9, "0", 2, None),
        ("d", 1, 9, "0", 1, None), ("d", 3, 9, "R", 3, 9), ("e", 1, 9, "0", 999_999_999, None), ("none", 1, 9, "3", -1, None),
    ]
    vintages = spark.createDataFrame([(loan, 2020) for loan in ("a", "b", "c", "d", "e", "none")], "loan_sequence_number string, source_vintage_year int")
    found = [tuple(r) for r in endings.exit_incidence_by_vintage(merged(spark, rows), vintages).collect()]
    # Five loans at age 1, of which one defaults; of the four left one leaves at 2, and c isn't seen after that; d defaults at 3.
    assert [r[:5] for r in found] == [(2020, 1, 5, 1, 0), (2020, 2, 4, 0, 1), (2020, 3, 2, 1, 0)]
    assert [r[5] for r in found] == pytest.approx([20, 20, 20 + 100 * 0.8 * 0.75 / 2])
    assert [r[6] for r in found] == pytest.approx([0, 20, 20])
