"""Default rates at equal seasoning, worked out by hand on made-up loans."""

import datetime as dt

from loanstar.operators.lifecycle import seasoning_adjusted_default_rates
from loanstar.operators.quality import loans_without_payments


def day(year, month):
    return dt.date(year, month, 1)


def test_prepaid_loans_count_and_young_vintages_have_no_rate(spark):
    originations = spark.createDataFrame(
        [("prepaid", 2018, day(2018, 2)), ("defaulted", 2018, day(2018, 2)), ("late", 2018, day(2018, 2)), ("young", 2020, day(2020, 6))],
        "loan_sequence_number string, source_vintage_year int, first_payment_date date",
    )
    payments = spark.createDataFrame(
        [
            ("prepaid", day(2018, 4), 3, False), ("defaulted", day(2018, 12), 10, True), ("late", day(2019, 8), 18, True),
            ("late", day(2020, 10), 32, False), ("young", day(2020, 9), 3, True),
        ],
        "loan_sequence_number string, monthly_reporting_period date, loan_age int, is_default_event boolean",
    )
    rows = seasoning_adjusted_default_rates(payments, originations, horizons=(12, 24)).collect()
    found = {(r.vintage_year, r.horizon_months): (r.seasoned_loans, r.defaulted_by_horizon, r.default_rate and round(r.default_rate, 1)) for r in rows}
    assert found == {(2018, 12): (3, 1, 33.3), (2018, 24): (3, 2, 66.7), (2020, 12): (0, 0, None), (2020, 24): (0, 0, None)}


def test_payments_are_reduced_before_the_anti_join(spark):
    originations = spark.createDataFrame([("a", 2018, 1), ("b", 2018, 2)], "loan_sequence_number string, source_vintage_year int, original_upb int")
    payments = spark.createDataFrame([("a",)] * 5, "loan_sequence_number string")
    found = loans_without_payments(originations, payments)
    assert [tuple(r) for r in found.collect()] == [("b", 2018, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan[plan.index("LeftAnti") :].count("Aggregate") == 2
