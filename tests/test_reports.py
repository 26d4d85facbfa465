"""Portfolio reports against plain-SQL statements of the same rules."""

import pytest

from loanstar.plans import reports
from tests.conftest import assert_same_rows, duck_over, rows_of_duck, rows_of_spark

CASES = [
    ("default_rate_by_credit_band", reports.DEFAULT_RATE_BY_CREDIT_BAND_SQL, True),
    ("default_rate_by_dti_band", reports.DEFAULT_RATE_BY_DTI_BAND_SQL, True),
    ("default_rate_by_vintage", reports.DEFAULT_RATE_BY_VINTAGE_SQL, True),
    ("default_rate_by_purpose", reports.DEFAULT_RATE_BY_PURPOSE_SQL, True),
    ("default_rate_by_occupancy", reports.DEFAULT_RATE_BY_OCCUPANCY_SQL, True),
    ("default_rate_by_channel", reports.DEFAULT_RATE_BY_CHANNEL_SQL, True),
    ("default_rate_by_property_type", reports.DEFAULT_RATE_BY_PROPERTY_TYPE_SQL, True),
    ("default_rate_by_state", reports.DEFAULT_RATE_BY_STATE_SQL, False),
    ("default_rate_by_seller", reports.DEFAULT_RATE_BY_SELLER_SQL, False),
    ("default_rate_by_ltv_band", reports.DEFAULT_RATE_BY_LTV_BAND_SQL, True),
    ("default_rate_by_band_and_vintage", reports.DEFAULT_RATE_BY_BAND_AND_VINTAGE_SQL, True),
    ("default_rate_rollup", reports.DEFAULT_RATE_ROLLUP_SQL, False),
    ("portfolio_summary", reports.PORTFOLIO_SUMMARY_SQL, True),
    ("loan_outcomes", reports.LOAN_OUTCOMES_SQL, False),
    ("defaults_over_time", reports.DEFAULTS_OVER_TIME_SQL, True),
    ("portfolio_overview", reports.PORTFOLIO_OVERVIEW_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder_name", ["odd_dir", "medium_dir"])
def test_report_matches_sql(spark, request, folder_name, name, sql, ordered):
    folder = request.getfixturevalue(folder_name)
    actual = rows_of_spark(getattr(reports, name)(spark, folder))
    expected = rows_of_duck(duck_over(folder), sql)
    assert_same_rows(actual, expected, ordered=ordered)


def test_overview_page_delivers_summary_and_series(spark, odd_dir):
    page = reports.overview_page(spark, odd_dir)
    try:
        con = duck_over(odd_dir)
        assert_same_rows(rows_of_spark(page.summary), rows_of_duck(con, reports.PORTFOLIO_SUMMARY_SQL))
        assert_same_rows(
            rows_of_spark(page.defaults_over_time), rows_of_duck(con, reports.DEFAULTS_OVER_TIME_SQL), ordered=True
        )
    finally:
        page.release()


def test_overview_run_stores_all_three_results(spark, odd_dir, tmp_path):
    target = str(tmp_path / "overview")
    overview = reports.portfolio_overview(spark, odd_dir, target=target)
    con = duck_over(odd_dir)
    assert_same_rows(rows_of_spark(overview), rows_of_duck(con, reports.PORTFOLIO_OVERVIEW_SQL))
    assert_same_rows(
        rows_of_spark(spark.read.parquet(f"{target}/portfolio_summary")), rows_of_duck(con, reports.PORTFOLIO_SUMMARY_SQL)
    )
    assert_same_rows(
        rows_of_spark(spark.read.parquet(f"{target}/defaults_over_time")), rows_of_duck(con, reports.DEFAULTS_OVER_TIME_SQL)
    )


def test_rates_survive_repartitioning(spark, odd_dir):
    from loanstar.operators import portfolio
    from loanstar.plans.star import Star

    star = Star.from_folder(spark, odd_dir)
    base = rows_of_spark(portfolio.default_rate_by(star.fct_loan_payments, star.dim_borrower, "credit_score_band"))
    shuffled = rows_of_spark(
        portfolio.default_rate_by(star.fct_loan_payments.repartition(3), star.dim_borrower.repartition(5), "credit_score_band")
    )
    assert_same_rows(shuffled, base)
