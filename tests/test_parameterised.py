"""Parameterised, approximate and model queries against brute-force versions."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from loanstar.operators.servicing import merge_servicing
from loanstar.plans import explorer, lifecycle, reports, servicing
from loanstar.plans.star import Star
from tests.conftest import assert_same_rows, rows_of_spark, scale_dir

SEARCH_COLUMNS = (
    "loan_sequence_number", "property_state", "credit_score", "credit_score_band", "loan_purpose_description",
    "occupancy_status_description", "original_upb", "original_interest_rate", "vintage_year")


@pytest.mark.parametrize("params", [{}, {"state": "CA", "band": "Excellent (740+)", "vintage": 2019}, {"state": " CA"}])
def test_search_matches_filtered_profile(spark, odd_dir, params):
    got = rows_of_spark(explorer.search_loans(spark, odd_dir, **params))
    profile = explorer.loan_profile(spark, odd_dir).withColumnRenamed("source_vintage_year", "vintage_year")
    for column, value in {"property_state": params.get("state"), "credit_score_band": params.get("band"),
                          "vintage_year": params.get("vintage")}.items():
        if value is not None:
            profile = profile.where(F.col(column) == value)
    expected = profile.select(*SEARCH_COLUMNS).orderBy(*[F.col(c).asc_nulls_last() for c in SEARCH_COLUMNS])
    expected = rows_of_spark(expected)[:200]
    assert_same_rows(got, expected, ordered=True)


def test_loan_history_of_the_hot_loan(spark, medium_dir):
    star = Star.from_folder(spark, medium_dir)
    got = explorer.loan_history(spark, medium_dir, "M18Q1999000001")
    expected = star.fct_loan_payments.where(F.col("loan_sequence_number") == "M18Q1999000001")
    assert got.count() == expected.count() > 1000
    months = [r.monthly_reporting_period for r in got.collect()]
    assert months == sorted(months, key=lambda m: (m is None, m))
    assert explorer.loan_history(spark, medium_dir, "no-such-loan").count() == 0


def test_payments_as_of_equals_merge_of_earlier_loads(spark, odd_dir):
    as_of = dt.datetime(2022, 6, 30, tzinfo=dt.timezone.utc)
    got = servicing.payments_as_of(spark, odd_dir, as_of)
    star = Star.from_folder(spark, odd_dir)
    expected = merge_servicing(star.tagged_payments.where(F.col("loaded_at") <= F.lit(as_of)))
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))
    assert got.where(F.col("loaded_at") > F.lit(as_of)).count() == 0


@pytest.mark.parametrize("month", [dt.date(2024, 12, 1), dt.date(2021, 6, 1)])
def test_snapshot_by_brute_force(spark, medium_dir, month):
    got = {r.loan_sequence_number: tuple(r) for r in servicing.current_portfolio_snapshot(spark, medium_dir, month).collect()}
    merged = servicing.merge_servicing_corrections(spark, medium_dir).toPandas()
    active = merged[(merged.monthly_reporting_period == month) & merged.zero_balance_code.isna()]
    assert set(got) == set(active.loan_sequence_number)
    for loan in list(active.loan_sequence_number)[:50]:
        history = merged[(merged.loan_sequence_number == loan) & (merged.monthly_reporting_period <= month)]
        assert got[loan][-1] == bool(history.is_default_event.any())


def test_approximate_queries_within_stated_error(spark, medium_dir):
    exact = {r[0]: r[1] for r in Star.from_folder(spark, medium_dir).fct_loan_payments
             .where(F.col("monthly_reporting_period").isNotNull())
             .groupBy("monthly_reporting_period").agg(F.count_distinct("loan_sequence_number")).collect()}
    for r in lifecycle.approx_active_loans_by_month(spark, medium_dir).collect():
        assert abs(r.loans_estimate - exact[r.monthly_reporting_period]) <= 0.05 * exact[r.monthly_reporting_period]
    bands = {r.credit_score_band: r for r in reports.default_rate_by_credit_band(spark, medium_dir).collect()}
    approx = {r.credit_score_band: r for r in lifecycle.approx_default_rate_by_credit_band(spark, medium_dir).collect()}
    assert set(approx) == set(bands)
    for band, r in approx.items():
        assert abs(r.total_loans_estimate - bands[band].total_loans) <= 0.05 * bands[band].total_loans
        assert abs(r.defaulted_loans_estimate - bands[band].defaulted_loans) <= 0.05 * max(bands[band].defaulted_loans, 1)


def test_quartiles_within_rank_error(spark, medium_dir):
    scores = Star.from_folder(spark, medium_dir).stg_originations.where(F.col("credit_score").isNotNull()).select(
        "source_vintage_year", F.col("credit_score").cast("double").alias("s")).toPandas()
    for r in lifecycle.approx_credit_score_quantiles(spark, medium_dir).collect():
        values = scores[scores.source_vintage_year == r.vintage_year].s
        n = len(values)
        assert r.scored_rows == n
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert (values <= v).sum() >= (p - 0.01) * n
            assert (values < v).sum() <= (p + 0.01) * n


def test_exact_percentiles_by_nearest_rank(spark, odd_dir):
    scores = Star.from_folder(spark, odd_dir).stg_originations.where(F.col("credit_score").isNotNull()).select(
        "source_vintage_year", "credit_score").toPandas()
    for r in lifecycle.credit_score_percentiles_by_vintage(spark, odd_dir).collect():
        values = sorted(scores[scores.source_vintage_year == r.vintage_year].credit_score)
        for p, got in ((5, r.p05), (25, r.p25), (50, r.p50), (75, r.p75), (95, r.p95)):
            rank = -(-p * len(values) // 100)
            assert got == values[max(rank, 1) - 1]


def test_forecast_conserves_loans(spark, odd_dir):
    rows = servicing.delinquency_state_forecast(spark, odd_dir).collect()
    merged = servicing.merge_servicing_corrections(spark, odd_dir)
    last = merged.agg(F.max("monthly_reporting_period")).first()[0]
    start = merged.where(F.col("monthly_reporting_period") == last).count()
    totals = {}
    for r in rows:
        totals[r.step] = totals.get(r.step, 0.0) + r.projected_loans
    assert sorted(totals) == list(range(1, 13))
    assert all(abs(v - start) < 1e-6 for v in totals.values())


def test_model_is_deterministic_and_ranks_defaults(spark):
    folder = scale_dir("sf0.1")
    # A session that has observed a query must still be able to score.
    seen = Observation()
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 5
    first = lifecycle.default_probability_model(spark, folder)
    labels = reports.loan_outcomes(spark, folder).select(
        "loan_sequence_number", F.col("ever_defaulted").cast("double").alias("label"))
    scored = first.join(labels, "loan_sequence_number")
    assert scored.where((F.col("default_probability") < 0) | (F.col("default_probability") > 1)).count() == 0
    assert scored.agg(F.sum("label")).first()[0] >= 50
    auc = BinaryClassificationEvaluator(rawPredictionCol="default_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.60
    again = lifecycle.default_probability_model(spark, folder)
    assert_same_rows(rows_of_spark(again), rows_of_spark(first))
