"""Physical plans: pushdown, pruning, no Python evaluation, no needless shuffles."""

import datetime as dt

import pytest

from loanstar.operators.servicing import merge_versions
from loanstar.plans import build, explorer, lifecycle, quality, reports, servicing, withdrawals
from loanstar.plans.star import Star


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_payment_fact_is_a_projection(spark, small_dir):
    plan = plan_of(Star.from_folder(spark, small_dir).fct_loan_payments)
    assert "Exchange" not in plan


def test_loan_lookup_pushes_the_id_to_the_scan(spark, small_dir):
    plan = plan_of(explorer.loan_history(spark, small_dir, "M18Q1999000001"))
    assert "EqualTo(loan_sequence_number,M18Q1999000001)" in plan


def test_rate_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(reports.default_rate_by_credit_band(spark, small_dir))
    assert "seller_name" not in plan
    assert "net_sales_proceeds" not in plan


def test_payments_are_reduced_before_the_join(spark, small_dir):
    plan = reports.default_rate_by_credit_band(spark, small_dir)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "partial_bool_or" in text or "partial_max" in text


def test_search_uses_bounded_top_k(spark, small_dir):
    plan = plan_of(explorer.search_loans(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_no_python_evaluation_in_jobs(spark, small_dir):
    jobs = [
        reports.portfolio_summary, reports.default_rate_by_credit_band, reports.defaults_over_time,
        reports.portfolio_overview, quality.check_payment_grain, quality.conflicting_originations,
        quality.sentinel_values_report, servicing.merge_servicing_corrections, servicing.roll_rate_matrix,
        servicing.restatement_changes, lifecycle.loan_level_summary, lifecycle.vintage_default_curve,
        lifecycle.credit_score_percentiles_by_vintage,
    ]
    for job in jobs:
        plan = plan_of(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_loans_are_not_broadcast_for_default_drivers(spark, small_dir):
    assert "BroadcastHashJoin" not in plan_of(reports.default_drivers(spark, small_dir))


def test_ids_are_not_broadcast_to_match_orphans(spark, small_dir):
    assert "BroadcastHashJoin" not in plan_of(quality.orphan_matches(spark, small_dir))


def scan_stage_of(df):
    """The plan below its last shuffle, where a task works on a whole file split."""
    return plan_of(df).rpartition("Exchange")[2]


def payments_known_in_june(spark, folder):
    return servicing.payments_as_of(spark, folder, dt.datetime(2022, 6, 30))


def test_stored_merge_does_not_group_file_splits_whole(spark, small_dir):
    assert "Aggregate" not in scan_stage_of(merge_versions(Star.from_folder(spark, small_dir).tagged_payments))


@pytest.mark.parametrize("how", ["left_anti", "left_semi"])
def test_records_are_not_shuffled_to_find_recalled_files(spark, small_dir, how):
    plan = plan_of(withdrawals._by_file(Star.from_folder(spark, small_dir).raw_servicing, ["a.txt"], how))
    assert "Exchange hashpartitioning" not in plan


def test_payments_are_typed_after_they_are_dealt_out(spark, small_dir):
    assert "try_cast" not in scan_stage_of(build._marts_by_loan(Star.from_folder(spark, small_dir))["fct_loan_payments"])
