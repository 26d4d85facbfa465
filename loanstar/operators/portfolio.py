"""Portfolio default-rate reporting.

Every rate is loan-level: a loan has defaulted if any of its monthly rows is
a default event. The payment fact has dozens of rows per loan, and one loan
may hold a large share of all rows, so payments are first reduced to one row
per loan (`loan_outcomes`). That aggregate combines map-side, which collapses
a hot loan before the shuffle, and it turns each rate into a join of two
loan-grain tables followed by plain counts: with distinct (loan, segment)
pairs on one side and unique loans on the other, `count(*)` is the exact
distinct-loan count, with no `Expand` of the input for distinct aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstar.functions import rules
from loanstar.functions.rules import rate_pct
from loanstar.operators.dealing import dealt_by

LOAN = "loan_sequence_number"
MONTH = "monthly_reporting_period"


def loan_outcomes(payments: DataFrame) -> DataFrame:
    """One row per loan of the payment fact.

    ever_defaulted: any of its rows is a default event (a cured loan stays
    defaulted); months_observed: its rows, repeats and NULL months counted;
    default_months: its rows that are default events.
    """
    return payments.groupBy(LOAN).agg(
        F.bool_or("is_default_event").alias("ever_defaulted"),
        F.count(F.lit(1)).alias("months_observed"),
        F.count_if("is_default_event").alias("default_months"),
    )


def _rates(members: DataFrame, outcomes: DataFrame, group_cols) -> DataFrame:
    # Origination files compress so well that Spark would take all loans for a small table and broadcast them.
    pairs = members.select(LOAN, *group_cols).distinct().hint("merge")
    return (
        pairs.join(outcomes.select(LOAN, "ever_defaulted"), LOAN)
        .groupBy(*group_cols)
        .agg(
            F.count(F.lit(1)).alias("total_loans"),
            F.count_if("ever_defaulted").alias("defaulted_loans"),
        )
        .withColumn("default_rate", rate_pct("defaulted_loans", "total_loans"))
    )


def default_rate_by(payments: DataFrame, members: DataFrame, *group_cols: str, outcomes: DataFrame = None) -> DataFrame:
    """Loan-level default rate per segment.

    `members` assigns loans to segments (any loan-grain table holding the
    group columns). Only loans with payments and a segment row count; a loan
    in two segments counts in both. Columns: the group columns, total_loans,
    defaulted_loans, default_rate (percent, double).
    """
    outcomes = loan_outcomes(payments) if outcomes is None else outcomes
    return _rates(members, outcomes, list(group_cols))


def ranked_by_rate(df: DataFrame, label: str) -> DataFrame:
    """Order a rate table by default_rate descending, ties by label."""
    return df.orderBy(F.col("default_rate").desc_nulls_last(), F.col(label).asc_nulls_last())


def default_rate_rollup(payments: DataFrame, borrower: DataFrame, originations: DataFrame) -> DataFrame:
    """Band × vintage rates with band subtotals, vintage subtotals and a total.

    Each row counts distinct loans within its own group, so a subtotal is not
    the sum of its cells when a loan sits in two cells. The join is reduced to
    distinct loan-grain (loan, band, vintage) rows before the cube, so the
    grouping sets multiply loans, not monthly rows.
    """
    outcomes = loan_outcomes(payments).select(LOAN, "ever_defaulted")
    cells = (
        borrower.select(LOAN, "credit_score_band")
        .distinct()
        .hint("merge")
        .join(
            originations.select(LOAN, F.col("source_vintage_year").alias("vintage_year")).distinct(),
            LOAN,
        )
        .hint("merge")
        .join(outcomes, LOAN)
    )
    return (
        cells.cube("credit_score_band", "vintage_year")
        .agg(
            F.count_distinct(LOAN).alias("total_loans"),
            F.count_distinct(F.when(F.col("ever_defaulted"), F.col(LOAN))).alias("defaulted_loans"),
        )
        .withColumn("default_rate", rate_pct("defaulted_loans", "total_loans"))
        .select("credit_score_band", "vintage_year", "total_loans", "defaulted_loans", "default_rate")
    )


def portfolio_summary(payments: DataFrame, originations: DataFrame, outcomes: DataFrame = None) -> DataFrame:
    """Headline figures over payments joined to origination records.

    total_upb sums original_upb over every joined (payment row, origination
    row) pair, so a loan counts once per month it reported; originated_upb
    counts each loan once, at its largest original_upb.
    """
    outcomes = loan_outcomes(payments) if outcomes is None else outcomes
    per_loan = originations.groupBy(LOAN).agg(
        F.sum("original_upb").alias("upb_sum"),
        F.max("original_upb").alias("upb_max"),
    )
    joined = per_loan.hint("merge").join(outcomes, LOAN)
    return (
        joined.agg(
            F.count(F.lit(1)).alias("total_loans"),
            F.sum(F.col("upb_sum") * F.col("months_observed")).cast("decimal(38,0)").alias("total_upb"),
            F.count_if("ever_defaulted").alias("defaulted_loans"),
            F.sum("upb_max").cast("decimal(38,0)").alias("originated_upb"),
        )
        .withColumn("default_rate", rate_pct("defaulted_loans", "total_loans"))
        .select("total_loans", "total_upb", "defaulted_loans", "default_rate", "originated_upb")
    )


def vintage_volumes(payments: DataFrame, originations: DataFrame) -> DataFrame:
    """Origination and payment rows, loans with payments and their default rate, for every vintage.

    A payment row counts once in each vintage that its loan has a record of.
    """
    records = originations.groupBy(LOAN, F.col("source_vintage_year").alias("vintage_year")).agg(
        F.count(F.lit(1)).alias("records")
    )
    return (
        records.join(loan_outcomes(payments), LOAN, "left")
        .groupBy("vintage_year")
        .agg(
            F.sum("records").alias("origination_rows"),
            F.coalesce(F.sum("months_observed"), F.lit(0)).cast("bigint").alias("payment_rows"),
            F.count("months_observed").alias("total_loans"),
            F.count_if("ever_defaulted").alias("defaulted_loans"),
        )
        .withColumn("default_rate", rate_pct("defaulted_loans", "total_loans"))
        .orderBy("vintage_year")
    )


def loan_months(payments: DataFrame) -> DataFrame:
    """Payments reduced to one row per (loan, month): rows and any default."""
    return dealt_by(payments, LOAN, MONTH).groupBy(LOAN, MONTH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or("is_default_event").alias("in_default"),
    )


def defaults_over_time(payments: DataFrame, months: DataFrame = None) -> DataFrame:
    """Distinct loans in default per reporting month, months with 0 kept.

    No join, so loans without an origination record count. A NULL month forms
    its own row, sorted last.
    """
    months = loan_months(payments) if months is None else months
    return (
        months.groupBy(MONTH)
        .agg(F.count_if("in_default").alias("defaulted_loans"))
        .orderBy(F.col(MONTH).asc_nulls_last())
    )


def _overview_segments() -> dict:
    return {
        "credit_score_band": rules.credit_score_band("credit_score"),
        "vintage_year": F.col("source_vintage_year").cast("string"),
        "loan_purpose": rules.loan_purpose_description("loan_purpose"),
        "occupancy_status": rules.occupancy_status_description("occupancy_status"),
    }


def _driver_segments() -> dict:
    return {
        "credit_score_band": rules.credit_score_band("credit_score"),
        "dti_band": rules.dti_band("original_dti"),
        "loan_purpose_description": rules.loan_purpose_description("loan_purpose"),
        "occupancy_status_description": rules.occupancy_status_description("occupancy_status"),
        "property_type_description": rules.property_type_description("property_type"),
        "channel_description": rules.channel_description("channel"),
        "property_state": F.col("property_state"),
        "vintage_year": F.col("source_vintage_year").cast("string"),
    }


def segment_members(stg_originations: DataFrame, segments: dict) -> DataFrame:
    """Distinct (loan, dimension, segment) rows for several segmentations at once.

    `segments` maps each dimension to its expression over a staged origination
    record, so the loan-segment pairs that the dimensions and the origination
    fact would give all come from a single scan: each record explodes into one
    row per dimension, then duplicates are removed.
    """
    pairs = F.array(
        *[F.struct(F.lit(name).alias("dimension"), segment.alias("segment")) for name, segment in segments.items()]
    )
    return (
        stg_originations.select(LOAN, F.explode(pairs).alias("pair"))
        .select(LOAN, "pair.dimension", "pair.segment")
        .distinct()
    )


def default_drivers(payments: DataFrame, stg_originations: DataFrame) -> DataFrame:
    """Origination attributes by how strongly they separate defaulted loans from others.

    strength is Cramér's V of the attribute's groups against default: 0 without
    any relation, 1 if the group decides. It is NULL if all loans or none
    defaulted. A loan in two groups of an attribute counts in both.
    """
    groups = _rates(segment_members(stg_originations, _driver_segments()), loan_outcomes(payments), ["dimension", "segment"])
    whole = Window.partitionBy("dimension")
    n, d = F.col("total_loans").cast("double"), F.col("defaulted_loans").cast("double")
    spread = n * F.pow(d / n - F.col("share"), F.lit(2.0))
    variance = F.col("total_loans") * F.col("share") * (1 - F.col("share"))
    return (
        groups.withColumn("share", F.sum(d).over(whole) / F.sum(n).over(whole))
        .withColumn("spread", spread)
        .groupBy(F.col("dimension").alias("attribute"), "share")
        .agg(
            F.count(F.lit(1)).alias("groups"),
            F.sum("total_loans").alias("total_loans"),
            F.sum("defaulted_loans").alias("defaulted_loans"),
            F.sum("spread").alias("spread"),
        )
        .withColumn("strength", F.when(variance > 0, F.sqrt(F.col("spread") / variance)))
        .select("attribute", "groups", "total_loans", "defaulted_loans", "strength")
        .orderBy(F.col("strength").desc_nulls_last(), "attribute")
    )


def overview_rates(payments: DataFrame, stg_originations: DataFrame, outcomes: DataFrame = None) -> DataFrame:
    """The four segment rate tables in one result, keyed by (dimension, segment)."""
    outcomes = loan_outcomes(payments) if outcomes is None else outcomes
    return _rates(segment_members(stg_originations, _overview_segments()), outcomes, ["dimension", "segment"]).orderBy(
        "dimension", F.col("default_rate").desc_nulls_last(), "segment"
    )


@dataclass
class OverviewPage:
    """The overview page's three results, computed from one scan of payments."""

    overview: DataFrame
    summary: DataFrame
    defaults_over_time: DataFrame
    shared: DataFrame

    def release(self) -> None:
        self.shared.unpersist()


def overview_page(payments: DataFrame, stg_originations: DataFrame, originations: DataFrame) -> OverviewPage:
    """Segment rates, headline figures and defaults over time in one run.

    Payments are read once and reduced to (loan, month) rows, which are kept
    for the run (recomputed from lineage if an executor is lost). Loan
    outcomes and the monthly series both derive from that reduction.
    """
    months = loan_months(payments).persist(StorageLevel.MEMORY_AND_DISK)
    outcomes = months.groupBy(LOAN).agg(
        F.bool_or("in_default").alias("ever_defaulted"),
        F.sum("rows").alias("months_observed"),
    )
    overview = overview_rates(payments, stg_originations, outcomes=outcomes)
    return OverviewPage(
        overview=overview,
        summary=portfolio_summary(payments, originations, outcomes=outcomes),
        defaults_over_time=defaults_over_time(payments, months=months),
        shared=months,
    )
