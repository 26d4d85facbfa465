"""Servicing history: versioned merge of restated records and the reports on it.

Servicing files re-send and restate loan-months. The merged view keeps one
row per (loan, month): the version loaded last, ties going to the greatest
file name. The winner is picked with `max` over a struct whose leading
fields are the load time and file name. Such an aggregate sorts its rows, so
they are dealt out by loan and month first: a task then sorts its share of the
rows once, not a whole file split. Merging the same input in any order, or
twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstar.functions import rules
from loanstar.operators.dealing import dealt_by, shares
from loanstar.operators.marts import FCT_LOAN_PAYMENTS_COLUMNS, PAYMENT_MEASURES, payment_flags

LOAN = "loan_sequence_number"
MONTH = "monthly_reporting_period"

MERGED_COLUMNS = FCT_LOAN_PAYMENTS_COLUMNS + ("loaded_at",)


def latest_versions(rows: DataFrame, keys=(LOAN, MONTH), order=("loaded_at", "file_name"), dealt=None) -> DataFrame:
    """One row per key: the row greatest in `order`, then in all its other columns.

    Rows with a NULL key column are dropped. They are dealt out by the key columns, or by those of `dealt` alone.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in rows.columns if c not in keys and c not in order]
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    winner = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("winner")
    dealt_rows = dealt_by(rows.where(cond), *(dealt or keys))
    return dealt_rows.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"winner.{c}").alias(c) for c in order + rest])


def merge_servicing(tagged_payments: DataFrame) -> DataFrame:
    """The one-row-per-loan-month payments table, the latest loaded version winning.

    Input: payment-fact rows with file_name and loaded_at. Rows whose month
    does not type are left out. The default-rule flags are functions of the
    status and exit code, so they are computed on the winners only, which
    keeps them out of the struct that the aggregate carries and sorts.
    """
    base = tagged_payments.select(*PAYMENT_MEASURES, "loaded_at", "file_name")
    return payment_flags(latest_versions(base)).select(*MERGED_COLUMNS)


def merge_versions(rows: DataFrame) -> DataFrame:
    """Merge payment rows that carry file_name, keeping file_name in the result.

    A stored merged table keeps each winner's file_name, so when the same
    loan-month arrives again the rule compares the same (loaded_at,
    file_name) keys as a merge over all rows at once. Merging the same rows
    twice, or batches in any order, gives the same table.
    """
    base = rows.select(*PAYMENT_MEASURES, "loaded_at", "file_name")
    return payment_flags(latest_versions(base)).select(*MERGED_COLUMNS, "file_name")


def merge_by_month(rows: DataFrame) -> DataFrame:
    """`merge_versions` laid out for a table kept by month, so that storing it takes no further shuffle or sort.

    Each month's loans are cut into few parts that stay together, and partitions are sorted by month and loan.
    """
    base = rows.select(*PAYMENT_MEASURES, "loaded_at", "file_name")
    # With one part for eight shares, a table of some years has several parts for each share, which evens shares out.
    parts = -(-shares(base) // 8)
    cut = base.withColumn("part", F.pmod(F.hash(LOAN), F.lit(parts)))
    latest = latest_versions(cut, keys=(MONTH, LOAN, "part"), dealt=(MONTH, "part"))
    return payment_flags(latest).select(*MERGED_COLUMNS, "file_name")


def payments_as_of(tagged_payments: DataFrame, as_of) -> DataFrame:
    """The merged payments table as known at load time `as_of` (inclusive)."""
    return merge_servicing(tagged_payments.where(F.col("loaded_at") <= F.lit(as_of)))


def restatement_changes(raw_servicing: DataFrame, month: F.Column) -> DataFrame:
    """Loan-months loaded again later with another status, balance or exit code.

    A version is a distinct (status, balance, code) raw text triple, NULLs
    equal. first/last status belong to the earliest/latest loaded row, ties
    going to the greatest file name, then the greatest status (NULL lowest).
    """
    status = F.col("current_loan_delinquency_status")
    micros = F.unix_micros("loaded_at")
    by_version = (
        raw_servicing.select(
            LOAN,
            month.alias(MONTH),
            status.alias("status"),
            F.col("current_actual_upb"),
            F.col("zero_balance_code"),
            "loaded_at",
            "file_name",
        )
        .where(F.col(MONTH).isNotNull())
        .groupBy(LOAN, MONTH, "status", "current_actual_upb", "zero_balance_code")
        .agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.max(F.struct((-micros).alias("t"), F.col("file_name"), F.col("status"))).alias("first_key"),
            F.max(F.struct(micros.alias("t"), F.col("file_name"), F.col("status"))).alias("last_key"),
        )
    )
    return (
        by_version.groupBy(LOAN, MONTH)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
            F.max("first_key").alias("first_key"),
            F.max("last_key").alias("last_key"),
        )
        .where(F.col("versions") > 1)
        .select(
            LOAN,
            MONTH,
            "versions",
            "first_loaded_at",
            "last_loaded_at",
            F.col("first_key.status").alias("first_status"),
            F.col("last_key.status").alias("last_status"),
        )
    )


def with_bucket(merged: DataFrame) -> DataFrame:
    return merged.withColumn(
        "bucket",
        rules.delinquency_bucket("zero_balance_code", "current_loan_delinquency_status", "delinquency_months"),
    )


def delinquency_distribution_by_month(merged: DataFrame) -> DataFrame:
    """Loans per delinquency bucket in each reporting month."""
    return (
        with_bucket(merged)
        .groupBy(MONTH, "bucket")
        .agg(F.count(F.lit(1)).alias("loans"))
        .orderBy(MONTH, "bucket")
    )


def transitions(merged: DataFrame) -> DataFrame:
    """Each loan's (from_bucket, to_bucket) pairs between consecutive calendar months.

    After the merge a loan has at most one row per month, so the per-loan
    window is bounded by the length of its history.
    """
    w = Window.partitionBy(LOAN).orderBy(MONTH)
    b = with_bucket(dealt_by(merged, LOAN)).select(LOAN, MONTH, "bucket")
    return (
        b.select(
            F.col("bucket").alias("from_bucket"),
            F.lead("bucket").over(w).alias("to_bucket"),
            F.lead(MONTH).over(w).alias("next_month"),
            F.add_months(F.col(MONTH), 1).alias("following_month"),
        )
        .where(F.col("next_month") == F.col("following_month"))
        .select("from_bucket", "to_bucket")
    )


def roll_rate_matrix(merged: DataFrame) -> DataFrame:
    """Transition counts and shares between delinquency buckets."""
    counts = transitions(merged).groupBy("from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("transitions"))
    totals = Window.partitionBy("from_bucket")
    return counts.withColumn(
        "share", F.col("transitions").cast("double") / F.sum("transitions").over(totals).cast("double")
    ).orderBy("from_bucket", "to_bucket")


def cure_rate_by_band(merged: DataFrame, borrower: DataFrame) -> DataFrame:
    """Share of severely delinquent loans that later return to current, per band.

    A loan is cured when its latest current, non-exited month comes after its
    first severe month; both are per-loan aggregates, so no window is needed.
    """
    current = (F.col("delinquency_months") == 0) & F.col("zero_balance_code").isNull()
    per_loan = (
        merged.groupBy(LOAN)
        .agg(
            F.min(F.when(F.col("is_severely_delinquent"), F.col(MONTH))).alias("first_severe"),
            F.max(F.when(current, F.col(MONTH))).alias("last_current"),
        )
        .where(F.col("first_severe").isNotNull())
        .select(LOAN, F.coalesce(F.col("last_current") > F.col("first_severe"), F.lit(False)).alias("cured"))
    )
    return (
        borrower.select(LOAN, "credit_score_band")
        .distinct()
        .join(per_loan, LOAN)
        .groupBy("credit_score_band")
        .agg(F.count(F.lit(1)).alias("severe_loans"), F.count_if("cured").alias("cured_loans"))
        .withColumn("cure_rate", rules.rate_pct("cured_loans", "severe_loans"))
        .orderBy("credit_score_band")
    )


def outstanding_upb_by_month(merged: DataFrame) -> DataFrame:
    """Reporting loans, outstanding and delinquent balance per month."""
    delinquent = (F.col("current_loan_delinquency_status") == F.lit(rules.REO_STATUS)) | (
        F.col("delinquency_months") >= 1
    )
    zero = F.lit(0).cast("decimal(38,0)")
    return (
        merged.groupBy(MONTH)
        .agg(
            F.count(F.lit(1)).alias("reporting_loans"),
            F.coalesce(F.sum("current_actual_upb"), zero).cast("decimal(38,0)").alias("outstanding_upb"),
            F.coalesce(F.sum(F.when(delinquent, F.col("current_actual_upb"))), zero)
            .cast("decimal(38,0)")
            .alias("delinquent_upb"),
        )
        .orderBy(MONTH)
    )


def monthly_payoff_rate(merged: DataFrame) -> DataFrame:
    """Share of reporting loans that pay off or mature (exit code 1) each month."""
    return (
        merged.groupBy(MONTH)
        .agg(
            F.count(F.lit(1)).alias("reporting_loans"),
            F.count_if(F.col("zero_balance_code") == 1).alias("payoffs"),
        )
        .withColumn("payoff_rate", rules.rate_pct("payoffs", "reporting_loans"))
        .orderBy(MONTH)
    )


def loan_vintages(originations: DataFrame) -> DataFrame:
    """Distinct (loan, vintage_year) pairs of the origination fact."""
    return originations.select(LOAN, F.col("source_vintage_year").alias("vintage_year")).distinct()


def zero_balance_outcomes_by_vintage(merged: DataFrame, originations: DataFrame) -> DataFrame:
    """Distinct loans per vintage and exit code (unknown codes kept, no description)."""
    exits = (
        merged.where(F.col("zero_balance_code").isNotNull())
        .select(LOAN, "zero_balance_code", "zero_balance_description")
        .distinct()
    )
    return (
        exits.join(loan_vintages(originations), LOAN)
        .groupBy("vintage_year", "zero_balance_code", "zero_balance_description")
        .agg(F.count(F.lit(1)).alias("loans"))
        .orderBy("vintage_year", "zero_balance_code")
    )


def loss_amounts_by_vintage(latest_staged: DataFrame, originations: DataFrame) -> DataFrame:
    """Loans with a loss exit per vintage and their summed loss, expenses and removed balance.

    `latest_staged`: staged servicing rows, one per (loan, month) by the merge
    rule. Amounts are summed per loan first, then per vintage.
    """
    per_loan = (
        latest_staged.where(F.col("zero_balance_code").isin(*rules.LOSS_CODES))
        .groupBy(LOAN)
        .agg(
            F.sum("actual_loss_calculation").alias("loss"),
            F.sum("expenses").alias("expenses"),
            F.sum("zero_balance_removal_upb").alias("removal"),
        )
    )
    return (
        per_loan.join(loan_vintages(originations), LOAN)
        .groupBy("vintage_year")
        .agg(
            F.count(F.lit(1)).alias("loss_loans"),
            F.sum("loss").cast("decimal(38,0)").alias("total_actual_loss"),
            F.sum("expenses").cast("decimal(38,0)").alias("total_expenses"),
            F.sum("removal").cast("decimal(38,0)").alias("total_removal_upb"),
        )
        .orderBy("vintage_year")
    )


def loss_severity_by_vintage(tagged_performance: DataFrame, originations: DataFrame) -> DataFrame:
    """Realised loss as a share of the balance removed, per vintage.

    The raw amount is negative for a loss; realised_loss turns the sign, so that
    gains reduce it. `tagged_performance`: staged servicing rows with their file
    tags. Versions are picked like those of the merged payments, and only then
    narrowed to loss exits, as a restatement may take an exit back. Loan-months
    without any such exit can't matter, so they are left out before the merge.
    """
    amounts = ["actual_loss_calculation", "zero_balance_removal_upb"]
    exits = tagged_performance.where(F.col("zero_balance_code").isin(*rules.LOSS_CODES)).select(LOAN, MONTH).distinct()
    versions = tagged_performance.join(exits, [LOAN, MONTH], "left_semi")
    latest = latest_versions(versions.select(*PAYMENT_MEASURES, "loaded_at", "file_name", *amounts))
    per_loan = (
        latest.where(F.col("zero_balance_code").isin(*rules.LOSS_CODES))
        .dropna(subset=amounts)
        .groupBy(LOAN)
        .agg(F.sum(amounts[0]).alias("result"), F.sum(amounts[1]).alias("removed"))
    )
    return (
        per_loan.join(loan_vintages(originations), LOAN)
        .groupBy("vintage_year")
        .agg(
            F.count(F.lit(1)).alias("loss_loans"),
            (-F.sum("result")).cast("decimal(38,0)").alias("realised_loss"),
            F.sum("removed").cast("decimal(38,0)").alias("removed_upb"),
        )
        .withColumn(
            "loss_severity",
            F.when(
                F.col("removed_upb") != 0,
                F.col("realised_loss").cast("double") / F.col("removed_upb").cast("double") * 100,
            ),
        )
        .orderBy("vintage_year")
    )


def current_portfolio_snapshot(merged: DataFrame, as_of_month) -> DataFrame:
    """The active book at `as_of_month`: loans reporting that month with no exit code.

    ever_defaulted looks at the loan's merged rows up to and including that
    month. One aggregation per loan picks both the month's row and the flag.
    """
    month = F.lit(as_of_month).cast("date")
    bucketed = with_bucket(merged).where(F.col(MONTH) <= month)
    that_month = F.when(
        F.col(MONTH) == month,
        F.struct("current_actual_upb", "loan_age", "bucket", "is_default_event", "zero_balance_code"),
    )
    return (
        bucketed.groupBy(LOAN)
        .agg(F.max(that_month).alias("row"), F.bool_or("is_default_event").alias("ever_defaulted"))
        .where(F.col("row").isNotNull() & F.col("row.zero_balance_code").isNull())
        .select(
            LOAN,
            "row.current_actual_upb",
            "row.loan_age",
            "row.bucket",
            "row.is_default_event",
            "ever_defaulted",
        )
    )


def reporting_gaps(merged: DataFrame) -> DataFrame:
    """Loans with calendar months missing inside their reported history."""
    w = Window.partitionBy(LOAN).orderBy(MONTH)
    gaps = dealt_by(merged, LOAN).select(LOAN, MONTH, F.lag(MONTH).over(w).alias("previous")).select(
        LOAN,
        MONTH,
        F.when(
            F.col("previous").isNotNull() & (F.add_months("previous", 1) < F.col(MONTH)),
            F.add_months("previous", 1),
        ).alias("gap_start"),
    )
    return (
        gaps.groupBy(LOAN)
        .agg(
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
            F.count(F.lit(1)).alias("reported_months"),
            F.min("gap_start").alias("first_missing_month"),
        )
        .withColumn(
            "span_months",
            (F.months_between("last_month", "first_month").cast("bigint") + 1),
        )
        .withColumn("missing_months", F.col("span_months") - F.col("reported_months"))
        .where(F.col("missing_months") > 0)
        .select(
            LOAN, "first_month", "last_month", "span_months", "reported_months", "missing_months", "first_missing_month"
        )
    )


def modified_loans_by_vintage(merged: DataFrame, originations: DataFrame) -> DataFrame:
    """Loans per vintage, those modified, and those defaulting after the first modification."""
    per_loan = merged.groupBy(LOAN).agg(
        F.min(F.when(F.col("modification_flag") == F.lit("Y"), F.col(MONTH))).alias("first_modified"),
        F.max(F.when(F.col("is_default_event"), F.col(MONTH))).alias("last_default"),
    )
    return (
        per_loan.join(loan_vintages(originations), LOAN)
        .groupBy("vintage_year")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(F.col("first_modified").isNotNull()).alias("modified_loans"),
            F.count_if(F.col("last_default") > F.col("first_modified")).alias("defaulted_after_modification"),
        )
        .orderBy("vintage_year")
    )


def late_arrivals(raw_servicing: DataFrame, month: F.Column, max_lag_days: int = 31) -> DataFrame:
    """Per servicing file, rows that arrived more than `max_lag_days` after their month ended.

    lag_days counts whole days from 00:00 UTC on the first day of the month
    after the reporting month to the load time.
    """
    day_us = 86_400_000_000
    period = month
    month_end = F.unix_date(F.add_months(period, 1)).cast("bigint") * F.lit(day_us)
    lag = F.floor((F.unix_micros("loaded_at") - month_end) / F.lit(day_us)).cast("bigint")
    rows = raw_servicing.select("file_name", period.alias("period"), lag.alias("lag_days"))
    late = F.col("period").isNotNull() & (F.col("lag_days") > max_lag_days)
    return (
        rows.groupBy("file_name")
        .agg(
            F.count_if(late).alias("late_rows"),
            F.count(F.lit(1)).alias("file_rows"),
            F.min(F.when(late, F.col("period"))).alias("oldest_period"),
            F.max(F.when(late, F.col("lag_days"))).alias("max_lag_days"),
        )
        .where(F.col("late_rows") > 0)
    )
