"""What changes in a loan's history from month to month.

Input is the merged payments table, so a loan has at most one row per month and
a window over one loan is bounded by the length of its history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstar.functions.rules import rate_pct
from loanstar.operators.dealing import dealt_by
from loanstar.operators.servicing import LOAN, MONTH, with_bucket

AMOUNT = "decimal(38,0)"
MOVEMENTS = ("entered_upb", "paydown_upb", "payoff_upb", "loss_exit_upb", "other_exit_upb", "unreported_upb")


def month_number(month: Column) -> Column:
    """Calendar months since year 0, so that differences count months."""
    return F.year(month) * 12 + F.month(month)


def balance_rollforward_by_month(merged: DataFrame) -> DataFrame:
    """Each month's opening balance, what moved it, and its closing balance.

    Every row counts towards its own month, and its balance opens the next one.
    A month's movements always add up to the difference of its balances.
    """
    by_loan = Window.partitionBy(LOAN).orderBy(MONTH)
    upb, zero = F.coalesce("current_actual_upb", F.lit(0).cast(AMOUNT)), F.lit(0).cast(AMOUNT)
    rows = dealt_by(merged, LOAN).select(
        MONTH,
        F.add_months(MONTH, 1).alias("following"),
        upb.alias("upb"),
        F.when(F.lag(MONTH).over(by_loan) == F.add_months(MONTH, -1), F.lag(upb).over(by_loan)).alias("before"),
        F.coalesce(F.lead(MONTH).over(by_loan) == F.add_months(MONTH, 1), F.lit(False)).alias("stays"),
        F.when(F.col("zero_balance_code") == 1, "payoff_upb")
        .when(F.col("is_loss_event"), "loss_exit_upb")
        .when(F.col("zero_balance_code").isNotNull(), "other_exit_upb")
        .otherwise("paydown_upb")
        .alias("way"),
    )
    entered = F.col("before").isNull()
    own = F.struct(
        F.col(MONTH).alias("month"),
        F.lit(True).alias("reported"),
        zero.alias("opening"),
        F.col("upb").alias("closing"),
        F.when(entered, "entered_upb").otherwise(F.col("way")).alias("way"),
        F.when(entered, F.col("upb")).otherwise(F.col("before") - F.col("upb")).cast(AMOUNT).alias("moved"),
    )
    following = F.struct(
        F.col("following").alias("month"),
        F.lit(False).alias("reported"),
        F.col("upb").alias("opening"),
        zero.alias("closing"),
        F.lit("unreported_upb").alias("way"),
        F.when(F.col("stays"), zero).otherwise(F.col("upb")).alias("moved"),
    )
    total = lambda amount: F.coalesce(F.sum(amount), zero).cast(AMOUNT)
    return (
        rows.select(F.explode(F.array(own, following)).alias("part"))
        .select("part.*")
        .groupBy(F.col("month").alias(MONTH))
        .agg(
            F.bool_or("reported").alias("reported"),
            total("opening").alias("opening_upb"),
            *[total(F.when(F.col("way") == way, F.col("moved"))).alias(way) for way in MOVEMENTS],
            total("closing").alias("closing_upb"),
        )
        .where("reported")
        .drop("reported")
        .orderBy(MONTH)
    )


def one_year_default_rate(merged: DataFrame) -> DataFrame:
    """Share of loans not in default that default within the next twelve months.

    Only months a full year before the latest one count. They are picked from the
    counts per month and bucket, so the latest month needs no scan of its own.
    """
    next_year = Window.partitionBy(LOAN).orderBy(month_number(F.col(MONTH))).rangeBetween(1, 12)
    observed = ~F.col("is_default_event") & F.col("zero_balance_code").isNull()
    defaults = F.coalesce(F.bool_or("is_default_event").over(next_year), F.lit(False))
    counts = (
        with_bucket(dealt_by(merged, LOAN))
        .select(MONTH, "bucket", observed.alias("observed"), defaults.alias("defaults"))
        .groupBy(MONTH, "bucket")
        .agg(
            F.count_if("observed").alias("loans"),
            F.count_if(F.col("observed") & F.col("defaults")).alias("defaulted_within_year"),
        )
    )
    return (
        counts.withColumn("latest", F.max(MONTH).over(Window.partitionBy()))
        .where((F.col("loans") > 0) & (F.col(MONTH) <= F.add_months("latest", -12)))
        .drop("latest")
        .withColumn("default_rate", rate_pct("defaulted_within_year", "loans"))
        .orderBy(MONTH, "bucket")
    )


def servicing_inconsistencies(merged: DataFrame) -> DataFrame:
    """Rows that contradict their loan's earlier rows, one output row for each rule broken.

    reported_after_exit: an earlier month has an exit code. balance_after_exit:
    the row has an exit code and still a balance. delinquency_jump: months past
    due grew by more than the months passed. age_mismatch: the loan's age grew
    by another number than the months passed.
    """
    by_loan = Window.partitionBy(LOAN).orderBy(MONTH)
    earlier = by_loan.rowsBetween(Window.unboundedPreceding, -1)
    exited = F.col("zero_balance_code").isNotNull()
    previous = F.lag(MONTH).over(by_loan)
    rows = dealt_by(merged, LOAN).select(
        LOAN,
        MONTH,
        previous.alias("previous_month"),
        (month_number(F.col(MONTH)) - month_number(previous)).alias("gap"),
        F.bool_or(exited).over(earlier).alias("exited_before"),
        (exited & (F.col("current_actual_upb") > 0)).alias("owes_after_exit"),
        (F.col("delinquency_months") - F.lag("delinquency_months").over(by_loan)).alias("slipped"),
        (F.col("loan_age") - F.lag("loan_age").over(by_loan)).alias("aged"),
    )
    broken = F.array(
        F.when(F.col("exited_before"), "reported_after_exit"),
        F.when(F.col("owes_after_exit"), "balance_after_exit"),
        F.when(F.col("slipped") > F.col("gap"), "delinquency_jump"),
        F.when(F.col("aged") != F.col("gap"), "age_mismatch"),
    )
    return rows.select(LOAN, MONTH, F.explode(F.array_compact(broken)).alias("rule"), "previous_month")
