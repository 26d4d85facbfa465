"""How loans go into default, come out of it, and end.

Input is the merged payments table, so a loan has at most one row per month and
a window over one loan is bounded by the length of its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstar.operators.dealing import dealt_by
from loanstar.operators.movements import month_number
from loanstar.operators.servicing import LOAN, MONTH, current_portfolio_snapshot, loan_vintages


def default_spells(merged: DataFrame) -> DataFrame:
    """Each unbroken run of a loan's rows in default, and what came of it.

    A month without a row doesn't end a spell. The spell's last row decides if the
    loan left the book with it, else the loan's next row: `exited` if that has an
    exit code, `recovered` if not, and `open` if there is no next row.
    """
    by_loan = Window.partitionBy(LOAN).orderBy(MONTH)
    starts = F.col("is_default_event") & ~F.coalesce(F.lag("is_default_event").over(by_loan), F.lit(False))
    rows = dealt_by(merged, LOAN).select(
        LOAN,
        MONTH,
        "is_default_event",
        starts.cast("bigint").alias("starts"),
        F.when(F.col("zero_balance_code").isNotNull(), F.col("zero_balance_code")).otherwise(F.lead("zero_balance_code").over(by_loan)).alias("exit_code"),
        (F.col("zero_balance_code").isNull() & F.lead(MONTH).over(by_loan).isNull()).alias("open"),
    )
    numbered = rows.withColumn("spell_number", F.sum("starts").over(by_loan)).where("is_default_event")
    last = F.max_by(F.struct("exit_code", "open"), MONTH)
    spells = numbered.groupBy(LOAN, "spell_number").agg(
        F.min(MONTH).alias("first_month"), F.max(MONTH).alias("last_month"), F.count(F.lit(1)).alias("reported_months"), last.alias("end")
    )
    return spells.select(
        LOAN,
        "spell_number",
        "first_month",
        "last_month",
        "reported_months",
        (month_number(F.col("last_month")) - month_number(F.col("first_month")) + 1).cast("bigint").alias("span_months"),
        F.when(F.col("end.open"), "open").when(F.col("end.exit_code").isNotNull(), "exited").otherwise("recovered").alias("outcome"),
        F.col("end.exit_code").alias("exit_code"),
    )


def exit_incidence_by_vintage(merged: DataFrame, originations: DataFrame) -> DataFrame:
    """Chance that a loan has defaulted, or left without default, by each loan age.

    This is the Aalen-Johansen estimate for two competing ends: a loan still on the
    book counts as at risk up to the last age seen, so young vintages aren't taken for
    safe ones. A loan ends at its first default or exit code, and a default at that age
    counts before an exit. Rows are the ages at which loans of the vintage end.
    """
    defaults = F.when(F.col("is_default_event"), F.col("loan_age"))
    ends = F.when(F.col("is_default_event") | F.col("zero_balance_code").isNotNull(), F.col("loan_age"))
    loans = (
        merged.where("loan_age >= 0")
        .groupBy(LOAN)
        .agg(F.min(defaults).alias("default_age"), F.min(ends).alias("end_age"), F.max("loan_age").alias("last_age"))
        .select(LOAN, F.coalesce("end_age", "last_age").alias("loan_age"), F.col("end_age").isNotNull().alias("ended"), F.coalesce(F.col("default_age") == F.col("end_age"), F.lit(False)).alias("defaulted"))
    )
    # From here on there is a row for each age of a vintage.
    ages = (
        loans.join(loan_vintages(originations), LOAN)
        .groupBy("vintage_year", "loan_age")
        .agg(F.count(F.lit(1)).alias("loans"), F.count_if("defaulted").alias("defaults"), F.count_if(F.col("ended") & ~F.col("defaulted")).alias("exits"))
    )
    by_age = Window.partitionBy("vintage_year").orderBy("loan_age")
    older = Window.partitionBy("vintage_year").orderBy(F.desc("loan_age"))
    at_risk = ages.withColumn("at_risk", F.sum("loans").over(older)).where("defaults + exits > 0")
    stays = 1 - (F.col("defaults") + F.col("exits")) / F.col("at_risk")
    before = F.coalesce(F.product(stays).over(by_age.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    chances = at_risk.withColumn("on_book", before)
    incidence = lambda column: F.sum(F.col("on_book") * F.col(column) / F.col("at_risk") * 100).over(by_age)
    return chances.select(
        "vintage_year", "loan_age", "at_risk", "defaults", "exits", incidence("defaults").alias("default_incidence"), incidence("exits").alias("exit_incidence")
    ).orderBy("vintage_year", "loan_age")


def expected_credit_loss(merged: DataFrame, yearly_rates: DataFrame, severities: DataFrame, month) -> DataFrame:
    """Loss to expect within a year on the loans active in `month`, per delinquency bucket.

    `yearly_rates` are one-year default rates per month and bucket, and `severities`
    realised losses per vintage. Loans 90 or more days late, or in REO, are in default already.
    """
    book = (
        current_portfolio_snapshot(merged, month)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum(F.coalesce("current_actual_upb", F.lit(0))).cast("decimal(38,0)").alias("exposure_upb"))
    )
    observed = yearly_rates.groupBy("bucket").agg((F.sum("defaulted_within_year") / F.sum("loans") * 100).alias("observed_rate"))
    lost, removed = F.sum("realised_loss").cast("double"), F.sum("removed_upb").cast("double")
    severity = severities.agg(F.when(removed != 0, lost / removed * 100).alias("loss_severity"))
    rate = F.when(F.col("bucket").isin("90+", "REO"), 100.0).otherwise(F.col("observed_rate")).alias("default_rate")
    # There are at most seven buckets, and the severity is a single row.
    joined = book.join(F.broadcast(observed), "bucket", "left").join(F.broadcast(severity))
    found = joined.select("bucket", "loans", "exposure_upb", rate, "loss_severity")
    loss = F.col("exposure_upb").cast("double") * F.col("default_rate") / 100 * F.col("loss_severity") / 100
    return found.withColumn("expected_loss", loss).orderBy("bucket")
