"""Loan lifecycle reports: first default, per-loan summaries, vintage curves and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstar.functions.rules import rate_pct
from loanstar.operators.dealing import dealt_by

LOAN = "loan_sequence_number"
MONTH = "monthly_reporting_period"

PERCENTILES = (5, 25, 50, 75, 95)


def first_default(payments: DataFrame) -> DataFrame:
    """Per defaulted loan: first severe month, first loss month and the earlier of the two.

    Only rows with a reporting month count. Loans without an origination
    record are included.
    """
    return (
        payments.where(F.col(MONTH).isNotNull())
        .groupBy(LOAN)
        .agg(
            F.bool_or("is_default_event").alias("defaulted"),
            F.min(F.when(F.col("is_severely_delinquent"), F.col(MONTH))).alias("first_severe_month"),
            F.min(F.when(F.col("is_loss_event"), F.col(MONTH))).alias("first_loss_month"),
        )
        .where(F.col("defaulted"))
        .select(
            LOAN,
            "first_severe_month",
            "first_loss_month",
            F.least("first_severe_month", "first_loss_month").alias("first_default_month"),
        )
    )


def loan_level_summary(payments: DataFrame) -> DataFrame:
    """One row per serviced loan: span, months seen, worst delinquency, flags and exit.

    Rows are first reduced to (loan, month), each task taking its share of them;
    the per-loan step then counts each month once.
    """
    exit_row = F.when(F.col("zero_balance_code").isNotNull(), F.col("zero_balance_code"))
    per_month = dealt_by(payments, LOAN, MONTH).groupBy(LOAN, MONTH).agg(
        F.max("delinquency_months").alias("worst"),
        F.bool_or("is_severely_delinquent").alias("severe"),
        F.bool_or("is_loss_event").alias("loss"),
        F.bool_or("is_default_event").alias("default"),
        F.max(exit_row).alias("exit_code"),
    )
    exit_key = F.when(
        F.col(MONTH).isNotNull() & F.col("exit_code").isNotNull(),
        F.struct(F.col(MONTH).alias("month"), F.col("exit_code").alias("code")),
    )
    return per_month.groupBy(LOAN).agg(
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
        F.count(MONTH).alias("distinct_months"),
        F.max("worst").alias("max_delinquency_months"),
        F.bool_or("severe").alias("ever_severely_delinquent"),
        F.bool_or("loss").alias("ever_loss"),
        F.bool_or("default").alias("ever_defaulted"),
        F.max(exit_key).alias("exit"),
    ).select(
        LOAN,
        "first_month",
        "last_month",
        "distinct_months",
        "max_delinquency_months",
        "ever_severely_delinquent",
        "ever_loss",
        "ever_defaulted",
        F.col("exit.code").alias("exit_code"),
        F.col("exit.month").alias("exit_month"),
    )


def vintage_default_curve(payments: DataFrame, originations: DataFrame) -> DataFrame:
    """Cumulative default rate by loan age for each vintage.

    Each loan contributes its default age (smallest loan age among its
    default rows, negatives as 0). Vintages get a row for every age from 0 to
    their largest observed age; the cumulative count is a running sum over a
    per-vintage histogram, so the work after the per-loan step is tiny.
    """
    per_loan = payments.groupBy(LOAN).agg(
        F.min(F.when(F.col("is_default_event"), F.col("loan_age"))).alias("default_age"),
        F.max("loan_age").alias("max_age"),
    )
    vintages = originations.select(LOAN, F.col("source_vintage_year").alias("vintage_year")).distinct()
    loans = vintages.join(per_loan, LOAN).select(
        "vintage_year",
        F.when(F.col("default_age").isNotNull(), F.greatest(F.col("default_age"), F.lit(0)))
        .try_cast("int")
        .alias("default_age"),
        F.col("max_age").try_cast("int").alias("max_age"),
    )
    sizes = loans.groupBy("vintage_year").agg(
        F.count(F.lit(1)).alias("loans"),
        F.max("max_age").alias("max_age"),
    )
    histogram = (
        loans.where(F.col("default_age").isNotNull())
        .groupBy("vintage_year", F.col("default_age").alias("loan_age"))
        .agg(F.count(F.lit(1)).alias("new_defaults"))
    )
    ages = sizes.where(F.col("max_age") >= 0).select(
        "vintage_year", "loans", F.explode(F.sequence(F.lit(0), F.col("max_age"))).alias("loan_age")
    )
    running = Window.partitionBy("vintage_year").orderBy("loan_age").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ages.join(histogram, ["vintage_year", "loan_age"], "left")
        .withColumn("cumulative_defaults", F.sum(F.coalesce(F.col("new_defaults"), F.lit(0))).over(running))
        .select(
            "vintage_year",
            F.col("loan_age").cast("int").alias("loan_age"),
            F.col("loans").cast("bigint").alias("loans"),
            F.col("cumulative_defaults").cast("bigint").alias("cumulative_defaults"),
        )
        .withColumn("cumulative_default_rate", rate_pct("cumulative_defaults", "loans"))
        .orderBy("vintage_year", "loan_age")
    )


def top_defaulted_loans_by_upb(outcomes: DataFrame, originations: DataFrame, first_defaults: DataFrame, top: int = 20) -> DataFrame:
    """The `top` largest defaulted loans by original balance, ranked from 1.

    A loan qualifies when it ever defaulted and has an original balance;
    its vintage is the smallest among all its origination records.
    """
    per_loan = (
        originations.groupBy(LOAN)
        .agg(F.max("original_upb").alias("original_upb"), F.min("source_vintage_year").alias("vintage_year"))
        .where(F.col("original_upb").isNotNull())
    )
    defaulted = outcomes.where(F.col("ever_defaulted")).select(LOAN)
    ranked = (
        per_loan.join(defaulted, LOAN)
        .orderBy(F.col("original_upb").desc(), F.col(LOAN).asc())
        .limit(top)
        .join(first_defaults.select(LOAN, "first_default_month"), LOAN, "left")
    )
    order = Window.orderBy(F.col("original_upb").desc(), F.col(LOAN).asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("upb_rank"),
        LOAN,
        "original_upb",
        "vintage_year",
        "first_default_month",
    ).orderBy("upb_rank")


def credit_score_percentiles_by_vintage(stg_originations: DataFrame) -> DataFrame:
    """Exact nearest-rank credit-score percentiles per vintage.

    The p-th percentile is the smallest score v with at least p% of the
    vintage's scores ≤ v. Scores are first counted per (vintage, score), a
    table bounded by the number of distinct scores, and the ranks come from a
    running sum over it, so no task ever holds a vintage's raw rows.
    """
    counts = (
        stg_originations.where(F.col("credit_score").isNotNull())
        .groupBy(F.col("source_vintage_year").alias("vintage_year"), "credit_score")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    running = Window.partitionBy("vintage_year").orderBy("credit_score").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("vintage_year")
    cumulative = counts.select(
        "vintage_year",
        "credit_score",
        F.sum("n").over(running).alias("cum"),
        F.sum("n").over(whole).alias("total"),
    )
    picks = [
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * p, F.col("credit_score")))
        .cast("decimal(38,0)")
        .alias(f"p{p:02d}")
        for p in PERCENTILES
    ]
    return (
        cumulative.groupBy("vintage_year")
        .agg(F.max("total").cast("bigint").alias("scored_rows"), *picks)
        .orderBy("vintage_year")
    )


def approx_credit_score_quantiles(stg_originations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of credit score per vintage.

    `percentile_approx` keeps a mergeable sketch per task; with the default
    accuracy its rank error is at most 1/accuracy of the vintage's rows.
    """
    scores = stg_originations.where(F.col("credit_score").isNotNull()).select(
        F.col("source_vintage_year").alias("vintage_year"), F.col("credit_score").cast("double").alias("score")
    )
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return (
        scores.groupBy("vintage_year")
        .agg(F.count(F.lit(1)).alias("scored_rows"), q.alias("q"))
        .select(
            "vintage_year",
            "scored_rows",
            F.col("q")[0].alias("q25"),
            F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"),
        )
        .orderBy("vintage_year")
    )


def approx_active_loans_by_month(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct loans reporting per month, from a HyperLogLog++ sketch.

    The sketch is built map-side per task and merged, so repeated rows of a
    hot loan cost one register update each and never move across the network.
    """
    return (
        payments.where(F.col(MONTH).isNotNull())
        .groupBy(MONTH)
        .agg(F.approx_count_distinct(LOAN, rsd).cast("double").alias("loans_estimate"))
        .orderBy(MONTH)
    )


def approx_default_rate_by_band(payments: DataFrame, borrower: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Credit-band default rates from distinct-count sketches instead of exact counts.

    Payment rows are first reduced to distinct (loan, default flag) pairs,
    which combine map-side so a loan with a huge history leaves each task as
    at most two rows; the band counts then come from HyperLogLog++ sketches
    merged across tasks instead of an exact distinct aggregation.
    """
    flags = payments.select(LOAN, "is_default_event").distinct()
    pairs = borrower.select(LOAN, "credit_score_band").distinct()
    joined = flags.join(pairs, LOAN)
    return (
        joined.groupBy("credit_score_band")
        .agg(
            F.approx_count_distinct(LOAN, rsd).cast("double").alias("total_loans_estimate"),
            F.approx_count_distinct(F.when(F.col("is_default_event"), F.col(LOAN)), rsd)
            .cast("double")
            .alias("defaulted_loans_estimate"),
        )
        .withColumn(
            "default_rate_estimate",
            F.when(
                F.col("total_loans_estimate") > 0,
                F.col("defaulted_loans_estimate") / F.col("total_loans_estimate") * 100.0,
            ),
        )
        .orderBy(F.col("default_rate_estimate").desc_nulls_last(), "credit_score_band")
    )


def defaults_by_calendar_quarter(payments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct loans reporting and in default per calendar quarter.

    Payments join the calendar on their reporting month. The calendar is a
    fixed-size day table (about 10,000 rows), so it is broadcast.
    """
    days = F.broadcast(calendar.select("date_day", "quarter_start_date", "year_number", "quarter_number"))
    per_loan = (
        payments.select(LOAN, MONTH, "is_default_event")
        .join(days, F.col(MONTH) == F.col("date_day"))
        .groupBy("quarter_start_date", "year_number", "quarter_number", LOAN)
        .agg(F.bool_or("is_default_event").alias("in_default"))
    )
    return (
        per_loan.groupBy("quarter_start_date", "year_number", "quarter_number")
        .agg(F.count(F.lit(1)).alias("reporting_loans"), F.count_if("in_default").alias("defaulted_loans"))
        .withColumn("default_share", rate_pct("defaulted_loans", "reporting_loans"))
        .orderBy("quarter_start_date")
    )


def seasoning_adjusted_default_rates(payments: DataFrame, originations: DataFrame, horizons=(12, 24, 36)) -> DataFrame:
    """Vintage default rates compared at equal seasoning.

    For each vintage and horizon h: the serviced loans whose first payment was
    due at least h months before the last month reported by any loan, and of
    those the share that defaulted by age h. Loans that prepaid earlier count, as they could have
    defaulted too. A vintage without a loan old enough has no rate. Loans without
    a first payment date, or without a vintage, are left out.
    """
    per_loan = payments.groupBy(LOAN).agg(
        F.min(
            F.when(
                F.col("is_default_event") & F.col("loan_age").isNotNull(),
                F.greatest(F.col("loan_age"), F.lit(0)),
            )
        ).alias("default_age"),
    )
    last_month = payments.agg(F.max(MONTH).alias("last_month"))
    vintages = originations.groupBy(LOAN, F.col("source_vintage_year").alias("vintage_year")).agg(
        F.min("first_payment_date").alias("first_payment_date")
    )
    # The last month is a single row.
    loans = vintages.where("first_payment_date IS NOT NULL").join(per_loan, LOAN).join(F.broadcast(last_month))
    hs = F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_months")
    old_enough = F.add_months("first_payment_date", F.col("horizon_months")) <= F.col("last_month")
    defaulted = F.col("default_age") <= F.col("horizon_months")
    return (
        loans.select("vintage_year", "default_age", "first_payment_date", "last_month", hs)
        .groupBy("vintage_year", "horizon_months")
        .agg(
            F.count_if(old_enough).alias("seasoned_loans"),
            F.count_if(old_enough & defaulted).alias("defaulted_by_horizon"),
        )
        .withColumn("default_rate", rate_pct("defaulted_by_horizon", "seasoned_loans"))
        .orderBy("vintage_year", "horizon_months")
    )
