"""Loan lifecycle and distribution jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanstar.operators import lifecycle, portfolio, risk_model
from loanstar.plans.star import Star
from loanstar.plans.star_sql import STAR_SCHEMA_SQL


def first_default(spark: SparkSession, folder: str) -> DataFrame:
    """First default month of each defaulted loan."""
    return lifecycle.first_default(Star.from_folder(spark, folder).fct_loan_payments)


def loan_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per serviced loan."""
    return lifecycle.loan_level_summary(Star.from_folder(spark, folder).fct_loan_payments)


def vintage_default_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative default rate by loan age per vintage."""
    star = Star.from_folder(spark, folder)
    return lifecycle.vintage_default_curve(star.fct_loan_payments, star.fct_loan_originations)


def top_defaulted_loans_by_upb(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The largest defaulted loans by original balance."""
    star = Star.from_folder(spark, folder)
    payments = star.fct_loan_payments
    return lifecycle.top_defaulted_loans_by_upb(
        portfolio.loan_outcomes(payments), star.fct_loan_originations, lifecycle.first_default(payments), top
    )


def credit_score_percentiles_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Exact credit-score percentiles per vintage."""
    return lifecycle.credit_score_percentiles_by_vintage(Star.from_folder(spark, folder).stg_originations)


def approx_credit_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate credit-score quartiles per vintage."""
    return lifecycle.approx_credit_score_quantiles(Star.from_folder(spark, folder).stg_originations)


def approx_active_loans_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct loans reporting per month."""
    return lifecycle.approx_active_loans_by_month(Star.from_folder(spark, folder).fct_loan_payments)


def approx_default_rate_by_credit_band(spark: SparkSession, folder: str) -> DataFrame:
    """Credit-band default rates from distinct-count sketches."""
    star = Star.from_folder(spark, folder)
    return lifecycle.approx_default_rate_by_band(star.fct_loan_payments, star.dim_borrower)


def defaults_by_calendar_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Loans reporting and in default per calendar quarter."""
    star = Star.from_folder(spark, folder)
    return lifecycle.defaults_by_calendar_quarter(star.fct_loan_payments, star.dim_date)


def seasoning_adjusted_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Vintage default rates at equal seasoning horizons."""
    star = Star.from_folder(spark, folder)
    return lifecycle.seasoning_adjusted_default_rates(star.fct_loan_payments, star.fct_loan_originations)


def default_probability_model(
    spark: SparkSession, folder: str, train_vintages=(2018, 2019), score_vintages=(2020,)
) -> DataFrame:
    """Probability of ever defaulting for loans of the newest vintage, learned on older ones."""
    star = Star.from_folder(spark, folder)
    outcomes = portfolio.loan_outcomes(star.fct_loan_payments)
    return risk_model.default_probability(star.stg_originations, outcomes, train_vintages, score_vintages)


# Plain-SQL statements (DuckDB dialect) of the lifecycle jobs.

FIRST_DEFAULT_SQL = STAR_SCHEMA_SQL + """
SELECT loan_sequence_number,
       min(monthly_reporting_period) FILTER (WHERE is_severely_delinquent) AS first_severe_month,
       min(monthly_reporting_period) FILTER (WHERE is_loss_event) AS first_loss_month,
       min(monthly_reporting_period) FILTER (WHERE is_default_event) AS first_default_month
FROM fct_loan_payments WHERE monthly_reporting_period IS NOT NULL
GROUP BY 1 HAVING bool_or(is_default_event)
"""

LOAN_LEVEL_SUMMARY_SQL = STAR_SCHEMA_SQL + """,
exits AS (
    SELECT loan_sequence_number, zero_balance_code AS exit_code, monthly_reporting_period AS exit_month,
           row_number() OVER (PARTITION BY loan_sequence_number
                              ORDER BY monthly_reporting_period DESC, zero_balance_code DESC) AS r
    FROM fct_loan_payments WHERE zero_balance_code IS NOT NULL AND monthly_reporting_period IS NOT NULL
)
SELECT p.loan_sequence_number, min(monthly_reporting_period) AS first_month,
       max(monthly_reporting_period) AS last_month,
       count(DISTINCT monthly_reporting_period) AS distinct_months,
       max(delinquency_months) AS max_delinquency_months,
       bool_or(is_severely_delinquent) AS ever_severely_delinquent, bool_or(is_loss_event) AS ever_loss,
       bool_or(is_default_event) AS ever_defaulted, any_value(e.exit_code) AS exit_code,
       any_value(e.exit_month) AS exit_month
FROM fct_loan_payments p LEFT JOIN exits e ON e.loan_sequence_number = p.loan_sequence_number AND e.r = 1
GROUP BY 1
"""

VINTAGE_DEFAULT_CURVE_SQL = STAR_SCHEMA_SQL + """,
joined AS (
    SELECT o.source_vintage_year AS vintage_year, p.loan_sequence_number, p.loan_age, p.is_default_event
    FROM fct_loan_payments p
    JOIN (SELECT DISTINCT loan_sequence_number, source_vintage_year FROM fct_loan_originations) o
      ON p.loan_sequence_number = o.loan_sequence_number
),
loans AS (
    SELECT vintage_year, loan_sequence_number,
           CASE WHEN min(loan_age) FILTER (WHERE is_default_event AND loan_age IS NOT NULL) IS NOT NULL
                THEN greatest(min(loan_age) FILTER (WHERE is_default_event AND loan_age IS NOT NULL), 0)
           END AS default_age
    FROM joined GROUP BY 1, 2
),
vintages AS (
    SELECT vintage_year, count(DISTINCT loan_sequence_number) AS loans FROM joined GROUP BY 1
),
ages AS (
    SELECT vintage_year, unnest(range(0, CAST(max(loan_age) AS INTEGER) + 1)) AS loan_age
    FROM joined WHERE loan_age IS NOT NULL GROUP BY 1
)
SELECT a.vintage_year, CAST(a.loan_age AS INTEGER) AS loan_age, v.loans,
       (SELECT count(*) FROM loans l WHERE l.vintage_year = a.vintage_year AND l.default_age <= a.loan_age)
         AS cumulative_defaults,
       CAST((SELECT count(*) FROM loans l WHERE l.vintage_year = a.vintage_year AND l.default_age <= a.loan_age)
            AS DOUBLE) / CAST(v.loans AS DOUBLE) * 100 AS cumulative_default_rate
FROM ages a JOIN vintages v ON a.vintage_year = v.vintage_year
ORDER BY 1, 2
"""

TOP_DEFAULTED_LOANS_BY_UPB_SQL = STAR_SCHEMA_SQL + """,
defaulted AS (
    SELECT loan_sequence_number FROM fct_loan_payments GROUP BY 1 HAVING bool_or(is_default_event)
),
firsts AS (
    SELECT loan_sequence_number, min(monthly_reporting_period) AS first_default_month
    FROM fct_loan_payments WHERE is_default_event AND monthly_reporting_period IS NOT NULL GROUP BY 1
),
candidates AS (
    SELECT o.loan_sequence_number, max(o.original_upb) AS original_upb, min(o.source_vintage_year) AS vintage_year
    FROM fct_loan_originations o JOIN defaulted d USING (loan_sequence_number)
    GROUP BY 1 HAVING max(o.original_upb) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY c.original_upb DESC, c.loan_sequence_number) AS INTEGER) AS upb_rank,
       c.loan_sequence_number, c.original_upb, c.vintage_year, f.first_default_month
FROM candidates c LEFT JOIN firsts f USING (loan_sequence_number)
ORDER BY 1 LIMIT 20
"""

CREDIT_SCORE_PERCENTILES_BY_VINTAGE_SQL = STAR_SCHEMA_SQL + """,
scores AS (
    SELECT source_vintage_year AS vintage_year, credit_score,
           row_number() OVER (PARTITION BY source_vintage_year ORDER BY credit_score) AS r,
           count(*) OVER (PARTITION BY source_vintage_year) AS n
    FROM stg_originations WHERE credit_score IS NOT NULL
)
SELECT vintage_year, max(n) AS scored_rows,
       min(credit_score) FILTER (WHERE r * 100 >= n * 5) AS p05,
       min(credit_score) FILTER (WHERE r * 100 >= n * 25) AS p25,
       min(credit_score) FILTER (WHERE r * 100 >= n * 50) AS p50,
       min(credit_score) FILTER (WHERE r * 100 >= n * 75) AS p75,
       min(credit_score) FILTER (WHERE r * 100 >= n * 95) AS p95
FROM scores GROUP BY 1 ORDER BY 1
"""

DEFAULTS_BY_CALENDAR_QUARTER_SQL = STAR_SCHEMA_SQL + """,
dim_date AS (
    SELECT CAST(range AS DATE) AS date_day
    FROM range(TIMESTAMP '1999-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY)
)
SELECT CAST(date_trunc('quarter', d.date_day) AS DATE) AS quarter_start_date,
       CAST(year(d.date_day) AS INTEGER) AS year_number, CAST(quarter(d.date_day) AS INTEGER) AS quarter_number,
       count(DISTINCT p.loan_sequence_number) AS reporting_loans,
       count(DISTINCT CASE WHEN p.is_default_event THEN p.loan_sequence_number END) AS defaulted_loans,
       CAST(count(DISTINCT CASE WHEN p.is_default_event THEN p.loan_sequence_number END) AS DOUBLE)
         / CAST(count(DISTINCT p.loan_sequence_number) AS DOUBLE) * 100 AS default_share
FROM fct_loan_payments p JOIN dim_date d ON p.monthly_reporting_period = d.date_day
GROUP BY 1, 2, 3 ORDER BY 1
"""
