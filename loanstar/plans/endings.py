"""Jobs on how loans default, recover and end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.operators import endings, movements
from loanstar.plans.history import LOSS_SEVERITY_BY_VINTAGE_SQL, ONE_YEAR_DEFAULT_RATE_SQL, loss_severity_by_vintage
from loanstar.plans.servicing import _BUCKET, _MERGED, merge_servicing_corrections
from loanstar.plans.star import Star


def default_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every spell that a loan spends in default, its length and how it ended."""
    return endings.default_spells(Star.from_folder(spark, folder).merged_payments)


def exit_incidence_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of default, and of leaving without default, by loan age, per vintage."""
    star = Star.from_folder(spark, folder)
    return endings.exit_incidence_by_vintage(star.merged_payments, star.fct_loan_originations)


def expected_credit_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Loss to expect within a year on the latest month's book, per delinquency bucket.

    The stored merged payments are brought up to date first, as several steps read them.
    """
    star = Star.from_folder(spark, folder)
    merged = merge_servicing_corrections(spark, star)
    latest = merged.agg(F.max("monthly_reporting_period")).first()[0]
    return endings.expected_credit_loss(merged, movements.one_year_default_rate(merged), loss_severity_by_vintage(spark, star), latest)


# Plain-SQL statements (DuckDB dialect) of the jobs.

DEFAULT_SPELLS_SQL = _MERGED + """,
ranked AS (
    SELECT loan_sequence_number AS loan, monthly_reporting_period AS month, is_default_event, zero_balance_code AS code,
           row_number() OVER (PARTITION BY loan_sequence_number ORDER BY monthly_reporting_period) AS place
    FROM merged_payments
),
islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY loan ORDER BY place) AS island FROM ranked WHERE is_default_event
),
spells AS (
    SELECT loan, min(month) AS first_month, max(month) AS last_month, count(*) AS reported_months, max(place) AS last_place
    FROM islands GROUP BY loan, island
)
SELECT s.loan AS loan_sequence_number, row_number() OVER (PARTITION BY s.loan ORDER BY first_month) AS spell_number,
       first_month, last_month, reported_months,
       CAST(date_diff('month', first_month, last_month) + 1 AS BIGINT) AS span_months,
       CASE WHEN l.code IS NULL AND n.loan IS NULL THEN 'open'
            WHEN coalesce(l.code, n.code) IS NOT NULL THEN 'exited' ELSE 'recovered' END AS outcome,
       coalesce(l.code, n.code) AS exit_code
FROM spells s
JOIN ranked l ON l.loan = s.loan AND l.place = last_place
LEFT JOIN ranked n ON n.loan = s.loan AND n.place = last_place + 1
"""

EXIT_INCIDENCE_BY_VINTAGE_SQL = _MERGED + """,
ages AS (
    SELECT loan_sequence_number AS loan, loan_age AS age, bool_or(is_default_event) AS defaults,
           bool_or(is_default_event OR zero_balance_code IS NOT NULL) AS ends
    FROM merged_payments WHERE loan_age >= 0 GROUP BY 1, 2
),
loans AS (
    SELECT loan, coalesce(min(age) FILTER (WHERE ends), max(age)) AS age, bool_or(ends) AS ended FROM ages GROUP BY 1
),
members AS (
    SELECT o.source_vintage_year AS vintage_year, l.age, l.ended, a.defaults
    FROM loans l JOIN ages a ON a.loan = l.loan AND a.age = l.age
    JOIN (SELECT DISTINCT loan_sequence_number, source_vintage_year FROM fct_loan_originations) o ON o.loan_sequence_number = l.loan
),
rows AS (
    SELECT vintage_year, age, count(*) FILTER (WHERE defaults) AS defaults, count(*) FILTER (WHERE NOT defaults) AS exits,
           (SELECT count(*) FROM members m WHERE m.vintage_year = e.vintage_year AND m.age >= e.age) AS at_risk
    FROM members e WHERE ended GROUP BY 1, 2
),
chances AS (
    SELECT *, coalesce(product(1 - (defaults + exits) / at_risk) OVER (
                  PARTITION BY vintage_year ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS on_book
    FROM rows
)
SELECT vintage_year, age AS loan_age, at_risk, defaults, exits,
       sum(on_book * defaults / at_risk * 100) OVER (PARTITION BY vintage_year ORDER BY age) AS default_incidence,
       sum(on_book * exits / at_risk * 100) OVER (PARTITION BY vintage_year ORDER BY age) AS exit_incidence
FROM chances ORDER BY 1, 2
"""

EXPECTED_CREDIT_LOSS_SQL = f"""
WITH rates AS ({ONE_YEAR_DEFAULT_RATE_SQL}),
severity AS (
    SELECT CAST(sum(realised_loss) AS DOUBLE) / nullif(CAST(sum(removed_upb) AS DOUBLE), 0) * 100 AS loss_severity
    FROM ({LOSS_SEVERITY_BY_VINTAGE_SQL})
),
book AS (
    SELECT bucket, count(*) AS loans, sum(upb) AS exposure_upb FROM (
        {_MERGED}
        SELECT {_BUCKET} AS bucket, coalesce(current_actual_upb, 0) AS upb FROM merged_payments
        WHERE zero_balance_code IS NULL AND monthly_reporting_period = (SELECT max(monthly_reporting_period) FROM merged_payments)
    ) GROUP BY 1
),
judged AS (
    SELECT b.*, CASE WHEN bucket IN ('90+', 'REO') THEN 100.0::DOUBLE
                     ELSE (SELECT sum(defaulted_within_year) / sum(loans) * 100 FROM rates r WHERE r.bucket = b.bucket) END AS default_rate
    FROM book b
)
SELECT bucket, loans, CAST(exposure_upb AS DECIMAL(38,0)) AS exposure_upb, default_rate, loss_severity,
       CAST(exposure_upb AS DOUBLE) * default_rate / 100 * loss_severity / 100 AS expected_loss
FROM judged, severity
"""
