"""Portfolio reports as jobs over a landing folder.

Each job takes a SparkSession and the folder holding the landed raw tables
and returns a lazy DataFrame; the caller decides when to run it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.functions import rules
from loanstar.operators import portfolio
from loanstar.plans.star import Star
from loanstar.plans.star_sql import STAR_SCHEMA_SQL
from loanstar.session import new_work_dir


def portfolio_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Loans with payments, total balance as summed over loan-months, defaults and rate."""
    star = Star.from_folder(spark, folder)
    return portfolio.portfolio_summary(star.fct_loan_payments, star.fct_loan_originations)


def loan_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan: ever defaulted, monthly rows and default months."""
    return portfolio.loan_outcomes(Star.from_folder(spark, folder).fct_loan_payments)


def _rate(star: Star, members: DataFrame, column: str) -> DataFrame:
    return portfolio.default_rate_by(star.fct_loan_payments, members, column)


def default_rate_by_credit_band(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per credit-score band, highest rate first."""
    star = Star.from_folder(spark, folder)
    return portfolio.ranked_by_rate(_rate(star, star.dim_borrower, "credit_score_band"), "credit_score_band")


def default_rate_by_dti_band(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per debt-to-income band, highest rate first."""
    star = Star.from_folder(spark, folder)
    return portfolio.ranked_by_rate(_rate(star, star.dim_borrower, "dti_band"), "dti_band")


def default_rate_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per origination vintage, in year order."""
    star = Star.from_folder(spark, folder)
    members = star.fct_loan_originations.select(
        "loan_sequence_number", F.col("source_vintage_year").alias("vintage_year")
    )
    return _rate(star, members, "vintage_year").orderBy(F.col("vintage_year").asc_nulls_last())


def _terms_rate(spark: SparkSession, folder: str, column: str) -> DataFrame:
    star = Star.from_folder(spark, folder)
    return portfolio.ranked_by_rate(_rate(star, star.dim_loan_terms, column), column)


def default_rate_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per decoded loan purpose, highest rate first."""
    return _terms_rate(spark, folder, "loan_purpose_description")


def default_rate_by_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per decoded occupancy status, highest rate first."""
    return _terms_rate(spark, folder, "occupancy_status_description")


def default_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per decoded origination channel, highest rate first."""
    return _terms_rate(spark, folder, "channel_description")


def default_rate_by_property_type(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per decoded property type, highest rate first."""
    return _terms_rate(spark, folder, "property_type_description")


def default_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per property state exactly as stored, highest rate first."""
    return _terms_rate(spark, folder, "property_state")


def default_rate_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per seller name exactly as stored.

    One catch-all seller holds about a third of loans; the per-loan reduction
    makes that a third of a loan-grain table, not of the monthly rows, and the
    final group-by combines map-side, so no single task sees the hot seller's
    rows.
    """
    star = Star.from_folder(spark, folder)
    members = star.stg_originations.select("loan_sequence_number", "seller_name")
    return portfolio.ranked_by_rate(_rate(star, members, "seller_name"), "seller_name")


def default_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Origination attributes ranked by how strongly they separate defaulted loans from others."""
    star = Star.from_folder(spark, folder)
    return portfolio.default_drivers(star.fct_loan_payments, star.stg_originations)


def default_rate_by_ltv_band(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per original loan-to-value band, highest rate first.

    LTV is the other standard origination risk axis beside credit score and
    DTI; the 'not available' code 999 counts as Unknown rather than as the
    highest band.
    """
    star = Star.from_folder(spark, folder)
    members = star.fct_loan_originations.select(
        "loan_sequence_number", rules.ltv_band("original_ltv").alias("ltv_band")
    )
    return portfolio.ranked_by_rate(_rate(star, members, "ltv_band"), "ltv_band")


def default_rate_by_band_and_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per credit band within each vintage."""
    star = Star.from_folder(spark, folder)
    members = (
        star.dim_borrower.select("loan_sequence_number", "credit_score_band")
        .distinct()
        .join(
            star.fct_loan_originations.select(
                "loan_sequence_number", F.col("source_vintage_year").alias("vintage_year")
            ).distinct(),
            "loan_sequence_number",
        )
    )
    return portfolio.default_rate_by(
        star.fct_loan_payments, members, "credit_score_band", "vintage_year"
    ).orderBy("credit_score_band", "vintage_year")


def default_rate_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Band × vintage rates with both subtotals and a grand total."""
    star = Star.from_folder(spark, folder)
    return portfolio.default_rate_rollup(
        star.fct_loan_payments, star.dim_borrower, star.fct_loan_originations
    ).orderBy(F.col("credit_score_band").asc_nulls_last(), F.col("vintage_year").asc_nulls_last())


def defaults_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loans in default per reporting month."""
    return portfolio.defaults_over_time(Star.from_folder(spark, folder).fct_loan_payments)


def overview_page(spark: SparkSession, folder: str) -> portfolio.OverviewPage:
    """The overview page: segment rates, headline figures and the monthly series."""
    star = Star.from_folder(spark, folder)
    return portfolio.overview_page(star.fct_loan_payments, star.stg_originations, star.fct_loan_originations)


def portfolio_overview(spark: SparkSession, folder: str, target: str = None) -> DataFrame:
    """The four segment rate tables in one result, keyed by dimension and segment.

    One run of the overview page: payments are scanned once, and the
    segment rates, the headline figures and the defaults-over-time series
    are all stored under `target` (default: a fresh folder below the shared
    working folder) as portfolio_overview, portfolio_summary and
    defaults_over_time. Returns the stored segment rates.
    """
    target = target or new_work_dir(spark, "overview")
    page = overview_page(spark, folder)
    try:
        page.overview.write.parquet(f"{target}/portfolio_overview")
        page.summary.write.parquet(f"{target}/portfolio_summary")
        page.defaults_over_time.write.parquet(f"{target}/defaults_over_time")
    finally:
        page.release()
    return spark.read.parquet(f"{target}/portfolio_overview").orderBy(
        "dimension", F.col("default_rate").desc_nulls_last(), "segment"
    )


# Plain-SQL statements of the same reports (DuckDB dialect, over orig_records
# and svcg_records). They join monthly rows first and count distinct loans, so
# they check the per-loan reduction the DataFrame jobs use.

def _rate_sql(source: str, group: str, order: str, members: str = None) -> str:
    members = members or source
    return (
        STAR_SCHEMA_SQL
        + f"""
SELECT {group}, count(DISTINCT p.loan_sequence_number) AS total_loans,
       count(DISTINCT CASE WHEN p.is_default_event THEN p.loan_sequence_number END) AS defaulted_loans,
       CAST(count(DISTINCT CASE WHEN p.is_default_event THEN p.loan_sequence_number END) AS DOUBLE)
         / CAST(count(DISTINCT p.loan_sequence_number) AS DOUBLE) * 100 AS default_rate
FROM fct_loan_payments p JOIN {members} m ON p.loan_sequence_number = m.loan_sequence_number
GROUP BY {group}
ORDER BY {order}
"""
    )


DEFAULT_RATE_BY_CREDIT_BAND_SQL = _rate_sql(
    "dim_borrower", "m.credit_score_band", "default_rate DESC, credit_score_band"
)
DEFAULT_RATE_BY_DTI_BAND_SQL = _rate_sql("dim_borrower", "m.dti_band", "default_rate DESC, dti_band")
DEFAULT_RATE_BY_VINTAGE_SQL = _rate_sql(
    "fct_loan_originations", "m.vintage_year", "vintage_year",
    members="(SELECT loan_sequence_number, source_vintage_year AS vintage_year FROM fct_loan_originations)",
)
DEFAULT_RATE_BY_PURPOSE_SQL = _rate_sql(
    "dim_loan_terms", "m.loan_purpose_description", "default_rate DESC, loan_purpose_description"
)
DEFAULT_RATE_BY_OCCUPANCY_SQL = _rate_sql(
    "dim_loan_terms", "m.occupancy_status_description", "default_rate DESC, occupancy_status_description"
)
DEFAULT_RATE_BY_CHANNEL_SQL = _rate_sql(
    "dim_loan_terms", "m.channel_description", "default_rate DESC, channel_description"
)
DEFAULT_RATE_BY_PROPERTY_TYPE_SQL = _rate_sql(
    "dim_loan_terms", "m.property_type_description", "default_rate DESC, property_type_description"
)
DEFAULT_RATE_BY_STATE_SQL = _rate_sql("dim_loan_terms", "m.property_state", "default_rate DESC, property_state")
DEFAULT_RATE_BY_SELLER_SQL = _rate_sql(
    "stg_originations", "m.seller_name", "default_rate DESC, seller_name",
    members="(SELECT DISTINCT loan_sequence_number, seller_name FROM stg_originations)",
)

DEFAULT_RATE_BY_LTV_BAND_SQL = _rate_sql(
    "fct_loan_originations", "m.ltv_band", "default_rate DESC, ltv_band",
    members="""(SELECT loan_sequence_number,
        CASE WHEN original_ltv IS NULL OR original_ltv = 999 THEN 'Unknown'
             WHEN original_ltv <= 80 THEN 'LTV <=80%' WHEN original_ltv <= 90 THEN 'LTV 81-90%'
             WHEN original_ltv <= 95 THEN 'LTV 91-95%' ELSE 'LTV >95%' END AS ltv_band
        FROM fct_loan_originations)""",
)

DEFAULT_RATE_BY_BAND_AND_VINTAGE_SQL = STAR_SCHEMA_SQL + """
SELECT b.credit_score_band, o.source_vintage_year AS vintage_year,
       count(DISTINCT p.loan_sequence_number) AS total_loans,
       count(DISTINCT CASE WHEN p.is_default_event THEN p.loan_sequence_number END) AS defaulted_loans,
       CAST(count(DISTINCT CASE WHEN p.is_default_event THEN p.loan_sequence_number END) AS DOUBLE)
         / CAST(count(DISTINCT p.loan_sequence_number) AS DOUBLE) * 100 AS default_rate
FROM fct_loan_payments p
JOIN dim_borrower b ON p.loan_sequence_number = b.loan_sequence_number
JOIN fct_loan_originations o ON p.loan_sequence_number = o.loan_sequence_number
GROUP BY 1, 2 ORDER BY 1, 2
"""

DEFAULT_RATE_ROLLUP_SQL = STAR_SCHEMA_SQL + """
SELECT b.credit_score_band, o.source_vintage_year AS vintage_year,
       count(DISTINCT p.loan_sequence_number) AS total_loans,
       count(DISTINCT CASE WHEN p.is_default_event THEN p.loan_sequence_number END) AS defaulted_loans,
       CAST(count(DISTINCT CASE WHEN p.is_default_event THEN p.loan_sequence_number END) AS DOUBLE)
         / CAST(count(DISTINCT p.loan_sequence_number) AS DOUBLE) * 100 AS default_rate
FROM fct_loan_payments p
JOIN dim_borrower b ON p.loan_sequence_number = b.loan_sequence_number
JOIN fct_loan_originations o ON p.loan_sequence_number = o.loan_sequence_number
GROUP BY CUBE (b.credit_score_band, o.source_vintage_year)
ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

PORTFOLIO_SUMMARY_SQL = STAR_SCHEMA_SQL + """,
joined AS (
    SELECT p.loan_sequence_number, p.is_default_event, o.original_upb
    FROM fct_loan_payments p JOIN fct_loan_originations o
      ON p.loan_sequence_number = o.loan_sequence_number
),
per_loan AS (SELECT loan_sequence_number, max(original_upb) AS upb FROM joined GROUP BY 1)
SELECT count(DISTINCT loan_sequence_number) AS total_loans,
       CAST(sum(original_upb) AS DECIMAL(38,0)) AS total_upb,
       count(DISTINCT CASE WHEN is_default_event THEN loan_sequence_number END) AS defaulted_loans,
       CASE WHEN count(DISTINCT loan_sequence_number) > 0 THEN
         CAST(count(DISTINCT CASE WHEN is_default_event THEN loan_sequence_number END) AS DOUBLE)
         / CAST(count(DISTINCT loan_sequence_number) AS DOUBLE) * 100 END AS default_rate,
       (SELECT CAST(sum(upb) AS DECIMAL(38,0)) FROM per_loan) AS originated_upb
FROM joined
"""

LOAN_OUTCOMES_SQL = STAR_SCHEMA_SQL + """
SELECT loan_sequence_number, bool_or(is_default_event) AS ever_defaulted,
       count(*) AS months_observed, count(*) FILTER (WHERE is_default_event) AS default_months
FROM fct_loan_payments GROUP BY 1
"""

DEFAULTS_OVER_TIME_SQL = STAR_SCHEMA_SQL + """
SELECT monthly_reporting_period,
       count(DISTINCT CASE WHEN is_default_event THEN loan_sequence_number END) AS defaulted_loans
FROM fct_loan_payments GROUP BY 1 ORDER BY 1 NULLS LAST
"""

PORTFOLIO_OVERVIEW_SQL = STAR_SCHEMA_SQL + """,
members AS (
    SELECT loan_sequence_number, 'credit_score_band' AS dimension, credit_score_band AS segment FROM dim_borrower
    UNION ALL SELECT loan_sequence_number, 'vintage_year', CAST(source_vintage_year AS VARCHAR) FROM fct_loan_originations
    UNION ALL SELECT loan_sequence_number, 'loan_purpose', loan_purpose_description FROM dim_loan_terms
    UNION ALL SELECT loan_sequence_number, 'occupancy_status', occupancy_status_description FROM dim_loan_terms
)
SELECT m.dimension, m.segment, count(DISTINCT p.loan_sequence_number) AS total_loans,
       count(DISTINCT CASE WHEN p.is_default_event THEN p.loan_sequence_number END) AS defaulted_loans,
       CAST(count(DISTINCT CASE WHEN p.is_default_event THEN p.loan_sequence_number END) AS DOUBLE)
         / CAST(count(DISTINCT p.loan_sequence_number) AS DOUBLE) * 100 AS default_rate
FROM fct_loan_payments p JOIN members m ON p.loan_sequence_number = m.loan_sequence_number
GROUP BY 1, 2 ORDER BY 1, 5 DESC, 2
"""

_DRIVERS = {
    "credit_score_band": "dim_borrower",
    "dti_band": "dim_borrower",
    "loan_purpose_description": "dim_loan_terms",
    "occupancy_status_description": "dim_loan_terms",
    "property_type_description": "dim_loan_terms",
    "channel_description": "dim_loan_terms",
    "property_state": "dim_loan_terms",
    "vintage_year": "(SELECT loan_sequence_number, source_vintage_year AS vintage_year FROM fct_loan_originations)",
}

DEFAULT_DRIVERS_SQL = (
    STAR_SCHEMA_SQL
    + ", outcomes AS (SELECT loan_sequence_number, bool_or(is_default_event) AS bad FROM fct_loan_payments GROUP BY 1), groups AS ("
    + " UNION ALL ".join(
        f"""SELECT '{name}' AS attribute, CAST({name} AS VARCHAR) AS segment,
                   count(DISTINCT m.loan_sequence_number) AS n,
                   count(DISTINCT CASE WHEN bad THEN m.loan_sequence_number END) AS d
            FROM {members} m JOIN outcomes o ON m.loan_sequence_number = o.loan_sequence_number GROUP BY {name}"""
        for name, members in _DRIVERS.items()
    )
    + """),
totals AS (SELECT attribute, sum(n) AS loans, sum(d) AS bad, sum(d) / sum(n) AS p FROM groups GROUP BY 1)
SELECT attribute, count(*) AS groups, CAST(any_value(loans) AS BIGINT) AS total_loans,
       CAST(any_value(bad) AS BIGINT) AS defaulted_loans,
       CASE WHEN any_value(p) > 0 AND any_value(p) < 1
            THEN sqrt(sum(n * (d / n - p) ** 2) / any_value(loans * p * (1 - p))) END AS strength
FROM groups JOIN totals USING (attribute) GROUP BY attribute ORDER BY strength DESC NULLS LAST, attribute
"""
)
