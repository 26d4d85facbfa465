"""Jobs over the merged (one row per loan and month) servicing history."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.functions.parsing import year_month
from loanstar.operators import forecast, servicing
from loanstar.plans.star import Star
from loanstar.plans.star_sql import MERGED_PAYMENTS_CTE, STAGED_TIE_ORDER, STAR_SCHEMA_SQL, month_sql
from loanstar.session import shared_dir
from loanstar.sources.monthly import read_months
from loanstar.sources.tables import append_run, next_run, read_if_stored
from loanstar.streaming import servicing as streams


def merge_servicing_corrections(spark: SparkSession, folder, target: str = None) -> DataFrame:
    """Current payments table: the most recently loaded version of each loan-month.

    The table is maintained as a stored table at `target` (default: a folder
    below the shared working folder named for the landing folder). Each run
    upserts only the loads (file and load time) not merged before and rewrites
    only their months. They are listed in `<target>-loads` once merged; a run
    that fails before that is simply merged again, which changes nothing.
    """
    star = Star.from_folder(spark, folder)
    target = target or f"{shared_dir(spark)}/merged-payments-{folder_key(folder)}"
    rows, loads = star.tagged_payments, star.raw_servicing.select("file_name", "loaded_at").distinct()
    merged = read_if_stored(spark, f"{target}-loads") if read_months(spark, target) is not None else None
    if merged is None:
        streams.merge_batch(spark, rows, target)
        append_run(loads, f"{target}-loads", 0)
        return streams.merged_table(spark, target)
    loads = _of_loads(loads, merged, "left_anti").persist()
    if not loads.isEmpty():
        streams.merge_batch(spark, _of_loads(rows, loads, "left_semi"), target)
        append_run(loads, f"{target}-loads", next_run(merged))
    loads.unpersist()
    return streams.merged_table(spark, target)


def _of_loads(rows: DataFrame, loads: DataFrame, how: str) -> DataFrame:
    """Rows that are (left_semi) or aren't (left_anti) from one of the loads."""
    listed = loads.select(F.col("file_name").alias("listed_file"), F.col("loaded_at").alias("listed_at"))
    same = rows["file_name"].eqNullSafe(listed["listed_file"]) & rows["loaded_at"].eqNullSafe(listed["listed_at"])
    return rows.join(listed, same, how)


def folder_key(folder) -> str:
    """A short stable name for a landing folder, or for the folders that a prepared Star reads."""
    folders = folder.folders if isinstance(folder, Star) else (folder,)
    if not folders:
        raise ValueError("these tables come from no folder, so name a target to keep the result in")
    return hashlib.sha256("\n".join(map(str, folders)).encode("utf-8")).hexdigest()[:16]


def payments_as_of(spark: SparkSession, folder: str, as_of: dt.datetime) -> DataFrame:
    """The payments table as it was known at load time `as_of`."""
    return servicing.payments_as_of(Star.from_folder(spark, folder).tagged_payments, as_of)


def restatement_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Loan-months restated with a different status, balance or exit code."""
    star = Star.from_folder(spark, folder)
    return servicing.restatement_changes(star.raw_servicing, year_month("monthly_reporting_period"))


def delinquency_distribution_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per delinquency bucket per month."""
    return servicing.delinquency_distribution_by_month(Star.from_folder(spark, folder).merged_payments)


def roll_rate_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-month bucket transition counts and shares."""
    return servicing.roll_rate_matrix(Star.from_folder(spark, folder).merged_payments)


def cure_rate_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Share of severely delinquent loans that later cure, per credit band."""
    star = Star.from_folder(spark, folder)
    return servicing.cure_rate_by_band(star.merged_payments, star.dim_borrower)


def outstanding_upb_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Outstanding and delinquent balance per month."""
    return servicing.outstanding_upb_by_month(Star.from_folder(spark, folder).merged_payments)


def monthly_payoff_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of reporting loans paying off each month."""
    return servicing.monthly_payoff_rate(Star.from_folder(spark, folder).merged_payments)


def zero_balance_outcomes_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """How loans of each vintage left the portfolio."""
    star = Star.from_folder(spark, folder)
    return servicing.zero_balance_outcomes_by_vintage(star.merged_payments, star.fct_loan_originations)


def loss_amounts_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Realised losses per vintage."""
    star = Star.from_folder(spark, folder)
    return servicing.loss_amounts_by_vintage(star.latest_staged_performance, star.fct_loan_originations)


def current_portfolio_snapshot(spark: SparkSession, folder: str, as_of_month: dt.date) -> DataFrame:
    """Active loans at `as_of_month` with balance, age, bucket and default flags."""
    return servicing.current_portfolio_snapshot(Star.from_folder(spark, folder).merged_payments, as_of_month)


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Loans with missing months inside their reported history."""
    return servicing.reporting_gaps(Star.from_folder(spark, folder).merged_payments)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Servicing files carrying records more than 31 days late."""
    star = Star.from_folder(spark, folder)
    return servicing.late_arrivals(star.raw_servicing, year_month("monthly_reporting_period"))


def modified_loans_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Modified loans per vintage and those defaulting after modification."""
    star = Star.from_folder(spark, folder)
    return servicing.modified_loans_by_vintage(star.merged_payments, star.fct_loan_originations)



def delinquency_state_forecast(spark: SparkSession, folder: str, steps: int = 12) -> DataFrame:
    """Delinquency mix projected `steps` months ahead from observed roll rates."""
    return forecast.delinquency_state_forecast(Star.from_folder(spark, folder).merged_payments, steps)


# Plain-SQL statements (DuckDB dialect) of the servicing jobs. They pick the
# winning version with row_number() rather than a struct maximum.

_MERGED = STAR_SCHEMA_SQL + MERGED_PAYMENTS_CTE

_BUCKET = """
    CASE WHEN zero_balance_code IS NOT NULL THEN 'exited'
         WHEN current_loan_delinquency_status = 'R' THEN 'REO'
         WHEN delinquency_months = 0 THEN 'current'
         WHEN delinquency_months = 1 THEN '30'
         WHEN delinquency_months = 2 THEN '60'
         WHEN delinquency_months >= 3 THEN '90+'
         ELSE 'unknown' END"""

MERGE_SERVICING_CORRECTIONS_SQL = _MERGED + """
SELECT * EXCLUDE (file_name, version_rank) FROM merged_payments
"""

RESTATEMENT_CHANGES_SQL = STAR_SCHEMA_SQL + f""",
raw AS (
    SELECT loan_sequence_number, {month_sql('monthly_reporting_period')} AS month,
           current_loan_delinquency_status AS status, current_actual_upb, zero_balance_code,
           loaded_at, file_name
    FROM svcg_records
),
versions AS (
    SELECT loan_sequence_number, month,
           count(DISTINCT (coalesce(status, chr(0)), coalesce(current_actual_upb, chr(0)),
                           coalesce(zero_balance_code, chr(0)))) AS versions,
           min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM raw WHERE month IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT loan_sequence_number, month, status,
           row_number() OVER (PARTITION BY loan_sequence_number, month
                              ORDER BY loaded_at ASC, file_name DESC, status DESC NULLS LAST) AS first_rank,
           row_number() OVER (PARTITION BY loan_sequence_number, month
                              ORDER BY loaded_at DESC, file_name DESC, status DESC NULLS LAST) AS last_rank
    FROM raw WHERE month IS NOT NULL
)
SELECT v.loan_sequence_number, v.month AS monthly_reporting_period, v.versions,
       v.first_loaded_at, v.last_loaded_at, f.status AS first_status, l.status AS last_status
FROM versions v
JOIN ranked f ON f.loan_sequence_number = v.loan_sequence_number AND f.month = v.month AND f.first_rank = 1
JOIN ranked l ON l.loan_sequence_number = v.loan_sequence_number AND l.month = v.month AND l.last_rank = 1
WHERE v.versions > 1
"""

DELINQUENCY_DISTRIBUTION_BY_MONTH_SQL = _MERGED + f"""
SELECT monthly_reporting_period, {_BUCKET} AS bucket, count(*) AS loans
FROM merged_payments GROUP BY 1, 2 ORDER BY 1, 2
"""

ROLL_RATE_MATRIX_SQL = _MERGED + f""",
bucketed AS (SELECT loan_sequence_number, monthly_reporting_period, {_BUCKET} AS bucket FROM merged_payments),
pairs AS (
    SELECT a.bucket AS from_bucket, b.bucket AS to_bucket
    FROM bucketed a JOIN bucketed b
      ON a.loan_sequence_number = b.loan_sequence_number
     AND b.monthly_reporting_period = CAST(a.monthly_reporting_period + INTERVAL 1 MONTH AS DATE)
)
SELECT from_bucket, to_bucket, count(*) AS transitions,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY from_bucket) AS DOUBLE) AS share
FROM pairs GROUP BY 1, 2 ORDER BY 1, 2
"""

CURE_RATE_BY_BAND_SQL = _MERGED + """,
joined AS (
    SELECT m.*, b.credit_score_band FROM merged_payments m
    JOIN (SELECT DISTINCT loan_sequence_number, credit_score_band FROM dim_borrower) b
      ON m.loan_sequence_number = b.loan_sequence_number
),
severe AS (
    SELECT loan_sequence_number, min(monthly_reporting_period) AS first_severe
    FROM joined WHERE is_severely_delinquent GROUP BY 1
),
cured AS (
    SELECT DISTINCT j.loan_sequence_number FROM joined j JOIN severe s USING (loan_sequence_number)
    WHERE j.monthly_reporting_period > s.first_severe AND j.delinquency_months = 0 AND j.zero_balance_code IS NULL
)
SELECT j.credit_score_band, count(DISTINCT j.loan_sequence_number) AS severe_loans,
       count(DISTINCT c.loan_sequence_number) AS cured_loans,
       CAST(count(DISTINCT c.loan_sequence_number) AS DOUBLE)
         / CAST(count(DISTINCT j.loan_sequence_number) AS DOUBLE) * 100 AS cure_rate
FROM joined j JOIN severe s USING (loan_sequence_number)
LEFT JOIN cured c ON c.loan_sequence_number = j.loan_sequence_number
GROUP BY 1 ORDER BY 1
"""

OUTSTANDING_UPB_BY_MONTH_SQL = _MERGED + """
SELECT monthly_reporting_period, count(*) AS reporting_loans,
       CAST(coalesce(sum(current_actual_upb), 0) AS DECIMAL(38,0)) AS outstanding_upb,
       CAST(coalesce(sum(current_actual_upb) FILTER (
            WHERE current_loan_delinquency_status = 'R' OR delinquency_months >= 1), 0) AS DECIMAL(38,0))
         AS delinquent_upb
FROM merged_payments GROUP BY 1 ORDER BY 1
"""

MONTHLY_PAYOFF_RATE_SQL = _MERGED + """
SELECT monthly_reporting_period, count(*) AS reporting_loans,
       count(*) FILTER (WHERE zero_balance_code = 1) AS payoffs,
       CAST(count(*) FILTER (WHERE zero_balance_code = 1) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS payoff_rate
FROM merged_payments GROUP BY 1 ORDER BY 1
"""

ZERO_BALANCE_OUTCOMES_BY_VINTAGE_SQL = _MERGED + """
SELECT o.source_vintage_year AS vintage_year, m.zero_balance_code, m.zero_balance_description,
       count(DISTINCT m.loan_sequence_number) AS loans
FROM merged_payments m
JOIN (SELECT DISTINCT loan_sequence_number, source_vintage_year FROM fct_loan_originations) o
  ON m.loan_sequence_number = o.loan_sequence_number
WHERE m.zero_balance_code IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

LOSS_AMOUNTS_BY_VINTAGE_SQL = STAR_SCHEMA_SQL + f""",
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_sequence_number, monthly_reporting_period
                                     ORDER BY loaded_at DESC, file_name DESC, {STAGED_TIE_ORDER}) AS version_rank
        FROM stg_performance WHERE monthly_reporting_period IS NOT NULL
    ) WHERE version_rank = 1 AND zero_balance_code IN (3, 9)
)
SELECT o.source_vintage_year AS vintage_year, count(DISTINCT l.loan_sequence_number) AS loss_loans,
       CAST(sum(actual_loss_calculation) AS DECIMAL(38,0)) AS total_actual_loss,
       CAST(sum(expenses) AS DECIMAL(38,0)) AS total_expenses,
       CAST(sum(zero_balance_removal_upb) AS DECIMAL(38,0)) AS total_removal_upb
FROM latest l
JOIN (SELECT DISTINCT loan_sequence_number, source_vintage_year FROM fct_loan_originations) o
  ON l.loan_sequence_number = o.loan_sequence_number
GROUP BY 1 ORDER BY 1
"""

REPORTING_GAPS_SQL = _MERGED + """,
spans AS (
    SELECT loan_sequence_number, min(monthly_reporting_period) AS first_month,
           max(monthly_reporting_period) AS last_month, count(*) AS reported_months
    FROM merged_payments GROUP BY 1
),
calendar AS (
    SELECT s.loan_sequence_number, CAST(g.m AS DATE) AS month
    FROM spans s, LATERAL (SELECT unnest(generate_series(CAST(s.first_month AS TIMESTAMP),
                                                         CAST(s.last_month AS TIMESTAMP), INTERVAL 1 MONTH)) AS m) g
),
missing AS (
    SELECT c.loan_sequence_number, min(c.month) AS first_missing_month FROM calendar c
    WHERE NOT EXISTS (SELECT 1 FROM merged_payments p WHERE p.loan_sequence_number = c.loan_sequence_number
                      AND p.monthly_reporting_period = c.month)
    GROUP BY 1
)
SELECT s.loan_sequence_number, s.first_month, s.last_month,
       CAST(date_diff('month', s.first_month, s.last_month) + 1 AS BIGINT) AS span_months,
       s.reported_months,
       CAST(date_diff('month', s.first_month, s.last_month) + 1 - s.reported_months AS BIGINT) AS missing_months,
       m.first_missing_month
FROM spans s JOIN missing m USING (loan_sequence_number)
"""

LATE_ARRIVALS_SQL = f"""
WITH rows AS (
    SELECT file_name, {month_sql('monthly_reporting_period')} AS period, loaded_at FROM svcg_records
),
lags AS (
    SELECT file_name, period,
           CAST(floor((epoch_us(loaded_at)
                       - epoch_us(CAST(CAST(period + INTERVAL 1 MONTH AS DATE) AS TIMESTAMPTZ))) / 86400000000.0)
                AS BIGINT) AS lag_days
    FROM rows
)
SELECT file_name, count(*) FILTER (WHERE period IS NOT NULL AND lag_days > 31) AS late_rows,
       count(*) AS file_rows,
       min(period) FILTER (WHERE period IS NOT NULL AND lag_days > 31) AS oldest_period,
       max(lag_days) FILTER (WHERE period IS NOT NULL AND lag_days > 31) AS max_lag_days
FROM lags GROUP BY 1 HAVING count(*) FILTER (WHERE period IS NOT NULL AND lag_days > 31) > 0
"""

MODIFIED_LOANS_BY_VINTAGE_SQL = _MERGED + """,
joined AS (
    SELECT m.*, o.source_vintage_year FROM merged_payments m
    JOIN (SELECT DISTINCT loan_sequence_number, source_vintage_year FROM fct_loan_originations) o
      ON m.loan_sequence_number = o.loan_sequence_number
),
modified AS (
    SELECT loan_sequence_number, min(monthly_reporting_period) AS first_modified
    FROM merged_payments WHERE modification_flag = 'Y' GROUP BY 1
)
SELECT j.source_vintage_year AS vintage_year, count(DISTINCT j.loan_sequence_number) AS loans,
       count(DISTINCT md.loan_sequence_number) AS modified_loans,
       count(DISTINCT CASE WHEN j.is_default_event AND j.monthly_reporting_period > md.first_modified
                           THEN j.loan_sequence_number END) AS defaulted_after_modification
FROM joined j LEFT JOIN modified md ON j.loan_sequence_number = md.loan_sequence_number
GROUP BY 1 ORDER BY 1
"""
