"""Taking back servicing files that the provider recalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.operators import marts, servicing, staging
from loanstar.plans.star import Star
from loanstar.plans.star_sql import MERGED_PAYMENTS_CTE, STAR_SCHEMA_SQL
from loanstar.plans.storage import publish_tables
from loanstar.session import new_work_dir, shared_dir
from loanstar.sources import monthly
from loanstar.streaming.servicing import merge_batch

LOAN, MONTH = servicing.LOAN, servicing.MONTH
REPORTED = {"status": "current_loan_delinquency_status", "upb": "current_actual_upb", "default": "is_default_event"}


def withdraw_servicing_files(spark: SparkSession, folder: str, files: list, root: str = None, database: str = "servicing") -> DataFrame:
    """Remove files from the stored servicing tables; return the loan-months that this changes.

    `database` holds the raw table `svcg_records` and the payment mart
    `fct_loan_payments`, and `<root>/<database>/merged_payments` the merged payments
    (`root` is by default the shared working folder). The first withdrawal fills them from
    the landed tables of `folder`. Only loan-months that the files report are merged again.
    A change is `restored` if an earlier record takes over and `removed` if none is left.

    The merged payments change first, then both tables together. A run that fails leaves
    every table readable, and running it again finishes the work; names that no row has
    change nothing.
    """
    root = root or shared_dir(spark)
    path, qualified = f"{root}/{database}/merged_payments", f"{database}.svcg_records"
    raw = spark.table(qualified) if spark.catalog.tableExists(qualified) else Star.from_folder(spark, folder).raw_servicing
    if monthly.read_months(spark, path) is None:
        merge_batch(spark, _payments(raw), path)

    kept = _by_file(raw, files, "left_anti")
    keys = _payments(_by_file(raw, files, "left_semi")).where(F.col(MONTH).isNotNull()).select(LOAN, MONTH).distinct().persist()
    months = [r[0] for r in keys.select(MONTH).distinct().collect()]
    before = monthly.read_months(spark, path, months)
    after = servicing.merge_versions(_payments(kept).join(keys, [LOAN, MONTH], "left_semi"))
    report = new_work_dir(spark, "withdrawn")
    _changes(before.join(keys, [LOAN, MONTH], "left_semi"), after).write.parquet(report)

    if months:
        untouched = before.join(keys, [LOAN, MONTH], "left_anti").select(after.columns)
        monthly.replace_months(untouched.unionByName(after), path, months, order=(LOAN,))
    keys.unpersist()
    publish_tables(spark, {"svcg_records": kept, "fct_loan_payments": marts.fct_loan_payments(staging.stage_performance(kept))}, database, root)
    return spark.read.parquet(report)


def _by_file(raw: DataFrame, files: list, how: str) -> DataFrame:
    """Rows that are (left_semi) or aren't (left_anti) from one of the files."""
    # The names come from the caller's memory, so they fit into a task's; without the hint Spark would shuffle all records.
    names = raw.sparkSession.createDataFrame([(name,) for name in files], "file_name string")
    return raw.join(F.broadcast(names), "file_name", how).select(raw.columns)


def _payments(raw: DataFrame) -> DataFrame:
    return marts.fct_loan_payments(staging.stage_performance(raw, keep_tags=True), extra=("file_name", "loaded_at"))


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Loan-months of `before` whose payment columns differ in `after`, or that it lacks."""
    facts = F.struct(*marts.FCT_LOAN_PAYMENTS_COLUMNS)
    pairs = before.select(LOAN, MONTH, facts.alias("before")).join(after.select(LOAN, MONTH, facts.alias("after")), [LOAN, MONTH], "left")
    return pairs.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        LOAN,
        MONTH,
        F.when(F.col("after").isNull(), "removed").otherwise("restored").alias("outcome"),
        *[F.col(f"{side}.{column}").alias(f"{name}_{side}") for name, column in REPORTED.items() for side in ("before", "after")],
    )


# Plain-SQL statement (DuckDB dialect) of withdrawing every correction file.
_REPORTED_COLUMNS = ", ".join(f"{side}.{column} AS {name}_{label}" for name, column in REPORTED.items() for side, label in (("b", "before"), ("a", "after")))
WITHDRAW_CORRECTION_FILES_SQL = f"""
WITH b AS ({STAR_SCHEMA_SQL}{MERGED_PAYMENTS_CTE} SELECT * EXCLUDE (loaded_at, file_name, version_rank) FROM merged_payments),
a AS (
    {STAR_SCHEMA_SQL}{MERGED_PAYMENTS_CTE.replace("FROM tagged_payments WHERE", "FROM tagged_payments WHERE file_name NOT LIKE '%\\_corr.txt' ESCAPE '\\' AND")}
    SELECT * EXCLUDE (loaded_at, file_name, version_rank) FROM merged_payments
)
SELECT b.loan_sequence_number, b.monthly_reporting_period, CASE WHEN a.loan_sequence_number IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
       {_REPORTED_COLUMNS}
FROM b LEFT JOIN a ON a.loan_sequence_number = b.loan_sequence_number AND a.monthly_reporting_period = b.monthly_reporting_period
WHERE a.loan_sequence_number IS NULL OR to_json(a) <> to_json(b)
"""
