"""Data-quality checks on the marts and the landed tables.

Every check returns the failing rows or counts as a DataFrame instead of
raising, so a report can run all checks even when some fail.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.functions.parsing import is_malformed_month, is_malformed_number, whole_number
from loanstar.sources.layouts import (
    ORIGINATION_FIELDS,
    ORIGINATION_MONTHS,
    ORIGINATION_NUMBERS,
    SERVICING_MONTHS,
    SERVICING_NUMBERS,
)

LOAN = "loan_sequence_number"
MONTH = "monthly_reporting_period"

# The declared mart tests: (table, column, test), in declaration order.
DECLARED_TESTS = (
    ("dim_date", "date_day", "unique"),
    ("dim_date", "date_day", "not_null"),
    ("dim_borrower", LOAN, "unique"),
    ("dim_borrower", LOAN, "not_null"),
    ("dim_loan_terms", LOAN, "unique"),
    ("dim_loan_terms", LOAN, "not_null"),
    ("fct_loan_originations", LOAN, "unique"),
    ("fct_loan_originations", LOAN, "not_null"),
    ("fct_loan_originations", "original_upb", "not_null"),
    ("fct_loan_payments", LOAN, "not_null"),
    ("fct_loan_payments", MONTH, "not_null"),
)

LOAN_GRAIN_MARTS = ("dim_borrower", "dim_loan_terms", "fct_loan_originations")

# 'Not available' codes of numeric fields: (source, field, sentinel).
SENTINELS = (
    ("orig", "credit_score", 9999),
    ("orig", "original_dti", 999),
    ("orig", "original_ltv", 999),
    ("orig", "original_cltv", 999),
    ("orig", "mi_percent", 999),
    ("orig", "number_of_borrowers", 99),
    ("svcg", "estimated_ltv", 999),
)


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of `column` occurring more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def _table_tests(df: DataFrame, table: str) -> DataFrame:
    """The declared tests of one table, from a single read of it. At most one column is tested for uniqueness."""
    tests = [(c, kind) for t, c, kind in DECLARED_TESTS if t == table]
    unique = [c for c, kind in tests if kind == "unique"]
    required = [c for c, kind in tests if kind == "not_null"]
    nulls = [F.count_if(F.col(c).isNull()).alias(f"nulls_{i}") for i, c in enumerate(required)]
    per_value = df.groupBy(*unique).agg(F.count(F.lit(1)).alias("row_count"), *nulls)

    def failures(column: str, kind: str):
        if kind == "unique":
            return F.count_if(F.col(column).isNotNull() & (F.col("row_count") > 1))
        return F.coalesce(F.sum(f"nulls_{required.index(column)}"), F.lit(0)).cast("bigint")

    results = [
        F.struct(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(kind).alias("test"), failures(c, kind).alias("failures")
        )
        for c, kind in tests
    ]
    return per_value.agg(F.array(*results).alias("results")).select(F.inline("results"))


def data_quality_tests(marts: dict) -> DataFrame:
    """Run the declared unique and not-null tests; one row per test.

    failures: for unique, distinct non-NULL values occurring more than once;
    for not_null, rows where the column is NULL. A failing test never stops
    the others. Each table is read once for all its tests.
    """
    tables = dict.fromkeys(t for t, _, _ in DECLARED_TESTS)
    return _union(_table_tests(marts[t], t) for t in tables).withColumn("passed", F.col("failures") == 0)


def duplicate_loan_ids(marts: dict) -> DataFrame:
    """Loan ids occurring in more than one row of each loan-grain mart."""
    return _union(
        unique_failures(marts[t], LOAN).select(F.lit(t).alias("table_name"), LOAN, "row_count")
        for t in LOAN_GRAIN_MARTS
    )


def null_required_fields(marts: dict) -> DataFrame:
    """One row per mart row and required column that is NULL."""
    checks = [(t, c) for t, c, kind in DECLARED_TESTS if kind == "not_null" and t != "dim_date"]
    return _union(
        marts[t]
        .where(F.col(c).isNull())
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(LOAN))
        for t, c in checks
    )


def check_payment_grain(payments: DataFrame) -> DataFrame:
    """(loan, month) pairs with more than one payment row.

    row_count: rows of the pair; distinct_rows: distinct whole rows among
    them (1 means exact repeats only). Both steps combine map-side, so a loan
    whose history is re-sent hundreds of times is collapsed before shuffling.
    """
    columns = payments.columns
    versions = payments.where(F.col(MONTH).isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy(LOAN, MONTH)
        .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def orphan_payments(payments: DataFrame, originations: DataFrame) -> DataFrame:
    """Payment loans with no origination record, with their rows and month span."""
    per_loan = payments.groupBy(LOAN).agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
    )
    return per_loan.join(originations.select(LOAN), LOAN, "left_anti")


def loans_without_payments(originations: DataFrame, payments: DataFrame) -> DataFrame:
    """Originated (loan, vintage) pairs that never appear in servicing."""
    pairs = originations.groupBy(LOAN, "source_vintage_year").agg(F.max("original_upb").alias("original_upb"))
    # One row per loan: the right side of an anti join can't be split where a loan has many rows.
    return pairs.join(payments.select(LOAN).distinct(), LOAN, "left_anti")


def _one_letter_less(column: str):
    """Hashes of an id and of all ids that lack one of its letters."""
    text = F.col(column)
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.transform(F.array_append(shorter, text), lambda x: F.xxhash64(x)))


def orphan_matches(payments: DataFrame, originations: DataFrame) -> DataFrame:
    """Origination ids that a servicing loan without an origination record may have been meant for.

    These are all ids one edit away: a letter added, left out or changed. Two such ids
    always agree once one letter is left out of either or both, so only ids that share such
    a shortened form are compared, and never all with all. The ids and their forms are joined by
    sorting: they are far more than the size of the compressed files suggests, too many to broadcast.
    """
    known = originations.select(F.col(LOAN).alias("likely_loan")).distinct()
    orphans = payments.select(LOAN).distinct().join(known.hint("merge"), F.col(LOAN) == F.col("likely_loan"), "left_anti")
    forms = [df.withColumn("form", F.explode(_one_letter_less(column))) for df, column in ((orphans, LOAN), (known, "likely_loan"))]
    close = F.levenshtein(LOAN, "likely_loan", 1) == 1
    return forms[0].join(forms[1].hint("merge"), "form").where(close).select(LOAN, "likely_loan").distinct()


def reconcile_row_counts(raw_originations: DataFrame, raw_servicing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows landed per file against the provider's stated counts.

    status: 'unlisted' (not in the manifest), 'missing' (nothing landed),
    'match', 'extra' or 'short'.
    """
    landed = (
        raw_originations.select("file_name", F.lit("orig").alias("landed_kind"))
        .unionByName(raw_servicing.select("file_name", F.lit("svcg").alias("landed_kind")))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("loaded_rows"), F.min("landed_kind").alias("landed_kind"))
    )
    listed = manifest.select("file_name", "file_kind", "expected_rows")
    rows = landed.join(listed, "file_name", "full_outer")
    loaded = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")
    difference = loaded - F.col("expected_rows")
    status = (
        F.when(F.col("file_kind").isNull(), F.lit("unlisted"))
        .when(loaded == 0, F.lit("missing"))
        .when(difference == 0, F.lit("match"))
        .when(difference > 0, F.lit("extra"))
        .otherwise(F.lit("short"))
    )
    return rows.select(
        "file_name",
        F.coalesce(F.col("file_kind"), F.col("landed_kind")).alias("file_kind"),
        loaded.alias("loaded_rows"),
        F.col("expected_rows").cast("bigint").alias("expected_rows"),
        difference.cast("bigint").alias("difference"),
        status.alias("status"),
    )


def _malformed_values(raw: DataFrame, source: str, numbers, months, period) -> DataFrame:
    checks = [
        F.when(is_malformed_number(f), F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")))
        for f in numbers
    ] + [
        F.when(is_malformed_month(f), F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")))
        for f in months
    ]
    found = F.filter(F.array(*checks), lambda s: s.isNotNull())
    return raw.select(
        F.lit(source).alias("source"),
        "file_name",
        LOAN,
        period.alias("reporting_period"),
        F.explode(found).alias("bad"),
    ).select("source", "file_name", LOAN, "reporting_period", "bad.field", "bad.raw_value")


def quarantine_malformed_values(raw_originations: DataFrame, raw_servicing: DataFrame) -> DataFrame:
    """Every non-NULL raw value that staging types to NULL, with where it came from.

    A row-wise projection and explode, no shuffle; repeated raw rows give
    repeated output rows.
    """
    return _malformed_values(
        raw_originations, "orig", ORIGINATION_NUMBERS, ORIGINATION_MONTHS, F.lit(None).cast("string")
    ).unionByName(
        _malformed_values(raw_servicing, "svcg", SERVICING_NUMBERS, SERVICING_MONTHS, F.col(MONTH))
    )


def sentinel_values_report(spark: SparkSession, raw_originations: DataFrame, raw_servicing: DataFrame) -> DataFrame:
    """Rows and distinct loans carrying each 'not available' sentinel, zeros included."""

    def hits(raw, source):
        fields = [(f, v) for s, f, v in SENTINELS if s == source]
        found = F.filter(
            F.array(*[F.when(whole_number(f) == v, F.lit(f)) for f, v in fields]),
            lambda x: x.isNotNull(),
        )
        return raw.select(F.lit(source).alias("source"), LOAN, F.explode(found).alias("field"))

    per_loan = (
        hits(raw_originations, "orig")
        .unionByName(hits(raw_servicing, "svcg"))
        .groupBy("source", "field", LOAN)
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("source", "field")
        .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("loans"))
    )
    listed = spark.createDataFrame(list(SENTINELS), "source string, field string, sentinel bigint")
    return listed.join(per_loan, ["source", "field"], "left").select(
        "source",
        "field",
        "sentinel",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("loans"), F.lit(0)).cast("bigint").alias("loans"),
    )


def conflicting_originations(raw_originations: DataFrame) -> DataFrame:
    """Loans whose landed origination records disagree.

    Records are first collapsed to distinct versions (the 32 raw fields), so
    exact repeats cost nothing further; a field differs when its values are
    not all equal across the loan's rows, NULL differing from any text. File
    names are gathered only for the conflicting loans, from distinct
    (loan, file) pairs, so a record copied into very many files never
    becomes one large per-task collection unless its loan really conflicts.
    """
    fields = list(ORIGINATION_FIELDS)
    others = [f for f in fields if f != LOAN]
    versions = raw_originations.groupBy(*fields).agg(F.count(F.lit(1)).alias("copies"))
    per_field = []
    for f in others:
        per_field += [
            F.min(f).alias(f"{f}__min"),
            F.max(f).alias(f"{f}__max"),
            F.count_if(F.col(f).isNull()).alias(f"{f}__nulls"),
        ]
    loans = (
        versions.groupBy(LOAN)
        .agg(F.sum("copies").alias("records"), F.count(F.lit(1)).alias("versions"), *per_field)
        .where(F.col("versions") > 1)
    )
    differs = [
        F.when(
            (F.col(f"{f}__min") != F.col(f"{f}__max"))
            | ((F.col(f"{f}__nulls") > 0) & (F.col(f"{f}__nulls") < F.col("versions"))),
            F.lit(f),
        )
        for f in others
    ]
    conflicts = loans.select(
        LOAN,
        F.col("records").cast("bigint").alias("records"),
        F.col("versions").cast("bigint").alias("versions"),
        F.array_sort(F.filter(F.array(*differs), lambda x: x.isNotNull())).alias("differing_fields"),
    )
    files = (
        raw_originations.select(LOAN, "file_name")
        .distinct()
        .join(conflicts.select(LOAN), LOAN, "left_semi")
        .groupBy(LOAN)
        .agg(F.array_sort(F.collect_list("file_name")).alias("file_names"))
    )
    return conflicts.join(files, LOAN).select(LOAN, "records", "versions", "differing_fields", "file_names")
