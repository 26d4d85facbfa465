"""The staged tables and the star schema, built lazily from landed raw tables.

Nothing here runs a Spark action: each property is a DataFrame whose plan
Catalyst optimises together with whatever query consumes it, so a report
that needs three columns of the payment fact reads three columns.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from loanstar.operators import marts, servicing, staging
from loanstar.sources import monthly, tables


class Star:
    """Staging views and marts over one pair of raw origination/servicing tables."""

    def __init__(self, raw_originations: DataFrame, raw_servicing: DataFrame, folders: tuple[str, ...] = ()):
        self.raw_originations = raw_originations
        self.raw_servicing = raw_servicing
        self.folders = folders
        self.spark = raw_originations.sparkSession

    @classmethod
    def from_folder(cls, spark: SparkSession, folder, vintages=None) -> "Star":
        """Read the landed tables of `folder`; `vintages` limits the file vintages read.

        A Star passed as `folder` is returned as it is, so every job accepts
        either a landing folder or a prepared Star (such as `from_marts`).
        """
        if isinstance(folder, Star):
            return folder
        return cls(
            tables.origination_records(spark, folder, vintages),
            tables.servicing_records(spark, folder, vintages),
            (folder,),
        )

    @classmethod
    def from_folders(cls, spark: SparkSession, *folders: str) -> "Star":
        """The landed tables of several folders taken together, such as an archive and newer deliveries."""
        stars = [cls.from_folder(spark, folder) for folder in folders]
        return cls(
            reduce(DataFrame.unionByName, [star.raw_originations for star in stars]),
            reduce(DataFrame.unionByName, [star.raw_servicing for star in stars]),
            tuple(folder for star in stars for folder in star.folders),
        )

    @classmethod
    def from_marts(cls, spark: SparkSession, folder: str, database: str = "marts", merged: str = None) -> "Star":
        """Marts stored by a build run, with staging over the landed tables of `folder`.

        Reports then read the typed, stored tables (the payment fact sorted by
        loan and month) instead of typing the raw text again; jobs that need
        staged fields outside the marts, or the load tags, still read the
        landed tables. `merged` names the folder the streaming merge keeps
        current; reports on the merged history then read it instead of
        merging all servicing records again.
        """
        star = cls.from_folder(spark, folder)
        for name in ("dim_date", "dim_borrower", "dim_loan_terms", "fct_loan_originations", "fct_loan_payments"):
            star.__dict__[name] = spark.table(f"{database}.{name}")
        if merged is not None:
            star.__dict__["merged_payments"] = monthly.read_months(spark, merged).select(*servicing.MERGED_COLUMNS)
        return star

    def _from_each_folder(self, read) -> DataFrame:
        if not self.folders:
            raise ValueError("this job reads a landing folder, and the given tables came from none")
        return reduce(DataFrame.unionByName, [read(self.spark, folder) for folder in self.folders])

    @cached_property
    def file_manifest(self) -> DataFrame:
        """The provider's list of delivered files; a file that several folders list alike counts once."""
        listed = self._from_each_folder(tables.file_manifest)
        return listed.distinct() if len(self.folders) > 1 else listed

    @cached_property
    def inbound_lines(self) -> DataFrame:
        """Raw lines of delivered files that are not landed yet."""
        return self._from_each_folder(tables.inbound_lines)

    @cached_property
    def stg_originations(self) -> DataFrame:
        return staging.stage_originations(self.raw_originations)

    @cached_property
    def stg_performance(self) -> DataFrame:
        return staging.stage_performance(self.raw_servicing)

    @cached_property
    def dim_borrower(self) -> DataFrame:
        return marts.dim_borrower(self.stg_originations)

    @cached_property
    def dim_loan_terms(self) -> DataFrame:
        return marts.dim_loan_terms(self.stg_originations)

    @cached_property
    def fct_loan_originations(self) -> DataFrame:
        return marts.fct_loan_originations(self.stg_originations)

    @cached_property
    def fct_loan_payments(self) -> DataFrame:
        return marts.fct_loan_payments(self.stg_performance)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark)

    @cached_property
    def tagged_payments(self) -> DataFrame:
        """Payment fact rows with file_name and loaded_at, for version-aware jobs."""
        stg = staging.stage_performance(self.raw_servicing, keep_tags=True)
        return marts.fct_loan_payments(stg, extra=("file_name", "loaded_at"))

    def publish_staging_views(self) -> None:
        staging.publish_staging_views(self.stg_originations, self.stg_performance)

    @cached_property
    def merged_payments(self) -> DataFrame:
        """One payment-fact row per (loan, month), the latest loaded version winning."""
        return servicing.merge_servicing(self.tagged_payments)

    @cached_property
    def latest_staged_performance(self) -> DataFrame:
        """Staged servicing rows, one per (loan, month): the rows that the merged payments keep.

        Ties are broken by the payment fact's columns first, as in the merge.
        """
        rows = staging.stage_performance(self.raw_servicing, keep_tags=True)
        others = [c for c in rows.columns if c not in marts.PAYMENT_MEASURES]
        return servicing.latest_versions(rows.select(*marts.PAYMENT_MEASURES, *others))

    def marts(self) -> dict:
        """The five marts by name."""
        return {
            "dim_date": self.dim_date,
            "dim_borrower": self.dim_borrower,
            "dim_loan_terms": self.dim_loan_terms,
            "fct_loan_originations": self.fct_loan_originations,
            "fct_loan_payments": self.fct_loan_payments,
        }
