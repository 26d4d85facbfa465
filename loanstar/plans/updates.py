"""Marts that grow with each load instead of being rebuilt.

The facts have a row for each raw row and the dimensions hold distinct rows, so new
loads only ever add rows, restatements included. An update therefore reads the new
loads alone, and looks at stored rows only for the loans in them. It writes its rows
to a run of their own in every table; naming its loads in the list of finished loads
then makes all of them visible at once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.operators import portfolio
from loanstar.plans.servicing import folder_key
from loanstar.plans.star import Star
from loanstar.session import shared_dir
from loanstar.sources.tables import RUN_COLUMN, append_run, next_run, read_if_stored, table_path

LOAN = "loan_sequence_number"
LOADS = "finished_loads"
DIMENSIONS = ("dim_borrower", "dim_loan_terms")
FACTS = ("fct_loan_originations", "fct_loan_payments")
OUTCOMES = "loan_outcomes"


def update_marts(spark: SparkSession, folder, target: str = None, database: str = "live") -> DataFrame:
    """Add the loads that the stored marts lack; return rows added and rows in all, per mart.

    A load is a file and its load time, and stays as it is once landed. The marts lie
    below `target` (default: a folder below the shared working folder named for the
    landing folder) and are views of `database`, as is `loan_outcomes`, the default
    history of each loan. All equal a full rebuild, whatever the order of the loads.
    A run that fails adds nothing, and the next one does its work.
    """
    star = Star.from_folder(spark, folder)
    target = target or f"{shared_dir(spark)}/live-marts-{folder_key(folder)}"
    finished = read_if_stored(spark, table_path(target, LOADS))
    raw = {"orig": star.raw_originations, "svcg": star.raw_servicing}
    loads = reduce(DataFrame.unionByName, [_loads_of(kind, rows) for kind, rows in raw.items()])
    if finished is not None:
        loads = _of_loads(loads, finished, "left_anti")
    loads = loads.persist()
    if finished is None or not loads.isEmpty():
        new = Star(*[_of_loads(rows, loads.where(F.col("kind") == kind), "left_semi") for kind, rows in raw.items()])
        run = next_run(finished)
        found = _new_rows(new, lambda name: None if finished is None else stored_rows(spark, target, name))
        # The small tables are written beside the payments rather than after them.
        with ThreadPoolExecutor(max_workers=len(found)) as pool:
            tables = {name: pool.submit(append_run, rows, table_path(target, name), run) for name, rows in found.items()}
            added = {name: table.result() for name, table in tables.items()}
        # Counts of new months add to those of earlier runs. They come from the typed rows, so that no text is typed twice.
        append_run(portfolio.loan_outcomes(added["fct_loan_payments"]), table_path(target, OUTCOMES), run)
        append_run(loads.coalesce(1), table_path(target, LOADS), run)
        _store_views(spark, target, database)
    loads.unpersist()
    return _row_counts(spark, target)


def _loads_of(kind: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(kind).alias("kind"), "file_name", "loaded_at").distinct()


def _of_loads(rows: DataFrame, loads: DataFrame, how: str) -> DataFrame:
    """Rows that are (left_semi) or aren't (left_anti) from one of the loads."""
    keys = [c for c in ("kind", "file_name", "loaded_at") if c in rows.columns]
    listed = loads.select(*[F.col(c).alias(f"listed_{c}") for c in keys])
    return rows.join(listed, reduce(lambda a, b: a & b, [rows[c].eqNullSafe(listed[f"listed_{c}"]) for c in keys]), how)


def _new_rows(new: Star, stored) -> dict:
    """What the marts gain from the raw rows of `new`."""
    found = {"fct_loan_originations": new.fct_loan_originations, "fct_loan_payments": new.fct_loan_payments.sortWithinPartitions(LOAN)}
    for name in DIMENSIONS:
        rows, known = getattr(new, name), stored(name)
        if known is not None:
            # Only rows of the loans at hand can be the same.
            loans = rows.select(F.col(LOAN).alias("new_loan")).distinct()
            rows = rows.subtract(known.join(loans, known[LOAN].eqNullSafe(loans["new_loan"]), "left_semi").select(rows.columns))
        found[name] = rows
    return found


def stored_rows(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A mart as its finished runs left it."""
    runs = spark.read.parquet(table_path(target, LOADS)).select(RUN_COLUMN).distinct()
    return spark.read.parquet(table_path(target, name)).join(F.broadcast(runs), RUN_COLUMN, "left_semi").drop(RUN_COLUMN)


def _store_views(spark: SparkSession, target: str, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    runs = f"SELECT {RUN_COLUMN} FROM parquet.`{table_path(target, LOADS)}`"
    for name in (*FACTS, *DIMENSIONS, OUTCOMES):
        path = table_path(target, name)
        columns = [c for c in spark.read.parquet(path).columns if c != RUN_COLUMN]
        text = f"SELECT {', '.join(columns)} FROM parquet.`{path}` WHERE {RUN_COLUMN} IN ({runs})"
        if name == OUTCOMES:
            text = (
                f"SELECT {LOAN}, bool_or(ever_defaulted) AS ever_defaulted, sum(months_observed) AS months_observed, "
                f"sum(default_months) AS default_months FROM ({text}) GROUP BY {LOAN}"
            )
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {text}")


def _row_counts(spark: SparkSession, target: str) -> DataFrame:
    """Rows that the last run added to each mart, and all its rows."""
    runs = spark.read.parquet(table_path(target, LOADS)).select(RUN_COLUMN).distinct()
    last = runs.agg(F.max(RUN_COLUMN)).first()[0]
    counts = [
        spark.read.parquet(table_path(target, name))
        .join(F.broadcast(runs), RUN_COLUMN, "left_semi")
        .agg(F.count_if(F.col(RUN_COLUMN) == last).alias("added_rows"), F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "added_rows", "row_count")
        for name in (*DIMENSIONS, *FACTS)
    ]
    return reduce(DataFrame.unionByName, counts)
