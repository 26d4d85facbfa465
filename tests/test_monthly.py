"""Monthly tables: replaced months, and runs that stop halfway."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanstar.plans.servicing import folder_key
from loanstar.plans.star import Star
from loanstar.sources import monthly
from tests.golden import write_golden

MAY, JUNE, JULY = (dt.date(2021, m, 1) for m in (5, 6, 7))


def rows(spark, *pairs):
    return spark.createDataFrame([*pairs], "monthly_reporting_period date, n int")


def stored(spark, table, months=None):
    found = monthly.read_months(spark, table, months).select("monthly_reporting_period", "n")
    return sorted(map(tuple, found.collect()), key=str)


def test_months_are_replaced_together(spark, tmp_path):
    table = str(tmp_path / "table")
    assert monthly.read_months(spark, table) is None
    monthly.replace_months(rows(spark, (MAY, 1), (JUNE, 2), (None, 3)), table, [MAY, JUNE, None])
    monthly.replace_months(rows(spark, (JUNE, 4), (JULY, 5)), table, [JUNE, JULY])
    assert stored(spark, table) == [(None, 3), (MAY, 1), (JUNE, 4), (JULY, 5)]
    assert stored(spark, table, [JUNE, None]) == [(None, 3), (JUNE, 4)]
    # A month can become empty, and rows can come from the table itself.
    kept = monthly.read_months(spark, table, [MAY, JUNE]).where("n = 4").withColumn("n", F.col("n") + 10)
    monthly.replace_months(kept, table, [MAY, JUNE])
    assert stored(spark, table) == [(None, 3), (JUNE, 14), (JULY, 5)]


def test_a_table_can_start_without_rows(spark, tmp_path):
    table = str(tmp_path / "table")
    monthly.replace_months(rows(spark, (MAY, 1)).where("false"), table)
    assert monthly.read_months(spark, table) is None
    monthly.replace_months(rows(spark, (MAY, 1)), table)
    assert stored(spark, table) == [(MAY, 1)]


@pytest.mark.parametrize("failing", ["write", "list"])
def test_a_run_that_stops_halfway_changes_nothing(spark, tmp_path, monkeypatch, failing):
    table = str(tmp_path / "table")
    monthly.replace_months(rows(spark, (MAY, 1), (JUNE, 2)), table, [MAY, JUNE])
    new = rows(spark, (MAY, 8), (JUNE, 9))
    with monkeypatch.context() as patched, pytest.raises(Exception):
        if failing == "write":
            new = new.withColumn("n", F.when(F.col("n") == 9, F.raise_error(F.lit("made-up failure")).cast("int")).otherwise(F.col("n")))
        else:
            patched.setattr(monthly, "append_run", lambda *_: (_ for _ in ()).throw(OSError("made-up failure")))
        monthly.replace_months(new, table, [MAY, JUNE])
    assert stored(spark, table) == [(MAY, 1), (JUNE, 2)]
    monthly.replace_months(rows(spark, (MAY, 8), (JUNE, 9)), table, [MAY, JUNE])
    assert stored(spark, table) == [(MAY, 8), (JUNE, 9)]


def test_stored_tables_are_named_for_their_folders(spark, tmp_path):
    folder = write_golden(spark, str(tmp_path))
    assert folder_key(Star.from_folder(spark, folder)) == folder_key(Star.from_folder(spark, folder)) == folder_key(folder)
    star = Star.from_folder(spark, folder)
    with pytest.raises(ValueError):
        folder_key(Star(star.raw_originations, star.raw_servicing))
