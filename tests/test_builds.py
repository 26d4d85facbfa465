"""Builds from corrected records and from tables per vintage, the stored calendar, and withdrawn files."""

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanstar.plans import build
from loanstar.plans.star import Star
from loanstar.sources import monthly, tables
from loanstar.sources.layouts import KINDS
from tests.conftest import assert_same_rows, duck_over, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_corrected_marts_pass_every_declared_test(spark, request, tmp_path, folder):
    data = request.getfixturevalue(folder)
    found = rows_of_spark(build.build_corrected_marts(spark, data, root=str(tmp_path), database="corrected_test"))
    assert_same_rows(found, rows_of_duck(duck_over(data), build.BUILD_CORRECTED_MARTS_SQL))
    assert all(r.passed for r in spark.table("corrected_test.data_quality_results").collect())
    aside = spark.table("corrected_test.loans_set_aside")
    assert aside.where("original_upb IS NOT NULL").isEmpty()
    assert len(found) + aside.count() == Star.from_folder(spark, data).raw_originations.select("loan_sequence_number").distinct().count()


def test_tables_per_vintage_in_any_order(spark, odd_dir, tmp_path):
    star, named = Star.from_folder(spark, odd_dir), {}
    for kind, rows in (("orig", star.raw_originations), ("svcg", star.raw_servicing)):
        years = [r[0] for r in rows.select("file_vintage").distinct().collect()]
        for year in years:
            rows.where(F.col("file_vintage") == year).select(*KINDS[kind]).write.parquet(tables.table_path(str(tmp_path), f"{kind}{year}"))
        named[kind] = [f"{year}:{kind}{year}" for year in years]
    expected = rows_of_duck(duck_over(odd_dir), build.BUILD_FROM_VINTAGE_TABLES_SQL)
    for turn in (1, -1):
        found = build.build_from_vintage_tables(spark, str(tmp_path), named["orig"][::turn], named["svcg"][::turn], root=str(tmp_path / f"marts{turn}"), database="vintage_test")
        assert_same_rows(rows_of_spark(found), expected)
    # A vintage without servicing still has its loans.
    alone = build.build_from_vintage_tables(spark, str(tmp_path), named["orig"][:1], [], root=str(tmp_path / "alone"), database="vintage_test")
    assert alone.where("payment_rows > 0 OR ever_defaulted").isEmpty() and not alone.isEmpty()


def test_every_column_of_the_calendar(spark, small_dir, tmp_path):
    days = build.dim_date(spark, small_dir, root=str(tmp_path), database="calendar_test").collect()
    assert (days[0].date_day, days[-1].date_day, len(days)) == (dt.date(1999, 1, 1), dt.date(2026, 12, 30), 10_226)
    for i, row in enumerate(days):
        day = dt.date(1999, 1, 1) + dt.timedelta(i)
        quarter = (day.month + 2) // 3
        assert tuple(row) == (
            day, day.year, day.month, day.day, quarter, day.replace(day=1), dt.date(day.year, 3 * quarter - 2, 1),
            calendar.day_abbr[day.weekday()], calendar.month_abbr[day.month],
        )
    assert {dt.date(2000, 2, 29), dt.date(2024, 2, 29)} <= {r.date_day for r in days}
