"""Landing delivered files: whole-file rejection, no quote character, CR line ends, restarts."""

import os
import tempfile

import pytest

from loanstar.plans.landing import landing_outcomes
from loanstar.plans.refresh import refresh_warehouse, store_staging_views, vintage_volumes
from loanstar.plans.star import Star
from loanstar.sources import delivered
from loanstar.sources.layouts import ORIGINATION_FIELDS, SERVICING_FIELDS
from loanstar.sources.tables import origination_records
from loanstar.streaming.landing import landed_rows_of, run_landing_stream
from tests.conftest import assert_same_rows, rows_of_spark
from tests.golden import write_golden


def line(fields):
    return "|".join("" if f is None else f for f in fields)


def origination_line(loan, seller="Other sellers"):
    values = dict.fromkeys(ORIGINATION_FIELDS, "")
    values.update(loan_sequence_number=loan, credit_score="700", seller_name=seller)
    return line(values[f] for f in ORIGINATION_FIELDS)


def servicing_line(loan, month):
    values = dict.fromkeys(SERVICING_FIELDS, "")
    values.update(loan_sequence_number=loan, monthly_reporting_period=month, current_loan_delinquency_status="0")
    return line(values[f] for f in SERVICING_FIELDS)


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


@pytest.fixture()
def delivery():
    """Invented delivered files: one clean, one with a short line, one with CRLF ends and a blank line."""
    folder = tempfile.mkdtemp(prefix="delivery-")
    write(folder, "orig_2021Q1_p000.txt", origination_line("A1", '"Quoted Lender') + "\n"
          + origination_line("A2") + "\n")
    write(folder, "orig_2021Q2_p000.txt", origination_line("B1") + "\n" + origination_line("B2")[:-2] + "\n")
    write(folder, "svcg_2021_202104_p000.txt", servicing_line("A1", "202104") + "\r\n\r\n" + servicing_line("A2", "202104") + "\r\n")
    return folder


def test_verdicts_and_landed_rows(spark, delivery):
    target = tempfile.mkdtemp(prefix="raw-")
    landing = delivered.land_files(spark, delivery, target)
    verdicts = {r.file_name: (r.lines, r.blank_lines, r.bad_lines, r.accepted) for r in landing.outcomes.collect()}
    assert verdicts == {
        "orig_2021Q1_p000.txt": (2, 0, 0, True),
        "orig_2021Q2_p000.txt": (2, 0, 1, False),
        "svcg_2021_202104_p000.txt": (3, 1, 0, True),
    }
    rows = landing.rows.collect()
    assert sorted(r.loan_sequence_number for r in rows) == ["A1", "A1", "A2", "A2"]
    assert all(len(r.fields) == 32 for r in rows)
    quoted = [r for r in rows if r.file_kind == "orig" and r.loan_sequence_number == "A1"][0]
    assert quoted.fields[ORIGINATION_FIELDS.index("seller_name")] == '"Quoted Lender'
    assert quoted.fields[ORIGINATION_FIELDS.index("servicer_name")] is None
    svcg = spark.read.parquet(f"{target}/svcg_records.parquet")
    assert svcg.count() == 2
    assert {r.monthly_reporting_period for r in svcg.collect()} == {"202104"}
    orig = spark.read.parquet(f"{target}/orig_records.parquet")
    assert sorted(r.loan_sequence_number for r in orig.collect()) == ["A1", "A2"]
    assert {r.file_vintage for r in orig.collect()} == {2021}


def test_retried_landing_does_not_repeat_rows(spark, delivery):
    target = tempfile.mkdtemp(prefix="raw-")
    delivered.land_files(spark, delivery, target)
    delivered.land_files(spark, delivery, target)
    assert spark.read.parquet(f"{target}/svcg_records.parquet").count() == 2
    assert spark.read.parquet(f"{target}/orig_records.parquet").count() == 2


def test_later_files_are_added_once(spark, delivery):
    """Made-up file: a carriage return inside a field, and two at a line's end."""
    from loanstar.plans.build import stage_originations

    target = tempfile.mkdtemp(prefix="raw-")
    delivered.land_files(spark, delivery, target)
    write(delivery, "orig_2021Q3_p000.txt", origination_line("C1", "in\rside") + "x\r\r\n" + origination_line("C2") + "\n")
    second = delivered.land_files(spark, delivery, target)
    assert [r.file_name for r in second.outcomes.collect()] == ["orig_2021Q3_p000.txt"]
    fields = {r.loan_sequence_number: r.fields for r in second.rows.collect()}
    assert sorted(fields) == ["C1", "C2"]
    assert (fields["C1"][ORIGINATION_FIELDS.index("seller_name")], fields["C1"][-1]) == ("in\rside", "x\r")
    assert delivered.land_files(spark.newSession(), delivery, target).rows.count() == 0
    staged = stage_originations(spark, target)
    assert sorted(r.loan_sequence_number for r in staged.collect()) == ["A1", "A2", "C1", "C2"]


def test_a_failed_run_is_not_seen_and_not_repeated(spark, delivery, monkeypatch):
    target, write_run, calls = tempfile.mkdtemp(prefix="raw-"), delivered.append_run, []

    def fails_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("lost")
        return write_run(*args)

    monkeypatch.setattr(delivered, "append_run", fails_at_second)
    with pytest.raises(RuntimeError):
        delivered.land_files(spark, delivery, target)
    assert origination_records(spark, target).count() == 0
    delivered.land_files(spark, delivery, target)
    assert origination_records(spark, target).count() == 2
    assert spark.read.parquet(f"{target}/orig_records.parquet").count() == 2
    assert spark.read.parquet(f"{target}/svcg_records.parquet").count() == 2


def test_refresh_adds_files_and_stores_marts_and_views(spark, delivery):
    """The raw tables so far are the invented portfolio; one file isn't in the made-up manifest."""
    folder = write_golden(spark, tempfile.mkdtemp(prefix="golden-"))
    manifest = [("orig_2021Q1_p000.txt", 2031, 2), ("svcg_2021_202104_p000.txt", 2021, 3)]
    spark.createDataFrame(manifest, "file_name string, vintage int, expected_rows bigint").write.parquet(f"{folder}/file_manifest.parquet")
    landed = tempfile.mkdtemp(prefix="raw-")
    for _ in range(2):
        refresh_warehouse(spark, folder, delivery, landed, database="refreshed")
    later = spark.newSession()
    volumes = {r.vintage_year: tuple(r)[1:5] for r in vintage_volumes(later, "refreshed").collect()}
    assert volumes == {2018: (3, 8, 3, 1), 2019: (3, 4, 3, 3), 2020: (4, 4, 3, 0), 2031: (2, 2, 2, 0)}
    star = Star.from_folders(spark, folder, landed)
    for view, staged in (("stg_loan_originations", star.stg_originations), ("stg_loan_performance", star.stg_performance)):
        assert_same_rows(rows_of_spark(later.table(f"refreshed.{view}")), rows_of_spark(staged))
    outcomes = {r.file_name: (r.accepted, r.landed_rows) for r in landing_outcomes(spark, landed).collect()}
    assert outcomes == {
        "orig_2021Q1_p000.txt": (True, 2), "orig_2021Q2_p000.txt": (False, 0), "svcg_2021_202104_p000.txt": (True, 2),
    }


def test_staging_views_type_odd_values_like_the_jobs(spark, odd_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS odd_views")
    store_staging_views(spark, [odd_dir], "odd_views")
    star = Star.from_folder(spark, odd_dir)
    for view, staged in (("stg_loan_originations", star.stg_originations), ("stg_loan_performance", star.stg_performance)):
        stored = spark.table(f"odd_views.{view}")
        assert stored.schema.simpleString() == staged.schema.simpleString()
        assert stored.exceptAll(staged).isEmpty() and staged.exceptAll(stored).isEmpty()


def test_stream_lands_each_file_once_across_restarts(spark, delivery):
    watched = tempfile.mkdtemp(prefix="watched-")
    target, checkpoint = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="ckpt-")
    for name in sorted(os.listdir(delivery)):
        with open(os.path.join(delivery, name), encoding="utf-8", newline="") as src:
            write(watched, name, src.read())
        run_landing_stream(spark, watched, target, checkpoint)
    run_landing_stream(spark, watched, target, checkpoint)
    streamed = sorted((r.file_name, r.loan_sequence_number, tuple(r.fields)) for r in landed_rows_of(spark, target).collect())
    batch = delivered.land_files(spark, delivery, tempfile.mkdtemp(prefix="raw-")).rows
    expected = sorted((r.file_name, r.loan_sequence_number, tuple(r.fields)) for r in batch.collect())
    assert streamed == expected


def test_union_vintages_tags_rows_by_table(spark):
    from loanstar.sources.tables import union_vintages

    a = spark.createDataFrame([("X",), ("X",)], "loan_sequence_number string")
    b = spark.createDataFrame([("Y",)], "loan_sequence_number string")
    rows = sorted(map(tuple, union_vintages({2019: b, 2018: a}).collect()))
    assert rows == [("X", 2018), ("X", 2018), ("Y", 2019)]
