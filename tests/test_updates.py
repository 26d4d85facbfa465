"""Marts kept current load by load, against a full rebuild."""

import pytest
from pyspark.sql import functions as F

from loanstar.operators import portfolio
from loanstar.plans import storage, updates
from loanstar.plans.star import Star
from tests.conftest import assert_same_rows, rows_of_spark


def part_of(star, condition):
    return Star(star.raw_originations.where(condition), star.raw_servicing.where(condition))


def assert_equal_to_rebuild(spark, star, database):
    for name in (*updates.DIMENSIONS, *updates.FACTS):
        assert_same_rows(rows_of_spark(spark.table(f"{database}.{name}")), rows_of_spark(getattr(star, name)))
    assert_same_rows(rows_of_spark(spark.table(f"{database}.loan_outcomes")), rows_of_spark(portfolio.loan_outcomes(star.fct_loan_payments)))


def test_any_order_of_loads_equals_a_rebuild(spark, odd_dir, tmp_path, monkeypatch):
    star, target = Star.from_folder(spark, odd_dir), str(tmp_path / "marts")
    # Restatements and corrections, which are named for what they are, arrive first.
    late = F.col("file_name").rlike("_(corr|restate)")
    updates.update_marts(spark, part_of(star, late), target, "live_test")
    assert_equal_to_rebuild(spark, part_of(star, late), "live_test")

    # A run that stops before its loads are listed shows none of its rows.
    with monkeypatch.context() as patched, pytest.raises(OSError):
        real = updates.append_run

        def fails_at_the_end(rows, table, run):
            if updates.LOADS in table:
                raise OSError("made-up failure")
            return real(rows, table, run)

        patched.setattr(updates, "append_run", fails_at_the_end)
        updates.update_marts(spark, star, target, "live_test")
    assert_equal_to_rebuild(spark, part_of(star, late), "live_test")

    updates.update_marts(spark, star, target, "live_test")
    assert_equal_to_rebuild(spark, star, "live_test")
    counts = rows_of_spark(updates.update_marts(spark, star, target, "live_test"))
    assert {name: total for name, _, total in counts}["fct_loan_payments"] == star.fct_loan_payments.count()


def test_a_failed_repointing_leaves_one_set_of_tables(spark, tmp_path, monkeypatch):
    frames = lambda n: {name: spark.range(n) for name in "abcd"}
    storage.publish_tables(spark, frames(2), "set_test", str(tmp_path))
    real, calls = storage.point_table, []

    def fails_third(*args):
        calls.append(args)
        if len(calls) == 3:
            raise OSError("made-up failure")
        real(*args)

    monkeypatch.setattr(storage, "point_table", fails_third)
    new = frames(5) | {"e": spark.range(5)}
    with pytest.raises(OSError):
        storage.publish_tables(spark, {"e": new.pop("e"), **new}, "set_test", str(tmp_path))
    assert [spark.table(f"set_test.{name}").count() for name in "abcd"] == [2] * 4
    assert not spark.catalog.tableExists("set_test.e")


def test_updates_type_new_payments_once(spark, small_dir, tmp_path, monkeypatch):
    plans, real = {}, updates.append_run

    def noted(rows, table, run):
        plans[table.rpartition("/")[2]] = rows._jdf.queryExecution().executedPlan().toString()
        return real(rows, table, run)

    monkeypatch.setattr(updates, "append_run", noted)
    updates.update_marts(spark, small_dir, str(tmp_path / "marts"), "typed_once_test")
    assert "RLIKE" in plans["fct_loan_payments.parquet"]
    assert "RLIKE" not in plans["loan_outcomes.parquet"]
