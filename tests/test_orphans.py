"""Likely matches of ids without an origination record, against comparing all ids with all."""

import pytest

from loanstar.operators import quality as operators
from loanstar.plans import quality
from tests.conftest import assert_same_rows, duck_over, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_matches_equal_comparing_all_ids(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(quality.orphan_matches(spark, data)), rows_of_duck(duck_over(data), quality.ORPHAN_MATCHES_SQL))


def test_every_kind_of_edit(spark):
    ids = lambda *loans: spark.createDataFrame([(loan,) for loan in loans], "loan_sequence_number string")
    # Made-up ids: one letter changed, left out and added; two swapped letters are two edits.
    known = ids("ABCD", "ABCDE", "XBCD", "BACD", "A", "")
    found = operators.orphan_matches(ids("ABCX", "ABC", "AXBCD", "ABCD", "AA", None), known)
    assert sorted(map(tuple, found.collect())) == [("AA", "A"), ("ABC", "ABCD"), ("ABCX", "ABCD"), ("AXBCD", "ABCD"), ("AXBCD", "XBCD")]
