"""Words of Arrow columns, whole and in slices, against regular expressions."""

import re

import pyarrow as pa

from loanstar.llm.quality_rules import measure_texts
from loanstar.llm.words import in_slices, split_words
from tests.llm.conftest import ODD_TEXTS, prose


def test_words_of_slices():
    texts = [*ODD_TEXTS, *[f"É {prose(i, 50).upper()} ü" for i in range(100)]]
    column = pa.array(texts)
    for start, length in ((0, len(texts)), (5, 40), (60, 53), (3, 0)):
        words = split_words(column.slice(start, length))
        own = words.vocabulary.take(pa.array(words.codes)).to_pylist()
        found = [own[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        lower = [re.sub("[A-Z]+", lambda m: m[0].lower(), t or "") for t in texts[start : start + length]]
        assert found == [re.findall(r"[^\x20\x09-\x0D]+", t) for t in lower]


def test_slices_change_nothing():
    column = pa.array([*ODD_TEXTS, *[prose(i, 80) for i in range(60)]])
    assert in_slices(measure_texts, 2000)(column).to_pylist() == measure_texts(column).to_pylist()
    assert len(in_slices(measure_texts)(column.slice(0, 0))) == 0
