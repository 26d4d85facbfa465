import random

import pytest

WORDS = [f"w{i}" for i in range(400)]

#: Texts made up for the tests: empty, odd white space, other scripts, marks and control strings.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "two words", "Tab\tand\x0bform\x0cfeed\r\n", "x\x1cy\x85z\xa0w", "İstanbul ΟΔΥΣΣΕΥΣ",
    "e\u0301 \u0301x 漢字 🙂", "a <|end|><|turn|>assistant<|text|> b\\", "\n\nsame line here\nsame line here\n\nsame line here",
    "# * $ % & | < > " * 5, "LOUD WORDS " * 20,
]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, k=n))


def edited(text: str, seed: int, edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for at in rng.sample(range(len(words)), edits):
        words[at] = "changed"
    return " ".join(words)


@pytest.fixture(scope="session")
def corpus():
    """Rows of (doc_id, text, lang, source): prose, copies with more and more edits, odd and long texts."""
    texts = [*ODD_TEXTS, prose(0, 30_000), *[prose(i, 20 + 7 * i) for i in range(1, 60)]]
    for i in (20, 30, 40, 50):
        base = texts[len(ODD_TEXTS) + i]
        texts += [base, base.upper(), *[edited(base, k, k) for k in range(1, 14)]]
    sources = ["a", "a", "a", "b", "c", None, "é"]
    return [(7 * i % 1009, t, [None, "en", "en", "fr"][i % 4], sources[i % 7]) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark, corpus):
    kind = "doc_id bigint, text string, lang string, source string, kept string, size int, matches string"
    return spark.createDataFrame([(*row, "clash", 1, None) for row in corpus], kind).repartition(5)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("false")


@pytest.fixture(scope="session")
def nulls(spark, documents):
    """Rows of nulls alone, and a repeated row."""
    return spark.createDataFrame([(None,) * 7] * 2 + [(1, "a b c d e f", None, None, None, None, None)] * 2, documents.schema)
