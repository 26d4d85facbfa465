"""The source audit against plain SQL that works out every term of every pair."""

import random

import duckdb
import pytest

from loanstar.llm.source_audit import SOURCE_AUDIT_SQL, audit_sources

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def by_sql(docs):
    documents = docs.select("text", "lang", "source").toPandas()
    con = duckdb.connect()
    con.register("documents", documents)
    return sorted(con.execute(SOURCE_AUDIT_SQL).fetchall())


def found(docs, **options):
    return sorted(tuple(r) for r in audit_sources(docs, **options).select(COLUMNS).collect())


def test_corpus(documents):
    assert found(documents) == by_sql(documents)


def test_many_sources_of_unequal_size(spark):
    # Made up: one source holds a third of the rows, some sources share all their words, one language has no frequent term.
    rng, rows = random.Random(4), []
    for i in range(700):
        source = "big" if i % 3 == 0 else f"s{i % 23}"
        words = [f"{'ABCdefghij'[int(rng.paretovariate(1)) % 10]}{'xyzé'[rng.randrange(4)]}" for _ in range(rng.randrange(40))]
        rows.append((" 1-".join(words), "en" if i % 5 else "fr", source))
    rows += [("only here", "xx", "a"), ("", "xx", "b"), (None, None, None)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(7)
    result = found(docs)
    assert result == by_sql(docs)
    assert {r[2] for r in result} == {"pair", "term"} and max(r[5] for r in result if r[2] == "term") == 10


def test_nulls_and_nothing(nulls, nothing):
    assert found(nothing) == [] and found(nulls) == []
    # A language's only source uses its words just as the language does.
    assert found(nulls, min_docs=2) == []
