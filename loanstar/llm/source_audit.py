"""How differently the sources of a corpus use words, per language.

Each (language, source) group gives each of its language's terms a share of its
occurrences, in whole billionths and slightly smoothed. Two sources differ by the
sum over all terms of (p - q)^2 / (p + q), rounded down per term.

Most terms are absent from most sources, and there a pair's value is always the
same. So a pair starts from the value it has if every term were absent from both
and adds corrections: those for one source's terms, from counts of equal shares, and
those for terms that both have, from a frequent-pattern tree. Its rows are terms, each
the list of shares in the sources that have it, in the order of the sources. Terms
whose lists start alike share a path, and a pair of shares on it is worked out once
for all of them.

The rows arrive sorted, so a task has to hold one path of the tree only: when the
next row leaves a branch, that branch is complete. All arithmetic is on integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstar.llm.frames import send_short_batches, stored

BILLION = 1_000_000_000

#: Bytes of a text as a term sees them: A-Z lower-cased, other ASCII characters but letters turned to spaces.
_AS_TERMS = np.array([c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)], np.uint8)



def count_terms(groups: np.ndarray, texts: pa.Array) -> pa.Table:
    """Occurrences (n) and texts (docs) of each term in each group; groups[i] is the number of text i's."""
    # Joined to another array, the texts of a slice are copied to a buffer of their own.
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null(""), pa.array([" "], pa.large_string())])
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer(_AS_TERMS[np.frombuffer(data, np.uint8)].tobytes())
    lists = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(texts), offsets, plain))
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    terms = lists.flatten().dictionary_encode()
    size = len(terms.dictionary)
    places = np.repeat(np.arange(len(texts)), lengths) * size + terms.indices.to_numpy(zero_copy_only=False)
    in_text, n = np.unique(places[: len(places) - lengths[-1]], return_counts=True)
    keys, own = np.unique(groups[in_text // size] * size + in_text % size, return_inverse=True)
    found = {
        "group": keys // size,
        "term": terms.dictionary.take(pa.array(keys % size)).cast(pa.string()),
        "n": np.bincount(own, n, len(keys)).astype(np.int64),
        "docs": np.bincount(own, minlength=len(keys)),
    }
    table = pa.table(found)
    return table.filter(pc.greater(pc.binary_length(table["term"]), 0))


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """Rows (lang, source, term, n, in_lang, leads) of the terms that at least `min_docs` documents of the language have.

    in_lang counts the term in all sources; leads marks one row for each term.
    """
    schema = "lang string, source string, term string, n bigint, docs bigint"

    def counted(batches: Iterator[pa.RecordBatch], most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            langs, sources = batch.column(0).dictionary_encode(), batch.column(1).dictionary_encode()
            width = max(len(sources.dictionary), 1)
            groups = langs.indices.to_numpy().astype(np.int64) * width + sources.indices.to_numpy()
            table = count_terms(groups, batch.column(2))
            group = table["group"].to_numpy()
            names = {"lang": langs.dictionary.take(pa.array(group // width)), "source": sources.dictionary.take(pa.array(group % width))}
            held.append(pa.table({**names, **{c: table[c] for c in ("term", "n", "docs")}}))
            rows += len(table)
            if rows > most:
                # Rows of one term are joined here, before they are shuffled.
                total = pa.concat_tables(held).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
                held, rows = [total.rename_columns(["lang", "source", "term", "n", "docs"])], len(total)
                if rows > most // 2:
                    yield from held[0].to_batches(max_chunksize=100_000)
                    held, rows = [], 0
        if held:
            total = pa.concat_tables(held).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
            yield from total.rename_columns(["lang", "source", "term", "n", "docs"]).to_batches(max_chunksize=100_000)

    whole = Window.partitionBy("lang", "term")
    counts = docs.mapInArrow(counted, schema).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (
        counts.select("*", F.sum("docs").over(whole).alias("in_docs"), F.sum("n").over(whole).alias("in_lang"), F.min("source").over(whole).alias("first"))
        .where(F.col("in_docs") >= min_docs)
        .select("lang", "source", "term", "n", "in_lang", (F.col("source") == F.col("first")).alias("leads"))
    )


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a group's occurrences, in billionths, at least 1."""
    scaled = F.lit(BILLION).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)")
    return F.call_function("div", scaled, (total + 2 * terms).cast("decimal(19,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def describe_groups(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Each (lang, source) with its place in the language's order, total, number of terms and the share of an absent term."""
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = counts.groupBy("lang").agg(F.count_if("leads").alias("terms"), F.sum("n").alias("lang_total"))
    known = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    filled = known.fillna(0, ["total", "terms", "lang_total"])
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source"))
    return filled.select("*", place.alias("place"), absent.alias("absent"))


class Branch:
    """The path of the tree that is being built: a node for each source of the current term, with its share."""

    def __init__(self):
        self.nodes: list[tuple[int, int, int]] = []
        self.weights: list[int] = []
        self.shares, self.places = np.zeros((2, 64), np.int64), np.zeros(64, np.int64)
        self.sums: dict[int, np.ndarray] = {}

    def insert(self, row: list[tuple[int, int, int]], times: int) -> None:
        """Add a term's (place, share, share if absent) list, which must not sort before the last one."""
        same = 0
        while same < min(len(row), len(self.nodes)) and row[same] == self.nodes[same]:
            same += 1
        self.leave(same)
        for node in row[same:]:
            depth = len(self.nodes)
            if depth == len(self.places):
                self.shares, self.places = np.hstack([self.shares, self.shares]), np.hstack([self.places, self.places])
            self.places[depth], self.shares[0, depth], self.shares[1, depth] = node
            self.nodes.append(node)
            self.weights.append(0)
        self.weights[-1] += times

    def leave(self, depth: int) -> None:
        """Finish all nodes from `depth` on: each corrects its pairs with the nodes above, once for all terms below."""
        while len(self.nodes) > depth:
            (place, *own), weight = self.nodes.pop(), self.weights.pop()
            above = len(self.nodes)
            if not above:
                return
            self.weights[-1] += weight
            own = np.array(own, np.int64)[:, None, None]
            others = self.shares[None, :, :above]
            apart = (own - others) ** 2 // (own + others)
            change = apart[0, 0] - apart[0, 1] - apart[1, 0] + apart[1, 1]
            sums = self.sums.get(place)
            if sums is None:
                # Places above come before this one in the order of the sources.
                sums = self.sums[place] = np.zeros(place, np.int64)
            sums[self.places[:above]] += weight * change


def shared_terms(rows: DataFrame) -> DataFrame:
    """Corrections (lang, place, other, value) for terms that two sources both have.

    `rows` has (lang, shares, times): a list of (place, share, absent) and how many terms have it.
    """

    def corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, branch = None, Branch()

        def finished() -> Iterator[pa.RecordBatch]:
            branch.leave(0)
            for place, sums in branch.sums.items():
                others = np.flatnonzero(sums)
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(others), pa.string()), "place": pa.array([place] * len(others), pa.int32()), "other": others.astype(np.int32), "value": sums[others]}
                )

        for batch in batches:
            lists = batch.column(1)
            items = lists.flatten()
            nodes = list(zip(*[items.field(i).to_pylist() for i in range(3)]))
            ends = np.cumsum(pc.list_value_length(lists).to_numpy()).tolist()
            start = 0
            for own, end, times in zip(batch.column(0).to_pylist(), ends, batch.column(2).to_pylist()):
                if own != lang:
                    yield from finished()
                    lang, branch = own, Branch()
                branch.insert(nodes[start:end], times)
                start = end
        yield from finished()

    ordered = rows.repartitionByRange("lang", "shares").sortWithinPartitions("lang", "shares")
    return ordered.mapInArrow(corrections, "lang string, place int, other int, value bigint")


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each source apart.

    `docs` has text, lang and source; nulls count as empty, and other columns are
    left out. Terms are runs of letters and non-ASCII characters, A-Z lower-cased,
    in at least `min_docs` documents of the language; repeated rows count repeatedly.
    Returns (lang, source, part, item, value, rank). Part `pair` has a row for each
    other source of the language, the most different first; a language without terms has
    zeros. Part `term` has the `top` terms with a greater share in the source than in
    its language. Ties are ranked by the item's UTF-8 bytes.
    """
    spark = docs.sparkSession
    send_short_batches(spark)
    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(spark, term_counts(filled, min_docs), "term-counts")
    # A row for each source. Spark sees the stored size, and broadcasts the table only while it is small.
    groups = stored(spark, describe_groups(filled, counts), "sources")

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("terms")))
    in_lang = share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = (
        shares.withColumn("in_lang_share", in_lang)
        .where(F.col("share") > F.col("in_lang_share"))
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("share"), F.col("in_lang_share")).alias("value"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
    )

    node = F.struct("place", "share", "absent")
    rows = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(node)).alias("shares")).groupBy("lang", "shares").agg(F.count(F.lit(1)).alias("times"))
    both = shared_terms(rows)
    others = groups.select("lang", F.col("place").alias("other"), F.col("absent").alias("other_absent"), F.col("source").alias("item"))
    # Terms of one source alone: all terms with the same share make the same difference.
    equal = shares.groupBy("lang", "place", "share", "absent").agg(F.count(F.lit(1)).alias("times"))
    change = F.col("times") * (distance(F.col("share"), F.col("other_absent")) - distance(F.col("absent"), F.col("other_absent")))
    single = equal.join(others, "lang").where("place != other").groupBy("lang", "place", "other").agg(F.sum(change).alias("value"))
    found = single.unionByName(both)
    mirrored = found.unionByName(found.select("lang", F.col("other").alias("place"), F.col("place").alias("other"), "value"))
    corrections = mirrored.groupBy("lang", "place", "other").agg(F.sum("value").alias("correction"))
    start = F.col("terms") * distance(F.col("absent"), F.col("other_absent"))
    pairs = (
        groups.join(others, "lang")
        .where("place != other")
        .join(corrections, ["lang", "place", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", (start + F.coalesce("correction", F.lit(0))).alias("value"))
        .withColumn("rank", F.row_number().over(best))
    )
    return pairs.unionByName(typical)


#: The audit's result in plain SQL (DuckDB), worked out term by term for every pair.
SOURCE_AUDIT_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
words AS (SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY 1, 2 HAVING count(DISTINCT id) >= 10),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT s.lang, s.source, k.term, k.n AS in_lang, coalesce(w.n, 0) AS n, count(*) OVER (PARTITION BY s.lang, s.source) AS terms
    FROM sources s JOIN kept k USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM words GROUP BY 1, 2, 3) w USING (lang, source, term)
),
shares AS (
    SELECT lang, source, term, n,
           1 + (1000000000 * (n + 2)::HUGEINT) // (sum(n) OVER (PARTITION BY lang, source) + 2 * terms)::HUGEINT AS p,
           1 + (1000000000 * (in_lang + 2)::HUGEINT) // (sum(in_lang) OVER (PARTITION BY lang, source) + 2 * terms)::HUGEINT AS q
    FROM counts
),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    WHERE x.term IS NULL OR y.term IS NOT NULL
    GROUP BY 1, 2, 3
),
found AS (
    SELECT lang, source, 'pair' AS part, item, value FROM pairs
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM found)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""
