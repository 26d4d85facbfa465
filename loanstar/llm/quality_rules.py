"""Quality rules whose cutoffs carry a guarantee on falsely rejected documents.

Each document gets counts of its words, symbols, repeated lines and repeated
passages. Four shares derived from them are compared with cutoffs that tighten
together over `LEVELS` levels. Labelled good documents say how many good ones
a level would reject: within each language, levels are tested from lenient to
strict with an exact binomial test, and testing stops at the first level that
isn't proven to reject at most `risk` of the good documents. Testing in a fixed
order needs no correction for the number of levels; the error allowed is
divided by the number of languages (Bonferroni), so all guarantees hold
together with probability 1 - `error`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstar.llm.frames import free_name, send_short_batches
from loanstar.llm.words import Words, hash_strings, in_slices, scramble, split_words

LEVELS = 12

#: Measure: its cutoff at the most lenient and at the strictest level. Shares above a cutoff are rejected.
CUTOFFS = {
    "symbol_share": (0.50, 0.04),
    "capital_share": (0.95, 0.35),
    "repeated_line_share": (0.90, 0.30),
    "repeated_word_share": (0.20, 0.10),
}

_COUNTS = "n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words"
_MEASURES = "struct<" + ", ".join(f"{name}: bigint" for name in _COUNTS.split(", ")) + ", reject_level: int>"
_WHITE = " \t\n\v\f\r"


def _repeated_words(words: Words, window: int = 5) -> np.ndarray:
    """Per text, the words that lie in a window found at least twice in that text."""
    hashes = hash_strings(words.vocabulary)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    rolled = hashes
    for i in range(1, window):
        rolled = scramble(rolled[: max(len(hashes) - i, 0)]) + hashes[i:]
    counts = np.zeros(len(words.bounds) - 1, np.int64)
    for i, (start, end) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        if end - start <= window:
            continue
        own = rolled[start : end - window + 1]
        order = np.argsort(own, kind="stable")
        equal = own[order[1:]] == own[order[:-1]]
        if equal.any():
            twice = np.concatenate([order[1:][equal], order[:-1][equal]])
            covered = np.zeros(end - start, bool)
            for offset in range(window):
                covered[twice + offset] = True
            counts[i] = covered.sum()
    return counts


def _lines(text: str | None) -> tuple[int, int]:
    """Lines that hold a word, and those of them that repeat an earlier one."""
    lines = [line for line in (text or "").split("\n") if line.strip(_WHITE)]
    return len(lines), len(lines) - len(set(lines))


def _per_text(words: Words, per_word: pa.Array) -> np.ndarray:
    """Sum over each text's words of a number that the vocabulary has."""
    values = per_word.to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.concatenate([[0], np.cumsum(values[words.codes])]) if len(words.codes) else np.zeros(1, np.int64)
    return total[words.bounds]


def measure_texts(texts: pa.Array) -> pa.Array:
    """Counts of each text, and the first level whose cutoffs reject it (`LEVELS`: none does)."""
    words = split_words(texts, lower=False)
    vocabulary = words.vocabulary
    counted = {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(_per_text(words, pc.utf8_length(vocabulary))),
        "n_symbols": np.diff(_per_text(words, pc.count_substring_regex(vocabulary, r"[#*$%&|<>]"))),
    }
    capitals = np.diff(_per_text(words, pc.count_substring_regex(vocabulary, r"\p{Lu}")))
    lines = np.array([_lines(text) for text in texts.to_pylist()], np.int64).reshape(-1, 2)
    counted |= {"n_dup_lines": lines[:, 1], "n_repeat_words": _repeated_words(words)}
    chars = np.maximum(counted["word_chars"], 1)
    shares = {
        "symbol_share": counted["n_symbols"] / chars,
        "capital_share": capitals / chars,
        "repeated_line_share": counted["n_dup_lines"] / np.maximum(lines[:, 0], 1),
        "repeated_word_share": counted["n_repeat_words"] / np.maximum(counted["n_words"], 1),
    }
    level = np.full(len(chars), LEVELS)
    for name, (lenient, strict) in CUTOFFS.items():
        cutoffs = np.geomspace(lenient, strict, LEVELS)
        level = np.minimum(level, LEVELS - np.searchsorted(cutoffs[::-1], shares[name], side="left"))
    arrays = [pa.array(values.astype(np.int64)) for values in counted.values()] + [pa.array(level.astype(np.int32))]
    return pa.StructArray.from_arrays(arrays, names=[*counted, "reject_level"])


def _measured(text: Column) -> Column:
    @F.arrow_udf(_MEASURES)
    def measures(texts: pa.Array) -> pa.Array:
        return in_slices(measure_texts)(texts)

    return measures(text)


def base_failed(measures: str) -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated passages."""
    n, repeated = F.col(f"{measures}.n_words"), F.col(f"{measures}.n_repeat_words")
    return (n < 10) | (100 * repeated > 20 * n)


def at_most(k: int, n: int, share: float) -> float:
    """Exact probability of k or fewer successes in n trials of the given chance."""
    i = np.arange(k)
    steps = np.log(n - i) - np.log(i + 1) + np.log(share) - np.log1p(-share)
    logs = n * np.log1p(-share) + np.concatenate([[0.0], np.cumsum(steps)])
    return float(min(1.0, np.exp(logs).sum()))


def certified_levels(measured: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """Per stratum, how many levels are proven to reject at most `risk` of its good documents.

    `measured` has doc_id, stratum and measures. Labels other than 1 and null
    labels don't count; of several labels for a document the lowest holds.
    Returns stratum, n_levels; a stratum with too few labels has none.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    held = measured.where(~base_failed("measures")).join(good, "doc_id")
    counts = held.groupBy("stratum", F.col("measures.reject_level").alias("level")).count()
    counts = counts.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("level", "count"))).alias("by_level"))
    strata = counts.count()

    @F.pandas_udf("int")
    def proven(by_level: pd.Series) -> pd.Series:
        def levels(found: dict) -> int:
            found = dict(found)
            total, rejected = sum(found.values()), 0
            for level in range(LEVELS):
                rejected += found.get(level, 0)
                if at_most(rejected, total, risk) > error / max(strata, 1):
                    return level
            return LEVELS

        return by_level.map(levels)

    return counts.select("stratum", proven("by_level").alias("n_levels"))


def judge_documents(docs: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """`docs` with two more columns: a struct of measures and whether the document is kept.

    Documents that fail the base rule are rejected, as are those that a level
    proven for their language rejects. A null text counts as empty; documents
    without a language form a stratum of their own. Repeated rows are judged
    alike, and no row is added or lost. The columns are called `measures`, with
    base_failed inside, and `kept`, with underscores added if `docs` has these names.
    """
    send_short_batches(docs.sparkSession)
    measures, kept, stratum, proven = (free_name(docs, c) for c in ("measures", "kept", "stratum", "n_levels"))
    narrow = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), _measured(F.col("text")).alias("measures"))
    levels = certified_levels(narrow, labels, risk, error).select(
        F.col("stratum").alias(stratum), F.col("n_levels").alias(proven)
    )
    judged = (
        docs.withColumn(measures, _measured(F.col("text")))
        .withColumn(measures, F.col(measures).withField("base_failed", base_failed(measures)))
        .withColumn(stratum, F.coalesce("lang", F.lit("")))
        .join(levels, stratum, "left")
    )
    rejected = F.col(f"{measures}.reject_level") < F.coalesce(proven, F.lit(0))
    return judged.withColumn(kept, ~F.col(f"{measures}.base_failed") & ~rejected).select(*docs.columns, measures, kept)
