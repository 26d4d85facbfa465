"""Allowing or blocking web pages by their address.

Rules come first: a rule names a host and the start of a path, holds for the
host and its subdomains, and the longest that fits decides. Addresses without
a rule are judged by gradient-boosted trees on what can be read off them, which
are trained on labelled addresses.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstar.llm.frames import free_name

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEXICAL = ["length", "host_length", "host_parts", "depth", "digit_share", "hyphens", "parameters", "entropy", "host_entropy"]
SUFFIXES = ["suffix_blocked", "domain_suffix_blocked", "section_blocked"]


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct<rule, verdict>; null if none does. Rules are (verdict, "host/path")."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: str) -> float:
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()) if text else 0.0


def lexical_features(url: pd.Series, host: pd.Series, path: pd.Series) -> pd.DataFrame:
    """Numbers read off an address; a null one counts as empty."""
    rows = [
        (
            len(u), len(h), h.count(".") + 1, sum(map(bool, p.split("/"))), sum(map(str.isdigit, u)) / max(len(u), 1),
            h.count("-"), u.partition("?")[2].count("="), _entropy(u), _entropy(h),
        )
        for u, h, p in zip(url.fillna(""), host, path)
    ]
    return pd.DataFrame(rows, columns=LEXICAL, dtype="float64")


def _suffix_keys(host: Column, path: Column) -> dict[str, Column]:
    return {
        "suffix_blocked": F.substring_index(host, ".", -1),
        "domain_suffix_blocked": F.substring_index(host, ".", -2),
        "section_blocked": F.substring_index(F.substring_index(path, "/", 2), "/", -1),
    }


def _with_features(urls: DataFrame, rates: dict[str, DataFrame], prior: float) -> DataFrame:
    """`urls` (url, host, path) with all features; unseen suffixes get the overall share."""
    keys = _suffix_keys(F.col("host"), F.col("path"))
    lexical = F.pandas_udf(lexical_features, ", ".join(f"{name} double" for name in LEXICAL))
    for name, table in rates.items():
        urls = urls.withColumn("key", keys[name]).join(table, "key", "left").drop("key").fillna(prior, [name])
    return urls.withColumn("lexical", lexical("url", "host", "path")).select("*", "lexical.*").drop("lexical")


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str]], labelled: DataFrame | None = None, max_labelled: int = 20_000, trees: int = 15
) -> DataFrame:
    """`pages` with the columns host, path, rule and verdict (allow or block).

    `labelled` has url and blocked (0 or 1); without it, the addresses that the
    rules decide serve as labels. How often suffixes and sections are blocked is
    counted on all of them, each address once with the share of its labels that
    block it; the trees are fitted on `max_labelled` addresses, picked by hash,
    and one blocked half the time or more counts as blocked. If all labels are of one
    kind, so is every verdict without a rule; without any, such pages are allowed. A null address or one without ://
    has an empty host and path, and is judged like any other. The columns get
    underscores added if `pages` has their names.
    """
    host, path, rule, verdict, found, row = (free_name(pages, c) for c in ("host", "path", "rule", "verdict", "found", "judged_url"))
    url = F.col("url")
    if labelled is None:
        ruled = pages.select("url", rule_for(host_of(url), path_of(url), rules).alias("r")).where("r IS NOT NULL")
        labelled = ruled.select("url", (F.col("r.verdict") == "block").cast("int").alias("blocked"))
    distinct = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").groupBy("url").agg(F.avg("blocked").alias("share"))
    distinct = distinct.select("url", "share", host_of(url).alias("host"), path_of(url).alias("path"))
    total, blocked = distinct.agg(F.count(F.lit(1)), F.coalesce(F.sum("share"), F.lit(0.0))).first()
    sample = distinct.withColumn("label", (F.col("share") >= 0.5).cast("double")).orderBy(F.xxhash64("url"), "url").limit(max_labelled)
    ruled = (
        pages.withColumn(host, host_of(url)).withColumn(path, path_of(url)).withColumn(found, rule_for(F.col(host), F.col(path), rules))
    )
    if 0 < blocked < total:
        prior = blocked / total
        keys = _suffix_keys(F.col("host"), F.col("path"))
        rates = {
            name: distinct.groupBy(key.alias("key")).agg(((F.sum("share") + 20 * prior) / (F.count(F.lit(1)) + 20)).alias(name))
            for name, key in keys.items()
        }
        assembler = VectorAssembler(inputCols=[*LEXICAL, *SUFFIXES], outputCol="features")
        train = assembler.transform(_with_features(sample, rates, prior)).select("label", "features").persist()
        model = GBTClassifier(maxIter=trees, maxDepth=4, seed=1).fit(train)
        # Each open address is judged once, however many pages have it.
        open_urls = ruled.where(F.col(found).isNull()).select(F.coalesce("url", F.lit("")).alias("url"), F.col(host).alias("host"), F.col(path).alias("path")).distinct()
        judged = model.transform(assembler.transform(_with_features(open_urls, rates, prior)))
        judged = judged.select(F.col("url").alias(row), F.when(F.col("prediction") == 1, "block").otherwise("allow").alias(verdict))
        ruled = ruled.join(judged, F.coalesce("url", F.lit("")) == F.col(row), "left")
        train.unpersist()
        open_verdict = F.col(verdict)
    else:
        ruled, open_verdict = ruled.withColumn(verdict, F.lit(None)), F.lit("block" if blocked else "allow")
    return ruled.select(
        *[pages[c] for c in pages.columns], F.col(host), F.col(path), F.col(f"{found}.rule").alias(rule),
        F.coalesce(F.col(f"{found}.verdict"), open_verdict).alias(verdict),
    )
