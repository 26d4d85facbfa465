"""Preparing a training corpus in five stages.

1. Quality rules drop documents that fail proven cutoffs.
2. Of each group of near duplicates one document stays.
3. Documents that hold a benchmark item go.
4. Sources are mixed to their target weights, by repeating or leaving out documents.
5. What remains is shuffled into shards.

Each stage takes the session, the documents its predecessor left and the folder
with the other tables. `run` writes every stage's result as Parquet below the
cluster's shared folder and reads it again, so a lost executor never costs more
than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanstar.llm.decontamination import drop_contaminated
from loanstar.llm.frames import stored
from loanstar.llm.mixing import mix_sources
from loanstar.llm.near_duplicates import drop_near_duplicates
from loanstar.llm.quality_rules import judge_documents
from loanstar.llm.queries import table
from loanstar.llm.sharding import shuffle_into_shards


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    judged = judge_documents(docs, table(spark, sf_dir, "labels"))
    return judged.where(judged.columns[-1]).select(*docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard and the place in it that each gets."""
    return shuffle_into_shards(docs)


STAGES = [
    ("quality rules", keep_by_rules),
    ("near-duplicate removal", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
