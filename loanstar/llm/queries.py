"""Each text operator applied to its whole table, with the settings for production.

The tables documents, pages, benchmark, labels and conversations are Parquet
files in one folder. A tokenizer's file is looked for in `tokenizer_dir`, by
default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.llm import chat_format, co_training, decontamination, mixing, near_duplicates, pair_merging, periodic_runs, pitman_yor, quality_rules, sharding, source_audit, token_files, url_filter
from loanstar.llm.source_audit import SOURCE_AUDIT_SQL
from loanstar.llm.tokenizer import read_description
from loanstar.session import new_work_dir

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return read_description(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, from its words and from its page's make-up."""
    return co_training.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols and repetition per document, and whether the quality rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    judged = quality_rules.judge_documents(docs, table(spark, folder, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select("doc_id", *[f"measures.{c}" for c in counts], "kept")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document; a tenth of them, by checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return pitman_yor.score_texts(table(spark, folder, "documents"), held_out)


def token_offsets(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, and list where each lies in them."""
    path = new_work_dir(spark, "tokens")
    description = _tokenizer("word_bpe_49k.json", tokenizer_dir)
    token_files.write_token_files(table(spark, folder, "documents"), path, description, end_id=1)
    return token_files.read_token_files(spark, path)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the rule that says so."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).drop("url")


def shard_places(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shuffle all documents into shards on disk, and list where each went.

    grown_shard is where it would go with one more shard.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    written = sharding.write_shards(docs, new_work_dir(spark, "shards"), shards)
    return written.select(
        "doc_id",
        sharding.text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item: a row for each such pair, with the share of the item found."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, table(spark, folder, "benchmark"))
    pairs = found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")
    return pairs.withColumn("containment", F.col("shared") / F.col("item_shingles"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    taken = mixing.repetitions(table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: tokens per document, and checksums of ids and decoded text.

    ids_sha256 is over the ids as little-endian unsigned 32-bit integers.
    """
    description = _tokenizer("word_bpe_49k.json", tokenizer_dir)
    encoded = pair_merging.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), description)
    sent = spark.sparkContext.broadcast(description)

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(ids: pa.Array) -> pa.Array:
        sha = lambda data: hashlib.sha256(data).hexdigest()
        lengths = ids.value_lengths().cast(pa.int64())
        of_ids = [sha(own.values.to_numpy().astype("<u4").tobytes()) for own in ids]
        of_text = [sha(text.as_buffer()) for text in pair_merging.decoded_texts(ids, sent.value)]
        return pa.StructArray.from_arrays([lengths, pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", digests("token_ids").alias("d")).select("doc_id", "d.*")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How differently the sources of each language use words, and each source's own words."""
    return source_audit.audit_sources(table(spark, folder, "documents"))


def periodic_text(docs: DataFrame) -> DataFrame:
    """The runs of repeated text in each document: how many, the longest, and checksums of all runs and of what is left.

    Of runs equally long the first counts, then the one with the shortest period.
    runs_sha256 is over a line `start,length,period` for each run.
    """
    runs = F.col("repeats.runs")
    longest = F.array_min(F.transform(runs, lambda r: F.struct((-r.length).alias("less"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    found = periodic_runs.find_runs(docs.select("doc_id", "text")).select("doc_id", "repeats", longest.alias("top"), lines.alias("lines"))
    length = -F.col("top.less")
    return found.select(
        "doc_id",
        F.size("repeats.runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        length.alias("length"),
        F.col("top.period").alias("period"),
        F.call_function("div", 1000 * length, F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("repeats.collapsed", 256).alias("collapsed_sha256"),
    )


def formatted_conversations(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations for training, and check values of what the tokens and the loss mask hold.

    Everything is read back from the token ids: turns_sha256 is over role, line
    break, text and line break of each turn, loss_sha256 over the text under the mask.
    """
    description = _tokenizer("byte_bpe_50k.json", tokenizer_dir)
    sent = conversations.sparkSession.sparkContext.broadcast(description)
    kind = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    @F.arrow_udf(kind)
    def digests(ids: pa.Array, masks: pa.Array) -> pa.Array:
        tokenizer = chat_format.chat_tokenizer(sent.value)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        rows = []
        for own, mask in zip(ids, masks):
            own = own.as_py()
            formatted, loss = tokenizer.decode(own, skip_special_tokens=False), chat_format.loss_text(own, mask.as_py(), tokenizer)
            turns = chat_format.read_turns(formatted)
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((len(turns), sha(said), len(loss), sha(loss), len(formatted)))
        names = [part.split()[0] for part in kind.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)], names=names)

    formatted = chat_format.format_conversations(conversations, description)
    return formatted.select("conv_id", digests("token_ids", "loss_mask").alias("d")).select("conv_id", "d.*")
