"""Incremental landing of delivered files with Structured Streaming.

A file stream over the delivery folder picks up each new file once; the
checkpoint records which files were taken, so a restart resumes where it
stopped and a run with no new files adds nothing. The file source never
splits a file across micro-batches, so each batch holds whole files and can
accept or reject each one. Every batch writes its rows into folders named by
its batch id with overwrite, so a batch replayed after a failure replaces its
own earlier output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.sources import delivered
from loanstar.sources.layouts import KINDS
from loanstar.sources.tables import table_path

BATCH_COLUMN = "landing_batch"


def delivered_line_stream(spark: SparkSession, folder: str, files_per_batch: int = None) -> DataFrame:
    """Streaming (file_name, line) rows of the text files arriving in `folder`."""
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"),
        delivered.strip_carriage_return(F.col("value")).alias("line"),
    )


def _land_batch(target: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        try:
            verdicts = delivered.validate_lines(lines)
            rows = delivered.landed_rows(lines, verdicts).persist()
            rows.write.mode("overwrite").parquet(f"{target}/landed/{BATCH_COLUMN}={batch_id}")
            for kind in KINDS:
                delivered.as_raw_table(rows, kind).write.mode("overwrite").parquet(
                    f"{table_path(target, kind + '_records')}/{BATCH_COLUMN}={batch_id}"
                )
            verdicts.withColumn("landed_at", F.current_timestamp()).write.mode("overwrite").parquet(
                f"{table_path(target, 'landing_outcomes')}/{BATCH_COLUMN}={batch_id}"
            )
            rows.unpersist()
        finally:
            lines.unpersist()

    return land


def run_landing_stream(spark: SparkSession, watched: str, target: str, checkpoint: str, files_per_batch: int = None) -> None:
    """Land every file that arrived in `watched` since the last run, then stop."""
    query = (
        delivered_line_stream(spark, watched, files_per_batch)
        .writeStream.foreachBatch(_land_batch(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landed_rows_of(spark: SparkSession, target: str) -> DataFrame:
    """All rows landed by the stream so far, in the landing output layout."""
    return spark.read.parquet(f"{target}/landed").select(*delivered.LANDED_COLUMNS)
