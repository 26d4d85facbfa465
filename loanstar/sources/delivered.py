"""Delivered files: validate and land headerless pipe-delimited loan files.

A delivered file is accepted only if every non-blank line splits on '|'
into exactly 32 fields; otherwise the whole file is rejected and lands no
row. There is no quote character, so '"' is ordinary text. Lines are read
with '\\n' as the only separator and one trailing carriage return is removed,
so files with Windows line endings land the same values.

Validation is a per-file aggregate that combines map-side; landing keeps
the lines of accepted files with a semi-join on file name. No step gathers a
file's lines into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.sources.layouts import DELIMITER, FIELD_COUNT, KINDS, LOAN_ID_POSITION
from loanstar.sources.tables import OUTCOMES, append_run, next_run, read_if_stored, table_path

LANDED_COLUMNS = ("file_name", "file_kind", "loan_sequence_number", "fields")


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def file_kind(file_name: Column) -> Column:
    """'orig' or 'svcg' from the file name prefix; NULL for any other name."""
    return F.when(file_name.startswith("orig_"), F.lit("orig")).when(file_name.startswith("svcg_"), F.lit("svcg"))


def file_vintage(file_name: Column) -> Column:
    """The vintage year named in a delivered file name (orig_2021Q1_..., svcg_2021_...)."""
    return F.regexp_extract(file_name, r"^(orig|svcg)_([0-9]{4})", 2).try_cast("int")


def split_fields(line: Column) -> Column:
    """All fields of a line, trailing empty fields included."""
    return F.split(line, "\\" + DELIMITER, -1)


def read_delivered_lines(spark: SparkSession, paths, name_pattern: str = "*") -> DataFrame:
    """Lines of delivered text files as (file_name, line), one trailing carriage return stripped."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.option("lineSep", "\n").option("pathGlobFilter", name_pattern).text(paths).select(
        F.col("_metadata.file_name").alias("file_name"),
        strip_carriage_return(F.col("value")).alias("line"),
    )


def read_delimited(spark: SparkSession, paths, kind: str) -> DataFrame:
    """Read delivered files of one kind with its fixed 32-field all-text layout.

    Pipe-separated, no header, no quote character, an empty field is NULL
    and values keep their spaces and inner carriage returns. Blank lines are
    skipped, and fields missing from a line are NULL. Plain and gzip files are
    read alike. `paths` may name folders holding both kinds; only files whose
    names start with the kind's prefix are read. Adds file_name.
    """
    lines = read_delivered_lines(spark, paths, f"{kind}_*").where(F.col("line") != F.lit(""))
    fields = F.transform(split_fields(F.col("line")), lambda v: F.when(v != F.lit(""), v))
    return lines.select("file_name", fields.alias("fields")).select(
        *[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(KINDS[kind])], "file_name"
    )


def line_checks(lines: DataFrame) -> DataFrame:
    """Add `blank` and `bad` (non-blank with a field count other than 32) to (file_name, line)."""
    blank = F.col("line") == F.lit("")
    return lines.withColumn("blank", blank).withColumn(
        "bad", ~F.col("blank") & (F.size(split_fields(F.col("line"))) != FIELD_COUNT)
    )


def validate_lines(lines: DataFrame, manifest: DataFrame = None) -> DataFrame:
    """Per-file verdict from (file_name, line) rows.

    Columns: file_name, lines, blank_lines, bad_lines, expected_rows (from the
    manifest, NULL when absent), accepted (no bad line) and count_matches
    (stated rows equal lines; NULL without a stated count).
    """
    per_file = (
        line_checks(lines)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("blank").alias("blank_lines"),
            F.count_if("bad").alias("bad_lines"),
        )
    )
    if manifest is None:
        per_file = per_file.withColumn("expected_rows", F.lit(None).cast("bigint"))
    else:
        per_file = per_file.join(manifest.select("file_name", "expected_rows"), "file_name", "left")
    return per_file.select(
        "file_name",
        "lines",
        "blank_lines",
        "bad_lines",
        F.col("expected_rows").cast("bigint").alias("expected_rows"),
        (F.col("bad_lines") == 0).alias("accepted"),
        (F.col("expected_rows") == F.col("lines")).alias("count_matches"),
    )


def landed_rows(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Non-blank lines of accepted files as (file_name, file_kind, loan_sequence_number, fields)."""
    accepted = verdicts.where(F.col("accepted")).select("file_name")
    kind = file_kind(F.col("file_name"))
    fields = F.transform(split_fields(F.col("line")), lambda v: F.when(v != F.lit(""), v))
    loan = F.when(kind == "orig", fields[LOAN_ID_POSITION["orig"]]).when(
        kind == "svcg", fields[LOAN_ID_POSITION["svcg"]]
    )
    return (
        lines.join(accepted, "file_name", "left_semi")
        .where(F.col("line") != F.lit(""))
        .select("file_name", kind.alias("file_kind"), loan.alias("loan_sequence_number"), fields.alias("fields"))
    )


def as_raw_table(landed: DataFrame, kind: str, vintage: Column = None) -> DataFrame:
    """Rows of one kind in its raw table layout: 32 named text fields plus file tags.

    The vintage is the one in the file name unless `vintage` gives it.

    Accepts landed rows (with file_kind and a `fields` array) or rows read
    with the kind's fixed schema (32 named columns).
    """
    names = KINDS[kind]
    vintage = file_vintage(F.col("file_name")) if vintage is None else vintage
    if "fields" in landed.columns:
        landed = landed.where(F.col("file_kind") == F.lit(kind))
        values = [F.col("fields")[i].alias(name) for i, name in enumerate(names)]
    else:
        values = [F.col(name) for name in names]
    return landed.select(
        *values,
        F.col("file_name"),
        vintage.cast("int").alias("file_vintage"),
        F.current_timestamp().alias("loaded_at"),
    )


@dataclass
class Landing:
    """Outcome of one landing run: the rows landed and each file's verdict."""

    rows: DataFrame
    outcomes: DataFrame


def outcomes_of(spark: SparkSession, target: str) -> DataFrame | None:
    """The recorded outcome of every file landed under `target`; None before the first landing."""
    return read_if_stored(spark, table_path(target, OUTCOMES))


def land_files(spark: SparkSession, paths, target: str, manifest: DataFrame = None) -> Landing:
    """Validate delivered files not landed before, and append the accepted ones to the raw tables.

    Appends to `<target>/orig_records.parquet` and `<target>/svcg_records.parquet`
    (the raw layouts with file_name, file_vintage and loaded_at), where the
    staging jobs read, and records each file's outcome in
    `<target>/landing_outcomes.parquet`. Files with a recorded outcome are
    skipped, so a delivery folder can be landed again as it fills. A rejected
    file adds no row to either raw table.

    A run is numbered by the runs recorded before it and is recorded last. If it
    fails, the next one has the same number and replaces what it left. Two runs
    into one target must not overlap. Vintages come from the manifest if there is one
    (NULL for an unlisted file), else from the file names. Returns the rows and outcomes of this run.
    """
    lines = read_delivered_lines(spark, paths)
    recorded = outcomes_of(spark, target)
    run = next_run(recorded)
    if recorded is not None:
        lines = lines.join(recorded.select("file_name").distinct(), "file_name", "left_anti")
    verdicts = validate_lines(lines, manifest).persist()
    try:
        accepted, vintage = verdicts.where(F.col("accepted")).select("file_name"), None
        if manifest is not None:
            listed = manifest.select("file_name", F.col("vintage").alias("listed_vintage"))
            accepted, vintage = accepted.join(listed, "file_name", "left"), F.col("listed_vintage")
        parts = []
        for kind, fields in KINDS.items():
            records = read_delimited(spark, paths, kind).join(accepted, "file_name")
            written = append_run(as_raw_table(records, kind, vintage), table_path(target, f"{kind}_records"), run)
            parts.append(
                written.select(
                    "file_name",
                    F.lit(kind).alias("file_kind"),
                    F.col("loan_sequence_number"),
                    F.array(*[F.col(f) for f in fields]).alias("fields"),
                )
            )
        stamped = verdicts.withColumn("landed_at", F.current_timestamp())
        outcomes = append_run(stamped, table_path(target, OUTCOMES), run)
    finally:
        verdicts.unpersist()
    return Landing(rows=parts[0].unionByName(parts[1]), outcomes=outcomes.drop("landed_at"))
