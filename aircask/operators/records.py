"""Line and record operators over delivered files.

A file's lines, cleaned lines and parsed records are computed as arrays on the
file's own row, and exploded only at the end. Per-file facts (line numbers,
record ranks, first record, width range) therefore never need a shuffle: each
file is one row in one task, which suits daily files of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircask.functions.text import (
    FIELD,
    QUOTED,
    base_name,
    is_hidden_name,
    is_utf8,
    n_items,
    parse_csv_line,
    render_record,
    split_lines,
    strip_line,
)
from aircask.session import materialize, run_dir


def eligible(path: F.Column, length: F.Column) -> F.Column:
    """A delivery the replay reads: 'pending/<name>' at top level, not 'processed', not hidden, not empty."""
    name = base_name(path)
    return (
        path.rlike(r"\Apending/[^/]+\z")
        & (name != "processed")
        & ~is_hidden_name(name)
        & (length > 0)
    )


def file_filter(deliveries: DataFrame) -> DataFrame:
    """Every delivery with its file name and whether the replay reads it."""
    return deliveries.select(
        "path", "modified", base_name(F.col("path")).alias("file_name"),
        eligible(F.col("path"), F.col("length")).alias("eligible"),
    )


def snapshot(deliveries: DataFrame) -> DataFrame:
    """The folder as a replay sees it: per path its latest delivery, kept if eligible.

    Superseded deliveries are found on metadata alone and taken out. Their list
    is written first, so that Spark knows how short it is and leaves file bytes
    where they are read.
    """
    meta = deliveries.select("path", "modified")
    again = meta.groupBy("path").agg(F.max("modified").alias("last"), F.count("*").alias("n")).where("n > 1")
    superseded = materialize(meta.join(again, "path").where("modified < last").select("path", "modified").distinct(),
                             f"{run_dir(deliveries.sparkSession, 'snapshot')}/superseded")
    return deliveries.where(eligible(F.col("path"), F.col("length"))).join(
        superseded, ["path", "modified"], "left_anti")


def decode_files(deliveries: DataFrame) -> DataFrame:
    """One row per delivery: path, file_name, modified, decoded and the text (null if not UTF-8)."""
    decoded = is_utf8(F.col("content"))
    return deliveries.select(
        "path", base_name(F.col("path")).alias("file_name"), "modified", "length",
        decoded.alias("decoded"),
        F.when(decoded, F.col("content").cast("string")).alias("text"),
    )


def with_records(files: DataFrame) -> DataFrame:
    """Add per-file arrays: physical lines, cleaned non-empty lines and parsed records.

    lines: array<string>; kept: array<struct<line_no, line>>; records:
    array<struct<line_no, fields>>; valid: records with at least one field.
    Arrays are null for files that did not decode.
    """
    lines = F.when(F.col("decoded"), split_lines(F.col("text")))
    numbered = F.transform(lines, lambda ln, i: F.struct((i + 1).cast("bigint").alias("line_no"),
                                                         strip_line(ln).alias("line")))
    return (
        files.withColumn("lines", lines)
        .withColumn("kept", F.filter(numbered, lambda x: x["line"] != ""))
        .withColumn("records", F.transform("kept", lambda x: F.struct(
            x["line_no"].alias("line_no"), parse_csv_line(x["line"]).alias("fields"))))
        .withColumn("valid", F.filter("records", lambda r: F.size(r["fields"]) >= 1))
        .drop("text")
    )


def parsed_lines(files: DataFrame, *keep: str) -> DataFrame:
    """The records of decoded files as rows: the columns `keep`, line_no and fields.

    They are those of `with_records`, but each line is parsed on its own row, so no file's
    records are ever held together. A file that has no lines, or did not decode, has one
    row, whose line_no and fields are null.
    """
    lines = F.when(F.col("decoded"), split_lines(F.col("text")))
    return files.select(*keep, F.posexplode_outer(lines).alias("pos", "line")) \
        .withColumn("line", strip_line(F.col("line"))).where("line is null or line != ''") \
        .select(*keep, (F.col("pos") + 1).cast("bigint").alias("line_no"), parse_csv_line(F.col("line")).alias("fields"))


def line_rows(files: DataFrame) -> DataFrame:
    """Physical lines: file_name, line_no from 1, line (empty lines included)."""
    return files.select("file_name", F.posexplode_outer("lines").alias("pos", "line")).where(
        F.col("pos").isNotNull()).select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def clean_rows(files: DataFrame) -> DataFrame:
    """Stripped, non-empty lines with their physical line numbers."""
    return files.select("file_name", F.explode_outer("kept").alias("k")).where(F.col("k").isNotNull()).select(
        "file_name", "k.line_no", "k.line")


def record_rows(files: DataFrame, column: str = "records") -> DataFrame:
    """Parsed records: file_name, line_no, fields."""
    return files.select("file_name", F.explode_outer(column).alias("r")).where(F.col("r").isNotNull()).select(
        "file_name", "r.line_no", "r.fields")


def validate_records(files: DataFrame) -> DataFrame:
    """Every parsed record with its field count and whether it has at least one field."""
    return record_rows(files).select(
        "file_name", "line_no", F.size("fields").cast("int").alias("n_fields"),
        (F.size("fields") >= 1).alias("valid"))


def format_rows(files: DataFrame) -> DataFrame:
    """Every parsed record rendered as a list-literal payload."""
    return record_rows(files).select("file_name", "line_no", render_record(F.col("fields")).alias("payload"))


def width_profile(files: DataFrame) -> DataFrame:
    """Records per (file_name, n_fields).

    Counted inside each file's row first, so the aggregation sees one row per
    (file, width) rather than per record.
    """
    widths = files.select(
        "file_name", F.explode_outer(F.transform("valid", lambda r: F.size(r["fields"]))).alias("w")
    ).where(F.col("w").isNotNull())
    return widths.groupBy("file_name", F.col("w").cast("int").alias("n_fields")).agg(
        F.count("*").alias("n_records"))


def repeated_headers(files: DataFrame) -> DataFrame:
    """Records equal to their file's first record, after it, with the first record's line number."""
    first = F.element_at("records", 1)
    repeats = F.filter("records", lambda r: (r["line_no"] > first["line_no"]) & (r["fields"] == first["fields"]))
    return files.select(
        "file_name", first["line_no"].alias("first_line_no"), F.explode_outer(repeats).alias("r")
    ).where(F.col("r").isNotNull()).select("file_name", F.col("r.line_no").alias("line_no"), "first_line_no")


def duplicate_records(files: DataFrame) -> DataFrame:
    """Records that occur two or more times in one file: how often and where first.

    Duplicates are found inside each file's row: the records are sorted by
    content, and runs of equal neighbours are counted. No record is shuffled.
    """
    pairs = F.array_sort(F.transform("records", lambda r: F.struct(r["fields"].alias("f"), r["line_no"].alias("l"))))
    n = F.size(F.col("sorted"))
    starts = F.filter(
        F.transform(F.col("sorted"), lambda x, i: F.when(i == 0, i).when(
            F.try_element_at(F.col("sorted"), F.greatest(i, F.lit(1)))["f"] != x["f"], i)),
        lambda i: i.isNotNull(),
    )
    runs = F.transform(
        F.col("starts"),
        lambda s, j: F.struct(
            F.try_element_at(F.col("sorted"), s + 1)["f"].alias("fields"),
            (F.coalesce(F.try_element_at(F.col("starts"), j + 2), n) - s).cast("bigint").alias("n"),
            F.try_element_at(F.col("sorted"), s + 1)["l"].alias("first_line_no"),
        ),
    )
    return (
        files.select("file_name", pairs.alias("sorted"))
        .withColumn("starts", starts)
        .select("file_name", F.explode_outer(F.filter(runs, lambda r: r["n"] >= 2)).alias("d"))
        .where(F.col("d").isNotNull())
        .select("file_name", "d.fields", "d.n", "d.first_line_no")
    )


def file_counts(files: DataFrame) -> DataFrame:
    """Per file: decoded, physical lines, kept records and their width range."""
    widths = F.transform("records", lambda r: F.size(r["fields"]))
    return files.select(
        "file_name",
        "decoded",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("kept").cast("bigint").alias("n_records"),
        F.array_min(widths).cast("int").alias("min_fields"),
        F.array_max(widths).cast("int").alias("max_fields"),
    ).select(
        "file_name", "decoded",
        F.when(F.col("decoded"), F.col("n_lines")).alias("n_lines"),
        F.when(F.col("decoded"), F.col("n_records")).alias("n_records"),
        "min_fields", "max_fields",
    )


def _token_kinds(token: F.Column) -> F.Column:
    quoted = token.startswith('"')
    unclosed = quoted & token.rlike(r'\A"(?:[^"]++|"")*+\z')
    after = quoted & ~unclosed & (F.regexp_extract(token, QUOTED, 2) != "")
    stray = ~quoted & token.contains('"')
    return F.array(
        F.when(unclosed, F.lit("unclosed_quote")),
        F.when(after, F.lit("text_after_quote")),
        F.when(stray, F.lit("stray_quote")),
    )


def malformed_lines(files: DataFrame) -> DataFrame:
    """(file_name, line_no, kind) for cleaned lines with broken quoting."""
    cleaned = clean_rows(files).where(F.col("line").contains('"'))
    tokens = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(FIELD), 1)
    kinds = F.array_distinct(F.filter(F.flatten(F.transform(tokens, _token_kinds)), lambda k: k.isNotNull()))
    return cleaned.select("file_name", "line_no", F.explode_outer(kinds).alias("kind")).where(
        F.col("kind").isNotNull())


def location_of(file_name: F.Column) -> F.Column:
    """The location named in 'location-<id>-...', or null."""
    m = F.regexp_extract(file_name, r"\Alocation-([^-]*)-", 0)
    return F.when(m != "", F.regexp_extract(file_name, r"\Alocation-([^-]*)-", 1))


def location_counts(files: DataFrame) -> DataFrame:
    """Replayed files and records per location, from one row per file."""
    per_file = files.select(location_of(F.col("file_name")).alias("location_id"),
                            n_items(F.col("valid")).alias("n"))
    # Files without records are left out after counting: a filter before it would parse each file once more.
    return per_file.groupBy("location_id").agg(
        F.count_if(F.col("n") > 0).alias("n_files"), F.sum("n").cast("bigint").alias("n_records")).where("n_files > 0")
