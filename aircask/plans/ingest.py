"""Manifest-driven ingest: land requested archive files in one flat folder, then replay them.

`ingest` is the whole first half of the pipeline:

    manifest -> validate -> requests -> select objects -> pick one winner per
    landing name -> fetch bytes -> decompress '.csv.gz' -> write flat folder

Next to the landing folder it writes its side tables: the checked manifest,
rejected manifest rows, the partition requests, requested partitions with no
usable object, the winners, and the landing log (one row per landing name,
landed or failed, with the error). Only metadata is shuffled; file bytes flow
from the scan to the writer inside one stage.

`replay_landing` is the second half: read the landed folder, split, clean and
parse lines, and number the records in file-name then line order.
`requested_records` parses the same files without landing them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircask.functions.gzip import decode_content, gunzip_batches
from aircask.functions.text import base_name, render_record
from aircask.operators import archive as A
from aircask.operators import manifest as M
from aircask.operators import records as R
from aircask.operators.replay import item_rows, ordered_records
from aircask.session import few_files_at_once, materialize
from aircask.sources.sinks import write_named_files


@dataclass
class IngestRun:
    """Where one ingest run wrote its outputs."""

    folder: str
    landing: str
    rejected: DataFrame
    missing: DataFrame
    log: DataFrame


@dataclass
class Selection:
    """The archive files to land: the winning object for each landing name, with its bytes still unread."""

    objects: DataFrame
    rejected: DataFrame
    missing: DataFrame


def requested_prefixes(requests: DataFrame) -> list[str]:
    """The distinct request prefixes: scan predicates for a table source, the folders to list for a store.

    The list is as long as the manifest asks for partitions, whatever the archive holds.
    """
    return sorted(r.prefix for r in requests.select("prefix").distinct().collect())


def land(objects: DataFrame, landing: str) -> DataFrame:
    """Fetch, decompress and write each object; returns the landing log rows.

    Names ending in '.csv.gz' are decompressed (all members); other names land
    byte for byte. An object that fails to decompress is not written. Each file is
    decompressed by the task that writes it.
    """
    fetched = A.fetch(objects).withColumn("gzipped", base_name(F.col("key")).endswith(".csv.gz"))
    status = write_named_files(fetched.drop("length"), landing, keep=["key"], unpack=gunzip_batches)
    return status.select(
        "file_name",
        "key",
        F.when(F.col("error").isNull(), F.col("n_bytes")).alias("n_bytes"),
        F.when(F.col("error").isNull(), F.lit("landed"))
        .otherwise(F.lit("failed")).alias("status"),
        "error",
    )


def choose_files(spark: SparkSession, manifest: DataFrame, archive, folder: str) -> Selection:
    """Find the archive file for each landing name that the manifest leads to; no content is read.

    `archive` is an ArchiveTable or ArchiveStore. Rejected manifest rows and
    requested partitions without a usable object are written below `folder`.
    """
    validated = materialize(M.validate_manifest(manifest), f"{folder}/manifest_checked")
    rejected = materialize(validated.where(~F.col("valid")).select("row_no", "location_id", "reason"),
                           f"{folder}/rejected")
    requests = materialize(M.partition_requests(validated), f"{folder}/requests")
    objects = archive.objects(requested_prefixes(requests))
    missing = materialize(A.missing_partitions(objects, requests), f"{folder}/missing")
    return Selection(winning_objects(objects, requests, folder), rejected, missing)


def winning_objects(objects: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """The one of `objects` that each landing name keeps.

    Its few losers are taken out by their keys. They are written first, so that
    Spark knows how few they are and leaves file bytes where they are read.
    """
    selected = A.select_objects(objects, requests)
    winners = materialize(A.landing_winners(selected), f"{folder}/winners")
    losers = materialize(A.landing_losers(selected, winners), f"{folder}/losers")
    return A.usable(objects).join(losers, "key", "left_anti")


def ingest(spark: SparkSession, manifest: DataFrame, archive, folder: str,
           landing: str | None = None) -> IngestRun:
    """Land every archive file the manifest asks for into `landing` (default `<folder>/landing`).

    Files land by name: a name already in the landing folder is replaced only
    when its new winner lands. Returns the run's tables.
    """
    chosen = choose_files(spark, manifest, archive, folder)
    landing = landing or f"{folder}/landing"
    with few_files_at_once(spark):
        log = materialize(land(chosen.objects, landing), f"{folder}/landing_log")
    return IngestRun(folder, landing, chosen.rejected, chosen.missing, log)


def requested_texts(spark: SparkSession, manifest: DataFrame, archive, folder: str) -> DataFrame:
    """(file_name, key, decoded, text, error) of each archive file that the manifest asks for, under its landing name."""
    chosen = choose_files(spark, manifest, archive, folder)
    fetched = A.fetch(chosen.objects).withColumn("gzipped", F.col("key").endswith(".csv.gz"))
    return decode_content(fetched, gzipped="gzipped", keep=["file_name", "key"]).withColumnRenamed("ok", "decoded")


def requested_records(spark: SparkSession, manifest: DataFrame, archive, folder: str) -> DataFrame:
    """The records of the archive files that the manifest asks for, as `item_rows`, without landing the files.

    They are under the files' landing names. The table has one row per record, however large a file is.
    Files that don't decompress, or aren't UTF-8, are also listed in `<folder>/undecodable`.
    """
    parsed = R.with_records(requested_texts(spark, manifest, archive, folder))
    with few_files_at_once(spark):
        records = materialize(item_rows(parsed, "valid", "file_name", "key", "decoded", "error"), f"{folder}/records")
    records.where(~F.col("decoded")).select("file_name", "key", "error").write.parquet(f"{folder}/undecodable")
    return records


def replay_landing(spark: SparkSession, run: IngestRun) -> DataFrame:
    """Records of the landed files in replay order: seq, file_name, line_no, payload.

    Landed files are read back from the flat folder. Files that are not valid
    UTF-8 (such as a '.txt.gz' landed still compressed) give no records and
    are written to `<folder>/undecodable`.
    """
    landed = run.log.where(F.col("status") == "landed")
    if landed.isEmpty():
        return spark.createDataFrame([], "seq bigint, file_name string, line_no bigint, payload string")
    files = spark.read.format("binaryFile").load(run.landing).select(
        F.concat(F.lit("pending/"), base_name(F.col("path"))).alias("path"),
        F.col("modificationTime").alias("modified"),
        "length",
        "content",
    )
    decoded = R.decode_files(files)
    decoded.where(~F.col("decoded")).select("file_name", "length").write.parquet(f"{run.folder}/undecodable")
    parsed = R.with_records(decoded.where("decoded"))
    ordered = ordered_records(parsed, f"{run.folder}/replay_files")
    return ordered.select("seq", "file_name", "line_no", render_record(F.col("fields")).alias("payload"))
