"""Keep a landing folder up to date from the log of earlier runs, fetching only what is needed.

The log has one row per run and file: run_id, file_name, key, last_modified,
etag, status, error, logged_at. Each run adds its own rows, under a new run_id,
in `<folder>/log`. A file that fails leaves the one landed earlier in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircask.functions.text import base_name, landing_file_name
from aircask.plans.ingest import choose_files, land
from aircask.session import materialize, run_dir
from aircask.sources.archive import ArchiveTable
from aircask.sources.readers import read_table


def _last_logged(log: DataFrame) -> DataFrame:
    """Per file name: its row of the last run, and whether any run landed it."""
    return log.groupBy("file_name").agg(
        F.max_by(F.struct("key", "last_modified", "etag", "status"), "run_id").alias("last"),
        F.bool_or(F.col("status") == "landed").alias("landed_before"))


def _land(archive, wanted: DataFrame, log: DataFrame, folder: str, landing: str) -> DataFrame:
    """Land the wanted objects (file_name, key, last_modified, etag) and write this run's log rows.

    An object that is gone or empty fails like one that doesn't decompress. No
    other object's bytes are read.
    """
    run_id = (log.agg(F.max("run_id")).first()[0] or 0) + 1
    tried = land(archive.only(wanted).where("size > 0"), landing).select("file_name", "n_bytes", "status", "error")
    tried = materialize(tried, f"{folder}/tried")
    return materialize(wanted.join(tried, "file_name", "left").select(
        F.lit(run_id).cast("bigint").alias("run_id"), "file_name", "key", "last_modified", "etag",
        F.coalesce("status", F.lit("failed")).alias("status"), "n_bytes",
        F.when(F.col("status").isNull(), "object is gone or empty").otherwise(F.col("error")).alias("error"),
        F.current_timestamp().alias("logged_at")), f"{folder}/log")


def refresh_landing(spark: SparkSession, manifest: DataFrame, archive, log: DataFrame, folder: str, landing: str) -> DataFrame:
    """Fetch the requested files that are new, changed or failed before, and say what became of each file.

    A file is up to date if its last run landed the same object, with the same
    etag, and the object isn't newer. `archive` must know its objects' etags.
    """
    chosen = choose_files(spark, manifest, archive, folder)
    now = chosen.objects.select(landing_file_name(base_name(F.col("key"))).alias("file_name"), "key", "last_modified", "etag")
    current = ((F.col("last.status") == "landed") & (F.col("last.key") == F.col("key")) & (F.col("last.etag") == F.col("etag"))
               & (F.col("last.last_modified") >= F.col("last_modified")))
    files = materialize(now.join(_last_logged(log), "file_name", "left").select(
        "file_name", "key", "last_modified", "etag", F.coalesce("landed_before", F.lit(False)).alias("landed_before"),
        F.coalesce(current, F.lit(False)).alias("current")), f"{folder}/compared")
    wanted = files.where("not current").select("file_name", "key", "last_modified", "etag")
    done = _land(archive, wanted, log, folder, landing).select("file_name", "status")
    action = (
        F.when(F.col("current"), "unchanged")
        .when(F.col("status") == "landed", F.when(F.col("landed_before"), "replaced").otherwise("added"))
        .otherwise(F.when(F.col("landed_before"), "kept").otherwise("failed"))
    )
    return files.join(done, "file_name", "left").select("file_name", "key", action.alias("action"))


def retry_failed(archive, log: DataFrame, folder: str, landing: str) -> DataFrame:
    """Land the files whose last run failed, from the object that the archive now has under the same key."""
    failed = _last_logged(log).where("last.status = 'failed'").select("file_name", "last.key", "last.last_modified", "last.etag")
    now = archive.objects().select("key", F.col("last_modified").alias("new_modified"), F.col("etag").alias("new_etag"))
    wanted = materialize(failed.join(now, "key", "left").select(
        "file_name", "key", F.coalesce("new_modified", "last_modified").alias("last_modified"),
        F.coalesce("new_etag", "etag").alias("etag")), f"{folder}/wanted")
    return _land(archive, wanted, log, folder, landing).select("file_name", "key", "n_bytes", "status")


def incremental_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Bring the landing folder up to date with manifest and archive."""
    folder = run_dir(spark, "incremental_ingest")
    return refresh_landing(spark, read_table(spark, tables, "site_manifest"), ArchiveTable(read_table(spark, tables, "archive_objects")),
                           read_table(spark, tables, "prior_landing"), folder, f"{folder}/landing")


def failed_landing_retry(spark: SparkSession, tables: str) -> DataFrame:
    """Try the files again that the last run to take them failed to land."""
    folder = run_dir(spark, "failed_landing_retry")
    return retry_failed(ArchiveTable(read_table(spark, tables, "archive_objects")), read_table(spark, tables, "prior_landing"),
                        folder, f"{folder}/landing")
