"""Merge a second ingest into an existing landing folder by file name, and report the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircask.plans.ingest import ingest


def upsert_landing(spark: SparkSession, manifest: DataFrame, archive, cut: int | None, folder: str) -> DataFrame:
    """Land rows with row_no < cut, then merge rows with row_no >= cut into the same folder.

    One row per landing name in either run: file_name, key of the file kept
    (null if none) and action: added, replaced, kept, failed or unchanged. A
    failed new winner never removes a landed file, because the writer only
    writes files that decompressed.
    """
    landing = f"{folder}/landing"
    before = manifest.where(F.col("row_no") < cut) if cut is not None else manifest.limit(0)
    after = manifest.where(F.col("row_no") >= cut) if cut is not None else manifest
    old = ingest(spark, before, archive, f"{folder}/old", landing).log
    new = ingest(spark, after, archive, f"{folder}/new", landing).log
    o = old.select("file_name", F.col("key").alias("old_key"), (F.col("status") == "landed").alias("old_ok"))
    n = new.select("file_name", F.col("key").alias("new_key"), (F.col("status") == "landed").alias("new_ok"))
    both = o.join(n, "file_name", "full_outer")
    old_landed = F.coalesce("old_ok", F.lit(False))
    action = (
        F.when(F.col("new_key").isNull(), "unchanged")
        .when(F.col("new_ok") & old_landed, "replaced")
        .when(F.col("new_ok"), "added")
        .when(old_landed, "kept")
        .otherwise("failed")
    )
    key = (
        F.when(F.col("new_ok"), F.col("new_key"))
        .when(old_landed, F.col("old_key"))
    )
    return both.select("file_name", key.alias("key"), action.alias("action"))
