"""Replay order: number records by file name (code point order), then line number.

The sequence number is built in two levels so that no record-level window
ever runs: a distributed running total over one row per file gives each file
its offset, and a record's position inside its file (known since the file was
parsed) is added to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircask.session import materialize


def file_offsets(counts: DataFrame, work_path: str, name: str = "file_name", n: str = "n",
                 slices: int | None = None) -> DataFrame:
    """Per file, the number of items in all files whose name sorts before it.

    A distributed prefix sum: the per-file counts are range-partitioned by name
    into slices, each slice's total is offset by the totals of the slices before
    it (a frame of one row per slice), and a running sum inside each slice adds
    the rest. No task ever holds more than one slice of the file list.
    """
    spark = counts.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, so each file's slice is fixed once by writing it.
    sliced = materialize(counts.repartitionByRange(slices, name).withColumn("slice", F.spark_partition_id()),
                         work_path)
    totals = sliced.groupBy("slice").agg(F.sum(n).alias("total"))
    before_slice = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_base = totals.select("slice", F.coalesce(F.sum("total").over(before_slice), F.lit(0)).alias("base"))
    within = Window.partitionBy("slice").orderBy(name).rowsBetween(Window.unboundedPreceding, -1)
    return sliced.join(F.broadcast(slice_base), "slice").select(
        name, (F.col("base") + F.coalesce(F.sum(n).over(within), F.lit(0))).cast("bigint").alias("offset"))


def item_rows(files: DataFrame, items: str, *keep: str) -> DataFrame:
    """One row per item of each file's array: the columns `keep`, pos (from 0) and item.

    A file without items has one row, whose pos is null. Written like this, readers
    hold a batch of items and not one of whole files.
    """
    return files.select(*keep, F.posexplode_outer(items).alias("pos", "item"))


def number_items(files: DataFrame, items: str, work_path: str, name: str = "file_name",
                 stored: bool = False, counts: DataFrame | None = None) -> DataFrame:
    """Explode `items` (an array per file row) with a gapless seq in (name, position) order.

    The items are first written under `work_path` as parquet, so they are counted
    per file from a narrow column and the upstream work (decoding, parsing) is
    not repeated for the second pass. `stored` says that `files` is already such a
    written table, made by `item_rows`. Its items needn't be counted if `counts` has
    each name once, with their number `n`.
    """
    base = files if stored else materialize(item_rows(files, items, name), f"{work_path}/items")
    counts = counts or base.groupBy(name).agg(F.count("pos").alias("n"))
    offsets = materialize(file_offsets(counts, f"{work_path}/counts", name), f"{work_path}/offsets")
    return base.where(F.col("pos").isNotNull()).join(offsets, name, "inner").select(
        (F.col("offset") + F.col("pos") + 1).alias("seq"), name, "item")


def ordered_records(files: DataFrame, work_path: str, stored: bool = False, content: str = "fields",
                    counts: DataFrame | None = None) -> DataFrame:
    """Valid records in replay order: seq, file_name, line_no and their `content`, which is fields unless stored otherwise.

    `stored` and `counts` are those of `number_items`.
    """
    numbered = number_items(files, "valid", work_path, stored=stored, counts=counts)
    return numbered.select("seq", "file_name", F.col("item.line_no").alias("line_no"),
                           F.col(f"item.{content}").alias(content))
