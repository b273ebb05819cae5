"""Archive sources: a parquet table of objects, or an object store / file system root.

Both answer `objects(prefixes)`, the objects under the given partition prefixes,
and `only(wanted)`, the objects with the given keys. The table source turns them
into ranges of keys that are pushed into one parquet scan, however many prefixes
or keys there are; the store source lists and reads only the named folders or files.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircask.functions.text import key_partition_prefixes
from aircask.session import materialize, run_dir
from aircask.sources.readers import archive_from_store, archive_objects_at

# Terms in the predicate of a scan.
MOST_TERMS = 500


def key_ranges(keys: DataFrame, wanted: DataFrame) -> list[tuple[str, str]]:
    """The fewest ranges (first key, last key) that hold every wanted one of `keys` and no other.

    Keys are put in order in slices, each by its own task. Only the ends of runs
    of wanted keys reach the driver, which joins runs that go on in the next slice.
    """
    flagged = keys.select("key").distinct().join(wanted.select("key", F.lit(True).alias("wanted")).distinct(), "key", "left") \
        .withColumn("wanted", F.coalesce("wanted", F.lit(False)))
    # Range bounds come from a sample, so each key's slice is fixed once by writing it.
    sliced = materialize(flagged.repartitionByRange("key").withColumn("slice", F.spark_partition_id()),
                         f"{run_dir(keys.sparkSession, 'key-ranges')}/sliced")
    order = Window.partitionBy("slice").orderBy("key")
    starts = F.col("wanted") & ~F.coalesce(F.lag("wanted").over(order), F.lit(False))
    runs = sliced.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(order)) \
        .groupBy("slice", "run").agg(F.min(F.when(F.col("wanted"), F.col("key"))).alias("first"),
                                     F.max(F.when(F.col("wanted"), F.col("key"))).alias("last"), F.max("key").alias("end"))
    ranges: list[tuple[str, str]] = []
    goes_on = False
    for run in runs.orderBy("slice", "run").collect():
        if run.first is None:  # unwanted keys at the start of a slice
            goes_on = False
            continue
        if goes_on:
            ranges[-1] = (ranges[-1][0], run.last)
        else:
            ranges.append((run.first, run.last))
        goes_on = run.last == run.end
    return ranges


def _any_of(frame: DataFrame, terms: list[F.Column]) -> DataFrame:
    """The rows that meet one of the terms."""
    while len(terms) > 1:  # a balanced tree keeps the expression shallow
        terms = [terms[i] | terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
    return frame.where(terms[0] if terms else F.lit(False))


def _in_ranges(frame: DataFrame, ranges: list[tuple[str, str]]) -> DataFrame:
    return _any_of(frame, [F.col("key").between(*r) if r[0] != r[1] else F.col("key") == r[0] for r in ranges])


def _with_keys(frame: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of `frame` that have the keys in `wanted`, read in one scan.

    Few keys make exact ranges. Many are put into ranges that may hold other keys
    too, and a join takes those out.
    """
    wanted = materialize(wanted.select("key").distinct(), f"{run_dir(frame.sparkSession, 'wanted-keys')}/keys")
    if wanted.count() <= MOST_TERMS:
        return _in_ranges(frame, key_ranges(frame, wanted))
    ends = wanted.repartitionByRange(100, "key").groupBy(F.spark_partition_id().alias("slice")) \
        .agg(F.min("key").alias("first"), F.max("key").alias("last"))
    return _in_ranges(frame, [(r["first"], r["last"]) for r in ends.collect()]) \
        .join(wanted, "key", "left_semi").select(*frame.columns)


@dataclass
class ArchiveTable:
    """Objects held in a table with columns key, last_modified, size, etag, content."""

    frame: DataFrame

    def objects(self, prefixes: list[str] | None = None) -> DataFrame:
        if prefixes is None:
            return self.frame
        if len(prefixes) <= MOST_TERMS:
            return _any_of(self.frame, [F.col("key").startswith(p) for p in sorted(set(prefixes))])
        # An Arrow table becomes part of the plan, so no Python workers are started to read it.
        keys, asked = self.frame.select("key"), self.frame.sparkSession.createDataFrame(pa.table({"prefix": sorted(set(prefixes))}))
        under = keys.select("key", F.explode(key_partition_prefixes(F.col("key"))).alias("prefix")).join(asked, "prefix")
        return _with_keys(self.frame, under)

    def only(self, wanted: DataFrame) -> DataFrame:
        return _with_keys(self.frame, wanted)


@dataclass
class ArchiveStore:
    """Objects stored as files below a root folder or bucket URI."""

    spark: SparkSession
    root: str

    def objects(self, prefixes: list[str] | None = None) -> DataFrame:
        return archive_from_store(self.spark, self.root, prefixes)

    def only(self, wanted: DataFrame) -> DataFrame:
        return archive_objects_at(self.spark, self.root, [r.key for r in wanted.select("key").distinct().collect()])
