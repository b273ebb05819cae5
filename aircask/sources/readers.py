"""Readers for the manifest, the archive and the pending folder.

The archive and the pending folder each have one logical schema, whether they
come from an object store / file system (`binaryFile`) or from a parquet table
that already holds the objects:

* archive objects: key, last_modified, size, etag, content
* pending deliveries: path, modified, length, content

Content is a lazy column: jobs that only need metadata never read it, because
Catalyst prunes it from the parquet scan and `binaryFile` skips reading bytes
when `content` is not selected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MANIFEST_COLUMNS = ["country", "location_id", "start_year", "end_year"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A parquet table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed manifest CSV, binding columns by header name.

    Every field stays text exactly as written (spaces, signs, zeros, case); an
    empty or missing field is ''. row_no is the position among data lines, from
    1. The file is not splittable in multi-line mode, so its rows arrive in file
    order in one partition and a manifest-sized window numbers them.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)
        .csv(path)
    )
    present = set(raw.columns)
    cols = [
        F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) if c in present else F.lit("").alias(c)
        for c in MANIFEST_COLUMNS
    ]
    ordered = raw.select(F.monotonically_increasing_id().alias("_pos"), *cols)
    return ordered.select(
        F.row_number().over(Window.orderBy("_pos")).cast("bigint").alias("row_no"), *MANIFEST_COLUMNS
    )


def _relative(path_col: str, root: str) -> F.Column:
    """Path text after `root/`, whatever URI scheme the listing reports."""
    tail = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    pattern = "^.*?/\\Q" + tail + "\\E/"
    return F.regexp_replace(F.col(path_col), pattern, "")


def archive_from_store(spark: SparkSession, root: str, prefixes: list[str] | None = None) -> DataFrame:
    """Archive objects below `root`, at any depth, as (key, last_modified, size, etag, content).

    With `prefixes`, only those sub-folders are listed and read, the way the
    archive is fetched by partition; prefixes that do not exist give no rows.
    etag is null: a file system keeps no object checksum.
    """
    if prefixes is not None:
        return archive_objects_at(spark, root, prefixes)
    return _as_objects(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root), root)


def archive_objects_at(spark: SparkSession, root: str, places: list[str]) -> DataFrame:
    """The archive objects at these keys or below these prefixes; those that don't exist give no rows."""
    paths = _existing(spark, [f"{root.rstrip('/')}/{p}" for p in places])
    if not paths:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return _as_objects(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths), root)


def _as_objects(files: DataFrame, root: str) -> DataFrame:
    return files.select(
        _relative("path", root).alias("key"),
        F.col("modificationTime").alias("last_modified"),
        F.col("length").alias("size"),
        F.lit(None).cast("string").alias("etag"),
        "content",
    )


def pending_from_folder(spark: SparkSession, root: str) -> DataFrame:
    """Files below `root` as deliveries (path, modified, length, content).

    path is relative to `root`, e.g. 'pending/<name>' for the pending folder
    `<root>/pending`; modified is the file's modification time.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return df.select(
        _relative("path", root).alias("path"),
        F.col("modificationTime").alias("modified"),
        "length",
        "content",
    )


def _existing(spark: SparkSession, paths: list[str], threads: int = 32) -> list[str]:
    """The paths that exist, checked through the Hadoop file system from a pool of driver threads.

    The list is manifest-sized (one entry per requested partition); on an
    object store each check is a request, so they run side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def exists(p: str) -> bool:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        return bool(hpath.getFileSystem(conf).exists(hpath))

    with ThreadPoolExecutor(max_workers=threads) as pool:
        found = list(pool.map(exists, paths))
    return [p for p, ok in zip(paths, found) if ok]


ARCHIVE_SCHEMA = "key string, last_modified timestamp, size bigint, etag string, content binary"
PENDING_SCHEMA = "path string, modified timestamp, length bigint, content binary"
