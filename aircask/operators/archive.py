"""Archive operators: list objects, match them to partition requests, pick landing winners.

Every step here works on object metadata (key, size, times); content is only
touched by `fetch` and `decode_objects`, and only for selected objects.
Matching a key to a request is an equi-join on the key's partition prefixes,
which is exactly "the key starts with the request prefix" for prefixes of
the form records/csv.gz/locationid=<id>/year=<y>/. Spark broadcasts the smaller
side where its own size estimates allow that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircask.functions.gzip import decode_content
from aircask.functions.text import (
    base_name,
    is_hidden_name,
    key_partition_prefixes,
    landing_file_name,
    partition_prefix,
)
# Metadata columns of an archive object (everything but its bytes).
META = ["key", "last_modified", "size"]


def list_objects(objects: DataFrame) -> DataFrame:
    """Every object with its base name, partition location and year, without reading content."""
    key = F.col("key")
    in_records = key.startswith("records/csv.gz/locationid=")
    year_text = F.regexp_extract(key, r"/year=([^/]*)", 1)
    return objects.select(
        "key",
        base_name(key).alias("file_name"),
        F.when(in_records, F.regexp_extract(key, r"^records/csv\.gz/locationid=([^/]*)", 1)).alias("location_id"),
        F.when(in_records & year_text.rlike(r"^[0-9]+$"), year_text.try_cast("int")).alias("year"),
        "size",
        "last_modified",
    )


def usable(objects: DataFrame) -> DataFrame:
    """Objects the ingest would land: more than zero bytes and a base name not hidden."""
    return objects.where((F.col("size") > 0) & ~is_hidden_name(base_name(F.col("key"))))


def select_objects(objects: DataFrame, requests: DataFrame) -> DataFrame:
    """Objects under a requested prefix, at any depth, tagged with that request."""
    meta = objects.select(*META, F.explode(key_partition_prefixes(F.col("key"))).alias("prefix"))
    reqs = requests.select("prefix", "location_id", "year", "row_no")
    return meta.join(reqs, "prefix", "inner").select("key", "location_id", "year", "row_no", "size", "last_modified")


def missing_partitions(objects: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests whose prefix holds no usable object."""
    found = usable(objects).select(F.explode(key_partition_prefixes(F.col("key"))).alias("prefix")).distinct()
    return requests.join(found, "prefix", "left_anti").select("location_id", "year", "prefix", "row_no")


def landing_names(objects: DataFrame, folder: str = "landing") -> DataFrame:
    """Base name, landing file name and landing path of every object."""
    name = base_name(F.col("key"))
    file_name = landing_file_name(name)
    return objects.select(
        "key",
        name.alias("base_name"),
        file_name.alias("file_name"),
        F.concat(F.lit(folder + "/"), file_name).alias("path"),
    )


def landing_winners(selected: DataFrame) -> DataFrame:
    """One selected usable object per landing name: highest row_no, then year, then key.

    The shuffle is on landing name over metadata only; each group holds the few
    objects that share one base name.
    """
    named = usable(selected).withColumn("file_name", landing_file_name(base_name(F.col("key"))))
    return named.groupBy("file_name").agg(
        F.max_by("key", F.struct("row_no", "year", "key")).alias("key"),
        F.count("*").alias("n_candidates"),
    )


def landing_losers(selected: DataFrame, winners: DataFrame) -> DataFrame:
    """The keys of selected usable objects that another object replaces under its landing name."""
    shared = winners.where("n_candidates > 1").select("file_name", F.col("key").alias("winner"))
    named = usable(selected).select("key", landing_file_name(base_name(F.col("key"))).alias("file_name"))
    return named.join(shared, "file_name").where("key != winner").select("key").distinct()


def fetch(objects: DataFrame) -> DataFrame:
    """The bytes of each object, unchanged, under its landing name: file_name, key, length, content."""
    return objects.select(landing_file_name(base_name(F.col("key"))).alias("file_name"), "key",
                          F.length("content").cast("bigint").alias("length"), "content")


def decode_objects(objects: DataFrame, keep: list[str] | None = None, with_text: bool = True) -> DataFrame:
    """Decompress every non-empty '.csv.gz' object; one bad object never affects another.

    Returns key (and the `keep` columns), ok, n_bytes, text (unless
    `with_text` is false), error and bad_offset (first invalid UTF-8 byte).
    """
    keep = ["key"] + [c for c in (keep or []) if c != "key"]
    gz = objects.where(F.col("key").endswith(".csv.gz") & (F.col("size") > 0))
    return decode_content(gz.select(*keep, "content", F.lit(True).alias("_gz")), gzipped="_gz", keep=keep,
                          with_text=with_text)


def integrity_verdicts(objects: DataFrame) -> DataFrame:
    """The first fault that keeps each object out of the replay, or 'ok'.

    Metadata faults are decided from key and size alone; only the remaining
    objects have their content read and decompressed.
    """
    name = base_name(F.col("key"))
    early_verdict = (
        F.when(F.col("size") == 0, "empty")
        .when(is_hidden_name(name), "hidden")
        .when(~name.endswith(".csv.gz"), "not_csv_gz")
    )
    early = objects.select("key", early_verdict.alias("verdict")).where(F.col("verdict").isNotNull()).select(
        "key", "verdict", F.lit(None).cast("bigint").alias("n_bytes"))
    candidates = objects.where((F.col("size") > 0) & ~is_hidden_name(name) & name.endswith(".csv.gz"))
    decoded = decode_content(candidates.select("key", "content", F.lit(True).alias("_gz")),
                             gzipped="_gz", keep=["key"], with_text=False)
    late = decoded.select(
        "key",
        F.when(F.col("ok"), "ok").when(F.col("bad_offset").isNotNull(), "bad_text").otherwise("bad_gzip")
        .alias("verdict"),
        F.when(F.col("ok") | F.col("bad_offset").isNotNull(), F.col("n_bytes")).alias("n_bytes"),
    )
    return early.unionByName(late)


def partition_inventory(objects: DataFrame) -> DataFrame:
    """Objects, usable data files, bytes and write-time span per (location_id, year).

    Counts and sums combine map-side, so a partition holding a large share of
    the archive does not load a single reducer.
    """
    listed = list_objects(objects).where(F.col("location_id").isNotNull() & F.col("year").isNotNull())
    name = F.col("file_name")
    data_file = name.endswith(".csv.gz") & ~is_hidden_name(name) & (F.col("size") > 0)
    return listed.groupBy("location_id", "year").agg(
        F.count("*").alias("n_objects"),
        F.count(F.when(data_file, 1)).alias("n_data_files"),
        F.sum("size").alias("total_bytes"),
        F.min("last_modified").alias("first_modified"),
        F.max("last_modified").alias("last_modified"),
    )


def basename_conflicts(objects: DataFrame) -> DataFrame:
    """Landing names that two or more objects would write, with all their keys.

    Names are counted first (combined map-side); keys are collected only for
    the names that are shared, so the unique names, nearly all of them, never
    ship their keys through the shuffle.
    """
    named = landing_names(objects).select("file_name", "key")
    shared = named.groupBy("file_name").agg(F.count("*").alias("n_keys")).where(F.col("n_keys") >= 2)
    return (
        named.join(shared, "file_name", "inner")
        .groupBy("file_name")
        .agg(F.first("n_keys").alias("n_keys"), F.sort_array(F.collect_list("key")).alias("keys"))
    )


# A dated file name: 'location-', a location without '-', '-', then eight digits of a day.
DATED_NAME = r"^location-([^-]*)-([0-9]{8})"


def dated_files(df: DataFrame, path: str) -> DataFrame:
    """Add location_id and data_date from names like location-<id>-<yyyymmdd>...; undated rows are dropped.

    Only real calendar days count: the parsed day must print back as the same digits.
    """
    name = base_name(F.col(path))
    digits = F.regexp_extract(name, DATED_NAME, 2)
    day = F.to_date(F.try_to_timestamp(digits, F.lit("yyyyMMdd")))
    return (
        df.withColumn("location_id", F.regexp_extract(name, DATED_NAME, 1))
        .withColumn("data_date", F.when(digits != "", day))
        .where(F.col("data_date").isNotNull() & (F.date_format("data_date", "yyyyMMdd") == digits))
    )


def late_by_name(df: DataFrame, path: str, written: str, min_lag_days: int = 7) -> DataFrame:
    """Dated files written more than `min_lag_days` after the end of their data day, with the lag in hours."""
    day_end_micros = (F.unix_date("data_date").cast("bigint") + 1) * 86400 * 1_000_000
    lag_hours = (F.unix_micros(written) - day_end_micros) / 3.6e9
    return dated_files(df, path).select(
        path, "location_id", "data_date", written, lag_hours.alias("lag_hours")
    ).where(F.col("lag_hours") > 24 * min_lag_days)


def late_objects(objects: DataFrame, min_lag_days: int = 7) -> DataFrame:
    """Archive objects written more than `min_lag_days` after the day their name gives."""
    return late_by_name(objects.select("key", "last_modified"), "key", "last_modified", min_lag_days)


def landed_drift(log: DataFrame, objects: DataFrame) -> DataFrame:
    """Landed files whose object was written again, or got another checksum, since they landed.

    A file's landing is its last 'landed' row in `log`. Files whose object is gone are left out.
    """
    landed = log.where("status = 'landed'").groupBy("file_name").agg(
        F.max_by(F.struct("key", "last_modified", "etag"), "run_id").alias("last"))
    now = objects.select("key", F.col("last_modified").alias("archive_modified"), F.col("etag").alias("archive_etag"))
    return (
        landed.select("file_name", F.col("last.key").alias("key"), F.col("last.last_modified").alias("landed_modified"),
                      F.col("last.etag").alias("landed_etag"))
        .join(now, "key")
        .where((F.col("archive_modified") > F.col("landed_modified")) | (F.col("archive_etag") != F.col("landed_etag")))
        .select("file_name", "key", "landed_modified", "archive_modified", "landed_etag", "archive_etag")
    )


def day_gaps(objects: DataFrame) -> DataFrame:
    """Per location, runs of days between its first and last usable data file that have none.

    Days are made distinct per location before the window, so a window
    partition holds at most one row per calendar day, however many files a
    busy location uploads.
    """
    data = usable(objects).where(base_name(F.col("key")).endswith(".csv.gz")).select("key")
    days = dated_files(data, "key").select("location_id", "data_date").distinct()
    prev = F.lag("data_date").over(Window.partitionBy("location_id").orderBy("data_date"))
    return (
        days.withColumn("prev", prev)
        .where(F.datediff("data_date", "prev") > 1)
        .select(
            "location_id",
            F.date_add("prev", 1).alias("gap_start"),
            F.date_sub("data_date", 1).alias("gap_end"),
            (F.datediff("data_date", "prev") - 1).cast("int").alias("n_days"),
        )
    )


def manifest_coverage(objects: DataFrame, asked: DataFrame, validated: DataFrame) -> DataFrame:
    """Per valid manifest row: years asked, years found and usable objects selected.

    `asked` is (row_no, location_id, year) per asked year. Usable objects are
    counted per partition prefix first (map-side), so the join with the small
    asked-years frame carries one row per partition, not per object.
    """
    per_prefix = (
        usable(objects)
        .select(F.explode(key_partition_prefixes(F.col("key"))).alias("prefix"))
        .groupBy("prefix")
        .agg(F.count("*").alias("n"))
    )
    asked_prefix = asked.select("row_no", partition_prefix(F.col("location_id"), F.col("year")).alias("prefix"))
    counted = asked_prefix.join(per_prefix, "prefix", "left").groupBy("row_no").agg(
        F.count(F.when(F.col("n").isNotNull(), 1)).cast("int").alias("n_found"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_objects"),
    )
    rows = validated.where("valid").select(
        "row_no",
        "location_id",
        F.greatest(F.col("end_year_int").cast("bigint") - F.col("start_year_int") + 1, F.lit(0))
        .cast("int").alias("n_years"),
    )
    return rows.join(counted, "row_no", "left").select(
        "row_no", "location_id", "n_years",
        F.coalesce("n_found", F.lit(0)).cast("int").alias("n_found"),
        F.coalesce("n_objects", F.lit(0)).cast("bigint").alias("n_objects"),
    )

