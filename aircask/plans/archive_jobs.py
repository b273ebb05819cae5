"""Archive-side jobs over a folder of tables (site_manifest, archive_objects).

Each job takes a SparkSession and the folder holding `<name>.parquet` tables
and returns a DataFrame. Jobs with side outputs (landing folder, rejects,
reports) write them to a fresh folder under the session's shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircask.functions.text import render_record
from aircask.operators import archive as A
from aircask.operators import manifest as M
from aircask.operators.replay import ordered_records
from aircask.plans.ingest import ingest, requested_prefixes, requested_records, winning_objects
from aircask.session import materialize, run_dir
from aircask.sources.archive import ArchiveTable
from aircask.sources.readers import read_table


def _manifest(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "site_manifest")


def _objects(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "archive_objects")


def manifest_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Valid and rejected manifest rows; the rejects are also written to their own table."""
    validated = M.validate_manifest(_manifest(spark, tables))
    folder = run_dir(spark, "manifest_validate")
    validated.where(~F.col("valid")).write.parquet(f"{folder}/rejected")
    return validated


def manifest_requests(spark: SparkSession, tables: str) -> DataFrame:
    """One request per distinct (location_id, year) asked for by a valid manifest row."""
    return M.partition_requests(M.validate_manifest(_manifest(spark, tables)))


def request_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Partitions asked for by more than one valid manifest row."""
    return M.request_overlaps(M.validate_manifest(_manifest(spark, tables)))


def archive_list(spark: SparkSession, tables: str) -> DataFrame:
    """Every archive object with its base name, location, year and size."""
    return A.list_objects(_objects(spark, tables))


def _requested(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """The manifest's partition requests, and the archive scan restricted to their prefixes."""
    requests = M.partition_requests(M.validate_manifest(_manifest(spark, tables)))
    return requests, ArchiveTable(_objects(spark, tables)).objects(requested_prefixes(requests))


def manifest_select(spark: SparkSession, tables: str) -> DataFrame:
    """Objects under a requested partition prefix."""
    requests, objects = _requested(spark, tables)
    return A.select_objects(objects, requests).select("key", "location_id", "year", "row_no", "size")


def missing_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Requested partitions with no usable object."""
    requests, objects = _requested(spark, tables)
    return A.missing_partitions(objects, requests)


def landing_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """The one selected object each landing name keeps."""
    requests, objects = _requested(spark, tables)
    return A.landing_winners(A.select_objects(objects, requests))


def landing_name(spark: SparkSession, tables: str, folder: str = "landing") -> DataFrame:
    """Base name, landing name and landing path of every object."""
    return A.landing_names(_objects(spark, tables), folder)


def archive_fetch(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes of each landing winner, fetched only from requested prefixes, written as a landing table."""
    requests, objects = _requested(spark, tables)
    folder = run_dir(spark, "archive_fetch")
    return materialize(A.fetch(winning_objects(objects, requests, folder)), f"{folder}/landing_table")


def archive_partition_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Objects, data files, bytes and write-time span per (location, year)."""
    return A.partition_inventory(_objects(spark, tables))


def landing_vs_archive_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files whose object changed in the archive since, so that they can be fetched again."""
    return A.landed_drift(read_table(spark, tables, "prior_landing"), _objects(spark, tables))


def object_integrity_report(spark: SparkSession, tables: str) -> DataFrame:
    """The first fault of each archive object, or 'ok'."""
    return A.integrity_verdicts(_objects(spark, tables))


def basename_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Landing names more than one archive object would write."""
    return A.basename_conflicts(_objects(spark, tables))


def late_object_report(spark: SparkSession, tables: str, min_lag_days: int = 7) -> DataFrame:
    """Data files written more than `min_lag_days` after their data day."""
    return A.late_objects(_objects(spark, tables), min_lag_days)


def archive_day_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of days with no usable data file, per location, between its first and last day."""
    return A.day_gaps(_objects(spark, tables))


def manifest_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per valid manifest row: years asked, years found and usable objects."""
    validated = M.validate_manifest(_manifest(spark, tables))
    return A.manifest_coverage(_objects(spark, tables), M.requested_years(validated), validated)


def gzip_decompress(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-empty '.csv.gz' object decompressed to UTF-8 text, or marked bad."""
    decoded = A.decode_objects(_objects(spark, tables))
    return decoded.select("key", "ok", F.when(F.col("ok"), F.col("n_bytes")).alias("n_bytes"), "text", "error")


def archive_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Land every requested archive file in one flat folder; one log row per landing name."""
    run = ingest(spark, _manifest(spark, tables), ArchiveTable(_objects(spark, tables)),
                 run_dir(spark, "archive_ingest"))
    return run.log.select("file_name", "key", "n_bytes", "status")


def manifest_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Every record of the files that the manifest asks for, in order."""
    folder = run_dir(spark, "manifest_replay")
    records = requested_records(spark, _manifest(spark, tables), ArchiveTable(_objects(spark, tables)), folder)
    return ordered_records(records, f"{folder}/numbering", stored=True).select(
        "seq", "file_name", "line_no", render_record(F.col("fields")).alias("payload"))


def landing_upsert(spark: SparkSession, tables: str, cut: int | None = None) -> DataFrame:
    """Ingest the manifest in two batches into one landing folder and report what changed."""
    from aircask.plans.upsert import upsert_landing

    manifest = _manifest(spark, tables)
    if cut is None:
        cut = lower_median(manifest, "row_no")
    return upsert_landing(spark, manifest, ArchiveTable(_objects(spark, tables)), cut,
                          run_dir(spark, "landing_upsert"))


def lower_median(df: DataFrame, column: str) -> int | None:
    """The lower median of a column, computed exactly by Spark."""
    row = df.select(F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)").alias("m")).collect()[0]
    return row.m


# The same results stated in DuckDB SQL, over views named after the tables; the tests compare them.

# Manifest rows checked: a year is an optional sign and ASCII digits, white space around.
CHECKED_MANIFEST_CTE = r"""
checked_years AS (
  SELECT row_no, coalesce(location_id, '') AS location_id,
         TRY_CAST(NULLIF(regexp_extract(coalesce(start_year, ''),
           '^[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*$', 1), '') AS INTEGER) AS lo,
         TRY_CAST(NULLIF(regexp_extract(coalesce(end_year, ''),
           '^[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*$', 1), '') AS INTEGER) AS hi
  FROM site_manifest
), checked AS (
  SELECT row_no, location_id,
         CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN lo END AS start_year_int,
         CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN hi END AS end_year_int,
         (lo IS NOT NULL AND hi IS NOT NULL) AS valid,
         CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN NULL
              WHEN lo IS NULL AND hi IS NULL THEN 'both'
              WHEN lo IS NULL THEN 'start_year' ELSE 'end_year' END AS reason
  FROM checked_years
), asked AS (
  SELECT row_no, location_id, CAST(unnest(range(start_year_int, end_year_int + 1)) AS INTEGER) AS year
  FROM checked WHERE valid AND start_year_int <= end_year_int
), requests AS (
  SELECT location_id, year, max(row_no) AS row_no,
         'records/csv.gz/locationid=' || location_id || '/year=' || CAST(year AS VARCHAR) || '/' AS prefix
  FROM asked GROUP BY location_id, year
), usable AS (
  SELECT * FROM archive_objects
  WHERE size > 0 AND NOT regexp_matches(regexp_extract(key, '[^/]*$'), '^[_.]')
)"""

MANIFEST_VALIDATE_SQL = "WITH" + CHECKED_MANIFEST_CTE + "\nSELECT * FROM checked"

MANIFEST_REQUESTS_SQL = "WITH" + CHECKED_MANIFEST_CTE + "\nSELECT location_id, year, row_no, prefix FROM requests"

REQUEST_OVERLAPS_SQL = "WITH" + CHECKED_MANIFEST_CTE + """
SELECT location_id, year, count(*) AS n_rows, list_sort(list(row_no)) AS row_nos
FROM asked GROUP BY location_id, year HAVING count(*) >= 2"""

ARCHIVE_LIST_SQL = r"""
SELECT key, regexp_extract(key, '[^/]*$') AS file_name,
       CASE WHEN starts_with(key, 'records/csv.gz/locationid=')
            THEN regexp_extract(key, '^records/csv\.gz/locationid=([^/]*)', 1) END AS location_id,
       CASE WHEN starts_with(key, 'records/csv.gz/locationid=')
             AND regexp_full_match(regexp_extract(key, '/year=([^/]*)', 1), '[0-9]+')
            THEN TRY_CAST(regexp_extract(key, '/year=([^/]*)', 1) AS INTEGER) END AS year,
       size, last_modified
FROM archive_objects"""

MANIFEST_SELECT_SQL = "WITH" + CHECKED_MANIFEST_CTE + """
SELECT o.key, r.location_id, r.year, r.row_no, o.size
FROM archive_objects o JOIN requests r ON starts_with(o.key, r.prefix)"""

MISSING_PARTITIONS_SQL = "WITH" + CHECKED_MANIFEST_CTE + """
SELECT location_id, year, prefix, row_no FROM requests r
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE starts_with(u.key, r.prefix))"""

LANDING_NAME_SQL = r"""
WITH b AS (SELECT key, regexp_extract(key, '[^/]*$') AS base_name FROM archive_objects)
SELECT key, base_name,
       CASE WHEN suffix(base_name, '.csv.gz') THEN left(base_name, length(base_name) - 3) ELSE base_name END
         AS file_name,
       'landing/' || CASE WHEN suffix(base_name, '.csv.gz') THEN left(base_name, length(base_name) - 3)
                          ELSE base_name END AS path
FROM b"""

LANDING_DEDUPE_SQL = "WITH" + CHECKED_MANIFEST_CTE + r""", named AS (
  SELECT u.key, r.row_no, r.year,
         CASE WHEN suffix(regexp_extract(u.key, '[^/]*$'), '.csv.gz')
              THEN left(regexp_extract(u.key, '[^/]*$'), length(regexp_extract(u.key, '[^/]*$')) - 3)
              ELSE regexp_extract(u.key, '[^/]*$') END AS file_name
  FROM usable u JOIN requests r ON starts_with(u.key, r.prefix)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY row_no DESC, year DESC, key DESC) AS rk,
         count(*) OVER (PARTITION BY file_name) AS n_candidates
  FROM named
)
SELECT file_name, key, n_candidates FROM ranked WHERE rk = 1"""

PARTITION_INVENTORY_SQL = "WITH listed AS (" + ARCHIVE_LIST_SQL + r""")
SELECT location_id, year, count(*) AS n_objects,
       count(*) FILTER (WHERE suffix(file_name, '.csv.gz') AND NOT regexp_matches(file_name, '^[_.]')
                        AND size > 0) AS n_data_files,
       sum(size) AS total_bytes, min(last_modified) AS first_modified, max(last_modified) AS last_modified
FROM listed WHERE location_id IS NOT NULL AND year IS NOT NULL GROUP BY location_id, year"""

BASENAME_CONFLICTS_SQL = "WITH named AS (" + LANDING_NAME_SQL + """)
SELECT file_name, count(*) AS n_keys, list_sort(list(key)) AS keys
FROM named GROUP BY file_name HAVING count(*) >= 2"""

LATE_OBJECTS_SQL = r"""
WITH b AS (
  SELECT key, last_modified, regexp_extract(key, '[^/]*$') AS base_name FROM archive_objects
), d AS (
  SELECT key, last_modified, regexp_extract(base_name, '^location-([^-]*)-[0-9]{8}', 1) AS location_id,
         CAST(TRY_STRPTIME(regexp_extract(base_name, '^location-[^-]*-([0-9]{8})', 1), '%Y%m%d') AS DATE)
           AS data_date
  FROM b WHERE regexp_matches(base_name, '^location-[^-]*-[0-9]{8}')
)
SELECT key, location_id, data_date, last_modified,
       (epoch_us(last_modified) - epoch_us(CAST(data_date + 1 AS TIMESTAMP))) / 3600000000.0 AS lag_hours
FROM d
WHERE data_date IS NOT NULL
  AND (epoch_us(last_modified) - epoch_us(CAST(data_date + 1 AS TIMESTAMP))) / 3600000000.0 > 24 * 7"""

MANIFEST_COVERAGE_SQL = "WITH" + CHECKED_MANIFEST_CTE + """, per_year AS (
  SELECT a.row_no, a.year, count(u.key) AS n
  FROM asked a LEFT JOIN usable u
    ON starts_with(u.key, 'records/csv.gz/locationid=' || a.location_id || '/year=' || CAST(a.year AS VARCHAR) || '/')
  GROUP BY a.row_no, a.year
), per_row AS (
  SELECT row_no, count(*) FILTER (WHERE n > 0) AS n_found, sum(n) AS n_objects FROM per_year GROUP BY row_no
)
SELECT c.row_no, c.location_id,
       CAST(greatest(CAST(c.end_year_int AS BIGINT) - c.start_year_int + 1, 0) AS INTEGER) AS n_years,
       CAST(coalesce(p.n_found, 0) AS INTEGER) AS n_found, CAST(coalesce(p.n_objects, 0) AS BIGINT) AS n_objects
FROM checked c LEFT JOIN per_row p USING (row_no) WHERE c.valid"""

DAY_GAPS_SQL = r"""
WITH data AS (
  SELECT regexp_extract(key, '[^/]*$') AS base_name FROM archive_objects
  WHERE size > 0 AND NOT regexp_matches(regexp_extract(key, '[^/]*$'), '^[_.]')
    AND suffix(regexp_extract(key, '[^/]*$'), '.csv.gz')
), days AS (
  SELECT DISTINCT regexp_extract(base_name, '^location-([^-]*)-[0-9]{8}', 1) AS location_id,
         CAST(TRY_STRPTIME(regexp_extract(base_name, '^location-[^-]*-([0-9]{8})', 1), '%Y%m%d') AS DATE) AS d
  FROM data WHERE regexp_matches(base_name, '^location-[^-]*-[0-9]{8}')
), ordered AS (
  SELECT location_id, d, lag(d) OVER (PARTITION BY location_id ORDER BY d) AS prev FROM days WHERE d IS NOT NULL
)
SELECT location_id, CAST(prev + 1 AS DATE) AS gap_start, CAST(d - 1 AS DATE) AS gap_end,
       CAST(d - prev - 1 AS INTEGER) AS n_days
FROM ordered WHERE d - prev > 1"""

ARCHIVE_FETCH_SQL = "WITH winners AS (" + LANDING_DEDUPE_SQL + """)
SELECT w.file_name, w.key, CAST(octet_length(o.content) AS BIGINT) AS length, o.content
FROM winners w JOIN archive_objects o USING (key)"""
