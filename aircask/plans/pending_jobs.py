"""Pending-side jobs over a folder of tables (pending_files, prior_ledger, archive_objects).

`pending_files` is the pending folder seen as deliveries: one row per file
that arrived at a path at a modification time. The replay reads the folder
snapshot: per path its latest delivery, when eligible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircask.functions.gzip import decode_content
from aircask.functions.text import is_utf8, n_items, render_record, split_lines
from aircask.operators import archive as A
from aircask.operators import manifest as M
from aircask.operators import records as R
from aircask.operators.replay import item_rows, number_items, ordered_records
from aircask.plans.ingest import ingest
from aircask.session import materialize, run_dir
from aircask.sources.archive import ArchiveTable
from aircask.sources.readers import read_table
from aircask.sources.sinks import write_ordered_text


def _deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "pending_files")


def _ledger(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "prior_ledger")


def snapshot_files(spark: SparkSession, tables: str) -> DataFrame:
    """One row per snapshot file with its decoded flag and line/record arrays."""
    return R.with_records(R.decode_files(R.snapshot(_deliveries(spark, tables))))


def file_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivery and whether the replay reads it."""
    return R.file_filter(_deliveries(spark, tables))


def line_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Numbered physical lines of every snapshot file; undecodable files are reported."""
    files = snapshot_files(spark, tables)
    files.where(~F.col("decoded")).select("path", "file_name", "modified", "length").write.parquet(
        f"{run_dir(spark, 'line_scan')}/undecodable")
    return R.line_rows(files)


def line_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Stripped, non-empty lines of every snapshot file."""
    return R.clean_rows(snapshot_files(spark, tables))


def csv_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Every cleaned line parsed into text fields."""
    return R.record_rows(snapshot_files(spark, tables))


def record_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Every parsed record with its width; records without fields are also written apart."""
    checked = R.validate_records(snapshot_files(spark, tables))
    checked.where(~F.col("valid")).write.parquet(f"{run_dir(spark, 'record_validate')}/rejected")
    return checked


def record_format(spark: SparkSession, tables: str) -> DataFrame:
    """Every parsed record as a list-literal payload."""
    return R.format_rows(snapshot_files(spark, tables))


def ordered_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records in replay order with a gapless seq."""
    return ordered_records(snapshot_files(spark, tables), f"{run_dir(spark, 'ordered_replay')}/files")


def _read_back_text(spark: SparkSession, path: str, work: str) -> DataFrame:
    """Lines of the text files under `path`, numbered in the order of the files' paths, then of lines."""
    parts = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), "value")
    lines = parts.select(
        "file_name",
        F.when(F.col("value") == "", F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)).alias("lines"),
    )
    return number_items(lines, "lines", work).select("seq", F.col("item").alias("payload"))


def replay_text_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write the replay as LF-terminated UTF-8 text in order; return it read back."""
    folder = run_dir(spark, "replay_text_export")
    replay = ordered_records(snapshot_files(spark, tables), f"{folder}/files").select(
        "seq", render_record(F.col("fields")).alias("payload"))
    write_ordered_text(replay, "seq", "payload", f"{folder}/text")
    return _read_back_text(spark, f"{folder}/text", f"{folder}/read_back")


def count_records(records: DataFrame) -> DataFrame:
    """Each replayed file with the number of its records, counted from their `item_rows`."""
    return records.groupBy("path", "file_name", "modified", "decoded").agg(F.count("pos").alias("n_records"))


def replay_ledger(files: DataFrame, batch_id: int) -> DataFrame:
    """Ledger rows for replayed files, given by `count_records`: processed with its record count, or failed."""
    return files.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "path",
        "file_name",
        "modified",
        F.when(F.col("decoded"), "processed").otherwise("failed").alias("status"),
        "n_records",
        F.when(~F.col("decoded"), F.lit("invalid UTF-8")).alias("error"),
    )


def _replay(deliveries: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Send the records of these deliveries to a text sink in order, then write one ledger row per file."""
    parsed = R.with_records(R.decode_files(deliveries))
    # Records are stored as the payloads that the sink, and whoever reads the replay, both take.
    payload = F.struct("item.line_no", render_record(F.col("item.fields")).alias("payload"))
    records = materialize(item_rows(parsed, "valid", "path", "file_name", "modified", "decoded").withColumn("item", payload),
                          f"{folder}/snapshot")
    # Counted once, for both the sequence and the ledger.
    files = materialize(count_records(records), f"{folder}/files")
    counts = files.groupBy("file_name").agg(F.sum("n_records").alias("n"))
    replay = ordered_records(records, f"{folder}/numbering", stored=True, content="payload", counts=counts)
    write_ordered_text(replay, "seq", "payload", f"{folder}/sink")
    replay_ledger(files, batch_id).write.parquet(f"{folder}/ledger")
    return replay


def pending_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the snapshot once: payloads to a text sink in order, one ledger row per file."""
    return _replay(R.snapshot(_deliveries(spark, tables)), run_dir(spark, "pending_replay"), 0)


def replay_to_feed(spark: SparkSession, tables: str, folder: str) -> str:
    """Replay the snapshot once and return the folder of its text feed."""
    _replay(R.snapshot(_deliveries(spark, tables)), folder, 0)
    return f"{folder}/sink"


def replay_unretired(deliveries: DataFrame, ledger: DataFrame, folder: str) -> DataFrame:
    """Replay the snapshot without the deliveries that `ledger` marks as processed.

    Files that failed before are tried again. The new ledger rows, in
    `<folder>/ledger`, carry the batch id after the last one.
    """
    retired = ledger.where("status = 'processed'").select("path", "modified").distinct()
    batch_id = ledger.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0] + 1
    return _replay(R.snapshot(deliveries).join(retired, ["path", "modified"], "left_anti"), folder, batch_id)


def pending_replay_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Replay only what the earlier run didn't retire."""
    return replay_unretired(_deliveries(spark, tables), _ledger(spark, tables), run_dir(spark, "pending_replay_resume"))


def record_width_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Records per file and field count."""
    return R.width_profile(snapshot_files(spark, tables))


def repeated_header_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Later records equal to their file's first record."""
    return R.repeated_headers(snapshot_files(spark, tables))


def duplicate_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records repeated within one file."""
    return R.duplicate_records(snapshot_files(spark, tables))


def file_record_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per snapshot file: decoded, lines, records and width range."""
    return R.file_counts(snapshot_files(spark, tables))


def malformed_csv_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned lines with broken quoting, by kind."""
    return R.malformed_lines(snapshot_files(spark, tables))


def location_replay_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Replayed files and records per location named in the file name."""
    return R.location_counts(snapshot_files(spark, tables))


def pending_ledger_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Each delivery against the earlier run's ledger: processed, failed, ignored, new or orphan."""
    deliveries = (
        R.file_filter(_deliveries(spark, tables))
        .groupBy("path", "modified")
        .agg(F.max("eligible").alias("eligible"))
        .withColumn("_delivered", F.lit(True))
    )
    ledger = _ledger(spark, tables).groupBy("path", "modified").agg(
        F.count("*").alias("n_ledger_rows"),
        F.max(F.col("status") == "processed").alias("_processed"),
        F.max(F.col("status") == "failed").alias("_failed"),
    )
    both = deliveries.join(ledger, ["path", "modified"], "full_outer")
    state = (
        F.when(F.col("_delivered").isNull(), "orphan")
        .when(F.coalesce("_processed", F.lit(False)), "processed")
        .when(F.coalesce("_failed", F.lit(False)), "failed")
        .when(~F.col("eligible"), "ignored")
        .otherwise("new")
    )
    return both.select("path", "modified", state.alias("state"),
                       F.coalesce("n_ledger_rows", F.lit(0)).cast("bigint").alias("n_ledger_rows"))


def pending_arrival_lag(spark: SparkSession, tables: str, min_lag_days: int = 7) -> DataFrame:
    """Deliveries that arrived more than `min_lag_days` after the day their file name gives."""
    deliveries = _deliveries(spark, tables).select("path", "modified")
    return A.late_by_name(deliveries, "path", "modified", min_lag_days)


def redelivered_files(spark: SparkSession, tables: str) -> DataFrame:
    """Paths delivered more than once, with first and last arrival and whether all copies match.

    Paths delivered more than once are found from metadata first; only their
    deliveries are read and hashed. Copies are compared by a SHA-256 digest and
    length, so the shuffle carries 32 bytes per delivery instead of its content.
    """
    deliveries = _deliveries(spark, tables)
    repeated = deliveries.groupBy("path").agg(F.count("*").alias("n")).where(F.col("n") >= 2).select("path")
    d = deliveries.join(repeated, "path", "left_semi").select(
        "path", "modified", F.sha2("content", 256).alias("h"), "length")
    return (
        d.groupBy("path")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.min("modified").alias("first_modified"),
            F.max("modified").alias("last_modified"),
            (F.count_distinct("h", "length") == 1).alias("same_content"),
        )
        .where(F.col("n_deliveries") >= 2)
    )


def invalid_text_files(spark: SparkSession, tables: str) -> DataFrame:
    """Archive data files and pending deliveries that are not valid UTF-8, with the first bad byte."""
    archive = A.decode_objects(read_table(spark, tables, "archive_objects"), keep=["last_modified"],
                               with_text=False).where(F.col("bad_offset").isNotNull())
    archive_rows = archive.select(
        F.lit("archive").alias("source"), F.col("key").alias("name"),
        F.col("last_modified").alias("modified"), "bad_offset")
    pending = _deliveries(spark, tables).where((F.col("length") > 0) & ~is_utf8(F.col("content")))
    pending_rows = decode_content(pending.select("path", "modified", "content"), keep=["path", "modified"],
                                  with_text=False).select(
        F.lit("pending").alias("source"), F.col("path").alias("name"), "modified", "bad_offset")
    return archive_rows.unionByName(pending_rows)


def union_files(spark: SparkSession, tables: str) -> DataFrame:
    """All lines of good archive data files and of snapshot files, duplicates and all."""
    good = A.decode_objects(read_table(spark, tables, "archive_objects")).where("ok")
    archive_lines = good.select(
        F.lit("archive").alias("source"), F.col("key").alias("name"),
        F.posexplode_outer(split_lines(F.col("text"))).alias("pos", "line"),
    ).where(F.col("pos").isNotNull()).select("source", "name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
    pending_lines = R.line_rows(snapshot_files(spark, tables)).select(
        F.lit("pending").alias("source"), F.col("file_name").alias("name"), "line_no", "line")
    return archive_lines.unionByName(pending_lines)


def failed_file_retry(spark: SparkSession, tables: str) -> DataFrame:
    """Retry paths the earlier run marked failed and never processed, from their latest delivery.

    Retried records go to a sink and ledger rows are appended under a batch id
    after the earlier run's; a file still failing stays pending.
    """
    folder = run_dir(spark, "failed_file_retry")
    ledger = _ledger(spark, tables)
    targets = (
        ledger.groupBy("path")
        .agg(F.max(F.col("status") == "failed").alias("f"), F.max(F.col("status") == "processed").alias("p"))
        .where(F.col("f") & ~F.col("p"))
        .select("path")
    )
    deliveries = _deliveries(spark, tables)
    latest = deliveries.select("path", "modified").groupBy("path").agg(F.max("modified").alias("modified"))
    chosen = targets.join(latest, "path", "left")
    picked = deliveries.join(chosen.where(F.col("modified").isNotNull()), ["path", "modified"], "left_semi")
    files = materialize(
        R.with_records(R.decode_files(picked))
        .withColumn("ok", F.col("decoded") & R.eligible(F.col("path"), F.col("length")))
        .select("path", "file_name", "modified", "ok", "valid"),
        f"{folder}/files",
    )
    batch_id = ledger.agg(F.coalesce(F.max("batch_id"), F.lit(0))).collect()[0][0] + 1
    records = files.where("ok").select(
        "file_name", "modified", F.explode_outer("valid").alias("r")).where(F.col("r").isNotNull()).select(
        "file_name", "modified", "r.line_no", render_record(F.col("r.fields")).alias("payload"))
    records.write.parquet(f"{folder}/sink/batch_id={batch_id}")
    result = chosen.join(files.select("path", "modified", "ok", F.size("valid").alias("n")),
                         ["path", "modified"], "left").select(
        "path", "modified",
        F.when(F.coalesce("ok", F.lit(False)), "processed").otherwise("failed").alias("status"),
        F.when(F.coalesce("ok", F.lit(False)), F.col("n")).otherwise(0).cast("bigint").alias("n_records"),
    )
    result.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*").write.parquet(
        f"{folder}/ledger/batch_id={batch_id}")
    return spark.read.parquet(f"{folder}/ledger/batch_id={batch_id}").select("path", "modified", "status", "n_records")


def ingest_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of what ingest and replay did, as nine (stage, outcome, n) rows."""
    manifest = read_table(spark, tables, "site_manifest")
    folder = run_dir(spark, "ingest_audit")
    run = ingest(spark, manifest, ArchiveTable(read_table(spark, tables, "archive_objects")), folder)
    validated = M.validate_manifest(manifest)
    requests = M.partition_requests(validated).select("location_id", "year")
    missing = run.missing.select("location_id", "year").withColumn("_m", F.lit(True))
    # One pass over the files counts both them and their records.
    files = materialize(snapshot_files(spark, tables).select("decoded", n_items(F.col("valid")).alias("n")), f"{folder}/replayed")
    parts = [
        validated.select(F.lit("manifest").alias("stage"),
                         F.when(F.col("valid"), "valid").otherwise("rejected").alias("outcome"),
                         F.lit(1).alias("n")),
        requests.join(missing, ["location_id", "year"], "left").select(
            F.lit("request").alias("stage"),
            F.when(F.col("_m").isNull(), "found").otherwise("missing").alias("outcome"), F.lit(1).alias("n")),
        run.log.select(F.lit("landing").alias("stage"), F.col("status").alias("outcome"), F.lit(1).alias("n")),
        files.select(F.lit("replay").alias("stage"),
                     F.when(F.col("decoded"), "file_read").otherwise("file_failed").alias("outcome"),
                     F.lit(1).alias("n")),
        files.select(F.lit("replay").alias("stage"), F.lit("record_sent").alias("outcome"), "n"),
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    counts = counts.groupBy("stage", "outcome").agg(F.sum("n").cast("bigint").alias("n"))
    skeleton = spark.createDataFrame(
        [("manifest", "valid"), ("manifest", "rejected"), ("request", "found"), ("request", "missing"),
         ("landing", "landed"), ("landing", "failed"), ("replay", "file_read"), ("replay", "file_failed"),
         ("replay", "record_sent")],
        "stage string, outcome string",
    )
    return skeleton.join(counts, ["stage", "outcome"], "left").select(
        "stage", "outcome", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


# The same results stated in DuckDB SQL, over views named after the tables; the tests compare them.

FILE_FILTER_SQL = r"""
SELECT path, modified, regexp_extract(path, '[^/]*$') AS file_name,
       (regexp_full_match(path, 'pending/[^/]+') AND regexp_extract(path, '[^/]*$') <> 'processed'
        AND NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]') AND length > 0) AS eligible
FROM pending_files"""

LEDGER_RECONCILE_SQL = "WITH filtered AS (" + FILE_FILTER_SQL + """
), d AS (
  SELECT path, modified, bool_or(eligible) AS eligible FROM filtered GROUP BY path, modified
), l AS (
  SELECT path, modified, count(*) AS n, bool_or(status = 'processed') AS p, bool_or(status = 'failed') AS f
  FROM prior_ledger GROUP BY path, modified
)
SELECT coalesce(d.path, l.path) AS path, coalesce(d.modified, l.modified) AS modified,
       CASE WHEN d.path IS NULL THEN 'orphan' WHEN coalesce(l.p, false) THEN 'processed'
            WHEN coalesce(l.f, false) THEN 'failed' WHEN NOT d.eligible THEN 'ignored' ELSE 'new' END AS state,
       CAST(coalesce(l.n, 0) AS BIGINT) AS n_ledger_rows
FROM d FULL OUTER JOIN l ON d.path = l.path AND d.modified = l.modified"""

REDELIVERED_FILES_SQL = """
SELECT path, count(*) AS n_deliveries, min(modified) AS first_modified, max(modified) AS last_modified,
       count(DISTINCT content) = 1 AS same_content
FROM pending_files GROUP BY path HAVING count(*) >= 2"""

ARRIVAL_LAG_SQL = r"""
WITH b AS (SELECT path, modified, regexp_extract(path, '[^/]*$') AS base_name FROM pending_files),
d AS (
  SELECT path, modified, regexp_extract(base_name, '^location-([^-]*)-[0-9]{8}', 1) AS location_id,
         CAST(TRY_STRPTIME(regexp_extract(base_name, '^location-[^-]*-([0-9]{8})', 1), '%Y%m%d') AS DATE)
           AS data_date
  FROM b WHERE regexp_matches(base_name, '^location-[^-]*-[0-9]{8}')
)
SELECT path, location_id, data_date, modified,
       (epoch_us(modified) - epoch_us(CAST(data_date + 1 AS TIMESTAMP))) / 3600000000.0 AS lag_hours
FROM d
WHERE data_date IS NOT NULL
  AND (epoch_us(modified) - epoch_us(CAST(data_date + 1 AS TIMESTAMP))) / 3600000000.0 > 24 * 7"""
