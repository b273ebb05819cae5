"""Steps whose memory and reads must not grow with the number of files or records.

All file contents here are made up for the test.
"""

import gzip
import os

import pyarrow as pa
from pyspark.sql import functions as F

from aircask.functions.gzip import gunzip_batches
from aircask.operators import readings as Q
from aircask.operators import records as R
from aircask.plans import ingest as ingest_plan
from aircask.plans.ingest import requested_records
from aircask.session import materialize, run_dir
from aircask.sources.archive import ArchiveTable

PLACE = "records/csv.gz/locationid=1/year=2024/"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_requested_files_are_stored_by_record(spark):
    manifest = spark.createDataFrame([(1, "", "1", "2024", "2024")],
                                     "row_no long, country string, location_id string, start_year string, end_year string")
    objects = [(f"{PLACE}a.csv.gz", gzip.compress(b"a\n\nb\n")), (f"{PLACE}b.csv.gz", b"not gzip"), (f"{PLACE}c.csv.gz", gzip.compress(b"\n"))]
    archive = ArchiveTable(spark.createDataFrame([(k, None, len(c), "", c) for k, c in objects],
                                                 "key string, last_modified timestamp, size long, etag string, content binary"))
    records = requested_records(spark, manifest, archive, run_dir(spark, "records-test"))
    assert sorted((r.file_name, r.decoded, r.pos, r.item and r.item.line_no) for r in records.collect()) == [
        ("a.csv", True, 0, 1), ("a.csv", True, 1, 3), ("b.csv", False, None, None), ("c.csv", True, None, None)]


def test_few_files_are_held_decompressed():
    blob = gzip.compress(b"x" * (3 << 20))
    names = [f"{i}.csv" for i in range(9)]
    batch = pa.RecordBatch.from_pydict({"file_name": names, "content": [blob] * 8 + [b"not gzip"], "gzipped": [True] * 9})
    out = list(gunzip_batches(iter([batch])))
    assert [n for b in out for n in b.column("file_name").to_pylist()] == names
    assert max(b.num_rows for b in out) <= 3 and out[-1].column("error")[-1].as_py().startswith("bad gzip data")


def test_many_partitions_are_read_in_one_scan(spark):
    keys = [f"records/csv.gz/locationid={i}/year=2024/a.csv" for i in range(4000)]
    table = materialize(spark.createDataFrame([(k, b"x") for k in keys], "key string, content binary"), f"{run_dir(spark, 'scan-test')}/objects")
    found = ArchiveTable(table).objects([k.removesuffix("a.csv") for k in keys[::2]])
    assert sum("FileScan" in line and "content" in line for line in plan(found).splitlines()) == 1
    assert sorted(r.key for r in found.collect()) == sorted(keys[::2])


def test_readings_are_sorted_only_after_they_are_dealt_out(spark):
    readings = spark.range(5).select(*[F.col("id").alias(c) for c in [*Q.READING, "line_no"]])
    before = plan(Q.last_readings(readings, "line_no")).partition("Exchange")[2]
    assert before and "Sort" not in before


def test_lines_are_parsed_one_to_a_row(spark):
    texts = ["a,b\n\n \"c,\"\"d\" \n", "a\r\nb\rc\n\n", "\n", "", "last line\n\tx", " \n \n", None]
    files = spark.createDataFrame([(f"{i}.csv", t, t is not None) for i, t in enumerate(texts)], "file_name string, text string, decoded boolean")
    rows = R.parsed_lines(files, "file_name")
    whole = R.record_rows(R.with_records(files), "valid")
    assert sorted(map(tuple, rows.where("line_no is not null").collect())) == sorted(map(tuple, whole.collect()))
    assert {r.file_name for r in rows.where("line_no is null").collect()} == {"3.csv", "6.csv"}


def test_landing_hands_few_files_at_once_to_python(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            for out in gunzip_batches(iter([batch])):
                size = pa.array([str(batch.nbytes)] * out.num_rows)
                yield out.set_column(out.schema.get_field_index("error"), "error", size)

    monkeypatch.setattr(ingest_plan, "gunzip_batches", sizes)
    manifest = spark.createDataFrame([(1, "", "1", "2024", "2024")],
                                     "row_no long, country string, location_id string, start_year string, end_year string")
    objects = spark.range(0, 40, 1, 1).select(F.format_string(PLACE + "%d.txt", "id").alias("key"), F.lit(None).cast("timestamp").alias("last_modified"),
                                              F.lit(300_000).cast("long").alias("size"), F.lit("").alias("etag"),
                                              F.repeat(F.lit("x"), 300_000).cast("binary").alias("content"))
    table = materialize(objects, f"{run_dir(spark, 'landing-test')}/objects")
    log = ingest_plan.ingest(spark, manifest, ArchiveTable(table), run_dir(spark, "landing-test")).log.collect()
    assert len(log) == 40 and max(int(r.error) for r in log) < 3_000_000
