"""Readers, sinks and operators on small inputs made up for the test."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from aircask.operators import manifest as M
from aircask.operators.replay import number_items
from aircask.plans.ingest import ingest, replay_landing
from aircask.sources.archive import ArchiveStore
from aircask.sources.readers import read_manifest_csv
from aircask.sources.sinks import write_named_files


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


def manifest_rows(spark, text):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "m.csv")
    write(path, text)
    return [tuple(r) for r in read_manifest_csv(spark, path).collect()]


def test_manifest_binds_by_header_and_keeps_text(spark):
    text = 'end_year,extra,location_id,country,start_year\n2025,x,007,"A, B", 2024 \n+2025,,,C,2_025\n'
    assert manifest_rows(spark, text) == [(1, "A, B", "007", " 2024 ", "2025"), (2, "C", "", "2_025", "+2025")]


def test_manifest_header_only_and_short_rows(spark):
    assert manifest_rows(spark, "country,location_id,start_year,end_year\n") == []
    rows = manifest_rows(spark, "country,location_id,start_year,end_year\nA,8\n")
    assert rows == [(1, "A", "8", "", "")]


def test_year_validation_cases(spark):
    values = [("2024", True), (" 2024 ", True), ("+2025", True), ("-1", True), ("2024.0", False), ("2_025", False),
              ("", False), (None, False), ("abc", False), ("２０２４", False), ("99999999999", False), ("0x10", False)]
    df = spark.createDataFrame([(i, "8", v, "2025") for i, (v, _) in enumerate(values)],
                               "row_no bigint, location_id string, start_year string, end_year string")
    got = {r.row_no: (r.valid, r.reason) for r in M.validate_manifest(df.withColumn("country", F.lit("x"))).collect()}
    assert [got[i][0] for i in range(len(values))] == [ok for _, ok in values]
    assert all(got[i][1] == (None if ok else "start_year") for i, (_, ok) in enumerate(values))


def test_reversed_range_asks_nothing_and_prefix_is_verbatim(spark):
    df = spark.createDataFrame([(1, "x", " 7", "2025", "2023"), (2, "x", "007", "2024", "2024"), (3, "x", "", "1", "1")],
                               "row_no bigint, country string, location_id string, start_year string, end_year string")
    reqs = sorted(tuple(r) for r in M.partition_requests(M.validate_manifest(df)).collect())
    assert reqs == [("", 1, 3, "records/csv.gz/locationid=/year=1/"),
                    ("007", 2024, 2, "records/csv.gz/locationid=007/year=2024/")]


def test_store_ingest_lists_only_requested_prefixes(spark):
    root = tempfile.mkdtemp(prefix="run-")
    archive = os.path.join(root, "archive")
    base = os.path.join(archive, "records/csv.gz")
    for rel, data in {
        "locationid=8/year=2024/location-8-20240101.csv.gz": gzip.compress(b"h\nv1\n"),
        "locationid=8/year=2024/deep/location-8-20240102.csv.gz": gzip.compress(b"h\nv2\n"),
        "locationid=10/year=2024/location-10-20240101.csv.gz": gzip.compress(b"h\nx\n"),
        "locationid=8/year=2024/_location-8-20240103.csv.gz": gzip.compress(b"hidden\n"),
        "locationid=8/year=2024/location-8-20240104.csv.gz": b"truncated",
    }.items():
        path = os.path.join(base, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(data)
    manifest = spark.createDataFrame(
        [(1, "x", "8", "2024", "2025"), (2, "x", "1", "2024", "2024")],
        "row_no bigint, country string, location_id string, start_year string, end_year string")
    run = ingest(spark, manifest, ArchiveStore(spark, archive), os.path.join(root, "run"))
    log = sorted((r.file_name, r.status) for r in run.log.collect())
    assert log == [("location-8-20240101.csv", "landed"), ("location-8-20240102.csv", "landed"),
                   ("location-8-20240104.csv", "failed")]
    missing = sorted((r.location_id, r.year) for r in run.missing.collect())
    assert missing == [("1", 2024), ("8", 2025)]
    assert sorted(os.listdir(run.landing.replace("file:", ""))) == ["location-8-20240101.csv",
                                                                   "location-8-20240102.csv"]
    replay = [tuple(r) for r in replay_landing(spark, run).orderBy("seq").collect()]
    assert replay == [(1, "location-8-20240101.csv", 1, "['h']"), (2, "location-8-20240101.csv", 2, "['v1']"),
                      (3, "location-8-20240102.csv", 1, "['h']"), (4, "location-8-20240102.csv", 2, "['v2']")]


def test_named_files_are_written_whole_and_rewritten_by_name(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "flat")
    df = spark.createDataFrame([("a.csv", b"1"), ("b.csv", b"22"), ("c.csv", None)], "file_name string, content binary")
    assert sorted(tuple(r) for r in write_named_files(df, folder).collect()) == [
        ("a.csv", 1), ("b.csv", 2), ("c.csv", None)]
    again = spark.createDataFrame([("a.csv", b"333")], "file_name string, content binary")
    write_named_files(again, folder).collect()
    assert sorted(os.listdir(folder)) == ["a.csv", "b.csv"]
    with open(os.path.join(folder, "a.csv"), "rb") as fh:
        assert fh.read() == b"333"


def test_numbering_is_gapless_across_many_slices(spark):
    names = [f"f{i:03d}" for i in range(50)]
    files = spark.createDataFrame([(n, list(range(i % 4))) for i, n in enumerate(names)],
                                  "file_name string, items array<int>").repartition(7)
    work = os.path.join(tempfile.mkdtemp(prefix="run-"), "n")
    got = [tuple(r) for r in number_items(files, "items", work).orderBy("seq").collect()]
    expected = [(n, x) for i, n in enumerate(names) for x in range(i % 4)]
    assert [s for s, _, _ in got] == list(range(1, len(expected) + 1))
    assert [(n, x) for _, n, x in got] == expected
