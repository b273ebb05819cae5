"""Jobs that start from what earlier runs recorded, and archives with unusual names."""

import datetime as dt

from aircask.functions.text import key_partition_prefixes
from aircask.operators.archive import missing_partitions, select_objects
from aircask.plans.archive_jobs import landing_vs_archive_drift
from aircask.plans.pending_jobs import pending_replay_resume, replay_unretired
from aircask.session import run_dir
from aircask.sources.readers import read_table
from aircask.sources.sinks import write_named_files, write_ordered_text
from tests import brute
from tests.compare import assert_same, rows, spark_rows


def test_drift_matches_a_model(spark, odd, sf001):
    for folder in (odd, sf001):
        last = {}
        for r in brute.table(folder, "prior_landing"):
            if r["status"] == "landed" and r["run_id"] >= last.get(r["file_name"], r)["run_id"]:
                last[r["file_name"]] = r
        objects = {r["key"]: r for r in brute.table(folder, "archive_objects")}
        expected = [(n, r["key"], r["last_modified"], o["last_modified"], r["etag"], o["etag"]) for n, r in last.items()
                    if (o := objects.get(r["key"])) and (o["last_modified"] > r["last_modified"] or o["etag"] != r["etag"])]
        assert_same(spark_rows(landing_vs_archive_drift(spark, folder)), rows(expected), folder)


def test_resumed_replay_sends_what_is_not_retired(spark, odd, sf001):
    for folder in (odd, sf001):
        retired = {(r["path"], r["modified"]) for r in brute.table(folder, "prior_ledger") if r["status"] == "processed"}
        sent = []
        for r in brute.snapshot(folder):
            name, ok, _, records = brute.file_records(r)
            if ok and (r["path"], r["modified"]) not in retired:
                sent += [(name, n, repr(fields)) for n, fields in records]
        sent.sort(key=lambda r: (r[0].encode(), r[1]))
        assert_same(spark_rows(pending_replay_resume(spark, folder)), rows((i + 1, *r) for i, r in enumerate(sent)), folder)


def test_replay_after_its_own_ledger_sends_nothing(spark, odd):
    deliveries, ledger = read_table(spark, odd, "pending_files"), read_table(spark, odd, "prior_ledger")
    folder = run_dir(spark, "resume-test")
    assert replay_unretired(deliveries, ledger, f"{folder}/1").count() > 0
    ledger = ledger.unionByName(spark.read.parquet(f"{folder}/1/ledger"), allowMissingColumns=True)
    assert replay_unretired(deliveries, ledger, f"{folder}/2").count() == 0


def test_locations_may_hold_a_slash(spark):
    keys = ["records/csv.gz/locationid=a/b/year=2024/month=01/x.csv.gz", "records/csv.gz/locationid=a/year=2024/y.csv.gz",
            "records/csv.gz/locationid=a/year=2024", "other/year=2024/z"]
    objects = spark.createDataFrame([(k, dt.datetime(2025, 1, 1), 5) for k in keys], "key string, last_modified timestamp, size long")
    prefix = "records/csv.gz/locationid=a/b/year=2024/"
    requests = spark.createDataFrame([(prefix, "a/b", 2024, 1)], "prefix string, location_id string, year int, row_no long")
    assert [r.key for r in select_objects(objects, requests).collect()] == keys[:1]
    assert missing_partitions(objects, requests).count() == 0
    found = objects.select("key", key_partition_prefixes(objects.key).alias("p")).collect()
    assert {r.key: r.p for r in found} == {keys[0]: [prefix], keys[1]: ["records/csv.gz/locationid=a/year=2024/"],
                                           keys[2]: [], keys[3]: None}


def test_text_of_more_than_a_thousand_files_reads_back_in_order(spark):
    path = f"{run_dir(spark, 'text-test')}/text"
    write_ordered_text(spark.range(2400).selectExpr("id", "cast(id as string) as text"), "id", "text", path, records_per_file=2)
    parts = spark.read.text(path, wholetext=True).selectExpr("_metadata.file_path as name", "value").collect()
    assert len(parts) > 1000
    assert "".join(p.value for p in sorted(parts)).split() == [str(i) for i in range(2400)]


def test_long_names_land(spark, tmp_path):
    name = "n" * 250 + ".csv"
    written = write_named_files(spark.createDataFrame([(name, b"abc")], "file_name string, content binary"), str(tmp_path))
    assert [tuple(r) for r in written.collect()] == [(name, 3)]
    assert (tmp_path / name).read_bytes() == b"abc"
