"""Landing folders kept up to date from the log of earlier runs."""

import os

import pytest

from aircask.plans import refresh
from aircask.session import run_dir
from aircask.sources.archive import ArchiveTable
from aircask.sources.readers import read_table
from tests import brute
from tests.compare import assert_same, rows, spark_rows


def logged(folder):
    last, landed = {}, set()
    for r in brute.table(folder, "prior_landing"):
        if r["run_id"] >= last.get(r["file_name"], r)["run_id"]:
            last[r["file_name"]] = r
        if r["status"] == "landed":
            landed.add(r["file_name"])
    return last, landed


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_refresh_matches_a_model(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    last, landed = logged(folder)
    objects, expected = {o["key"]: o for o in brute.table(folder, "archive_objects")}, []
    for name, key, _, status, _ in brute.archive_ingest(folder):
        old, now = last.get(name), objects[key]
        if old and (old["status"], old["key"], old["etag"]) == ("landed", key, now["etag"]) and old["last_modified"] >= now["last_modified"]:
            action = "unchanged"
        elif status == "landed":
            action = "replaced" if name in landed else "added"
        else:
            action = "kept" if name in landed else "failed"
        expected.append((name, key, action))
    assert_same(spark_rows(refresh.incremental_ingest(spark, folder)), rows(expected), "refresh")


def test_next_refresh_fetches_only_what_failed(spark, sf001):
    manifest, log = read_table(spark, sf001, "site_manifest"), read_table(spark, sf001, "prior_landing")
    archive, folder = ArchiveTable(read_table(spark, sf001, "archive_objects")), run_dir(spark, "refresh-test")
    first = refresh.refresh_landing(spark, manifest, archive, log, f"{folder}/1", f"{folder}/landing").collect()
    fetched = {r.file_name for r in first if r.action in ("added", "replaced")}
    assert fetched == {n for n in os.listdir(f"{folder}/landing".removeprefix("file:")) if not n.startswith(".")}
    log = log.unionByName(spark.read.parquet(f"{folder}/1/log").drop("n_bytes"))
    again = refresh.refresh_landing(spark, manifest, archive, log, f"{folder}/2", f"{folder}/landing").collect()
    assert {r.file_name for r in again if r.action != "unchanged"} == {r.file_name for r in first if r.action in ("kept", "failed")}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_retry_matches_a_model(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    objects, expected = {o["key"]: o for o in brute.table(folder, "archive_objects")}, []
    for name, old in logged(folder)[0].items():
        if old["status"] == "failed":
            data = objects.get(old["key"], {"content": b""})["content"]
            if old["key"].endswith(".csv.gz"):
                try:
                    data = brute.gunzip(data)
                except (ValueError, brute.zlib.error):
                    data = None
            else:
                data = data or None
            expected.append((name, old["key"], None if data is None else len(data), "failed" if data is None else "landed"))
    assert expected
    assert_same(spark_rows(refresh.failed_landing_retry(spark, folder)), rows(expected), "retry")
