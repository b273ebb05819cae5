"""More jobs against brute-force models: merge ingest, retries, audit, fetch, validation and export."""

import pytest

from aircask.plans import archive_jobs, pending_jobs
from tests import brute
from tests.compare import assert_same, rows, spark_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_landing_upsert(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    assert_same(spark_rows(archive_jobs.landing_upsert(spark, folder)), rows(brute.landing_upsert(folder)),
                "landing_upsert")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_failed_file_retry(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    got = spark_rows(pending_jobs.failed_file_retry(spark, folder), ["path", "modified", "status", "n_records"])
    assert_same(got, rows(brute.failed_file_retry(folder)), "failed_file_retry")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ingest_audit(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    assert_same(spark_rows(pending_jobs.ingest_audit(spark, folder)), rows(brute.ingest_audit(folder)),
                "ingest_audit")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_archive_fetch_returns_object_bytes(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    objects = {o["key"]: o["content"] for o in brute.table(folder, "archive_objects")}
    expected = rows((r[0], r[1], len(objects[r[1]]), objects[r[1]]) for r in brute.archive_ingest(folder))
    assert_same(spark_rows(archive_jobs.archive_fetch(spark, folder)), expected, "archive_fetch")


def test_record_validate_keeps_every_record(spark, odd):
    got = spark_rows(pending_jobs.record_validate(spark, odd))
    expected = rows((f, n, len(fields), len(fields) >= 1) for f, n, fields in brute.csv_parse(odd))
    assert_same(got, expected, "record_validate")


def test_replay_text_export_reads_back_in_order(spark, sf001):
    expected = rows((s, p) for s, _, _, p in brute.pending_replay(sf001))
    assert_same(spark_rows(pending_jobs.replay_text_export(spark, sf001)), expected, "replay_text_export")
