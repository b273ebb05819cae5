"""Line, record and archive jobs compared with brute-force Python models."""

import pytest

from aircask.plans import archive_jobs, pending_jobs
from tests import brute
from tests.compare import assert_same, rows, spark_rows

CASES = [
    (pending_jobs.line_scan, brute.line_scan, None),
    (pending_jobs.line_clean, brute.line_clean, None),
    (pending_jobs.csv_parse, brute.csv_parse, None),
    (pending_jobs.record_format, brute.record_format, None),
    (pending_jobs.ordered_replay, brute.ordered_replay, None),
    (pending_jobs.pending_replay, brute.pending_replay, None),
    (pending_jobs.file_record_counts, brute.file_record_counts, None),
    (pending_jobs.duplicate_records, brute.duplicate_records, None),
    (pending_jobs.repeated_header_lines, brute.repeated_header_lines, None),
    (pending_jobs.record_width_profile, brute.record_width_profile, None),
    (pending_jobs.location_replay_counts, brute.location_replay_counts, None),
    (pending_jobs.malformed_csv_lines, brute.malformed_csv_lines, None),
    (pending_jobs.invalid_text_files, brute.invalid_text_files, None),
    (pending_jobs.union_files, brute.union_files, None),
    (archive_jobs.gzip_decompress, brute.gzip_decompress, ["key", "ok", "n_bytes", "text"]),
    (archive_jobs.object_integrity_report, brute.integrity, None),
    (archive_jobs.manifest_replay, brute.manifest_replay, None),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,model,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_model(spark, data_dir, which, job, model, columns):
    folder = f"{data_dir}/{which}"
    assert_same(spark_rows(job(spark, folder), columns), rows(model(folder)), job.__name__)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_archive_ingest_matches_model(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    expected = rows(r[:4] for r in brute.archive_ingest(folder))
    assert_same(spark_rows(archive_jobs.archive_ingest(spark, folder)), expected, "archive_ingest")


RICH = [
    (pending_jobs.malformed_csv_lines, brute.malformed_csv_lines),
    (pending_jobs.repeated_header_lines, brute.repeated_header_lines),
    (pending_jobs.duplicate_records, brute.duplicate_records),
    (pending_jobs.pending_replay, brute.pending_replay),
    (pending_jobs.record_width_profile, brute.record_width_profile),
]


@pytest.mark.parametrize("job,model", RICH, ids=[c[0].__name__ for c in RICH])
def test_reports_on_the_largest_tables(spark, data_dir, job, model):
    folder = f"{data_dir}/sf0.1"
    expected = rows(model(folder))
    assert sum(expected.values()) > 0
    assert_same(spark_rows(job(spark, folder)), expected, job.__name__)
