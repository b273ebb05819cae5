"""The command line lists every job and writes a job's result as parquet."""

import os
import tempfile

from aircask import cli


def test_every_job_is_listed():
    names = set(cli.jobs())
    assert {"manifest_replay", "pending_replay", "archive_ingest", "file_filter", "failed_file_retry"} <= names
    assert not any(n.startswith("_") for n in names)


def test_job_result_is_written(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "result")
    assert cli.main(["file_filter", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{data_dir}/sf0.001/pending_files.parquet").count()
