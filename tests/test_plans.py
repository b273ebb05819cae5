"""Physical plans: pruning reaches the scan, the replay path stays in the JVM, no window over records."""

import os
import tempfile

import pytest

from aircask.operators import archive as A
from aircask.operators import manifest as M
from aircask.operators import records as R
from aircask.operators.replay import ordered_records
from aircask.plans import pending_jobs
from aircask.plans.ingest import requested_prefixes, winning_objects
from aircask.session import run_dir
from aircask.sources.archive import ArchiveStore, ArchiveTable, key_ranges
from aircask.sources.readers import pending_from_folder, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def small_broadcasts(spark):
    """Tables over 100 kB are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100kB")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def exchanged(df):
    """The plan's exchanges."""
    return [line for line in plan(df).splitlines() if "Exchange" in line]


def test_fetch_pushes_requested_prefixes_and_leaves_content_in_place(spark, data_dir, small_broadcasts):
    tables = f"{data_dir}/sf0.1"
    requests = M.partition_requests(M.validate_manifest(read_table(spark, tables, "site_manifest")))
    objects = ArchiveTable(read_table(spark, tables, "archive_objects")).objects(requested_prefixes(requests))
    df = A.fetch(winning_objects(objects, requests, run_dir(spark, "fetch-test")))
    assert "StringStartsWith(key,records/csv.gz/locationid=" in plan(df)
    assert all("BroadcastExchange" in line for line in exchanged(df))


def test_snapshot_leaves_content_in_place(spark, data_dir, small_broadcasts):
    for job in (pending_jobs.csv_parse, pending_jobs.record_format, pending_jobs.line_clean):
        assert all("BroadcastExchange" in line for line in exchanged(job(spark, f"{data_dir}/sf0.1")))


def test_pending_parse_and_render_stay_in_the_jvm(spark, sf001):
    for df in (pending_jobs.csv_parse(spark, sf001), pending_jobs.record_format(spark, sf001)):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_replay_numbering_runs_no_window_over_records(spark, sf001):
    files = pending_jobs.snapshot_files(spark, sf001)
    work = os.path.join(tempfile.mkdtemp(prefix="run-"), "replay")
    text = plan(ordered_records(files, work))
    assert "Window" not in text


def test_replay_counts_its_records_once(spark, sf001, monkeypatch):
    """The sequence is numbered by the counts that the ledger gives."""
    given = []

    def ordered(records, work, **options):
        given.append(sorted((r.file_name, r.n) for r in options["counts"].collect()))
        return ordered_records(records, work, **options)

    monkeypatch.setattr(pending_jobs, "ordered_records", ordered)
    folder = run_dir(spark, "replay-test")
    pending_jobs.replay_to_feed(spark, sf001, folder)
    assert given == [sorted((r.file_name, r.n_records) for r in spark.read.parquet(f"{folder}/ledger").collect())]


def test_replay_returns_payloads_as_they_were_stored(spark, sf001):
    assert "transform(" not in plan(pending_jobs.pending_replay(spark, sf001))


@pytest.mark.parametrize("job", [pending_jobs.csv_parse, pending_jobs.location_replay_counts, pending_jobs.repeated_header_lines,
                                 pending_jobs.duplicate_records, pending_jobs.record_width_profile], ids=lambda job: job.__name__)
def test_each_file_is_parsed_once(spark, sf001, job):
    assert plan(job(spark, sf001)).count("regexp_extract_all") == 1


def test_pending_folder_reader_matches_table_rows(spark):
    root = tempfile.mkdtemp(prefix="run-")
    for rel, data in {"pending/a.csv": b"x,1\n", "pending/processed/b.csv": b"y\n", "pending/c.tmp": b"z\n"}.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(data)
    deliveries = pending_from_folder(spark, root)
    flags = sorted((r.path, r.eligible) for r in R.file_filter(deliveries).collect())
    assert flags == [("pending/a.csv", True), ("pending/c.tmp", True), ("pending/processed/b.csv", False)]
    rows = sorted((r.file_name, r.line_no, tuple(r.fields))
                  for r in R.record_rows(R.with_records(R.decode_files(R.snapshot(deliveries)))).collect())
    assert rows == [("a.csv", 1, ("x", "1")), ("c.tmp", 1, ("z",))]


def made_up_archive(spark, n):
    keys = [f"records/csv.gz/locationid={i}/year={y}/{name}" for i in range(n) for y in (2023, 2024) for name in ("a.csv.gz", "b.csv.gz")]
    return ArchiveTable(spark.createDataFrame([(k,) for k in [*keys, "README.txt", "records/csv.gz/locationid=1/note"]], "key string")), keys


@pytest.mark.parametrize("wanted", [
    [f"records/csv.gz/locationid={i}/year=2024/" for i in range(0, 2400, 2)],  # scattered
    [f"records/csv.gz/locationid={i}/year={y}/" for i in range(3000) for y in (2022, 2023, 2024)],  # all
    ["records/csv.gz/locationid=7/year=2023/"], []], ids=["scattered", "all", "one", "none"])
def test_only_objects_under_requested_prefixes_are_read(spark, wanted):
    archive, keys = made_up_archive(spark, 2400)
    expected = {k for k in keys if k.rpartition("/")[0] + "/" in set(wanted)}
    assert {r.key for r in archive.objects(wanted).collect()} == expected


def test_only_objects_with_wanted_keys_are_read(spark):
    archive, keys = made_up_archive(spark, 600)
    for wanted in (keys[5:6], keys[::3], keys, ["gone"]):
        frame = spark.createDataFrame([(k,) for k in wanted], "key string")
        assert sorted(r.key for r in archive.only(frame).collect()) == sorted(set(wanted) & set(keys))
    ordered = sorted([*keys, "README.txt", "records/csv.gz/locationid=1/note"])
    runs = spark.createDataFrame([(k,) for k in ordered[10:500] + ordered[501:502] + ordered[900:]], "key string")
    assert key_ranges(archive.frame, runs) == [(ordered[10], ordered[499]), (ordered[501], ordered[501]), (ordered[900], ordered[-1])]


def test_one_changed_file_is_one_file_read(spark):
    root = tempfile.mkdtemp(prefix="run-")
    folder = os.path.join(root, "records/csv.gz/locationid=1/year=2024")
    os.makedirs(folder)
    for i in range(20):
        with open(os.path.join(folder, f"{i}.csv"), "wb") as out:
            out.write(b"x")
    wanted = spark.createDataFrame([("records/csv.gz/locationid=1/year=2024/7.csv",), ("gone",)], "key string")
    found = ArchiveStore(spark, root).only(wanted)
    assert len(found.inputFiles()) == 1 and [r.key for r in found.collect()] == ["records/csv.gz/locationid=1/year=2024/7.csv"]
