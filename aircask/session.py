"""Shared-folder and materialisation helpers used by every job.

Jobs write their side tables (rejects, reports, ledgers, sinks) under the
cluster's shared checkpoint folder, `spark.checkpoint.dir`, so that the files
outlive any one executor. A fresh sub-folder is taken per run, so nothing is
ever cleared or overwritten by a later run.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It is read from `spark.checkpoint.dir`. Only a local master may leave that
    unset; it gets a fresh temporary folder, which no other machine could see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `df` as parquet at `path`, with these options of the writer, and read it back, cutting its lineage.

    Later steps read only the columns they need from the columnar copy, and
    a lost executor never forces the upstream work to run again.
    """
    df.write.mode("errorifexists").options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def _set(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Settings of the session that hold within this block only."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, new streams keep their state in RocksDB on disk rather than in executor memory."""
    return _set(spark, {
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Without preallocation a small partition takes little room.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    })


def few_files_at_once(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs run within this block hand files to Python workers a few megabytes at a time.

    Otherwise a worker gets up to 10,000 files at once, and takes more memory the more there are.
    """
    return _set(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)})


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, each query's shuffle files go when it ends. Otherwise they stay until the driver collects garbage."""
    return _set(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})
