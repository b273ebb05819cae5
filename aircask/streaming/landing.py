"""Land archive objects in a flat folder while they arrive.

A landing name belongs to the best object that has arrived for it: the one whose
request comes last in the manifest, then of the later year, then with the greater
key. A better one takes the name over whenever it comes, so the folder ends up the
same in whatever order and batches objects arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircask.functions.text import base_name, key_partition_prefixes, landing_file_name
from aircask.operators import archive as A
from aircask.operators import manifest as M
from aircask.plans.ingest import land
from aircask.session import few_files_at_once, materialize, run_dir, state_on_disk
from aircask.sources.sinks import filesystem
from aircask.streaming.arrivals import ArrivingRows
from aircask.streaming.drain import run_batches

LOG = "file_name string, key string, last_modified timestamp, n_bytes bigint, status string, error string, batch_id bigint"


class StreamLanding:
    """One run that lands what a manifest asks for as it arrives, in a folder that the run makes itself.

    Below `folder` lie the landed files (`landing`), the rejected manifest rows,
    and a log with a row for each time that a name was taken over. `take` can
    be called again for later arrivals; the checkpoint tells what is new.
    """

    def __init__(self, spark: SparkSession, manifest: DataFrame):
        self.spark, self.folder = spark, run_dir(spark, "stream-landing")
        self.landing = f"{self.folder}/landing"
        checked = materialize(M.validate_manifest(manifest), f"{self.folder}/manifest_checked")
        checked.where("not valid").select("row_no", "location_id", "reason").write.parquet(f"{self.folder}/rejected")
        self.requests = materialize(M.partition_requests(checked), f"{self.folder}/requests")

    def take(self, arriving: ArrivingRows) -> None:
        """Land what has arrived since the last call, then stop."""
        objects = A.usable(arriving.stream()).withColumn("prefix", F.explode(key_partition_prefixes(F.col("key"))))
        asked = objects.join(self.requests.select("prefix", "row_no", "year"), "prefix")
        # The last write of an object counts if it arrives under the same key again.
        rank = F.struct("row_no", "year", "key", "last_modified", "place")
        best = asked.groupBy(landing_file_name(base_name(F.col("key"))).alias("file_name")).agg(F.max(rank).alias("best"))
        with state_on_disk(self.spark):
            run_batches(best, f"{self.folder}/checkpoint", lambda batch, batch_id: self._land(arriving, batch, batch_id), "update")

    def _land(self, arriving: ArrivingRows, best: DataFrame, batch_id: int) -> None:
        """Land the names that have a new best object. If the batch runs again, it does the same again."""
        before = self._log().where(F.col("batch_id") < batch_id).groupBy("file_name").agg(
            F.max_by(F.struct("key", "last_modified", "status"), "batch_id").alias("held"))
        same = (F.col("held.key") == F.col("best.key")) & (F.col("held.last_modified") == F.col("best.last_modified"))
        taken = f"{self.folder}/taken/batch_id={batch_id}"
        best.join(before, "file_name", "left").where(~F.coalesce(same, F.lit(False))) \
            .select("file_name", "best.key", "best.last_modified", "best.place",
                    F.coalesce(F.col("held.status") == "landed", F.lit(False)).alias("replaces")) \
            .write.mode("overwrite").parquet(taken)
        names = self.spark.read.parquet(taken)
        tried = f"{self.folder}/tried/batch_id={batch_id}"
        with few_files_at_once(arriving.spark):
            land(arriving.with_content(names), self.landing).write.mode("overwrite").parquet(tried)
        done = self.spark.read.parquet(tried).join(names.select("file_name", "last_modified", "replaces"), "file_name")
        self._remove(done.where("status = 'failed' and replaces"))
        done.drop("replaces").write.mode("overwrite").parquet(f"{self.folder}/log/batch_id={batch_id}")

    def _remove(self, outdated: DataFrame) -> None:
        """Take away files that this run landed and whose names now belong to an object that can't be landed."""
        landing = self.landing

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, folder = filesystem(landing)
            for batch in batches:
                for name in batch.column(0).to_pylist():
                    if store.get_file_info(f"{folder}/{name}").is_file:
                        store.delete_file(f"{folder}/{name}")
                yield batch

        outdated.select("file_name").mapInArrow(run, "file_name string").write.format("noop").mode("overwrite").save()

    def _log(self) -> DataFrame:
        """All rows of the log, or none before the first batch."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/log")
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], LOG)
        return self.spark.read.schema(LOG).parquet(f"{self.folder}/log")

    def files(self) -> DataFrame:
        """(file_name, key, n_bytes, status, error): what each landing name holds now."""
        last = F.max_by(F.struct("key", "n_bytes", "status", "error"), "batch_id").alias("last")
        return self._log().groupBy("file_name").agg(last).select("file_name", "last.*")
