"""The receiving end of a replay: a stream of its text feed, turned back into typed readings.

The feed is a folder of text files with one payload a line. Its order is that of
the files' paths, then of lines. Each micro-batch writes what it read below
`<out>/records/batch_id=<id>`, in place of what an earlier try wrote, with
readings and rejected payloads apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircask.functions.text import parse_record
from aircask.operators import readings as Q
from aircask.session import materialize
from aircask.streaming.drain import run_batches

RECORD = ("file_name string, line_no bigint, payload string, location_id string, sensor_id string, measured_at timestamp, "
          "local_date date, local_hour int, parameter string, units string, value double, reason string, kind string, batch_id bigint")


def take_feed(spark: SparkSession, feed: str, out: str, max_files: int | None = None) -> DataFrame:
    """Take the feed's new files, at most `max_files` in a batch, and return all records taken so far.

    `kind` is 'reading', or 'quarantine' for payloads that are none, with the reason.
    Headers are left out.
    """
    source = spark.readStream.option("wholetext", True).option("recursiveFileLookup", True)
    if max_files:
        source = source.option("maxFilesPerTrigger", max_files)
    # A final line end closes the last payload and adds none.
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    payloads = source.text(feed).where("value != ''") \
        .select(F.col("_metadata.file_path").alias("file_name"), F.posexplode(lines).alias("line_no", "payload")) \
        .select("file_name", (F.col("line_no") + 1).cast("long").alias("line_no"), "payload", parse_record(F.col("payload")).alias("fields"))
    is_reading = F.col("reason").isNull()

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch comes with its payloads parsed. In the stream itself, the filter on headers would parse them again.
        records = Q.check_readings(batch).withColumn("kind", F.when(is_reading, "reading").otherwise("quarantine")) \
            .withColumn("payload", F.when(~is_reading, F.col("payload")))
        records.write.mode("overwrite").partitionBy("kind").parquet(f"{out}/records/batch_id={batch_id}")

    run_batches(payloads, f"{out}/checkpoint", write)
    return spark.read.schema(RECORD).parquet(f"{out}/records")


def feed_readings(spark: SparkSession, feed: str, out: str) -> DataFrame:
    """The feed's readings, written to `<out>/readings`: per sensor and instant the last in feed order."""
    taken = take_feed(spark, feed, out).where("kind = 'reading'")
    return materialize(Q.last_readings(taken, "file_name", "line_no"), f"{out}/readings")
