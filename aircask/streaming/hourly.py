"""Hourly means that stay right while files arrive late, twice or out of order.

All readings are kept, by the UTC day they fall on. Each micro-batch adds its
own and then sums up anew the days it touched, whole, so a later batch's hours of
a day take the place of earlier ones. Both tables are written per batch and
replace themselves if the batch runs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircask.operators import readings as Q
from aircask.operators import records as R
from aircask.streaming.drain import run_batches

# Which of several readings of one sensor and instant counts: the last by these.
ORDER = ["modified", "path", "line_no"]
HOURS = "location_id string, parameter string, units string, hour_start timestamp, n_readings bigint, mean_value double, max_value double"


def _day(instant: str) -> Column:
    """The UTC day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def hourly_summary(readings: DataFrame) -> DataFrame:
    """Per location, pollutant, unit and UTC hour: readings, their mean and their maximum."""
    seconds = F.unix_seconds("measured_at")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour_start")
    return readings.groupBy("location_id", "parameter", "units", hour).agg(
        F.count("*").alias("n_readings"), F.avg("value").alias("mean_value"), F.max("value").alias("max_value"))


def add_batch(records: DataFrame, batch_id: int, out: str) -> None:
    """Add one micro-batch of records (path, modified, line_no, fields) to the tables below `out`."""
    spark = records.sparkSession
    checked = Q.check_readings(records)
    # Records that are no readings have no day; they stay in the table with their reason.
    checked = checked.withColumn("day", F.when(F.col("reason").isNull(), _day("measured_at")))
    checked.write.mode("overwrite").partitionBy("day").parquet(f"{out}/readings/batch_id={batch_id}")

    known = spark.read.schema(checked.withColumn("batch_id", F.lit(0).cast("bigint")).schema).parquet(f"{out}/readings") \
        .where("reason is null")
    days = [r.day for r in known.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
    touched = known.where((F.col("batch_id") <= batch_id) & F.col("day").isin(days))
    hourly_summary(Q.last_readings(touched, *ORDER)).write.mode("overwrite").parquet(f"{out}/hours/batch_id={batch_id}")


def keep_hours(deliveries: DataFrame, out: str) -> DataFrame:
    """Take a stream of deliveries into the tables below `out`; returns the hours as they are now."""
    files = R.with_records(R.decode_files(deliveries.where(R.eligible(F.col("path"), F.col("length")))))
    records = files.select("path", "modified", F.explode_outer("valid").alias("r")).where("r is not null") \
        .select("path", "modified", "r.line_no", "r.fields")
    run_batches(records, f"{out}/checkpoint", lambda batch, batch_id: add_batch(batch, batch_id, out))
    return current_hours(deliveries.sparkSession, out)


def current_hours(spark: SparkSession, out: str) -> DataFrame:
    """Each day's hours as the last batch that touched the day left them."""
    hours = spark.read.schema(HOURS + ", batch_id bigint").parquet(f"{out}/hours") \
        .withColumn("day", _day("hour_start"))
    last = hours.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return hours.join(last, ["day", "batch_id"]).drop("day", "batch_id")
