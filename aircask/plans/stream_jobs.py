"""Streaming jobs over a folder of tables, whose rows are taken as deliveries that arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircask.plans.pending_jobs import replay_to_feed
from aircask.session import run_dir
from aircask.sources.readers import read_table
from aircask.streaming import drain as D
from aircask.streaming.arrivals import ArrivingRows, table_stream
from aircask.streaming.feed import feed_readings
from aircask.streaming.hourly import keep_hours
from aircask.streaming.landing import StreamLanding


def _arriving(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return table_stream(spark, f"{tables.rstrip('/')}/{name}.parquet")


def _deliveries(spark: SparkSession, tables: str) -> ArrivingRows:
    return ArrivingRows(spark, f"{tables.rstrip('/')}/pending_files.parquet")


def pending_stream_drain(spark: SparkSession, tables: str) -> DataFrame:
    """Replay every delivery as it arrives, then stop."""
    run = D.drain_new(_deliveries(spark, tables), run_dir(spark, "pending_stream_drain"))
    return D.drained_records(spark, run).drop("batch_id")


def stream_restart_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the deliveries that a stopped run, known by its ledger, hasn't recorded."""
    prior = read_table(spark, tables, "prior_ledger")
    base = prior.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0] + 1
    run = D.drain_new(_deliveries(spark, tables), run_dir(spark, "stream_restart_resume"), prior, base)
    return D.drained_records(spark, run).drop("batch_id")


def consume_once(spark: SparkSession, tables: str) -> DataFrame:
    """The ledger that a full drain keeps: one row per eligible delivery."""
    return D.drained_ledger(spark, D.drain_new(_deliveries(spark, tables), run_dir(spark, "consume_once")))


def archive_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The records of archive objects, ingested as they land."""
    run = D.drain_objects(_arriving(spark, tables, "archive_objects"), run_dir(spark, "archive_stream_ingest"))
    return D.drained_archive_records(spark, run)


def archive_stream_land(spark: SparkSession, tables: str) -> DataFrame:
    """What the landing folder holds after all archive objects have arrived."""
    run = StreamLanding(spark, read_table(spark, tables, "site_manifest"))
    run.take(ArrivingRows(spark, f"{tables.rstrip('/')}/archive_objects.parquet"))
    return run.files().select("file_name", "key", "n_bytes", "status")


def hourly_air_quality_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly means per location and pollutant, kept current while files arrive."""
    return keep_hours(_arriving(spark, tables, "pending_files"), run_dir(spark, "hourly_air_quality"))


def feed_readings_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Typed readings, taken from the text feed that a replay of the pending folder sends."""
    folder = run_dir(spark, "feed_readings")
    return feed_readings(spark, replay_to_feed(spark, tables, f"{folder}/replay"), f"{folder}/out").drop("local_hour")
