"""Air-quality jobs over a folder of tables: clean readings, daily summaries, pollution episodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircask.operators import readings as Q
from aircask.operators import sensors as S
from aircask.operators.air_index import air_index
from aircask.operators.records import parsed_lines
from aircask.plans.ingest import requested_texts
from aircask.session import few_files_at_once, materialize, run_dir
from aircask.sources.archive import ArchiveTable
from aircask.sources.readers import read_table


def _readings(spark: SparkSession, tables: str, more: Sequence[str] = ()) -> DataFrame:
    """The readings table of the requested archive files, with the fields `more`; rejected records are written beside it."""
    folder = run_dir(spark, "readings")
    texts = requested_texts(spark, read_table(spark, tables, "site_manifest"),
                            ArchiveTable(read_table(spark, tables, "archive_objects")), folder)
    # Files that can't be read, or are empty, have one row here, without a line number.
    lines = parsed_lines(texts, "file_name", "key", "decoded", "error").withColumn("fields", F.coalesce("fields", F.array()))
    with few_files_at_once(spark):
        checked = materialize(Q.check_readings(lines, more), f"{folder}/checked")
    checked.where("not decoded").select("file_name", "key", "error").write.parquet(f"{folder}/undecodable")
    checked.where("line_no is not null and reason is not null").select("file_name", "line_no", "reason") \
        .write.parquet(f"{folder}/quarantine")
    return materialize(Q.last_readings(checked.where("reason is null"), "file_name", "line_no", more=more), f"{folder}/readings")


def manifest_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Typed readings of the files that the manifest asks for, one per sensor and instant."""
    return _readings(spark, tables).drop("local_hour")


def daily_air_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, range and coverage per location, pollutant and local day."""
    return Q.daily_summary(_readings(spark, tables))


def pollution_episodes(spark: SparkSession, tables: str, parameter: str = "pm25", units: str = "µg/m³",
                       limit: float = 25) -> DataFrame:
    """Spells of days in a row on which a pollutant's daily mean was above the limit."""
    return Q.episodes(Q.daily_summary(_readings(spark, tables).where(F.col("parameter") == parameter)), parameter, units, limit)


def air_quality_index(spark: SparkSession, tables: str) -> DataFrame:
    """Each location's air per local day on one scale, by pollutant and as a whole."""
    return air_index(_readings(spark, tables))


def sensor_history(spark: SparkSession, tables: str) -> DataFrame:
    """Where each sensor stood, under which name, and what it measured, from when to when."""
    return S.history(_readings(spark, tables, ["location", "lat", "lon"]))


def suspect_readings(spark: SparkSession, tables: str, span: int = 3, factor: float = 5, frozen_run: int = 12) -> DataFrame:
    """Readings that stand out from those within `span` hours, or repeat one value `frozen_run` times or more."""
    return S.suspects(_readings(spark, tables), span, factor, frozen_run)
