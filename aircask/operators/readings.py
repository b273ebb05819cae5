"""Sensor readings: typed from parsed records, kept once each, and summed up by day.

A record is a reading if it has the nine columns of the archive's files and all
of them make sense. Everything else keeps its place and gets a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = ["location_id", "sensor_id", "location", "datetime", "lat", "lon", "parameter", "units", "value"]
# A time as written, then its UTC offset: sign, hours, minutes.
TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]\z"
DIGITS = r"\A[0-9]+\z"
NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# The value that sensors send when they have none.
MISSING = -999.0
READING = ["location_id", "sensor_id", "measured_at", "local_date", "local_hour", "parameter", "units", "value"]


def _instant(written: Column) -> Column:
    """The instant of a time with its offset, or null if there is no such time."""
    # Read as UTC first, so that the session's time zone has no say.
    clock = F.concat(F.substring(written, 1, 19), F.lit("Z")).try_cast("timestamp")
    offset = F.substring(written, 21, 2).try_cast("int") * 3600 + F.substring(written, 24, 2).try_cast("int") * 60
    ahead = F.when(F.substring(written, 20, 1) == "-", -offset).otherwise(offset)
    return F.when(written.rlike(TIME) & ~written.startswith("0000"), F.timestamp_seconds(F.unix_timestamp(clock) - ahead))


def number(written: Column) -> Column:
    """The number that a text gives in plain digits, or null."""
    return F.when(written.rlike(NUMBER), written.try_cast("double"))


def check_readings(records: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Each record's typed columns, and in `reason` why it is no reading (null if it is one).

    Takes `fields` (array of text) and passes the other columns on. Header lines
    are left out. A byte-order mark before the first field is ignored. `more`
    names further fields to keep, as text.
    """
    others = [c for c in records.columns if c != "fields"]
    first = F.get("fields", F.lit(0))
    clean = F.when(first.startswith("\ufeff"), F.concat(F.array(F.substring(first, F.lit(2), F.length(first))),
                                                        F.slice("fields", F.lit(2), F.size("fields")))).otherwise(F.col("fields"))
    named = records.select(*others, clean.alias("fields")) \
        .where(F.col("fields") != F.array(*map(F.lit, COLUMNS))) \
        .select(*others, F.size("fields").alias("width"), *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(COLUMNS)])
    typed = named.withColumn("measured_at", _instant(F.col("datetime"))) \
        .withColumn("number", number(F.col("value")))
    reason = (
        F.when(F.col("width") != len(COLUMNS), "not nine fields")
        .when(~F.col("location_id").rlike(DIGITS), "location is no number")
        .when(~F.col("sensor_id").rlike(DIGITS), "sensor is no number")
        .when(F.col("measured_at").isNull(), "no valid time")
        .when(F.col("number").isNull(), "value is no number")
        .when(F.col("number") == MISSING, "value is missing")
    )
    return typed.select(
        *others, "location_id", "sensor_id", "measured_at",
        F.substring("datetime", 1, 10).try_cast("date").alias("local_date"),
        F.substring("datetime", 12, 2).try_cast("int").alias("local_hour"),
        "parameter", "units", F.col("number").alias("value"), *more, reason.alias("reason"))


def last_readings(readings: DataFrame, *order: str, more: Sequence[str] = ()) -> DataFrame:
    """One reading per sensor and instant: the last by `order`, with the further columns `more`.

    Readings are dealt out first, as there is little to sum up before that and each
    reading task would have to sort all that it read.
    """
    rest = [c for c in [*READING, *more] if c not in ("sensor_id", "measured_at")]
    return readings.repartition("sensor_id", "measured_at").groupBy("sensor_id", "measured_at") \
        .agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("last")) \
        .select("sensor_id", "measured_at", "last.*").select(*READING, *more)


def daily_summary(readings: DataFrame) -> DataFrame:
    """Per location, pollutant, unit and local day: sensors, readings, hours measured, mean and range."""
    hours = F.bit_count(F.bit_or(F.expr("shiftleft(1, local_hour)")))
    return readings.groupBy("location_id", "parameter", "units", "local_date").agg(
        F.count_distinct("sensor_id").alias("n_sensors"), F.count("*").alias("n_readings"), hours.cast("int").alias("n_hours"),
        F.avg("value").alias("mean_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def episodes(daily: DataFrame, parameter: str, units: str, limit: float) -> DataFrame:
    """Per location, the runs of days on which a pollutant's daily mean, to six decimals, was above `limit`.

    The window holds one row per day of a location.
    """
    bad = daily.where((F.col("parameter") == parameter) & (F.col("units") == units)) \
        .select("location_id", "local_date", F.round("mean_value", 6).alias("mean")).where(F.col("mean") > limit)
    # Days in a row are as far apart as their ranks.
    rank = F.row_number().over(Window.partitionBy("location_id").orderBy("local_date"))
    return bad.withColumn("run", F.unix_date("local_date") - rank).groupBy("location_id", "run").agg(
        F.min("local_date").alias("start_date"), F.max("local_date").alias("end_date"), F.count("*").cast("int").alias("n_days"),
        F.max("mean").alias("peak_value"),
        F.max_by("local_date", F.struct("mean", -F.unix_date("local_date"))).alias("peak_date"),
    ).drop("run")
