"""What readings tell about the sensors themselves: their history, and signs of a fault.

A busy sensor may hold a large part of all readings. Its readings are therefore
split by time, each part is worked on by itself, and only short summaries of the
parts are put together again per sensor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircask.operators.readings import number

DESCRIPTION = ["location_id", "location", "lat", "lon", "parameter", "units"]
SERIES = ["sensor_id", "parameter", "units"]
MONTH = 30 * 86400


def _part(seconds: int) -> Column:
    """The number of the stretch of time, `seconds` long, that a reading lies in."""
    return F.floor(F.unix_seconds("measured_at") / seconds)


def _periods(rows: DataFrame, *group: str) -> DataFrame:
    """Join successive rows of one group, by time, that have the same description."""
    by_time = Window.partitionBy("sensor_id", *group).orderBy("valid_from")
    described = F.struct(*DESCRIPTION)
    changed = (~described.eqNullSafe(F.lag(described).over(by_time))).cast("long")
    return rows.withColumn("changed", changed) \
        .withColumn("period", F.sum("changed").over(by_time.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("sensor_id", *group, "period", *DESCRIPTION) \
        .agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.sum("n_readings").alias("n_readings")) \
        .drop("period")


def history(readings: DataFrame) -> DataFrame:
    """One row per period in which a sensor's description stayed the same.

    Takes readings, one per sensor and instant, with `location`, `lat` and `lon`
    as text. Coordinates that are no plain numbers become null, and nulls are
    equal. A gap in time doesn't end a period; a return to an earlier description
    starts a new one.
    """
    single = readings.select(
        "sensor_id", F.col("measured_at").alias("valid_from"), F.col("measured_at").alias("valid_to"), "location_id", "location",
        number(F.col("lat")).alias("lat"), number(F.col("lon")).alias("lon"), "parameter", "units",
        F.lit(1).cast("long").alias("n_readings"), _part(MONTH).alias("month"))
    return _periods(_periods(single, "month").drop("month")) \
        .select("sensor_id", "valid_from", "valid_to", *DESCRIPTION, "n_readings")


def _median(ordered: Column) -> Column:
    """The middle of a sorted array, or the mean of the middle two."""
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _with_neighbours(readings: DataFrame, span: int) -> DataFrame:
    """Each reading with `near`, the sorted values of its series from `span` seconds before it to `span` after it."""
    length = 8 * span
    at = F.unix_seconds("measured_at")
    # A reading near the edge of a part also goes to the next part, as a neighbour only.
    parts = F.sequence(F.floor((at - span) / length), F.floor((at + span) / length))
    around = Window.partitionBy(*SERIES, "part").orderBy("at").rangeBetween(-span, span)
    return readings.withColumn("at", at).withColumn("part", F.explode(parts)) \
        .withColumn("near", F.collect_list("value").over(around)) \
        .where(F.col("part") == F.floor(F.col("at") / length)) \
        .withColumn("near", F.sort_array("near")).drop("at", "part")


def _frozen_runs(readings: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Readings numbered by (series, month, run), and the runs that belong to `least` or more equal values in a row."""
    key = [*SERIES, "month"]
    by_time = Window.partitionBy(*key).orderBy("measured_at")
    changed = (~F.col("value").eqNullSafe(F.lag("value").over(by_time))).cast("long")
    numbered = readings.withColumn("month", _part(MONTH)).withColumn("changed", changed) \
        .withColumn("run", F.sum("changed").over(by_time.rowsBetween(Window.unboundedPreceding, 0))).drop("changed")
    runs = numbered.groupBy(*key, "run").agg(F.first("value").alias("value"), F.count("*").alias("n"))
    last = runs.groupBy(*key).agg(F.max("run").alias("last"))
    # Only a month's first and last run can go on in another month.
    edges = runs.join(last, key).where("run = 1 or run = last")
    across = Window.partitionBy(*SERIES).orderBy("month", "run")
    goes_on = F.col("value").eqNullSafe(F.lag("value").over(across)) & (F.col("month") != F.lag("month").over(across))
    joined = edges.withColumn("new", F.when(goes_on, 0).otherwise(1)) \
        .withColumn("whole", F.sum("new").over(across.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("n", F.sum("n").over(Window.partitionBy(*SERIES, "whole")))
    frozen = runs.where(F.col("n") >= least).select(*key, "run") \
        .unionByName(joined.where(F.col("n") >= least).select(*key, "run")).distinct()
    return numbered, frozen.withColumn("frozen", F.lit(True))


def suspects(readings: DataFrame, span: int = 3, factor: float = 5, frozen_run: int = 12) -> DataFrame:
    """Readings that look like a fault: a sudden spike, or part of a run of equal values.

    A spike differs from the median of the readings within `span` hours by more
    than `factor` times their median distance from it, both to six decimals. A
    frozen reading is one of at least `frozen_run` successive equal values of the
    sensor's series, which is all it measured of one parameter in one unit.
    """
    numbered, frozen = _frozen_runs(readings, frozen_run)
    key = [*SERIES, "month", "run"]
    # Parameters and units are never null in readings, so plain equality finds every run.
    judged = _with_neighbours(numbered, span * 3600).withColumn("median_value", _median(F.col("near"))) \
        .withColumn("spread", _median(F.sort_array(F.transform("near", lambda v: F.abs(v - F.col("median_value")))))) \
        .withColumn("spike", F.round(F.abs(F.col("value") - F.col("median_value")), 6) > F.round(factor * F.col("spread"), 6)) \
        .drop("near")
    return judged.join(frozen, key, "left").withColumn("frozen", F.coalesce("frozen", F.lit(False))) \
        .where("spike or frozen") \
        .select("sensor_id", "measured_at", "location_id", "parameter", "units", "value", "median_value", "spike", "frozen")
