"""One scale from 0 to 500 for the air of a location and day, whatever the pollutants measured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Index values at which the slope changes, and each pollutant's concentration there.
INDEX = [0, 50, 100, 150, 200, 300, 500]
LIMITS = {
    "pm25": [0, 9, 35.4, 55.4, 125.4, 225.4, 325.4],
    "pm10": [0, 54, 154, 254, 354, 424, 604],
    "o3": [0, 0.054, 0.07, 0.085, 0.105, 0.2, 0.604],
    "co": [0, 4.4, 9.4, 12.4, 15.4, 30.4, 50.4],
    "no2": [0, 0.053, 0.1, 0.36, 0.649, 1.249, 2.049],
    "so2": [0, 0.035, 0.075, 0.185, 0.304, 0.604, 1.004],
}
DUST = ["pm25", "pm10"]
# Pollutants that are judged by their worst eight hours in a row.
SLOW_GASES = ["o3", "co"]


def _on_scale(concentration: Column, limits: list[float]) -> Column:
    """The index of a concentration: straight lines between the limits, level before and after them."""
    scale = F.when(concentration <= limits[0], float(INDEX[0]))
    for low, high, start, end in zip(limits, limits[1:], INDEX, INDEX[1:]):
        scale = scale.when(concentration <= high, start + (concentration - low) * (end - start) / (high - low))
    return scale.otherwise(float(INDEX[-1]))


def air_index(readings: DataFrame) -> DataFrame:
    """(location_id, local_date, parameter, concentration, sub_index, day_index).

    Readings of a location are averaged by clock hour first. Dust counts by the
    mean of a day's hours, ozone and carbon monoxide by their highest mean over
    eight hours in a row (days without such a spell have no row), other gases
    by their highest hour. The day's index is that of its worst pollutant.
    Other pollutants and units are left out.
    """
    parameter = F.col("parameter")
    dust = parameter.isin(DUST) & (F.col("units") == "µg/m³")
    gas = parameter.isin([p for p in LIMITS if p not in DUST]) & (F.col("units") == "ppm")
    day = ["location_id", "local_date", "parameter"]
    hours = readings.where(dust | gas).groupBy(*day, "local_hour").agg(F.avg("value").alias("mean"))
    # Each hour with the seven after it.
    spell = Window.partitionBy(*day).orderBy("local_hour").rangeBetween(0, 7)
    days = hours.withColumn("spell", F.when(F.count("*").over(spell) == 8, F.avg("mean").over(spell))) \
        .groupBy(*day).agg(F.avg("mean").alias("mean"), F.max("mean").alias("peak"), F.max("spell").alias("spell"))
    concentration = F.when(parameter.isin(DUST), F.col("mean")).when(parameter.isin(SLOW_GASES), F.col("spell")) \
        .otherwise(F.col("peak"))
    sub_index = F.coalesce(*[F.when(parameter == name, _on_scale(F.col("concentration"), limits))
                             for name, limits in LIMITS.items()])
    return days.select(*day, concentration.alias("concentration")).where("concentration is not null") \
        .withColumn("sub_index", sub_index) \
        .withColumn("day_index", F.max("sub_index").over(Window.partitionBy("location_id", "local_date")))
