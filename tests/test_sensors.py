"""Air-quality index, sensor histories and suspect readings against plain Python models."""

import datetime as dt
from itertools import groupby
from statistics import fmean, median

import pytest

from aircask.operators import sensors as S
from aircask.operators.air_index import INDEX, LIMITS, air_index
from aircask.plans import air_quality
from tests.compare import assert_same, rows, spark_rows
from tests.test_readings import readings

START = dt.datetime(2024, 1, 31, 20)


def scaled(value, limits):
    if value <= 0:
        return 0.0
    for i in range(6):
        if value <= limits[i + 1]:
            return INDEX[i] + (value - limits[i]) / (limits[i + 1] - limits[i]) * (INDEX[i + 1] - INDEX[i])
    return 500.0


def index_model(found):
    """found: (location, date, hour, parameter, units, value)."""
    hours = {}
    for location, day, hour, parameter, units, value in found:
        if parameter in LIMITS and units == ("µg/m³" if parameter.startswith("pm") else "ppm"):
            hours.setdefault((location, day, parameter), {}).setdefault(hour, []).append(value)
    subs = {}
    for key, by_hour in hours.items():
        means = {h: fmean(v) for h, v in by_hour.items()}
        if key[2].startswith("pm"):
            level = fmean(means.values())
        elif key[2] in ("o3", "co"):
            spells = [fmean(means[h + i] for i in range(8)) for h in range(17) if all(h + i in means for i in range(8))]
            if not spells:
                continue
            level = max(spells)
        else:
            level = max(means.values())
        subs[key] = level, scaled(level, LIMITS[key[2]])
    return [(*k, *v, max(o[1] for p, o in subs.items() if p[:2] == k[:2])) for k, v in subs.items()]


def suspect_model(found, span=3, factor=5, frozen_run=12):
    """found: (sensor, time, location, parameter, units, value)."""
    series = {}
    for row in sorted(found):
        series.setdefault((row[0], row[3], row[4]), []).append(row)
    for group in series.values():
        frozen = set()
        for _, run in groupby(group, key=lambda r: r[5]):
            run = list(run)
            if len(run) >= frozen_run:
                frozen |= {r[1] for r in run}
        for sensor, at, location, parameter, units, value in group:
            near = [r[5] for r in group if abs(r[1] - at) <= dt.timedelta(hours=span)]
            middle = median(near)
            spike = round(abs(value - middle), 6) > round(factor * median(abs(v - middle) for v in near), 6)
            if spike or at in frozen:
                yield sensor, at, location, parameter, units, value, middle, spike, at in frozen


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_index_and_suspects_match_models(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    found, _ = readings(folder)
    assert_same(spark_rows(air_quality.air_quality_index(spark, folder)), rows(index_model(found.values())), "index")
    suspects = suspect_model([(s, at, r[0], *r[3:]) for (s, at), r in found.items()])
    assert_same(spark_rows(air_quality.suspect_readings(spark, folder)), rows(suspects), "suspects")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_every_reading_lies_in_one_period(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    found, _ = readings(folder)
    times = {}
    for sensor, at in found:
        times.setdefault(sensor, []).append(at)
    periods = {}
    for r in air_quality.sensor_history(spark, folder).collect():
        periods.setdefault(r.sensor_id, []).append(r)
    assert periods.keys() == times.keys()
    for sensor, own in periods.items():
        own.sort(key=lambda r: r.valid_from)
        assert all(a.valid_to < b.valid_from and a[3:9] != b[3:9] for a, b in zip(own, own[1:]))
        for r in own:
            inside = [at for at in times[sensor] if r.valid_from <= at <= r.valid_to]
            assert len(inside) == r.n_readings
            assert all((found[sensor, at][0], *found[sensor, at][3:5]) == (r.location_id, r.parameter, r.units) for at in inside)


def test_index_of_few_hours_and_high_levels(spark):
    # Made-up readings: ozone for eight hours with and without a gap, dust beyond the scale, other units, a negative value.
    day, found = dt.date(2024, 3, 1), []
    found += [("1", day, h, "o3", "ppm", 0.01 * h) for h in (*range(3, 11), 12, 13)]
    found += [("2", day, h, "o3", "ppm", 0.2) for h in (0, 1, 2, 3, 5, 6, 7, 8)]
    found += [("1", day, 4, "pm25", "µg/m³", 900.0), ("1", day, 4, "pm25", "ppm", 1.0), ("2", day, 4, "pm10", "µg/m³", -3.0),
              ("2", day, 4, "no2", "ppm", 0.1), ("2", day, 4, "no2", "ppm", 0.3), ("2", day, 5, "no", "ppm", 0.3)]
    schema = "location_id string, local_date date, local_hour int, parameter string, units string, value double"
    assert_same(spark_rows(air_index(spark.createDataFrame(found, schema))), rows(index_model(found)), "index")
    assert air_index(spark.createDataFrame([], schema)).count() == 0


def test_periods_join_across_months_and_end_with_changes(spark):
    # Made-up sensors: one that returns to its first place, one with coordinates that are no numbers.
    places = ["a"] * 40 + ["b"] * 3 + ["a"] * 40
    found = [("1", START + dt.timedelta(days=2 * i), "7", p, "1.0" if i % 2 else "1", "2", "o3", "ppm") for i, p in enumerate(places)]
    found += [("2", START + dt.timedelta(hours=i), "7", "", lat, "2", "o3", "ppm") for i, lat in enumerate(["", "x", "1e3", "5"])]
    schema = "sensor_id string, measured_at timestamp, location_id string, location string, lat string, lon string, " \
             "parameter string, units string"
    got = sorted((r.sensor_id, r.valid_from, r.valid_to, r.location, r.lat, r.n_readings)
                 for r in S.history(spark.createDataFrame(found, schema)).collect())
    at = [r[1] for r in found]
    assert got == [("1", at[0], at[39], "a", 1.0, 40), ("1", at[40], at[42], "b", 1.0, 3), ("1", at[43], at[82], "a", 1.0, 40),
                   ("2", at[83], at[85], "", None, 3), ("2", at[86], at[86], "", 5.0, 1)]


def test_suspects_across_parts_of_time(spark):
    # Made-up readings: values that freeze over the turn of several months, and spikes near the edges of time parts.
    found = []
    for i in range(400):
        at = START + dt.timedelta(hours=i * (1 if i < 250 else 40))
        value = 3.0 if 250 <= i < 330 or i % 50 > 37 else float(i % 7) + (90 if i % 24 in (3, 4) else 0)
        found.append(("1", at, "7", "o3", "ppm", value))
        found.append(("1", at + dt.timedelta(minutes=1), "7", "co", "ppm", float(i // 11)))
        found.append(("2", at, "7", "o3", "ppm", float(i // 12)))
    schema = "sensor_id string, measured_at timestamp, location_id string, parameter string, units string, value double"
    for settings in [(3, 5, 12), (1, 2, 13), (30, 1, 11)]:
        got = spark_rows(S.suspects(spark.createDataFrame(found, schema), *settings))
        assert_same(got, rows(suspect_model(found, *settings)), str(settings))
