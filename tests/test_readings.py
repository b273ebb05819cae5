"""Readings, daily summaries and episodes against plain Python models."""

import datetime as dt
import re

import pytest

from aircask.operators import readings as Q
from aircask.plans import air_quality
from tests import brute
from tests.compare import assert_same, rows, spark_rows

UTC = dt.timezone.utc


def typed(fields):
    """(sensor, instant, rest) of a reading; None for a header; False for anything else."""
    fields = [fields[0].removeprefix("\ufeff"), *fields[1:]]
    if fields == Q.COLUMNS:
        return None
    if len(fields) != 9 or not all(re.fullmatch("[0-9]+", f) for f in fields[:2]):
        return False
    when, value = fields[3], fields[8]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-5][0-9]", when):
        return False
    try:
        at = dt.datetime.fromisoformat(when)
    except ValueError:
        return False
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value) or float(value) == -999:
        return False
    return fields[1], at.astimezone(UTC).replace(tzinfo=None), (fields[0], at.date(), at.hour, fields[6], fields[7], float(value))


def readings(folder):
    found, rejected = {}, 0
    landed = [r for r in brute.archive_ingest(folder) if r[3] == "landed" and brute.decode(r[4]) is not None]
    for name, *_, data in sorted(landed, key=lambda r: r[0].encode()):
        for line in brute.physical_lines(brute.decode(data)):
            if line.strip() and (r := typed(brute.parse(line.strip()))) is not None:
                rejected += not r
                if r:
                    found[r[:2]] = r[2]
    return found, rejected


def daily(found):
    groups = {}
    for (sensor, _), (location, day, hour, parameter, units, value) in found.items():
        groups.setdefault((location, parameter, units, day), []).append((sensor, hour, value))
    for key, group in groups.items():
        sensors, hours, values = zip(*group)
        yield *key, len(set(sensors)), len(group), len(set(hours)), sum(values) / len(values), min(values), max(values)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_readings_and_summaries_match_models(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    found, rejected = readings(folder)
    assert found and rejected
    expected = rows((r[0], s, at, r[1], r[3], r[4], r[5]) for (s, at), r in found.items())
    assert_same(spark_rows(air_quality.manifest_readings(spark, folder)), expected, "readings")
    days = list(daily(found))
    assert_same(spark_rows(air_quality.daily_air_quality(spark, folder)), rows(days), "daily")

    limit, spells = 10, []
    for location, *_, day, _, _, _, mean, _, _ in sorted(d for d in days if d[1:3] == ("pm25", "µg/m³") and round(d[7], 6) > limit):
        mean = round(mean, 6)
        if spells and spells[-1][0] == location and (day - spells[-1][2]).days == 1:
            spell = spells[-1]
            spell[2], spell[3] = day, spell[3] + 1
            if mean > spell[4]:
                spell[4:] = mean, day
        else:
            spells.append([location, day, day, 1, mean, day])
    assert_same(spark_rows(air_quality.pollution_episodes(spark, folder, limit=limit)), rows(spells), "episodes")


def test_records_that_are_no_readings_get_a_reason(spark):
    # Made-up records.
    good = ["7", "07", "x", "2024-02-29T23:30:00-05:30", "", "", "pm25", "ug", "+1.50"]
    changes = [{}, {0: "\ufeff7"}, {3: "2023-02-29T00:00:00+00:00"}, {3: "2024-02-29T24:00:00+00:00"}, {3: "2024-02-29T23:30:00Z"},
               {3: "2024-02-29T23:30:00+24:00"}, {0: " 7"}, {1: "٣"}, {8: "-999.0"}, {8: "1."}, {8: "1e3"}, {8: "NaN"}, {8: "1\n"}]
    data = [(i, [c.get(j, f) for j, f in enumerate(good)]) for i, c in enumerate(changes)]
    data += [(90, good[:8]), (91, [*good, ""]), (92, []), (93, Q.COLUMNS), (94, ["\ufeff" + Q.COLUMNS[0], *Q.COLUMNS[1:]])]
    got = {r.n: r for r in Q.check_readings(spark.createDataFrame(data, "n int, fields array<string>")).collect()}
    assert set(got) == {*range(len(changes)), 90, 91, 92}
    assert {n for n, r in got.items() if r.reason is None} == {0, 1}
    assert (got[1].location_id, got[1].sensor_id, got[1].value, got[1].local_hour) == ("7", "07", 1.5, 23)
    assert got[0].measured_at == dt.datetime(2024, 3, 1, 5, 0) and got[0].local_date == dt.date(2024, 2, 29)
