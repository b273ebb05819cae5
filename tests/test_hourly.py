"""Hourly means: equal to a model, whatever the batches and the order of arrival."""

import pytest

from aircask.plans import stream_jobs
from aircask.sources.readers import read_table
from tests import brute
from tests.compare import assert_same, rows, spark_rows
from tests.test_readings import typed


def hours(folder):
    best, groups = {}, {}
    for r in brute.table(folder, "pending_files"):
        if brute.eligible(r["path"], r["length"]):
            for line, fields in brute.file_records(r)[3] or []:
                if reading := typed(fields):
                    rank = r["modified"], r["path"].encode(), line
                    if reading[:2] not in best or rank > best[reading[:2]][0]:
                        best[reading[:2]] = rank, reading[2]
    for (_, at), (_, (location, _, _, parameter, units, value)) in best.items():
        groups.setdefault((location, parameter, units, at.replace(minute=0, second=0)), []).append(value)
    return rows((*k, len(v), sum(v) / len(v), max(v)) for k, v in groups.items())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_hours_match_a_model(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    expected = hours(folder)
    assert expected
    assert_same(spark_rows(stream_jobs.hourly_air_quality_stream(spark, folder)), expected, "hours")
