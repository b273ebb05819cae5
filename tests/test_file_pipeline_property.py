"""Whole-file property: decode, split, strip, parse and render match the brute-force model.

The file contents are generated and made up for the test.
"""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from aircask.functions.text import render_record
from aircask.operators import records as R
from tests import brute

PIECES = st.sampled_from([b"a", b"b,", b",", b'"', b'""', b"'", b" ", b"\t", b"\r", b"\n", b"\r\n",
                          "é".encode(), "﻿".encode(), b"\x1c", " ".encode(), b"\xff", b"\\", b"x y"])
FILES = st.lists(st.lists(PIECES, max_size=25).map(b"".join), min_size=1, max_size=8)


@settings(max_examples=25, deadline=None)
@given(FILES)
def test_file_pipeline_matches_model(spark, contents):
    when = dt.datetime(2024, 1, 1)
    rows = [(f"pending/f{i}.csv", when, len(c), c) for i, c in enumerate(contents)]
    deliveries = spark.createDataFrame(rows, "path string, modified timestamp, length bigint, content binary")
    files = R.with_records(R.decode_files(deliveries))
    got = sorted(
        (r.file_name, r.line_no, r.payload)
        for r in R.record_rows(files).select("file_name", "line_no", render_record("fields").alias("payload")).collect()
    )
    expected = []
    for path, _, _, content in rows:
        name, ok, _, recs = brute.file_records({"path": path, "content": content})
        if ok:
            expected += [(name, n, repr(fields)) for n, fields in recs]
    assert got == sorted(expected)
    decoded = {r.file_name: r.decoded for r in files.select("file_name", "decoded").collect()}
    assert decoded == {f"f{i}.csv": brute.decode(c) is not None for i, c in enumerate(contents)}
