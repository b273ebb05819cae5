"""Column functions against the standard library: csv.reader, repr, str.strip and line splitting."""

import csv
import io
import sys

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aircask.functions.text import parse_csv_line, render_record, split_lines, strip_line

csv.field_size_limit(sys.maxsize)


def run(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    out = df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()
    return [r.o for r in out]


EDGE_LINES = {
    "a,b,c": ["a", "b", "c"],
    'a,"b,c",d': ["a", "b,c", "d"],
    'a,"b ""q"" z",c': ["a", 'b "q" z', "c"],
    'a,,""': ["a", "", ""],
    ",,": ["", "", ""],
    '""': [""],
    'a,"open,x': ["a", "open,x"],
    'a,"b"x,c': ["a", "bx", "c"],
    'a, "b",c': ["a", ' "b"', "c"],
    "O'Hare": ["O'Hare"],
    "a'b\"c": ["a'b\"c"],
    "a\\b": ["a\\b"],
    "µg/m³": ["µg/m³"],
    "﻿h": ["﻿h"],
}

EDGE_PAYLOADS = {
    "a,b,c": "['a', 'b', 'c']",
    "O'Hare": '["O\'Hare"]',
    "a'b\"c": "['a\\'b\"c']",
    "a\\b": "['a\\\\b']",
    "µg/m³": "['µg/m³']",
    "﻿h": "['\\ufeffh']",
    "a\tb": "['a\\tb']",
}


def test_parse_edge_cases(spark):
    lines = list(EDGE_LINES)
    assert run(spark, lines, parse_csv_line) == [EDGE_LINES[x] for x in lines]


def test_render_edge_cases(spark):
    lines = list(EDGE_PAYLOADS)
    assert run(spark, lines, lambda c: render_record(parse_csv_line(c))) == [EDGE_PAYLOADS[x] for x in lines]


def test_render_leaves_out_null_fields(spark):
    records = {"[]": [], "['']": [""], "['', '']": ["", ""], "['a', 'b']": ["a", None, "b"], "['\\n']": [None, "\n"]}
    assert run(spark, [None, [None], *records.values()], render_record, "array<string>") == [None, "[]", *records]


def test_strip_keeps_inner_space_and_bom(spark):
    values = ["\t a, b \t", "﻿h ", "\x1c x \x1f", "　y ", "​z"]
    assert run(spark, values, strip_line) == [v.strip() for v in values]


def test_split_lines_edges(spark):
    values = ["", "\n", "a", "a\n", "a\n\n", "a\r\nb\rc\nd", "a\r", "a\r\r\n", "x y\n"]
    expected = [[ln[:-1] if ln.endswith("\n") else ln for ln in io.StringIO(v, newline=None)] for v in values]
    assert run(spark, values, split_lines) == expected


line_text = st.text(
    alphabet=st.sampled_from(list('ab ,"\'\\\t') + ["é", "﻿", "\x00", "\x85", "\xa0", "€", "😀", " ", "\x7f"]),
    max_size=30,
).filter(lambda s: "\n" not in s and "\r" not in s)


@settings(max_examples=60, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=40))
def test_parse_and_render_match_stdlib(spark, lines):
    cleaned = [ln.strip() for ln in lines if ln.strip()]
    if not cleaned:
        return
    parsed = run(spark, cleaned, parse_csv_line)
    assert parsed == [next(csv.reader([ln])) for ln in cleaned]
    rendered = run(spark, cleaned, lambda c: render_record(parse_csv_line(c)))
    assert rendered == [repr(next(csv.reader([ln]))) for ln in cleaned]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(" \t\x0b\x0c\x1c\x1d\x1e\x1fab﻿　 \x85")),
                        max_size=12), min_size=1, max_size=30))
def test_strip_matches_str_strip(spark, values):
    assert run(spark, values, strip_line) == [v.strip() for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab\r\n ")), max_size=15), min_size=1, max_size=30))
def test_split_lines_matches_universal_newlines(spark, values):
    expected = [[ln[:-1] if ln.endswith("\n") else ln for ln in io.StringIO(v, newline=None)] for v in values]
    assert run(spark, values, split_lines) == expected
