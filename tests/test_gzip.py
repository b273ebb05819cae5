"""The gzip and UTF-8 helpers that run inside Arrow batches."""

import gzip
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aircask.functions.gzip import first_bad_utf8, gunzip


@given(st.lists(st.binary(max_size=200), min_size=1, max_size=4))
def test_members_are_concatenated(parts):
    assert gunzip(b"".join(gzip.compress(p) for p in parts)) == b"".join(parts)


def test_faults_raise():
    good = gzip.compress(b"hello\n")
    bad_crc = good[:-8] + bytes([good[-8] ^ 1]) + good[-7:]
    for blob in (b"", good[:-3], bad_crc, b"plain text", good + b"junk", good + b"\x00\x00"):
        with pytest.raises(ValueError):
            gunzip(blob)


def test_raw_deflate_is_not_gzip():
    with pytest.raises(ValueError):
        gunzip(zlib.compress(b"abc"))


@pytest.mark.parametrize("data,offset", [
    (b"abc", None), ("﻿h".encode(), None), (b"a\xffb", 1), (b"ok\xe2\x82", 2), (b"\xed\xa0\x80", 0),
    (b"xx\xc0\xaf", 2), (b"\xf4\x90\x80\x80", 0), ("µg/m³".encode() + b"\x80", 7),
])
def test_first_bad_utf8_offset(data, offset):
    assert first_bad_utf8(data) == offset
