"""Gzip decompression and UTF-8 checks of binary columns, batched through Arrow.

Spark has no SQL function for gzip, and its text source decompresses by file
suffix and fails (or silently drops) whole files on corrupt input. Here each
object is decompressed on its own inside `mapInArrow`, so one bad object yields
an error value instead of failing the job, and no partial text is ever returned.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


CHUNK = 64 << 10


def gunzip(data: bytes) -> bytes:
    """Decompress one or more whole gzip members; anything else raises ValueError."""
    if not data:
        raise ValueError("no gzip data")
    parts, view, start = [], memoryview(data), 0
    while start < len(data):
        member = zlib.decompressobj(wbits=31)
        try:
            # Fixed-size pieces, so that what follows a member is never copied more than once.
            while not member.eof and start < len(data):
                parts.append(member.decompress(view[start:start + CHUNK]))
                start += CHUNK
            parts.append(member.flush())
        except zlib.error as exc:
            raise ValueError(f"bad gzip data: {exc}") from None
        if not member.eof:
            raise ValueError("truncated gzip member")
        start = min(start, len(data)) - len(member.unused_data)
    return b"".join(parts)


def first_bad_utf8(data: bytes) -> int | None:
    """Byte offset where the first invalid UTF-8 sequence starts, or None if valid."""
    try:
        data.decode("utf-8")
    except UnicodeDecodeError as exc:
        return exc.start
    return None


DECODED_FIELDS = [
    ("ok", pa.bool_(), T.BooleanType()),
    ("n_bytes", pa.int64(), T.LongType()),
    ("text", pa.string(), T.StringType()),
    ("error", pa.string(), T.StringType()),
    ("bad_offset", pa.int64(), T.LongType()),
]
# Decoded bytes that are put together in one Arrow batch. A worker holds a few times as much, whatever its input.
MAX_BATCH_BYTES = 4 << 20


def _decode_one(blob: bytes | None, compressed: bool) -> tuple:
    if blob is None:
        return (False, None, None, "no content", None)
    if compressed:
        try:
            blob = gunzip(blob)
        except ValueError as exc:
            return (False, None, None, str(exc), None)
    bad = first_bad_utf8(blob)
    if bad is not None:
        return (False, len(blob), None, f"invalid UTF-8 at byte {bad}", bad)
    return (True, len(blob), blob.decode("utf-8"), None, None)


def decode_content(df: DataFrame, content: str = "content", gzipped: str | None = None,
                   keep: list[str] | None = None, with_text: bool = True) -> DataFrame:
    """Decode a binary column to text, decompressing rows where `gzipped` is true.

    Adds ok, n_bytes (decoded byte count, also set for invalid UTF-8), text (null
    unless ok), error and bad_offset (first invalid UTF-8 byte). Columns in `keep`
    pass through; the binary column itself is dropped. With `with_text` false
    the text column is always null, for checks that only need the verdict, so
    decoded files are not shipped back from the Python workers.
    """
    keep = list(keep or [c for c in df.columns if c != content])
    flag = gzipped or "__gzipped"
    source = df.select(*keep, F.col(content).alias("__content"),
                       (F.col(gzipped) if gzipped else F.lit(False)).alias(flag))
    out_schema = T.StructType(
        [source.schema[name] for name in keep]
        + [T.StructField(name, spark_type) for name, _, spark_type in DECODED_FIELDS]
    )
    names = keep + [name for name, _, _ in DECODED_FIELDS]

    def emit(batch: pa.RecordBatch, lo: int, hi: int, rows: list) -> pa.RecordBatch:
        cols = [batch.column(name).slice(lo, hi - lo) for name in keep]
        for i, (_, typ, _) in enumerate(DECODED_FIELDS):
            cols.append(pa.array([r[i] for r in rows], type=typ))
        return pa.RecordBatch.from_arrays(cols, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blobs = batch.column("__content")
            flags = batch.column(flag)
            lo, rows, size = 0, [], 0
            for i in range(batch.num_rows):
                row = _decode_one(blobs[i].as_py(), bool(flags[i].as_py()))
                if not with_text:
                    row = row[:2] + (None,) + row[3:]
                rows.append(row)
                size += row[1] or 0
                if size >= MAX_BATCH_BYTES:
                    yield emit(batch, lo, i + 1, rows)
                    lo, rows, size = i + 1, [], 0
            if rows or batch.num_rows == 0:
                yield emit(batch, lo, batch.num_rows, rows)

    return source.mapInArrow(run, out_schema)


def gunzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress `content` where `gzipped` is true, keeping other rows' bytes as they are.

    The other columns pass through. `error` says why a row has no content; `gzipped`
    is dropped. Rows come out a few at a time, so that few files are ever held decompressed.
    """
    for batch in batches:
        flags = batch.column("gzipped")
        others = [c for c in batch.schema.names if c not in ("content", "gzipped")]
        lo, data, errors, size = 0, [], [], 0
        for i, blob in enumerate(batch.column("content")):
            blob, error = blob.as_py(), None
            if blob is None:
                error = "no content"
            elif flags[i].as_py():
                try:
                    blob = gunzip(blob)
                except ValueError as exc:
                    blob, error = None, str(exc)
            data.append(blob)
            errors.append(error)
            size += len(blob or b"")
            if size >= MAX_BATCH_BYTES or i + 1 == batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(lo, len(data)) for c in others] + [pa.array(data, pa.binary()), pa.array(errors, pa.string())],
                    names=[*others, "content", "error"])
                lo, data, errors, size = i + 1, [], [], 0
