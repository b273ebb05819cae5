"""Sinks: named files in one flat folder, and ordered newline-terminated text.

Named files are written by the executors that hold the bytes, through the
Arrow file-system layer (local disk, HDFS or S3 URIs). Each file is first
written under a hidden temporary name and then renamed, so a reader of the
folder never sees half a file, and a retried task simply rewrites the same
name with the same bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filesystem(folder: str):
    """The Arrow file system that holds a folder, and the folder's path there."""
    from pyarrow import fs

    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder[len("file:"):]
    return fs.LocalFileSystem(), folder


def write_named_files(df: DataFrame, folder: str, name: str = "file_name",
                      content: str = "content", keep: list[str] | None = None,
                      unpack: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None) -> DataFrame:
    """Write each row's `content` as the file `<folder>/<name>`; lazy.

    Returns a frame of (keep..., name, n_bytes written) that performs the writes
    when it is evaluated; rows with null content are not written. A storage error
    fails the task, so that Spark tries it again.
    Names must be unique per call: one flat folder holds one file per name.

    `unpack` turns all of `df`'s columns into the bytes to write and a text column
    `error`, which is returned too. It runs in the task that writes, so unpacked
    bytes go straight to their file.
    """
    keep = [c for c in (keep or []) if c != name]
    source = df if unpack else df.select(*keep, name, content)
    out_schema = T.StructType(
        [source.schema[c] for c in keep]
        + ([T.StructField("error", T.StringType())] if unpack else [])
        + [
            T.StructField(name, T.StringType()),
            T.StructField("n_bytes", T.LongType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = filesystem(folder)
        store.create_dir(base, recursive=True)
        passed = keep + (["error"] if unpack else [])
        for batch in unpack(batches) if unpack else batches:
            names = batch.column(name).to_pylist()
            blobs = batch.column(content)
            written = []
            for i, fname in enumerate(names):
                blob = blobs[i].as_py()
                if blob is None:
                    written.append(None)
                    continue
                final = f"{base}/{fname}"
                tmp = f"{base}/.{uuid.uuid4().hex}.tmp"  # short, as names may be as long as the store allows
                with store.open_output_stream(tmp) as out:
                    out.write(blob)
                store.move(tmp, final)
                written.append(len(blob))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in passed]
                + [pa.array(names, pa.string()), pa.array(written, pa.int64())],
                names=passed + [name, "n_bytes"],
            )

    return source.mapInArrow(run, out_schema)


def write_ordered_text(df: DataFrame, order_col: str, text_col: str, path: str, records_per_file: int = 250_000) -> None:
    """Write `text_col` as UTF-8 lines, LF-terminated, in the order of `order_col`, which numbers the rows.

    Each `records_per_file` numbers fill one file, in a folder of its own whose
    name has the file's number in 19 digits. Reading the files back in the order of
    their paths gives the lines in order, however many there are.
    """
    part = F.lpad(F.floor(F.col(order_col) / records_per_file).cast("string"), 19, "0")
    (
        df.select(part.alias("part"), order_col, F.col(text_col).alias("value"))
        .repartition("part")
        .sortWithinPartitions("part", order_col)
        .select("part", "value")
        .write.mode("errorifexists")
        .partitionBy("part")
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .text(path)
    )
