"""Helpers for Python steps that read documents as Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS = 256


class Shared:
    """A vocabulary or a model of bounded size, broadcast to all tasks.

    It travels with the code of its class, so that executors needn't have this package.
    """

    def __init__(self, spark: SparkSession, value):
        self._copy = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @property
    def value(self):
        """A new copy; take it once in each task."""
        return pickle.loads(self._copy.value)


def rows_of(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[list[list]]:
    """The columns of at most `rows` rows at a time, as Python lists, so that few texts are unpacked at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield [column.to_pylist() for column in batch.slice(start, rows).columns]


def map_rows(df: DataFrame, schema: str, make: Callable[[], Callable[..., dict]]) -> DataFrame:
    """Apply a function of column lists to `df`, a few hundred rows at a time.

    `make` runs once in each task and returns that function, which gives a
    dict of output columns for its rows.
    """
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        apply = make()
        for columns in rows_of(batches):
            yield pa.RecordBatch.from_pydict(apply(*columns), schema=types)

    return df.mapInArrow(run, schema)
