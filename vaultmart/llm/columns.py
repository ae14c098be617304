"""Columns computed in Python tasks from Arrow batches, a few hundred rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows handed to a function at once; bounds a task's memory when texts are long.
SLICE_ROWS = 256


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of at most ``rows`` rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def values(column: pa.Array) -> list:
    """A column's values; arrays of numbers as numpy arrays."""
    if not pa.types.is_list(column.type) or not pa.types.is_primitive(column.type.value_type):
        return column.to_pylist()
    numbers, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().fill_null(0).to_numpy()
    ends = np.cumsum(sizes)
    return [numbers[end - size : end] for end, size in zip(ends, sizes)]


def with_columns(
    df: DataFrame, inputs: Sequence[str], make: Callable[[], Callable], made: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` (or its columns in ``keep``) with those declared in ``made``, which replace any of the same name.

    ``made`` is a DDL string.  ``make`` runs once in each task and returns a function that takes one list
    per input column and returns one list or array per made column.  An array of
    numbers comes as a numpy array, empty for null.
    """
    fields = StructType.fromDDL(made).fields
    names = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    schema = StructType([df.schema[c] for c in kept] + fields)
    types = [f.type for f in to_arrow_schema(StructType(fields))]
    read = list(dict.fromkeys([*kept, *inputs]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for part in slices(batches):
            results = work(*[values(part.column(c)) for c in inputs])
            arrays = [part.column(c) for c in kept]
            arrays += [pa.array(v, t) for v, t in zip(results, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return df.select(*read).mapInArrow(run, schema)
