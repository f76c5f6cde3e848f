"""Helpers for applying Python functions to Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Python objects use several times more memory than Arrow data, so only this many rows are
# converted at a time.
ROWS_PER_SLICE = 256

Batch = pa.Array | pa.RecordBatch


def iter_slices(batch: Batch, rows: int = ROWS_PER_SLICE) -> Iterator[Batch]:
    for start in range(0, len(batch), rows):
        yield batch.slice(start, rows)


def map_slices(
    func: Callable[..., Iterable],
    return_type: str,
    *cols: Column | str,
    rows: int = ROWS_PER_SLICE,
) -> Column:
    """Apply ``func`` to slices of ``cols`` as an Arrow UDF with the DDL type ``return_type``.

    ``func`` takes one list per column and returns one value per row, with structs as tuples. Only
    ``cols`` are serialized to Python; the rest of each row stays in the JVM.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for chunks in zip(*(iter_slices(array, rows) for array in arrays)):
                values = func(*(chunk.to_pylist() for chunk in chunks))
                yield pa.array(list(values), arrow_type)

    return F.arrow_udf(apply, spark_type)(*cols)


def map_rows(func: Callable[..., Any], return_type: str, *cols: Column | str) -> Column:
    """Like ``map_slices``, but call ``func`` once per row."""
    return map_slices(partial(map, func), return_type, *cols)


def index_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one index array."""
    return np.arange(counts.sum()) + (starts - counts.cumsum() + counts).repeat(counts)
