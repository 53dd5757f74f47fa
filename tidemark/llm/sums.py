"""Adding up arrays of a fixed size that tasks make from their share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE = 1 << 14
_SCHEMA = "slice int, amounts binary"


def add_up(rows: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``make(batches)`` over all tasks, as ``size`` doubles.

    Tasks' arrays are shuffled and added in slices, so the caller receives one array
    however many tasks there are.
    """

    def slices(arrays: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(arrays), pa.int32()),
                                           pa.array([a.tobytes() for a in arrays.values()], pa.binary())], ["slice", "amounts"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.asarray(make(batches), np.float64)
        yield slices({i: whole[i * SLICE:(i + 1) * SLICE] for i in range(-(-size // SLICE))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, amounts in zip(batch.column("slice").to_pylist(), batch.column("amounts").to_pylist(), strict=True):
                sums[i] = sums.get(i, 0) + np.frombuffer(amounts)
        yield slices(sums)

    total = np.zeros(size)
    for row in rows.mapInArrow(cut, _SCHEMA).repartition("slice").mapInArrow(add, _SCHEMA).collect():
        total[row["slice"] * SLICE:(row["slice"] + 1) * SLICE] = np.frombuffer(row["amounts"])
    return total
