"""Sums of numeric tables of fixed size that every task adds to."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Numbers in one row of a partial table.
SLICE = 6144
SCHEMA = "slice long, sums binary"


def partial_table(table: np.ndarray) -> pa.RecordBatch:
    """A task's own table, in slices; those that are all zero are left out."""
    flat = table.astype(np.float32).reshape(-1)
    slices = [(i, flat[a:a + SLICE]) for i, a in enumerate(range(0, len(flat), SLICE))]
    slices = [(i, s) for i, s in slices if s.any()]
    return pa.RecordBatch.from_arrays([pa.array([i for i, _ in slices], pa.int64()),
                                       pa.array([s.tobytes() for _, s in slices], pa.binary())], ["slice", "sums"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up slices as they stream by, so memory does not depend on the number of tasks."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for key, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total[key] = total.get(key, 0) + np.frombuffer(sums, np.float32).astype(np.float64)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()),
                                      pa.array([v.tobytes() for v in total.values()], pa.binary())], ["slice", "sums"])


def summed_table(partials: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of all partial tables; one table of the given size reaches the driver."""
    out = np.zeros(int(np.prod(shape)))
    for key, sums in partials.repartition("slice").mapInArrow(_added, SCHEMA).collect():
        part = np.frombuffer(sums, np.float64)
        out[key * SLICE:key * SLICE + len(part)] = part
    return out.reshape(shape)
