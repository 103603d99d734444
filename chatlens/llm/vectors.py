"""Columns of vectors as integer matrices, and sums of matrices over the whole cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = float(1 << 62)


def common_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have (the longer one if two are as common); 0 without vectors."""
    sizes = vectors.filter(F.size(column) > 0).groupBy(F.size(column).alias("length")).count()
    row = sizes.orderBy(F.desc("count"), F.desc("length")).first()
    return row["length"] if row else 0


def scaled_rows(column: pa.Array, length: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be used, and floor(scale * entry) of those as one matrix of whole numbers.

    Left out are NULL vectors, vectors of another length, and those with an entry
    that is NULL, not finite, or too large for a whole number of 64 bits.
    """
    sizes = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    right = sizes == length
    flat = column.filter(pa.array(right)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = np.floor(flat.reshape(-1, length) * scale)
    sound = (np.abs(values) < LARGEST).all(axis=1)
    return np.flatnonzero(right)[sound], values[sound].astype(np.int64)


def cluster_sum(df: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: type) -> np.ndarray:
    """The sum of ``part`` over all batches of ``df``, added up in a tree of tasks; its size does not depend on the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            total += part(batch)
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

    totals = df.mapInArrow(run, "total binary").rdd.map(lambda row: np.frombuffer(row[0], kind).reshape(shape))
    return totals.treeAggregate(np.zeros(shape, kind), np.add, np.add)
