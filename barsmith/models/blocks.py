"""Convert Arrow batches of return vectors to dense NumPy blocks on executors."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

# Maximum number of doubles per dense block (32 MB).
BLOCK_CELLS = 4_000_000


def block_rows(width: int) -> int:
    """Return the number of rows per block for vectors of ``width`` entries."""
    return max(1, BLOCK_CELLS // max(width, 2000))


def to_dense(vectors: pa.RecordBatch, axis: np.ndarray) -> np.ndarray:
    """Build a vector-by-day matrix over the sorted ``axis``, filling missing days with 0."""
    days = vectors["days"].flatten().to_numpy()
    rows = np.repeat(
        np.arange(vectors.num_rows), vectors["days"].value_lengths().to_numpy()
    )
    columns = np.minimum(np.searchsorted(axis, days), len(axis) - 1)
    on_axis = axis[columns] == days
    matrix = np.zeros((vectors.num_rows, len(axis)))
    matrix[rows[on_axis], columns[on_axis]] = (
        vectors["returns"].flatten().to_numpy()[on_axis]
    )
    return matrix


def dense_blocks(
    batches: Batches, axis: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield bounded-size slices of ``batches``, each with its dense matrix."""
    rows_per_block = block_rows(len(axis))
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_block):
            vectors = batch.slice(start, rows_per_block)
            yield vectors, to_dense(vectors, axis)


def top_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the top ``k`` scores in each row, highest first."""
    k = min(k, scores.shape[1])
    columns = np.argpartition(scores, -k, axis=1)[:, -k:]
    order = np.argsort(
        -np.take_along_axis(scores, columns, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(columns, order, axis=1)
