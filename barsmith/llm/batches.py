"""Process Arrow batches of text within a Spark task, a few megabytes at a time."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.columns import text_or_empty

SLICE_BYTES = 2 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def slice_by_size(sizes: pa.Array, target_size: int) -> Iterator[slice]:
    """Return contiguous slices that each fit in ``target_size``, not counting their last item.

    Empty input yields a single empty slice.
    """
    sizes = sizes.fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts), SLICE_BYTES)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply ``kernel`` to batch slices in an Arrow UDF, returning one value per text."""

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _release_memory_after(batches):
            yield from (kernel(texts[row_slice]) for row_slice in slice_texts(texts))

    _set_default_arrow_batch_size(SparkSession.active())
    return apply(text)


def map_documents(
    kernel: Callable[[Batches], Batches], docs: DataFrame, schema: str
) -> DataFrame:
    """Apply ``kernel`` to each partition, passing it sliced batches of ``(doc_id, text)``."""

    def apply(batches: Batches) -> Batches:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"])
        )
        return _release_memory_after(kernel(slices))

    _set_default_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(apply, schema)


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the session already configures it.

    Spark defaults to 64 MB, and each task holds several times that in memory.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, SLICE_BYTES)


def _release_memory_after(items: Iterable) -> Iterator:
    """Yield all items, then release unused Arrow memory, since workers are reused across tasks."""
    yield from items
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to Arrow offsets: the start of each segment, then the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
