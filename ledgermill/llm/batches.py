"""Helpers for converting texts and vectors between Arrow batches and NumPy inside a task."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from ledgermill.llm.columns import sanitize_text

# Intermediate arrays use about 50 times the memory of the input text.
_SLICE_BYTES = 2 << 20

# A task holds several off-heap copies of each Arrow batch, and the default batch size is 64 MB.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply ``func`` to slices of about 2 MB of whole texts, returning one result per text. Nulls are treated as empty.

    As a side effect, sets a small Arrow batch byte limit on the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)

    @arrow_udf(result_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes = pc.binary_length(texts).to_numpy()
            for start, end in run_bounds((np.cumsum(sizes) - sizes) // _SLICE_BYTES):
                yield func(texts[start:end])
        # Release unused memory because the worker process outlives the task.
        pa.default_memory_pool().release_unused()

    return map_slices(sanitize_text(text))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first position and wherever any key changes."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def run_bounds(*keys: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and end offsets of each run of equal keys."""
    return list(pairwise([*np.flatnonzero(run_starts(*keys)).tolist(), len(keys[0])]))


def align_batches_to_keys(
    batches: Iterator[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that rows with the same key are never split across batches."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*pending, batch])
            last_start, _ = run_bounds(
                *[batch[name].to_numpy() for name in key_columns]
            )[-1]
            pending = [batch[last_start:]]
            if last_start:
                yield batch[:last_start]
    yield from pending


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix
