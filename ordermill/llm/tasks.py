"""Helpers for running NumPy and Arrow code in Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from ordermill.llm.corpus import sanitize_text

_SLICE_BYTES = 2**20


class _PickleByValue:
    def __init__(self, model: object) -> None:
        self.model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object along with its code. Each worker deserializes it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of about 1 MiB each, without splitting any individual text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to slices of the ``text`` column in an Arrow UDF. It must return one value per text."""

    @arrow_udf(result_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                yield func(texts[row_slice])

    return apply_to_slices(sanitize_text())


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a matrix with one row per list, zero-padded to ``width``."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column by splitting ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
