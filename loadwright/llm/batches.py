"""Helpers for processing Arrow text batches in size-bounded slices within Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from loadwright.llm.frames import sanitise_text

SLICE_BYTES = 1 << 21
SLICE_ROWS = 1 << 15


def make_text_udf(
    batch_fn: Callable[[pa.StringArray], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies `batch_fn` to slices of non-null strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return lambda text: arrow_udf(apply, return_type)(sanitise_text(text))


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of at most `SLICE_ROWS` whole rows and roughly `target_bytes` bytes each."""
    weights = np.maximum(pc.binary_length(texts).to_numpy(), target_bytes // SLICE_ROWS)
    starts = np.cumsum(weights) - weights
    boundaries = np.flatnonzero(np.diff(starts // target_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, as in `sizes_to_offsets`."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of `values`, delimited by `offsets`, into one Arrow binary value."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the words with their source row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    row_indices = pc.list_parent_indices(word_lists).to_numpy()
    return words.dictionary_encode().filter(is_non_empty), row_indices[is_non_empty]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values` and return the integer codes and the distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, model: object) -> None:
        self.pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)
