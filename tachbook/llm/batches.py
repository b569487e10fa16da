"""Helpers for processing Arrow batches in size-bounded chunks and converting text to NumPy buffers."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 1024**2


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: pa.DataType,
    chunk_size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to non-null strings or lists, chunked by ``iter_chunks``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch, chunk_size))

    # The UDF is deterministic, but marking it nondeterministic stops Spark from duplicating the call in filters.
    return arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(values)


def iter_chunks(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of whole strings or lists.

    Each chunk has at most ``chunk_size`` bytes or list elements, excluding its last value.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    chunk_ids = lengths_to_offsets(length_func(values).to_numpy())[:-1] // chunk_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes. Note that ``bytes.split`` and ``bytes.lower`` only handle ASCII."""
    return texts.cast(pa.large_binary()).to_pylist()


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of concatenated sequences to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def time_major_order(lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Compute a time-major ordering of concatenated sequences, without padding.

    Returns the indices of all first elements, then all second elements and so on, plus the offsets of these
    time steps. Sequences are sorted longest first, so the active ones are a prefix of the previous step.
    """
    starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    return (
        starts[np.arange(len(time_steps)) - step_offsets[time_steps]] + time_steps,
        step_offsets.tolist(),
    )
