"""NumPy and Arrow helpers for vectorized text processing in chunks of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from salesmart.functions.columns import column
from salesmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Target bytes of text per chunk. Documents are never split, so a chunk can exceed this size.
CHUNK_BYTES = 2 << 20


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element in a flat array delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, or 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_size`` text bytes, list elements or structs each."""
    row_sizes = (
        np.ones(len(values)) if pa.types.is_struct(values.type) else get_lengths(values)
    )
    chunk_ids = counts_to_offsets(row_sizes)[:-1] // chunk_size
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute_fn: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    piece_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to each chunk of ``source``.

    Existing columns with the same names are replaced. Only ``source`` is sent to the Python worker.
    """
    output_schema = StructType.fromDDL(schema)
    output_names = output_schema.names

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_chunk_slices(batch, piece_size):
                yield pa.StructArray.from_arrays(
                    compute_fn(batch[row_slice]), output_names
                )
                pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in filters on its output.
    result = arrow_udf(compute_batches, output_schema).asNondeterministic()(source)
    passthrough_names = [
        name for name in df.columns if name.lower() not in output_names
    ]
    aliased_columns = [
        column(name).alias(f"_{i}") for i, name in enumerate(passthrough_names)
    ]
    computed_df = df.select(*aliased_columns, result.alias("result"))
    return computed_df.select(*computed_df.columns[:-1], "result.*").toDF(
        *passthrough_names, *output_names
    )
