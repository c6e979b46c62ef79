"""Evaluate a corpus-wide query for every word sequence in every document.

Emitting one row per sequence would shuffle many times the size of the corpus. Instead, each task
deduplicates the sequences in a chunk of documents and sends each one, as an entry of a few bytes in
a packed message, to its hash bucket. A bucket receives all entries for its sequences and replies
only to those with a nonzero result. Replies are grouped by chunk (the ``piece`` column) and combined
with the chunk's serialized state (the ``is_memo`` row) to produce per-document rows.

Even a sequence that occurs in a third of the documents costs only one entry per chunk, and the
bucket count scales with the corpus, so both bucket and chunk groups stay small. More buckets mean
fewer entries per message, so chunk and bucket sizes also grow with the square root of the corpus
size, up to a limit.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from salesmart.llm.arrays import (
    CHUNK_BYTES,
    counts_to_offsets,
    to_binary_array,
    get_lengths,
    to_list_array,
    iter_chunk_slices,
    flatten_text_bytes,
)
from salesmart.llm.frames import KEY_COLUMNS
from salesmart.runtime import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

# Target bytes of source text covered by one message, and the maximum chunk size used to reach that
# target. Each bucket receives the entries for about two chunks' worth of text.
TEXT_BYTES_PER_MESSAGE = 1024
MAX_CHUNK_BYTES = 16 << 20

_MESSAGE_SCHEMA = "bucket bigint, piece binary, is_memo boolean, body binary"
_ADDRESS_FIELDS = [("item", "<u4"), ("check", "<u4")]
_REPLY_DTYPE = np.dtype([("item", "<u4"), ("answer", "<i8")])


@dataclass(frozen=True)
class ChunkItems:
    """The sequences extracted from a chunk, with ``counts[d]`` items for row ``d`` of ``documents``.

    ``firsts`` holds the index of each item's first occurrence. Only first occurrences are shuffled,
    along with their payload fields in ``facts``.
    """

    documents: pa.RecordBatch
    counts: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    facts: dict[str, np.ndarray]


@dataclass(frozen=True)
class ItemResults:
    """The result for each item in a chunk, and whether it duplicates an earlier item there."""

    documents: pa.RecordBatch
    bounds: np.ndarray
    values: np.ndarray
    seen_before: np.ndarray


class CensusQuery(ABC):
    """Base class for corpus-wide queries: extract items, evaluate buckets, then build the output.

    ``facts`` defines the payload fields of an entry, and ``schema`` is the output schema.
    """

    facts: list[tuple[str, str]]
    schema: str

    @abstractmethod
    def items(self, chunk: pa.RecordBatch) -> ChunkItems:
        """Extract the items to query from a chunk of documents sorted by key."""

    @abstractmethod
    def answer(self, entries: np.ndarray) -> np.ndarray:
        """Return an integer result for each entry in a bucket. Most results should be 0.

        The ``check`` field holds the low 32 bits of the entry's hash.
        """

    @abstractmethod
    def report(self, results: ItemResults) -> pa.RecordBatch:
        """Build the output rows for a chunk."""


def first_occurrence_indices(*keys: np.ndarray) -> np.ndarray:
    """Return, for each position, the first index with the same values in all ``keys``."""
    order = np.lexsort(keys) if len(keys) > 1 else np.argsort(keys[0])
    is_group_start = np.arange(len(order)) == 0
    for key in keys:
        sorted_key = key[order]
        is_group_start[1:] |= sorted_key[1:] != sorted_key[:-1]
    first_indices = np.empty_like(order)
    first_indices[order] = np.minimum.reduceat(order, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    return first_indices


def _iter_byte_positions(offsets: np.ndarray, record_size: int) -> Iterator[np.ndarray]:
    """Yield the packed positions of every record's first byte, then its second byte, and so on.

    Messages use a byte-stream-split layout, which groups zero bytes so they compress well.
    """
    counts = np.diff(offsets)
    positions = np.repeat(offsets[:-1], counts) * (record_size - 1) + np.arange(
        offsets[-1]
    )
    strides = np.repeat(counts, counts)
    for _ in range(record_size):
        yield positions
        positions += strides


def _pack(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize records into one message body per range in ``offsets``."""
    record_size = records.itemsize
    data = np.empty(records.nbytes, np.uint8)
    for byte_idx, positions in enumerate(_iter_byte_positions(offsets, record_size)):
        data[positions] = records.view(np.uint8)[byte_idx::record_size]
    return to_binary_array(data, offsets * record_size)


def _unpack(bodies: pa.ChunkedArray, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize message bodies into a flat record array and per-message offsets."""
    data, byte_offsets = flatten_text_bytes(bodies.combine_chunks())
    record_size = dtype.itemsize
    records = np.empty_like(data)
    for byte_idx, positions in enumerate(
        _iter_byte_positions(byte_offsets // record_size, record_size)
    ):
        records[byte_idx::record_size] = data[positions]
    return records.view(dtype), byte_offsets // record_size


def _build_message_table(
    bucket_ids: Sequence, chunk_ids: Sequence, is_state: bool, bodies: Sequence
) -> pa.Table:
    types = {
        "bucket": pa.int64(),
        "piece": pa.binary(),
        "is_memo": pa.bool_(),
        "body": pa.binary(),
    }
    columns = [bucket_ids, chunk_ids, pa.repeat(is_state, len(bodies)), bodies]
    return pa.table(columns, names=list(types)).cast(pa.schema(types))


def _serialize_chunk_state(items: ChunkItems) -> bytes:
    """Serialize a chunk's documents and each item's distance back to its first occurrence."""
    back_distances = (np.arange(len(items.firsts)) - items.firsts).astype(np.int32)
    state = items.documents.append_column(
        "back", to_list_array(back_distances, counts_to_offsets(items.counts))
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, state.schema, options=options) as writer:
        writer.write_batch(state)
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class _CensusRunner:
    question: CensusQuery
    piece_bytes: int
    buckets: int

    @property
    def layout(self) -> np.dtype:
        return np.dtype(_ADDRESS_FIELDS + self.question.facts)

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_bytes = self.piece_bytes
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["text"], chunk_bytes)
        )
        for chunk_idx, chunk in enumerate(chunks):
            hasher = xxhash.xxh3_128(
                f"{TaskContext.get().partitionId()}.{chunk_idx}".encode()
            )
            for key in KEY_COLUMNS:
                hasher.update(chunk[key].to_numpy().tobytes())
            yield from self._address(
                hasher.digest(), self.question.items(chunk)
            ).to_batches()

    def _address(self, chunk_id: bytes, items: ChunkItems) -> pa.Table:
        unique_indices = np.flatnonzero(items.firsts == np.arange(len(items.firsts)))
        bucket_ids = (items.hashes[unique_indices] >> np.uint64(32)).astype(
            np.int64
        ) % self.buckets
        bucket_ids, unique_indices = np.divmod(
            np.sort(bucket_ids << 32 | unique_indices), 1 << 32
        )
        entries = np.empty(len(unique_indices), self.layout)
        entries["item"], entries["check"] = unique_indices, items.hashes[
            unique_indices
        ].astype(np.uint32)
        for name, values in items.facts.items():
            entries[name] = values[unique_indices]
        starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        bodies = _pack(entries, np.append(starts, len(unique_indices)))
        requests = _build_message_table(
            bucket_ids[starts], pa.repeat(chunk_id, len(starts)), False, bodies
        )
        state_message = _build_message_table(
            [int.from_bytes(chunk_id) % self.buckets],
            [chunk_id],
            True,
            [_serialize_chunk_state(items)],
        )
        return pa.concat_tables([requests, state_message]).combine_chunks()

    def reply(self, messages: pa.Table) -> pa.Table:
        is_state = messages["is_memo"].to_numpy()
        requests = messages.filter(~is_state)
        entries, offsets = _unpack(requests["body"], self.layout)
        results = self.question.answer(entries)
        nonzero_indices = np.flatnonzero(results)
        replies = np.empty(len(nonzero_indices), _REPLY_DTYPE)
        replies["item"], replies["answer"] = (
            entries["item"][nonzero_indices],
            results[nonzero_indices],
        )
        bodies = _pack(replies, nonzero_indices.searchsorted(offsets))
        reply_messages = _build_message_table(
            requests["bucket"], requests["piece"], False, bodies
        )
        output_tables = [
            reply_messages.filter(get_lengths(bodies) > 0),
            messages.filter(is_state).cast(reply_messages.schema),
        ]
        return pa.concat_tables(output_tables).combine_chunks()

    def receive(self, messages: pa.Table) -> pa.Table:
        is_state = messages["is_memo"].to_numpy()
        (state_bytes,) = messages["body"].filter(is_state).to_pylist()
        state = pa.ipc.open_stream(state_bytes).read_next_batch()
        replies, _ = _unpack(messages["body"].filter(~is_state), _REPLY_DTYPE)
        back_distances = state["back"].flatten().to_numpy()
        values = np.zeros(len(back_distances), np.int64)
        values[replies["item"]] = replies["answer"]
        offsets = counts_to_offsets(get_lengths(state["back"]))
        values = values[np.arange(len(back_distances)) - back_distances]
        results = ItemResults(
            state.drop_columns("back"), offsets, values, back_distances > 0
        )
        return pa.Table.from_batches([self.question.report(results)])


def count_corpus_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, which ``run_census`` uses to size chunks and buckets."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def run_census(texts: DataFrame, query: CensusQuery, corpus_bytes: int) -> DataFrame:
    """Run ``query`` over all rows of ``texts`` and return its output rows.

    ``texts`` must have the ``KEY_COLUMNS`` and at most ``corpus_bytes`` of text. Partitions are
    sorted first so that a task retried after executor loss produces the same chunks.
    """
    target_chunk_bytes = math.isqrt(corpus_bytes * TEXT_BYTES_PER_MESSAGE // 2)
    chunk_bytes = min(max(target_chunk_bytes, CHUNK_BYTES), MAX_CHUNK_BYTES)
    num_buckets = max(
        math.ceil(corpus_bytes / (2 * chunk_bytes)), 4 * get_shuffle_partitions(texts)
    )
    runner = _CensusRunner(query, chunk_bytes, num_buckets)
    return (
        texts.sortWithinPartitions(*KEY_COLUMNS)
        .mapInArrow(runner.send, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(lambda messages: runner.reply(messages), _MESSAGE_SCHEMA)
        .repartition(get_shuffle_partitions(texts), "piece")
        .groupBy("piece")
        .applyInArrow(lambda messages: runner.receive(messages), query.schema)
    )
