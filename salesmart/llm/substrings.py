"""Substring deduplication: remove passages seen earlier in the corpus, using fixed-block anchors.

1. Index each document by its non-overlapping blocks of half a window. Every window contains one
   complete block, so probing the index with the block-sized n-gram at every word finds both
   occurrences of every repeat.
2. Expand each hit to the surrounding windows and compare those by hashes of over 96 bits.
   Each window is compared only with its earliest occurrence, which avoids generating hit pairs.
3. Merge overlapping or adjacent duplicate windows into maximal spans and remove them from the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesmart.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    get_lengths,
    to_list_array,
    offsets_to_group_ids,
    iter_chunk_slices,
    concat_ranges,
)
from salesmart.llm.census import (
    ItemResults,
    ChunkItems,
    CensusQuery,
    count_corpus_bytes,
    first_occurrence_indices,
    run_census,
)
from salesmart.llm.frames import (
    KEY_COLUMNS,
    top_n_per_key,
    select_keyed_texts,
    short_lived_shuffles,
)
from salesmart.llm.words import Words, sequence_hashes
from salesmart.operators.joins import lookup
from salesmart.runtime import (
    materialize,
    release_materialized,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class _Spans:
    """End-exclusive word spans, sorted by row within the chunk and then by position."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def read(cls, column: pa.ListArray) -> "_Spans":
        starts, ends = (
            field.to_numpy().astype(np.int64) for field in column.flatten().flatten()
        )
        return cls(
            offsets_to_group_ids(counts_to_offsets(get_lengths(column))), starts, ends
        )

    def merged(self) -> "_Spans":
        """Merge overlapping or adjacent spans. No span may be nested inside an earlier one."""
        is_group_start = np.ones(len(self.rows), bool)
        is_group_start[1:] = (self.rows[1:] != self.rows[:-1]) | (
            self.starts[1:] > self.ends[:-1]
        )
        return _Spans(
            self.rows[is_group_start],
            self.starts[is_group_start],
            self.ends[np.roll(is_group_start, -1)],
        )

    def beside_keys(
        self, documents: pa.RecordBatch, column_name: str
    ) -> pa.RecordBatch:
        """Return the keys of the documents that have spans, with the spans in ``column_name``."""
        offsets = np.searchsorted(self.rows, np.arange(len(documents) + 1))
        fields = [self.starts.astype(np.int32), self.ends.astype(np.int32)]
        column = to_list_array(
            pa.StructArray.from_arrays(fields, ["start", "end"]), offsets
        )
        return (
            documents.select(KEY_COLUMNS)
            .append_column(column_name, column)
            .filter(np.diff(offsets) > 0)
        )


def _block_size(window: int) -> int:
    return (window + 1) // 2


@dataclass(frozen=True)
class _AnchorMatcher(CensusQuery):
    """Find the start positions of n-grams that match an indexed block and occur at least twice."""

    window: int

    facts = [("repeated", "?"), ("indexed", "?")]
    schema = f"key_id bigint, key_text bigint, hits {_SPANS_SCHEMA}"

    def items(self, chunk: pa.RecordBatch) -> ChunkItems:
        words = Words.of(chunk["text"])
        block_size = _block_size(self.window)
        counts = np.where(words.counts >= self.window, words.counts - block_size + 1, 0)
        hashes = sequence_hashes(
            words.hashes(), concat_ranges(words.bounds[:-1], counts), block_size
        )
        first_indices = first_occurrence_indices(hashes)
        is_indexed = np.zeros(len(hashes), bool)
        is_indexed[first_indices[concat_ranges(0, counts) % block_size == 0]] = True
        facts = {
            "repeated": np.bincount(first_indices, minlength=len(first_indices)) > 1,
            "indexed": is_indexed,
        }
        return ChunkItems(
            chunk.select(KEY_COLUMNS), counts, hashes, first_indices, facts
        )

    def answer(self, entries: np.ndarray) -> np.ndarray:
        first_indices = first_occurrence_indices(entries["check"])
        occurrences = np.bincount(first_indices, 1 + entries["repeated"])
        return (
            (occurrences > 1) & (np.bincount(first_indices, entries["indexed"]) > 0)
        )[first_indices]

    def report(self, results: ItemResults) -> pa.RecordBatch:
        hits = np.flatnonzero(results.values)
        rows = offsets_to_group_ids(results.bounds)[hits]
        starts = hits - results.bounds[rows]
        return (
            _Spans(rows, starts, starts + 1)
            .merged()
            .beside_keys(results.documents, "hits")
        )


@dataclass(frozen=True)
class _WindowMatcher(CensusQuery):
    """Find the windows around anchor hits that also occur earlier in the corpus."""

    window: int

    facts = [("proof", "<u8"), ("key_id", "<i8"), ("key_text", "<i8")]
    schema = f"key_id bigint, key_text bigint, repeats {_SPANS_SCHEMA}"

    def _windows(self, documents: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and start of each window that has a hit in its first block of words."""
        hits = _Spans.read(documents["hits"])
        starts = np.maximum(hits.starts - _block_size(self.window) + 1, 0)
        ends = np.minimum(
            hits.ends, documents["n_words"].to_numpy()[hits.rows] - self.window + 1
        )
        start_ranges = _Spans(hits.rows, starts, ends).merged()
        counts = start_ranges.ends - start_ranges.starts
        return np.repeat(start_ranges.rows, counts), concat_ranges(
            start_ranges.starts, counts
        )

    def items(self, chunk: pa.RecordBatch) -> ChunkItems:
        chunk = chunk.take(
            np.unique(
                first_occurrence_indices(
                    *(chunk[key].to_numpy() for key in KEY_COLUMNS)
                )
            )
        )
        words = Words.of(chunk["text"])
        documents = chunk.select([*KEY_COLUMNS, "hits"]).append_column(
            "n_words", pa.array(words.counts)
        )
        rows, starts = self._windows(documents)
        word_hashes = words.hashes()
        hashes, secondary_hashes = (
            sequence_hashes(word_hashes, words.bounds[rows] + starts, self.window, seed)
            for seed in (1, 2)
        )
        facts = {"proof": secondary_hashes} | {
            key: chunk[key].to_numpy()[rows] for key in KEY_COLUMNS
        }
        counts = np.bincount(rows, minlength=len(chunk))
        return ChunkItems(
            documents,
            counts,
            hashes,
            first_occurrence_indices(hashes, secondary_hashes),
            facts,
        )

    def answer(self, entries: np.ndarray) -> np.ndarray:
        order = np.lexsort([entries["key_text"], entries["key_id"]])
        earliest = np.empty_like(order)
        earliest[order] = order[
            first_occurrence_indices(entries["check"][order], entries["proof"][order])
        ]
        return np.any(
            [entries[key] != entries[key][earliest] for key in KEY_COLUMNS], axis=0
        )

    def report(self, results: ItemResults) -> pa.RecordBatch:
        is_duplicate = (results.values > 0) | results.seen_before
        rows, starts = (
            values[is_duplicate] for values in self._windows(results.documents)
        )
        repeats = _Spans(rows, starts, starts + self.window).merged()
        return repeats.beside_keys(results.documents, "repeats")


def _remove_spans_from_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Remove each repeated span, including its trailing whitespace, from the text."""
    words = Words.of(batch["text"])
    repeats = _Spans.read(batch["repeats"])
    word_offsets = words.bounds[repeats.rows]
    word_starts = np.append(words.starts, len(words.data))
    starts = word_starts[word_offsets + repeats.starts]
    ends = np.minimum(
        word_starts[word_offsets + repeats.ends], words.byte_bounds[repeats.rows + 1]
    )

    def sum_per_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(repeats.rows, values, len(batch)).astype(np.int64)

    byte_offsets = words.byte_bounds - counts_to_offsets(sum_per_row(ends - starts))
    deduplicated = to_binary_array(
        np.delete(words.data, concat_ranges(starts, ends - starts)), byte_offsets
    )
    columns = {
        "doc_id": batch["doc_id"],
        "text": pc.if_else(
            batch["text"].is_valid(), deduplicated.cast(pa.string()), None
        ),
        "n_words": words.counts,
        "n_removed": sum_per_row(repeats.ends - repeats.starts),
        "repeats": to_list_array(
            batch["repeats"].flatten(), counts_to_offsets(get_lengths(batch["repeats"]))
        ),
    }
    return pa.record_batch(columns)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        _remove_spans_from_batch(batch[rows])
        for batch in batches
        for rows in iter_chunk_slices(batch["text"])
    )


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower position in the same document.
    Returns one row per input row: ``doc_id``, the remaining ``text`` with its original whitespace,
    ``n_words``, ``n_removed``, and ``repeats`` as end-exclusive spans of word indices.

    Null texts stay null and have zero words; texts shorter than a window are unchanged. Null ids
    sort last. Different texts with the same id are ordered by hash. Rows with the same id and text
    count as one document and each receive its result. Other columns are ignored, and empty input
    produces empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    texts = select_keyed_texts(docs, id_column, text_column)
    corpus_bytes = count_corpus_bytes(texts)
    with short_lived_shuffles(docs.sparkSession):
        hits = run_census(texts, _AnchorMatcher(window), corpus_bytes)
        hits = materialize(top_n_per_key(hits, KEY_COLUMNS), "anchor-hits")
        repeats = run_census(
            lookup(texts, hits, KEY_COLUMNS, "inner"),
            _WindowMatcher(window),
            corpus_bytes,
        )
        repeats = materialize(top_n_per_key(repeats, KEY_COLUMNS), "repeats")
        release_materialized(hits)
    schema = f"doc_id bigint, text string, n_words bigint, n_removed bigint, repeats {_SPANS_SCHEMA}"
    return (
        lookup(texts, repeats, KEY_COLUMNS)
        .drop(*KEY_COLUMNS)
        .mapInArrow(_remove_spans, schema)
    )
