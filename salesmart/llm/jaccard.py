"""Exact Jaccard similarity self-join on word shingles, indexed by a token-group matrix.

The index follows Li, Yu and Koudas, "LES3: learning-based exact set similarity search", 2021.
Two sets are linked if their Jaccard similarity meets the threshold.

1. Compute the document frequency of every shingle and deduplicate identical shingle sets. Prune
   sets that have too many unique shingles to meet the threshold with any other set.
2. Partition the remaining sets into bounded-size groups of similar sets. Each group stores the
   union of its tokens and the token membership of each set.
3. Generate candidate group pairs by prefix filtering. Linked sets must share one of their rarest
   tokens, so only those rows of the token-group matrix are joined. Frequent tokens are skipped.
4. Verify the candidates. A set's overlap with a group's union is an upper bound on its overlap
   with each member, so exact overlaps are computed only for sets whose bound meets the threshold.
5. Emit a spanning forest and link counts for each group pair, rather than all document pairs.

A family (cluster) of near-duplicates can span any number of groups. The sets linked to its hub,
the most representative set, are already connected, so their groups are not compared to each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from salesmart.functions.columns import column
from salesmart.llm.arrays import (
    counts_to_offsets,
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
    key_columns,
    select_keyed_texts,
    short_lived_shuffles,
)
from salesmart.llm.words import Words, sequence_hashes
from salesmart.operators.graph import (
    connected_components,
    local_connected_components,
    add_component_id,
)
from salesmart.operators.joins import lookup
from salesmart.runtime import (
    materialize,
    materialize_result,
    register_pickle_by_value,
    get_shuffle_partitions,
)

register_pickle_by_value(__name__)

# Approximate upper limits on the number of tokens and sets in a group.
TOKENS_PER_GROUP = 1 << 17
SETS_PER_GROUP = 512
# Number of cells in each dense matrix block used to compute overlaps.
_CELLS_PER_BATCH = 1 << 21
_SET_COLUMNS = ["node", "copies", "own_tokens"]

Batches = Iterator[pa.RecordBatch]


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text under ``width`` is one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    lengths = np.minimum(words.counts, width)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    shingle_lengths = np.repeat(lengths, counts)
    hashes = np.empty(len(starts), np.uint64)
    for length in np.unique(lengths[lengths > 0]):
        mask = shingle_lengths == length
        hashes[mask] = sequence_hashes(word_hashes, starts[mask], length)
    per_text = map(np.sort, np.split(hashes, counts_to_offsets(counts)[1:-1]))
    return [np.concatenate([arr[:1], arr[1:][arr[1:] != arr[:-1]]]) for arr in per_text]


def _min_overlap(ratio: Fraction, sizes: np.ndarray) -> np.ndarray:
    """Return the minimum overlap for each set size, ``ceil(ratio * size)``."""
    return -(-sizes * ratio.numerator // ratio.denominator)


@dataclass(frozen=True)
class _ShingleFrequencyQuery(CensusQuery):
    """Count the other documents that contain each shingle.

    Counts are reported only for documents with enough shared shingles to meet the threshold.
    """

    width: int
    threshold: Fraction

    facts = [("documents", "<u4")]
    schema = """key_id bigint, key_text bigint, doc_id bigint, n_shingles bigint, set_key binary,
        others array<bigint>"""

    def items(self, piece: pa.RecordBatch) -> ChunkItems:
        sets = _shingle_sets(piece["text"], self.width)
        sizes = np.array(list(map(len, sets)))
        hashes = np.concatenate(sets)
        documents = (
            piece.select([*KEY_COLUMNS, "doc_id"])
            .append_column("n_shingles", pa.array(sizes))
            .append_column(
                "set_key", pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets])
            )
        )
        first_idx = first_occurrence_indices(hashes)
        return ChunkItems(
            documents, sizes, hashes, first_idx, {"documents": np.bincount(first_idx)}
        )

    def answer(self, entries: np.ndarray) -> np.ndarray:
        # Shingles with colliding ``check`` hashes are counted together, which can only overcount.
        first_idx = first_occurrence_indices(entries["check"])
        return (
            np.bincount(first_idx, entries["documents"])[first_idx].astype(np.int64) - 1
        )

    def report(self, results: ItemResults) -> pa.RecordBatch:
        shared_counts = np.diff(counts_to_offsets(results.values > 0)[results.bounds])
        is_candidate = shared_counts >= _min_overlap(
            self.threshold, np.diff(results.bounds)
        )
        indices = pa.array(np.arange(len(shared_counts)), mask=~is_candidate)
        other_doc_counts = to_list_array(results.values, results.bounds).take(indices)
        return results.documents.append_column("others", other_doc_counts)


@dataclass(frozen=True)
class _Group:
    """A sparse matrix with one row per set. ``cells`` holds indices into the sorted ``union``."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    cells: np.ndarray

    @classmethod
    def read(cls, stored: pa.StructScalar) -> "_Group":
        return cls(**{name: value.values.to_numpy() for name, value in stored.items()})

    def restricted(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, column) coordinates of the submatrix for the given ``union`` indices."""
        token_to_column = np.full(len(self.union), -1)
        token_to_column[tokens] = np.arange(len(tokens))
        columns = token_to_column[self.cells]
        return (
            offsets_to_group_ids(counts_to_offsets(self.sizes))[columns >= 0],
            columns[columns >= 0],
        )


def _to_dense_matrix(
    rows: np.ndarray, columns: np.ndarray, row_mask: np.ndarray, start: int, end: int
) -> np.ndarray:
    matrix = np.zeros((len(row_mask), end - start), np.float32)
    in_range = (columns >= start) & (columns < end)
    matrix[rows[in_range], columns[in_range] - start] = 1
    return matrix[row_mask]


@dataclass(frozen=True)
class _TokenGroupMatrix:
    """Operations for building and searching the token-group matrix."""

    width: int
    threshold: Fraction
    group_sets: int

    def order_tokens(self, batches: Batches) -> Batches:
        """Sort each set's tokens by ascending frequency and assign the set to a family.

        The family id is the smallest token whose frequency is close to the set's median. Tokens
        from edits are rarer and boilerplate is more frequent, so neither splits a family.
        Sets with fewer ``edits`` are more representative of their family.
        """
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            sorted_tokens, families, edit_counts = [], [], []
            for tokens, freqs in zip(
                _shingle_sets(chunk["text"], self.width), chunk["others"]
            ):
                tokens = tokens.view(np.int64)
                freqs = freqs.values.to_numpy()
                order = np.argsort(freqs, kind="stable")
                median = freqs[order[len(order) // 2]]
                families.append(
                    tokens[(2 * freqs >= median) & (freqs <= 2 * median)][0]
                )
                edit_counts.append(np.count_nonzero(2 * freqs < median))
                sorted_tokens.append(tokens[order])
            new_columns = {
                "family": families,
                "edits": edit_counts,
                "tokens": sorted_tokens,
            }
            yield pa.record_batch(
                {name: chunk[name] for name in _SET_COLUMNS} | new_columns
            )

    def build_group(self, members: pa.Table) -> pa.Table:
        """Build a group and its matrix rows for the prefix tokens of its sets.

        Positional filter: the overlap of two sets is limited to the tokens from their first shared
        token onward. This gives an upper bound, ``reach``, on the size of the other set.
        """
        sets = members["tokens"].combine_chunks()
        tokens = sets.flatten().to_numpy()
        sizes = get_lengths(sets)
        n_unshared = members["own_tokens"].to_numpy()
        counts = np.maximum(
            sizes - _min_overlap(self.threshold, sizes) + 1 - n_unshared, 0
        )
        positions = concat_ranges(n_unshared, counts)
        size = np.repeat(sizes, counts)
        size_factor = 1 + 1 / self.threshold
        prefixes = {
            "token": tokens[
                np.repeat(counts_to_offsets(sizes)[:-1], counts) + positions
            ],
            "size": size,
            "reach": (size - positions)
            * size_factor.numerator
            // size_factor.denominator
            - size,
        }
        rows = pa.table(prefixes).group_by("token", use_threads=False)
        rows = rows.aggregate([("size", "min"), ("reach", "max")]).rename_columns(
            list(prefixes)
        )

        union, cells = np.unique(tokens, return_inverse=True)
        nodes = members["node"].to_numpy()
        copies = members["copies"].to_numpy()
        fields = vars(_Group(nodes, copies, sizes, union, cells))
        group = {
            "group": members["group"][:1],
            "core": members["core"][:1],
            "sets": pa.StructArray.from_arrays(
                [pa.array([v]) for v in fields.values()], fields
            ),
            "rare": to_list_array(
                rows.to_struct_array().combine_chunks(), counts_to_offsets([len(rows)])
            ),
        }
        return pa.table(group)

    def links(self, left: _Group, right: _Group) -> np.ndarray:
        """Return the adjacency matrix between the sets of two groups, which may be the same."""
        _, *common_idx = np.intersect1d(
            left.union, right.union, True, return_indices=True
        )
        sides = []
        for group, tokens in zip((left, right), common_idx):
            rows, columns = group.restricted(tokens)
            upper_bound = np.bincount(rows, minlength=len(group.sizes))
            sides.append(
                (
                    rows,
                    columns,
                    upper_bound >= _min_overlap(self.threshold, group.sizes),
                )
            )
        candidate_masks = [mask for _, _, mask in sides]
        overlaps = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
        if all(map(np.any, candidate_masks)):
            step = _CELLS_PER_BATCH // max(overlaps.shape)
            for span in pairwise(
                [*range(0, len(common_idx[0]), step), len(common_idx[0])]
            ):
                product = (
                    _to_dense_matrix(*sides[0], *span)
                    @ _to_dense_matrix(*sides[1], *span).T
                )
                overlaps[np.ix_(*candidate_masks)] += product.astype(np.int64)
        union_sizes = left.sizes[:, None] + right.sizes - overlaps
        is_similar = (
            overlaps * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )
        return is_similar & (left.nodes[:, None] != right.nodes)

    def open_groups(self, batches: Batches) -> Batches:
        """Verify each group pair, emitting each linked set's local root and document link count."""
        for batch in batches:
            results = [np.empty((3, 0), np.int64)]
            for left, right in zip(
                map(_Group.read, batch[0]), map(_Group.read, batch[1])
            ):
                adjacency = self.links(left, right)
                rows, columns = np.nonzero(adjacency)
                nodes = left.nodes
                counts = adjacency @ right.copies
                if left.nodes[0] != right.nodes[0]:
                    columns += len(left.nodes)
                    nodes = np.r_[nodes, right.nodes]
                    counts = np.r_[counts, left.copies @ adjacency]
                roots = nodes[local_connected_components(len(nodes), rows, columns)]
                results.append(np.array([nodes, roots, counts])[:, counts > 0])
            yield pa.record_batch(list(np.hstack(results)), ["node", "leader", "links"])


def _deduplicate_sets(shingle_counts: DataFrame, threshold: Fraction) -> DataFrame:
    """Deduplicate non-empty shingle sets into one ``node`` each, recording its first document.

    ``others`` is null for sets that cannot link to any other set.
    """
    sets = (
        shingle_counts.where("n_shingles > 0 AND others IS NOT NULL")
        .groupBy("set_key", "n_shingles")
        .agg(
            count("*").alias("copies"),
            F.min(struct(*KEY_COLUMNS, "doc_id")).alias("first"),
            first("others").alias("others"),
        )
        .withColumn(
            "own_tokens", F.size(F.filter("others", lambda n: n < col("copies")))
        )
    )
    size = col("n_shingles")
    is_candidate = (
        size - col("own_tokens")
    ) * threshold.denominator >= size * threshold.numerator
    new_columns = {
        "node": monotonically_increasing_id(),
        "others": when(is_candidate, col("others")),
    }
    return materialize(sets.withColumns(new_columns), "shingle-sets")


def _build_candidate_sets(
    texts: DataFrame, sets: DataFrame, matrix: _TokenGroupMatrix
) -> DataFrame:
    """Return the sets that may link, with their sorted tokens and family id."""
    candidates = sets.where("others IS NOT NULL").select(
        "first.key_id", "first.key_text", *_SET_COLUMNS, "others"
    )
    members = top_n_per_key(texts, KEY_COLUMNS).join(candidates, KEY_COLUMNS)
    schema = """node bigint, copies bigint, own_tokens int, family bigint, edits bigint,
        tokens array<bigint>"""
    members = materialize(
        members.mapInArrow(matrix.order_tokens, schema), "group-members"
    )
    return members.withColumn("core", lit(None).cast("bigint"))


def _find_large_families(
    members: DataFrame, matrix: _TokenGroupMatrix, *aggs: Column
) -> DataFrame:
    """Return the families that span multiple groups, with the group count in ``parts``."""
    group_fraction = greatest(
        F.size("tokens") / TOKENS_PER_GROUP, lit(1 / matrix.group_sets)
    )
    num_groups = ceil(F.sum(group_fraction.cast("decimal(18,6)"))).alias("parts")
    return members.groupBy("family").agg(num_groups, *aggs).where("parts > 1")


def _with_cores(members: DataFrame, matrix: _TokenGroupMatrix) -> DataFrame:
    """Set ``core`` to the hub's component id for sets that link to the hub of a large family.

    The hubs are self-joined first, so families with connected hubs share one core.
    """
    representative = min_by("node", struct("edits", -F.size("tokens"), "node")).alias(
        "node"
    )
    hubs = materialize(_find_large_families(members, matrix, representative), "hubs")
    if hubs.isEmpty():
        return members
    hubs = materialize(members.join(hubs, "node", "left_semi"), "hubs")
    hub_links = _search_candidate_pairs(
        _materialize_groups(hubs, matrix), matrix
    ).select("node", "leader")
    hubs = add_component_id(
        hubs.select("family", "node", "tokens"), "node", hub_links, "component"
    )

    overlap = F.size(array_intersect("tokens", "hub")).cast("bigint")
    total_size = F.size("tokens").cast("bigint") + F.size("hub")
    size_factor = 1 + 1 / matrix.threshold
    is_linked = overlap * size_factor.numerator >= total_size * size_factor.denominator
    with_hub = lookup(
        members, hubs.selectExpr("family", "component", "tokens AS hub"), "family"
    )
    with_core = with_hub.withColumn("core", when(is_linked, col("component")))
    with_core = with_core.withColumn("family", coalesce("core", "family"))
    return materialize(with_core.select(*members.columns), "group-members")


def _materialize_groups(members: DataFrame, matrix: _TokenGroupMatrix) -> DataFrame:
    """Build and materialize the groups, hash-partitioning each large family across several."""
    bucket = pmod(xxhash64("node"), coalesce("parts", lit(1)))
    fields = ", ".join(f"`{name}`: array<bigint>" for name in _Group.__annotations__)
    schema = f"""group bigint, core bigint, sets struct<{fields}>,
        rare array<struct<token: bigint, size: bigint, reach: bigint>>"""
    groups = (
        lookup(members, _find_large_families(members, matrix), "family")
        .withColumn("group", xxhash64("family", bucket))
        .groupBy("group", "core")
        .applyInArrow(lambda rows: matrix.build_group(rows), schema)
    )
    return materialize(groups, "token-groups")


def _candidate_pairs(groups: DataFrame) -> DataFrame:
    """Return the group pairs ``a`` <= ``b`` that share a prefix token and pass the size filter.

    The smaller set of a link always has ``reach >= size``, so only those rows are indexed. Groups
    with the same core are aggregated into one unit for the first join, so they are never paired
    with each other.
    """
    rows = groups.selectExpr(
        "group", "core", "coalesce(core, group) AS unit", "inline(rare)"
    )
    probes = rows.selectExpr(
        "group AS a", "core", "token", "size AS a_size", "reach AS a_reach"
    )
    index_entries = rows.where("reach >= size").drop("core")
    unit_bounds = index_entries.groupBy("token", "unit").agg(
        F.min("size"), F.max("reach")
    )
    size_filter = "size <= a_reach AND a_size <= reach"
    return (
        lookup(
            probes, unit_bounds.toDF("token", "unit", "size", "reach"), "token", "inner"
        )
        .where(f"{size_filter} AND NOT core <=> unit")
        .drop("size", "reach")
        .join(index_entries, ["token", "unit"])
        .where(size_filter)
        .select(least("a", "group").alias("a"), greatest("a", "group").alias("b"))
        .distinct()
    )


def _search_candidate_pairs(groups: DataFrame, matrix: _TokenGroupMatrix) -> DataFrame:
    """Verify all candidate group pairs and return ``node``, ``leader`` and ``links``."""
    pairs = _candidate_pairs(groups)
    for side in "ab":
        sets = groups.select(
            col("group").alias(side), col("sets").alias(f"sets_{side}")
        )
        pairs = pairs.repartition(get_shuffle_partitions(groups), side).join(sets, side)
    schema = "node bigint, leader bigint, links bigint"
    links = pairs.select("sets_a", "sets_b").mapInArrow(matrix.open_groups, schema)
    return materialize(links, "set-links")


def _assign_components(
    texts: DataFrame, matrix: _TokenGroupMatrix, count_links: bool
) -> DataFrame:
    query = _ShingleFrequencyQuery(matrix.width, matrix.threshold)
    shingle_counts = materialize(
        run_census(texts, query, count_corpus_bytes(texts)), "shingle-counts"
    )
    sets = _deduplicate_sets(shingle_counts, matrix.threshold)
    members = _build_candidate_sets(texts, sets, matrix)
    if not count_links:
        members = _with_cores(members, matrix)
    links = _search_candidate_pairs(_materialize_groups(members, matrix), matrix)
    edges = links.select("node", "leader").union(
        members.select("node", "core").dropna()
    )

    set_components = (
        sets.select("node", "set_key", "copies", "first")
        .join(connected_components(edges), "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    leaders = set_components.groupBy("component").agg(F.min("first").alias("leader"))
    sets_with_leader = lookup(set_components, leaders, "component")
    leader = coalesce("leader", struct(*KEY_COLUMNS, "doc_id"))
    return lookup(shingle_counts, sets_with_leader, "set_key").select(
        *KEY_COLUMNS,
        "doc_id",
        "n_shingles",
        leader["doc_id"].alias("component_id"),
        expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
        (leader == struct(*KEY_COLUMNS, "doc_id")).alias("is_leader"),
    )


def _materialize_components(
    texts: DataFrame,
    width: int,
    threshold: float,
    group_sets: int,
    count_links: bool = False,
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles have at least one word, and the threshold lies in (0, 1]."
        )
    matrix = _TokenGroupMatrix(
        width, Fraction(threshold).limit_denominator(1_000_000), group_sets
    )
    spark = texts.sparkSession
    with short_lived_shuffles(spark):
        return materialize_result(
            spark, lambda: _assign_components(texts, matrix, count_links), "classes"
        )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = False,
    group_sets: int = SETS_PER_GROUP,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ASCII letters are lowercased, and shingles are compared by 64-bit hash. Returns one row per
    input row with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the row's
    connected component. ``group_sets`` only affects performance. ``count_links`` adds ``n_links``,
    the number of other rows each row links to, which requires comparing all groups of a large
    family with each other.

    A text with fewer than ``width`` words is a single shingle. Texts that are null or have no
    words never link. Duplicate rows link to each other. ``component_id`` is null only if all ids
    in the component are null. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    components = _materialize_components(
        texts, width, threshold, group_sets, count_links
    )
    return components.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, with all its columns.

    Texts with no words are never treated as near-duplicates. Rows with the same id and text are
    deduplicated, using the other columns as a tiebreaker. Different texts with the same id are
    ordered by text hash.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    leaders = (
        _materialize_components(texts, width, threshold, SETS_PER_GROUP)
        .where("is_leader")
        .select(*KEY_COLUMNS)
    )
    non_text_columns = [column(name) for name in docs.columns if name != text_column]
    rows = docs.select(
        *key_columns(id_column, text_column),
        xxhash64(to_json(struct(*non_text_columns))).alias("rest"),
        struct(*map(column, docs.columns)).alias("row"),
    )
    return (
        top_n_per_key(rows, KEY_COLUMNS, ["rest"])
        .join(leaders.distinct(), KEY_COLUMNS)
        .select("row.*")
    )
