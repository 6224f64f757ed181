"""Exact Jaccard self-join on word shingles, using the grouped prefix join (Bouros, Ge and Mamoulis, 2012).

With shingles ordered by ascending document frequency, two sets that meet the threshold must share a shingle
among the first few of each, their *prefixes*. The join has these steps:

1. Deduplicate identical sets.
2. Prune sets whose prefix shingles occur nowhere else, as they can't match. One compact shuffle prunes most sets.
3. Order the shingles of the remaining sets by frequency. Sets with the same size and prefix form a *group*.
4. Partition each group into the home *cell* of its most frequent prefix shingle, and replicate it to the
   higher-frequency cells that contain one of its prefix shingles at a size and position that could match.
5. In each tile of a cell, filter pairs of groups, then expand only the passing pairs into member pairs
   and verify them.

Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.functions.sql import exprs, aliased_columns
from tickloom.llm.frames import (
    salted_join,
    measured,
    deduplicate_by_id,
    quoted_columns,
    split_by_id_bitmap,
    expand_struct,
)
from tickloom.llm.hashing import hash_shingles, split_words, build_translation_table
from tickloom.llm.ragged import RaggedArray, concat_ranges
from tickloom.llm.tasks import (
    Columns,
    map_groups,
    map_slices,
    sliced_udf,
    sanitize_text,
)
from tickloom.llm.tiles import find_components_in_tiles, join_in_tiles
from tickloom.operators.reuse import materialize

TRANSLATION_TABLE = build_translation_table(b" \t\n\v\f\r")

SHINGLE_WORDS = 5
MIN_JACCARD = 0.8

# Approximate upper limits on the number of sets and shingles per block.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 19

BUCKET_SHINGLES = 3_000_000
SCREENING_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class JaccardThreshold:
    """The minimum similarity as the fraction ``top / bottom``, so that all bounds use exact integer arithmetic."""

    top: int
    bottom: int

    def prefix_length(self, size: str) -> str:
        """Return SQL for the prefix length: one more than the most unshared shingles a matching set can have."""
        return f"({size} * {self.bottom - self.top} div {self.bottom} + 1)"

    def largest_partner(self, size: str, remaining: str) -> str:
        """Return SQL for the maximum size of a set that can match with an overlap of at most ``remaining`` shingles."""
        return f"({remaining} * {self.top + self.bottom} div {self.top} - {size})"

    def is_met(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Return whether pairs of sets with the given overlap and summed sizes meet the threshold."""
        return self.bottom * overlap >= self.top * (summed_sizes - overlap)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_jaccard: float = MIN_JACCARD,
    *,
    count_links: bool = True,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Cluster documents by linking all pairs whose shingle sets have a Jaccard similarity of at least ``min_jaccard``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of directly linked documents). Text is split on ASCII whitespace, and A-Z
    is lowercased. A text shorter than ``shingle_words`` forms one shingle. Blank and null texts match nothing.
    Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the greatest text.

    Counting links requires verifying every pair in a group of near duplicates. With ``count_links=False`` the
    components are the same, ``n_links`` is omitted, and most pairs that are already connected are skipped.
    """
    if shingle_words < 1 or not 0.0001 <= min_jaccard <= 1:
        raise ValueError(
            "shingle_words must be positive, and min_jaccard between 0.0001 and 1"
        )
    threshold = JaccardThreshold(
        *Fraction(min_jaccard).limit_denominator(10_000).as_integer_ratio()
    )
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint").alias("id"), "text"
    )
    texts = deduplicate_by_id(texts, "id", "text").withColumn("text", sanitize_text())

    def fingerprint_sets(text_array: pa.Array) -> Columns:
        sets = build_shingle_sets(text_array, shingle_words)
        return {
            "size": sets.lengths,
            "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
        }

    def explode_shingles(ids: pa.Array, text_array: pa.Array) -> Columns:
        sets = build_shingle_sets(text_array, shingle_words)
        return {"id": ids.take(sets.owners()), "shingle": sets.values}

    def match_pairs(tile: pa.Table, pair_mask: np.ndarray) -> np.ndarray:
        return _verify_candidate_pairs(
            tile,
            pair_mask & _generate_candidate_pairs(tile, len(pair_mask), threshold),
            threshold,
        )

    fingerprint = sliced_udf(fingerprint_sets, "size bigint, digest binary")("text")
    fingerprints = materialize(expand_struct(texts, fingerprint).drop("text"))
    distinct_sets = materialize(
        fingerprints.filter("size > 0")
        .groupBy("digest", "size")
        .agg(*aliased_columns(id="min(id)", copies="count(*)"))
    )
    total_shingles = fingerprints.selectExpr("coalesce(sum(size), 0)").first()[0]
    candidates = materialize(
        distinct_sets.join(
            _count_unshared_shingles(texts, shingle_words, total_shingles), "id", "left"
        )
        .filter(f"coalesce(unshared, 0) < {threshold.prefix_length('size')}")
        .select("id", "size", "copies")
    )
    candidate_texts = split_by_id_bitmap(texts, candidates, "id")[0].join(
        candidates.hint("shuffle_hash"), "id", "left_semi"
    )
    doc_shingles = map_slices(
        candidate_texts, explode_shingles, "id bigint, shingle bigint"
    )
    members = materialize(_group_by_prefix(doc_shingles, candidates, threshold))
    row_weight = f"greatest(size(shared), {BLOCK_SHINGLES // block_sets})"
    cell_members = members.join(_assign_cells(members, threshold), "group")
    if count_links:
        components = join_in_tiles(
            cell_members, ["cell"], row_weight, BLOCK_SHINGLES, match_pairs
        )
    else:
        components = find_components_in_tiles(
            cell_members, ["cell"], row_weight, BLOCK_SHINGLES, match_pairs
        ).withColumns(exprs(n_links="0L"))
    duplicate_sets = distinct_sets.join(components, "id", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicate_sets = duplicate_sets.selectExpr(
        "digest",
        "coalesce(component, id) AS component",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
    )
    result = fingerprints.join(measured(duplicate_sets), "digest", "left").select(
        *aliased_columns(
            doc_id="id",
            n_shingles="size",
            component_id="coalesce(component, id)",
            n_links="coalesce(n_links, 0)",
        )
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_jaccard: float = MIN_JACCARD,
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` component, and all rows with a null id."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    clusters = cluster_near_duplicates(
        docs, shingle_words, min_jaccard, count_links=False
    )
    duplicate_ids = materialize(
        clusters.filter("doc_id <> component_id").select("doc_id")
    )
    candidates, unaffected = split_by_id_bitmap(docs, duplicate_ids, "doc_id")
    return unaffected.union(
        candidates.join(
            duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
        ).select(*quoted_columns(docs))
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text."""
    shingles = hash_shingles(
        split_words(RaggedArray.of_bytes(texts), TRANSLATION_TABLE).hashes(),
        shingle_words,
    )
    for hashes in shingles:
        hashes.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return RaggedArray(
        shingles.values[distinct_indices].view(np.int64),
        np.searchsorted(distinct_indices, shingles.offsets),
    )


def _count_unshared_shingles(
    texts: DataFrame, shingle_words: int, total_shingles: int
) -> DataFrame:
    """Return, for each ``id``, a lower bound on the number of its shingles that occur in no other document.

    Each shingle is shuffled as a bucket number and a 32-bit key. Colliding shingles appear shared, which only
    loosens the bound. Shingles are deduplicated within each slice of documents, so hot shingles are cheap. A slice
    emits one packed row per bucket, listing the shingles found in only one of its documents, grouped by document,
    followed by the rest. The counts are also packed, and shuffled back by slice.
    """
    num_buckets = min(
        max(
            total_shingles // BUCKET_SHINGLES,
            texts.sparkSession.sparkContext.defaultParallelism,
        ),
        1 << 30,
    )

    def pack_buckets(ids: pa.Array, text_array: pa.Array) -> Columns:
        sets = build_shingle_sets(text_array, shingle_words)
        encoded = pa.array(sets.values).dictionary_encode()
        shingles = np.asarray(encoded.dictionary)
        codes = np.asarray(encoded.indices)
        owners = np.empty(len(shingles), np.int64)
        owners[codes] = sets.owners()
        owners[np.bincount(codes, minlength=len(shingles)) > 1] = len(sets)
        sort_keys = (shingles >> 32) % num_buckets * (len(sets) + 1) + owners
        order = np.argsort(sort_keys)
        runs, run_sizes = np.unique_counts(sort_keys)
        run_buckets, run_owners = np.divmod(runs, len(sets) + 1)
        bucket_ids, first_runs = np.unique(run_buckets, return_index=True)
        keys = RaggedArray.of_lengths(
            shingles[order].astype(np.uint32), run_sizes
        ).merged(np.append(first_runs, len(runs)))
        has_single_owner = run_owners < len(sets)
        bounds = np.searchsorted(
            run_buckets[has_single_owner], np.append(bucket_ids, num_buckets)
        )
        return {
            "bucket": bucket_ids,
            "slice": pa.repeat(ids[0], len(bucket_ids)),
            "keys": keys.to_bytes(np.uint32),
            "owners": RaggedArray(
                np.asarray(ids)[run_owners[has_single_owner]], bounds
            ).to_bytes(np.int64),
            "sizes": RaggedArray(run_sizes[has_single_owner], bounds).to_bytes(
                np.int32
            ),
        }

    def count_unique_keys(bucket: pa.Table) -> Columns:
        keys = _unpack_binary_column(bucket, "keys", np.uint32)
        sizes = _unpack_binary_column(bucket, "sizes", np.int32)
        unique_cumsum = np.cumulative_sum(
            _is_unique_key(keys.values), dtype=np.int32, include_initial=True
        )
        size_cumsum = np.concatenate([[0], np.cumsum(sizes.values)])
        starts = size_cumsum[:-1] + np.repeat(
            keys.offsets[:-1] - size_cumsum[sizes.offsets[:-1]], sizes.lengths
        )
        counts = RaggedArray(
            unique_cumsum[starts + sizes.values] - unique_cumsum[starts], sizes.offsets
        )
        return {
            "slice": bucket["slice"],
            "owners": bucket["owners"],
            "counts": counts.to_bytes(np.int32),
        }

    def sum_counts_by_id(slice_counts: pa.Table) -> Columns:
        ids, id_indices = np.unique_inverse(
            _unpack_binary_column(slice_counts, "owners", np.int64).values
        )
        counts = np.bincount(
            id_indices,
            _unpack_binary_column(slice_counts, "counts", np.int32).values,
            len(ids),
        )
        return {"id": ids, "unshared": counts.astype(np.int64)}

    packed_schema = "bucket int, slice bigint, keys binary, owners binary, sizes binary"
    packed_keys = map_slices(texts, pack_buckets, packed_schema, SCREENING_SLICE_BYTES)
    partial_counts = map_groups(
        packed_keys,
        ["bucket"],
        count_unique_keys,
        "slice bigint, owners binary, counts binary",
    )
    counts = map_groups(
        partial_counts, ["slice"], sum_counts_by_id, "id bigint, unshared bigint"
    )
    return counts.groupBy("id").agg(*aliased_columns(unshared="sum(unshared)"))


def _is_unique_key(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the 32-bit keys that occur exactly once. Sorting keys with their indices avoids a hash table."""
    indexed_keys = np.stack([np.arange(len(keys), dtype="<u4"), keys], axis=1)
    indexed_keys.view("<u8").ravel().sort()
    indices, sorted_keys = indexed_keys.T
    is_boundary = np.pad(sorted_keys[1:] != sorted_keys[:-1], 1, constant_values=True)
    is_unique = np.empty(len(keys), bool)
    is_unique[indices] = is_boundary[:-1] & is_boundary[1:]
    return is_unique


def _unpack_binary_column(table: pa.Table, column: str, dtype: type) -> RaggedArray:
    return RaggedArray.of_bytes(table[column].combine_chunks(), dtype)


def _group_by_prefix(
    doc_shingles: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return each set with its ``shared`` shingles in ascending frequency order and its prefix ``group``.

    Unshared shingles sort first and can't match, so only their count matters. The first ``prefix_size``
    shared shingles complete the prefix.
    """
    frequencies = doc_shingles.groupBy("shingle").count().filter("count > 1")
    sorted_shingles = (
        salted_join(doc_shingles, frequencies, "shingle")
        .groupBy("id")
        .agg(
            *aliased_columns(
                shared="sort_array(collect_list(struct(count, shingle))).shingle"
            )
        )
    )
    return (
        sorted_shingles.join(sets, "id")
        .withColumns(
            exprs(
                prefix_size=f"int({threshold.prefix_length('size')} - (size - size(shared)))"
            )
        )
        .filter("prefix_size > 0")
        .withColumns(exprs(group="xxhash64(size, slice(shared, 1, prefix_size))"))
    )


def _assign_cells(members: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return one row per ``group`` and assigned ``cell``. ``resident`` is true in the home cell and false for replicas.

    Groups are joined to a summary per shingle and cell, so groups within a cell are never paired here. The summary
    is materialized first so that adaptive query execution can split the skewed join.
    """
    groups = members.selectExpr(
        "group",
        "size",
        "size(shared) AS shared",
        "slice(shared, 1, prefix_size) AS prefix",
    )
    max_match_size = threshold.largest_partner("size", "bigint(shared - position)")
    prefix_entries = (
        groups.distinct()
        .selectExpr(
            "group", "size", "shared", "posexplode(prefix) AS (position, shingle)"
        )
        .select("group", "size", "shingle", *aliased_columns(largest=max_match_size))
    )
    with_frequency = salted_join(
        prefix_entries, prefix_entries.groupBy("shingle").count(), "shingle"
    )
    home_cells = with_frequency.groupBy("group").agg(
        *aliased_columns(home="max(struct(count, shingle))")
    )
    with_home_cell = materialize(prefix_entries.join(home_cells, "group"))
    size_bounds = with_home_cell.groupBy("shingle", *aliased_columns(host="home")).agg(
        *aliased_columns(least_size="min(size)", largest_welcome="max(largest)")
    )
    return materialize(
        with_home_cell.join(materialize(size_bounds), "shingle")
        .filter(
            "host = home OR host > home AND least_size <= largest AND size <= largest_welcome"
        )
        .selectExpr("group", "host.shingle AS cell", "host = home AS resident")
        .distinct()
    )


def _generate_candidate_pairs(
    tile: pa.Table, num_left_rows: int, threshold: JaccardThreshold
) -> np.ndarray:
    """Apply prefix, size and positional filters to group pairs, and expand the passing pairs into member pairs.

    The overlap of two sets is bounded by the shingles remaining in each, starting at their first common shingle.
    """
    _, first_rows, group_indices = np.unique(
        tile["group"].to_numpy(), return_index=True, return_inverse=True
    )
    shared = RaggedArray.of_lists(tile["shared"])
    lengths = tile["prefix_size"].to_numpy()[first_rows]
    sizes = tile["size"].to_numpy()[first_rows]
    positions = concat_ranges(shared.offsets[first_rows], lengths)
    remaining = RaggedArray.of_lengths(
        np.repeat(shared.offsets[first_rows + 1], lengths) - positions, lengths
    )
    prefixes = RaggedArray.of_lengths(
        np.unique_inverse(shared.values[positions]).inverse_indices, lengths
    )
    entry_sizes = np.repeat(sizes, lengths)
    group_pair_mask = np.zeros((len(first_rows), len(first_rows)), bool)
    remaining_by_shingle = np.zeros(len(positions), np.int64)
    for group in set(group_indices[:num_left_rows].tolist()):
        remaining_by_shingle[prefixes[group]] = remaining[group]
        max_overlap = np.minimum(
            remaining_by_shingle[prefixes.values], remaining.values
        )
        can_match = threshold.is_met(max_overlap, sizes[group] + entry_sizes)
        group_pair_mask[group] = np.logical_or.reduceat(
            can_match, prefixes.offsets[:-1]
        )
        remaining_by_shingle[prefixes[group]] = 0
    return group_pair_mask[np.ix_(group_indices[:num_left_rows], group_indices)]


def _verify_candidate_pairs(
    tile: pa.Table, candidates: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    """Return a mask of the candidate pairs that meet the threshold, counting exact overlaps with a membership mask."""
    shared = RaggedArray.of_lists(tile["shared"])
    sizes = tile["size"].to_numpy()
    sets = RaggedArray(
        np.asarray(pa.array(shared.values).dictionary_encode().indices), shared.offsets
    )
    in_left_set = np.zeros(len(sets.values), bool)
    matches = np.zeros_like(candidates)
    for left_row in np.flatnonzero(candidates.any(axis=1)):
        right_rows = np.flatnonzero(candidates[left_row])
        right_sets = sets.take(right_rows)
        in_left_set[sets[left_row]] = True
        overlap = np.add.reduceat(
            in_left_set.take(right_sets.values), right_sets.offsets[:-1], dtype=np.int64
        )
        in_left_set[sets[left_row]] = False
        matches[left_row, right_rows] = threshold.is_met(
            overlap, sizes[left_row] + sizes[right_rows]
        )
    return matches
