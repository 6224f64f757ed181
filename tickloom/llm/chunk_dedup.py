"""Passage-level deduplication using content-defined chunking.

Chunk boundaries are placed at local minima of a gear rolling hash. Boundaries depend only on the surrounding
bytes, so an insertion shifts later chunks without changing them. In periodic text with a short period, the
minimum recurs in every period, and boundaries are placed a whole number of periods apart.

A *window* is a minimal span that qualifies as a passage, and every duplicate passage is a union of duplicate windows.
If a chunk is unique in the corpus, so is any window that contains the chunk and the context determining its
boundaries, since a copy of the window would contain the same chunk. This prunes most of the text. The remaining
windows (those with only shared chunks, or none) are compared by digest, and all but the first occurrence are removed.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr
from pyspark.sql.types import DataType

from tickloom.functions.sql import aliased_columns, window_spec
from tickloom.llm.frames import (
    deduplicate_by_id,
    quoted_columns,
    split_by_id_bitmap,
    unique_column_name,
    expand_struct,
)
from tickloom.llm.hashing import (
    mix64,
    sliding_minimum,
    hash_spans,
    split_words,
    build_translation_table,
)
from tickloom.llm.ragged import RaggedArray, concat_ranges, is_utf8_start_byte
from tickloom.llm.tasks import Columns, map_slices, sliced_udf, sanitize_text
from tickloom.operators.reuse import materialize

GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
GEAR_WINDOW = 16

# A boundary has the minimum hash within this radius in bytes, so chunks average about twice this length.
CUT_RADIUS = 24
MAX_CHUNK_BYTES = 256

# Bytes of context that determine a boundary, unless it ties with the previous minimum.
CONTEXT_BEFORE = 2 * CUT_RADIUS + GEAR_WINDOW
CONTEXT_AFTER = CUT_RADIUS + 1

TRANSLATION_TABLE = build_translation_table(b"\t\n\v\f\r")
MAX_WORD_BYTES = 40
WINDOW_SLICE_BYTES = 256 << 10

MIN_PASSAGE_WORDS = 50
MIN_PASSAGE_BYTES = 800

RESULT_SCHEMA = "text string, removed_chars bigint, removed_spans array<struct<start: bigint, end: bigint>>"


def remove_duplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_PASSAGE_WORDS,
    min_bytes: int = MIN_PASSAGE_BYTES,
) -> DataFrame:
    """Remove from ``text`` every passage that occurs earlier in the corpus, ordered by ``doc_id`` and position.

    A passage has at least ``min_words`` words or, for scripts without spaces, ``min_bytes`` bytes, and is removed
    at word boundaries. Adds ``removed_chars`` and ``removed_spans`` (code point offsets into the original text),
    replacing existing columns with those names. A fully duplicated document is left with empty text. Texts with
    nothing to remove, null texts and rows with a null id are returned unchanged. Rows that share an id are
    deduplicated, keeping the greatest text.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    cleaned, result_col = _with_dedup_result(docs, min_words, min_bytes)
    return expand_struct(
        cleaned,
        col(result_col).withField("text", coalesce(f"{result_col}.text", "text")),
    ).drop(result_col)


def deduplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_PASSAGE_WORDS,
    min_bytes: int = MIN_PASSAGE_BYTES,
) -> DataFrame:
    """Like ``remove_duplicate_passages``, but add no columns and drop documents that the removal leaves blank."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    cleaned, result_col = _with_dedup_result(docs, min_words, min_bytes)
    cleaned_text = col(result_col)["text"]
    retained = cleaned.filter(cleaned_text.isNull() | cleaned_text.rlike(r"\S"))
    return retained.withColumn("text", coalesce(cleaned_text, "text")).select(
        *quoted_columns(docs)
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the rolling hash ``(hash << 1) + GEAR_TABLE[byte]`` after each byte. It covers the last 16 bytes."""
    hashes = GEAR_TABLE.take(data)
    window_size = 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def find_chunk_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the batch offsets of all chunk boundaries. Oversized chunks are split every ``MAX_CHUNK_BYTES``."""
    bounds = np.unique_counts(
        np.concatenate([_thin_tied_minima(_find_local_minima(texts)), texts.offsets])
    ).values
    chunk_counts = -(-np.diff(bounds) // MAX_CHUNK_BYTES)
    starts = np.repeat(bounds[:-1], chunk_counts) + MAX_CHUNK_BYTES * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return np.append(starts, bounds[-1])


def find_window_bounds(
    texts: RaggedArray, min_words: int, min_bytes: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return the window starts grouped by text and a flat array of window ends, both as ascending batch offsets.

    A window is long enough to be a passage, but would be too short from its next valid start or up to its previous
    valid end. It starts and ends at a word boundary, or at a character boundary within a word if it contains at
    least ``MAX_WORD_BYTES`` bytes of that word.
    """
    words = split_words(texts, TRANSLATION_TABLE)
    excess_bytes = np.maximum(words.ends - words.starts - MAX_WORD_BYTES, 0)
    word_indices = np.repeat(np.arange(len(excess_bytes)), excess_bytes + 1)
    starts = concat_ranges(words.starts, excess_bytes + 1)
    ends = concat_ranges(words.ends - excess_bytes, excess_bytes + 1)
    is_char_boundary = np.append(is_utf8_start_byte(texts.values), True)
    first_words = word_indices[is_char_boundary[starts]]
    starts = starts[is_char_boundary[starts]]
    last_words = word_indices[is_char_boundary[ends]]
    ends = ends[is_char_boundary[ends]]
    min_words_end = np.searchsorted(last_words, first_words + min_words - 1)
    nearest_end = np.minimum(min_words_end, np.searchsorted(ends, starts + min_bytes))
    if min_words < 2:
        nearest_end = np.maximum(
            nearest_end,
            np.searchsorted(
                ends, np.minimum(starts + MAX_WORD_BYTES, words.ends[first_words])
            ),
        )
    limits = np.searchsorted(ends, texts.offsets[1:], side="right")
    limits = np.repeat(limits, np.diff(np.searchsorted(starts, texts.offsets)))
    counts = np.minimum(
        np.diff(nearest_end, append=len(ends)).clip(1), limits - nearest_end
    ).clip(0)
    starts = np.repeat(starts, counts)
    return (
        RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
        ends[concat_ranges(nearest_end, counts)],
    )


def build_chunk_digests(
    docs: DataFrame,
    min_words: int = MIN_PASSAGE_WORDS,
    min_bytes: int = MIN_PASSAGE_BYTES,
) -> DataFrame:
    """Return one row for each chunk that is contained in a window together with its context.

    Rows have ``doc_id``, a 64-bit ``digest``, and the index range ``[low, high)`` of the containing windows.
    Each text also gets a sentinel row with a null digest and an empty range just past its last window.
    """

    def hash_chunks(doc_ids: pa.Array, text_array: pa.Array) -> Columns:
        texts = RaggedArray.of_bytes(text_array)
        starts, ends = find_window_bounds(texts, min_words, min_bytes)
        bounds = find_chunk_boundaries(texts)
        context_starts, context_ends = _compute_context_spans(texts, bounds)
        low = np.searchsorted(ends, context_ends)
        high = np.searchsorted(starts.values, context_starts, side="right")
        contained = np.flatnonzero(low < high)
        rows = np.searchsorted(texts.offsets, bounds[contained], side="right") - 1
        digests = pa.array(
            hash_spans(texts.values, bounds[contained], bounds[contained + 1]).view(
                np.int64
            )
        )
        return {
            "doc_id": pa.concat_arrays([doc_ids.take(rows), doc_ids]),
            "digest": pa.concat_arrays([digests, pa.nulls(len(texts), pa.int64())]),
            "low": np.append(low[contained] - starts.offsets[rows], starts.lengths),
            "high": np.append(high[contained] - starts.offsets[rows], starts.lengths),
        }

    return map_slices(
        _texts(docs),
        hash_chunks,
        "doc_id bigint, digest bigint, low int, high int",
        WINDOW_SLICE_BYTES,
    )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )


def _find_local_minima(texts: RaggedArray) -> np.ndarray:
    """Return the offsets of hash minima within ``CUT_RADIUS``, excluding those that could depend on adjacent texts."""
    hashes = compute_gear_hashes(texts.values)
    is_minimum = np.zeros(len(hashes) + 1, bool)
    centres = slice(CUT_RADIUS, max(len(hashes) - CUT_RADIUS, 0))
    is_minimum[centres] = hashes[centres] == sliding_minimum(hashes, 2 * CUT_RADIUS + 1)
    heads = np.minimum(texts.lengths, CUT_RADIUS + GEAR_WINDOW)
    tails = np.minimum(texts.lengths, CUT_RADIUS)
    is_minimum[concat_ranges(texts.offsets[:-1], heads)] = is_minimum[
        concat_ranges(texts.offsets[1:] - tails, tails)
    ] = False
    return np.flatnonzero(is_minimum).astype(np.int32)


def _thin_tied_minima(minima: np.ndarray) -> np.ndarray:
    """Keep every n-th minimum in a run of ties, where n is the fewest periods that exceed ``CUT_RADIUS``."""
    strides = CUT_RADIUS // np.diff(minima, prepend=np.int32(0)) + 1
    run_positions = np.arange(len(minima), dtype=np.int32)
    run_positions -= np.maximum.accumulate(run_positions * (strides == 1))
    return minima[run_positions % strides == 0]


def _compute_context_spans(
    texts: RaggedArray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each chunk, a surrounding span that produces the same chunk wherever it occurs.

    Tied and fixed-length boundaries are placed relative to an earlier boundary, so the span extends past them.
    """
    minima = _find_local_minima(texts)
    anchors = np.concatenate(
        [[0], minima[np.diff(minima, prepend=0) > CUT_RADIUS], bounds[-1:]]
    )
    before = np.searchsorted(anchors, bounds[:-1], side="right") - 1
    after = np.searchsorted(anchors, bounds[1:])
    return anchors[before] - CONTEXT_BEFORE, anchors[after] + CONTEXT_AFTER


def _with_dedup_result(
    docs: DataFrame, min_words: int, min_bytes: int
) -> tuple[DataFrame, str]:
    """Add a ``RESULT_SCHEMA`` struct column, with null text if unchanged. Return the DataFrame and the column name."""

    def remove_ranges(text_array: pa.Array, duplicate_ranges: pa.Array) -> Columns:
        texts = RaggedArray.of_bytes(text_array)
        results = []
        starts, ends = find_window_bounds(texts, min_words, min_bytes)
        for row, doc_ranges in enumerate(duplicate_ranges.to_pylist()):
            offset, first_window = texts.offsets[row], starts.offsets[row]
            spans = [
                (
                    starts[row][r["low"]] - offset,
                    ends[first_window + r["high"] - 1] - offset,
                )
                for r in doc_ranges or ()
            ]
            results.append(_remove_passages(texts[row].tobytes(), _merged(spans)))
        return dict(
            zip(
                ("text", "removed_chars", "removed_spans"),
                map(list, zip(*results, strict=True)),
                strict=True,
            )
        )

    result_col = unique_column_name(docs, "repeats")
    ranges_by_doc = _collect_ranges(
        _find_duplicate_ranges(docs, min_words, min_bytes), result_col
    )
    candidates, unaffected = split_by_id_bitmap(docs, ranges_by_doc, "doc_id")
    # Wrap the UDF in explode() so that a downstream filter on its result doesn't evaluate it a second time.
    result = explode(
        array(
            sliced_udf(remove_ranges, RESULT_SCHEMA, WINDOW_SLICE_BYTES)(
                sanitize_text(), result_col
            )
        )
    )
    cleaned = candidates.join(ranges_by_doc, "doc_id", "left").select(
        *quoted_columns(docs), result.alias(result_col)
    )
    empty_result = expr("struct(NULL, 0, array())").cast(
        DataType.fromDDL(RESULT_SCHEMA)
    )
    return cleaned.union(unaffected.withColumn(result_col, empty_result)), result_col


def _find_candidate_ranges(chunks: DataFrame) -> DataFrame:
    """Return the window ranges not ruled out by a unique chunk. Hot digests are pre-aggregated before the shuffle."""
    by_digest = chunks.groupBy(
        "digest", *aliased_columns(end_of="if(digest IS NULL, doc_id, NULL)")
    )
    digest_counts = by_digest.agg(
        *aliased_columns(
            doc_id="min(doc_id)", low="min(low)", high="min(high)", count="count(*)"
        )
    )
    return _find_range_gaps(digest_counts.filter("count = 1"))


def _find_duplicate_ranges(
    docs: DataFrame, min_words: int, min_bytes: int
) -> DataFrame:
    """Return the ranges of duplicate windows: all candidates except the first occurrence of each digest."""

    def hash_windows(
        doc_ids: pa.Array, text_array: pa.Array, lows: pa.Array, highs: pa.Array
    ) -> Columns:
        texts = RaggedArray.of_bytes(text_array)
        low = RaggedArray.of_lists(lows)
        high = RaggedArray.of_lists(highs)
        starts, ends = find_window_bounds(texts, min_words, min_bytes)
        counts = high.values - low.values
        rows = np.repeat(low.owners(), counts)
        window_indices = concat_ranges(low.values, counts)
        batch_indices = starts.offsets[rows] + window_indices
        data = texts.values.tobytes()
        spans = zip(
            starts.values[batch_indices].data, ends[batch_indices].data, strict=True
        )
        digests = np.fromiter(
            (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans),
            np.uint64,
        )
        return {
            "doc_id": doc_ids.take(rows),
            "number": window_indices,
            "digest": digests.view(np.int64),
        }

    ranges_by_doc = _collect_ranges(
        _find_candidate_ranges(build_chunk_digests(docs, min_words, min_bytes)), "runs"
    )
    texts, _ = split_by_id_bitmap(_texts(docs), ranges_by_doc, "doc_id")
    candidate_docs = texts.join(ranges_by_doc, "doc_id").select(
        "doc_id", "text", "runs.low", "runs.high"
    )
    window_digests = map_slices(
        candidate_docs,
        hash_windows,
        "doc_id bigint, number int, digest bigint",
        WINDOW_SLICE_BYTES,
    )
    first_seen = window_digests.groupBy("digest").agg(
        *aliased_columns(first="min(struct(doc_id, number))")
    )
    candidate_ranges = ranges_by_doc.selectExpr("doc_id", "inline(runs)")
    unique_ranges = _find_range_gaps(candidate_ranges).union(
        candidate_ranges.selectExpr("doc_id", "high AS low", "high")
    )
    return _find_range_gaps(
        unique_ranges.union(
            first_seen.selectExpr("first.doc_id", "first.number", "first.number + 1")
        )
    )


def _find_range_gaps(ranges: DataFrame) -> DataFrame:
    """Return each document's uncovered ``[low, high)`` ranges, from zero up to its last input range."""
    preceding_rows = f"{window_spec(['doc_id'], ['low'])} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    gaps = ranges.select(
        "doc_id",
        *aliased_columns(reached=f"coalesce(max(high) OVER ({preceding_rows}), 0)"),
        "low",
    )
    return gaps.filter("reached < low").toDF("doc_id", "low", "high")


def _collect_ranges(ranges: DataFrame, output_col: str) -> DataFrame:
    return materialize(
        ranges.groupBy("doc_id").agg(
            *aliased_columns(
                **{output_col: "sort_array(collect_list(struct(low, high)))"}
            )
        )
    )


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        merged.append(
            (merged.pop()[0] if merged and start <= merged[-1][1] else start, end)
        )
    return merged


def _remove_passages(
    text: bytes, passages: list[tuple[int, int]]
) -> tuple[str | None, int, list[tuple[int, int]]]:
    segments = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in passages:
        segments.append(text[byte_offset:start].decode())
        char_start = char_offset + len(segments[-1])
        byte_offset = end
        char_offset = char_start + len(text[start:end].decode())
        spans.append((char_start, char_offset))
    cleaned_text = "".join([*segments, text[byte_offset:].decode()]) if spans else None
    return cleaned_text, sum(end - start for start, end in spans), spans
