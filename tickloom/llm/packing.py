"""Pack documents into training sequences in Hilbert curve order, so that similar documents share a sequence.

Each document's token counts are projected into a few dimensions, and its Hilbert index in that space is its sort
key. The sorted documents are concatenated into one token stream and split into sequences; only the last can be short.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.functions.sql import exprs, aliased_columns
from tickloom.llm.hashing import mix64
from tickloom.llm.ragged import RaggedArray, count_pairs, concat_ranges
from tickloom.llm.tasks import Columns, map_slices, sanitize_text
from tickloom.llm.vocabulary import Vocabulary
from tickloom.operators.reuse import stored
from tickloom.operators.running import MergeableAggregate, running, add_balanced_spans

SEQUENCE_TOKENS = 2048
DIMENSIONS = 6
KEY_BITS = 60

# With this slope, tanh rescaled to [0, 1] approximates the standard normal CDF.
NORMAL_SLOPE = 0.85

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "curve_key bigint, ids binary"
)


def pack_by_hilbert_curve(
    docs_df: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_TOKENS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and return one row per piece of a document in a sequence.

    A piece covers ``length`` tokens from ``start`` in a document of ``doc_tokens`` tokens, and is placed at ``offset``
    in sequence ``sequence_id``. ``ids`` holds its token ids as little-endian uint32. Every row is packed, including
    duplicates and null ``doc_id`` values; null text yields only the EOS token. Ties on the Hilbert key are broken by
    ``doc_id``, so large groups of duplicates are spread across tasks and the result is independent of partitioning.
    """
    if sequence_length < 1 or not 2 <= dimensions <= KEY_BITS:
        raise ValueError(
            f"sequence_tokens must be positive, and dimensions between 2 and {KEY_BITS}"
        )
    vocabulary = Vocabulary(docs_df.sparkSession, tokenizer_path)
    vocabulary.require_id(eos_id)
    id_type = vocabulary.id_type
    bits = KEY_BITS // dimensions

    def tokenize_and_compute_keys(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        ids = vocabulary.encoder.encode(texts).each_ending_with(eos_id)
        unit_coords = (
            1 + np.tanh(NORMAL_SLOPE * random_projection(ids, dimensions))
        ) / 2
        keys = hilbert_keys(
            np.minimum(unit_coords * 2**bits, 2**bits - 1).astype(np.int64), bits
        )
        return {
            "doc_id": doc_ids,
            "curve_key": keys,
            "doc_tokens": ids.lengths,
            "ids": ids.to_bytes(id_type),
        }

    def split_into_pieces(
        doc_ids: pa.Array, keys: pa.Array, doc_ends: pa.Array, id_bytes: pa.Array
    ) -> Columns:
        ids = RaggedArray.of_bytes(id_bytes, id_type)
        doc_ends = np.asarray(doc_ends)
        doc_starts = doc_ends - ids.lengths
        counts = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
        rows = np.repeat(np.arange(len(ids)), counts)
        seq_ids = concat_ranges(doc_starts // sequence_length, counts)
        piece_starts = np.maximum(seq_ids * sequence_length, doc_starts[rows])
        piece_lengths = (
            np.minimum((seq_ids + 1) * sequence_length, doc_ends[rows]) - piece_starts
        )
        return {
            "doc_id": doc_ids.take(rows),
            "start": piece_starts - doc_starts[rows],
            "length": piece_lengths,
            "doc_tokens": ids.lengths[rows],
            "sequence_id": seq_ids,
            "offset": piece_starts % sequence_length,
            "curve_key": keys.take(rows),
            "ids": RaggedArray.of_lengths(ids.values, piece_lengths).to_bytes("<u4"),
        }

    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    schema = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
    # Row ids are non-deterministic across evaluations, so materialize them before using them as a join key.
    tokenized_df = stored(
        map_slices(texts_df, tokenize_and_compute_keys, schema).withColumns(
            exprs(row="monotonically_increasing_id()", content="xxhash64(ids)")
        )
    )
    # Sort only keys and lengths. Token ids are shuffled once, in the join with their stream offsets.
    sort_cols = ["curve_key", "doc_id", "content", "row"]
    spans_df = add_balanced_spans(tokenized_df.drop("ids"), [], sort_cols)
    ends_df = running(
        spans_df, [], "_span", sort_cols, end=MergeableAggregate("sum", "doc_tokens")
    ).select("row", "end")
    joined_df = tokenized_df.join(ends_df.hint("shuffle_hash"), "row")
    return map_slices(
        joined_df.select("doc_id", "curve_key", "end", "ids"),
        split_into_pieces,
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded length ``n_tokens``, and document start offsets.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    padding_sql = f"unhex('{pad_id.to_bytes(4, 'little').hex()}')"
    return (
        pieces_df.groupBy("sequence_id")
        .agg(
            *aliased_columns(
                n_tokens="sum(length)",
                parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
            )
        )
        .withColumns(
            exprs(
                ids="aggregate(parts, binary(''), (joined, part) -> concat(joined, part.ids))"
            )
        )
        .select(
            "sequence_id",
            "n_tokens",
            *aliased_columns(
                doc_ids="parts.doc_id",
                offsets="parts.offset",
                ids=f"if(bit_count(n_tokens) = 1, ids, rpad(ids, {4 * sequence_length}, {padding_sql}))",
            ),
        )
    )


def random_projection(ids: RaggedArray, dimensions: int) -> np.ndarray:
    """Project non-empty documents to approximately standard normal coordinates, with one row per dimension.

    Each document is an L2-normalized vector of log-scaled token counts. A token's hash sets its sign in each dimension.
    """
    rows, tokens, counts = count_pairs(
        ids.owners(), ids.values, 8 * ids.values.itemsize
    )
    row_starts = np.searchsorted(rows, np.arange(len(ids)))
    weights = 1 + np.log(counts)
    hashes = mix64(tokens).view(np.int64)
    totals = np.add.reduceat(weights, row_starts)
    coords = [
        2 * np.add.reduceat(weights * (hashes >> axis & 1), row_starts) - totals
        for axis in range(dimensions)
    ]
    return np.stack(coords) / np.sqrt(np.add.reduceat(weights**2, row_starts))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell (Skilling, 2004). ``cells`` has one row per dimension."""
    axes = cells.copy()
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1 == 1
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
