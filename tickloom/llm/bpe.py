"""Divide-and-conquer byte-level BPE encoding, so that no single task has to encode an entire long text.

A text is recursively bisected into short leaves, ignoring word boundaries. Leaves are encoded in parallel and
merged pairwise. At each boundary a window of tokens is re-encoded, doubling in size until its outer tokens
match the existing tokens on both sides. A token sequence is the BPE encoding of its text if and only if every
adjacent pair is, so tokens outside the window do not need to be re-encoded.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, unhex
from tokenizers import Tokenizer

from tickloom.functions.sql import exprs, aliased_columns
from tickloom.llm.ragged import RaggedArray, is_utf8_start_byte
from tickloom.llm.tasks import Columns, map_slices, sliced_udf, sanitize_text
from tickloom.llm.vocabulary import Vocabulary, supports_wordwise_encoding

MAX_LEAF_CHARACTERS = 16_384

# The byte-level pre-tokenizer regex needs at most four characters before a split point and two after it.
SPLIT_CONTEXT_BYTES = 24

# Bytes that a byte-level vocabulary maps to the same code point. The rest map to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class ByteLevelCodec:
    """Encodes and decodes columns with a byte-level BPE tokenizer file, matching the ``tokenizers`` library."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._vocabulary = Vocabulary(spark, path)
        settings = self._vocabulary.settings
        is_lossless = (
            settings["normalizer"] is None
            and (settings["pre_tokenizer"] or {}).get("type") == "ByteLevel"
        )
        if not (
            is_lossless
            and settings["model"]["type"] == "BPE"
            and supports_wordwise_encoding(settings)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._spellings = spark.sparkContext.broadcast(build_token_byte_table(settings))
        max_special_token_bytes = max(
            (len(token["content"].encode()) for token in settings["added_tokens"]),
            default=0,
        )
        self._agreement = SPLIT_CONTEXT_BYTES + max_special_token_bytes

    def encode(
        self,
        docs: DataFrame,
        leaf_characters: int = MAX_LEAF_CHARACTERS,
        *,
        decoded: bool = False,
    ) -> DataFrame:
        """Return ``doc_id`` and ``ids`` for every row, including duplicates and null doc ids. Null text counts as empty.

        No special tokens are added; any that appear in the text are encoded as their ids. Single-leaf texts need
        no shuffle. Leaves of longer texts are rebalanced across all tasks, and only their token ids are regrouped.
        ``decoded`` adds a column of that name, equivalent to ``decode`` but without a second Python worker per task.
        """
        if leaf_characters < 1:
            raise ValueError("leaf_characters must be positive")
        texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        is_leaf = length("text") <= leaf_characters

        def split_into_leaves(
            doc_ids: pa.Array, digests: pa.Array, long_texts: pa.Array
        ) -> Columns:
            leaves = pa.array(
                [bisect_text(text, leaf_characters) for text in long_texts.to_pylist()]
            )
            row_indices = leaves.value_parent_indices()
            leaf_indices = np.arange(len(row_indices)) - np.asarray(
                leaves.offsets.take(row_indices)
            )
            return {
                "doc_id": doc_ids.take(row_indices),
                "digest": digests.take(row_indices),
                "leaf": leaf_indices,
                "text": leaves.values,
            }

        def build_output_columns(doc_ids: pa.Array, ids: RaggedArray) -> Columns:
            return {
                "doc_id": doc_ids,
                "ids": ids.to_lists(np.int32),
                "decoded": self._texts(ids) if decoded else (),
            }

        def encode_short_texts(doc_ids: pa.Array, short_texts: pa.Array) -> Columns:
            return build_output_columns(
                doc_ids, self._vocabulary.encoder.encode(short_texts)
            )

        def merge_leaves(
            doc_ids: pa.Array, copy_counts: pa.Array, leaves: pa.Array
        ) -> Columns:
            return {
                **build_output_columns(doc_ids, self._concatenated(leaves)),
                "copies": copy_counts,
            }

        long_docs = texts.filter(~is_leaf).select(
            "doc_id", unhex(sha2("text", 256)).alias("digest"), "text"
        )
        encode_leaves_udf = sliced_udf(self._encode_leaves, "binary")
        leaves_by_doc = (
            map_slices(
                long_docs,
                split_into_leaves,
                "doc_id bigint, digest binary, leaf int, text string",
            )
            .hint("rebalance", "doc_id", "digest", "leaf")
            .select("doc_id", "digest", "leaf", encode_leaves_udf("text").alias("ids"))
            .groupBy("doc_id", "digest")
            .agg(
                *aliased_columns(
                    copies="count_if(leaf = 0)",
                    leaves="sort_array(collect_set(struct(leaf, ids))).ids",
                )
            )
        )
        schema = "doc_id bigint, ids array<int>" + (
            ", decoded string" if decoded else ""
        )
        encoded_short = map_slices(texts.filter(is_leaf), encode_short_texts, schema)
        encoded_long = map_slices(
            leaves_by_doc.drop("digest"), merge_leaves, f"{schema}, copies bigint"
        )
        return encoded_short.union(
            encoded_long.withColumns(exprs(copy="explode(sequence(1, copies))")).select(
                *encoded_short.columns
            )
        )

    def decode(self, ids: str | Column) -> Column:
        """Decode a column of token ids, keeping special tokens. Unknown ids are skipped, and null counts as empty.

        Invalid UTF-8 bytes, such as those from ids truncated mid-character, are replaced with U+FFFD.
        """

        def decode(id_lists: pa.Array) -> pa.Array:
            return self._texts(RaggedArray.of_lists(id_lists))

        return sliced_udf(decode, "string")(ids)

    def joiner(self) -> "Joiner":
        """Return a ``Joiner`` for merging encodings in the current process."""
        return Joiner(
            self._vocabulary.encoder.tokenizer, self._spellings.value, self._agreement
        )

    def _encode_leaves(self, texts: pa.Array) -> pa.Array:
        return self._vocabulary.encoder.encode(texts).to_bytes(self._vocabulary.id_type)

    def _concatenated(self, leaves_by_doc: pa.Array) -> RaggedArray:
        joiner = self.joiner()
        encodings = [
            joiner.concatenate(
                list(RaggedArray.of_bytes(leaves.values, self._vocabulary.id_type))
            )
            for leaves in leaves_by_doc
        ]
        return RaggedArray.of_lengths(
            np.concatenate(encodings), list(map(len, encodings))
        )

    def _texts(self, ids: RaggedArray) -> pa.Array:
        token_bytes = self._spellings.value
        lookup_indices = np.where(
            (ids.values >= 0) & (ids.values < len(token_bytes)),
            ids.values.astype(np.int64),
            -1,
        )
        texts = token_bytes.take(lookup_indices).merged(ids.offsets)
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )


@dataclass(frozen=True)
class Joiner:
    """Merges the encodings of adjacent texts. A side matches once re-encoding reproduces ``agreement`` of its tokens."""

    tokenizer: Tokenizer
    spellings: RaggedArray
    agreement: int

    def concatenate(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Recursively merge leaf encodings into the encoding of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self.join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the encodings of two adjacent texts. The re-encoded window grows to cover both if necessary."""
        window_radius = 2 * self.agreement
        while True:
            start = self._character_start(left, max(len(left) - window_radius, 0), -1)
            end = self._character_start(right, min(window_radius, len(right)), 1)
            text = (
                self.spellings.take(np.concatenate([left[start:], right[:end]]))
                .values.tobytes()
                .decode()
            )
            window = np.array(
                self.tokenizer.encode(text, add_special_tokens=False).ids, left.dtype
            )
            left_matches = start == 0 or np.array_equal(
                window[: self.agreement], left[start:][: self.agreement]
            )
            right_matches = end == len(right) or np.array_equal(
                window[-self.agreement :], right[:end][-self.agreement :]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], window, right[end:]])
            window_radius *= 2

    def _character_start(self, ids: np.ndarray, index: int, step: int) -> int:
        while index < len(ids) and not is_utf8_start_byte(
            self.spellings[int(ids[index])][0]
        ):
            index += step
        return index


def bisect_text(text: str, leaf_characters: int) -> list[str]:
    """Recursively split a text in half until no leaf is longer than ``leaf_characters``."""
    if len(text) <= leaf_characters:
        return [text]
    middle = len(text) // 2
    return bisect_text(text[:middle], leaf_characters) + bisect_text(
        text[middle:], leaf_characters
    )


def build_token_byte_table(settings: dict) -> RaggedArray:
    """Build the id-to-bytes lookup table for a byte-level vocabulary, with a trailing empty row for unknown ids."""
    escaped_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    code_point_to_byte = {256 + index: byte for index, byte in enumerate(escaped_bytes)}
    vocabulary = settings["model"]["vocab"]
    bytes_by_id = {
        token_id: token.translate(code_point_to_byte).encode("latin-1", "replace")
        for token, token_id in vocabulary.items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in settings["added_tokens"]
    }
    return RaggedArray.of_rows(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)],
        np.uint8,
    )
