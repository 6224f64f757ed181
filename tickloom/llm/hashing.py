"""Vectorized hashing of the words, spans and windows in a batch. Hashes are deterministic across machines."""

from typing import NamedTuple

import numpy as np

from tickloom.llm.ragged import RaggedArray, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans are read in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(blocks[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        block_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        remaining_bytes = np.repeat(lengths[long_spans], counts) - block_offsets
        tail_blocks = (
            blocks[np.repeat(starts[long_spans], counts) + block_offsets]
            & BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(tail_blocks) + block_offsets.view(np.uint64)),
            np.cumsum(counts) - counts,
        )
    return mix64(hashes + lengths.astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, using O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


class WordSpans(NamedTuple):
    """The words of a batch as spans of ``data``. Text ``i`` has the word indices ``[offsets[i], offsets[i + 1])``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> RaggedArray:
        """Return the word hashes of each text, optionally hashing only the first ``max_bytes`` of each word."""
        ends = (
            self.ends
            if max_bytes is None
            else np.minimum(self.ends, self.starts + max_bytes)
        )
        return RaggedArray(hash_spans(self.data, self.starts, ends), self.offsets)


def split_words(texts: RaggedArray, translation_table: bytes) -> WordSpans:
    """Apply ``translation_table`` and tokenize each text into runs of non-space bytes."""
    data = np.frombuffer(texts.values.tobytes().translate(translation_table), np.uint8)
    is_word_byte = data != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return WordSpans(
        data,
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def hash_shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash every shingle of ``width`` consecutive words in each row. A shorter, non-empty row yields one shingle."""
    lengths = word_hashes.lengths
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], width - 1), 0
    )
    window_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[offset : offset + len(window_hashes)]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    starts = word_hashes.offsets[:-1] + (width - 1) * np.arange(len(word_hashes))
    return RaggedArray.of_lengths(
        mix64(window_hashes[concat_ranges(starts, counts)]), counts
    )
