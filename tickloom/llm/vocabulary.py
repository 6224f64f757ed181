"""Tokenization with a ``tokenizers`` file, cached per word so tokenizer cost scales with distinct words."""

import json
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.llm.hashing import hash_spans
from tickloom.llm.ragged import RaggedArray
from tickloom.llm.tasks import iter_batch_slices

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

CACHE_SLOTS = 1 << 22
CACHE_BYTES = 16 << 20
ENCODE_BATCH_BYTES = 64 << 10

# Tokenizer steps whose output is unchanged by splitting the text between a word and whitespace, a comma or a period.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name))


class Vocabulary:
    """A tokenizer file that is read on the driver and broadcast, so tasks receive only the broadcast handle."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self._file = spark.sparkContext.broadcast(_TokenizerFile(definition))
        self.id_type = _id_type(Tokenizer.from_str(definition))

    @property
    def settings(self) -> dict:
        """The parsed tokenizer configuration."""
        return json.loads(self._file.value.definition)

    @property
    def encoder(self) -> "WordEncoder":
        """The worker-local encoder. Its word cache persists across tasks and is freed with the broadcast."""
        return self._file.value.encoder

    def require_id(self, token_id: int) -> None:
        """Raise ``ValueError`` if the token id is out of range for the storage dtype."""
        if not 0 <= token_id <= np.iinfo(self.id_type).max:
            raise ValueError(f"id {token_id} is outside the range of this vocabulary")


class WordEncoder:
    """Encodes text to token ids without special tokens, truncation or padding, caching the ids of each word.

    Falls back to encoding whole texts unless the tokenizer is known to end its tokens before whitespace.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.by_words = supports_wordwise_encoding(json.loads(definition))
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = _id_type(self.tokenizer)
        self._cache = _WordCache(self.id_type)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if not self.by_words:
            return self._encode_directly(texts)
        utf8 = RaggedArray.of_bytes(texts)
        boundaries = _find_word_boundaries(utf8)
        words = RaggedArray(utf8.values, boundaries).to_bytes().dictionary_encode()
        ids_per_word = self._encode_distinct(words.dictionary).take(
            np.asarray(words.indices, np.int64)
        )
        return ids_per_word.merged(np.searchsorted(boundaries, utf8.offsets))

    def _encode_distinct(self, words: pa.Array) -> RaggedArray:
        word_bytes = RaggedArray.of_bytes(words)
        slots = (
            hash_spans(
                word_bytes.values, word_bytes.offsets[:-1], word_bytes.offsets[1:]
            ).view(np.int64)
            % CACHE_SLOTS
        )
        cached_words, cached_ids = self._cache.lookup(slots)
        cache_misses = np.flatnonzero(pc.not_equal(cached_words.to_bytes(), words))
        new_ids = self._encode_directly(words.take(cache_misses).cast(pa.string()))
        self._cache.add(slots[cache_misses], word_bytes.take(cache_misses), new_ids)
        row_indices = np.arange(len(words))
        row_indices[cache_misses] = len(words) + np.arange(len(cache_misses))
        return cached_ids.followed_by(new_ids).take(row_indices)

    def _encode_directly(self, texts: pa.Array) -> RaggedArray:
        token_ids, lengths = [], []
        for (batch,) in iter_batch_slices([texts], ENCODE_BATCH_BYTES):
            for encoding in self.tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            ):
                token_ids += encoding.ids
                lengths.append(len(encoding))
        return RaggedArray.of_lengths(np.array(token_ids, self.id_type), lengths)


class _WordCache:
    """Fixed-size, direct-mapped cache of words to token ids. Each slot points to its latest word, initially empty."""

    def __init__(self, id_type: np.dtype) -> None:
        self._entries = np.zeros(CACHE_SLOTS, np.int32)
        self._count = 1
        self._columns = [
            RaggedArray(
                np.empty(CACHE_BYTES, dtype), np.zeros(CACHE_BYTES + 2, np.int32)
            )
            for dtype in (np.uint8, id_type)
        ]

    def lookup(self, slots: np.ndarray) -> list[RaggedArray]:
        """Return the cached words and token ids for the given slots."""
        return [column.take(self._entries[slots]) for column in self._columns]

    def add(self, slots: np.ndarray, words: RaggedArray, ids: RaggedArray) -> None:
        """Cache non-empty words. When full, evict the newest quarter, since most frequent words are seen early."""
        if not self._has_room(words, ids):
            self._count = max(3 * self._count // 4, 1)
            self._entries[self._entries >= self._count] = 0
        if self._has_room(words, ids):
            for column, rows in zip(self._columns, (words, ids), strict=True):
                write_offset = column.offsets[self._count]
                column.values[write_offset : write_offset + len(rows.values)] = (
                    rows.values
                )
                column.offsets[self._count : self._count + len(rows.offsets)] = (
                    write_offset + rows.offsets
                )
            self._entries[slots] = self._count + np.arange(len(slots))
            self._count += len(slots)

    def _has_room(self, *new_rows: RaggedArray) -> bool:
        pairs = zip(self._columns, new_rows, strict=True)
        return all(
            len(rows.values) <= CACHE_BYTES - column.offsets[self._count]
            for column, rows in pairs
        )


def supports_wordwise_encoding(settings: dict) -> bool:
    """Return whether encoding words (with leading whitespace) and punctuation separately matches whole-text encoding."""

    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return [] if stage is None else stage.get(steps_key, [stage])

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    first_step, *remaining_steps = get_steps(
        settings["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    return (
        matches_any(first_step, WORD_PRE_TOKENIZERS)
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            matches_any(step, WORD_LEVEL_NORMALIZERS)
            for step in get_steps(settings["normalizer"], "normalizers")
        )
        and not settings["model"].get("dropout")
        and not any(
            re.search(r"[\s,.]", token["content"]) for token in settings["added_tokens"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] for token in settings["added_tokens"]
        )
    )


@dataclass
class _TokenizerFile:
    definition: str

    @cached_property
    def encoder(self) -> WordEncoder:
        return WordEncoder(self.definition)


def _id_type(tokenizer: Tokenizer) -> np.dtype:
    return np.dtype("<u2" if max(tokenizer.get_vocab().values()) < 1 << 16 else "<u4")


def _find_word_boundaries(utf8: RaggedArray) -> np.ndarray:
    """Return the byte offsets of text boundaries, starts of whitespace runs, and commas or periods that follow a-z.

    All non-ASCII whitespace has the lead byte C2, E1, E2 or E3, so no split is made after such a character.
    """
    data = utf8.values
    is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), False)
    is_boundary[1:] &= data > ord(" ")
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[1:-1] |= (
        ((data[1:] == ord(",")) | (data[1:] == ord(".")))
        & (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
    )
    is_boundary[utf8.offsets] = True
    return np.flatnonzero(is_boundary)
