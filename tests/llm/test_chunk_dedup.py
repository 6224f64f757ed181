"""Test chunking against a byte-by-byte reference, and passage deduplication on injected duplicates."""

import random
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, make_edge_case_documents, random_words
from tests.support import collect_rows
from tickloom.llm.chunk_dedup import (
    CUT_RADIUS,
    GEAR_TABLE,
    MAX_CHUNK_BYTES,
    find_chunk_boundaries,
    deduplicate_passages,
    compute_gear_hashes,
    remove_duplicate_passages,
)
from tickloom.llm.ragged import RaggedArray


def split_into_chunks(*texts):
    batch = RaggedArray.of_bytes(pa.array(texts))
    return [
        batch.values[start:end].tobytes()
        for start, end in pairwise(find_chunk_boundaries(batch))
    ]


def make_text_without_cut_points(length):
    """Build text in which every 16th hash is a new running minimum, so no hash is the minimum of its window."""
    text, rolling_hash, min_hash = "", 0, 50_000
    for pos in range(length):
        candidates = [
            ((2 * rolling_hash + int(GEAR_TABLE[ord(char)])) % 2**16, char)
            for char in string.ascii_letters
        ]
        rolling_hash, char = max(
            candidate for candidate in candidates if pos % 16 or candidate[0] < min_hash
        )
        text, min_hash = text + char, min(min_hash, rolling_hash)
    return text


def reference_deduplicated_words(texts, window_size=50):
    seen, deduplicated = set(), []
    for words in map(str.split, texts):
        duplicate_positions = set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(window)
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
    return deduplicated


def get_remaining_words(spark, texts, min_words=50):
    return [
        row["text"].split()
        for row in collect_rows(
            remove_duplicate_passages(documents(spark, texts), min_words), "doc_id"
        )
    ]


def test_gear_hash_matches_recurrence():
    data = random.Random(1).randbytes(200)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunking_is_lossless_and_independent_of_batching():
    texts = [
        " ".join(random_words(1, 300)),
        "",
        "short",
        "a" * 1000,
        make_text_without_cut_points(300),
        " ".join(random_words(2, 50)),
    ]
    assert split_into_chunks(*texts) == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]
    assert b"".join(split_into_chunks(*texts)).decode() == "".join(texts)
    assert max(map(len, split_into_chunks(*texts))) == MAX_CHUNK_BYTES


def test_insertion_changes_only_nearby_chunks():
    text = " ".join(random_words(3, 3000))
    assert (
        len(
            set(split_into_chunks(text))
            - set(split_into_chunks(f"{text[:777]}inserted{text[777:]}"))
        )
        <= 3
        < len(split_into_chunks(text)) / 100
    )


@pytest.mark.parametrize("period", [1, 2, 3, 7, 12, 13, 24, 25, 48, 49, 60])
def test_periodic_text_chunks_are_shift_invariant(period):
    periodic_text = "".join(random_words(period, 40))[:period] * (3000 // period)
    inner_chunks = [
        set(split_into_chunks(" ".join([*random_words(seed, 3), periodic_text]))[4:-1])
        for seed in range(5)
    ]
    assert all(chunks == inner_chunks[0] for chunks in inner_chunks)
    assert (
        1 <= len(inner_chunks[0]) <= 2 and min(map(len, inner_chunks[0])) > CUT_RADIUS
    )


def test_removes_exact_duplicate_spans_and_keeps_first_occurrence(spark):
    texts, expected = [], []
    for doc_id in range(600):
        passage_id = max(doc_id % 150 - 50, 0)
        passage = random_words(
            passage_id, (51, 52, 60, 400, 40)[passage_id % 5], "aeioustnéß"
        )
        prefix = random_words(1000 + doc_id, doc_id % 7 * 9)
        suffix = random_words(2000 + doc_id, doc_id % 4 * 20)
        context = [*prefix, f"{doc_id}{chr(0x4E00 + doc_id)}"], [
            f"{chr(0x4E00 + doc_id)}{doc_id}",
            *suffix,
        ]
        should_remove = len(passage) >= 50 and any(
            " ".join(passage) in text for text in texts
        )
        texts.append(" ".join([*context[0], *passage, *context[1]]))
        expected.append(
            " ".join([*context[0], "", *context[1]]) if should_remove else texts[-1]
        )
    actual = collect_rows(remove_duplicate_passages(documents(spark, texts)), "doc_id")
    assert [row["text"] for row in actual] == expected
    for row, text in zip(actual, texts, strict=True):
        assert row["removed_chars"] == len(text) - len(row["text"])
        assert all(
            text[: span["start"]] + text[span["end"] :] == row["text"]
            for span in row["removed_spans"]
        )


def test_removes_entire_passage_when_substrings_occur_earlier(spark):
    shared_line, texts = random_words(0, 20), []
    for passage_id in range(1, 201):
        passage = random_words(passage_id, 31 + passage_id % 10)
        passage[passage_id % 32 : passage_id % 32] = shared_line
        for variant, excerpt in enumerate(
            [shared_line, passage[5:-5], passage, passage]
        ):
            context = random_words(1000 * passage_id + variant, 40)
            texts.append(" ".join([*context[:20], *excerpt, *context[20:]]))
    assert get_remaining_words(spark, texts) == reference_deduplicated_words(texts)


def test_removes_passages_too_short_to_contain_full_chunk(spark):
    rng, texts = random.Random(1), []
    for i in range(300):
        digits = rng.choices(string.digits, k=(49, 50, 51, 60, 80)[i % 5])
        for context in (random_words(2 * i, 40), random_words(2 * i + 1, 40)):
            texts.append(
                " ".join([*context[: i % 3 * 10], *digits, *context[20 + i % 2 * 20 :]])
            )
    assert get_remaining_words(spark, texts) == reference_deduplicated_words(texts)


def test_adjacent_short_duplicates_are_not_merged(spark):
    words = random_words(1, 70)
    texts = [" ".join(part) for part in (words[:49], words[21:], words)]
    assert get_remaining_words(spark, texts) == [text.split() for text in texts]


def test_handles_exact_duplicates_intra_document_repeats_and_cjk_text(spark):
    passage = " ".join(random_words(1, 80))
    other_passage = " ".join(random_words(2, 80))
    cjk_text = "".join(random_words(3, 80, "".join(map(chr, range(0x4E00, 0x4F00)))))
    texts = [
        passage,
        passage,
        f"{other_passage}\nbetween\n{other_passage}",
        f"一{cjk_text}一",
        f"丁{cjk_text}丁",
    ]
    docs = documents(spark, texts)
    expected = [passage, "", f"{other_passage}\nbetween\n", texts[3], "丁丁"]
    assert [
        row["text"] for row in collect_rows(remove_duplicate_passages(docs), "doc_id")
    ] == expected
    assert [
        row["text"] for row in collect_rows(deduplicate_passages(docs), "doc_id")
    ] == list(filter(None, expected))


def test_truncates_long_runs_of_repeated_phrase(spark):
    phrases = ["a ", "ab ", "again ", "once more, ", "größer und größer "]
    texts = [
        f"first {phrase * num_repeats}last"
        for num_repeats in (400, 12)
        for phrase in phrases
    ]
    actual = [
        row["text"]
        for row in collect_rows(
            remove_duplicate_passages(documents(spark, texts)), "doc_id"
        )
    ]
    for phrase, text in zip(phrases, actual, strict=False):
        assert (
            text.startswith(f"first {phrase}")
            and text.endswith("last")
            and len(text) < 3 * CUT_RADIUS
        )
    assert actual[len(phrases) :] == texts[len(phrases) :]


def test_preserves_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    non_periodic_filter = "(length(text) BETWEEN 200 AND 5000) IS NOT TRUE"
    expected = collect_rows(docs.distinct().filter(non_periodic_filter), "doc_id")
    unchanged_ids = {row["doc_id"] for row in expected}
    for result in (
        deduplicate_passages(docs),
        remove_duplicate_passages(docs).drop("removed_chars", "removed_spans"),
    ):
        assert result.columns == docs.columns
        assert [
            row
            for row in collect_rows(result, "doc_id")
            if row["doc_id"] in unchanged_ids
        ] == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_duplicate_passages(documents(spark, []))) == []
