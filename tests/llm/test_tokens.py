"""Tests for tokenization, token files and sequence packing, checked against the tokenizers library run on full texts."""

import io
from collections import Counter
from itertools import accumulate, groupby, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    BYTE_TOKENIZER,
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    documents,
    make_edge_case_documents,
    random_words,
)
from tests.support import collect_rows
from tickloom.llm.bpe import ByteLevelCodec, bisect_text
from tickloom.llm.packing import assemble_sequences, hilbert_keys, pack_by_hilbert_curve
from tickloom.llm.shards import CorruptShardError, ShardReader, ShardWriter
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.vocabulary import WordEncoder
from tickloom.session import scoped_settings

REFERENCE_TOKENIZERS = {
    path: Tokenizer.from_file(path) for path in (BYTE_TOKENIZER, WORD_TOKENIZER)
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

FRAGMENTS = [
    *"as1.'= \n\t  \u0085́éΣ漢😀",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
    "=" * 90,
    "a" * 150,
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=300).map("".join)
property_test_settings = settings(deadline=None, database=None, derandomize=True)


def reference_token_ids(text, path=BYTE_TOKENIZER):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module", params=REFERENCE_TOKENIZERS)
def encoder(request):
    return WordEncoder(Path(request.param).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def codec(session):
    return ByteLevelCodec(session, BYTE_TOKENIZER)


@property_test_settings
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=4))
def test_per_word_encoding_matches_reference(encoder, texts):
    assert encoder.by_words
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_cache_overflow_and_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("tickloom.llm.vocabulary.CACHE_SLOTS", 16)
    monkeypatch.setattr("tickloom.llm.vocabulary.CACHE_BYTES", 1500)
    encoder = WordEncoder(Path(BYTE_TOKENIZER).read_text(encoding="utf-8"))
    for text in (" ".join(random_words(seed % 3, 100)) for seed in range(9)):
        assert encoder.encode(pa.array([text])).values.tolist() == reference_token_ids(
            text
        )


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    encoder = WordEncoder(
        REFERENCE_TOKENIZERS[BYTE_TOKENIZER]
        .to_str()
        .replace('"use_regex":true', '"use_regex":false')
    )
    assert not encoder.by_words
    assert (
        encoder.encode(pa.array(["a \n\n b"])).values.tolist()
        == encoder.tokenizer.encode("a \n\n b").ids
    )


@property_test_settings
@given(text=edge_case_texts, repeats=st.sampled_from((1, 30)), leaves=st.integers(2, 9))
def test_merged_chunks_match_full_text_encoding(codec, text, repeats, leaves):
    text *= repeats
    encoded_chunks = [
        np.array(reference_token_ids(chunk), np.uint16)
        for chunk in bisect_text(text, len(text) // leaves + 1)
    ]
    assert codec.joiner().concatenate(encoded_chunks).tolist() == reference_token_ids(
        text
    )


@pytest.mark.parametrize("leaf_characters", [7, 16_384])
def test_edge_case_rows_round_trip(spark, codec, leaf_characters):
    docs_df = make_edge_case_documents(spark).filter(
        f"length(text) > 2000 * {leaf_characters} IS NOT TRUE"
    )
    encoded_df = codec.encode(docs_df, leaf_characters, decoded=True).withColumn(
        "again", codec.decode("ids")
    )
    expected = [
        (row["doc_id"], reference_token_ids(row["text"]), *[row["text"] or ""] * 2)
        for row in collect_rows(docs_df, "doc_id")
    ]
    assert [
        tuple(row.values()) for row in collect_rows(encoded_df, "doc_id")
    ] == expected


def test_decoding_invalid_token_ids_matches_reference(spark, codec):
    id_lists = [
        reference_token_ids("漢字😀")[:length] + [60_000, 50_256] for length in range(7)
    ]
    decoded = (
        spark.createDataFrame(pa.table({"ids": [*id_lists, None]}))
        .select(codec.decode("ids"))
        .collect()
    )
    assert [text for (text,) in decoded] == [
        *REFERENCE_TOKENIZERS[BYTE_TOKENIZER].decode_batch(id_lists, False),
        "",
    ]


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelCodec(spark, WORD_TOKENIZER)


def test_token_files_contain_all_documents_in_order(spark, tmp_path):
    output_dir = str(tmp_path / "token files")
    docs_df = make_edge_case_documents(spark)
    with scoped_settings(spark, NO_COALESCE_CONF):
        write_token_files(
            docs_df, output_dir, WORD_TOKENIZER, 2, frame_bytes=40, shard_tokens=500
        )
    doc_rows = collect_rows(docs_df.dropna(subset="doc_id"), "doc_id")
    id_lists = [
        [*reference_token_ids(row["text"], WORD_TOKENIZER), 2] for row in doc_rows
    ]
    starts = accumulate(map(len, id_lists), initial=0)
    expected = [
        (row["doc_id"], start, len(ids), ids)
        for row, ids, start in zip(doc_rows, id_lists, starts, strict=False)
    ]

    def read_documents(*args):
        rows = collect_rows(read_token_files(spark, output_dir, *args), "start")
        return [
            (row["doc_id"], row["start"], row["n_tokens"], unpack_token_ids(row["ids"]))
            for row in rows
        ]

    Path(output_dir, "shards", "000000-0000-lost-attempt.zst").write_bytes(
        b"half a file"
    )
    assert read_documents() == expected
    assert read_documents([5, 2**62, 777]) == [
        row for row in expected if row[0] in (5, 2**62)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, output_dir, WORD_TOKENIZER, 2)


@pytest.fixture
def shard():
    stream = io.BytesIO()
    writer = ShardWriter(stream, np.dtype("<u2"), frame_bytes=40)
    for doc_id in range(10):
        writer.add(doc_id, np.arange(10) + 10 * doc_id)
    writer.finish()
    return bytearray(stream.getvalue())


def test_standard_zstd_reader_returns_raw_token_ids(shard):
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(bytes(shard), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(content, "<u2").tolist() == list(range(100))


def test_corrupt_frame_affects_only_its_own_documents(shard):
    shard[20] ^= 1
    reader = ShardReader(pa.BufferReader(shard))
    assert [ids.values[0] for _, ids in reader.read(np.array([2, 9]))] == [20, 90]
    with pytest.raises(CorruptShardError, match="frame 0"):
        list(reader.read(np.array([1])))


@pytest.mark.parametrize("part", [slice(0), slice(-1), slice(1, None)])
def test_rejects_truncated_shard(shard, part):
    with pytest.raises(CorruptShardError):
        ShardReader(pa.BufferReader(shard[part]))


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_packs_every_token_once_without_gaps(spark):
    docs_df = make_edge_case_documents(spark)
    with scoped_settings(spark, NO_COALESCE_CONF):
        packed_df = pack_by_hilbert_curve(docs_df, BYTE_TOKENIZER, 1, 100)
    segments = collect_rows(packed_df, "sequence_id", "offset")
    assert segments == collect_rows(
        pack_by_hilbert_curve(docs_df.coalesce(1), BYTE_TOKENIZER, 1, 100),
        "sequence_id",
        "offset",
    )
    token_stream, rebuilt_docs = [], []
    for segment in segments:
        if segment["start"] == 0:
            rebuilt_docs.append([segment["doc_id"], segment["doc_tokens"]])
        assert (segment["sequence_id"], segment["offset"]) == divmod(
            len(token_stream), 100
        )
        assert (
            segment["start"] == len(rebuilt_docs[-1]) - 2
            and segment["offset"] + segment["length"] <= 100
        )
        token_stream += unpack_token_ids(segment["ids"])
        rebuilt_docs[-1] += unpack_token_ids(segment["ids"])
    expected_docs = [
        (row["doc_id"], [*reference_token_ids(row["text"]), 1])
        for row in collect_rows(docs_df)
    ]
    assert Counter(map(tuple, rebuilt_docs)) == Counter(
        (doc_id, len(ids), *ids) for doc_id, ids in expected_docs
    )
    sequences = collect_rows(assemble_sequences(packed_df, 7, 100), "sequence_id")
    assert unpack_token_ids(
        b"".join(row["ids"] for row in sequences)
    ) == token_stream + [7] * (-len(token_stream) % 100)


def test_power_of_two_length_sequence_is_not_padded(spark):
    segments_df = pack_by_hilbert_curve(documents(spark, [""] * 4), BYTE_TOKENIZER, 1)
    assert unpack_token_ids(assemble_sequences(segments_df, 7).first().ids) == [1] * 4


def test_packing_clusters_documents_by_topic(spark):
    texts = [
        " ".join(random_words(i % 8, 60) * 3 + random_words(100 + i, 3))
        for i in range(240)
    ]
    segments_df = pack_by_hilbert_curve(
        documents(spark, texts), BYTE_TOKENIZER, 1
    ).filter("start = 0")
    sorted_rows = collect_rows(segments_df, "sequence_id", "offset")
    assert all(
        first["curve_key"] <= second["curve_key"]
        for first, second in pairwise(sorted_rows)
    )
    assert len(list(groupby(row["doc_id"] % 8 for row in sorted_rows))) < 50


def test_handles_empty_input(spark, codec, tmp_path):
    empty_df = documents(spark, list(EDGE_CASE_TEXTS)).filter("doc_id < 0")
    write_token_files(empty_df, str(tmp_path / "none"), WORD_TOKENIZER, 2)
    assert collect_rows(read_token_files(spark, str(tmp_path / "none"))) == []
    assert (
        collect_rows(codec.encode(empty_df))
        == collect_rows(pack_by_hilbert_curve(empty_df, BYTE_TOKENIZER, 1))
        == []
    )
