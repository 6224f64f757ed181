"""Test that each pipeline stage removes only the cases injected for it. Languages and toxic words are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    BYTE_TOKENIZER,
    apply_random_edits,
    make_edge_case_documents,
    random_words,
)
from tests.support import collect_rows
from tickloom.operators.reuse import stored

VOCABULARIES = {
    "front": random_words(1, 400, "aeiklmnst"),
    "back": random_words(2, 400, "aoubdgrst"),
}
CLEAN, TOXIC = range(200), range(200, 240)
DIGITS, COPY, NEAR_COPY, BORROWER = range(240, 244)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    rng = random.Random(1)
    output_dir = tmp_path_factory.mktemp("corpus")
    languages = [("front", "back")[doc_id % 2] for doc_id in range(244)]
    words = [rng.choices(VOCABULARIES[language], k=150) for language in languages]
    for doc_id in TOXIC:
        words[doc_id][40:43] = ["blargh", "snerkle", "blargh"]
    words[DIGITS], words[COPY], words[NEAR_COPY] = (
        ["12", "34"],
        words[1],
        apply_random_edits(words[2], 1, 2),
    )
    words[BORROWER][70:70] = ["<", *words[3][20:90], ">"]
    texts = [" ".join(doc_words) for doc_words in words]
    columns = {
        "text": texts,
        "lang": languages,
        "source": ["web"] * 244,
        "n_chars": list(map(len, texts)),
    }
    pq.write_table(
        pa.table({"doc_id": range(244), **columns}), output_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": range(240), "toxic": [0] * 200 + [1] * 40}),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


def test_each_stage_removes_only_expected_content(spark, corpus_dir):
    docs = raw_docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    texts_by_id = {row["doc_id"]: row["text"] for row in collect_rows(docs)}
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, stored(stage(spark, docs, corpus_dir))
        assert docs.dtypes == raw_docs.dtypes
        dropped_ids.append(
            {row["doc_id"] for row in collect_rows(input_docs)}
            - {row["doc_id"] for row in collect_rows(docs)}
        )
    assert dropped_ids == [set(TOXIC), {DIGITS}, {COPY, NEAR_COPY}, set()]
    *clean_rows, trimmed_row = output_rows = collect_rows(docs, "doc_id")
    assert [row["text"] for row in clean_rows] == [
        texts_by_id[doc_id] for doc_id in CLEAN
    ]
    assert "<  >" in trimmed_row["text"] and trimmed_row["n_chars"] == len(
        trimmed_row["text"]
    )

    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER)
    token_counts = (
        corpus_pipeline.run(spark, corpus_dir).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts.collect()) == {
        row["doc_id"]: len(tokenizer.encode(row["text"])) + 1 for row in output_rows
    }


@pytest.mark.parametrize("rows", ["TRUE", "doc_id = 777"], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_and_empty_input(spark, corpus_dir, rows):
    docs = (
        make_edge_case_documents(spark)
        .filter(rows)
        .selectExpr("*", "string(NULL) AS lang", "bigint(NULL) AS n_chars")
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_columns = docs.columns
        docs = stored(stage(spark, docs, corpus_dir))
        assert docs.columns == input_columns
    assert (
        corpus_pipeline.packed(spark, docs, corpus_dir).filter("start = 0").count()
        == docs.count()
    )
