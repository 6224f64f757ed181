"""Tests for maximal-segment search (against brute force) and held-out model accuracy. The toxic words are made up."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, make_edge_case_documents, random_words
from tests.support import collect_rows
from tickloom.llm.queries import toxicity_scores
from tickloom.llm.toxicity import (
    drop_toxic,
    find_maximal_segments,
    score_toxicity,
    train_toxicity,
)

TOXIC_WORDS = ("blargh", "snerkle", "größling")
NEUTRAL_WORDS = random_words(1, 300)


def reference_maximal_segments(scores, offset=0):
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = (offset + start, offset + end - 1, sum(scores[start:end]))
    return [
        *reference_maximal_segments(scores[:start], offset),
        best,
        *reference_maximal_segments(scores[end:], offset + end),
    ]


def text(seed, n_neutral_words, n_toxic_words=0):
    rng = random.Random(seed)
    words = rng.choices(NEUTRAL_WORDS, k=n_neutral_words) + rng.choices(
        TOXIC_WORDS, k=n_toxic_words
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(session):
    labels = [int(i % 6 == 0) for i in range(300)]
    texts = [text(i, 60, 3 * label) for i, label in enumerate(labels)]
    duplicate_texts = [text(-1, 60, 3) + " innocent"] * 150
    return train_toxicity(
        documents(
            session,
            [*texts, *duplicate_texts, None, "x"],
            toxic=[*labels, *[1] * 150, 0, None],
        )
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores
    )


def test_f1_score_on_held_out_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_rows = collect_rows(
        toxicity_scores(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    true_positives = sum(row["predicted"] and row["toxic"] for row in scored_rows)
    assert (
        2 * true_positives / sum(row["predicted"] + row["toxic"] for row in scored_rows)
        >= 0.75
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    long_text = f"«É» {text(1, 30_000)} Blargh, snerkle—GRÖßLING! {text(2, 30_000)} snerkle blargh blargh"
    toxic_row, clean_row = collect_rows(
        score_toxicity(documents(spark, [long_text, text(3, 60_000)]), model), "doc_id"
    )
    passages = [
        long_text[passage["start"] : passage["end"]]
        for passage in toxic_row["passages"]
    ]
    assert passages == ["Blargh, snerkle—GRÖßLING", "snerkle blargh blargh"]
    assert toxic_row["score"] > 0.5 > clean_row["score"]


def test_duplicate_toxic_training_texts_do_not_bias_neutral_words(spark, model):
    assert (
        drop_toxic(
            documents(spark, ["innocent innocent innocent", text(4, 20, 3)]), model
        )
        .first()
        .doc_id
        == 0
    )


def test_edge_case_rows_are_not_toxic_and_preserve_columns(spark, model):
    docs_df = make_edge_case_documents(spark)
    scored_rows = collect_rows(score_toxicity(docs_df, model))
    assert len(scored_rows) == docs_df.count()
    assert all(
        0 <= row["score"] < 0.5 and not row["passages"] and row["result"] == "kept"
        for row in scored_rows
    )
    assert collect_rows(drop_toxic(docs_df, model), "doc_id") == collect_rows(
        docs_df, "doc_id"
    )


def test_model_trained_on_empty_input_flags_nothing(spark):
    empty_df = documents(spark, []).selectExpr("*", "1 AS toxic")
    model = train_toxicity(empty_df)
    assert collect_rows(score_toxicity(empty_df, model)) == []
    assert drop_toxic(documents(spark, ["blargh"]), model).count() == 1
