"""Test language identification accuracy on held-out data, and n-gram counts against a naive reference."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, make_edge_case_documents, random_words
from tests.support import collect_rows
from tickloom.llm.language import (
    BUCKET_BITS,
    SMOOTHING_WEIGHT,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tickloom.llm.queries import document_languages

ALPHABETS = {"front": "aeiklmnst", "back": "aoubdgrst", "greek": "αεικλμνστ"}


def text(language, seed, num_words):
    return " ".join(random_words(seed, num_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(session):
    languages = ["front"] * 60 + ["back"] * 3 + ["greek"] * 3
    texts = [text(language, seed, 200) for seed, language in enumerate(languages)]
    return train_language_model(
        documents(
            session, [*texts, None, "unlabelled"], lang=[*languages, "textless", None]
        )
    )


def test_held_out_accuracy(spark, sample_dir):
    labeled_docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labeled_docs, "doc_id")
    )
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98


def test_model_probabilities_match_ngram_frequencies(spark):
    texts = ["Ab, abc!", "b 12 ab", "zyx " * 20_000]
    ngram_counts = Counter(
        padded[start : start + size]
        for padded in (
            f" {word} " for word in ["ab", "abc", "b", "ab", *["zyx"] * 20_000]
        )
        for size in range(1, 5)
        for start in range(len(padded) - size + 1)
    )
    del ngram_counts[" "]
    (log_probs,) = train_language_model(
        documents(spark, texts, lang=["one"] * 3)
    ).log_probabilities
    model_counts = (
        (np.exp(log_probs) - SMOOTHING_WEIGHT / 2**BUCKET_BITS)
        / (1 - SMOOTHING_WEIGHT)
        * ngram_counts.total()
    )
    assert sorted(model_counts[model_counts > 0.5].round()) == sorted(
        ngram_counts.values()
    )


def test_prediction_uses_full_text_and_detects_rare_languages(spark, model):
    texts = [
        text("front", 100, 300) + " " + text("back", 101, 30_000),
        text("greek", 102, 3).upper(),
    ]
    predictions = collect_rows(
        identify_languages(documents(spark, texts), model), "doc_id"
    )
    assert [row["lang_pred"] for row in predictions] == ["back", "greek"]
    assert model.languages == sorted(ALPHABETS)


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = make_edge_case_documents(spark)
    predictions = collect_rows(identify_languages(docs, model))
    assert len(predictions) == docs.count()
    for row in predictions:
        assert (
            (row["lang_pred"] != "und")
            == any(map(str.isalpha, row["text"] or ""))
            == (0 < row["score"] <= 1)
        )
        assert row["a.b"] == row["result"] == "kept"


def test_filter_keeps_requested_languages(spark, model):
    docs = documents(
        spark, [text("front", 1, 9), text("back", 2, 9), "1 2 3", None, "漢字" * 50]
    )
    assert sorted(row.doc_id for row in filter_by_language(docs, model).collect()) == [
        0,
        1,
    ]
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["back"]).collect()
    ] == [1]


def test_filter_drops_unknown_languages_despite_high_confidence(spark, model):
    # Synthetic unknown texts: random letters, and a language whose alphabet partly overlaps a known one.
    # Synthetic known texts: a mix of two known languages, and one text per known language.
    unknown_texts = [
        " ".join(random_words(1, 2000)),
        " ".join(random_words(2, 300, "aeiklyhvjä")),
    ]
    known_texts = [
        f"{text('greek', 200, 300)} {text('front', 201, 200)}",
        *(text(lang, 202, 2000) for lang in ALPHABETS),
    ]
    docs = documents(spark, [*unknown_texts, *known_texts])
    assert min(row.score for row in identify_languages(docs, model).collect()) > 0.9
    assert sorted(row.doc_id for row in filter_by_language(docs, model).collect()) == [
        2,
        3,
        4,
        5,
    ]


def test_training_accepts_empty_input_and_rejects_too_many_languages(spark):
    model = train_language_model(documents(spark, []).selectExpr("*", "'en' AS lang"))
    assert (
        identify_languages(documents(spark, ["text"]), model).first().lang_pred == "und"
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(
            documents(spark, list("abc"), lang=list("abc")), max_languages=2
        )
