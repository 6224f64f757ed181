"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory used to train the two classifiers. Every stage except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickloom.llm.chunk_dedup import deduplicate_passages
from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.language import filter_by_language
from tickloom.llm.packing import pack_by_hilbert_curve
from tickloom.llm.queries import (
    BYTE_TOKENIZER,
    PACKING_EOS_ID,
    language_model,
    toxicity_model,
)
from tickloom.llm.tables import read_corpus
from tickloom.llm.toxicity import drop_toxic
from tickloom.llm.vocabulary import resolve_tokenizer_path
from tickloom.operators.reuse import stored


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null texts, empty texts and duplicate rows are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus languages, including null texts and texts with no letters."""
    return filter_by_language(docs, language_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, with one row per ID.

    Documents are clustered at 80% Jaccard similarity on 5-word shingles. Those with no words or a null ID are kept.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 50 words, keeping the first occurrence, and recompute ``n_chars``.

    Documents left empty by the removal are dropped. Null text stays null.
    """
    return deduplicate_passages(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the segments with their token IDs.

    Null text is treated as empty.
    """
    segments = pack_by_hilbert_curve(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), PACKING_EOS_ID
    )
    return segments.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("language", in_known_languages),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage for the next to read."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
