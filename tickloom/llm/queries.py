"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from tickloom.llm.bpe import ByteLevelCodec
from tickloom.llm.chunk_dedup import remove_duplicate_passages
from tickloom.llm.jaccard_join import cluster_near_duplicates
from tickloom.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tickloom.llm.packing import pack_by_hilbert_curve
from tickloom.llm.pages.extraction import (
    extract_main_text,
    generate_synthetic_pages,
    train_extractor,
)
from tickloom.llm.tables import (
    HOLDOUT_CONDITION,
    read_corpus,
    sample_training_documents,
)
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.toxicity import (
    MAX_TRAINING_EXAMPLES,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from tickloom.llm.vector_join import link_embeddings
from tickloom.llm.vocabulary import resolve_tokenizer_path
from tickloom.session import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_EOS_ID = 1
FILE_EOS_ID = 2


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on a sample of the labelled documents, excluding the holdout set."""
    return train_toxicity(
        sample_training_documents(spark, data_dir, MAX_TRAINING_EXAMPLES)
    )


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a language identification model on all documents outside the holdout set."""
    return train_language_model(
        read_corpus(spark, data_dir, "documents").filter(f"NOT {HOLDOUT_CONDITION}")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and list its toxic passages."""
    scored_df = score_toxicity(
        read_corpus(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "passages",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages_df = read_corpus(spark, data_dir, "pages")
    return extract_main_text(
        pages_df, train_extractor(generate_synthetic_pages(pages_df))
    ).select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document."""
    predictions_df = identify_languages(
        read_corpus(spark, data_dir, "documents"), language_model(spark, data_dir)
    )
    return predictions_df.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to seekable token files, then read back each one's offset, token count and checksum."""
    output_dir = new_scratch_path(spark)
    write_token_files(
        read_corpus(spark, data_dir, "documents"),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        FILE_EOS_ID,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of the token ids and the decoded text."""
    codec = ByteLevelCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    return codec.encode(read_corpus(spark, data_dir, "documents"), decoded=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity of at least 0.98, keeping one per connected component."""
    return link_embeddings(read_corpus(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, placing similar documents next to each other."""
    pieces_df = pack_by_hilbert_curve(
        read_corpus(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        PACKING_EOS_ID,
    )
    return pieces_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already occur earlier in the corpus."""
    return remove_duplicate_passages(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir, "documents"), shingle_words=3, min_jaccard=0.9
    )
