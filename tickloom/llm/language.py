"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickloom.functions.sql import aliased_columns
from tickloom.llm.frames import expand_struct
from tickloom.llm.ragged import RaggedArray, count_pairs
from tickloom.llm.tasks import Columns, map_slices, sliced_udf, sanitize_text

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SMOOTHING_WEIGHT = 0.01

# Number of standard errors a text may score below a language's threshold, since scores of short texts are noisy.
FIT_TOLERANCE = 3

# Number of characters processed per block when counting n-grams. Bounds memory use regardless of text length.
BLOCK_CHARACTERS = 1 << 16
TRAINING_SLICE_BYTES = 4 << 20

SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of per-bucket log probabilities for each language.

    ``log_mixture`` is the equivalent row for a uniform mixture of the languages. For each language, ``floors`` holds
    the threshold on a text's mean n-gram log probability, and ``spreads`` the per-n-gram standard deviation.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    log_mixture: np.ndarray
    floors: np.ndarray
    spreads: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's most likely language, its confidence, and whether the text ``fits`` it or the mixture."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": [0.0] * len(texts),
                "fits": [False] * len(texts),
            }
        code_points = RaggedArray.of_code_points(texts)
        log_likelihoods = np.zeros((len(self.languages) + 1, len(texts)))
        num_ngrams = np.zeros(len(texts))
        for rows, buckets, counts in _iter_ngram_counts(code_points):
            row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
            num_ngrams[rows[row_starts]] += np.add.reduceat(counts, row_starts)
            for total, log_probs in zip(
                log_likelihoods,
                [*self.log_probabilities, self.log_mixture],
                strict=True,
            ):
                total[rows[row_starts]] += np.add.reduceat(
                    counts * log_probs[buckets], row_starts
                )
        log_joint = log_likelihoods[:-1] + self.log_priors[:, None]
        num_ngrams = np.maximum(num_ngrams, 1)
        best_lang = log_joint.argmax(axis=0)
        tolerance = (
            FIT_TOLERANCE
            * self.spreads[best_lang]
            * np.sqrt(MAX_NGRAM_LENGTH / num_ngrams)
        )
        fits = (
            log_likelihoods.max(axis=0) / num_ngrams
            >= self.floors[best_lang] - tolerance
        )
        # Apply temperature scaling: overlapping n-grams aren't independent, so the raw posterior is nearly always 1.
        temperature = np.sqrt(MAX_NGRAM_LENGTH * np.maximum(code_points.lengths, 1))
        confidence = 1 / np.exp((log_joint - log_joint.max(axis=0)) / temperature).sum(
            axis=0
        )
        letter_indices = np.flatnonzero(
            _build_character_tables()[0][code_points.values]
        )
        has_letter = np.diff(np.searchsorted(letter_indices, code_points.offsets)) > 0
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(has_letter, best_lang, len(self.languages))
        )
        return {
            "lang_pred": labels,
            "score": confidence * has_letter,
            "fits": fits & has_letter,
        }


def train_language_model(
    labelled_df: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a model from the n-gram counts of ``text`` per ``lang``, ignoring rows where either is null.

    Tasks pre-aggregate counts by language and bucket, so neither a task's shuffle output nor the model grows with
    the corpus. The model takes 1 MB per language. Raises ``ValueError`` if there are more than ``max_languages``.
    """
    examples_df = labelled_df.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    docs_per_lang = dict(
        examples_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(docs_per_lang) > max_languages:
        raise ValueError(f"the examples have more than {max_languages} languages")
    language_ids = {language: index for index, language in enumerate(docs_per_lang)}

    def count_ngrams(languages: pa.Array, texts: pa.Array) -> Columns:
        flat_indices, totals = [], []
        for language in languages.unique():
            bucket_counts = np.zeros(1 << BUCKET_BITS, np.int64)
            for _, buckets in _iter_ngrams(
                RaggedArray.of_code_points(texts.filter(pc.equal(languages, language)))
            ):
                np.add.at(bucket_counts, buckets, 1)
            nonzero_buckets = np.flatnonzero(bucket_counts)
            flat_indices.append(
                language_ids[language.as_py()] << BUCKET_BITS | nonzero_buckets
            )
            totals.append(bucket_counts[nonzero_buckets])
        return {"cell": np.concatenate(flat_indices), "total": np.concatenate(totals)}

    partial_counts_df = map_slices(
        examples_df, count_ngrams, "cell bigint, total bigint", TRAINING_SLICE_BYTES
    )
    counts_table = (
        partial_counts_df.groupBy("cell")
        .agg(*aliased_columns(total="sum(total)"))
        .toArrow()
    )
    counts = np.zeros((len(docs_per_lang), 1 << BUCKET_BITS), np.float32)
    counts.flat[counts_table["cell"].to_numpy()] = counts_table["total"].to_numpy()
    doc_counts = np.array(list(docs_per_lang.values()), float)
    log_priors = np.log(doc_counts / doc_counts.sum())
    log_probs = _smoothed_log_probabilities(counts)
    log_mixture = np.logaddexp.reduce(log_probs) - np.log(
        max(len(docs_per_lang), 1), dtype=np.float32
    )
    return LanguageModel(
        list(docs_per_lang),
        log_priors,
        log_probs,
        log_mixture,
        *_compute_floors_and_spreads(counts),
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its temperature-scaled posterior.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties are broken by language name. Rows are scored independently, so duplicate rows get the same result.
    Existing columns with these names are overwritten.
    """
    return expand_struct(
        docs_df, _build_prediction_column(docs_df, model).dropFields("fits")
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows confidently classified as one of ``languages`` (default: all in the model), unchanged.

    Confidence is only relative to the other known languages, so a text must also meet an absolute likelihood
    threshold under its predicted language or the mixture. This rejects random letters and dissimilar languages.
    """
    prediction = _build_prediction_column(docs_df, model)
    allowed = list(model.languages if languages is None else languages)
    return docs_df.filter(
        prediction["lang_pred"].isin(allowed)
        & (prediction["score"] >= min_score)
        & prediction["fits"]
    )


def _build_prediction_column(docs_df: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        return broadcast_model.value.predict(texts)

    return sliced_udf(predict, "lang_pred string, score double, fits boolean")(
        sanitize_text()
    )


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Interpolate with the uniform distribution. Additive smoothing would favour languages with little data."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.log(
        (1 - SMOOTHING_WEIGHT) * frequencies + SMOOTHING_WEIGHT / counts.shape[1]
    )


def _compute_floors_and_spreads(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each language's log-probability threshold (floor) and standard deviation (spread).

    The threshold is the midpoint of the language's mean n-gram log probability and the uniform log probability.
    Estimates are leave-one-out, so languages with little training data allow for unseen n-grams in new texts.
    """
    floors, spreads = np.zeros((2, len(counts)))
    for lang_id, row in enumerate(counts):
        total = max(row.sum(), 1)
        loo_log_probs = np.log(
            (1 - SMOOTHING_WEIGHT) * np.maximum(row - 1, 0) / total
            + SMOOTHING_WEIGHT / len(row)
        )
        mean = (row * loo_log_probs).sum() / total
        floors[lang_id] = min(mean, (mean - np.log(len(row))) / 2)
        spreads[lang_id] = np.sqrt((row * (loo_log_probs - mean) ** 2).sum() / total)
    return floors, spreads


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookup tables: an is-letter mask, and lowercase forms (space if not a letter or mark)."""
    code_points = range(sys.maxunicode + 1)
    categories = np.fromiter(
        (ord(unicodedata.category(chr(code))[0]) for code in code_points), np.uint8
    )
    letters_and_marks = np.flatnonzero(
        (categories == ord("L")) | (categories == ord("M"))
    )
    lowercase = np.full(len(code_points), SPACE, np.uint32)
    lowercase[letters_and_marks] = [
        ord(chr(code).lower()[0]) for code in letters_and_marks.tolist()
    ]
    return categories == ord("L"), lowercase


def _iter_ngrams(code_points: RaggedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of (row, bucket) pairs, one pair per n-gram of each space-padded word."""
    texts = RaggedArray(
        _build_character_tables()[1][code_points.values], code_points.offsets
    ).each_ending_with(SPACE)
    row_indices = texts.owners()
    chars = np.pad(texts.values, (MAX_NGRAM_LENGTH - 1, 0), constant_values=SPACE)
    for start in range(0, len(row_indices), BLOCK_CHARACTERS):
        rows = row_indices[start : start + BLOCK_CHARACTERS]
        last_char, *prev_chars = (
            chars[start + shift :][: len(rows)]
            for shift in reversed(range(MAX_NGRAM_LENGTH))
        )
        hashes = [last_char * HASH_MULTIPLIER]
        valid_masks = [last_char != SPACE]
        within_word = (last_char != SPACE) | (prev_chars[0] != SPACE)
        for char in prev_chars:
            hashes.append((hashes[-1] + char) * HASH_MULTIPLIER)
            valid_masks.append(within_word)
            within_word = within_word & (char != SPACE)
        valid_idx = np.flatnonzero(np.concatenate(valid_masks))
        yield np.tile(rows, MAX_NGRAM_LENGTH)[valid_idx], np.concatenate(hashes)[
            valid_idx
        ] >> (32 - BUCKET_BITS)


def _iter_ngram_counts(
    code_points: RaggedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of the sparse text-by-bucket count matrix as (rows, buckets, counts)."""
    return (
        count_pairs(rows, buckets, BUCKET_BITS)
        for rows, buckets in _iter_ngrams(code_points)
    )
