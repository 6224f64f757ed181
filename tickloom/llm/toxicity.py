"""Toxic passage detection using the maximal-scoring segments of per-token log-odds.

Each token is scored by the log-odds of its word or prefix under an informative Dirichlet prior (Monroe, Colaresi
and Quinn, 2008), minus a fixed penalty. A linear scan finds all maximal segments (Ruzzo and Tompa, 1999).
In clean text the top segment score follows a Gumbel distribution (Karlin and Altschul, 1990), which gives each
segment a length-adjusted significance. The normalized segment scores are summed to score the document.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import desc, explode, expr

from tickloom.functions.sql import exprs, literal, aliased_columns
from tickloom.llm.frames import hash_sample, expand_struct
from tickloom.llm.hashing import (
    WordSpans,
    hash_shingles,
    split_words,
    build_translation_table,
)
from tickloom.llm.ragged import RaggedArray, is_utf8_start_byte
from tickloom.llm.tasks import Columns, sliced_udf, sanitize_text
from tickloom.operators.ranking import top_n_per_key
from tickloom.operators.reuse import materialize

ALPHABET = build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"

# Each token yields the whole word plus byte prefixes, which approximate stemming to match inflected forms.
TERM_PREFIX_BYTES = (None, 4, 6)

MAX_TRAINING_EXAMPLES = 40_000
PRIOR_DOCUMENTS = 2.0
CONFIDENCE_Z_SCORE = 2.0
TOKEN_PENALTY = 0.5
NUM_FOLDS = 4
MINHASH_SHINGLE_WORDS = 5
FILTER_SLOTS = 1 << 20

# Prior (intercept, slope) and its regularization strength. The prior dominates when labels are scarce.
LOGISTIC_PRIOR = (-4.0, 2.0)
LOGISTIC_PRIOR_WEIGHT = 0.3
LOGISTIC_ITERATIONS = 2000

RESULT_SCHEMA = "score double, passages array<struct<start: int, end: int, log_odds: double, p_value: double>>"


class Segment(NamedTuple):
    """A token span from ``first`` to ``last`` (inclusive) and its total score."""

    first: int
    last: int
    score: float


class Lexicon:
    """Log-odds lookup table for terms associated with toxicity. All other terms have zero log-odds."""

    def __init__(self, terms: np.ndarray, log_odds: np.ndarray) -> None:
        order = np.argsort(terms)
        self.terms = terms[order]
        self.log_odds = log_odds[order]
        self.maybe_listed = np.zeros(FILTER_SLOTS, bool)
        self.maybe_listed[terms & (FILTER_SLOTS - 1)] = True

    def token_scores(self, words: WordSpans) -> RaggedArray:
        """Score each token of each text as the maximum log-odds of its terms, minus the token penalty."""
        scores = np.zeros(len(words.starts))
        for terms in _hash_terms(words):
            candidates = np.flatnonzero(self.maybe_listed[terms & (FILTER_SLOTS - 1)])
            term_indices = (
                np.searchsorted(self.terms, terms[candidates], side="right") - 1
            )
            term_scores = np.where(
                self.terms[term_indices] == terms[candidates],
                self.log_odds[term_indices],
                0,
            )
            scores[candidates] = np.maximum(scores[candidates], term_scores)
        return RaggedArray(scores - TOKEN_PENALTY, words.offsets)


class ExtremeValueDistribution(NamedTuple):
    """Null model: in clean text, segments scoring at least ``s`` occur ``rate * exp(-decay * s)`` times per token."""

    rate: float
    decay: float

    def surprise(self, score: float, num_tokens: int) -> float:
        """Return the negative log of the expected count of segments reaching ``score`` in ``num_tokens`` tokens."""
        return self.decay * score - math.log(self.rate * num_tokens)

    def p_value(self, score: float, num_tokens: int) -> float:
        """Return the probability that a clean text of ``num_tokens`` tokens has a segment reaching ``score``."""
        return -math.expm1(-math.exp(-self.surprise(score, num_tokens)))

    def evidence(self, scores: list[float], num_tokens: int) -> float:
        """Return the log-scaled sum statistic of a text's segment scores."""
        return math.log1p(
            sum(max(self.surprise(score, num_tokens), 0) for score in scores)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of segment scores, and logistic calibration from evidence to probability."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    def assess(self, texts: pa.Array, significance: float) -> Columns:
        """Return the toxicity score and statistically significant passages for each text."""
        normalized = _normalize_texts(texts)
        words = split_words(normalized, ALPHABET)
        evidence, passages = [], []
        for row, scores in enumerate(self.lexicon.token_scores(words)):
            segments = find_maximal_segments(scores)
            evidence.append(
                self.law.evidence([segment.score for segment in segments], len(scores))
            )
            significant = [
                segment
                for segment in segments
                if self.law.p_value(segment.score, len(scores)) <= significance
            ]
            char_offsets = (
                np.flatnonzero(is_utf8_start_byte(normalized[row]))
                + normalized.offsets[row]
                if significant
                else ()
            )
            starts = words.starts[words.offsets[row] :]
            ends = words.ends[words.offsets[row] :]
            passages.append([])
            for first, last, score in significant:
                start, end = np.searchsorted(char_offsets, (starts[first], ends[last]))
                passages[-1].append(
                    (start, end, score, self.law.p_value(score, len(scores)))
                )
        return {
            "score": _sigmoid(self.intercept + self.slope * np.array(evidence)),
            "passages": passages,
        }


def train_toxicity(
    labelled_df: DataFrame,
    max_examples: int = MAX_TRAINING_EXAMPLES,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Fit a model on ``text`` and ``toxic`` (0 or 1) columns. Rows with a null or any other label are ignored.

    Samples about ``max_examples`` rows, deduplicates them and keeps at most ``max_terms`` terms. Calibration is
    out-of-fold: each example is scored by a lexicon trained without it and its near duplicates.
    If there are no toxic examples, the model flags nothing as toxic.
    """
    sanitized_df = labelled_df.select(
        sanitize_text().alias("text"), expr("try_cast(toxic AS int) AS toxic")
    )
    sample_df = hash_sample(
        sanitized_df.filter("toxic IN (0, 1)"), "text", max_examples
    )
    minhash_df = sample_df.withColumn("family", sliced_udf(_families, "bigint")("text"))
    examples = materialize(
        top_n_per_key(minhash_df, ["family", "toxic"], ["text"], 1).selectExpr(
            "text", "toxic", f"int(pmod(family, {NUM_FOLDS})) AS fold"
        )
    )
    *fold_lexicons, lexicon = _train_lexicons(examples, max_terms)
    return ToxicityModel(lexicon, *_fit_calibration(examples, fold_lexicons))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and its significant ``passages``.

    Each passage has ``start`` and ``end`` offsets in code points, its total ``log_odds``, and a ``p_value``
    relative to clean text of the same length. Rows are scored independently, so duplicates get the same score.
    Null or empty text has no passages and scores as clean. Existing columns with these names are overwritten.
    """
    return expand_struct(docs, _build_toxicity_column(docs, model, significance))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, without adding columns."""
    return docs.filter(
        _build_toxicity_column(docs, model, significance=0.0)["score"] < threshold
    )


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal-scoring segments: the top segment, then recursively those to its left and right.

    Candidates are kept on a stack. Each points to the nearest earlier candidate with a lower starting prefix
    sum, so searches skip previously visited entries and the scan runs in linear time.
    """
    positive_indices = np.flatnonzero(scores > 0)
    if not len(positive_indices):
        return []
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    stack: list[_Candidate] = []
    for last in positive_indices.tolist():
        first = last
        low = prefix_sums.item(last)
        high = prefix_sums.item(last + 1)
        lower = len(stack) - 1
        while True:
            while lower >= 0 and stack[lower].low >= low:
                lower = stack[lower].lower
            if lower < 0 or stack[lower].high >= high:
                break
            merged = stack[lower]
            del stack[lower:]
            first = merged.first
            low = merged.low
            lower = merged.lower
        stack.append(_Candidate(first, last, low, high, lower))
    return [
        Segment(candidate.first, candidate.last, candidate.high - candidate.low)
        for candidate in stack
    ]


class _Candidate(NamedTuple):
    first: int
    last: int
    low: float
    high: float
    lower: int


def _build_toxicity_column(
    docs: DataFrame, model: ToxicityModel, significance: float
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        return broadcast_model.value.assess(texts, significance)

    return sliced_udf(score_batch, RESULT_SCHEMA)(sanitize_text())


def _normalize_texts(texts: pa.Array) -> RaggedArray:
    """Lowercase texts and replace non-ASCII separators with spaces, preserving code point offsets."""
    return RaggedArray.of_bytes(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )


def _hash_terms(words: WordSpans) -> list[np.ndarray]:
    return [
        words.hashes(prefix_bytes).values.view(np.int64) + salt
        for salt, prefix_bytes in enumerate(TERM_PREFIX_BYTES)
    ]


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words = split_words(_normalize_texts(texts), ALPHABET)
    term_hashes = RaggedArray(np.stack(_hash_terms(words), axis=1), words.offsets)
    return pa.array(
        [np.unique_counts(terms).values for terms in term_hashes], pa.list_(pa.int64())
    )


def _families(texts: pa.Array) -> pa.Array:
    """Return the minimum shingle hash of each text. Near duplicates usually share this value."""
    shingles = hash_shingles(
        split_words(_normalize_texts(texts), ALPHABET).hashes(), MINHASH_SHINGLE_WORDS
    )
    return pa.array(
        [
            hashes.view(np.int64).min(initial=np.iinfo(np.int64).max)
            for hashes in shingles
        ],
        pa.int64(),
    )


def _train_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one trained on all examples."""
    splits = range(NUM_FOLDS + 1)
    count_exprs = {
        f"{class_name}_{split}": f"count_if(toxic = {label} AND fold <> {split})"
        for split in splits
        for label, class_name in enumerate(("clean", "toxic"))
    }
    term_col = explode(sliced_udf(_distinct_terms, "array<bigint>")("text")).alias(
        "term"
    )
    counts_df = materialize(
        examples.select("toxic", "fold", term_col)
        .groupBy("term")
        .agg(*aliased_columns(**count_exprs))
    )
    totals = counts_df.agg(
        *aliased_columns(
            **{name: f"coalesce(sum({name}), 0) + 1" for name in count_exprs}
        )
    ).first()
    log_odds_exprs = {
        f"log_odds_{split}": _log_odds_lower_bound(
            f"toxic_{split}", f"clean_{split}", totals
        )
        for split in splits
    }
    top_terms = (
        counts_df.select("term", *aliased_columns(**log_odds_exprs))
        .withColumns(exprs(best=f"greatest({', '.join(log_odds_exprs)})"))
        .filter("best > 0")
        .orderBy(desc("best"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return [
        Lexicon(top_terms["term"].to_numpy(), top_terms[name].to_numpy())
        for name in log_odds_exprs
    ]


def _log_odds_lower_bound(toxic_col: str, clean_col: str, totals: Row) -> str:
    """Build SQL for a lower confidence bound on a term's log-odds ratio, using the all-term toxic rate as the prior."""
    base_rate = totals[toxic_col] / (totals[toxic_col] + totals[clean_col])
    smoothed_toxic = f"({toxic_col} + {literal(PRIOR_DOCUMENTS * base_rate)})"
    smoothed_clean = f"({clean_col} + {literal(PRIOR_DOCUMENTS * (1 - base_rate))})"
    log_odds_ratio = f"ln({smoothed_toxic} / {smoothed_clean} * {literal((1 - base_rate) / base_rate)})"
    return f"{log_odds_ratio} - {literal(CONFIDENCE_Z_SCORE)} * sqrt(1 / {smoothed_toxic} + 1 / {smoothed_clean})"


def _fit_calibration(
    examples: DataFrame, fold_lexicons: list[Lexicon]
) -> tuple[ExtremeValueDistribution, float, float]:
    broadcast_lexicons = examples.sparkSession.sparkContext.broadcast(fold_lexicons)

    def score_out_of_fold(texts: pa.Array, folds: pa.Array) -> Columns:
        words = split_words(_normalize_texts(texts), ALPHABET)
        scores_by_fold = [
            lexicon.token_scores(words) for lexicon in broadcast_lexicons.value
        ]
        segments_by_row = (
            find_maximal_segments(scores_by_fold[fold][row])
            for row, fold in enumerate(folds.to_pylist())
        )
        return {
            "tokens": np.diff(words.offsets),
            "scores": [
                [segment.score for segment in segments] for segments in segments_by_row
            ],
        }

    scores_col = sliced_udf(score_out_of_fold, "tokens bigint, scores array<double>")(
        "text", "fold"
    )
    scored = (
        expand_struct(examples, scores_col)
        .select("toxic", "tokens", "scores")
        .toArrow()
    )
    clean = scored.filter(pc.field("toxic") == 0)
    clean_scores = RaggedArray.of_lists(clean["scores"]).values
    distribution = ExtremeValueDistribution(
        rate=(len(clean_scores) + 1) / (clean["tokens"].to_numpy().sum() + 1),
        decay=(len(clean_scores) + 1) / (clean_scores.sum() + 1),
    )
    evidence = list(
        map(
            distribution.evidence,
            scored["scores"].to_pylist(),
            scored["tokens"].to_pylist(),
        )
    )
    return distribution, *_fit_logistic_regression(
        np.array(evidence), scored["toxic"].to_numpy()
    )


def _fit_logistic_regression(evidence: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit the intercept and slope. Updates use an upper bound on the Hessian, so they converge even on separable data."""
    features = np.stack([np.ones_like(evidence), evidence])
    inverse_hessian = np.linalg.inv(
        features @ features.T / 4 + LOGISTIC_PRIOR_WEIGHT * np.eye(2)
    )
    weights = np.array(LOGISTIC_PRIOR)
    for _ in range(LOGISTIC_ITERATIONS):
        weights -= inverse_hessian @ (
            features @ (_sigmoid(weights @ features) - labels)
            + LOGISTIC_PRIOR_WEIGHT * (weights - LOGISTIC_PRIOR)
        )
    return weights.tolist()


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
