"""Toxicity scoring with logistic regression, trained by FTRL-proximal on hashed word features.

A text is represented as the set of its words, word stems, bigrams and skip-grams. Features are
binary rather than counts, so abusive content is not diluted in long texts. FTRL-proximal (McMahan
et al., 2013) uses per-feature learning rates, and its L1 penalty leaves most weights at exactly
zero. Only the non-zero weights are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from magnetide.llm.sampling import TrainingSample
from magnetide.llm.words import (
    SPACE_AND_PUNCTUATION,
    Words,
    annotate_documents,
    combine,
    offsets_to_segment_ids,
    iter_slices,
)

FEATURE_BITS = 22
N_FEATURES = 1 << FEATURE_BITS
STEM_LENGTH = 4
# Distances between the two words of a pair: a bigram, and skip-grams over one and two words.
PAIR_DISTANCES = (1, 2, 3)


def _iter_feature_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hash buckets of all occurrences, one feature type at a time."""

    def to_bucket(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)

    words = Words.split(pc.utf8_lower(texts), SPACE_AND_PUNCTUATION)
    text_indices = offsets_to_segment_ids(words.bounds)
    hashes = words.hashes()
    yield text_indices, to_bucket(hashes)
    stems = pc.utf8_slice_codeunits(
        words.vocabulary.cast(pa.large_string()), 0, STEM_LENGTH
    )
    yield text_indices, to_bucket(
        combine(replace(words, vocabulary=stems.cast(pa.binary())).hashes(), 0)
    )
    for distance in PAIR_DISTANCES:
        in_same_text = text_indices[:-distance] == text_indices[distance:]
        pair_hashes = combine(combine(hashes[:-distance], distance), hashes[distance:])
        yield text_indices[distance:][in_same_text], to_bucket(
            pair_hashes[in_same_text]
        )


def _extract_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, feature) pairs, filtered by `feature_mask` if given."""
    pair_keys = []
    for text_indices, features in _iter_feature_occurrences(texts):
        selection = slice(None) if feature_mask is None else feature_mask[features]
        pair_keys.append(text_indices[selection] * N_FEATURES + features[selection])
    sorted_keys = np.sort(np.concatenate(pair_keys))
    return np.divmod(sorted_keys[np.diff(sorted_keys, prepend=-1) > 0], N_FEATURES)


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -35, 35)))


@dataclass(frozen=True)
class FtrlTrainer:
    """FTRL-proximal trainer with learning rates of `alpha` / (`beta` + sqrt(sum of gradient^2)).

    Rates are per feature. Training runs full epochs until at least `min_steps` examples are seen,
    with balanced class weights. A feature's value is its log-odds ratio in the sample, reduced by
    `caution` standard errors to exclude spurious correlations from a few texts.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.1
    min_steps: int = 10_000
    caution: float = 2.5

    def feature_values(
        self, examples: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        counts = np.zeros((2, N_FEATURES), np.int32)
        for features, label in zip(examples, labels):
            counts[label, features] += 1
        candidates = np.flatnonzero(counts[1] > 1)
        n_clean, n_toxic = counts[:, candidates].astype(float)
        total, z = n_clean + n_toxic, self.caution
        # Wilson lower bound on the toxic rate among texts that contain the feature.
        margin = z * np.sqrt(n_toxic * n_clean / total + z**2 / 4)
        toxic_rate = (n_toxic + z**2 / 2 - margin) / (total + z**2)
        values = np.zeros(N_FEATURES, np.float32)
        values[candidates] = np.log(
            toxic_rate / (1 - toxic_rate) * (1 / labels.mean() - 1)
        ).clip(0)
        return values

    def weights(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Fit and return the weights. Each example is an array of indices into `values`."""
        linear_term = np.zeros(len(values))
        grad_sq_sum = np.zeros(len(values))
        class_weights = len(labels) / 2 / np.bincount(labels)

        def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
            thresholded = np.sign(linear_term[indices]) * np.maximum(
                np.abs(linear_term[indices]) - self.l1, 0
            )
            return -thresholded / (
                (self.beta + np.sqrt(grad_sq_sum[indices])) / self.alpha + self.l2
            )

        for _ in range(-(-self.min_steps // len(labels))):
            for indices, label in zip(examples, labels):
                weights = compute_weights(indices)
                error = _sigmoid(weights @ values[indices]) - label
                gradient = class_weights[label] * error * values[indices]
                new_grad_sq_sum = grad_sq_sum[indices] + gradient**2
                linear_term[indices] += (
                    gradient
                    - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum[indices]))
                    / self.alpha
                    * weights
                )
                grad_sq_sum[indices] = new_grad_sq_sum
        return compute_weights(slice(None))


def _train_model(learner: FtrlTrainer, texts: pa.Array, marks: list[int]) -> tuple:
    if len(set(marks)) < 2:
        odds = (marks.count(1) + 1) / (marks.count(0) + 1)
        return np.zeros(0, np.int64), np.zeros(0), float(np.log(odds))

    examples, marks = [], np.array(marks)
    for text_slice in iter_slices(texts):
        text_indices, features = _extract_features(texts[text_slice])
        split_points = np.searchsorted(
            text_indices, np.arange(1, len(texts[text_slice]))
        )
        examples += np.split(features.astype(np.int32), split_points)
    values = learner.feature_values(examples, marks)
    active_features = np.flatnonzero(values)
    # Append the bias as a final feature that is present in every example.
    examples = [
        np.append(active_features.searchsorted(x[values[x] > 0]), len(active_features))
        for x in examples
    ]
    values = np.append(values[active_features], 3.0)
    *weights, bias = learner.weights(examples, marks, values) * values
    nonzero_indices = np.flatnonzero(weights)
    return (
        active_features[nonzero_indices],
        np.array(weights)[nonzero_indices],
        float(bias),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model holding only non-zero weights: usually a few hundred, at most `N_FEATURES`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        sample: TrainingSample = TrainingSample(),
        learner: FtrlTrainer = FtrlTrainer(),
    ) -> ToxicityModel:
        """Train on a bounded `sample` of the texts whose doc_id has `toxic` 0 or 1 in `labels_df`.

        If either class has no examples, every text is scored with the smoothed toxic rate.
        """
        valid_labels_df = labels_df.select(
            "doc_id", F.col("toxic").cast("int").alias("label")
        )
        valid_labels_df = valid_labels_df.filter(F.col("label").isin(0, 1))
        return cls(
            *sample.teach(partial(_train_model, learner), docs_df, valid_labels_df)
        )

    def score(
        self, docs_df: DataFrame, threshold: float = 0.7, text_col: str = "text"
    ) -> DataFrame:
        """Add a `score` for each full text, and `predicted`: 1 if score >= `threshold`, else 0.

        A null or empty text is scored from the bias alone. Rows are scored independently, so
        duplicates get the same score and an empty input returns an empty result.
        """
        model_broadcast = docs_df.sparkSession.sparkContext.broadcast(
            (self.features, self.weights)
        )
        bias = self.bias

        def make_scorer():
            features, weights = model_broadcast.value
            feature_mask = np.zeros(N_FEATURES, bool)
            feature_mask[features] = True

            def score_texts(texts: pa.Array) -> dict:
                text_indices, text_features = _extract_features(texts, feature_mask)
                logit = np.bincount(
                    text_indices,
                    weights[features.searchsorted(text_features)],
                    len(texts),
                )
                return {"score": _sigmoid(logit + bias)}

            return score_texts

        scored_df = annotate_documents(
            docs_df, text_col, pa.schema([("score", pa.float64())]), make_scorer
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )
