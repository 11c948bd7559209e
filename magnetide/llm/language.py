"""Language identification using averaged subword embeddings and a linear softmax classifier.

Subwords are hashed byte n-grams of lowercased words, so any script works without a vocabulary. The
model is trained by stochastic gradient descent on excerpts from a bounded sample. A fifth of the
sample is held out to calibrate the probabilities, which are used to reject uncertain predictions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import product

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
    lengths_to_offsets,
    to_bytes_and_offsets,
    segment_sums,
    iter_slices,
    spans,
)

UNDETERMINED = "und"
BUCKET_BITS = 18
SUBWORD_NGRAM_SIZES = np.array([2, 3, 4])
EXCERPT_WORD_COUNTS = (2, 4, 8, 16, 32, 64)
MAX_LANGUAGES = 256
PREDICTION_SCHEMA = pa.schema(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)

Example = tuple[np.ndarray, int]


def _split_words(texts: pa.Array) -> Words:
    return Words.split(pc.utf8_lower(texts), SPACE_AND_PUNCTUATION + b"0123456789")


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each space-padded word's subwords, and the per-word offsets."""
    space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(space, vocabulary, space, empty)
    )
    byte_windows = np.ndarray(len(data), "<u4", data + bytes(4), strides=1)
    masks = ((1 << 8 * SUBWORD_NGRAM_SIZES) - 1).astype(np.uint32)
    lengths = np.diff(offsets)
    remaining_bytes = np.repeat(offsets[1:], lengths) - np.arange(len(data))
    ngrams = (byte_windows[:, None] & masks)[
        remaining_bytes[:, None] >= SUBWORD_NGRAM_SIZES
    ]
    ngram_counts = np.maximum(lengths[:, None] - SUBWORD_NGRAM_SIZES + 1, 0).sum(axis=1)
    return ngrams * np.uint32(0x9E3779B1) >> np.uint32(
        32 - BUCKET_BITS
    ), lengths_to_offsets(ngram_counts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_excerpts(
    texts: pa.Array, labels: np.ndarray, count: int, rng: np.random.Generator
) -> Iterator[Example]:
    """Sample about `count` word spans at random positions in the texts, balanced by language."""
    label_counts = np.bincount(labels)
    excerpts_per_text = np.ceil(
        count / max(len(label_counts), 1) / label_counts[labels]
    ).astype(int)
    for row_slice in iter_slices(texts):
        words = _split_words(texts[row_slice])
        buckets, offsets = _hash_subwords(words.vocabulary)
        word_counts = np.diff(words.bounds)
        subword_counts = np.diff(offsets)
        text_idx = np.repeat(
            np.arange(len(word_counts)),
            excerpts_per_text[row_slice] * (word_counts > 0),
        )
        lengths = np.minimum(
            rng.choice(EXCERPT_WORD_COUNTS, len(text_idx)), word_counts[text_idx]
        )
        starts = words.bounds[text_idx] + rng.integers(
            word_counts[text_idx] - lengths + 1
        )
        for start, length, label in zip(starts, lengths, labels[row_slice][text_idx]):
            word_ids = words.codes[start : start + length]
            yield buckets[spans(offsets[word_ids], subword_counts[word_ids])], label


@dataclass(frozen=True)
class SgdTrainer:
    """SGD trainer that uses one excerpt per step and decays its learning rates linearly to zero."""

    dimensions: int = 16
    steps: int = 16_000
    embedding_rate: float = 8.0
    output_rate: float = 0.02
    seed: int = 0

    def train(
        self, examples: Sequence[Example], n_labels: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train and return the subword embeddings and output weights.

        Embeddings are initialized to zero, so unseen subwords do not favour any language.
        """
        embeddings = np.zeros((1 << BUCKET_BITS, self.dimensions), np.float32)
        output_weights = rng.normal(0, 0.5, (self.dimensions, n_labels)).astype(
            np.float32
        )
        for step, example_idx in enumerate(rng.permutation(len(examples))):
            subwords, label = examples[example_idx]
            buckets, counts = np.unique(subwords, return_counts=True)
            frequencies = (counts / len(subwords)).astype(np.float32)
            vectors = embeddings[buckets]
            mean_embedding = frequencies @ vectors
            gradient = _softmax(mean_embedding @ output_weights)
            gradient[label] -= 1
            gradient *= 1 - step / len(examples)
            embeddings[buckets] = vectors - np.outer(
                self.embedding_rate * frequencies, output_weights @ gradient
            )
            output_weights -= np.outer(self.output_rate * mean_embedding, gradient)
        return embeddings, output_weights


@dataclass(frozen=True)
class Calibration:
    """Length-dependent temperature scaling.

    Logits are multiplied by `sharpness` and shrunk for short texts, by half for a text with
    `half_evidence` subwords.
    """

    sharpness: float = 1.0
    half_evidence: float = 0.0

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        scale = (
            self.sharpness
            * subword_counts
            / np.maximum(subword_counts + self.half_evidence, 1)
        )
        return _softmax(logits * scale[:, None])

    @classmethod
    def fit(cls, logits: np.ndarray, examples: Sequence[Example]) -> Calibration:
        """Grid search for the parameters that minimize log loss on held-out examples."""
        subword_counts, labels = np.array(
            [(len(buckets), label) for buckets, label in examples]
        ).T

        def log_loss(candidate: Calibration) -> float:
            true_label_probs = candidate.probabilities(logits, subword_counts)[
                np.arange(len(labels)), labels
            ]
            return -np.log(true_label_probs + 1e-6).mean()

        grid = product(np.geomspace(0.25, 4, 9).tolist(), (0, 10, 30, 100, 300))
        return min((cls(*params) for params in grid), key=log_loss)


def _train_model(learner: SgdTrainer, texts: pa.Array, names: list[str]) -> tuple:
    languages = tuple(sorted(set(names)))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    labels = np.array([languages.index(name) for name in names], int)
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[np.flatnonzero(labels == label)[4::5]] = True

    rng = np.random.default_rng(learner.seed)
    train_examples = list(
        _sample_excerpts(
            texts.filter(~is_holdout), labels[~is_holdout], learner.steps, rng
        )
    )
    embeddings, output_weights = learner.train(train_examples, len(languages), rng)
    bucket_logits = embeddings @ output_weights
    holdout_examples = list(
        _sample_excerpts(
            texts.filter(is_holdout), labels[is_holdout], learner.steps // 5, rng
        )
    )
    logits = np.array(
        [bucket_logits[buckets].mean(axis=0) for buckets, _ in holdout_examples]
    )
    calibration = (
        Calibration.fit(logits, holdout_examples) if holdout_examples else Calibration()
    )
    return languages, bucket_logits.T.copy(), astuple(calibration)


@dataclass(frozen=True)
class LanguageIdModel:
    """Trained language identification model.

    `votes` holds the per-bucket logits (embeddings times output weights), about 1 MB per language.
    """

    languages: tuple[str, ...]
    votes: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample: TrainingSample = TrainingSample(max_bytes=8 << 20),
        learner: SgdTrainer = SgdTrainer(),
    ) -> LanguageIdModel:
        """Train on a bounded `sample` of the rows that have both `text` and `lang`."""
        train_fn = partial(_train_model, learner)
        labels = F.col("lang").cast("string")
        languages, bucket_logits, calibration_params = sample.teach(
            train_fn, docs, labels
        )
        return cls(languages, bucket_logits, Calibration(*calibration_params))

    def identify(
        self, docs: DataFrame, min_score: float = 0.6, text: str = "text"
    ) -> DataFrame:
        """Add the predicted language (`lang_pred`) and its probability (`score`) for each full text.

        `rejected` is true when the score is below `min_score`, as with evenly mixed languages, an
        unknown script or very short text. Ties go to the first language alphabetically. Text that
        is null or has no letters is labelled `und`, scores 0 and is rejected. A model trained on no
        languages labels every text `und` and rejects only null or letterless text. Duplicate rows
        get identical results, and empty input returns an empty result.
        """
        broadcast_logits = docs.sparkSession.sparkContext.broadcast(self.votes)
        label_names = np.array([*self.languages, UNDETERMINED])
        calibration = self.calibration

        def predict_batch(texts: pa.Array) -> dict:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            predicted_label = -1
            score = 0.0
            is_low_confidence = False
            if len(broadcast_logits.value):
                probabilities = calibration.probabilities(
                    *_mean_logits(broadcast_logits.value, texts)
                )
                predicted_label = probabilities.argmax(axis=1)
                score = probabilities.max(axis=1)
                is_low_confidence = score < min_score
            return {
                "lang_pred": label_names[np.where(has_letters, predicted_label, -1)],
                "score": np.where(has_letters, score, 0.0),
                "rejected": ~has_letters | is_low_confidence,
            }

        return annotate_documents(docs, text, PREDICTION_SCHEMA, lambda: predict_batch)


def _mean_logits(
    bucket_logits: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean logits and subword count, scoring each distinct word only once."""
    words = _split_words(texts)
    buckets, offsets = _hash_subwords(words.vocabulary)
    buckets = buckets.astype(np.intp)
    subword_counts = segment_sums(np.diff(offsets)[words.codes], words.bounds)
    logit_sums = [
        segment_sums(segment_sums(row[buckets], offsets)[words.codes], words.bounds)
        for row in bucket_logits
    ]
    return (
        np.transpose(logit_sums) / np.maximum(subword_counts, 1)[:, None],
        subword_counts,
    )
