"""fastText-style classifier in NumPy: linear softmax over averaged character n-gram embeddings (Joulin et al., 2017)."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# N-gram lengths range from 3 to this many characters, including the space on either side of a word.
MAX_NGRAM_LENGTH = 7
HASH_BITS = 22
CHARS_AT_ONCE = 2**16

# The most discriminative n-grams get their own embedding vectors. All others share vector 0.
MAX_VECTORS = 1_024
MIN_EVIDENCE = 20.0

# Cap the occurrences counted per text, so that a single long text cannot make an n-gram look predictive.
MAX_OCCURRENCES = 4

# Smooth each mean with this many zero vectors, so that a single n-gram cannot dominate a short text.
NEUTRAL_NGRAMS = 500

# Only a few percent of words determine the label, so scale the most predictive n-grams' step size by this factor.
LARGEST_STEP = 1_000

DIMENSIONS = 8
STEPS = 300
LEARNING_RATE = 0.03
WEIGHT_DECAY = 0.03

_MULTIPLIER = np.uint32(0x9E3779B1)

# Punctuation and whitespace delimit words. Symbols substituted for letters, as in "a$$", do not.
_SEPARATORS = np.array(
    [chr(code).isspace() or chr(code) in ".,;:?\"'()[]{}<>/" for code in range(128)]
    + [False]
)


def hash_subwords(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hashes of all character n-grams within a text's lowercased words, in chunks of bounded size."""
    padded = f" {text.decode(errors='replace').lower()} "
    for start in range(0, len(padded), CHARS_AT_ONCE):
        codes = np.frombuffer(
            padded[start : start + CHARS_AT_ONCE + MAX_NGRAM_LENGTH - 1].encode(
                "utf-32-le"
            ),
            np.uint32,
        )
        in_word = ~_SEPARATORS.take(codes, mode="clip")
        codes = np.where(in_word, codes, np.uint32(ord(" ")))
        hashes = (codes[:-1] * _MULTIPLIER + codes[1:]) * _MULTIPLIER
        is_valid = np.ones(len(codes) - 1, bool)
        valid_hashes = []
        for length in range(3, MAX_NGRAM_LENGTH + 1):
            hashes = (hashes[:-1] + codes[length - 1 :]) * _MULTIPLIER
            is_valid = is_valid[:-1] & in_word[length - 2 : -1]
            valid_hashes.append(hashes[:CHARS_AT_ONCE][is_valid[:CHARS_AT_ONCE]])
        yield np.concatenate(valid_hashes) >> (32 - HASH_BITS)


@dataclass(frozen=True)
class SubwordModel:
    """``vectors[i + 1]`` embeds the n-gram hash ``grams[i]``. Robust to misspellings, which preserve most n-grams."""

    grams: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[bytes], labels: np.ndarray, share: float
    ) -> "SubwordModel":
        """Jointly train the embeddings and softmax layer on binary labels, reweighted so label 1 has prior ``share``.

        If either class has no examples, the model predicts that prior for every text.
        """
        priors = np.array([1 - share, share])
        counts = np.bincount(labels, minlength=2)
        bias = np.log(np.maximum(priors, 1e-30))
        if not counts.all():
            return cls(
                np.empty(0, np.intp),
                np.zeros((1, DIMENSIONS)),
                np.zeros((DIMENSIONS, 2)),
                bias,
            )
        ngrams, lift = _select_predictive_ngrams(texts, labels)
        features = _bag_of_ngrams(texts, ngrams)
        scale = np.float32([1, *LARGEST_STEP * (lift / lift.max(initial=1e-9)) ** 2])[
            :, None
        ]
        targets = np.eye(2, dtype=np.float32)[labels]
        sample_weights = np.float32(priors / counts)[labels, None]

        def compute_gradients(
            vectors: np.ndarray, weights: np.ndarray, intercept: np.ndarray
        ) -> list[np.ndarray]:
            errors = sample_weights * (
                _softmax(features @ (scale * vectors @ weights) + intercept) - targets
            )
            grad = scale * (errors.T @ features).T
            decay = WEIGHT_DECAY / len(texts)
            return [
                grad @ weights.T + decay * vectors,
                vectors.T @ grad + decay * weights,
                errors.sum(axis=0),
            ]

        rng = np.random.default_rng(0)
        initial_params = (
            rng.normal(0, 0.01, (len(scale), DIMENSIONS)),
            rng.normal(0, 0.3, (DIMENSIONS, 2)),
            bias,
        )
        vectors, weights, bias = _adam(
            compute_gradients, [np.float32(param) for param in initial_params]
        )
        return cls(ngrams, scale * vectors, weights, bias)

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        embeddings = _bag_of_ngrams(texts, self.grams) @ self.vectors.astype(np.float64)
        return _softmax(embeddings @ self.weights + self.bias)[:, 1]


def _select_predictive_ngrams(
    texts: Sequence[bytes], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams most strongly associated with label 1 by a G-test, and their log lift over label 0."""
    occurrences = np.zeros((2, 2**HASH_BITS), np.int32)
    for text, label in zip(texts, labels):
        ngrams, counts = np.unique(
            np.concatenate([*hash_subwords(text)]), return_counts=True
        )
        occurrences[label, ngrams] += np.minimum(counts, MAX_OCCURRENCES)
    ngrams = np.flatnonzero(occurrences[1])
    observed = occurrences[:, ngrams]
    priors = np.bincount(labels)[:, None] / len(labels)
    g_statistic = 2 * np.sum(
        observed * np.log(np.maximum(observed, 1) / (observed.sum(axis=0) * priors)),
        axis=0,
    )
    lift = np.diff(np.log(observed / priors + 1), axis=0)[0]
    significant = np.flatnonzero((lift > 0) & (g_statistic >= MIN_EVIDENCE))
    top_idx = significant[
        np.argsort(-g_statistic[significant], kind="stable")[:MAX_VECTORS]
    ]
    return ngrams[top_idx], lift[top_idx]


def _bag_of_ngrams(texts: Sequence[bytes], ngrams: np.ndarray) -> np.ndarray:
    """Return each text's smoothed n-gram frequencies, which weight the vectors in its mean embedding."""
    hash_to_idx = np.zeros(2**HASH_BITS, np.int16)
    hash_to_idx[ngrams] = np.arange(1, len(ngrams) + 1)
    features = np.empty((len(texts), len(ngrams) + 1), np.float32)
    for row, text in zip(features, texts):
        counts = sum(
            np.bincount(hash_to_idx.take(chunk), minlength=len(row))
            for chunk in hash_subwords(text)
        )
        row[:] = counts / (counts.sum() + NEUTRAL_NGRAMS)
    return features


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _adam(
    grad_fn: Callable[..., list[np.ndarray]], params: list[np.ndarray]
) -> list[np.ndarray]:
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        for param, m, v, grad in zip(
            params, first_moments, second_moments, grad_fn(*params)
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= (
                LEARNING_RATE
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return params
