"""A text classifier on averaged embeddings of hashed words and character n-grams.

Implements fastText, from Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

BUCKET_BITS = 17
DIMENSIONS = 8

_MAX_NGRAM_LENGTH = 4
# Features use about 100 bytes per character, so long texts are processed in chunks.
_CHUNK_CHARACTERS = 1 << 18
_SPACE = ord(" ")
# The golden ratio as a 32-bit fraction, the standard multiplier for hash mixing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Each feature contributes little to a text's mean, so embeddings need a much higher learning rate.
_EMBEDDING_RATE, _OUTPUT_RATE = 60.0, 0.02


class Example(NamedTuple):
    """A text's distinct feature buckets, their relative frequencies and its class 1 probability."""

    buckets: np.ndarray
    shares: np.ndarray
    target: float


class SubwordModel(NamedTuple):
    """One embedding per hash bucket, and the weights and biases of a two-class softmax."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def features(text: str) -> np.ndarray:
    """Return the hash bucket of every character n-gram, word and word bigram, including repeats.

    Case and punctuation are significant. All bigrams that repeat one word share a bucket, so
    repetition is detected in unseen words too. Even an empty text has n-grams from its padding.
    """
    padded = f" {text}{' ' * (_MAX_NGRAM_LENGTH - 1)}".encode("utf-32-le")
    code_points = np.maximum(np.frombuffer(padded, np.uint32), _SPACE)
    ngrams = [_mix_hashes(code_points)]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(_mix_hashes(ngrams[-1][:-1] + code_points[offset:]))

    # A word's hash sums its character bigram hashes, starting at the preceding space.
    is_space = code_points == _SPACE
    word_bounds = (is_space[1:] != is_space[:-1]).nonzero()[0]
    words = _mix_hashes(np.add.reduceat(ngrams[1], word_bounds, dtype=np.uint32)[::2])
    word_bigrams = _mix_hashes(_mix_hashes(words[:-1]) + words[1:]) * (
        words[:-1] != words[1:]
    )
    return np.concatenate([*ngrams[1:], words, word_bigrams]) >> np.uint32(
        32 - BUCKET_BITS
    )


def build_example(text: str, target: float) -> Example:
    counts = sum(
        np.bincount(chunk, minlength=1 << BUCKET_BITS)
        for chunk in _features_by_chunk(text)
    )
    buckets = np.flatnonzero(counts > 0).astype(np.int32)
    return Example(buckets, (counts[buckets] / counts.sum()).astype(np.float32), target)


def init_model(seed: int = 0) -> SubwordModel:
    """Return an untrained model that predicts 0.5 for every text."""
    weights = np.random.default_rng(seed).normal(0, DIMENSIONS**-0.5, (DIMENSIONS, 2))
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    return SubwordModel(embeddings, weights.astype(np.float32), np.zeros(2, np.float32))


def run_sgd(
    model: SubwordModel,
    examples: Sequence[Example],
    learning_rates: np.ndarray,
    seed: int,
) -> SubwordModel:
    """Run one stochastic gradient descent step per learning rate, shuffling examples each epoch."""
    embeddings, weights, biases = (param.copy() for param in model)
    rng = np.random.default_rng(seed)
    epochs = [
        rng.permutation(len(examples))
        for _ in range(0, len(learning_rates), len(examples))
    ]
    for rate, index in zip(
        learning_rates.tolist(), np.concatenate(epochs), strict=False
    ):
        buckets, frequencies, target = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = rate * (
            _softmax(mean @ weights + biases) - np.float32([1 - target, target])
        )
        embeddings[buckets] = vectors - np.outer(
            frequencies, _EMBEDDING_RATE * (weights @ error)
        )
        weights -= _OUTPUT_RATE * np.outer(mean, error)
        biases -= _OUTPUT_RATE * error
    return SubwordModel(embeddings, weights, biases)


def predict_probabilities(model: SubwordModel, texts: Sequence[str]) -> np.ndarray:
    """Return the probability of class 1 for each text.

    The output layer is linear, so it is applied to the embeddings once, before they are averaged.
    """
    bucket_logits = np.ascontiguousarray((model.embeddings @ model.weights).T)
    sums = np.zeros((len(texts), 2))
    counts = np.zeros((len(texts), 1))
    for row, text in enumerate(texts):
        for chunk in _features_by_chunk(text):
            sums[row] += bucket_logits.take(chunk, axis=1).sum(axis=1, dtype=np.float64)
            counts[row] += len(chunk)
    return _softmax(sums / counts + model.biases)[:, 1]


def _features_by_chunk(text: str) -> Iterator[np.ndarray]:
    for start in range(0, max(len(text), 1), _CHUNK_CHARACTERS):
        yield features(text[start : start + _CHUNK_CHARACTERS])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint32(15)
    return values
