"""Numerical routines for a hashed maximum-entropy language model, operating on sparse batches of tokens.

Based on Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models". The model uses a
hierarchical softmax over ``N_OUTPUTS``: it predicts a token's class, then its subclasses, then its output, choosing
among ``FANOUT`` branches at each level. Each context feature is hashed with the parent class to one row of
weights, which is added to the log unigram frequencies.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from gaugeline.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges
from gaugeline.llm.words import Words

_BITS, LEVELS = 3, 4
FANOUT = 1 << _BITS
N_OUTPUTS = FANOUT**LEVELS

# Clipping weights to this bound keeps the exponential of their sum from overflowing float32.
MAX_WEIGHT = 10

# Lookback distances for each feature: a bigram, a trigram, and skip-bigrams with gaps of one and two words.
FEATURES = ((1,), (1, 2), (2,), (3,))

# End-of-text sentinel, used in place of a word hash. Each text is left-padded with zeros.
_END_TOKEN = 1
_BATCH_TOKENS = 1 << 12


def tokenize(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a token hash stream with padding between texts, the token positions, and the token count per text."""
    words = Words(texts)
    stream, starts = words.spaced_hashes(gap=1 + max(map(max, FEATURES)))
    stream[starts + words.counts] = _END_TOKEN
    return stream, concat_ranges(starts, words.counts + 1), words.counts + 1


def hash_features(stream: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return context feature hashes, with one row per feature and one column per token position."""
    rows = np.empty((len(FEATURES), len(positions)), np.int64)
    for feature_index, distances in enumerate(FEATURES):
        hashes = np.full(len(positions), feature_index + 1, np.uint64)
        for distance in distances:
            hashes = hashes * GOLDEN_GAMMA + stream[positions - distance]
        rows[feature_index] = mix64(hashes) >> 32
    return rows


def prior_logits(output_counts: np.ndarray) -> list[np.ndarray]:
    """Return, for each level and parent class, the log prior probabilities of its ``FANOUT`` branches."""
    priors = []
    for level in range(LEVELS):
        counts = output_counts.reshape(FANOUT**level, FANOUT, -1).sum(axis=2) + 1e-9
        priors.append(
            np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
        )
    return priors


def log10_probabilities(
    weights: np.ndarray,
    priors: list[np.ndarray],
    features: np.ndarray,
    outputs: np.ndarray,
) -> np.ndarray:
    """Return the log10 probability of each output given its context features."""
    probabilities = np.ones(len(outputs))
    for batch, _, targets, exp_logits, sums in _iter_softmax_terms(
        weights, priors, features, outputs
    ):
        probabilities[batch] *= exp_logits.take(
            np.arange(0, exp_logits.size, FANOUT) + targets
        ) / sums.astype(np.float64)
    return np.log10(probabilities)


def accumulate_gradient_counts(
    weights: np.ndarray,
    priors: list[np.ndarray],
    features: np.ndarray,
    outputs: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Add each weight's observed count to ``counts[0]`` and its expected count to ``counts[1]``, in place.

    Their difference is the gradient of the log-likelihood.
    """
    # View pairs of floats as complex numbers to accumulate two branches per operation.
    observed = counts[0].reshape(-1)
    expected = counts[1].view(np.complex64)
    for _, rows, targets, exp_logits, sums in _iter_softmax_terms(
        weights, priors, features, outputs
    ):
        np.add.at(observed, (rows << _BITS | targets).ravel(), np.float32(1))
        probabilities = (
            (exp_logits.ravel() / np.repeat(sums, FANOUT))
            .view(np.complex64)
            .reshape(len(exp_logits), -1)
        )
        for feature_rows in rows:
            for totals, pair in zip(expected.T, probabilities.T):
                np.add.at(totals, feature_rows, pair)


def _iter_softmax_terms(
    weights: np.ndarray,
    priors: list[np.ndarray],
    features: np.ndarray,
    outputs: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the batch slice, active weight rows, target branches, exp(logits) and their sums, per batch and level."""
    for start in range(0, len(outputs), _BATCH_TOKENS):
        batch = slice(start, start + _BATCH_TOKENS)
        for level, prior in enumerate(priors):
            path = outputs[batch] >> _BITS * (LEVELS - 1 - level)
            parents = path >> _BITS
            targets = path & (FANOUT - 1)
            rows = (features[:, batch] + (len(prior) + parents)) & (len(weights) - 1)
            logits = prior.take(parents, axis=0)
            for feature_rows in rows:
                logits += weights.take(feature_rows, axis=0)
            exp_logits = np.exp(logits, out=logits)
            yield batch, rows, targets, exp_logits, np.einsum("ij->i", exp_logits)
