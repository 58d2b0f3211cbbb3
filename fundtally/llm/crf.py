"""A linear-chain conditional random field (CRF) with binary tags, vectorized over many chains.

The score of a tag sequence is the sum of the feature weights of all tokens tagged 1, plus `coupling` for each
adjacent pair tagged 1. With two tags, the coupling and a bias are as expressive as a full transition matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

_SCORE_LIMIT = 30.0
_TOKENS_PER_BATCH = 1 << 16
# Updates are damped until a feature's total absolute error in a batch is well above this, to avoid overfitting
# rare features.
_DAMPING = 4.0


@dataclass(frozen=True)
class ChainBatch:
    """Feature indices with one column per token, and the offsets that split the tokens into chains."""

    features: np.ndarray
    bounds: np.ndarray


def _scan(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Solve x[t] = (c[t] + d[t] x[t-1]) / (a[t] + b[t] x[t-1]) from x = 0, using a pairwise prefix scan."""
    count = len(a)
    if count < 2:
        return c / a
    a0, b0, c0, d0 = (coef[: count - 1 : 2] for coef in (a, b, c, d))
    a1, b1, c1, d1 = (coef[1::2] for coef in (a, b, c, d))
    composed = (
        a1 * a0 + b1 * c0,
        a1 * b0 + b1 * d0,
        c1 * a0 + d1 * c0,
        c1 * b0 + d1 * d0,
    )
    x = np.zeros(count + 1)
    x[2::2] = _scan(*(coef / composed[0] for coef in composed))
    x_prev = x[:count:2]
    x[1::2] = (c[::2] + d[::2] * x_prev) / (a[::2] + b[::2] * x_prev)
    return x[1:]


def _forward_pass(evidence: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the odds of tag 1 at each token, given the tokens up to and including it."""
    odds = evidence.copy()
    for start in range(0, len(odds), _TOKENS_PER_BATCH):
        if start:
            odds[start] *= (1 + transitions[start] * odds[start - 1]) / (
                1 + odds[start - 1]
            )
        block = slice(start, start + _TOKENS_PER_BATCH)
        ones = np.ones_like(odds[block])
        odds[block] = _scan(ones, ones, odds[block], odds[block] * transitions[block])
    return odds


@dataclass
class LinearChainCRF:
    """A CRF with one weight per feature index, plus a bias and a coupling shared by all tokens."""

    weights: np.ndarray
    bias: float = -8.0
    coupling: float = 0.0

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return each token's unary potential: its odds of tag 1, ignoring its neighbours."""
        scores = self.bias + self.weights.take(features).sum(axis=0, dtype=np.float64)
        return np.exp(np.clip(scores, -_SCORE_LIMIT, _SCORE_LIMIT))

    def _links(self, bounds: np.ndarray) -> np.ndarray:
        """Return the transition potential for tagging both a token and its predecessor 1."""
        transitions = np.full(bounds[-1] + 1, np.exp(self.coupling))
        transitions[bounds] = 1
        return transitions

    def token_marginals(self, evidence: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute only the per-token `marginals` from precomputed evidence, allocating few token-length arrays."""
        transitions = self._links(bounds)
        odds = _forward_pass(evidence, transitions[:-1])
        odds *= _forward_pass(evidence[::-1], transitions[:0:-1])[::-1]
        return np.divide(odds, odds + evidence, out=odds)

    def marginals(self, chains: ChainBatch) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return the probability of tag 1 for each token and for each adjacent pair."""
        evidence = self.evidence(chains.features)
        transitions = self._links(chains.bounds)
        forward = _forward_pass(evidence, transitions[:-1])
        backward = _forward_pass(evidence[::-1], transitions[:0:-1])[::-1]
        odds = forward * backward / evidence
        pair_weights = forward[:-1] * transitions[1:-1] * backward[1:]
        return odds / (1 + odds), pair_weights / (
            1 + forward[:-1] + backward[1:] + pair_weights
        )

    def learn(self, chains: ChainBatch, tags: np.ndarray, rate: float) -> None:
        """Take one damped gradient ascent step on the log-likelihood of the given tags."""
        token_probs, pair_probs = self.marginals(chains)
        errors = tags - token_probs
        same_chain = np.ones(len(tags) + 1, bool)
        same_chain[chains.bounds] = False
        pair_errors = ((tags[1:] & tags[:-1]) - pair_probs)[same_chain[1:-1]]

        features = chains.features.ravel()
        feature_errors = np.tile(errors, len(chains.features))
        gradient, total_abs_error = (
            np.bincount(features, values, len(self.weights))
            for values in (feature_errors, np.abs(feature_errors))
        )
        self.weights += rate * gradient / (total_abs_error + _DAMPING)
        self.bias += rate * errors.sum() / (np.abs(errors).sum() + _DAMPING)
        self.coupling += (
            rate * pair_errors.sum() / (np.abs(pair_errors).sum() + _DAMPING)
        )


def fit_crf(
    batches: Sequence[tuple[ChainBatch, np.ndarray]], num_buckets: int, epochs: int = 2
) -> LinearChainCRF:
    """Fit a CRF to batches of chains with one boolean tag per token. Small datasets are trained for extra epochs."""
    model = LinearChainCRF(np.zeros(num_buckets, np.float32))
    steps = max(60, epochs * len(batches))
    for step, (chains, tags) in enumerate(islice(cycle(batches), steps)):
        model.learn(chains, tags, rate=1.5 - step / steps)
    return model
