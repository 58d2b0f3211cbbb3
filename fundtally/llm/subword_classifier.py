"""A fastText-style linear softmax classifier over averaged hashed subword embeddings (Joulin et al., 2016).

The model is trained by stochastic gradient descent on the sampled texts, split into excerpts of varying length
so that its probabilities are also meaningful for texts of only a few words. A holdout set is used to calibrate
the temperature and the thresholds below which a prediction is rejected.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from fundtally.llm.arrays import segment_ids, reduce_segments
from fundtally.llm.sampling import collect_labelled_sample
from fundtally.llm.words import LETTERS, fold

_LONGEST_SUBWORD = 4
_BUCKET_BITS = 18
# Character n-grams that span two words map to an extra bucket whose embedding stays zero.
_NO_SUBWORD = 1 << _BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)

# Texts are processed in slices of this many characters.
_SLICE = 1 << 16

_DIMENSIONS = 16
_BATCH = 64
# Larger matrix products trigger multithreading, whose overhead far outweighs the speedup.
_BUCKETS_AT_A_TIME = 240
_SHORTEST_EXCERPT = 10
# An excerpt is extended to the end of its last word if that is within this many characters.
_LONGEST_OVERHANG = 16

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingConfig:
    """SGD hyperparameters. Training runs for `epochs` epochs, or more on small datasets to reach `least_steps` steps.

    Excerpts have up to roughly `longest_excerpt` characters. The learning rate decays linearly to 0.
    """

    epochs: int = 1
    least_steps: int = 300
    longest_excerpt: int = 400
    learning_rate: float = 0.5


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _hash_subwords(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each subword length (rows) and position (columns), and the text bounds.

    A subword is a character n-gram within one word, and may include the separator before or after the word.
    """
    symbols, text_bounds = fold(texts, LETTERS)
    keep_mask = symbols != 0
    keep_mask[:-1] |= keep_mask[1:].copy()
    positions = np.flatnonzero(keep_mask)
    symbols = np.append(symbols[positions], np.zeros(_LONGEST_SUBWORD, np.uint32))

    count = len(positions)
    buckets = np.empty((_LONGEST_SUBWORD, count), np.intp)
    hashes = np.ones(count, np.uint32)
    within_word = np.ones(count, bool)
    for offset in range(_LONGEST_SUBWORD):
        hashes = (
            (hashes ^ (hashes >> 15)) + symbols[offset : offset + count]
        ) * _MULTIPLIER
        if offset > 1:
            within_word &= symbols[offset - 1 : offset - 1 + count] != 0
        is_subword = within_word if offset else symbols[:count] != 0
        buckets[offset] = np.where(
            is_subword, hashes >> (32 - _BUCKET_BITS), _NO_SUBWORD
        )
    return buckets, np.searchsorted(positions, text_bounds)


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model. Its size, at most 17 MB, is set by the number of buckets regardless of the training data."""

    labels: list
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    min_confidence: float = 0.0
    min_familiarity: float = 0.0

    def _sums(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's subword count, count of subwords seen in training, and sum of subword embeddings."""
        buckets, bounds = _hash_subwords(texts)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return reduce_segments(
                np.add, values.sum(axis=0, dtype=np.float32), bounds
            ).astype(np.float64)

        lookup_sums = [
            sum_per_text(table.take(buckets)) for table in (self.seen, *self.embeddings)
        ]
        return np.column_stack([sum_per_text(buckets != _NO_SUBWORD), *lookup_sums])

    def logits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's label logits and its familiarity, the fraction of its subwords seen in training."""
        sums = self._sums([text[:_SLICE] for text in texts])
        for text_index, text in enumerate(texts):
            for slice_start in range(_SLICE, len(text), _SLICE):
                # Subtracting the overlap cancels both double-counted subwords and those created by the slice boundaries.
                overlap_start = slice_start - _LONGEST_SUBWORD + 1
                slice_sums, overlap_sums = self._sums(
                    [
                        text[overlap_start : slice_start + _SLICE],
                        text[overlap_start:slice_start],
                    ]
                )
                sums[text_index] += slice_sums - overlap_sums
        means = sums[:, 1:] / np.maximum(sums[:, :1], 1)
        logits = np.zeros((len(texts), len(self.labels)))
        for dimension, weights in zip(means.T[1:], self.weights):
            logits += np.outer(dimension, weights)
        return logits, means[:, 0]

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's label probabilities (uniform if it has no letters) and whether it is rejected."""
        logits, familiarity = self.logits(texts)
        posteriors = _softmax(logits)
        is_low_confidence = posteriors.max(axis=1, initial=0) < self.min_confidence
        return posteriors, is_low_confidence | (familiarity <= self.min_familiarity)


def _split_into_excerpts(text: str, max_length: int, rng) -> Iterator[str]:
    """Split the text into excerpts of log-uniform random length, ending at word boundaries where possible."""
    start = 0
    while start < len(text):
        end = start + int(
            _SHORTEST_EXCERPT * (max_length / _SHORTEST_EXCERPT) ** rng.random()
        )
        end = max(end, text.find(" ", end, end + _LONGEST_OVERHANG))
        yield text[start:end]
        start = end


def _build_balanced_excerpts(
    texts: Sequence[str], classes: np.ndarray, max_length: int, rng
) -> tuple[np.ndarray, np.ndarray]:
    """Return all excerpts and their classes, oversampling minority classes to match the largest."""
    excerpts_by_class = {class_id: [] for class_id in np.unique(classes)}
    for text, class_id in zip(texts, classes):
        excerpts_by_class[class_id] += _split_into_excerpts(text, max_length, rng)
    max_class_size = max(map(len, excerpts_by_class.values()), default=0)
    excerpts = [
        class_excerpts[i % len(class_excerpts)]
        for class_excerpts in excerpts_by_class.values()
        for i in range(max_class_size)
    ]
    return np.array(excerpts, object), np.repeat(
        list(excerpts_by_class), max_class_size
    )


def _averaging(
    texts: Sequence[str], places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets used by `texts` and their relative frequencies per text. `places` is a per-bucket scratch buffer."""
    buckets, bounds = _hash_subwords(texts)
    is_subword = buckets != _NO_SUBWORD
    features = buckets[is_subword]
    text_indices = np.broadcast_to(segment_ids(bounds), buckets.shape)[is_subword]
    places[features] = np.arange(len(features))
    active_buckets = features[places[features] == np.arange(len(features))]
    places[active_buckets] = np.arange(len(active_buckets))
    counts = np.bincount(
        text_indices * len(active_buckets) + places[features],
        minlength=len(texts) * len(active_buckets),
    )
    counts = counts.reshape(len(texts), len(active_buckets)).astype(np.float32)
    return active_buckets, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _train(
    excerpts: np.ndarray,
    classes: np.ndarray,
    labels: list,
    training: TrainingConfig,
    rng,
) -> SubwordClassifier:
    embedding_table = np.zeros((_NO_SUBWORD + 1, _DIMENSIONS), np.float32)
    weights = rng.normal(0, 1, (_DIMENSIONS, len(labels)))
    seen = np.zeros(_NO_SUBWORD + 1, bool)
    scratch = np.zeros(_NO_SUBWORD, np.intp)
    epochs = max(
        training.epochs, -(-training.least_steps * _BATCH // max(len(excerpts), 1))
    )
    order = np.concatenate([rng.permutation(len(excerpts)) for _ in range(epochs)])
    for batch_start in range(0, len(order), _BATCH):
        batch = order[batch_start : batch_start + _BATCH]
        active_buckets, frequencies = _averaging(excerpts[batch], scratch)
        chunks = [
            slice(start, start + _BUCKETS_AT_A_TIME)
            for start in range(0, len(active_buckets) + 1, _BUCKETS_AT_A_TIME)
        ]
        active_embeddings = embedding_table.take(active_buckets, axis=0)
        hidden = sum(
            frequencies[:, chunk] @ active_embeddings[chunk] for chunk in chunks
        )
        errors = _softmax(hidden @ weights)
        errors[np.arange(len(batch)), classes[batch]] -= 1
        errors *= training.learning_rate * (1 - batch_start / len(order))
        gradients = (errors @ weights.T).astype(np.float32)
        embedding_table[active_buckets] = active_embeddings - np.vstack(
            [frequencies[:, chunk].T @ gradients for chunk in chunks]
        )
        weights -= hidden.T @ errors / _BATCH
        seen[active_buckets] = True
    embeddings = np.ascontiguousarray(embedding_table.T)
    if len(labels) < _DIMENSIONS:
        # Both layers are linear, so with few labels it is cheaper to fold the output weights into the embeddings.
        embeddings = weights.T.astype(np.float32) @ embeddings
        weights = np.eye(len(labels))
    return SubwordClassifier(labels, embeddings, weights, seen)


def _calibrate(
    model: SubwordClassifier, texts: np.ndarray, y_true: np.ndarray, precision: float
) -> SubwordClassifier:
    logits, familiarity = map(
        np.concatenate, zip(*map(model.logits, batched(texts, 8 * _BATCH)))
    )
    has_seen_subwords = familiarity > 0
    if not has_seen_subwords.any():
        return model
    logits, familiarity, y_true = (
        logits[has_seen_subwords],
        familiarity[has_seen_subwords],
        y_true[has_seen_subwords],
    )

    def log_loss(inverse_temperature: float) -> float:
        return -np.log(
            _softmax(logits * inverse_temperature)[np.arange(len(y_true)), y_true]
            + 1e-6
        ).mean()

    inverse_temperature = min(np.geomspace(1 / 8, 8, 49), key=log_loss)
    confidence = _softmax(logits * inverse_temperature).max(axis=1)
    descending_order = np.argsort(-confidence, kind="stable")
    cumulative_accuracy = np.cumsum(
        (logits.argmax(axis=1) == y_true)[descending_order]
    ) / np.arange(1, len(y_true) + 1)
    valid_thresholds = confidence[descending_order][cumulative_accuracy >= precision]
    return replace(
        model,
        weights=model.weights * inverse_temperature,
        # If the target precision is met without rejections, a label need only be as likely as all others combined.
        min_confidence=(
            0.5
            if cumulative_accuracy[-1] >= precision
            else float(valid_thresholds.min(initial=precision))
        ),
        min_familiarity=float(np.quantile(familiarity, 0.01)) / 2,
    )


def fit_classifier(
    documents: DataFrame,
    label: str,
    labels: DataFrame | None = None,
    max_rows: int = 4_000,
    max_bytes: int = 8_000_000,
    precision: float = 0.97,
    training: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Fit a classifier on at most `max_rows` documents and `max_bytes` of text from `collect_labelled_sample`.

    Every fifth text of each label is held out, if the label has that many. The confidence threshold is
    the lowest at which the accepted holdout excerpts reach the target `precision`.
    If there is no labelled text, a warning is logged and the model has no labels and rejects every input.
    """
    texts, sample_labels = collect_labelled_sample(
        documents, label, max_rows, max_bytes, labels
    )
    distinct_labels = sorted(set(sample_labels))
    if not distinct_labels:
        logger.warning(
            "No text has a %s to learn from, so the classifier will reject every text",
            label,
        )
    texts, classes = np.array(texts, object), np.array(
        [distinct_labels.index(name) for name in sample_labels], int
    )
    is_holdout = np.zeros(len(texts), bool)
    for class_id in range(len(distinct_labels)):
        is_holdout[np.flatnonzero(classes == class_id)[4::5]] = True

    rng = np.random.default_rng(0)
    max_length = training.longest_excerpt
    train_set, holdout_set = (
        _build_balanced_excerpts(texts[mask], classes[mask], max_length, rng)
        for mask in (~is_holdout, is_holdout)
    )
    model = _train(*train_set, distinct_labels, training, rng)
    return _calibrate(model, *holdout_set, precision) if is_holdout.any() else model
