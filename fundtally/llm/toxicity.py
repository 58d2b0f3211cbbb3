"""Toxic span detection with a word-level conditional random field (CRF).

The CRF is trained on token labels. When only document labels are available, token labels are inferred
first, from words and prefixes that are significantly overrepresented in toxic documents and rare elsewhere.
In a toxic document with no such words, the labels are latent and are estimated on the condition that at
least one word is toxic. This lets the model learn rare insults.

A text's word marginals sum to its expected number of toxic words, which is combined with its length
to produce its score. Scoring is a single pass over the texts, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtally.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    chunk_by_bytes,
    list_array,
    find_true_runs,
    splitmix64,
    segment_ids,
    reduce_segments,
    struct_array,
)
from fundtally.llm.corpus import doc_id, clean_text
from fundtally.llm.crf import LinearChainCRF, ChainBatch, fit_crf
from fundtally.llm.sampling import collect_labelled_sample
from fundtally.llm.tasks import broadcast_lazy, make_text_udf
from fundtally.llm.words import WordMetrics, TokenizedTexts

_BUCKET_BITS = 20
_STEM_LENGTHS = (3, 4, 5, 7)
_SUFFIX_LENGTH = 4
_BATCH_BYTES = 1 << 17
# To be labelled toxic, a word must be at least this many times as frequent in toxic documents as in clean ones.
_MIN_ODDS_RATIO = 15
# Discount one document per word, since any rare word can explain the only document it appears in.
_EXPLAINED_BY_CHANCE = 1
_MIN_EXPLAINED = 2
_LABEL_NOISE_RATE = 0.002
_ESTIMATION_STEPS = 20
_INITIAL_WEIGHTS = (2.0, 2.0, 0.0)


@dataclass(frozen=True)
class TaggingResult:
    """The words of a batch of texts, each word's marginal probability of being toxic, and per-text score features."""

    words: WordMetrics
    marginals: np.ndarray
    evidence: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights that convert its output into a document score.

    The weights apply to the intercept, the log expected toxic word count and the log total word count. With
    the defaults, an expected count of about one third gives a score of 0.5, regardless of text length.
    """

    tagger: LinearChainCRF
    weights: tuple[float, float, float] = _INITIAL_WEIGHTS

    def tag(self, texts: Sequence[str]) -> TaggingResult:
        """Tag the words in a batch of texts, treating each text as one CRF chain."""
        words = WordMetrics(
            texts,
            lambda chunk: self.tagger.evidence(
                _feature_buckets(_hash_word_features(chunk))
            ),
        )
        marginals = self.tagger.token_marginals(words.figures, words.bounds)
        expected_toxic = reduce_segments(np.add, marginals, words.bounds)
        word_counts = np.diff(words.bounds)
        features = (
            np.ones(len(word_counts)),
            np.log(expected_toxic + 0.05),
            np.log((word_counts + 50) / 300),
        )
        return TaggingResult(words, marginals, np.column_stack(features))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _hash_word_features(words: TokenizedTexts) -> np.ndarray:
    """Return one row of hashes per feature type: the whole word, prefixes of several lengths, and the suffix."""
    prefixes = [words.prefix_hashes(length) for length in _STEM_LENGTHS]
    return np.array([words.hashes(), *prefixes, words.suffix_hashes(_SUFFIX_LENGTH)])


def _feature_buckets(feature_hashes: np.ndarray) -> np.ndarray:
    # Each row uses different hash bits, so a short word and its identical prefix are separate features.
    shifts = 8 * np.arange(len(feature_hashes), dtype=np.uint64)[:, None]
    return ((feature_hashes >> shifts) & ((1 << _BUCKET_BITS) - 1)).astype(np.int32)


def _first_occurrence_mask(values: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(values), bool)
    mask[np.unique(values, return_index=True)[1]] = True
    return mask


def _infer_toxic_words(
    word_hashes: np.ndarray, doc_idx: np.ndarray, in_toxic_doc: np.ndarray
) -> np.ndarray:
    """Return the hashes of the words that best explain the toxic documents, using expectation maximisation.

    This is a noisy-OR model: each word has a probability of making a document toxic. The E-step assigns responsibility
    for each toxic document to its words, and the M-step re-estimates the probabilities from each word's total.
    """
    vocab, word_idx = np.unique(word_hashes, return_inverse=True)
    word_counts = np.bincount(word_idx)
    word_idx = word_idx[in_toxic_doc]
    doc_idx = doc_idx[in_toxic_doc]
    responsibility = np.bincount(word_idx, minlength=len(vocab))
    responsibility *= (
        responsibility * (~in_toxic_doc).sum()
        >= _MIN_ODDS_RATIO * (word_counts - responsibility) * in_toxic_doc.sum()
    )
    for _ in range(_ESTIMATION_STEPS):
        toxic_probs = (
            np.maximum(responsibility - _EXPLAINED_BY_CHANCE, 0) / word_counts
        )[word_idx]
        clean_doc_probs = (1 - _LABEL_NOISE_RATE) * np.exp(
            np.bincount(doc_idx, np.log1p(-toxic_probs))
        )
        responsibility = np.bincount(
            word_idx, toxic_probs / (1 - clean_doc_probs[doc_idx]), len(vocab)
        )
    return vocab[responsibility >= _MIN_EXPLAINED]


def _infer_token_labels(
    feature_hashes: np.ndarray, doc_idx: np.ndarray, in_toxic_doc: np.ndarray
) -> np.ndarray:
    """Flag tokens in toxic documents that have a discriminative feature or explain the remaining toxic documents.

    A word is counted once per document and once per context (its two neighbours). This prevents false positives
    from words repeated within a text and from ordinary words in a heavily duplicated toxic text.
    """
    word_hashes = feature_hashes[0]
    context_hashes = splitmix64(
        np.roll(word_hashes, 1)
        + splitmix64(word_hashes + splitmix64(np.roll(word_hashes, -1) + in_toxic_doc))
    )
    is_counted = _first_occurrence_mask(
        word_hashes + doc_idx.astype(np.uint64) * GOLDEN_RATIO_64
    ) & _first_occurrence_mask(context_hashes)
    flagged = np.zeros(len(word_hashes), bool)
    toxic_total = (is_counted & in_toxic_doc).sum()
    clean_total = (is_counted & ~in_toxic_doc).sum()
    if not toxic_total or not clean_total:
        return flagged

    base_rate = toxic_total / (toxic_total + clean_total)
    for hashes in feature_hashes[:-1]:
        vocab, feature_idx = np.unique(hashes, return_inverse=True)
        n_toxic, n_clean = (
            np.bincount(feature_idx[is_counted & mask], minlength=len(vocab))
            for mask in (in_toxic_doc, ~in_toxic_doc)
        )
        toxic_rate = (n_toxic + 1e-9) / (n_toxic + n_clean + 2e-9)
        log_likelihood_ratio = n_toxic * np.log(
            toxic_rate / base_rate
        ) + n_clean * np.log((1 - toxic_rate + 1e-12) / (1 - base_rate))
        is_overrepresented = (
            n_toxic / toxic_total >= _MIN_ODDS_RATIO * n_clean / clean_total
        )
        flagged |= (
            is_overrepresented & (log_likelihood_ratio >= np.log(10 * len(vocab)))
        )[feature_idx]
    unexplained = is_counted & ~np.isin(doc_idx, doc_idx[flagged & in_toxic_doc])
    flagged |= np.isin(
        word_hashes,
        _infer_toxic_words(
            word_hashes[unexplained], doc_idx[unexplained], in_toxic_doc[unexplained]
        ),
    )
    return flagged & in_toxic_doc


def fit_from_spans(
    texts: Sequence[str], spans: Sequence[Sequence[tuple[int, int]]]
) -> ToxicityModel:
    """Fit the tagger to annotated texts. A word is toxic if it starts in one of its text's (start, end) spans."""
    batches = []
    for chunk in chunk_by_bytes(pa.array(texts, pa.string()), _BATCH_BYTES):
        words = TokenizedTexts(texts[chunk])
        tags = np.zeros(len(words.starts), bool)
        for text_start, text_spans in zip(words.text_starts, spans[chunk]):
            for span in text_spans:
                tags[
                    slice(*np.searchsorted(words.starts, text_start + np.array(span)))
                ] = True
        batches.append(
            (
                ChainBatch(_feature_buckets(_hash_word_features(words)), words.bounds),
                tags,
            )
        )
    return ToxicityModel(fit_crf(batches, 1 << _BUCKET_BITS))


def _infer_toxic_spans(
    texts: Sequence[str], is_toxic: Sequence[bool]
) -> list[list[tuple[int, int]]]:
    feature_hashes = []
    locations = []
    spans = [[] for _ in texts]
    for chunk in chunk_by_bytes(pa.array(texts)):
        words = TokenizedTexts(texts[chunk])
        text_idx = segment_ids(words.bounds)
        text_offsets = words.text_starts[text_idx]
        feature_hashes.append(_hash_word_features(words))
        locations.append(
            np.array(
                [
                    chunk.start + text_idx,
                    words.starts - text_offsets,
                    words.ends - text_offsets,
                ],
                np.int32,
            )
        )
    feature_hashes = np.hstack(feature_hashes)
    locations = np.hstack(locations)
    flagged = _infer_token_labels(
        feature_hashes, locations[0], np.array(is_toxic)[locations[0]]
    )
    for doc_idx, start, end in locations[:, flagged].T.tolist():
        spans[doc_idx].append((start, end))
    return spans


def fit_from_labels(
    texts: Sequence[str], is_toxic: Sequence[bool], toxic_rate: float
) -> ToxicityModel:
    """Fit a model to document-level labels, calibrated for a corpus whose toxic fraction is `toxic_rate`."""
    if len(set(is_toxic)) < 2:
        return ToxicityModel(fit_crf([], 1 << _BUCKET_BITS), (-10.0, 0.0, 0.0))
    model = fit_from_spans(texts, _infer_toxic_spans(texts, is_toxic))
    features = np.vstack(
        [model.tag(texts[chunk]).evidence for chunk in chunk_by_bytes(pa.array(texts))]
    )
    labels = np.array(is_toxic)
    sample_weights = np.where(
        labels, toxic_rate / labels.mean(), (1 - toxic_rate) / (1 - labels.mean())
    )

    # Fit a logistic regression by damped Newton steps, with light L2 regularisation towards the default weights.
    weights = np.zeros(3)
    for _ in range(50):
        scores = _logistic(features @ weights)
        gradient = features.T @ (sample_weights * (scores - labels)) + (
            weights - _INITIAL_WEIGHTS
        )
        weights -= (
            np.linalg.solve(
                (features.T * sample_weights * scores * (1 - scores)) @ features
                + np.eye(3),
                gradient,
            )
            / 2
        )
    return ToxicityModel(model.tagger, tuple(weights))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 3_000,
    max_bytes: int = 6_000_000,
) -> ToxicityModel:
    """Fit a model to at most `max_rows` documents and `max_bytes` of text, drawn by `collect_labelled_sample`.

    `labels` has the columns `doc_id` and `toxic` (0 or 1). Null labels are ignored, and a document with both labels
    counts as an example of each class. Unless both classes are present, the model flags nothing as toxic.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("boolean"))
    (toxic_rate,) = labels.agg(F.avg(F.col("toxic").cast("int"))).first()
    return fit_from_labels(
        *collect_labelled_sample(documents, "toxic", max_rows, max_bytes, labels),
        toxic_rate,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, span_threshold: float = 0.3
) -> DataFrame:
    """Return each row's `doc_id`, a toxicity `score` from 0 to 1, and its toxic `spans`.

    A span is a run of words whose marginals are all at least `span_threshold`, given as zero-based, end-exclusive
    code point offsets. A text that is null or has no words gets score 0 and no spans.
    Null ids and duplicate rows are scored like any other row, and a long text is still one CRF chain. Other columns
    are ignored, and empty input gives an empty result.
    """
    get_model = broadcast_lazy(documents.sparkSession, lambda: model)

    def tag_toxic_words(texts: pa.Array) -> pa.Array:
        result = get_model().tag(texts.to_pylist())
        bounds, (starts, ends) = result.words.bounds, result.words.places
        scores = _logistic(result.evidence @ get_model().weights) * (
            np.diff(bounds) > 0
        )
        run_starts, run_ends = find_true_runs(
            result.marginals >= span_threshold, bounds
        )
        text_idx = np.searchsorted(bounds, run_starts, "right") - 1
        spans = struct_array(
            start=starts[run_starts].astype(np.int64),
            end=ends[run_ends - 1].astype(np.int64),
        )
        return struct_array(
            score=scores,
            spans=list_array(
                spans, lengths_to_bounds(np.bincount(text_idx, minlength=len(texts)))
            ),
        )

    tag_udf = make_text_udf(
        tag_toxic_words, "score double, spans array<struct<start: long, end: long>>"
    )
    return documents.select(doc_id(), tag_udf(clean_text()).alias("tagged")).select(
        "doc_id", "tagged.*"
    )
