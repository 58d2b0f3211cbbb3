"""Tests for language identification on held-out texts and for sampling classifier training data."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
import regex

from fundtally.llm import subword_classifier
from fundtally.llm.language import drop_unidentified, identify_languages
from fundtally.llm.sampling import collect_labelled_sample
from fundtally.llm.subword_classifier import TrainingConfig, fit_classifier
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    make_multilingual_rows,
    generate_text,
)

TRAINING_ROWS = [
    *make_multilingual_rows({"north": 300, "south": 60, "east": 20}),
    *EDGE_CASE_ROWS,
]
UNKNOWN_SCRIPT_ROW = (
    20_000,
    "Совсем другой алфавит, которого модель никогда не видела",
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_classifier(documents(spark, TRAINING_ROWS), "lang")


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, model):
    held_out = [
        (n, generate_text(f"unseen {n}", 4 + n, lang).upper(), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    df = documents(spark, [*held_out, *EDGE_CASE_ROWS, UNKNOWN_SCRIPT_ROW])
    predictions = identify_languages(df, model).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == df.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        (by_id[doc_id].lang_pred, by_id[doc_id].rejected) == (lang, False)
        for doc_id, _, lang in held_out
    )
    assert {by_id[doc_id][1:] for doc_id in (10_001, 10_002, 10_003, 10_004)} == {
        ("und", 0, True)
    }
    assert by_id[20_000].rejected and by_id[20_000].lang_pred in SYLLABLES

    identified_df = drop_unidentified(df, model)
    assert identified_df.columns == df.columns
    assert Counter(row.doc_id for row in identified_df.collect()) == Counter(
        row.doc_id for row in predictions if not row.rejected
    )


def test_prediction_uses_full_text_and_ignores_other_texts_in_batch(model):
    text = f"{generate_text(1, 2_000, 'south')} {generate_text(2, 8_000, 'east')}"
    single = model.predict([text])[0][0]
    batched = model.predict(["sk", "", text, "fjø"])[0][2]
    assert model.labels[single.argmax()] == "east" and batched == pytest.approx(single)


def reference_posteriors(model, text):
    buckets = []
    for word in regex.findall(r"[\p{L}\p{M}]+", text.lower()):
        padded = f"\0{word}\0"
        for subword in (
            padded[start : start + size]
            for size in range(1, 5)
            for start in range(len(padded) - size + 1)
        ):
            hash_value = 1
            for char in subword:
                hash_value = (
                    ((hash_value ^ hash_value >> 15) + ord(char)) * 0x9E3779B1 % 2**32
                )
            buckets += [hash_value >> 14] * (subword != "\0")
    exp_logits = np.exp(
        model.embeddings[:, buckets].mean(axis=1, dtype=float) @ model.weights
    )
    return exp_logits / exp_logits.sum()


@pytest.mark.parametrize("slice_size", [3, 7, subword_classifier._SLICE])
def test_posteriors_match_reference_for_any_slice_size(model, monkeypatch, slice_size):
    monkeypatch.setattr(subword_classifier, "_SLICE", slice_size)
    texts = [
        "a",
        "Fjø, la 12  zhi... ",
        f"{generate_text(1, 40)} -- {generate_text(2, 40, 'south').upper()}",
        "xu" * 50,
    ]
    expected = np.array([reference_posteriors(model, text) for text in texts])
    assert model.predict(texts)[0] == pytest.approx(expected, rel=1e-3)


def test_breaks_ties_by_label_sort_order(spark, model):
    uniform_model = replace(model, weights=0 * model.weights)
    assert identify_languages(
        documents(spark, [(1, "fjø")]), uniform_model
    ).collect() == [(1, "east", 1 / 3, True)]


def test_every_epoch_covers_all_training_texts(spark, monkeypatch):
    original_averaging = subword_classifier._averaging
    word_counts = Counter()

    def spy_averaging(excerpts, indices):
        word_counts.update(word for excerpt in excerpts for word in excerpt.split())
        return original_averaging(excerpts, indices)

    monkeypatch.setattr(subword_classifier, "_averaging", spy_averaging)
    rows = make_multilingual_rows({"north": 4}, words=40_000)
    fit_classifier(
        documents(spark, rows), "lang", training=TrainingConfig(epochs=2, least_steps=0)
    )
    assert word_counts == Counter(
        word for _, text, _ in rows * 2 for word in text.split()
    )


def test_indistinguishable_labels_get_low_confidence_and_are_rejected(spark):
    rows = [
        (n, text, f"{lang} {n % 2}" if lang == "north" else lang)
        for n, text, lang in TRAINING_ROWS[:360]
    ]
    ambiguous_model = fit_classifier(documents(spark, rows), "lang")
    held_out = [
        generate_text(f"unseen {i}", 30, lang)
        for lang in ("north", "south")
        for i in range(100)
    ]
    posteriors, rejected = ambiguous_model.predict(held_out)
    assert np.median(posteriors[:100].max(axis=1)) < 0.65
    assert rejected[:100].mean() > 0.8 and not rejected[100:].any()


def test_model_trained_without_labels_predicts_undetermined(spark, caplog):
    df = documents(spark, [(1, "some text", None)])
    assert identify_languages(df, fit_classifier(df, "lang")).collect() == [
        (1, "und", 0, True)
    ]
    assert "reject every text" in caplog.text


def test_samples_are_bounded_balanced_and_deterministic(spark):
    texts, labels = collect_labelled_sample(
        documents(spark, TRAINING_ROWS), "lang", max_rows=45, max_bytes=10**6
    )
    assert max(Counter(labels).values()) == 15 and set(labels) == set(SYLLABLES)
    assert set(zip(texts, labels)) <= {row[1:] for row in TRAINING_ROWS}
    assert (texts, labels) == collect_labelled_sample(
        documents(spark, TRAINING_ROWS[::-1], 5), "lang", 45, 10**6
    )
    assert (
        3_000
        < len(
            "".join(
                collect_labelled_sample(
                    documents(spark, TRAINING_ROWS), "lang", 10**6, 6_000
                )[0]
            ).encode()
        )
        <= 6_000
    )
