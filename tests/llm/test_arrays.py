"""Tests for the batch-level array helpers."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtally.llm.arrays import (
    SliceHasher,
    chunk_by_bytes,
    find_true_runs,
    rebatch_by_key,
)
from fundtally.llm.words import TokenizedTexts


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.text(st.sampled_from("aZé9 .\n\x00中😀𝒳ि"), max_size=12), max_size=5)
)
def test_word_spans_match_alphanumeric_runs(texts):
    words = TokenizedTexts(texts)
    for i, text in enumerate(texts):
        word_slice = slice(*words.bounds[i : i + 2])
        offset = words.text_starts[i]
        expected = [
            match.span() for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)
        ]
        assert (
            list(
                zip(words.starts[word_slice] - offset, words.ends[word_slice] - offset)
            )
            == expected
        )


def test_word_hash_ignores_case_and_position():
    first, second, third, fourth = TokenizedTexts(
        ["Éclair, eclair", "😀 éCLAIR éclairs"]
    ).hashes()
    assert first == third == TokenizedTexts(["éclair"]).hashes()[0]
    assert len({first, second, fourth}) == 3


def test_rolling_hashes_depend_only_on_their_window():
    hashes = SliceHasher(np.frombuffer(b"abcd-abcd", np.uint8)).rolling(3)
    assert list(hashes[:2]) == list(hashes[5:]) and len(set(hashes)) == 5


def test_runs_stop_at_sequence_boundaries():
    starts, ends = find_true_runs(
        np.array([1, 1, 1, 0, 1], bool), np.array([0, 2, 2, 5])
    )
    assert list(zip(starts, ends)) == [(0, 2), (2, 3), (4, 5)]


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["x" * size for size in (3, 0, 50, 4, 4, 4, 0)])
    assert [
        text for chunk in chunk_by_bytes(texts, 8) for text in texts[chunk]
    ] == list(texts)
    assert chunk_by_bytes(texts[:0]) == []


@given(
    st.lists(st.integers(0, 6), min_size=1, max_size=40),
    st.integers(1, 9),
    st.integers(1, 20),
)
def test_rebatching_keeps_each_key_in_one_batch(keys, batch_rows, target_size):
    table = pa.table({"key": sorted(keys), "text": ["abc"] * len(keys)})
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(
            table.to_batches(batch_rows), "key", "text", target_size
        )
    ]
    assert [key for batch in batches for key in batch] == sorted(keys)
    assert all(batches) and sum(len(set(batch)) for batch in batches) == len(set(keys))
