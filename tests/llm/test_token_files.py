"""Test text encoding against the reference tokenizer, and check that the binary token format round-trips."""

import shutil
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundtally.llm.simple8b import BLOCK_IDS, COUNTS, WIDTHS, pack
from fundtally.llm.token_files import Shard, read_token_files, write_token_files
from fundtally.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, id_order, generate_text

EDGE_CASE_FRAGMENTS = [
    *"aZéß .,!'\t\n\x0b\x1c\x00 ́̌JΣİ7中😀µª",
    "'s",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), end_id=2)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoder.goes_by_word
    assert encode_texts(encoder, texts) == [[*plain_ids(text), 2] for text in texts]


def test_whitespace_sensitive_tokenizer_encodes_full_texts():
    tokenizer_json = Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(
        encoding="utf-8"
    )
    texts = ["Two  spaces, then\na line.", ""]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert encode_texts(TextEncoder(tokenizer_json), texts) == expected


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_one_word(selector):
    ids = np.full(COUNTS[selector], (1 << int(WIDTHS[selector])) // 2, np.uint64)
    packed = pack(ids)
    assert (packed.words >> 60).tolist() == [selector]
    assert packed.decode(0, len(ids)).tolist() == ids.tolist()


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8), st.data()
)
def test_packed_ids_round_trip_for_any_range(runs, data):
    rng = np.random.default_rng(0)
    parts = [
        rng.integers(0, (1 << bits) - 1, count, np.uint64, endpoint=True)
        for bits, count in runs
    ]
    ids = np.concatenate(
        [
            np.array([4_095, 32_767, 2**60 - 1, 2**64 - 1][: len(runs)], np.uint64),
            *parts,
        ]
    )
    start, end = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    packed = pack(ids)
    assert np.array_equal(packed.decode(0, len(ids)), ids) and np.array_equal(
        packed.decode(start, end), ids[start:end]
    )


def test_outlier_ids_are_escaped_without_increasing_bit_width():
    ids = np.full(5 * BLOCK_IDS, 3_000, np.uint32)
    ids[::20] = 2**31
    packed = pack(ids)
    assert len(packed.words) == len(ids) / 5 and len(packed.escapes) == len(ids) / 20


def test_shard_supports_random_access_and_detects_corruption():
    tokens = pack(np.arange(3_000, dtype=np.uint32))
    content = Shard(pa.array([7, None]), np.array([0, 2_000, 3_000]), tokens).to_bytes()
    shard = Shard.from_bytes(content)
    assert shard.doc_ids.to_pylist() == [7, None] and shard.document(
        1
    ).tolist() == list(range(2_000, 3_000))
    for corrupted in (content[:-1], content[1:]):
        with pytest.raises(ValueError):
            Shard.from_bytes(corrupted)


def test_corpus_round_trips_in_doc_id_order(
    spark, tmp_path, tokenizer_path, plain_ids, in_small_parts
):
    rows = [
        *EDGE_CASE_ROWS,
        *[(i * 37 % 300, generate_text(i, 20)) for i in range(300)],
    ]
    folder = tmp_path / "a b"
    write_token_files(documents(spark, rows), str(folder), tokenizer_path, end_id=2)
    shard_paths = sorted(folder.glob("shards/*.s8b"))
    shutil.copy(shard_paths[0], folder / "shards" / "left-by-a-lost-task.s8b")

    stored_rows = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.start
    )
    assert len(shard_paths) > 4
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=id_order
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    )
    assert actual == Counter((row[0], *plain_ids(row[1]), 2) for row in rows)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(folder), tokenizer_path, end_id=2)
