"""Test best-fit packing against a reference implementation, and check that packed documents round-trip."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundtally.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    pack_documents,
    pack_pieces,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def reference_placements(lengths, capacity):
    def remaining_capacity(pieces):
        return (
            1
            - np.array([sum(pieces), len(pieces), sum(piece**2 for piece in pieces)])
            / capacity.limits
        )

    sequences, placements = [], {}
    for piece_index, length in sorted(enumerate(lengths), key=lambda piece: -piece[1]):
        candidates = [
            (remaining_capacity([*pieces, length]), index)
            for index, pieces in enumerate(sequences)
        ]
        feasible = [
            (np.dot(capacity.weights, slack**2), index)
            for slack, index in candidates
            if slack.min() >= 0
        ]
        best_index = min(feasible, default=(0, len(sequences)))[1]
        if not feasible:
            sequences.append([])
        placements[piece_index] = best_index, sum(sequences[best_index])
        sequences[best_index].append(length)
    return [placements[piece_index] for piece_index in range(len(lengths))]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 64), max_size=40),
    st.sampled_from([2, 4, 64]),
    st.sampled_from([512, 2_048, None]),
)
def test_best_fit_matches_reference(lengths, max_documents, attention):
    capacity = SequenceCapacity(64, max_documents, attention, weights=(1, 0.5, 0.25))
    assert list(
        zip(*best_fit(np.array(lengths, int), capacity))
    ) == reference_placements(lengths, capacity)


def test_best_fit_enforces_each_capacity_limit():
    def assign_sequences(lengths, **limits):
        return best_fit(np.array(lengths), SequenceCapacity(100, **limits))[0].tolist()

    assert assign_sequences([40, 40, 10, 10, 10]) == [0, 0, 0, 0, 1]
    assert assign_sequences([40, 40, 10, 10], documents=3) == [0, 0, 0, 1]
    assert assign_sequences([60, 40, 40, 10], attention=2_000) == [0, 1, 2, 1]
    with pytest.raises(ValueError, match="cannot go into"):
        assign_sequences([101])


def test_packed_documents_round_trip(spark, tokenizer_path, plain_ids):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a " * 255),
        (2, "a " * 256),
        *[(10 + n, generate_text(n, n % 90)) for n in range(200)],
    ]
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_path, end_id=0, capacity=SequenceCapacity(256)
    )
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.offset)

    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*plain_ids(text), 0]
        expected.update(
            (doc_id, start // 256, start, *ids[start : start + 256])
            for start in range(0, len(ids), 256)
        )
    assert (
        Counter(
            (*piece[:3], *np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces
        )
        == expected
    )

    for sequence in assemble_sequences(packed_df).collect():
        sequence_pieces = [
            piece for piece in pieces if piece.sequence_id == sequence.sequence_id
        ]
        assert (
            sequence.ids == b"".join(piece.ids for piece in sequence_pieces)
            and len(sequence.ids) <= 4 * 256
        )
        assert [piece.offset for piece in sequence_pieces] == [
            0,
            *np.cumsum(sequence.lengths)[:-1],
        ]


def test_distributed_packing_is_efficient_with_many_duplicate_rows(spark):
    rng = random.Random(0)
    lengths = [300] * 14_000 + [
        min(int(rng.lognormvariate(6, 1)) + 1, 2_048) for _ in range(28_000)
    ]
    pieces_df = spark.createDataFrame(
        [(n * (length != 300), length, "old") for n, length in enumerate(lengths)]
    )
    packed_df = pack_pieces(pieces_df.toDF("a.b", "length", "offset"))
    sequence_stats = (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length"), F.max(F.col("offset") + F.col("length")))
        .collect()
    )
    assert all(total == end <= 2_048 for _, total, end in sequence_stats)
    assert len(sequence_stats) < 1.01 * sum(lengths) / 2_048
    assert len({sequence_id >> 32 for sequence_id, *_ in sequence_stats}) == 4
