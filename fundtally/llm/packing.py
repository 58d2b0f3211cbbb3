"""Pack documents into training sequences using best-fit-decreasing vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost, which is the sum of the squared
lengths of its pieces when they do not attend to each other. Pieces are placed in descending order of length. Each
goes to the sequence that satisfies all three limits and has the smallest weighted norm of remaining capacity.

Pieces are partitioned evenly, and each task packs a few thousand at a time. A batch that size has enough variety
of lengths to fill sequences to within a fraction of a percent, so packing globally would bring no benefit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundtally.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    chunk_by_bytes,
    rebatch,
    segment_ids,
    concat_ranges,
)
from fundtally.llm.corpus import doc_id, clean_text
from fundtally.llm.tokenizing import ENCODED_BYTES, broadcast_encoder
from fundtally.schemas import LONG, schema_of
from fundtally.session import num_shuffle_partitions

_PIECES_PER_BATCH = 4_096


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of a sequence, and the weight of each limit in the best-fit score.

    The attention budget defaults to the cost of a single piece that fills the sequence. A lower budget balances
    the cost across sequences; a piece that exceeds it on its own is then placed in a separate sequence.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self):
        if self.limits.min() < 1:
            raise ValueError("Capacities must be positive.")

    @property
    def limits(self) -> np.ndarray:
        """The token, document and attention limits, in that order."""
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into pieces of at most `max_tokens`.

    Returns one row per piece with its `doc_id`, zero-based `piece` index, `start` offset in the document, `length`,
    and `ids` as little-endian unsigned 32-bit integers. A null or empty text produces one piece containing only the
    end id, and duplicate rows produce duplicate pieces.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_by_bytes(batch["text"], ENCODED_BYTES)
        ):
            ids, doc_bounds = get_encoder().encode(rows["text"], end_id)
            piece_counts = -(-np.diff(doc_bounds) // max_tokens)
            doc_index = segment_ids(lengths_to_bounds(piece_counts))
            piece_index = concat_ranges(0, piece_counts)
            piece_bounds = np.append(
                doc_bounds[doc_index] + piece_index * max_tokens, len(ids)
            )
            position_columns = {
                "piece": piece_index,
                "start": piece_index * max_tokens,
                "length": np.diff(piece_bounds),
            }
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_index),
                    **position_columns,
                    "ids": binary_array(ids, piece_bounds),
                }
            )

    texts = documents.select(doc_id(), clean_text())
    pieces = texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece long, start long, length long, ids binary",
    )
    return pieces.withColumn("piece", F.col("piece").cast("int"))


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and offset within it. Ties go to the earliest sequence."""
    if lengths.max(initial=0) > capacity.tokens:
        raise ValueError(
            f"A piece of {lengths.max()} tokens cannot go into a sequence of {capacity.tokens}."
        )
    limits = capacity.limits.astype(float)
    scaled_weights = capacity.weights / limits**2
    demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2])[:, :, None]
    free_capacity = np.tile(limits[:, None], len(lengths))
    num_sequences = 0
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        candidates = np.flatnonzero(free_capacity[0, :num_sequences] >= lengths[piece])
        remaining = free_capacity[:, candidates] - demands[piece]
        fits = remaining.min(axis=0) >= 0
        if fits.any():
            best = candidates[
                np.where(fits, scaled_weights @ remaining**2, np.inf).argmin()
            ]
        else:
            best = num_sequences
            num_sequences = num_sequences + 1
        sequences[piece], offsets[piece] = best, limits[0] - free_capacity[0, best]
        free_capacity[:, best] -= demands[piece, :, 0]
    return sequences, offsets


def _place(
    batches: Iterator[pa.RecordBatch], capacity: SequenceCapacity
) -> Iterator[pa.RecordBatch]:
    next_sequence_id = TaskContext.get().partitionId() << 32
    for rows in rebatch(batches, _PIECES_PER_BATCH):
        sequences, offsets = best_fit(rows["length"].to_numpy(), capacity)
        assigned = rows.append_column(
            "sequence_id", pa.array(next_sequence_id + sequences)
        )
        yield assigned.append_column("offset", pa.array(offsets))
        next_sequence_id += int(sequences.max()) + 1


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    expected_pieces: int | None = None,
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row based on its token `length`, overwriting existing values.

    Offsets are contiguous from 0. All other columns are carried through a single shuffle. A null length is treated
    as 0, duplicate rows are packed individually, and ties in length are broken by row hash.

    `expected_pieces` is a rough estimate that avoids a count. It prevents a small table from being split into
    so many partitions that each has too few pieces to pack efficiently.
    """
    pieces, spark = pieces.drop("sequence_id", "offset"), pieces.sparkSession
    num_full_batches = (
        pieces.count() if expected_pieces is None else expected_pieces
    ) // _PIECES_PER_BATCH
    num_partitions = max(
        1,
        min(
            num_full_batches,
            max(num_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        ),
    )
    rows = pieces.select(
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
        F.struct("*").alias("row"),
    )
    # Sorting by hash mixes the lengths and ensures that a retried task packs the same batches.
    shuffled = rows.repartition(num_partitions).sortWithinPartitions(F.xxhash64("row"))
    output_schema = StructType(
        [*rows.schema, *schema_of(sequence_id=LONG, offset=LONG)]
    )
    return shuffled.mapInArrow(
        partial(_place, capacity=capacity), output_schema
    ).select("row.*", "sequence_id", "offset")


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Run `tokenize_and_split`, then `pack_pieces`; see those for null and long texts, ties and duplicate rows.

    Null ids are passed through, other columns are ignored, and empty input produces no sequences.
    """
    return pack_pieces(
        tokenize_and_split(documents, tokenizer_path, end_id, capacity.tokens),
        capacity,
        documents.count(),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id`, with concatenated `ids` and per-piece `doc_ids` and `lengths`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.expr("pieces.doc_id as doc_ids"),
            F.expr("pieces.length as lengths"),
        )
    )
