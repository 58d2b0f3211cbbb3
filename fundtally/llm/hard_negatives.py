"""Hard negative mining for contrastive training, using a secondary sort of scored pairs.

Each positive of an anchor defines a score window, from its own score down to a percentage of it. Its hard negatives
are the top-scoring rows with other labels in that window: similar enough to be informative, but not so similar that
they are likely mislabelled.

Anchors and candidates are packed into blocks of bounded size, and the blocks are cross joined into tiles, so nothing
is broadcast. The first pass finds the positives and the second scores the negatives. Each pair is encoded as a
composite key that sorts by anchor, descending score and id. After `repartitionAndSortWithinPartitions`, an iterator
scans the keys, opens a window at each positive and assigns the negatives to the open windows. Only those windows
are held in memory, never all the pairs of an anchor.

A pair is pruned before the shuffle only if it falls in no window, or if its block has enough better pairs in each
window, so the result is the same as sorting all pairs. Nothing is grouped by label or vector, so either may be
heavily skewed. Duplicates tie for every anchor, so each block scores only as many of them as could be selected.
"""

import pickle
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtally.llm.arrays import concat_ranges, run_bounds
from fundtally.llm.tasks import Workspace
from fundtally.llm.vectors import to_matrix, is_finite, quantize_embedding, vec_id
from fundtally.operators.keyed import first_per_key, top_n_per_key
from fundtally.session import (
    materialize,
    num_shuffle_partitions,
    repartition_across_cores,
)

# Keys are compared as bytes. Positives sort first on equal scores, because their windows include that score.
_KEY_DTYPE = np.dtype(
    [("anchor", ">u8"), ("score", ">u8"), ("is_negative", "?"), ("other", ">u8")]
)
_KEY_FORMAT = ">QQ?Q"
_SIGN_BIT = 1 << 63

_SCORES_PER_BATCH = 1 << 20
_MIN_BLOCK_SIZE = 4_096
_MAX_EXACT_DOUBLE_INT = 1 << 53
_PAIR_SCHEMA = "anchor_id long, vec_id long, score long"
_TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

# A columnar batch of rows, keyed by column name and sorted by label and id.
type Block = dict[str, np.ndarray]


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of `positives` per anchor and of `negatives` per positive.

    A negative must score between `floor_percent` and 100 percent of its positive's score. Vector components are
    quantized in steps of 1 / `scale`. `block_components` is the approximate number of components per block and
    affects only performance.
    """

    positives: int = 5
    negatives: int = 5
    floor_percent: int = 80
    scale: int = 256
    block_components: int = 1 << 22

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.floor_percent <= 100
        ):
            raise ValueError(
                "At least one positive, one negative and a floor from 0 to 100 percent are needed."
            )

    @property
    def useful_copies(self) -> int:
        """Maximum number of rows with the same label and vector needed per anchor, which may itself be one of them."""
        return max(self.positives + 1, self.negatives)

    def floor(self, score):
        """Return the lower bound of a positive's score window, computed so as to avoid integer overflow."""
        quotient, remainder = divmod(score, 100)
        return quotient * self.floor_percent - (-remainder * self.floor_percent // 100)


def _limit_duplicates(block: Block, max_copies: int) -> Block:
    """Keep only the `max_copies` rows with the smallest ids for each distinct label and vector."""
    row_bytes = np.hstack(
        [block["label"][:, None].view(np.uint8), block["vector"].view(np.uint8)]
    )
    _, group_ids = np.unique(
        row_bytes.view(f"V{row_bytes.shape[1]}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    keep_indices = np.sort(order[_rank_within_anchor(group_ids[order]) < max_copies])
    return {name: column[keep_indices] for name, column in block.items()}


def _pack_block(table: pa.Table, max_copies: int | None) -> pa.Table:
    table = table.sort_by([("label", "ascending"), ("vec_id", "ascending")])
    block = {name: table[name].to_numpy() for name in ("vec_id", "label")}
    block["vector"] = to_matrix(table["vector"].combine_chunks())
    if "ceilings" in table.column_names:
        block["ceilings"] = (
            table["ceilings"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
    if max_copies is not None:
        block = _limit_duplicates(block, max_copies)
    return pa.table({"block": table["block"][:1], "packed": [pickle.dumps(block)]})


def _partition_into_blocks(
    df: DataFrame, num_blocks: int, max_copies: int | None = None
) -> DataFrame:
    bucketed = df.withColumn("block", F.pmod(F.xxhash64("vec_id"), num_blocks))
    return bucketed.groupBy("block").applyInArrow(
        lambda block: _pack_block(block, max_copies), "block long, packed binary"
    )


def _cross_join_blocks(
    anchors: DataFrame,
    num_anchor_blocks: int,
    candidates: DataFrame,
    num_candidate_blocks: int,
) -> RDD:
    """Pair every anchor block with every candidate block."""

    def replicate_to_tiles(
        blocks: DataFrame, first_tile: Column, num_tiles: int, step: int, side: int
    ) -> DataFrame:
        tile = F.explode(
            F.sequence(first_tile, first_tile + (num_tiles - 1) * step, F.lit(step))
        )
        return blocks.select(tile.alias("tile"), F.lit(side).alias("side"), "packed")

    def pair_blocks(partition: Iterable) -> Iterator[tuple[Block, Block]]:
        for left, right in pairwise(partition):
            if left.tile == right.tile:
                yield pickle.loads(left.packed), pickle.loads(right.packed)

    replicated = replicate_to_tiles(
        anchors,
        F.col("block") * num_candidate_blocks,
        num_candidate_blocks,
        step=1,
        side=0,
    ).union(
        replicate_to_tiles(
            candidates,
            F.col("block"),
            num_anchor_blocks,
            step=num_candidate_blocks,
            side=1,
        )
    )
    return (
        repartition_across_cores(replicated, "tile")
        .sortWithinPartitions("tile", "side")
        .rdd.mapPartitions(pair_blocks)
    )


def _compute_scores(
    anchors: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the exact inner products of each batch of anchors with all candidates, using float64 when lossless."""
    dim = min(anchors.shape[1], candidates.shape[1])
    score_bound = (
        dim
        * int(np.abs(anchors).max(initial=0))
        * int(np.abs(candidates).max(initial=0))
    )
    dtype = np.float64 if score_bound < _MAX_EXACT_DOUBLE_INT else np.int64
    transposed = candidates[:, :dim].T.astype(dtype)
    batch_size = max(1, _SCORES_PER_BATCH // len(candidates))
    for start in range(0, len(anchors), batch_size):
        batch = slice(start, start + batch_size)
        yield batch, (anchors[batch, :dim].astype(dtype) @ transposed).astype(np.int64)


def _rank_pairs(
    scores: np.ndarray, eligible: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor index, score and candidate id of each eligible pair, in sort key order."""
    anchor_idx, candidate = np.nonzero(eligible)
    score = scores[anchor_idx, candidate]
    candidate = ids[candidate]
    order = np.lexsort((candidate, -score, anchor_idx))
    return anchor_idx[order], score[order], candidate[order]


def _rank_within_anchor(anchor_idx: np.ndarray) -> np.ndarray:
    return concat_ranges(0, np.diff(run_bounds(anchor_idx)))


def _select_top_positives(
    tile: tuple[Block, Block], rule: MiningConfig
) -> Iterator[tuple[int, int, int]]:
    """Yield each anchor's top-scoring candidates with the same label in a tile, excluding the anchor itself."""
    anchors, candidates = tile
    for start, end in pairwise(run_bounds(anchors["label"]).tolist()):
        same_label = slice(
            *(
                np.searchsorted(candidates["label"], anchors["label"][start], side)
                for side in ("left", "right")
            )
        )
        ids = candidates["vec_id"][same_label]
        if not len(ids):
            continue
        for batch, scores in _compute_scores(
            anchors["vector"][start:end], candidates["vector"][same_label]
        ):
            anchor_ids = anchors["vec_id"][start:end][batch]
            # Keep one extra candidate, because the anchor itself may be among the top scores.
            kth = max(0, len(ids) - rule.positives - 1)
            eligible = (scores >= np.partition(scores, kth)[:, kth, None]) & (
                anchor_ids[:, None] != ids
            )
            anchor_idx, score, candidate_id = _rank_pairs(scores, eligible, ids)
            is_top = _rank_within_anchor(anchor_idx) < rule.positives
            yield from zip(
                anchor_ids[anchor_idx[is_top]].tolist(),
                candidate_id[is_top].tolist(),
                score[is_top].tolist(),
            )


def _encode_negative_keys(
    anchor_ids: np.ndarray, scores: np.ndarray, negative_ids: np.ndarray
) -> list[tuple[bytes, None]]:
    keys = np.ones(len(anchor_ids), _KEY_DTYPE)
    for name, values in {
        "anchor": anchor_ids,
        "score": -scores,
        "other": negative_ids,
    }.items():
        keys[name] = values.view(np.uint64) ^ np.uint64(_SIGN_BIT)
    return [(key, None) for key in keys.view(f"V{_KEY_DTYPE.itemsize}").tolist()]


def _encode_positive_key(pair: tuple[int, int, int]) -> tuple[bytes, None]:
    anchor_id, positive_id, score = pair
    return (
        struct.pack(
            _KEY_FORMAT,
            _SIGN_BIT + anchor_id,
            _SIGN_BIT - score,
            False,
            _SIGN_BIT + positive_id,
        ),
        None,
    )


def _select_top_negatives(
    tile: tuple[Block, Block], rule: MiningConfig
) -> Iterator[tuple[bytes, None]]:
    """Yield sort keys for a tile's top-scoring pairs with different labels in each of an anchor's score windows."""
    anchors, candidates = tile
    for batch, scores in _compute_scores(anchors["vector"], candidates["vector"]):
        ceilings = anchors["ceilings"][batch]
        floors = rule.floor(ceilings)
        in_range = (scores >= floors.min(axis=1)[:, None]) & (
            scores <= ceilings.max(axis=1)[:, None]
        )
        label_differs = anchors["label"][batch, None] != candidates["label"]
        anchor_idx, score, candidate_id = _rank_pairs(
            scores, in_range & label_differs, candidates["vec_id"]
        )
        selected = np.zeros(len(anchor_idx), bool)
        for floor, ceiling in zip(floors.T, ceilings.T):
            in_window = np.flatnonzero(
                (score >= floor[anchor_idx]) & (score <= ceiling[anchor_idx])
            )
            selected[
                in_window[_rank_within_anchor(anchor_idx[in_window]) < rule.negatives]
            ] = True
        yield from _encode_negative_keys(
            anchors["vec_id"][batch][anchor_idx[selected]],
            score[selected],
            candidate_id[selected],
        )


def _generate_triplets(
    keys: Iterable[tuple[bytes, None]], rule: MiningConfig
) -> Iterator[tuple]:
    """Yield triplets from sorted keys. Each window is a tuple of (positive id, positive score, negatives so far)."""
    for anchor_key, pairs in groupby(
        (struct.unpack(_KEY_FORMAT, key) for key, _ in keys), itemgetter(0)
    ):
        windows = []
        for _, score_key, is_negative, candidate_id in pairs:
            score, candidate_id = _SIGN_BIT - score_key, candidate_id - _SIGN_BIT
            if not is_negative:
                windows.append((candidate_id, score, 0))
                continue
            windows = [
                (positive_id, ceiling, rank + 1)
                for positive_id, ceiling, rank in windows
                if rank < rule.negatives and score >= rule.floor(ceiling)
            ]
            for positive_id, ceiling, rank in windows:
                yield anchor_key - _SIGN_BIT, positive_id, rank, candidate_id, ceiling, score


def _attach_positive_scores(
    anchors: DataFrame, positives: DataFrame, rule: MiningConfig
) -> DataFrame:
    """Inner join anchors to their positives' scores, padding with the lowest score when there are too few."""
    pad_count = (rule.positives - F.count("*")).cast("int")
    ceilings = F.concat(
        F.collect_list("score"), F.array_repeat(F.min("score"), pad_count)
    ).alias("ceilings")
    return anchors.join(
        positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(ceilings), "vec_id"
    )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, is_candidate: Column, rule: MiningConfig
) -> DataFrame:
    role_flags = is_anchor.eqNullSafe(True).alias("is_anchor"), is_candidate.eqNullSafe(
        True
    ).alias("is_candidate")
    quantized = embeddings.filter(is_finite() & (is_anchor | is_candidate)).select(
        vec_id(),
        F.col("label").cast("long").alias("label"),
        quantize_embedding(rule.scale),
        *role_flags,
    )
    dedup_order = [F.desc("is_anchor"), "label", "vector", F.desc("is_candidate")]
    return first_per_key(
        quantized.dropna(subset=["vec_id", "label"]), ["vec_id"], dedup_order
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    rule: MiningConfig = MiningConfig(),
    is_candidate: Column | bool = True,
) -> DataFrame:
    """Mine hard negatives for rows matching `is_anchor` in a table with `vec_id`, `embedding` and an integer `label`.

    Rows are ranked by their inner product with the anchor, descending, with ties broken by the smaller id. The
    positives are the top-ranked other rows with the anchor's label. Returns one row per top negative of each positive,
    with `anchor_id`, `positive_id`, a 1-based `rank`, `negative_id`, `positive_score` and `negative_score`. A positive
    with an empty window produces no rows. This includes any that scores below zero, unless the floor is 100 percent.

    Only rows matching `is_candidate` can be positives or negatives. In a table of questions and passages, this
    prevents one question from being mined for another. A null condition is treated as false.

    Rows are dropped if the id, label or embedding is null, or if any component is null or not finite. The rest are
    deduplicated by id, preferring anchors and then the smallest label and vector. Shorter vectors, including empty
    ones, are zero-padded. Other columns are ignored, and empty input produces an empty result.
    The job fails if a component is so large at `rule.scale` that a score could overflow 64 bits.
    """
    spark = embeddings.sparkSession
    with Workspace(spark, "hard-negatives") as workspace:
        prepared = workspace.table(
            _prepare_embeddings(embeddings, is_anchor, F.lit(is_candidate), rule)
        )
        stats = prepared.agg(
            F.count_if("is_candidate"), F.count_if("is_anchor"), F.max(F.size("vector"))
        )
        num_candidates, num_anchors, dim = stats.first()
        if not num_anchors or not num_candidates:
            return spark.createDataFrame([], _TRIPLET_SCHEMA)
        block_size = max(1, rule.block_components // max(1, dim))
        num_anchor_blocks = -(-num_anchors // block_size)
        # Smaller blocks increase parallelism, but each block adds its own top pairs to the shuffle.
        num_candidate_blocks = max(
            -(-num_candidates // block_size),
            min(
                spark.sparkContext.defaultParallelism, num_candidates // _MIN_BLOCK_SIZE
            ),
        )
        anchors = prepared.filter("is_anchor")
        candidate_blocks = workspace.table(
            _partition_into_blocks(
                prepared.filter("is_candidate"),
                num_candidate_blocks,
                rule.useful_copies,
            ),
            huge_rows=True,
        )

        def score_candidates(
            anchors: DataFrame, select_fn: Callable[..., Iterator]
        ) -> RDD:
            tiles = _cross_join_blocks(
                _partition_into_blocks(anchors, num_anchor_blocks),
                num_anchor_blocks,
                candidate_blocks,
                num_candidate_blocks,
            )
            return tiles.flatMap(partial(select_fn, rule=rule))

        tile_positives = spark.createDataFrame(
            score_candidates(anchors, _select_top_positives), _PAIR_SCHEMA
        )
        positives = top_n_per_key(
            tile_positives,
            ["anchor_id"],
            [F.desc("score"), "vec_id"],
            rule.positives,
            "place",
        )
        positives = workspace.table(positives.drop("place"))

        negatives = score_candidates(
            _attach_positive_scores(anchors, positives, rule), _select_top_negatives
        )
        sorted_keys = negatives.union(
            positives.rdd.map(_encode_positive_key)
        ).repartitionAndSortWithinPartitions(
            min(num_shuffle_partitions(spark), num_anchors),
            partitionFunc=lambda key: crc32(key[:8]),
        )
        return materialize(
            spark.createDataFrame(
                sorted_keys.mapPartitions(partial(_generate_triplets, rule=rule)),
                _TRIPLET_SCHEMA,
            )
        )
