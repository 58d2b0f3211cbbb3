"""K-means over embeddings in integer arithmetic, using the Shallot algorithm for nearest-centroid search.

Vectors are packed into blocks within their input partitions and are never shuffled. Each block carries its vectors'
distance bounds between iterations. Tasks emit only the changes to each cluster's sums caused by reassigned vectors,
so large clusters do not cause skew.

Each iteration's blocks are cached for the next. Every few iterations they are checkpointed to shared storage
instead, which limits recomputation after an executor is lost.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtally.llm.arrays import list_array, rebatch, run_bounds, struct_array
from fundtally.llm.shallot import (
    BOUNDS_DTYPE,
    Centroids,
    squared_distances,
    init_bounds,
)
from fundtally.llm.tasks import Workspace, broadcast_lazy
from fundtally.llm.vectors import to_matrix, is_finite, quantize_embedding, vec_id
from fundtally.session import materialize

# Centroids are broadcast with their sorted neighbour lists, which take 200 MB at this limit.
MAX_CLUSTERS = 4_096

_BLOCK_COMPONENTS = 1 << 19
_ITERATIONS_PER_TABLE = 6
_BLOCK_SCHEMA = "ids array<long>, vectors binary, bounds binary, moves array<struct<cluster: int, sums: array<long>>>"
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"

logger = logging.getLogger(__name__)

type Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ClusteringResult:
    """The `centroids` (one per row), per-cluster `inertia`, and `assignments` of `vec_id`, `cluster` and `distance`."""

    centroids: np.ndarray
    inertia: list[int]
    assignments: DataFrame


def _iter_blocks(
    batches: Batches, dimensions: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the ids, vectors and bounds of each block, grouping rows that are not yet packed into new blocks."""

    def unpack_blocks(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for ids, vectors, bounds in zip(
            batch["ids"], batch["vectors"], batch["bounds"]
        ):
            dtype = f"<i{vectors.as_buffer().size // (len(ids) * dimensions)}"
            matrix = np.frombuffer(vectors.as_buffer(), dtype).reshape(
                len(ids), dimensions
            )
            yield ids.values, matrix, np.frombuffer(
                bounds.as_buffer(), BOUNDS_DTYPE
            ).copy()

    for batch in batches:
        if "bounds" in batch.column_names:
            yield from unpack_blocks(batch)
        else:
            for rows in rebatch([batch], max(1, _BLOCK_COMPONENTS // dimensions)):
                yield rows["vec_id"], to_matrix(rows["vector"]), init_bounds(len(rows))


def _compute_cluster_deltas(
    vectors: np.ndarray, old_labels: np.ndarray, new_labels: np.ndarray
) -> pa.Array:
    """Return the change in each cluster's component sums, followed by its size. New vectors have an old label of -1."""
    moved = old_labels != new_labels
    contributions = np.column_stack([vectors[moved], np.ones(moved.sum(), np.int64)])
    clusters = np.concatenate([new_labels[moved], old_labels[moved]])
    deltas = np.vstack([contributions, -contributions])
    order = np.argsort(clusters)[np.count_nonzero(clusters < 0) :]
    run_starts = run_bounds(clusters[order])[:-1]
    sums = np.add.reduceat(deltas[order], run_starts)
    return struct_array(
        cluster=clusters[order[run_starts]],
        sums=list_array(sums.ravel(), sums.shape[1] * np.arange(len(sums) + 1)),
    )


def _reassign_clusters(batches: Batches, centroids: Callable[[], Centroids]) -> Batches:
    for ids, vectors, bounds in _iter_blocks(batches, centroids().points.shape[1]):
        old_labels = np.where(np.isinf(bounds["upper"]), -1, bounds["nearest"])
        centroids().assign(vectors, bounds)
        deltas = _compute_cluster_deltas(vectors, old_labels, bounds["nearest"])
        ids, deltas = (list_array(values, [0, len(values)]) for values in (ids, deltas))
        packed = {"vectors": [vectors.tobytes()], "bounds": [bounds.tobytes()]}
        yield pa.record_batch({"ids": ids, **packed, "moves": deltas})


def _compute_assignments(
    batches: Batches, centroids: Callable[[], Centroids]
) -> Batches:
    for ids, vectors, bounds in _iter_blocks(batches, centroids().points.shape[1]):
        centroids().assign(vectors, bounds)
        distances = squared_distances(vectors, centroids().points[bounds["nearest"]])
        yield pa.record_batch(
            {"vec_id": ids, "cluster": bounds["nearest"], "distance": distances}
        )


def _sum_cluster_deltas(blocks: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    partial_sums = blocks.select(F.inline("moves")).select(
        "cluster", F.posexplode("sums").alias("component", "amount")
    )
    cluster, component, amount = (
        partial_sums.groupBy("cluster", "component").sum("amount").toArrow().columns
    )
    deltas = np.zeros(shape, np.int64)
    deltas[cluster.to_numpy(), component.to_numpy()] = amount.to_numpy()
    return deltas


def _init_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    sample = vectors.orderBy(sample_key.asc_nulls_last(), "vector").limit(clusters)
    # collect() would send every partition's top rows to the driver; toLocalIterator() merges them in a task.
    return np.array([row.vector for row in sample.toLocalIterator()], np.int64)


def _prepare_vectors(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    return embeddings.filter((F.size("embedding") == dimensions) & is_finite()).select(
        vec_id(), quantize_embedding(scale)
    )


def _validate_shape(clusters: int, dimensions: int) -> None:
    if not 1 <= clusters <= MAX_CLUSTERS or dimensions < 1:
        raise ValueError(
            f"From 1 to {MAX_CLUSTERS} clusters and at least one dimension are needed."
        )


def _compute_inertia(assignments: DataFrame, clusters: int) -> list[int]:
    """Sum the squared distances per cluster, using decimals because the total can overflow 64 bits."""
    sums = dict(
        assignments.groupBy("cluster")
        .agg(F.sum(F.col("distance").cast("decimal(38, 0)")))
        .collect()
    )
    return [int(sums.get(cluster, 0)) for cluster in range(clusters)]


def cluster_vectors(
    embeddings: DataFrame,
    clusters: int,
    dimensions: int,
    iterations: int = 10,
    scale: int = 1_024,
    seed: int = 0,
) -> ClusteringResult:
    """Run k-means on rows of `vec_id` and `embedding`, with components quantized to steps of 1 / `scale`.

    The initial centroids are the vectors with the smallest SHA-256 of "<seed>:<vec_id>", in that order. Each iteration
    assigns every vector to its nearest centroid, breaking ties by lowest index, then updates each centroid to the
    mean of its vectors, rounded down. Centroids of empty clusters are unchanged. A final pass computes the
    assignments. Distances are squared, and the result is independent of partitioning.

    An embedding is skipped if it is null, does not have `dimensions` components, or has a null or non-finite
    component. Duplicate rows are each counted and assigned, as are rows with null ids, which are sampled last during
    initialization. With fewer vectors than `clusters` there is one centroid per vector, and none for empty input.
    Other columns are ignored. The job fails if a scaled component is large enough for a distance to overflow 64 bits.
    """
    _validate_shape(clusters, dimensions)
    centers = _init_centroids(
        _prepare_vectors(embeddings, dimensions, scale), clusters, seed
    ).reshape(-1, dimensions)
    if not len(centers):
        return ClusteringResult(
            centers, [], embeddings.sparkSession.createDataFrame([], _ASSIGNMENT_SCHEMA)
        )
    return cluster_from_centroids(embeddings, centers, iterations, scale)


def cluster_from_centroids(
    embeddings: DataFrame,
    initial_centroids: ArrayLike,
    iterations: int = 0,
    scale: int = 1_024,
) -> ClusteringResult:
    """Run k-means from the given centroids: rows of integers at this `scale`, such as those of a previous run.

    With zero iterations, this assigns new embeddings to the existing clusters. Otherwise it resumes exactly where the
    previous run stopped, or refits the clusters to a table that has grown. Invalid and duplicate rows are handled as
    in `cluster_vectors`, and empty input leaves the centroids unchanged.
    """
    centers = prev_centers = to_matrix(
        pa.array(list(np.asarray(initial_centroids, np.int64)), pa.list_(pa.int64()))
    ).astype(np.int64)
    if not np.array_equal(centers, initial_centroids):
        raise ValueError("Centroids must be whole numbers, in steps of 1 / scale.")
    _validate_shape(*centers.shape)
    spark = embeddings.sparkSession
    dimensions = centers.shape[1]
    blocks = _prepare_vectors(embeddings, dimensions, scale)

    def map_blocks(func: Callable[..., Batches], schema: str) -> DataFrame:
        centroids = Centroids(centers, prev_centers)
        get_centroids = broadcast_lazy(spark, lambda: centroids)
        return blocks.drop("moves").mapInArrow(
            partial(func, centroids=get_centroids), schema
        )

    totals = np.zeros((len(centers), dimensions + 1), np.int64)
    with Workspace(spark, "clusters") as workspace:
        last_checkpoint = blocks
        for iteration in range(1, iterations + 1):
            should_checkpoint, reassigned = (
                iteration % _ITERATIONS_PER_TABLE == 0,
                map_blocks(_reassign_clusters, _BLOCK_SCHEMA),
            )
            prev_blocks, blocks = blocks, (
                workspace.table(reassigned, huge_rows=True)
                if should_checkpoint
                else workspace.cached(reassigned)
            )
            totals += _sum_cluster_deltas(blocks, totals.shape)
            if prev_blocks is not last_checkpoint:
                workspace.release(prev_blocks)
            if should_checkpoint:
                workspace.release(last_checkpoint)
                last_checkpoint = blocks
            sums, sizes = totals[:, :-1], totals[:, -1:]
            prev_centers, centers = centers, np.where(
                sizes > 0, sums // np.maximum(sizes, 1), centers
            )
            if np.array_equal(centers, prev_centers):
                logger.info(
                    "The centroids have come to rest after %d iterations", iteration
                )
                break
        assignments = materialize(map_blocks(_compute_assignments, _ASSIGNMENT_SCHEMA))
    return ClusteringResult(
        centers, _compute_inertia(assignments, len(centers)), assignments
    )
