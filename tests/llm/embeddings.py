"""Small embedding datasets for the tests."""

import math

import numpy as np
import pyarrow as pa

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)

# Column names that the operators use internally.
CLASHING_COLUMNS = [
    "vector",
    "bounds",
    "moves",
    "cluster",
    "distance",
    "block",
    "ceilings",
    "is_anchor",
    "is_candidate",
    "_place",
]


def make_blobs(num_rows, dimensions, num_labels, seed=0, noise=0.3):
    """Generate (vec_id, embedding, label) rows with one Gaussian cluster per label."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(0, 0.4, (num_labels, dimensions))
    return [
        (
            i,
            (centroids[i % num_labels] + rng.normal(0, noise, dimensions)).tolist(),
            i % num_labels,
        )
        for i in range(num_rows)
    ]


def make_edge_case_rows(dimensions):
    """Return rows with nulls, non-finite components, wrong dimensions, duplicate rows and IDs, and boundary IDs."""
    valid = [0.25] * dimensions
    return [
        (10_000, None, 0),
        *[
            (10_010 + 10 * i, [*valid[1:], invalid], 1)
            for i, invalid in enumerate([None, math.nan, math.inf, -math.inf])
        ],
        (10_050, [], 0),
        (10_060, valid[1:], 1),
        (10_070, [0.125] * 5_000, 2),
        (10_080, valid, None),
        *[(10_090, valid, 1)] * 2,
        (10_090, [-0.5] * dimensions, 2),
        (None, [-0.001] * dimensions, 0),
        (-(2**63), [0.0] * dimensions, 2),
        (2**63 - 1, valid, 0),
    ]


def to_arrow_table(rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return table


def embeddings(spark, rows, num_partitions=3):
    return spark.createDataFrame(to_arrow_table(rows)).repartition(num_partitions)


def quantize(embedding, scale):
    """Quantize an embedding as the operators do. Return None if it is null or has a null or non-finite component."""
    if embedding is None or not all(
        value is not None and math.isfinite(value) for value in embedding
    ):
        return None
    return [math.floor(scale * value) for value in embedding]
