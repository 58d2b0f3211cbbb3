"""Quantize embeddings to integer vectors, so that distances and dot products are reproducible across machines."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fundtally.llm.arrays import concat_ranges


def vec_id() -> Column:
    """Return the `vec_id` column cast to long."""
    return F.col("vec_id").cast("long").alias("vec_id")


def is_finite() -> Column:
    """Return whether `embedding` is non-null and has no null, NaN or infinite components."""
    return F.coalesce(
        F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf),
        F.lit(False),
    )


def quantize_embedding(scale: int) -> Column:
    """Return a `vector` column with each `embedding` component multiplied by `scale` and rounded down."""
    return F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias(
        "vector"
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors into a matrix of the smallest integer dtype that fits, zero-padding shorter vectors.

    Raises OverflowError if the components are so large that a squared distance might not fit in 64 bits.
    """
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    dim = int(lengths.max(initial=0))
    max_abs = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    if dim * (2 * max_abs) ** 2 >= 1 << 63:
        raise OverflowError(
            f"A scaled component of {max_abs} is too large for exact arithmetic. Use a smaller scale."
        )
    matrix = np.zeros((len(lengths), dim), np.min_scalar_type(-max_abs - 1))
    if matrix.size == len(values):
        matrix.ravel()[:] = values
    else:
        matrix.ravel()[concat_ranges(dim * np.arange(len(lengths)), lengths)] = values
    return matrix
