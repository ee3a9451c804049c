"""Embedding vectors as whole numbers, so that products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longest vector that takes part. Below it, no product or squared distance of
#: the whole numbers leaves 64 bits, for scales of up to 4096.
MAX_LENGTH = 65_536


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, v) of the rows with a usable ``embedding``: each component
    becomes ``floor(scale * x)``. Null vectors, vectors with a null or non-finite
    component and vectors of MAX_LENGTH or more are left out."""
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = vectors.select("vec_id", "label", "embedding").where(squares < float(MAX_LENGTH) ** 2)
    return usable.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("v"))


def as_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of an int64 matrix; short ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    numbers = column.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = numbers
    return matrix
