"""Shared helpers for embedding operators: validation, conversion to NumPy matrices and normalization."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit

from rationlens.llm.ragged import Ragged


def is_valid_embedding() -> Column:
    """Return whether a row has a non-null ``vec_id`` and a nonzero ``embedding`` with only finite components."""
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda component: component != 0)
    )
    return coalesce(is_valid, lit(False))


def as_matrix(vectors: pa.Array | Ragged, dim: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding any with fewer than ``dim`` components."""
    rows = vectors if isinstance(vectors, Ragged) else Ragged.from_lists(vectors)
    if len(rows.values) == len(rows) * dim:
        return rows.values.reshape(len(rows), dim).astype(np.float64)
    matrix = np.zeros((len(rows), dim))
    matrix[np.arange(dim) < rows.lengths[:, None]] = rows.values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
