"""Validate embeddings, convert them to NumPy matrices and normalize them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.llm.arrays import list_to_numpy


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows whose ``embedding`` is finite, null-free and non-zero, and has the most common
    dimension among such rows. Ties go to the smaller dimension.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = df.filter(is_finite & F.exists("embedding", lambda value: value != 0))
    dimension = valid_df.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    return valid_df.filter(F.size("embedding") == F.lit(dimension))


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of valid vectors to a float64 matrix with one row per vector."""
    return list_to_numpy(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so squaring can't overflow, preserving its exact direction."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def compute_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each non-zero row, even if its square would overflow or underflow."""
    return (normalize_rows(matrix) * matrix).sum(axis=1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be non-zero."""
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
