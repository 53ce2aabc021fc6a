"""Factor vectors as numpy matrices, for the steps that work on many at a time inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Scores that a task holds at once.
BLOCK_SCORES = 2_000_000


def candidate_matrix(candidates: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the candidates in ascending order, and a row of vector components for each. Every
    customer's ranking holds all candidates, so they fit wherever one row does."""
    rows = sorted((r["brand_id"], r["features"]) for r in candidates.select("brand_id", "features").collect())
    return (np.array([r[0] for r in rows], np.int32),
            np.array([r[1] for r in rows], np.float64).reshape(len(rows), -1))


def vectors(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def scores(customers: np.ndarray, brands: np.ndarray) -> np.ndarray:
    """All dot products. The terms are added in their order, so that a score doesn't depend on the
    rows it is computed with."""
    found = np.zeros((len(customers), len(brands)))
    for j in range(brands.shape[1] if len(brands) else 0):
        found += customers[:, j, None] * brands[None, :, j]
    return found
