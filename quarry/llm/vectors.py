"""Integer vectors in Arrow columns: matrices, exact products and the best of many scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Sums of products up to here are exact in floats, which multiply much faster.
EXACT_FLOATS = 2.0 ** 53
LOWEST = np.iinfo(np.int64).min


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of a column of equally long lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy()
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(float) ** 2).sum(1))


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of two sets of integer vectors, as 64-bit integers."""
    if lengths(left).max(initial=0) * lengths(right).max(initial=0) < EXACT_FLOATS:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def leading(q: np.ndarray, v: np.ndarray, score: np.ndarray, k: int
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best ``v`` of each ``q``, best first, ties by ``v``."""
    order = np.lexsort([v, ~score, q])  # ~score falls as score rises, and can't overflow
    q, v, score = q[order], v[order], score[order]
    keep = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[keep], v[keep], score[keep]
