"""Vectors as integer arrays, and distances between them without rounding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LIMIT = 2**27 - 1  # larger components count as this much; squared distances then fit 64 bits


def is_whole(vector: str, width: int | None = None) -> Column:
    """True for vectors (of ``width`` components) without null, infinite or undefined components."""
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return whole & (F.size(vector) == width if width is not None else F.size(vector) > 0)


def integers(vectors: pa.Array, scale: int) -> np.ndarray:
    """Components of whole vectors of one length times ``scale``, rounded down: one row per vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * scale), -LIMIT, LIMIT).astype(np.int64).reshape(max(len(vectors), 1), -1)[: len(vectors)]


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` in base ``2**bits``, lowest first; only the last limb has a sign."""
    out = []
    while values.size and (values.max() >= 1 << bits or values.min() < -(1 << bits)):
        out.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*out, values.astype(np.float64)]


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Every row of ``a`` times every row of ``b``, exact as long as the results fit 64 bits.

    Floating-point matrix products are fast, and exact while their sums stay below 2**53. So the
    integers are broken into limbs small enough for that, and the limbs' products are put together
    as 64-bit integers.
    """
    bits = (53 - (a.shape[1] - 1).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    right = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every row of ``a`` to every row of ``b``."""
    return (a * a).sum(1)[:, None] - 2 * dot_products(a, b) + (b * b).sum(1)
