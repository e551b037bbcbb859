"""Randomly rotated one-bit codes of vectors, with inner product estimates and error bounds.

A unit vector is rotated at random and only the signs of its coordinates are
kept.  The correction ``fit``, the inner product of the rotated vector with its
code, makes the estimate from the code unbiased, and the error of an estimate
is rarely larger than ``CONFIDENCE`` standard deviations.  Vectors may be
rotated into a space of more dimensions, so that their codes have more bits:
four times the bits halve the error.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

CONFIDENCE = 4.0


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, no null or non-finite components, and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@cache
def rotation(dim: int, bits: int, seed: int = 42) -> np.ndarray:
    """A random rotation of ``bits`` dimensions, as far as vectors of ``dim`` components need it."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, bits)))
    return (q * np.sign(np.diag(r)))[:dim]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, also where their squares would overflow."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def encode(units: np.ndarray, widening: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits, ``widening`` for every component, and ``fit`` of unit vectors."""
    bits = units.shape[1] * widening
    turned = units @ rotation(units.shape[1], bits)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(bits)


def estimates(
    codes: np.ndarray, fit: np.ndarray, units: np.ndarray, widening: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of every unit vector (rows) with every coded one, and each coded vector's error bound."""
    dim = units.shape[1]
    bits = dim * widening
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    signs /= (fit[:, None] * np.sqrt(bits)).astype(np.float32)
    found = (units @ rotation(dim, bits)).astype(np.float32) @ signs.T
    bound = CONFIDENCE * np.sqrt(np.maximum(1 - fit**2, 0) / (fit**2 * max(bits - 1, 1))) + 1e-5
    return found, bound
