"""A Bloom filter of keys, built and probed by Spark tasks.

The filter is a bit array of ``m`` bits with ``k`` hash positions per key
(double hashing of a 64-bit mix of the key). A key that was added always
tests positive, so probing never reports a present key as absent; an absent
key tests positive with probability about ``fpp``.

Keys are dealt to buckets by hash. One task holds one bucket's filter, about
``1.44 * log2(1/fpp)`` bits per key, and nothing is merged on the driver or
broadcast, so more keys mean more buckets rather than larger filters.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a fast, well-spread 64-bit hash of 64-bit integers."""
    with np.errstate(over="ignore"):
        z = x + _GOLDEN
        z = (z ^ (z >> np.uint64(30))) * _MIX1
        z = (z ^ (z >> np.uint64(27))) * _MIX2
        return z ^ (z >> np.uint64(31))


def positions(keys: np.ndarray, m: int, k: int) -> np.ndarray:
    """Bit positions of ``keys`` (int64), shape ``(len(keys), k)``."""
    x = keys.astype(np.int64).view(np.uint64)
    h1 = _mix(x)
    h2 = _mix(x ^ _MIX1) | np.uint64(1)
    steps = np.arange(k, dtype=np.uint64)
    with np.errstate(over="ignore"):
        return (h1[:, None] + steps[None, :] * h2[:, None]) % np.uint64(m)


def sizing(n: int, fpp: float) -> tuple[int, int]:
    """Bits ``m`` (a multiple of 64) and hash count ``k`` for ``n`` keys at false-positive rate ``fpp``."""
    n = max(n, 1)
    m = int(math.ceil(-n * math.log(fpp) / (math.log(2) ** 2)))
    m = max(64, (m + 63) // 64 * 64)
    k = max(1, int(round(m / n * math.log(2))))
    return m, k


def build_filter(keys: np.ndarray, m: int, k: int) -> np.ndarray:
    """The filter of ``keys`` as ``m // 64`` words."""
    bits = np.zeros(m, dtype=bool)
    bits[positions(keys, m, k).ravel().astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


def might_contain(words: np.ndarray, keys: np.ndarray, m: int, k: int) -> np.ndarray:
    """True where the key may be in the filter, False where it surely is not."""
    at = positions(keys, m, k)
    return ((words[(at // np.uint64(64)).astype(np.int64)] >> (at % np.uint64(64))) & np.uint64(1)).all(axis=1)


def surely_absent(keys: DataFrame, held: DataFrame, key: str, fpp: float, buckets: int) -> DataFrame:
    """The ``key`` values of ``keys`` that are surely not in ``held``; about ``fpp`` of the absent ones are lost.

    Both tables hold distinct non-NULL keys. They meet by hash bucket, and each
    bucket's filter is built and probed in one task.
    """

    def probe(asked: pd.DataFrame, present: pd.DataFrame) -> pd.DataFrame:
        m, k = sizing(len(present), fpp)
        words = build_filter(present[key].to_numpy(np.int64), m, k)
        return asked.loc[~might_contain(words, asked[key].to_numpy(np.int64), m, k), [key]]

    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).alias("_bucket")
    return (
        keys.select(key, bucket)
        .groupBy("_bucket")
        .cogroup(held.select(key, bucket).groupBy("_bucket"))
        .applyInPandas(probe, f"{key} long")
    )
