"""Reproducible train/test splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def test_bucket(key: Column, seed: int = 42, test_share: float = 0.1) -> Column:
    """True for rows whose key hashes into the test share.

    A seeded 64-bit hash of the key decides, so the label of a row depends
    only on its key and the seed: not on partitioning, row order or the
    other rows, unlike `randomSplit`.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_BUCKETS))
    return h < F.lit(int(round(test_share * _BUCKETS)))


def split_label(key: Column, seed: int = 42, test_share: float = 0.1) -> Column:
    return F.when(test_bucket(key, seed, test_share), F.lit("test")).otherwise(F.lit("train"))
