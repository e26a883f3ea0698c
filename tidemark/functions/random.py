"""Repeatable pseudo-random numbers from row identity.

``rand()`` depends on partitioning and task order, so a partition recomputed
after an executor loss can draw different values. Hashing the row's identity
gives the same draw on every attempt.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform_weight(seed: int, *identity: str | Column) -> Column:
    """A double uniform on [0, 1), fixed by ``seed`` and the identity columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in identity])
    return (h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53)))
