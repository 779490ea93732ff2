"""Embedding validity rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Length of a usable embedding.
EMBEDDING_DIM = 1024


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_zero_vector(c: Column | str) -> Column:
    """True when every value is 0."""
    return F.forall(_col(c), lambda x: x == 0)


def is_usable_vector(c: Column | str, dim: int = EMBEDDING_DIM) -> Column:
    """Non-NULL, exactly ``dim`` values long, and not all zeros."""
    v = _col(c)
    return v.isNotNull() & (F.size(v) == dim) & ~is_zero_vector(v)
