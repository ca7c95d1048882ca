"""Deterministic pseudo-random values hashed from row keys, so reruns and task retries give the same results."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_hash(*key_cols: str) -> Column:
    """Hash the key columns to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / 2.0**53


def random_vector(key_col: str, dim: int, scale: str = "1") -> Column:
    """Return a pseudo-random vector with elements in [-scale, scale]. `scale` may be a column name."""
    return F.expr(
        f"transform(sequence(1, {dim}), axis -> xxhash64({key_col}, axis) / {2.0**63}D * {scale})"
    )
