"""Deterministic pseudo-random values that depend only on a seed and the row's key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.functions.values import quoted

HASH_RANGE = 2**32


def key_hash(key: str, seed: int) -> Column:
    """Return the first eight hex digits of the MD5 of ``"<seed>:<key>"`` as an integer below 2^32.

    Unlike ``rand``, the result is stable across repartitioning, task retries and other engines.
    """
    digest = f"md5('{seed:d}:' || string({quoted(key)}))"
    return F.expr(f"bigint(conv(substring({digest}, 1, 8), 16, 10))")
