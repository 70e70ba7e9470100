"""Seeded fold and split assignment that is deterministic across runs and partitionings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.functions.hashing import HASH_RANGE, key_hash
from cohortcast.operators.numbering import ROW_NUMBER, with_row_numbers

MIN_FOLDS = 3
# ID of the split that trains on all rows. Other splits are identified by their held-out fold.
ALL_ROWS = -1
TRAINING, TESTING = "training", "testing"
HOLDOUT_WEIGHTS = {TRAINING: 0.8, TESTING: 0.2}


@dataclass(frozen=True)
class Folds:
    """Assigns rows to ``count`` cross-validation folds."""

    count: int = 10
    seed: int = 10

    def __post_init__(self) -> None:
        if self.count < 1:
            raise InputError(f"cannot deal rows into {self.count} folds")

    def of(self, key: str) -> Column:
        """Hash a row's key to its fold. Avoids a shuffle, but fold sizes are only roughly equal."""
        return (key_hash(key, self.seed) % self.count).cast("int")

    def balanced(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``fold``, assigned round-robin in hash order so that sizes differ by at most one."""
        numbered_df = with_row_numbers(df, key_hash(key, self.seed), key)
        fold = ((F.col(ROW_NUMBER) - 1) % self.count).cast("int")
        return numbered_df.withColumn("fold", fold).drop(ROW_NUMBER)


TEN_FOLDS = Folds()


def assign_split(
    key: str, weights: Mapping[str, float] = HOLDOUT_WEIGHTS, seed: int = 0
) -> Column:
    """Return each row's split name, chosen with probability proportional to ``weights``."""
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise InputError("split weights must not be negative, and one must be above 0")
    scaled_hash = key_hash(key, seed) / HASH_RANGE
    *cumulative_weights, _ = accumulate(weights.values())
    bounds = [weight / total_weight for weight in cumulative_weights] + [1.0]
    return F.coalesce(
        *(F.when(scaled_hash < bound, name) for name, bound in zip(weights, bounds))
    )
