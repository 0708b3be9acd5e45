"""Repeatable train/test splits, hold-outs, folds and samples.

Every choice is read from other digits of one hash of the region, property type and month. A
row's side therefore depends on neither row order, partitioning nor other rows, a retried task
decides the same way, and versions of a month never straddle train and test.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthcast.schema import MONTH_KEY

SEED = 42
SAMPLE_PERCENT = 15

# Share of training rows and number of cross-validation folds at each level.
TRAIN_PERCENT = {"state": 85, "county": 80, "zip": 80, "neighborhood": 80}
N_FOLDS = {"state": 5, "county": 3, "zip": 3, "neighborhood": 3}

KEY_HASH = "key_hash"


def seeded_hash(columns: Sequence[str]) -> Column:
    """The first 32 bits of the MD5 of the seed and the columns, which any other tool can reproduce."""
    return F.expr(
        f"bigint(conv(left(md5(concat_ws('|', '{SEED}', {', '.join(columns)})), 8), 16, 10))"
    )


def key_hash(columns: Sequence[str] = MONTH_KEY) -> Column:
    """The hash of the month's key, which the other functions here expect in the column ``KEY_HASH``.

    A table whose ``columns`` lack that key is split row by row, on all its values.
    """
    return seeded_hash(MONTH_KEY if set(MONTH_KEY) <= set(columns) else columns)


def is_train(percent: int) -> Column:
    """True for about ``percent`` of the months."""
    return F.expr(f"{KEY_HASH} % 100") < percent


def in_sample(percent: int) -> Column:
    """True for about ``percent`` of the months; smaller samples lie within larger ones."""
    return F.expr(f"{KEY_HASH} div 7500 % 100") < percent


@dataclass(frozen=True)
class ValidationScheme:
    """A division of the training rows into parts, some of which are held out in turn."""

    divisor: int
    n_parts: int
    held_out: tuple[int, ...]

    def part(self) -> Column:
        """The part that a row belongs to, from 0."""
        return F.expr(f"int({KEY_HASH} div {self.divisor} % {self.n_parts})")


HOLDOUT = ValidationScheme(divisor=100, n_parts=5, held_out=(0,))


def cross_validation(level: str) -> ValidationScheme:
    """The level's k-fold division, in which every fold is held out once."""
    return ValidationScheme(
        divisor=500, n_parts=N_FOLDS[level], held_out=tuple(range(N_FOLDS[level]))
    )
