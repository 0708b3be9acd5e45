"""A keyed permutation of mixed-radix digit arrays, as a column expression."""

import hashlib
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthcast.llm.columns import let

N_PASSES = 10


class Feistel(NamedTuple):
    """An alternating Feistel network whose halves are the even and the odd positions.

    Each round adds a keyed hash of one half to the other, digit by digit and modulo that digit's base.
    Rounds are invertible by subtraction, so the network is a permutation of exactly the given domain.
    """

    key: str
    backwards: bool = False

    def for_domain(self, name: str) -> "Feistel":
        """Return an independent permutation for the named domain, using a key derived from this one."""
        return self._replace(
            key=hashlib.sha256(f"{name}|{self.key}".encode()).hexdigest()
        )

    def permute(self, digits: Column, bases: Column) -> Column:
        """Apply the permutation to an ``array<int>``. Each digit must be less than the base at its position."""
        sign = -1 if self.backwards else 1
        rounds = F.lit(list(range(N_PASSES))[::sign])

        def apply_rounds(radices: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                fixed_half = F.transform(
                    state,
                    lambda digit, i: F.when((i + round_idx) % 2 == 0, digit).otherwise(
                        -1
                    ),
                )
                message = F.concat_ws(
                    ",",
                    F.lit(self.key),
                    round_idx.cast("string"),
                    fixed_half.cast("array<string>"),
                )

                def shift_digits(digest: Column) -> Column:
                    def shift_digit(digit: Column, i: Column) -> Column:
                        offset = F.pmod(F.xxhash64(digest, i), radices[i]).cast(
                            "int"
                        ) * ((i + round_idx) % 2)
                        return F.pmod(digit + sign * offset, radices[i])

                    return F.transform(state, shift_digit)

                return let(F.sha2(message, 256), shift_digits)

            return F.aggregate(rounds, digits.cast("array<int>"), apply_round)

        return let(bases, apply_rounds)
