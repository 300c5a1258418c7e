"""A keyed permutation of mixed-radix digit arrays, implemented as a Spark expression.

Uses a Feistel network with digit-wise addition (Bellare, Rogaway and Spies, 2010). The two halves
are the digits at even and odd positions, and the round function is keyed SHA-256.
"""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import let

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation determined by the secret, tweak and radices. Set `inverse` to decrypt."""

    secret: str = field(repr=False)
    tweak: str
    inverse: bool = False

    def __call__(self, digits: Column, radices: Column) -> Column:
        """Permute an array of digits. Each digit must be less than the radix at its position."""
        key = F.lit(hashlib.sha256(f"{self.tweak}:{self.secret}".encode()).hexdigest())
        sign = -1 if self.inverse else 1

        def apply_round(state: Column, round_index: Column) -> Column:
            def shift_digit(seed: Column, digit: Column, i: Column) -> Column:
                shift = F.conv(
                    F.left(F.sha2(F.concat(seed, i), 256), F.lit(12)), 16, 10
                )
                shifted = F.pmod(digit + sign * shift.cast("bigint"), radices[i]).cast(
                    "int"
                )
                return F.when((i + round_index) % 2 == 0, shifted).otherwise(digit)

            other_half = F.filter(state, lambda _, i: (i + round_index) % 2 == 1)
            message = F.concat_ws(
                ":", key, round_index, F.size(state), other_half.cast("array<string>")
            )
            return let(
                F.sha2(message, 256),
                lambda seed: F.transform(
                    state, lambda digit, i: shift_digit(seed, digit, i)
                ),
            )

        return F.aggregate(
            F.lit(list(range(ROUNDS))[::sign]), digits.cast("array<int>"), apply_round
        )
