"""Keyed permutations of any integer range, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

ROUNDS = 10

T = TypeVar("T")


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed family of permutations, or their inverses. Each tweak and domain size selects an independent one."""

    key: bytes
    inverse: bool = False

    def number(
        self,
        value: int,
        domain_size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute `value` within the integers below `domain_size` that satisfy `is_valid`. It must be one of them."""
        half_bits = max(4, ((domain_size - 1).bit_length() + 1) // 2)
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}|{domain_size:x}|".encode()
        )
        mask = (1 << half_bits) - 1
        half_bytes = (half_bits + 7) // 8

        def round_function(round_number: int, half_block: int) -> int:
            state = keyed_hash.copy()
            state.update(bytes([round_number]) + half_block.to_bytes(half_bytes, "big"))
            return int.from_bytes(state.digest(half_bytes), "big") & mask

        while True:
            left, right = value >> half_bits, value & mask
            for round_number in (
                reversed(range(ROUNDS)) if self.inverse else range(ROUNDS)
            ):
                left, right = right, left ^ round_function(round_number, right)
            value = right << half_bits | left
            if value < domain_size and is_valid(value):
                return value

    def choices(
        self, values: Sequence[T], alphabets: Sequence[Sequence[T]], tweak: str
    ) -> list[T]:
        """Permute `values` as a mixed-radix number, where the element at position `i` comes from `alphabets[i]`."""
        number = 0
        for value, alphabet in zip(values, alphabets):
            number = number * len(alphabet) + alphabet.index(value)
        number = self.number(number, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            number, digit = divmod(number, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]
