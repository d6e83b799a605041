"""A keyed permutation of any finite range: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence

_ROUNDS = 10


class FeistelPermutation:
    """A family of permutations derived from a secret key, one per size and tweak. ``backwards`` inverts them."""

    def __init__(self, key: str | bytes, backwards: bool = False) -> None:
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(
            key.encode() if isinstance(key, str) else key
        ).digest()
        self._backwards = backwards

    def of_number(self, number: int, size: int, tweak: str) -> int:
        """Permute a number within ``range(size)``. Different tweaks give independent permutations."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.shake_256(self._key + f"{tweak}:{size:x}:".encode())

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(f"{round_index}:{half:x}".encode())
            return int.from_bytes(state.digest(modulus.bit_length() // 8 + 16), "big")

        left, right = divmod(number, modulus)
        while True:
            for round_index in range(_ROUNDS):
                if self._backwards:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            if left * modulus + right < size:
                return left * modulus + right

    def of_fields(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute several values jointly as one mixed-radix number, so that each stays in its own domain."""
        number = 0
        for value, domain in zip(values, domains, strict=True):
            number = number * len(domain) + domain.index(value)
        number = self.of_number(number, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            number, index = divmod(number, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]
