"""Keyed permutations of arbitrary finite domains, for format-preserving pseudonymization.

Uses a Feistel network whose two halves just cover the domain, with cycle walking for out-of-range
values. See Black and Rogaway, "Ciphers with arbitrary finite domains" (2002).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

_PASSES = 10


class Permutation:
    """A permutation that avoids fixed points by shifting ``steps`` positions in a keyed order."""

    def __init__(self, secret: str, steps: int = 1) -> None:
        if not secret:
            raise ValueError("pseudonyms need a secret")
        self._key = hashlib.sha256(secret.encode()).digest()
        self._steps = steps

    def of_number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute a value in ``[0, domain_size)``. Each size and tweak has its own permutation."""
        seed = self._key + f"{tweak}/{domain_size:x}/".encode()
        position = _cycle_walk(value, domain_size, seed, +1)
        return _cycle_walk(
            (position + self._steps) % domain_size, domain_size, seed, -1
        )

    def of_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute symbols as one mixed-radix number, keeping each within its own alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.of_number(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]


def _cycle_walk(value: int, domain_size: int, seed: bytes, direction: int) -> int:
    """Apply the Feistel network (+1) or its inverse (-1) until the result is within the domain."""
    modulus = math.isqrt(domain_size - 1) + 1
    digest_size = modulus.bit_length() // 8 + 16
    while True:
        halves = list(divmod(value, modulus))
        for round_index in range(_PASSES)[::direction]:
            half_index = round_index % 2
            digest = hashlib.shake_256(
                seed + b"%d/%x" % (round_index, halves[1 - half_index])
            ).digest(digest_size)
            halves[half_index] = (
                halves[half_index] + direction * int.from_bytes(digest)
            ) % modulus
        value = halves[0] * modulus + halves[1]
        if value < domain_size:
            return value
