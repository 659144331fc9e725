"""Keyed permutations over ranges of any size, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with arbitrary finite domains", 2002.
"""

import hashlib
import math
from collections.abc import Sequence

_NUM_ROUNDS = 10


class FeistelCipher:
    """Format-preserving cipher over integer ranges. Set `backwards` to decrypt values encrypted with the same key."""

    def __init__(self, key: bytes, backwards: bool = False) -> None:
        if not key:
            raise ValueError("The key must not be empty.")
        self._key = hashlib.sha256(key).digest()
        self._step = -1 if backwards else 1

    def number(self, value: int, size: int, domain: str) -> int:
        """Map `value` to its substitute in `range(size)`. Each `domain` uses a separate permutation.

        The substitute is the next value in the keyed ordering of the range, so no value maps to itself if `size` > 1.
        """
        domain_key = self._key + f"{domain}:{size:x}:".encode()
        position = _permute(value, size, domain_key, range(_NUM_ROUNDS))
        return _permute(
            (position + self._step) % size, size, domain_key, range(_NUM_ROUNDS)[::-1]
        )

    def choices(
        self, values: Sequence, alphabets: Sequence[Sequence], domain: str
    ) -> list:
        """Replace each value with one from its alphabet by permuting `values` as a single mixed-radix number."""
        encoded = 0
        for value, alphabet in zip(values, alphabets, strict=True):
            encoded = encoded * len(alphabet) + alphabet.index(value)
        encoded = self.number(encoded, math.prod(map(len, alphabets)), domain)
        substitutes = []
        for alphabet in reversed(alphabets):
            encoded, index = divmod(encoded, len(alphabet))
            substitutes.append(alphabet[index])
        return substitutes[::-1]


def _permute(value: int, size: int, key: bytes, rounds: range) -> int:
    """Apply the Feistel network until the value is in range (cycle walking). Reversing `rounds` gives the inverse."""
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    half_bytes = (half_bits + 7) // 8
    while True:
        left, right = value >> half_bits, value & mask
        for round_index in rounds:
            digest = hashlib.shake_256(
                key + bytes([round_index]) + right.to_bytes(half_bytes)
            ).digest(half_bytes)
            left, right = right, left ^ (int.from_bytes(digest) & mask)
        value = right << half_bits | left
        if value < size:
            return value
