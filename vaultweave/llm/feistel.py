"""Keyed permutations of ``range(size)`` using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

from hashlib import shake_256

_ROUNDS = 10


class FeistelPermutation:
    """A permutation determined by ``key`` and ``tweak``. Different tweaks or sizes give unrelated permutations."""

    def __init__(self, key: bytes, tweak: str, size: int) -> None:
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._half_bytes = (self._half_bits + 7) // 8
        self._keyed = shake_256(f"{key.hex()}/{tweak}/{size:x}/".encode())

    def step(self, value: int, steps: int) -> int:
        """Advance ``value`` along a keyed cycle of all values, so one step has no fixed points when ``size > 1``."""
        position = self._walk(value, range(_ROUNDS))
        return self._walk((position + steps) % self._size, range(_ROUNDS)[::-1])

    def _walk(self, value: int, rounds: range) -> int:
        """Apply the network until the value is back in range (cycle walking). Reversing ``rounds`` inverts it."""
        mask = (1 << self._half_bits) - 1
        while True:
            left = value >> self._half_bits
            right = value & mask
            for round_index in rounds:
                state = self._keyed.copy()
                state.update(bytes([round_index]) + right.to_bytes(self._half_bytes))
                left, right = right, left ^ (
                    int.from_bytes(state.digest(self._half_bytes)) & mask
                )
            value = right << self._half_bits | left
            if value < self._size:
                return value
