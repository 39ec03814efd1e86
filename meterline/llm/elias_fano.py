"""Elias-Fano coding: a sorted list of numbers in about two bits each plus
the bits by which their average gap exceeds one, with direct access."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

#: Every so many numbers, the position of the number's bit is kept.
SAMPLE_EVERY = 256
_HEAD = struct.Struct("<qqqqq")


@dataclass
class SortedNumbers:
    """Non-negative numbers in ascending order, repeats allowed.

    The low ``low_bits`` of each number are stored as they are. Number
    ``i`` with high part ``h`` sets bit ``h + i`` of ``high``.
    """

    size: int
    low_bits: int
    high: np.ndarray
    low: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, numbers: np.ndarray) -> SortedNumbers:
        numbers = np.asarray(numbers, dtype=np.int64)
        size = len(numbers)
        if not size:
            empty = np.zeros(0, np.uint8)
            return cls(0, 0, empty, empty, np.zeros(0, "<i8"))
        if numbers[0] < 0 or (np.diff(numbers) < 0).any():
            raise ValueError("numbers must be non-negative and ascending")
        low_bits = max(0, int(numbers[-1] // size).bit_length() - 1)
        places = (numbers >> low_bits) + np.arange(size)
        bits = np.zeros(int(places[-1]) + 1, np.uint8)
        bits[places] = 1
        lows = (numbers[:, None] >> np.arange(low_bits)) & 1
        return cls(
            size, low_bits, np.packbits(bits, bitorder="little"),
            np.packbits(lows.astype(np.uint8).ravel(), bitorder="little"), places[::SAMPLE_EVERY].astype("<i8"),
        )

    def _join(self, high: np.ndarray, first: int) -> np.ndarray:
        """The numbers from ``first`` on that have these high parts."""
        start, end = first * self.low_bits, (first + len(high)) * self.low_bits
        bits = np.unpackbits(self.low[start // 8 : -(-end // 8)], bitorder="little")[start % 8 :][: end - start]
        lows = bits.reshape(len(high), self.low_bits).astype(np.int64) << np.arange(self.low_bits)
        return (high << self.low_bits) + lows.sum(axis=1)

    def part(self, first: int, last: int) -> np.ndarray:
        """The numbers from ``first`` to before ``last``, from the bits between
        the samples around them."""
        if not 0 <= first <= last <= self.size:
            raise IndexError((first, last))
        if first == last:
            return np.zeros(0, np.int64)
        before, after = first // SAMPLE_EVERY, (last - 1) // SAMPLE_EVERY + 1
        start = int(self.samples[before])
        end = int(self.samples[after]) if after < len(self.samples) else 8 * len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[start // 8 : -(-end // 8)], bitorder="little")[start % 8 :])
        places = start + ones[first - before * SAMPLE_EVERY : last - before * SAMPLE_EVERY]
        return self._join(places - np.arange(first, last), first)

    def select(self, i: int) -> int:
        """Number ``i``."""
        return int(self.part(i, i + 1)[0])

    def decode(self) -> np.ndarray:
        """All numbers."""
        return self.part(0, self.size)

    def to_bytes(self) -> bytes:
        head = _HEAD.pack(self.size, self.low_bits, len(self.high), len(self.low), len(self.samples))
        return head + self.high.tobytes() + self.low.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, at: int = 0) -> tuple[SortedNumbers, int]:
        """The numbers stored at a position, and the position after them."""
        size, low_bits, n_high, n_low, n_samples = _HEAD.unpack_from(data, at)
        at += _HEAD.size
        high = np.frombuffer(data, np.uint8, n_high, at)
        low = np.frombuffer(data, np.uint8, n_low, at + n_high)
        samples = np.frombuffer(data, "<i8", n_samples, at + n_high + n_low)
        return cls(size, low_bits, high, low, samples), at + n_high + n_low + 8 * n_samples
