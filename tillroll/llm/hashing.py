"""Vectorized word splitting and hashing of words and byte windows for batches of texts."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.batches import flatten_bytes, sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBuffer:
    """UTF-8 texts in one buffer, each newline-terminated so that no word spans two texts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        return cls(*flatten_bytes(terminated))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of words delimited by ASCII whitespace."""
        return runs((self.data != ord(" ")) & ~in_range(self.data, "\t", "\r"))

    def firsts(self, positions: np.ndarray) -> np.ndarray:
        """Return the offsets that group sorted byte positions by text."""
        return np.searchsorted(positions, self.offsets)


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of bytes in an inclusive character range. Code points must be below 256."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def group_indices(offsets: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the offsets of contiguous groups."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_group(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the offsets of contiguous groups."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def random_constants(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit values that are reproducible across machines."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * _GOLDEN_GAMMA
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def span_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each span of an array. Different seeds give independent hashes."""
    sizes = (ends - starts) * values.itemsize
    limb_counts = np.maximum(1, (sizes + 7) >> 3)
    offsets = sizes_to_offsets(limb_counts)
    byte_offsets = positions_in_group(offsets) << 3
    limbs = uint64_windows(values.view(np.uint8))[
        np.repeat(starts * values.itemsize, limb_counts) + byte_offsets
    ]
    limbs[offsets[1:] - 1] &= _LOW_BYTE_MASKS[sizes - (limb_counts - 1) * 8]
    limbs += byte_offsets.view(np.uint64) * _GOLDEN_GAMMA + random_constants(1, seed)
    return mix64(np.add.reduceat(mix64(limbs), offsets[:-1]) + sizes.astype(np.uint64))


def pattern_hashes(
    token_hashes: np.ndarray, relative_offsets: Iterable[int]
) -> np.ndarray:
    """For each position, combine the token hashes at the given relative offsets into one hash."""
    relative_offsets = list(relative_offsets)
    padded = np.concatenate([token_hashes, np.zeros(max(relative_offsets), np.uint64)])
    weights = random_constants(max(relative_offsets) + 1, seed=1) | 1
    weighted_sum = np.zeros(len(token_hashes), np.uint64)
    for offset in relative_offsets:
        weighted_sum += padded[offset : offset + len(token_hashes)] * weights[offset]
    return mix64(weighted_sum)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left * _FIRST_MULTIPLIER
        combined ^= combined >> 29
        combined += right
        return combined

    initial_width = min(8, width)
    windows = uint64_windows(data)[:-initial_width] & _LOW_BYTE_MASKS[initial_width]
    return mix64(combine_sliding_windows(windows, width, combine_hashes, initial_width))


def combine_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    current_width: int = 1,
) -> np.ndarray:
    """Extend sliding-window aggregates from ``current_width`` to ``width`` by repeated doubling.

    The two windows passed to ``combine`` may overlap.
    """
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
