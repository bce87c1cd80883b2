"""Shingling, MinHash signatures, and similarity checks within a bounded tile of documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa

from tillroll.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    record,
    matrix_to_list_array,
)
from tillroll.llm.hashing import (
    TextBuffer,
    random_constants,
    in_range,
    mix64,
    pattern_hashes,
    span_hashes,
)

# Maximum probability that the signature check rejects a pair at the similarity threshold.
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-9


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over word shingles, with a Jaccard similarity threshold of ``percent``.

    A pair with similarity s shares no bucket with probability ``(1 - s ** rows) ** bands``. With
    the defaults, that is 3 in a million at 0.8, and 7 in a billion at 0.85.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError("percent must be from 1 to 100, and the sizes positive")

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_shingles``, 128-bit ``set_hash`` and per-band LSH ``buckets``."""
        shingles, offsets = self._shingle_sets(texts)
        min_hashes = self._signatures(shingles, offsets).ravel()
        starts = np.arange(0, len(min_hashes), self.rows)
        buckets = span_hashes(min_hashes, starts, starts + self.rows).reshape(
            -1, self.bands
        )
        buckets += random_constants(self.bands, seed=4)
        prefix_sums = [
            sizes_to_offsets(hashes.view(np.int64))[offsets]
            for hashes in (shingles, mix64(shingles))
        ]
        return record(
            n_shingles=np.diff(offsets),
            set_hash=to_binary_array(
                np.diff(prefix_sums).T.ravel(), 2 * np.arange(len(offsets))
            ),
            buckets=matrix_to_list_array(buckets.view(np.int64)),
        )

    def full_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``signature`` and the 64-bit hashes of all its ``shingles``."""
        shingles, offsets = self._shingle_sets(texts)
        min_hashes = self._signatures(shingles, offsets)
        signatures = to_binary_array(
            min_hashes.ravel(), np.arange(len(offsets)) * min_hashes.shape[1]
        )
        return record(
            signature=signatures,
            shingles=to_list_array(shingles.view(np.int64), offsets),
        )

    def least_agreement(self) -> int:
        """Return how many signature values must match before two sets are compared exactly."""
        n_hashes = self.bands * self.rows
        threshold = self.percent / 100
        if threshold == 1:
            return n_hashes

        def binomial_pmf(k: int) -> float:
            log_comb = lgamma(n_hashes + 1) - lgamma(k + 1) - lgamma(n_hashes - k + 1)
            return exp(
                log_comb + k * log(threshold) + (n_hashes - k) * log(1 - threshold)
            )

        return sum(
            cdf < _SIGNATURE_FALSE_NEGATIVE_RATE
            for cdf in accumulate(map(binomial_pmf, range(n_hashes)))
        )

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
        buffer = TextBuffer.of(texts)
        starts, ends = buffer.words()
        lowercased = buffer.data | in_range(buffer.data, "A", "Z").view(np.uint8) << 5
        word_hashes = span_hashes(lowercased, starts, ends)
        window_hashes = pattern_hashes(word_hashes, range(self.shingle_words))
        sets = []
        for start, end in pairwise(buffer.firsts(starts).tolist()):
            if end - start >= self.shingle_words:
                hashes = np.sort(window_hashes[start : end - self.shingle_words + 1])
                sets.append(
                    np.append(hashes[:-1][hashes[:-1] != hashes[1:]], hashes[-1])
                )
            else:
                sets.append(
                    pattern_hashes(word_hashes[start:end], range(self.shingle_words))[
                        :1
                    ]
                )
        return np.concatenate(sets), sizes_to_offsets([len(hashes) for hashes in sets])

    def _signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature using multiply-add-shift universal hashing."""
        n_hashes = self.bands * self.rows
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        hashed = np.empty_like(shingles)
        min_hashes = np.empty((n_hashes, len(starts)), np.uint64)
        for row, multiplier, addend in zip(
            min_hashes,
            random_constants(n_hashes, seed=2) | 1,
            random_constants(n_hashes, seed=3),
        ):
            np.multiply(shingles, multiplier, out=hashed)
            hashed += addend
            np.minimum.reduceat(hashed, starts, out=row)
        signatures = np.zeros((len(non_empty), n_hashes), np.uint32)
        signatures[non_empty] = min_hashes.T >> 32
        return signatures


def spanning_links(
    tile: pa.RecordBatch, percent: int, min_matches: int
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between the ``component`` ids of similar rows in a tile.

    Rows that are already connected are not compared. Other pairs must pass the signature check,
    and are then verified by the exact Jaccard similarity of their shingle sets.
    """
    components = tile["component"].to_numpy().copy()
    signatures = (
        flatten_bytes(tile["signature"])[0].view(np.uint32).reshape(len(tile), -1)
    )
    sets = None
    for row in range(len(tile) - 1):
        candidates = row + 1 + np.flatnonzero(components[row + 1 :] != components[row])
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1) >= min_matches
        ]
        if len(candidates):
            sets = sets or _ShingleSets(tile["shingles"])
            matched = np.unique(
                components[candidates[sets.are_alike(row, candidates, percent)]]
            )
            yield from ((int(components[row]), other) for other in matched.tolist())
            components[np.isin(components, matched)] = components[row]


class _ShingleSets:
    """A tile's shingle sets, dictionary-encoded so that a membership test is one array lookup."""

    def __init__(self, shingles: pa.Array):
        dict_array = shingles.flatten().dictionary_encode()
        self._sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        self._sets = to_list_array(dict_array.indices, sizes_to_offsets(self._sizes))
        self._is_member = np.zeros(len(dict_array.dictionary), bool)

    def are_alike(self, row: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        row_shingles = self._sets[row].values.to_numpy()
        sizes = self._sizes[candidates]
        self._is_member[row_shingles] = True
        is_shared = self._is_member.take(
            self._sets.take(candidates).flatten().to_numpy()
        )
        self._is_member[row_shingles] = False
        n_shared = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * n_shared >= percent * (len(row_shingles) + sizes - n_shared)
