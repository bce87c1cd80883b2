"""Sorts the suffixes of repetitive texts using prefix-free parsing.

The method follows Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A short
window whose rolling hash is a multiple of a modulus is a trigger, and a phrase runs from one
trigger to the end of the next. The distinct phrases are the dictionary, and their sequence is the
parse. No phrase suffix that is longer than a trigger is a proper prefix of another. Text suffixes
are therefore sorted first by their phrase suffix, using the dictionary's suffix array, and then by
the following phrases, using the parse's suffix array. Repeated text is sorted only once.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.batches import to_binary_array, flatten_bytes, sizes_to_offsets
from tillroll.llm.hashing import (
    uint64_windows,
    group_indices,
    positions_in_group,
    rolling_hashes,
)

_TRIGGER_BYTES = 6
_TRIGGER_MODULUS = 32
_COMPARED_BYTES = 1 << 20

# Window labels: occurs once; repeats, but not in a lower-ranked text; also in a lower-ranked text.
UNIQUE, FIRST, LATER = range(3)


def mark_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray, width: int
) -> np.ndarray:
    """Label each position by whether the next ``width`` bytes of its text occur elsewhere.

    ``ranks`` holds one rank per text; earlier texts have lower ranks.
    """
    labels = np.full(len(data), UNIQUE, np.int8)
    starts = np.flatnonzero(_suffix_lengths(offsets) >= width)
    if not len(starts):
        return labels
    # Suffixes that share a prefix are adjacent in sorted order.
    order = sorted_suffixes(data, offsets, starts)
    windows = sliding_window_view(data, width).view(f"S{width}")[:, 0]
    window_tails = (
        uint64_windows(data)[order + width - 8] if width >= 8 else data[order]
    )
    candidates = np.flatnonzero(window_tails[:-1] == window_tails[1:])
    is_run_start = np.ones(len(order), bool)
    for batch in np.array_split(
        candidates, 1 + len(candidates) * width // _COMPARED_BYTES
    ):
        is_run_start[batch + 1] = windows[order[batch]] != windows[order[batch + 1]]
    run_starts = np.flatnonzero(is_run_start)
    run_sizes = np.diff(run_starts, append=len(order))
    labels[order] = np.repeat(np.where(run_sizes > 1, FIRST, UNIQUE), run_sizes)
    text_ranks = np.repeat(ranks, np.diff(offsets))[order]
    labels[
        order[
            text_ranks
            > np.repeat(np.minimum.reduceat(text_ranks, run_starts), run_sizes)
        ]
    ] = LATER
    return labels


def sorted_suffixes(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Sort the ascending positions in ``starts`` by suffix; a suffix stops at its text's end."""
    phrase_starts, phrase_ends = _phrase_boundaries(data, offsets)
    phrase_offsets = sizes_to_offsets(phrase_ends - phrase_starts)
    phrases = to_binary_array(
        data[
            phrase_starts[group_indices(phrase_offsets)]
            + positions_in_group(phrase_offsets)
        ],
        phrase_offsets,
    )
    encoded = phrases.dictionary_encode()
    dictionary, dictionary_offsets = flatten_bytes(encoded.dictionary)
    entry_starts = dictionary_offsets[encoded.indices.to_numpy()]

    dictionary_ranks = suffix_ranks(dictionary, dictionary_offsets)
    parse_offsets = np.searchsorted(phrase_starts, offsets)
    parse_ranks = suffix_ranks(dictionary_ranks[entry_starts], parse_offsets)
    next_ranks = np.where(
        _suffix_lengths(parse_offsets) > 1, np.roll(parse_ranks, -1) + 1, 0
    )

    phrase_indices = np.searchsorted(phrase_starts, starts, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        entry_starts[phrase_indices] + starts - phrase_starts[phrase_indices]
    ]
    return starts[
        np.argsort(
            phrase_suffix_ranks * (len(next_ranks) + 1) + next_ranks[phrase_indices]
        )
    ]


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rank the strings' suffixes by prefix doubling; a rank is the number of smaller suffixes."""
    size = len(symbols)
    remaining = _suffix_lengths(offsets)
    # Pack as many symbols as fit into the initial sort keys, padding with 0 past a string's end.
    bits = (int(symbols.max(initial=0)) + 1).bit_length()
    depth, keys = 63 // bits, np.zeros(size, np.int64)
    padded = np.r_[symbols.astype(np.int64) + 1, np.zeros(depth, np.int64)]
    for step in range(depth):
        keys = keys << bits | padded[step : step + size] * (remaining > step)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        prev_ranks = ranks[tied]
        ranks[tied] = prev_ranks + _run_starts(keys) - _run_starts(prev_ranks)
        equals_prev = np.r_[False, keys[1:] == keys[:-1], False]
        tied = tied[(equals_prev[:-1] | equals_prev[1:]) & (remaining[tied] >= depth)]
        next_ranks = (ranks.take(tied + depth, mode="clip") + 1) * (
            remaining[tied] > depth
        )
        keys = ranks[tied] * (size + 1) + next_ranks
        depth = depth * 2
    return ranks


def _phrase_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the phrases. Text boundaries also delimit phrases."""
    remaining = _suffix_lengths(offsets)
    triggers = np.flatnonzero(
        rolling_hashes(data, _TRIGGER_BYTES) % _TRIGGER_MODULUS == 0
    )
    triggers = triggers[remaining[triggers] >= _TRIGGER_BYTES]
    starts = np.union1d(triggers, offsets[offsets < len(data)])
    next_trigger_ends = np.r_[starts[1:], len(data)] + _TRIGGER_BYTES
    return starts, np.minimum(next_trigger_ends, starts + remaining[starts])


def _suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the length of the suffix at each position."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    is_first = np.r_[True, values[1:] != values[:-1]]
    return np.maximum.accumulate(np.arange(len(values)) * is_first)
