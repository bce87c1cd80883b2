"""Encodes a very long text in overlapping chunks and splices their token ids together.

A tokenizer splits a text into pre-tokens from left to right and encodes each one independently. The
end of a chunk can therefore affect only its last few pre-tokens, and the start only those up to the
first boundary shared with the full text. A pre-token boundary is thus stable if both chunks contain
it, far enough from their edges, and produce the same ids after it. If an overlap has no stable
boundary, for example inside a very long word, it is doubled until it has one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillroll.llm.vocabularies import AnyTokenizer

# A chunk edge can split a contraction, combining sequence or run of spaces; none affects more.
_UNSAFE_PRE_TOKENS = 3


@dataclass(frozen=True)
class Chunking:
    """The number of new characters per chunk and the initial overlap with the previous chunk."""

    chunk_chars: int = 32_768
    overlap_chars: int = 256

    def __post_init__(self):
        if not 0 < self.overlap_chars < self.chunk_chars:
            raise ValueError("the overlap must be positive and shorter than a chunk")


@dataclass(frozen=True)
class EncodedChunk:
    """The token ids between two splice points, and how often the trailing overlap was doubled."""

    ids: np.ndarray
    widenings: int


class ChunkedEncoder:
    """Encodes a text of any length by passing it to the tokenizer one chunk at a time."""

    def __init__(self, tokenizer: AnyTokenizer, chunking: Chunking):
        self._tokenizer = tokenizer
        self._chunking = chunking
        # A chunk edge may also split a special token, which is then encoded as ordinary text.
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._margin = max((len(token.content) for token in added_tokens), default=0)

    def parts(self, text: str) -> Iterator[EncodedChunk]:
        """Yield the text's token ids in order, one chunk at a time."""
        chunk_size = self._chunking.chunk_chars
        initial_overlap = self._chunking.overlap_chars
        left = _Chunk(self._tokenizer, text, 0, chunk_size)
        consumed = 0
        widenings = 0
        while left.end < len(text):
            overlap = initial_overlap << widenings
            right = _Chunk(
                self._tokenizer, text, left.end - overlap, left.end + chunk_size
            )
            if splice := self._splice(left, consumed, right):
                yield EncodedChunk(left.ids[consumed : splice[0]], widenings)
                left, consumed, widenings = right, splice[1], 0
            else:
                left = _Chunk(self._tokenizer, text, left.start, left.end + overlap)
                widenings += 1
        yield EncodedChunk(left.ids[consumed:], widenings)

    def _splice(
        self, left: "_Chunk", consumed: int, right: "_Chunk"
    ) -> tuple[int, int] | None:
        """Find each chunk's token index of a stable boundary at or after the previous splice."""
        low = right.start + self._margin
        high = left.end - self._margin
        left_slices = dict(left.pre_tokens(low, high)[:-_UNSAFE_PRE_TOKENS])
        for offset, right_slice in right.pre_tokens(low, high)[_UNSAFE_PRE_TOKENS:]:
            left_slice = left_slices.get(offset)
            if (
                left_slice
                and left_slice.start >= consumed
                and np.array_equal(left.ids[left_slice], right.ids[right_slice])
            ):
                return left_slice.start, right_slice.start
        return None


class _Chunk:
    """The encoding of a character range of a text."""

    def __init__(self, tokenizer: AnyTokenizer, text: str, start: int, end: int):
        self.start, self.end = start, min(end, len(text))
        self._encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        self.ids = np.array(self._encoding.ids, "<u4")

    def pre_tokens(self, low: int, high: int) -> list[tuple[int, slice]]:
        """Return (offset, token slice) for pre-tokens starting on a character boundary in range."""
        word_ids = np.array(self._encoding.word_ids)
        spans = self._encoding.offsets
        word_starts = (np.flatnonzero(word_ids[1:] != word_ids[:-1]) + 1).tolist()
        low, high = low - self.start, high - self.start
        return [
            (self.start + spans[first][0], slice(first, end))
            for first, end in zip(word_starts, [*word_starts[1:], len(word_ids)])
            if low <= spans[first][0] < high
            and spans[first - 1][0] < spans[first - 1][1] <= spans[first][0]
        ]
