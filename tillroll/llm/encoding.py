"""Encodes texts into the exact token ids defined by a tokenizer file, using bounded memory."""

import json
import os
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillroll.llm.batches import flatten_bytes
from tillroll.llm.splicing import Chunking, ChunkedEncoder
from tillroll.llm.vocabularies import AnyTokenizer, load_tokenizer

# Larger slices contain fewer distinct words per byte.
ENCODING_SLICE_BYTES = 1 << 21

_CACHED_WORDS = 500_000
_CACHED_WORD_CHARS = 32
_WORDS_PER_CALL = 256
_SEPARATOR = "~"

# Normalizers that never use context across whitespace, and pre-tokenizers that drop whitespace.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to ``$TOKENIZER_DIR``.

    The file must exist at this path on every executor.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def load_encoder(path: str, chunking: Chunking) -> "Encoder":
    """Return this Python worker's cached encoder, so its word cache is reused across tasks."""
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(load_tokenizer(path), chunking)


class Encoder:
    """Encodes texts into token ids without adding special tokens.

    If the tokenizer pipeline encodes words independently, each distinct word is encoded once and
    cached, which is about ten times as fast.
    """

    def __init__(self, tokenizer: AnyTokenizer, chunking: Chunking):
        self.splicer = ChunkedEncoder(tokenizer, chunking)
        self._tokenizer = tokenizer
        self._by_word = isinstance(
            tokenizer, Tokenizer
        ) and _supports_per_word_encoding(tokenizer)
        self._separator = self._ids(_SEPARATOR) if self._by_word else None
        self._known: dict[str, bytes] = {}

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Append ``end_id`` to each text if given."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            dict_array = words.flatten().dictionary_encode()
            word_ids = self._words(
                dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            data, offsets = flatten_bytes(
                pa.array(word_ids, pa.large_binary()).take(dict_array.indices)
            )
            offsets = offsets[words.offsets.to_numpy()]
        else:
            encoded_texts = [self._spliced(text) for text in texts.to_pylist()]
            data, offsets = flatten_bytes(pa.array(encoded_texts, pa.large_binary()))
        ids, offsets = data.view("<u4"), offsets // 4
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _words(self, words: list[str]) -> list[bytes]:
        """Return each word's token ids as bytes, using the word cache where possible."""
        cache = self._known
        if len(cache) > _CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(len(cache) - _CACHED_WORDS * 3 // 4):
                cache.popitem()
        encoded = list(map(cache.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        cacheable = (
            words[i] for i in cache_misses if len(words[i]) <= _CACHED_WORD_CHARS
        )
        for batch in batched(cacheable, _WORDS_PER_CALL):
            cache.update(zip(batch, self._together(batch)))
        for i in cache_misses:
            encoded[i] = cache.get(words[i]) or self._spliced(words[i])
        return encoded

    def _together(self, words: tuple[str, ...]) -> list[bytes]:
        """Encode words in one tokenizer call, or individually if any contains the separator."""
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        splits = np.flatnonzero(np.isin(ids, self._separator)).tolist()
        if len(splits) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        data = ids.tobytes()
        return [
            data[4 * start + 4 : 4 * end]
            for start, end in pairwise([-1, *splits, len(ids)])
        ]

    def _spliced(self, text: str) -> bytes:
        return b"".join(part.ids.tobytes() for part in self.splicer.parts(text))

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether encoding word by word gives the same ids as encoding the whole text."""

    def get_steps(component, steps_key: str) -> list[dict]:
        config = (
            json.loads(component.__getstate__())
            if component is not None
            else {steps_key: []}
        )
        return config.get(steps_key, [config])

    pre_tokenizers = get_steps(tokenizer.pre_tokenizer, "pretokenizers")
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps(tokenizer.normalizer, "normalizers")
        )
        and any(step in _WORD_SPLITTERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(content.split() == [content] for content in added_tokens)
    )
