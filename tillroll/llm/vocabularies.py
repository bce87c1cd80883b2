"""Loads ``tokenizers`` and ``sentencepiece`` vocabulary files behind a common interface."""

from dataclasses import dataclass
from itertools import accumulate, pairwise

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# The character that SentencePiece uses to represent a space.
_SPACE_MARKER = "\u2581"


@dataclass(frozen=True)
class SentencePieceEncoding:
    """Each token's id, pre-token index and character offsets."""

    ids: list[int]
    word_ids: list[int]
    offsets: list[tuple[int, int]]


class SentencePieceTokenizer:
    """Adapts a SentencePiece BPE model to the subset of the `Tokenizer` API this package uses.

    These models have no pre-tokenizer. However, if no piece has a space after a non-space character,
    no merge can cross the start of a run of spaces, so those positions act as pre-token boundaries.
    Otherwise the whole text is a single pre-token and is never spliced.
    """

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        self._parts_at_spaces = all(
            _SPACE_MARKER not in piece.lstrip(_SPACE_MARKER)
            for piece in self.get_vocab()
        )

    def get_vocab(self) -> dict[str, int]:
        """Return the mapping from piece to token id."""
        return {
            self._model.id_to_piece(token_id): token_id
            for token_id in range(self._model.vocab_size())
        }

    def get_added_tokens_decoder(self) -> dict:
        """Return an empty dict, since SentencePiece treats special token names as ordinary text."""
        return {}

    def encode(
        self, text: str, add_special_tokens: bool = False
    ) -> SentencePieceEncoding:
        """Tokenize a text. Adding BOS and EOS tokens is not supported."""
        if add_special_tokens:
            raise ValueError("special tokens have no place in the text")
        encoded = self._model.encode(text, out_type="offset_mapping")
        is_word_start = (
            self._parts_at_spaces
            and piece.startswith(_SPACE_MARKER)
            and not prev_piece.endswith(_SPACE_MARKER)
            for prev_piece, piece in pairwise([_SPACE_MARKER, *encoded["pieces"]])
        )
        return SentencePieceEncoding(
            encoded["ids"],
            list(accumulate(map(int, is_word_start))),
            encoded["offsets"],
        )


type AnyTokenizer = Tokenizer | SentencePieceTokenizer


def load_tokenizer(path: str) -> AnyTokenizer:
    """Load a SentencePiece ``.model`` or a ``tokenizers`` file, without truncation or padding."""
    if path.endswith(".model"):
        return SentencePieceTokenizer(path)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
