"""Split texts into pieces that a byte-level tokenizer can encode independently.

Most pieces repeat, so encoding each distinct piece once saves work. A piece is one ``SPLIT_PATTERN`` pre-token, or
several when byte-level checks cannot determine the boundary; the tokenizer then completes the split. Texts are split
only where the pattern must end a match with no further lookahead: before whitespace that follows non-whitespace, and
between an ASCII letter or digit and sentence punctuation.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rosterspan.llm.batches import Ragged

# Byte-level BPE pre-tokenizer pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECES_PER_CALL = 4096


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_SPACE = _build_byte_mask(string.whitespace.encode())
_IS_ALPHANUMERIC = _build_byte_mask((string.ascii_letters + string.digits).encode())
_IS_SENTENCE_PUNCTUATION = _build_byte_mask(b".,;:!?")
# The last two UTF-8 bytes of each non-ASCII whitespace character, packed into an integer.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


class Pieces(NamedTuple):
    """Dictionary-encoded pieces of a batch of texts. ``codes`` holds each text's indices into ``distinct``."""

    distinct: pa.Array
    codes: Ragged


def split_pieces(texts: pa.Array) -> Pieces:
    """Split each text into pieces that concatenate back to the original. Texts must not be null."""
    data, text_starts = Ragged.of_bytes(texts)
    is_space = _IS_SPACE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_space[1:] & ~is_space[:-1]
        | _IS_SENTENCE_PUNCTUATION[data[1:]] & _IS_ALPHANUMERIC[data[:-1]]
    )
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (data[:-1] >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte] = ~np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)
    is_boundary[text_starts] = True

    piece_starts = np.flatnonzero(is_boundary)
    dict_encoded = Ragged(data, piece_starts).to_binary().dictionary_encode()
    codes = Ragged(
        dict_encoded.indices.to_numpy(), np.searchsorted(piece_starts, text_starts)
    )
    return Pieces(dict_encoded.dictionary.cast(pa.string()), codes)


def encode_pieces(tokenizer: Tokenizer, pieces: list[str]) -> Iterator[list[int]]:
    """Yield the token ids of each piece, without adding special tokens."""
    for start in range(0, len(pieces), PIECES_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(
            pieces[start : start + PIECES_PER_CALL], add_special_tokens=False
        ):
            yield encoding.ids
