"""Load byte-level BPE vocabularies and make them available on the executors."""

import base64
import json
import os
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from rosterspan.llm.tokens.pieces import split_pieces


def _build_byte_alphabet() -> str:
    """Map printable, non-space Latin-1 bytes to themselves and all other bytes to code points starting at 256."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return "".join(
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    )


# The character that represents each byte in a byte-level vocabulary.
BYTE_ALPHABET = _build_byte_alphabet()
_BYTE_TO_UNICODE = dict(enumerate(BYTE_ALPHABET))
_UNICODE_TO_BYTE = {
    ord(character): byte for byte, character in _BYTE_TO_UNICODE.items()
}


def bytes_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_UNICODE)


def unicode_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def load_tokenizer(filename: str, directory: str | None = None) -> Tokenizer:
    """Load a ``.json`` tokenizer or ``.tiktoken`` ranks file from ``directory`` (default: ``$TOKENIZER_DIR``).

    The file only needs to exist on the driver. Truncation and padding are disabled. Raises ``ValueError`` if
    encoding a text piece by piece would produce different ids than encoding it whole.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    if path.suffix == ".tiktoken":
        lines = (line.split() for line in path.read_bytes().splitlines() if line)
        return tokenizer_from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    _validate_piecewise_encoding(json.loads(tokenizer.to_str()))
    return tokenizer


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """Build a BPE tokenizer that always merges the adjacent pair whose concatenated bytes have the lowest rank."""
    vocabulary = {
        bytes_to_unicode(token): rank
        for token, rank in sorted(ranks.items(), key=lambda entry: entry[1])
    }
    splits = (
        (token[:i], token[i:]) for token in vocabulary for i in range(1, len(token))
    )
    merges = [
        (left, right)
        for left, right in splits
        if left in vocabulary and right in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


@lru_cache(maxsize=2)
def worker_tokenizer(definition: str) -> Tokenizer:
    """Deserialise a tokenizer and cache it per worker. Defaults to one thread, since Spark runs one task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(definition)


def _validate_piecewise_encoding(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_byte_level
        or definition["normalizer"]
        or definition["model"].get("dropout")
    ):
        raise ValueError(
            "the tokenizer must be byte-level, with no normalizer, prefix space or dropout"
        )
    n_pieces = split_pieces(
        pa.array([token["content"] for token in added_tokens], pa.string())
    ).codes.lengths
    if any(
        count > 1 or token["rstrip"] or token["single_word"]
        for token, count in zip(added_tokens, n_pieces)
    ):
        raise ValueError(
            "an added token must not span white space or a sentence mark, or depend on its neighbours"
        )
