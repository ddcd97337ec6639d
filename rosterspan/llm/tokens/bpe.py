"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches and without a shuffle.

Each distinct piece in a batch is encoded once, and the results are gathered into each text's token ids. A token may
contain only part of a multibyte character, so offsets and decoding operate on bytes and convert to characters last.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from rosterspan.llm.batches import Ragged, prefix_sums, slice_batches
from rosterspan.llm.cluster import Batches, map_batches, release_memory
from rosterspan.llm.expressions import clean_text
from rosterspan.llm.tokens.pieces import PIECES_PER_CALL, encode_pieces, split_pieces
from rosterspan.llm.tokens.vocabularies import unicode_to_bytes, worker_tokenizer

UNKNOWN_ID_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    keep: Sequence[str] = ("doc_id",),
    with_offsets: bool = True,
) -> DataFrame:
    """Encode ``text`` and return the ``keep`` columns plus token ``ids``, which are empty for null or empty text.

    If ``with_offsets`` is set, ``starts`` and ``ends`` give each token's code point span (end exclusive). Tokens that
    share a character each span the whole character. Output columns overwrite ``keep`` columns of the same name; other
    ``keep`` columns pass through unchanged, including nulls, and all remaining columns are dropped. Texts are not
    truncated, duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    output_ddl = "ids array<int>" + (
        ", starts array<int>, ends array<int>" if with_offsets else ""
    )
    return _apply(
        docs,
        keep,
        clean_text().alias("text"),
        _encode_batches,
        output_ddl,
        tokenizer,
        with_offsets=with_offsets,
    )


def decode(
    encoded_df: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``ids`` and return the ``keep`` columns plus the raw ``bytes`` and decoded ``text``.

    If the ids start or end mid-character, as in a window sliced from a longer text, ``text`` replaces the fragment with
    U+FFFD while ``bytes`` preserves it. A null or unknown id decodes to U+FFFD in both, and a null array to empty text.
    """
    decoded_df = _apply(
        encoded_df,
        keep,
        F.col("ids").cast("array<int>"),
        _decode_batches,
        "bytes binary",
        tokenizer,
    )
    return decoded_df.withColumn("text", clean_text("bytes"))


def _apply(
    df: DataFrame,
    keep: Sequence[str],
    input_col: Column,
    batch_fn,
    output_ddl: str,
    tokenizer: Tokenizer,
    **kwargs,
):
    """Apply ``batch_fn`` to Arrow batches, replacing the trailing ``input_col`` with the columns in ``output_ddl``."""
    output_fields = StructType.fromDDL(output_ddl)
    passthrough_fields = df.select(*keep).drop(*output_fields.names).schema
    definition = df.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    # Alias passthrough columns by position to avoid name collisions with the input column.
    aliased_cols = [
        F.col(name).alias(f"kept_{index}")
        for index, name in enumerate(passthrough_fields.names)
    ]
    schema = StructType([*df.select(*aliased_cols).schema, *output_fields])
    result_df = map_batches(
        df.select(*aliased_cols, input_col),
        batch_fn,
        schema,
        definition=definition,
        **kwargs,
    )
    return result_df.toDF(*passthrough_fields.names, *output_fields.names)


def _encode_batches(
    batches: Batches, definition: Broadcast, with_offsets: bool
) -> Batches:
    tokenizer = worker_tokenizer(definition.value)
    for batch in slice_batches(batches):
        ids = _encode_texts(batch["text"], tokenizer)
        release_memory()
        encoded = batch.drop_columns("text").append_column("ids", ids.to_lists())
        if with_offsets:
            starts, ends = _compute_char_offsets(
                ids, _build_token_bytes_table(definition.value)
            )
            encoded = encoded.append_column("starts", starts.to_lists()).append_column(
                "ends", ends.to_lists()
            )
        yield encoded


def _encode_texts(texts: pa.Array, tokenizer: Tokenizer) -> Ragged:
    """Return each text's token ids, materialising pieces and ids as Python objects only one chunk at a time."""
    distinct_pieces, codes = split_pieces(texts)
    release_memory()
    chunks = (
        distinct_pieces[start : start + PIECES_PER_CALL].to_pylist()
        for start in range(0, len(distinct_pieces) or 1, PIECES_PER_CALL)
    )
    encoded = pa.concat_arrays(
        [
            pa.array(encode_pieces(tokenizer, chunk), pa.list_(pa.int32()))
            for chunk in chunks
        ]
    )
    ids_by_piece = encoded.take(codes.values)
    return Ragged(
        ids_by_piece.values.to_numpy(),
        ids_by_piece.offsets.to_numpy()[codes.offsets].astype(np.int64),
    )


def _compute_char_offsets(ids: Ragged, token_bytes: Ragged) -> tuple[Ragged, Ragged]:
    """Return the start and end character offsets of each token.

    Characters are counted at their UTF-8 leading byte. A token that starts on a continuation byte includes the
    character that byte belongs to.
    """
    is_leading_byte = token_bytes.values & 0xC0 != 0x80
    n_chars = Ragged(is_leading_byte, token_bytes.offsets).totals().astype(np.int32)
    widths = n_chars + ~is_leading_byte[token_bytes.offsets[:-1]]
    cum_chars = prefix_sums(n_chars[ids.values])
    ends = (cum_chars[1:] - np.repeat(cum_chars[ids.offsets[:-1]], ids.lengths)).astype(
        np.int32
    )
    return Ragged(ends - widths[ids.values], ids.offsets), Ragged(ends, ids.offsets)


def _decode_batches(batches: Batches, definition: Broadcast) -> Batches:
    token_bytes = _build_token_bytes_table(definition.value)
    unknown_id = len(token_bytes.lengths) - 1
    for batch in slice_batches(batches, column="ids"):
        ids = Ragged.of_lists(batch["ids"], for_null=unknown_id)
        bytes_by_token = token_bytes.take(
            np.minimum(ids.values.view(np.uint32), unknown_id)
        )
        decoded = Ragged(
            bytes_by_token.values, bytes_by_token.offsets[ids.offsets]
        ).to_binary()
        yield batch.drop_columns("ids").append_column("bytes", decoded)


@lru_cache(maxsize=2)
def _build_token_bytes_table(definition: str) -> Ragged:
    """Build an id-to-bytes lookup by inverting the byte-to-Unicode mapping. An extra last row covers unknown ids."""
    tokenizer = worker_tokenizer(definition)
    bytes_by_id = {
        token_id: unicode_to_bytes(token)
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    bytes_by_id.update(
        (token_id, token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    )
    return Ragged.of_bytes(
        pa.array(
            [
                bytes_by_id.get(token_id, UNKNOWN_ID_BYTES)
                for token_id in range(max(bytes_by_id) + 2)
            ]
        )
    )
