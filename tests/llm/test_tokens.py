import base64
import os
import random
import tracemalloc
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterspan.llm.tokens import bpe, counts
from rosterspan.llm.tokens.counts import LengthTable, count_tokens, build_length_table
from rosterspan.llm.tokens.pieces import SPLIT_PATTERN, split_pieces
from rosterspan.llm.tokens.vocabularies import (
    load_tokenizer,
    bytes_to_unicode,
    unicode_to_bytes,
)
from tests.llm.corpora import create_documents_df, make_edge_case_rows, rows_of

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0 ᠎   　",
    "  ",
    *"aZ9.,!?'<|é日🙂́\x00",
]
EDGE_CASE_FRAGMENTS += ["'s", "'ll", "the", "aaaa", "....", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranked():
    return load_tokenizer(BPE_RANKS_FILE)


@pytest.fixture(scope="module")
def with_special_token():
    return load_tokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        (i, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 40))))
        for i in range(1500)
    ] + make_edge_case_rows()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
def test_split_pieces_preserves_pre_token_boundaries(texts):
    pieces = split_pieces(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        row_pieces = pieces.distinct.take(pieces.codes.row(i)).to_pylist()
        assert [
            match
            for piece in row_pieces
            for match in regex.findall(SPLIT_PATTERN, piece)
        ] == regex.findall(SPLIT_PATTERN, text)


def test_byte_mapping_matches_tokenizer_alphabet(ranked):
    alphabet = bytes_to_unicode(bytes(range(256)))
    assert sorted(alphabet) == sorted(ranked.pre_tokenizer.alphabet())
    assert unicode_to_bytes(alphabet) == bytes(range(256))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer("word_bpe_49k.json")


def test_ids_match_tiktoken_and_offsets_match_tokenizer(spark, ranked, rows):
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], BPE_RANKS_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = bpe.encode(
        create_documents_df(spark, rows), ranked, keep=["doc_id", "text"]
    ).collect()
    assert [(row.doc_id, row.text) for row in encoded] == rows
    for row in encoded:
        assert row.ids == reference_encoding.encode_ordinary(row.text or "")
        assert list(zip(row.starts, row.ends)) == ranked.encode(row.text or "").offsets


def test_encode_decode_round_trip(spark, ranked, with_special_token, rows):
    docs = create_documents_df(spark, rows).withColumn("ids", F.lit("old"))
    for tokenizer in (ranked, with_special_token):
        decoded = bpe.decode(
            bpe.encode(docs, tokenizer, keep=["doc_id", "ids"], with_offsets=False),
            tokenizer,
        )
        assert rows_of(decoded, "doc_id", "text") == Counter(
            (doc_id, text or "") for doc_id, text in rows
        )


def test_partial_utf8_and_unknown_ids_decode_to_replacement_characters(spark, ranked):
    ascii_id, *utf8_byte_ids = (
        ranked.token_to_id(bytes_to_unicode(bytes([byte]))) for byte in "aé".encode()
    )
    id_sequences = [
        [ascii_id, *utf8_byte_ids],
        [ascii_id, utf8_byte_ids[0]],
        [utf8_byte_ids[1], ascii_id],
        [-1, None, 10**9, ascii_id],
        None,
    ]
    decoded = bpe.decode(
        spark.createDataFrame([(ids,) for ids in id_sequences], "ids array<int>"),
        ranked,
        keep=[],
    ).collect()
    assert [row.text for row in decoded] == ["aé", "a�", "�a", "���a", ""]
    assert decoded[1].bytes + decoded[2].bytes == "aéa".encode()


@pytest.mark.parametrize("n_entries", [0, 20, counts.TABLE_ENTRIES])
def test_counts_match_tokenizer_for_any_length_table_size(
    spark, with_special_token, rows, n_entries, capsys
):
    docs = create_documents_df(spark, rows)
    table = build_length_table(docs, with_special_token, n_entries)
    assert np.count_nonzero(table.lengths) <= n_entries
    counts_df = count_tokens(docs, with_special_token, table)
    assert rows_of(counts_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        (doc_id, len((text or "").encode()), len(with_special_token.encode(text or "")))
        for doc_id, text in rows
    )
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_length_table_handles_hash_collisions():
    table = LengthTable.build(np.array([6, 13, -1]), np.array([1, 2, 3]))
    assert table.look_up(np.array([-1, 20, 13, 0, 6])).tolist() == [3, 0, 2, 0, 1]


def test_empty_input_returns_no_rows(spark, ranked):
    docs = create_documents_df(spark, [])
    assert (
        count_tokens(docs, ranked).count()
        == bpe.decode(bpe.encode(docs, ranked), ranked).count()
        == 0
    )


def test_encoding_many_distinct_pieces_has_bounded_peak_memory(ranked):
    texts = [
        " ".join(map(str, range(start, start + 100)))
        for start in range(0, 100_000, 100)
    ]
    fake_broadcast = SimpleNamespace(value=ranked.to_str())

    def encode_texts(batch_texts):
        (encoded,) = bpe._encode_batches(
            iter([pa.record_batch({"text": batch_texts})]),
            fake_broadcast,
            with_offsets=False,
        )
        return encoded["ids"]

    assert encode_texts([""]).to_pylist() == [[]]
    tracemalloc.start()
    try:
        ids = encode_texts(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert ids[-1].as_py() == ranked.encode(texts[-1]).ids
    assert peak_bytes < 10 * sum(map(len, texts))
