"""Map-side token counting by looking up the token count of each pre-token.

Lookups first go to a compact broadcast hash table of the corpus's most frequent pre-tokens, then fall back to a
per-worker cache. Only cache misses are encoded. These tiers affect performance but never the result.
There is no shuffle by pre-token: each task emits one bounded-size summary, and these are merged by tree aggregation.
"""

import pickle
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterspan.llm.batches import Ragged, hash_strings, slice_batches
from rosterspan.llm.cluster import Batches, map_batches
from rosterspan.llm.expressions import clean_text
from rosterspan.llm.tokens.pieces import encode_pieces, split_pieces
from rosterspan.llm.tokens.vocabularies import worker_tokenizer

TABLE_ENTRIES = 1 << 17
CACHE_ENTRIES = 1 << 19
MAX_CACHED_PIECE_LENGTH = 64

_EMPTY_PIECE_COUNTS = pa.table(
    {"piece": pa.array([], pa.string()), "n": pa.array([], pa.int64())}
)


class LengthTable(NamedTuple):
    """Linear-probing hash table mapping a pre-token's 64-bit hash to its token count.

    Each slot takes nine bytes, and a length of 0 marks an empty slot.
    """

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, lengths: np.ndarray) -> "LengthTable":
        capacity = 2 * len(hashes) + 1
        table = cls(np.zeros(capacity, np.int64), np.zeros(capacity, np.uint8))
        for key, length in zip(hashes.tolist(), lengths.tolist()):
            slot = key % capacity
            while table.lengths[slot]:
                slot = (slot + 1) % capacity
            table.hashes[slot], table.lengths[slot] = key, length
        return table

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or 0 if it is not in the table."""
        counts = np.zeros(len(hashes), np.int64)
        pending = np.arange(len(hashes))
        slots = hashes % len(self.hashes)
        while len(pending):
            is_hit = self.hashes[slots] == hashes[pending]
            counts[pending[is_hit]] = self.lengths[slots[is_hit]]
            is_collision = ~is_hit & (self.lengths[slots] > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.hashes)
        return counts


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, table: LengthTable | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each (``doc_id``, ``text``) row.

    The token count matches encoding the full, untruncated text without adding special tokens; a special token already
    in the text counts as one. To scan ``docs`` only once, pass a ``table`` from ``build_length_table``. It must use the
    same tokenizer but may come from an earlier corpus.

    Both counts are 0 for null or empty text. Rows with null ids and duplicate rows are preserved. Other columns are
    dropped, and empty input returns an empty DataFrame.
    """
    sc = docs.sparkSession.sparkContext
    table = table or build_length_table(docs, tokenizer)
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), clean_text().alias("text")),
        _count,
        "doc_id long, n_bytes long, n_tokens long",
        table=sc.broadcast(table),
        definition=sc.broadcast(tokenizer.to_str()),
    )


def build_length_table(
    docs: DataFrame, tokenizer: Tokenizer, n_entries: int = TABLE_ENTRIES
) -> LengthTable:
    """Build a token count lookup table for up to ``n_entries`` pre-tokens that are frequent across ``docs``."""
    summaries = map_batches(
        docs.select(clean_text().alias("text")),
        _summarise,
        "summary binary",
        n_entries=n_entries,
    )
    merge = partial(_merge_top_pieces, n_entries)
    merged = summaries.rdd.map(lambda row: pickle.loads(row.summary)).treeAggregate(
        _EMPTY_PIECE_COUNTS, merge, merge, depth=3
    )
    pieces = merged["piece"].combine_chunks()
    lengths = np.fromiter(
        map(len, encode_pieces(tokenizer, pieces.to_pylist())), np.uint8
    )
    return LengthTable.build(hash_strings(pieces), lengths)


def _merge_top_pieces(n_entries: int, *summaries: pa.Table) -> pa.Table:
    combined = pa.concat_tables(summaries)
    dict_encoded = combined["piece"].combine_chunks().dictionary_encode()
    totals = np.bincount(
        dict_encoded.indices.to_numpy(), combined["n"].to_numpy()
    ).astype(np.int64)
    top_indices = np.argsort(-totals)[:n_entries]
    return pa.table(
        {"piece": dict_encoded.dictionary.take(top_indices), "n": totals[top_indices]}
    )


def _summarise(batches: Batches, n_entries: int) -> Batches:
    summary = _EMPTY_PIECE_COUNTS
    for batch in slice_batches(batches):
        pieces = split_pieces(batch["text"])
        piece_counts = pa.table(
            {"piece": pieces.distinct, "n": np.bincount(pieces.codes.values)}
        )
        is_cacheable = (
            Ragged.of_bytes(pieces.distinct).lengths <= MAX_CACHED_PIECE_LENGTH
        )
        summary = _merge_top_pieces(
            n_entries, summary, piece_counts.filter(is_cacheable)
        )
    yield pa.record_batch({"summary": [pickle.dumps(summary)]})


def _count(batches: Batches, table: Broadcast, definition: Broadcast) -> Batches:
    for batch in slice_batches(batches):
        pieces = split_pieces(batch["text"])
        lengths = table.value.look_up(hash_strings(pieces.distinct))
        miss_indices = np.flatnonzero(lengths == 0)
        lengths[miss_indices] = _count_tokens_cached(
            pieces.distinct.take(miss_indices).to_pylist(), definition.value
        )
        n_tokens = Ragged(lengths[pieces.codes.values], pieces.codes.offsets).totals()
        n_bytes = Ragged.of_bytes(batch["text"]).lengths
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
        )


def _count_tokens_cached(pieces: list[str], definition: str) -> list[int]:
    """Return token counts for distinct pieces. The cache is cleared when full, which is cheaper than LRU eviction."""
    cache = _get_worker_cache(definition)
    misses = [piece for piece in pieces if piece not in cache]
    new_counts = dict(
        zip(misses, map(len, encode_pieces(worker_tokenizer(definition), misses)))
    )
    lengths = [new_counts.get(piece) or cache[piece] for piece in pieces]
    if len(cache) + len(new_counts) > CACHE_ENTRIES:
        cache.clear()
    cache.update(
        entry
        for entry in new_counts.items()
        if len(entry[0]) <= MAX_CACHED_PIECE_LENGTH
    )
    return lengths


@lru_cache(maxsize=1)
def _get_worker_cache(definition: str) -> dict[str, int]:
    """Return this worker's token count cache for a tokenizer. The cache persists across tasks."""
    return {}
