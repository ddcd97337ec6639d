"""Partition trigrams into shards, serialise them for the shuffle, and read and write shard files."""

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard

from rosterspan.llm.batches import prefix_sums
from rosterspan.llm.ngram_lm.trie import Trie
from rosterspan.llm.ngram_lm.trigrams import UNKNOWN_WORD_ID, Lexicon, Trigrams
from rosterspan.llm.ngram_lm.vocabulary import RARE
from rosterspan.storage import resolve_arrow_path

_GOLDEN_RATIO = 0.6180339887498949


class ShardLayout:
    """Range-partitions the training tokens, ordered by word, into shards of ``tokens_per_shard``.

    Trigrams are partitioned by their middle word. Only a word with more tokens than fit in one shard is *split* across
    several, with the trigram's first word as the salt, so shard size is unaffected by word frequency skew. A bigram
    starting with a split word has a *home* shard, determined by its last word. Rare words are never split: they are
    hash-partitioned within one shared range.
    """

    def __init__(self, counts: np.ndarray, tokens_per_shard: int):
        self._counts = counts
        self._starts = _starts(counts, tokens_per_shard)
        self._tokens_per_shard = tokens_per_shard
        self.n_shards = int(self._starts[-1]) // tokens_per_shard + 1
        self._lowest, self._highest = (
            self._starts[:-1] // tokens_per_shard,
            (self._starts[1:] - 1) // tokens_per_shard,
        )
        self._is_split = self._lowest < self._highest
        self._is_split[RARE] = False

    def is_split(self, ids: np.ndarray) -> np.ndarray:
        return self._is_split[np.where(ids < len(self._counts), ids, RARE)]

    def reaches(self, split_ids: np.ndarray, shard: int) -> np.ndarray:
        """Return a mask of the given split words whose ranges overlap ``shard``."""
        return (self._lowest[split_ids] <= shard) & (shard <= self._highest[split_ids])

    def shards_of(
        self, middle: np.ndarray, adjacent: np.ndarray, lexicon: Lexicon
    ) -> np.ndarray:
        """Return the shard of each middle word, using the ``adjacent`` word as the salt for split words."""
        is_rare = middle >= lexicon.n_shared
        range_ids = np.where(is_rare, RARE, middle)
        hashes = (
            lexicon.names_of(np.where(is_rare, middle, adjacent)) & 0xFFFFFFF
        ) * _GOLDEN_RATIO
        offsets = ((hashes - np.floor(hashes)) * self._counts[range_ids]).astype(
            np.int64
        )
        return (self._starts[range_ids] + offsets) // self._tokens_per_shard

    def away_from_home(self, trigrams: Trigrams) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes of trigrams whose trailing bigram has a different home shard, and those home shards."""
        split_indexes = np.flatnonzero(self.is_split(trigrams.ids[1]))
        (first, middle, last), lexicon = trigrams.take(split_indexes)
        home_shards = self.shards_of(middle, last, lexicon)
        is_remote = home_shards != self.shards_of(middle, first, lexicon)
        return split_indexes[is_remote], home_shards[is_remote]

    def lookups(
        self, trigrams: Trigrams, row_indexes: np.ndarray
    ) -> tuple[Trigrams, np.ndarray, np.ndarray]:
        """Return the trigrams to query, with the row index and target shard of each.

        If a trailing bigram's home shard differs from its trigram's shard, add a query there with an unknown first word.
        """
        (ids, lexicon), (remote_indexes, home_shards) = trigrams, self.away_from_home(
            trigrams
        )
        source_indexes = np.insert(
            np.arange(len(row_indexes)), remote_indexes, remote_indexes
        )
        inserted_indexes = remote_indexes + np.arange(len(remote_indexes))
        queries = trigrams.take(source_indexes)
        shards = self.shards_of(ids[1], ids[0], lexicon)[source_indexes]
        queries.ids[0, inserted_indexes], shards[inserted_indexes] = (
            UNKNOWN_WORD_ID,
            home_shards,
        )
        return queries, row_indexes[source_indexes], shards


def _starts(counts: np.ndarray, tokens_per_shard: int) -> np.ndarray:
    """Return each word's start offset plus the end offset, shard-aligning any word that would span an extra shard."""
    starts = prefix_sums(counts)
    padding = np.zeros(len(counts) + 1, np.int64)
    boundary = tokens_per_shard
    while boundary < starts[-1]:
        word = np.searchsorted(starts, boundary, "right") - 1
        remaining_capacity = boundary - starts[word]
        if word != RARE and remaining_capacity <= (counts[word] - 1) % tokens_per_shard:
            padding[word], boundary = remaining_capacity, starts[word]
        boundary += tokens_per_shard
    starts += np.cumsum(padding, out=padding)
    return starts


def look_up(
    queries: Trigrams, trie: Trie, unigram: np.ndarray, layout: ShardLayout, shard: int
) -> np.ndarray:
    """Return the log10 probability gain from the first word, plus that from the middle word in the bigram's home shard."""
    (_, middle, last), lexicon = queries
    ids = queries.ids_in(Lexicon(lexicon.n_shared, trie.rare))
    trigram_log_probs, bigram_log_probs = trie.log_probabilities(ids, unigram)
    is_home_shard = layout.shards_of(middle, last, lexicon) == shard
    return trigram_log_probs - np.where(
        is_home_shard, np.log10(unigram[ids[2]]), bigram_log_probs
    )


def pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers, splitting them into byte planes because each plane has its own distribution."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    stream = zstandard.ZstdCompressor(level=1).compressobj(downcast.nbytes)
    chunks = [bytes([downcast.itemsize])]
    for plane in downcast.view(np.uint8).reshape(-1, downcast.itemsize).T:
        chunks += [
            stream.compress(plane.tobytes()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, stream.flush()])


def unpack_integers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return sum(
        plane.astype(np.int64) << 8 * index for index, plane in enumerate(planes)
    )


def pack_trigrams(trigrams: Trigrams, counts: np.ndarray) -> dict[str, bytes]:
    """Serialise distinct, sorted trigrams and their counts to the ``contexts``, ``words``, ``counts`` and ``rare`` columns."""
    (first, middle, last), lexicon = trigrams.trimmed()
    deltas = np.diff(middle.astype(np.int64) << lexicon.id_bits | first, prepend=0)
    return {
        "contexts": pack_integers(deltas),
        "words": pack_integers(last),
        "counts": pack_integers(counts),
        "rare": lexicon.rare.tobytes(),
    }


def unpack_trigrams(
    row: dict[str, bytes], n_shared: int
) -> tuple[Trigrams, np.ndarray]:
    lexicon = Lexicon(n_shared, np.frombuffer(row["rare"], np.int64))
    contexts = np.cumsum(unpack_integers(row["contexts"]))
    ids = (
        contexts & ((1 << lexicon.id_bits) - 1),
        contexts >> lexicon.id_bits,
        unpack_integers(row["words"]),
    )
    return Trigrams(np.stack(ids, dtype=np.int32), lexicon), unpack_integers(
        row["counts"]
    )


def write_shard(folder: str, shard: int, levels: pa.RecordBatch | None) -> None:
    """Write a shard's trie, or an empty batch if it has none. Idempotent: a retry overwrites it with an identical file."""
    file_system, path = _resolve_shard_path(folder, shard)
    levels = pa.record_batch({}) if levels is None else levels
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, levels.schema
    ) as writer:
        writer.write(levels)
    file_system.move(temp_path, path)


def open_shard(folder: str, shard: int) -> Trie | None:
    """Memory-map a local shard, or read a remote one into memory without decoding it."""
    file_system, path = _resolve_shard_path(folder, shard)
    is_local = isinstance(file_system, pyarrow.fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    ) as source:
        levels = pa.ipc.open_file(source).get_batch(0)
    return Trie.view(levels) if len(levels) else None


def _resolve_shard_path(folder: str, shard: int) -> tuple[pyarrow.fs.FileSystem, str]:
    return resolve_arrow_path(f"{folder}/shard-{shard}.arrow")
