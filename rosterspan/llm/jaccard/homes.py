"""Assign shingle sets to buckets by prefix filtering, so that every similar pair shares a bucket.

With all shingles ordered by ascending frequency, two sufficiently similar sets share a shingle among the first few of
each, their *prefixes* (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning",
2006). A shingle's *home* bucket is the smallest id among the sets that contain it, and a set is assigned to the home
buckets of its prefix. Near duplicates share almost all home buckets, so a set is replicated a few times rather than
once per shingle. A set with no shared prefix shingle gets no bucket, and boilerplate sorts last, so it does not group
unrelated sets.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspan.llm.batches import (
    Ragged,
    group_indexes,
    pack_into_buckets,
    find_sorted_indexes,
    run_bounds,
    prefix_sums,
    slice_batches,
    unpack_binary_column,
)
from rosterspan.llm.cluster import Batches, bucket_count, map_batches, map_groups
from rosterspan.llm.frequent import collect_most_frequent
from rosterspan.llm.jaccard.shingles import compute_set_ids, build_shingle_sets
from rosterspan.storage import stage

MAX_COMMON_SHINGLES = 250_000
MIN_COMMON_FREQUENCY = 4
POSTINGS_PER_BUCKET = 2_000_000

_SHINGLE_COUNT_DTYPE = np.dtype(
    [(name, np.int64) for name in ("set_id", "frequency", "home", "n_held")]
)
_FILTER_BITS = 22


class CommonShingles(NamedTuple):
    """A lookup table of up to ``MAX_COMMON_SHINGLES`` of the most frequent shingles, sorted by hash and never shuffled.

    The limit only determines whether a shingle is ranked by lookup or by shuffle; it never excludes a shingle.
    """

    shingle: np.ndarray
    frequency: np.ndarray
    home: np.ndarray

    def find(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's index in the table, or -1. A bitmap prefilter on the low bits avoids most searches."""
        mask = (1 << _FILTER_BITS) - 1
        bitmap = np.zeros(mask + 1, bool)
        bitmap[self.shingle & mask] = True
        indexes = np.full(len(shingles), -1, np.int32)
        maybe_present = bitmap[shingles & mask]
        indexes[maybe_present] = find_sorted_indexes(
            self.shingle, shingles[maybe_present]
        )
        return indexes


def find_common_shingles(texts: DataFrame, width: int) -> Broadcast:
    """Broadcast the shingles that would be hot keys: those in at least ``MIN_COMMON_FREQUENCY`` texts of one slice."""
    schema = "shingle long, frequency long, home long"
    repeated = map_batches(
        texts.select("text"), _repeated_shingles, schema, width=width
    )
    totals = repeated.groupBy("shingle").agg(
        F.sum("frequency").alias("frequency"), F.min("home").alias("home")
    )
    table = collect_most_frequent(
        stage(totals, "repeated-shingles"), "frequency", MAX_COMMON_SHINGLES
    ).sort_by("shingle")
    return texts.sparkSession.sparkContext.broadcast(
        CommonShingles(*(column.to_numpy() for column in table.columns))
    )


def compute_set_stats(texts: DataFrame, width: int, common: Broadcast) -> DataFrame:
    """Compute each row's ``set_id``, ``n_shingles`` and ``tallies`` (common shingle counts by frequency and home)."""
    tallies_type = "array<struct<frequency: long, home: long, n_held: long>>"
    schema = f"doc_id long, text_hash long, set_id long, n_shingles long, tallies {tallies_type}"
    return map_batches(texts, _describe, schema, width=width, common=common)


def assign_home_buckets(
    texts: DataFrame, sets: DataFrame, width: int, percent: int, common: Broadcast
) -> DataFrame:
    """Return rows of ``set_id``, ``n_shingles`` and ``home``, given one ``compute_set_stats`` row per distinct set."""
    n_buckets = bucket_count(
        texts.sparkSession,
        sets.agg(F.sum("n_shingles")).first()[0] or 0,
        POSTINGS_PER_BUCKET,
    )
    postings = map_batches(
        texts.select("text"),
        _post,
        "bucket int, set_ids binary, lengths binary, shingles binary",
        width=width,
        common=common,
        n_buckets=n_buckets,
    )
    by_bucket = postings.repartitionById(n_buckets, "bucket")
    shared_counts = map_groups(
        by_bucket,
        "bucket",
        _tally_bucket,
        "bucket int, parcel binary",
        n_buckets=n_buckets,
    )
    set_stats = sets.select(
        F.pmod("set_id", F.lit(n_buckets)).alias("bucket"),
        "set_id",
        "n_shingles",
        "tallies",
    )
    by_set = shared_counts.unionByName(set_stats, allowMissingColumns=True)
    return map_groups(
        by_set,
        "bucket",
        _choose_homes,
        "set_id long, n_shingles long, home long",
        percent=percent,
    )


def _repeated_shingles(batches: Batches, width: int) -> Batches:
    for batch in slice_batches(batches):
        sets = build_shingle_sets(batch["text"], width)
        ids = compute_set_ids(sets)
        shingles, counts = np.unique(sets.values, return_counts=True)
        is_common = counts >= MIN_COMMON_FREQUENCY
        table = CommonShingles(
            shingles[is_common], counts[is_common], np.full(is_common.sum(), ids.max())
        )
        indexes = table.find(sets.values)
        np.minimum.at(table.home, indexes[indexes >= 0], ids[sets.rows[indexes >= 0]])
        yield pa.record_batch(table._asdict())


def _describe(batches: Batches, width: int, common: Broadcast) -> Batches:
    table = common.value
    for batch in slice_batches(batches):
        sets = build_shingle_sets(batch["text"], width)
        indexes = table.find(sets.values)
        hits = indexes[indexes >= 0]
        counts = _aggregate_shingle_counts(
            sets.rows[indexes >= 0], table.frequency[hits], table.home[hits]
        ).sort_by("set_id")
        row_lengths = np.bincount(counts["set_id"].to_numpy(), minlength=len(batch))
        stats = {
            "set_id": compute_set_ids(sets),
            "n_shingles": sets.lengths,
            "tallies": Ragged.of_lengths(
                counts.drop_columns("set_id").to_struct_array(), row_lengths
            ).to_lists(),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], **stats}
        )


def _post(batches: Batches, width: int, common: Broadcast, n_buckets: int) -> Batches:
    """Hash-partition the shingles that are not in ``common``, packed into one row per slice and bucket.

    Within a bucket, shingle hashes are truncated to 32 bits. Colliding shingles share a rank and a home bucket, which
    at worst causes an unnecessary comparison.
    """
    for batch in slice_batches(batches):
        sets = build_shingle_sets(batch["text"], width)
        ids, first_indexes = np.unique(compute_set_ids(sets), return_index=True)
        rare = sets.where(common.value.find(sets.values) < 0).take(first_indexes)
        set_indexes = rare.rows
        truncated_hashes = rare.values.astype(np.uint32)
        packed = []
        for bucket, members in group_indexes((rare.values >> 32) % n_buckets):
            bounds = run_bounds(set_indexes[members])
            packed.append(
                {
                    "bucket": np.int32(bucket),
                    "set_ids": ids[set_indexes[members[bounds[:-1]]]].tobytes(),
                    "lengths": np.diff(bounds).astype(np.int32).tobytes(),
                    "shingles": truncated_hashes[members].tobytes(),
                }
            )
        if packed:
            yield pa.RecordBatch.from_pylist(packed)


def _tally_bucket(batches: Batches, n_buckets: int) -> Batches:
    """Count each set's shingles in one bucket that also occur in other sets, grouped by frequency and home."""
    packed = pa.Table.from_batches(batches)
    by_set = Ragged.of_lengths(
        unpack_binary_column(packed["shingles"], np.uint32),
        unpack_binary_column(packed["lengths"], np.int32),
    )
    # Deduplicate by set id: copies of a set in different slices emit identical postings.
    ids, first_indexes = np.unique(
        unpack_binary_column(packed["set_ids"], np.int64), return_index=True
    )
    by_set = by_set.take(first_indexes)
    postings = np.sort(by_set.values.astype(np.int64) << 32 | by_set.rows)
    by_shingle = Ragged(postings.astype(np.uint32), run_bounds(postings >> 32))
    shared = by_shingle.take(np.flatnonzero(by_shingle.lengths > 1))
    homes = ids[shared.values[shared.offsets[:-1]]]
    counts = _aggregate_shingle_counts(
        ids[shared.values], shared.lengths[shared.rows], homes[shared.rows]
    )
    yield pack_into_buckets(
        np.rec.fromarrays(counts.columns, _SHINGLE_COUNT_DTYPE), "set_id", n_buckets
    )


def _choose_homes(batches: Batches, percent: int) -> Batches:
    """Select the home buckets of each set's prefix.

    In descending frequency order, the prefix starts where the cumulative count reaches ``percent`` of the set's size.
    """
    rows = pa.Table.from_batches(batches)
    sets = rows.drop_columns("parcel").drop_null().sort_by("set_id")
    ids = sets["set_id"].to_numpy()
    common = sets["tallies"].combine_chunks()
    common_counts = np.rec.fromarrays(
        [ids[common.value_parent_indices().to_numpy()], *common.flatten().flatten()],
        _SHINGLE_COUNT_DTYPE,
    )
    counts = np.concatenate(
        [common_counts, unpack_binary_column(rows["parcel"], _SHINGLE_COUNT_DTYPE)]
    )
    counts = counts[
        np.lexsort([counts["home"], -counts["frequency"], counts["set_id"]])
    ]

    by_set = Ragged(counts["home"], run_bounds(counts["set_id"]))
    cumulative = prefix_sums(counts["n_held"])
    sizes = sets["n_shingles"].to_numpy()[np.searchsorted(ids, counts["set_id"])]
    in_prefix = (
        100 * (cumulative[1:] - cumulative[by_set.offsets[by_set.rows]])
        >= percent * sizes
    )
    homes = np.unique(
        np.stack([counts["set_id"], sizes, counts["home"]])[:, in_prefix], axis=1
    )
    yield pa.record_batch(list(homes), ["set_id", "n_shingles", "home"])


def _aggregate_shingle_counts(
    set_ids: np.ndarray, frequencies: np.ndarray, homes: np.ndarray
) -> pa.RecordBatch:
    table = pa.table({"set_id": set_ids, "frequency": frequencies, "home": homes})
    counts = table.group_by(table.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return pa.record_batch(
        [column.combine_chunks() for column in counts.columns],
        [*table.column_names, "n_held"],
    )
