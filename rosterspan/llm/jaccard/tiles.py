"""Compare the sets of a home bucket in size-banded tiles.

Similar sets have similar sizes, so each set is compared only with its own size band and the two adjacent ones. A large
band is split into blocks, and a tile pairs a block with itself or another block, so no task holds more than two blocks.
Within a tile, bitmap signatures give an upper bound on each overlap (Sandes, Teodoro and Melo, "Bitmap filter: speeding
up exact set similarity joins with bitwise operations", 2020), and only pairs that pass this filter are intersected.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.llm.batches import Ragged
from rosterspan.llm.cluster import Batches, map_groups
from rosterspan.llm.expressions import index_range
from rosterspan.llm.jaccard.shingles import intersection_sizes, build_shingle_sets
from rosterspan.operators.groups import join_groups

SETS_PER_BLOCK = 400
SHINGLES_PER_BLOCK = 400_000
BITS_PER_SHINGLE = 4


def plan_tiles(
    homes: DataFrame, percent: int, sets_per_block: int = SETS_PER_BLOCK
) -> DataFrame:
    """Return the tile assignments (``seats``) of each set that needs comparing.

    An assignment holds the ``tile``, the set's ``side`` (0 if a block is paired with itself, otherwise -1 or 1), and
    the set's ``earlier`` home buckets. Sets that share an earlier bucket are compared there, so each pair is compared
    once. Sets with the same ``clique`` in ``homes`` are known to be linked; they get their own blocks, which are never
    paired with each other.
    """
    # Bands are slightly wider than the maximum size ratio of similar sets, so rounding cannot skip a band.
    banded = homes.withColumn(
        "band", F.floor(F.log("n_shingles") / math.log(100.1 / percent))
    )
    blocks_needed = F.greatest(
        F.count("*") / sets_per_block, F.sum("n_shingles") / SHINGLES_PER_BLOCK
    )
    adjacent_window = Window.partitionBy("home").orderBy("band").rangeBetween(-1, 1)
    bands = (
        banded.groupBy("home", "band", "clique")
        .agg(
            F.count("*").alias("n_sets"),
            F.least(F.ceil(blocks_needed), F.count("*")).cast("int").alias("n_blocks"),
        )
        .withColumn(
            "near",
            F.collect_list(F.struct("band", "clique", "n_sets", "n_blocks")).over(
                adjacent_window
            ),
        )
        .withColumn("near", F.filter("near", _needs_comparison))
        .where(F.size("near") > 0)
    )
    preceding_window = (
        Window.partitionBy("set_id")
        .orderBy("home")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assignments = F.transform(
        "near",
        lambda other: F.transform(
            index_range(other["n_blocks"]), lambda i: _build_tile_assignment(other, i)
        ),
    )
    return (
        join_groups(banded, bands, ["home", "band", "clique"])
        .withColumn("earlier", F.collect_list("home").over(preceding_window))
        .groupBy("set_id")
        .agg(F.flatten(F.collect_list(F.flatten(assignments))).alias("seats"))
    )


def compare_tiles(assigned_sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Find the links among rows of ``set_id``, ``n_copies``, ``text`` and ``seats``.

    Each tile emits one row per linked set, with its ``n_links`` and a ``peer`` that represents its connected component
    within that tile. Output size therefore scales with the number of tile assignments, not the number of pairs.
    """
    assignments = assigned_sets.select("set_id", "n_copies", "text", F.inline("seats"))
    return map_groups(
        assignments,
        "tile",
        _compare,
        "set_id long, peer long, n_links long",
        width=width,
        percent=percent,
    )


def build_bitmap_signatures(sets: Ragged) -> np.ndarray:
    """Build a bitmap for each set, as a row of 64-bit words, in which every shingle flips the bit indexed by its hash.

    Each bit that differs between two bitmaps implies a shingle that is in only one of the sets.
    """
    n_words = math.ceil(BITS_PER_SHINGLE * sets.lengths.max() / 64)
    bits = sets.values % (64 * n_words)
    bitmaps = np.zeros(len(sets.lengths) * n_words, np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        sets.rows * np.int64(n_words) + (bits >> 6),
        (1 << (bits & 63)).view(np.uint64),
    )
    return bitmaps.reshape(-1, n_words)


def _needs_comparison(other: Column) -> Column:
    is_singleton = (other["band"] == F.col("band")) & (other["n_sets"] == 1)
    return ~other["clique"].eqNullSafe(F.col("clique")) | (
        F.isnull("clique") & ~is_singleton
    )


def _build_tile_assignment(other: Column, other_block: Column) -> Column:
    block_key = F.array("band", F.zeroifnull("clique"), F.pmod("set_id", "n_blocks"))
    other_key = F.array(other["band"], F.zeroifnull(other["clique"]), other_block)
    return F.struct(
        F.xxhash64(
            "home", F.least(block_key, other_key), F.greatest(block_key, other_key)
        ).alias("tile"),
        F.when(block_key < other_key, -1)
        .when(block_key > other_key, 1)
        .otherwise(0)
        .alias("side"),
        "earlier",
    )


def _compare(batches: Batches, width: int, percent: int) -> Batches:
    tile = pa.concat_batches(list(batches)).sort_by(
        [("side", "ascending"), ("set_id", "ascending")]
    )
    ids, n_copies, sides = (
        tile[name].to_numpy() for name in ("set_id", "n_copies", "side")
    )
    sets = build_shingle_sets(tile["text"], width)
    earlier_homes = Ragged.of_lists(tile["earlier"])
    sizes = sets.lengths
    bitmaps = build_bitmap_signatures(sets)
    peers = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    right_start = np.searchsorted(sides, 1)

    def meets_threshold(overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlaps >= percent * (size_sums - overlaps)

    for row in range(right_start):
        start = right_start if sides[row] else row + 1
        size_sums = sizes[start:] + sizes[row]
        hamming_distances = np.bitwise_count(bitmaps[start:] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        max_overlaps = np.minimum(
            (size_sums - hamming_distances) // 2, np.minimum(sizes[start:], sizes[row])
        )
        matches = start + np.flatnonzero(meets_threshold(max_overlaps, size_sums))
        if len(matches) and len(earlier_homes.row(row)):
            matches = matches[
                intersection_sizes(earlier_homes.row(row), earlier_homes.take(matches))
                == 0
            ]
        if len(matches):
            matches = matches[
                meets_threshold(
                    intersection_sizes(sets.row(row), sets.take(matches)),
                    sizes[matches] + sizes[row],
                )
            ]
        if len(matches):
            n_links[row] += n_copies[matches].sum()
            n_links[matches] += n_copies[row]
            merged_peers = np.union1d(peers[matches], peers[row])
            peers[np.isin(peers, merged_peers)] = merged_peers[0]
    yield pa.record_batch({"set_id": ids, "peer": peers, "n_links": n_links}).filter(
        n_links > 0
    )
