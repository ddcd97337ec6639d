"""Split a corpus into shards of nearly equal size using sample-based range partitioning.

Rows are sorted by text hash, then by id, which randomises the corpus order and keeps duplicate texts adjacent.
A size-weighted sample of the sort keys gives the boundaries of many small ranges, whose exact sizes are then computed.
Ranges that are too large for one task or overflow their shard are resampled and split again.
Only samples and per-range statistics are collected to the driver; there are about 40 ranges per shard and 2 per GB.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.llm.expressions import (
    collection_lit,
    count_at_most,
    text_hash,
    deterministic_uniform,
    clean_text,
)
from rosterspan.storage import stage

PARTS_PER_SPLIT = 16
SAMPLES_PER_PART = 16
MAX_PARTS_PER_DRAW = 50_000
MAX_RANGE_BYTES = 1 << 30

_KEY_FIELDS = ("text_hash", "id", "copy")
_INT64_MIN = -(1 << 63)

SortKey = tuple[int, int, int]


class _RangeStats(NamedTuple):
    """Row count, total size and min/max sort key of the range between two splitters."""

    number: int
    n_rows: int
    size: int
    first: SortKey
    last: SortKey

    @property
    def depth(self) -> int:
        """Index of the first sort key field that varies within the range."""
        return [low == high for low, high in zip(self.first, self.last)].index(False)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    columns: Sequence[Column | str] = ("*",),
    tolerance: float = 0.005,
    max_range_bytes: int = MAX_RANGE_BYTES,
) -> DataFrame:
    """Assign each (``doc_id``, ``text``) row a ``shard`` and a ``slot``, its zero-based position in that shard.

    Returns ``columns`` plus ``size``, ``shard`` and ``slot``, overwriting any columns with those names. A row's size is
    the UTF-8 byte length of its text plus one, so null and empty texts have size 1. Each shard boundary is within
    ``tolerance`` times the target shard size, or within half a row, of its ideal position.

    Duplicate texts share a shard unless that would exceed the tolerance, in which case even identical rows are split
    across shards. Null ids sort first. The result is independent of input partitioning, except among identical rows.
    Some shards are empty if a text is larger than a shard or there are fewer rows than shards. Empty input returns an
    empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_INT64_MIN))
    key = F.struct(
        text_hash(), doc_id.alias("id"), F.monotonically_increasing_id().alias("copy")
    )
    size = F.octet_length(clean_text()).cast("long") + 1
    rows = stage(
        docs.select(
            F.struct(*columns).alias("row"), key.alias("key"), size.alias("size")
        ),
        "shard-rows",
    )

    splitters: list[SortKey] = []
    ranges = _collect_range_stats(rows, splitters)
    shard_size = sum(stats.size for stats in ranges) / n_shards
    for iteration in count():
        ranges_to_split = _select_ranges_to_split(
            ranges, shard_size, tolerance, max_range_bytes
        )
        if not ranges_to_split:
            break
        splitters = sorted(
            {
                *splitters,
                *_draw_splitters(rows, splitters, ranges_to_split, seed=iteration),
            }
        )
        ranges = _collect_range_stats(rows, splitters)

    assignments = collection_lit(
        _assign_ranges_to_shards(ranges, len(splitters) + 1, shard_size),
        "array<struct<shard: int, first_slot: long>>",
    )
    assignment = assignments[F.col("range")]
    slot = (
        assignment["first_slot"]
        + F.row_number().over(Window.partitionBy("range").orderBy("key"))
        - 1
    )
    sharded_row = (
        F.col("row")
        .withField("size", F.col("size"))
        .withField("shard", assignment["shard"])
    )
    return (
        _with_range_id(rows, splitters)
        .repartitionByRange("range")
        .withColumn("slot", slot)
        .select(sharded_row.withField("slot", F.col("slot")).alias("row"))
        .select("row.*")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write ``docs`` and their slots as Parquet, partitioned by ``shard``. Fails if ``path`` already exists."""
    assign_shards(docs, n_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _with_range_id(rows: DataFrame, splitters: list[SortKey]) -> DataFrame:
    keys = [dict(zip(_KEY_FIELDS, splitter)) for splitter in splitters]
    boundaries = collection_lit(
        keys, f"array<{rows.schema['key'].dataType.simpleString()}>"
    )
    return rows.withColumn(
        "range", count_at_most(boundaries, len(splitters), F.col("key"))
    )


def _collect_range_stats(
    rows: DataFrame, splitters: list[SortKey]
) -> list[_RangeStats]:
    stats_df = (
        _with_range_id(rows, splitters)
        .groupBy("range")
        .agg(F.count("*"), F.sum("size"), F.min("key"), F.max("key"))
    )
    return sorted(
        _RangeStats(*fields, tuple(min_key), tuple(max_key))
        for *fields, min_key, max_key in stats_df.collect()
    )


def _select_ranges_to_split(
    ranges: list[_RangeStats], shard_size: float, tolerance: float, max_range_bytes: int
) -> dict[_RangeStats, int]:
    """Return the next ranges to split and their target part counts, which total at most ``MAX_PARTS_PER_DRAW``."""
    max_size = min(max_range_bytes, shard_size / 8)
    offset = 0
    parts = {}
    remaining_parts = MAX_PARTS_PER_DRAW
    for stats in ranges:
        shard_end = (offset // shard_size + 1) * shard_size
        overflow = min(shard_end - offset, offset + stats.size - shard_end)
        if (
            remaining_parts
            and stats.n_rows > 1
            and (stats.size > max_size or overflow > tolerance * shard_size)
        ):
            parts[stats] = min(
                max(PARTS_PER_SPLIT, math.ceil(2 * stats.size / max_size)),
                remaining_parts,
            )
            remaining_parts -= parts[stats]
        offset += stats.size
    return parts


def _draw_splitters(
    rows: DataFrame, splitters: list[SortKey], parts: dict[_RangeStats, int], seed: int
) -> list[SortKey]:
    """Sample keys that split each range in ``parts`` into subranges of roughly equal size.

    Each range's rows are hashed into buckets (``lanes``), and one row per bucket is sampled with probability
    proportional to its size by taking the minimum exponential score. Expressing this as an aggregation enables a
    map-side combine and bounds the result size regardless of key skew.
    """
    sampling_plans = [None] * (len(splitters) + 1)
    for stats, n_parts in parts.items():
        sampling_plans[stats.number] = {
            "lanes": n_parts * SAMPLES_PER_PART,
            "identical": _KEY_FIELDS[stats.depth] == "copy",
        }
    plan = collection_lit(
        sampling_plans, "array<struct<lanes: long, identical: boolean>>"
    )[F.col("range")]
    row_hash = F.xxhash64(
        F.lit(seed),
        "key.text_hash",
        "key.id",
        F.when(plan["identical"], F.col("key.copy")),
    )
    sampled_df = (
        _with_range_id(rows, splitters)
        .where(plan.isNotNull())
        .groupBy("range", F.pmod(row_hash, plan["lanes"]))
        .agg(
            F.min_by("key", -F.log(deterministic_uniform(row_hash)) / F.col("size")),
            F.sum("size"),
        )
    )
    samples = defaultdict(list)
    for range_id, _, key, weight in sampled_df.collect():
        samples[range_id].append((tuple(key), weight))
    return [
        key
        for stats, n_parts in parts.items()
        for key in _select_splitters(samples[stats.number], stats, n_parts)
    ]


def _select_splitters(
    sample: list[tuple[SortKey, int]], stats: _RangeStats, n_parts: int
) -> list[SortKey]:
    """Return splitters at the sample's weighted quantiles, plus one before the last key so the range always shrinks.

    Each splitter is rounded down to the start of its key prefix, so duplicate texts are only split once they occupy a
    range of their own. A prefix spanning several quantiles also gets a splitter at its end, isolating it in one pass.
    """
    keys, weights = zip(*sorted(sample))
    cum_weights = np.cumsum(weights)
    prefix_len = stats.depth + 1
    prefix_counts = Counter(
        keys[i][:prefix_len]
        for i in np.searchsorted(
            cum_weights, np.arange(1, n_parts) / n_parts * cum_weights[-1]
        )
    )
    last_prefix = stats.last[:prefix_len]
    hot_prefix_ends = [
        (*prefix[:-1], prefix[-1] + 1)
        for prefix, n in prefix_counts.items()
        if n > 1 and prefix < last_prefix
    ]
    return [
        prefix + (_INT64_MIN,) * (len(_KEY_FIELDS) - prefix_len)
        for prefix in [*prefix_counts, *hot_prefix_ends, last_prefix]
    ]


def _assign_ranges_to_shards(
    ranges: list[_RangeStats], n_ranges: int, shard_size: float
) -> list[dict | None]:
    """Return the shard containing each range's midpoint and the slot of its first row, indexed by range id."""
    assignments = [None] * n_ranges
    shard_row_counts = defaultdict(int)
    offset = 0
    for stats in ranges:
        shard = int((offset + stats.size / 2) // shard_size)
        assignments[stats.number] = {
            "shard": shard,
            "first_slot": shard_row_counts[shard],
        }
        shard_row_counts[shard] += stats.n_rows
        offset += stats.size
    return assignments
