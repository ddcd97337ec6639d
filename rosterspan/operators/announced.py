"""Find contiguous intervals that were announced before they began.

Each segment has a period and an announcement time. Segments that merge together form a block, and each
segment in a block serves once as an *anchor*. An anchor's *members* are the segments in its block that
begin no earlier than the anchor, were announced before it began, and begin after it was announced.
Merging an anchor's members produces intervals, timestamped with the members' latest announcement time.
Only the maximal intervals (those not contained in another) are kept, each with its latest timestamp.

Two properties avoid enumerating the members. First, only *eligible* segments, announced before they begin, can be
members, and no anchor extends an interval further than the interval's first segment does as an anchor. Each
eligible segment therefore has one candidate interval, from its start to the first instant its own members do not
cover. Second, a maximal interval's latest timestamp is the last announcement of any eligible segment in the block
before the interval begins, because that segment is a member of an anchor that also produces the whole interval.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.operators.groups import (
    repartition_by_keys,
    join_groups,
    with_hash_prefix,
)
from rosterspan.operators.joins import point_join
from rosterspan.operators.periods import UTC, Period, merge, assign_merge_group_ids
from rosterspan.operators.precedence import flatten
from rosterspan.operators.sweeps import (
    WindowFrame,
    RunningAggregate,
    drop_contained_periods,
    sweep_at,
)
from rosterspan.operators.uncovered import first_uncovered
from rosterspan.shipping import ship_package
from rosterspan.storage import checkpoint

SKEW_THRESHOLD = 256

_SEGMENT_PERIOD = Period("_begin", "_end")
_BLOCK_PERIOD = Period("_block", "_block_end")
_ANCHOR_PERIOD = Period("_since", "_until")


def find_announced_intervals(
    segments: DataFrame,
    keys: Sequence[str],
    known: str,
    period: Period = UTC,
    crowded_above: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Return the maximal announced intervals per non-null key, with the announcement time in column ``known``.

    For small keys, each segment scans its entire block, using a single shuffle. That scan is quadratic,
    so skewed keys with more than ``crowded_above`` segments use an equivalent sweep over weekly buckets.
    """
    segments = checkpoint(
        segments.select(*keys, *period, known).toDF(*keys, *_SEGMENT_PERIOD, "_known")
    )
    skewed_keys = (
        segments.groupBy(*keys)
        .count()
        .where(F.col("count") > crowded_above)
        .drop("count")
    )
    if skewed_keys.isEmpty():
        intervals = _find_intervals_for_small_keys(segments, keys)
    else:
        small_key_intervals = _find_intervals_for_small_keys(
            join_groups(segments, skewed_keys, keys, "left_anti"), keys
        )
        skewed_key_intervals = _find_intervals_for_skewed_keys(
            checkpoint(
                join_groups(segments, skewed_keys, keys, "left_semi").distinct()
            ),
            keys,
        )
        intervals = small_key_intervals.unionByName(skewed_key_intervals)
    return intervals.toDF(*keys, *period, known)


def _find_intervals_for_small_keys(
    segments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Each task sorts its segments several times, so its memory use is many times their shuffle size.
    segments, keys = with_hash_prefix(repartition_by_keys(segments, keys), keys)
    block_window = Window.partitionBy(*keys, "_block").orderBy("_begin")
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_segments = F.collect_list(F.struct(*_SEGMENT_PERIOD, "_known")).over(
        full_window
    )
    extend_sql = "IF(piece._known < _begin AND piece._begin BETWEEN _begin AND reach, greatest(reach, piece._end), reach)"
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        assign_merge_group_ids(segments, keys, "_block", _SEGMENT_PERIOD)
        .where("_known < _begin")
        .withColumn("_timely", block_segments)
        .select(
            *keys,
            "_block",
            "_begin",
            F.expr(f"aggregate(_timely, _end, (reach, piece) -> {extend_sql}) AS _end"),
            F.expr(
                "array_max(filter(_timely._known, known -> known < _begin)) AS _stamp"
            ),
        )
        .withColumn("_reach", F.max("_end").over(preceding_window))
        .where("_reach IS NULL OR _reach < _end")
        .drop("_reach", "_block", "_hash")
    )


def _find_intervals_for_skewed_keys(
    segments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    block_keys = [*keys, "_block"]
    blocks = merge(segments, keys, _SEGMENT_PERIOD).withColumnsRenamed(
        _SEGMENT_PERIOD.renamed_to(_BLOCK_PERIOD)
    )
    eligible_df = checkpoint(
        point_join(
            segments.where("_known < _begin"), blocks, keys, "_begin", _BLOCK_PERIOD
        ).drop(_BLOCK_PERIOD.end)
    )
    earliest_ends = flatten(
        checkpoint(_compute_weekly_interval_ends(eligible_df, block_keys)),
        block_keys,
        F.col("_stop"),
        _ANCHOR_PERIOD,
    )
    anchors = eligible_df.select(*block_keys, "_begin").distinct()
    candidates = point_join(
        anchors,
        earliest_ends.withColumnRenamed("winner", "_end"),
        block_keys,
        "_begin",
        _ANCHOR_PERIOD,
    )
    intervals = checkpoint(
        drop_contained_periods(checkpoint(candidates), keys, _SEGMENT_PERIOD)
    )
    announcements = eligible_df.select(
        *block_keys, "_known", F.col("_known").alias("_at")
    )
    probes = {
        "_begin": {"_stamp": RunningAggregate(F.max, "_known", WindowFrame.BEFORE)}
    }
    return sweep_at(intervals, announcements, block_keys, "_at", probes).select(
        *keys, *_SEGMENT_PERIOD, "_stamp"
    )


def _compute_weekly_interval_ends(
    eligible_df: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """For each week and range of anchors, compute where their intervals would end if they extended into that week.

    A segment that ends exactly on a week boundary is also assigned to the next week, since an interval may end there.
    """
    weeks = F.sequence(
        times.grid_index("_begin", times.WEEK), times.grid_index("_end", times.WEEK)
    )
    weekly_segments = (
        eligible_df.withColumn("_week", F.explode(weeks))
        .withColumn("_week", times.grid_timestamp("_week", times.WEEK))
        .withColumn("_week_end", F.col("_week") + times.interval_lit(times.WEEK))
        .withColumn("_since", F.greatest(times.next_timestamp("_known"), "_block"))
        .withColumn("_owner", F.struct(*block_keys))
    )
    schema = weekly_segments.select(
        "_owner", *(F.col("_since").alias(name) for name in (*_ANCHOR_PERIOD, "_stop"))
    ).schema
    ship_package(eligible_df.sparkSession)
    interval_ends = weekly_segments.groupBy(*block_keys, "_week").applyInArrow(
        first_uncovered, schema
    )
    return interval_ends.select("_owner.*", *_ANCHOR_PERIOD, "_stop")
