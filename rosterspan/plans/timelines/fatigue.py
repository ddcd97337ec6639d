"""Rest and duty time over the rest rule's lookback period.

Each duty is joined to the person's merged blocks within the lookback period. There are only a few
such blocks regardless of the number of source records, which limits join fan-out.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.columns import flag
from rosterspan.operators.joins import overlap_join
from rosterspan.operators.periods import UTC, Period, merge
from rosterspan.plans.availability.rest import VALID, build_validity_columns
from rosterspan.plans.timelines.history import PERSON_DUTY_KEYS
from rosterspan.rules import Rules

_BLOCK = Period("block_begin", "block_end")
_REST_GAP = Period("previous_block_end", "block_begin")
_LOOKBACK = Period("lookback_begin", "lookback_end")


def build_validity_spans(statuses: DataFrame, rules: Rules) -> DataFrame:
    """Return the spans in which recorded rest satisfies the rest rule, with the count of contributing ``rests``."""
    rests = merge(statuses.where("rest = 1"), ["person_id"]).withColumns(
        {**build_validity_columns(rules), "rests": F.lit(1)}
    )
    return merge(
        rests.where(VALID.is_proper()), ["person_id"], VALID, totals={"rests": F.sum}
    )


def audit_rest_rule(
    work_starts: DataFrame, bookings: DataFrame, rules: Rules
) -> DataFrame:
    """Add the longest rest gap in the lookback period before ``begin_utc`` and flag rest rule violations.

    ``work_starts`` must contain distinct rows for duties or other work that is also included in ``bookings``.
    """
    # All time before a person's first block is rest, but at most one lookback period of it can count.
    default_gap_begin = F.col(_BLOCK.begin) - times.interval_lit(rules.rest_lookback)
    work_blocks = _merge_into_blocks(bookings.where("rest = 0")).withColumn(
        _REST_GAP.begin, F.coalesce(_REST_GAP.begin, default_gap_begin)
    )
    # Blocks and their preceding gaps cover the timeline, so every start matches at least its own block.
    block_with_gap = Period(_REST_GAP.begin, _BLOCK.end)
    rest_seconds = F.greatest(
        times.seconds_between(*_REST_GAP.common(_LOOKBACK)), F.lit(0)
    )
    return (
        overlap_join(
            _with_lookback_period(work_starts, "begin_utc", rules),
            work_blocks,
            ["person_id"],
            _LOOKBACK,
            block_with_gap,
        )
        .groupBy(*work_starts.columns)
        .agg(F.max(rest_seconds).alias("longest_rest_seconds"))
        .withColumn(
            "violation_30_168",
            flag(F.col("longest_rest_seconds") < rules.required_rest // times.SECOND),
        )
    )


def compute_rolling_duty_time(duties: DataFrame, rules: Rules) -> DataFrame:
    """For each duty, compute total duty time in the lookback period up to its end, and the rest before the duty.

    Reads ``duties`` twice.
    """
    # A duty that starts mid-block overlaps or is adjacent to an earlier duty, so its preceding rest is zero.
    rest_before = F.when(
        F.col("begin_utc") == F.col(_BLOCK.begin), _REST_GAP.seconds()
    ).when(UTC.overlaps(_BLOCK), 0)
    return (
        overlap_join(
            _with_lookback_period(duties, "end_utc", rules),
            _merge_into_blocks(duties),
            ["person_id"],
            _LOOKBACK,
            _BLOCK,
        )
        .groupBy(*PERSON_DUTY_KEYS)
        .agg(
            F.sum(times.seconds_between(*_BLOCK.common(_LOOKBACK))).alias(
                "duty_seconds_168h"
            ),
            F.max(rest_before).alias("rest_before_seconds"),
        )
    )


def _merge_into_blocks(periods: DataFrame) -> DataFrame:
    previous_end = F.lag(_BLOCK.end).over(
        Window.partitionBy("person_id").orderBy(_BLOCK.begin)
    )
    blocks = merge(periods, ["person_id"]).withColumnsRenamed(UTC.renamed_to(_BLOCK))
    return blocks.withColumn(_REST_GAP.begin, previous_end)


def _with_lookback_period(duties: DataFrame, end_col: str, rules: Rules) -> DataFrame:
    end = F.col(end_col)
    return duties.withColumns(
        {
            _LOOKBACK.begin: end - times.interval_lit(rules.rest_lookback),
            _LOOKBACK.end: end,
        }
    )
