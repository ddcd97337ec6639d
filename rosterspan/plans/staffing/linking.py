"""Match historical slots to the standby activities booked for them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.operators.groups import join_groups
from rosterspan.operators.joins import point_join
from rosterspan.operators.periods import LOCAL
from rosterspan.operators.sweeps import WindowFrame, RunningAggregate, sweep_at
from rosterspan.plans.availability.slots import BAND, BAND_GRID, with_band
from rosterspan.rules import Rules
from rosterspan.storage import checkpoint

_SLOT_TIME_KEYS = ["person_id", *LOCAL]


def find_nearest_standby(
    standby_slot: DataFrame, standby_starts: DataFrame, rules: Rules
) -> DataFrame:
    """For each slot, count the assignee's standbys starting within its tolerance band and find the nearest.

    To avoid a pairwise join, the count is the difference between running counts at the band's boundaries.
    The nearest standby is either the last one before the slot start or the first one after it.
    """
    starts = checkpoint(
        standby_starts.select("person_id", "status_id", "status_begin_local").distinct()
    )
    bands = with_band(
        standby_slot.select(*_SLOT_TIME_KEYS).dropna().distinct(), rules
    ).where(BAND.is_proper())
    # Clamp the lookup time, since the band of an inverted slot may end before the slot begins.
    bands = checkpoint(
        bands.withColumn(
            "aim", F.least("begin_local", times.previous_timestamp(BAND.end))
        )
    )

    events = starts.withColumns(
        {
            "one": F.lit(1),
            "as_next": F.struct("status_begin_local", "status_id"),
            "as_previous": F.struct(
                "status_begin_local",
                F.bitwise_not("status_id").alias("order"),
                "status_id",
            ),
        }
    )
    probes = {
        BAND.begin: {"before_band": RunningAggregate(F.sum, "one", WindowFrame.BEFORE)},
        BAND.end: {"through_band": RunningAggregate(F.sum, "one", WindowFrame.BEFORE)},
        "aim": {
            "previous": RunningAggregate(F.max, "as_previous"),
            "next": RunningAggregate(F.min, "as_next", WindowFrame.AT_OR_AFTER),
        },
    }
    band_aggregates = sweep_at(
        bands, events, ["person_id"], "status_begin_local", probes
    )
    matches = band_aggregates.join(
        _count_duplicate_starts(starts, bands), _SLOT_TIME_KEYS, "left"
    ).select(
        *_SLOT_TIME_KEYS,
        F.expr(
            "coalesce(through_band, 0) - coalesce(before_band, 0) - coalesce(repeats, 0) AS matches"
        ),
        F.least(_neighbour_if_in_band("previous"), _neighbour_if_in_band("next")).alias(
            "nearest"
        ),
    )
    return join_groups(standby_slot, matches, _SLOT_TIME_KEYS, "left").selectExpr(
        "slot_id",
        "coalesce(matches, 0) AS matches",
        "nearest.status_id",
        "nearest.status_begin_local",
    )


def _neighbour_if_in_band(neighbour_col: str) -> Column:
    """Return the neighbouring standby as a struct sortable by distance from the slot start, or null outside the band."""
    begin = F.col(f"{neighbour_col}.status_begin_local")
    candidate = F.struct(
        F.abs(begin - F.col("begin_local")).alias("distance"),
        begin,
        f"{neighbour_col}.status_id",
    )
    return F.when((F.col(BAND.begin) <= begin) & (begin < F.col(BAND.end)), candidate)


def _count_duplicate_starts(starts: DataFrame, bands: DataFrame) -> DataFrame:
    """Count the starts in each band that follow another start of the same status in that band.

    A status only has multiple starts when a superseded version was left open.
    """
    status_window = Window.partitionBy("person_id", "status_id").orderBy(
        "status_begin_local"
    )
    duplicate_starts = (
        starts.withColumn(
            "previous_start", F.lag("status_begin_local").over(status_window)
        )
        .where("previous_start IS NOT NULL")
        .groupBy("person_id", "previous_start", "status_begin_local")
        .count()
    )
    return (
        point_join(
            duplicate_starts,
            bands,
            ["person_id"],
            "status_begin_local",
            BAND,
            grid=BAND_GRID,
        )
        .where(F.col("previous_start") >= F.col(BAND.begin))
        .groupBy(*_SLOT_TIME_KEYS)
        .agg(F.sum("count").alias("repeats"))
    )
