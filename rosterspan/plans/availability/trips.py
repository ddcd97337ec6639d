"""Duties, whole trips and layovers as of each run's snapshot."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.crew import CATEGORY, is_operated, is_not_deleted
from rosterspan.operators.groups import join_groups
from rosterspan.operators.periods import UTC, Period
from rosterspan.plans.activities import with_duty_period
from rosterspan.plans.availability.runs import PERSON_KEYS, BidCalendar, Runs
from rosterspan.rules import Rules
from rosterspan.sources.tables import Tables
from rosterspan.storage import checkpoint_lookup

# The codes that downstream planners expect for a whole trip and for a layover.
TRIP_CODE = "xROTN"
LAYOVER_CODE = "xROTN_LYVRRST"

TRIP_TABLES = ("trip", "trip_duty", "trip_leg")
# Sort-merge joins sort by the keys in this order, which is fastest with the high-cardinality key first.
TRIP_KEYS = ["trip_id", "run_date"]
DUTY_KEYS = [*TRIP_KEYS, "duty_seq"]
# Identifies a pilot's pairing across all trip ids it has been issued under.
PAIRING_KEYS = (*PERSON_KEYS, *CATEGORY, "bid_period", "pairing_no", "trip_date")
LEG_IDS = ("flight_leg_id", "flight_history_id", "ground_leg_id", "other_leg_id")

_PERSON_DUTY_KEYS = (*DUTY_KEYS, "person_id", "bid_period", "pairing_no", "trip_date")
_LAYOVER = Period("layover_begin_utc", "layover_end_utc")


class TripSnapshot(NamedTuple):
    """Per-run snapshots of the three trip tables. The ``nearby`` predicate selects the trips in a run's scope."""

    trips: DataFrame
    duties: DataFrame
    legs: DataFrame
    nearby: Column

    @classmethod
    def read(
        cls,
        tables: Tables,
        calendar: BidCalendar,
        runs: Runs,
        rules: Rules,
        people: DataFrame | None = None,
    ) -> "TripSnapshot":
        """Read snapshots of the relevant trips, optionally restricted to the ``PERSON_KEYS`` in ``people``.

        A trip in any bid period is relevant if it shares its pairing number and date with a nearby trip. The ids are
        resolved first, so the remaining history is neither joined nor replicated per run. Date and id range filters
        are pushed down to the scans to skip old files.
        """
        period_names = {
            run: calendar.names(run.target_day, rules.trip_margin_days) for run in runs
        }
        trips, duties, legs = (
            versions.where(runs.is_visible_to_any())
            for versions in tables.open(*TRIP_TABLES)
        )
        planned_trips = trips.where(
            F.col("bid_period").isin(sorted(set().union(*period_names.values())))
        )
        trips = trips.where(_build_range_filter(planned_trips, "trip_date"))
        in_id_range = _build_range_filter(trips, "trip_id")
        duties, legs = duties.where(in_id_range), legs.where(in_id_range)
        trip_ids = join_groups(
            trips, planned_trips, ["pairing_no", "trip_date"], "left_semi"
        ).select("trip_id")
        if people is not None:
            legs = join_groups(legs, people, ["person_id"], "left_semi")
            trip_ids = trip_ids.join(legs, "trip_id", "left_semi")
        trip_ids = checkpoint_lookup(trip_ids)

        filtered_tables = [
            versions.join(trip_ids, "trip_id", "left_semi")
            for versions in (trips, duties, legs)
        ]
        trips, duties, legs = map(runs.snapshot, filtered_tables)
        if people is not None and len(period_names) > 1:
            legs = join_groups(legs, people, PERSON_KEYS, "left_semi")
        return cls(
            trips,
            duties,
            legs,
            runs.value(lambda run: F.col("bid_period").isin(period_names[run])),
        )


def build_leg_periods(snapshot: TripSnapshot, categories: DataFrame) -> DataFrame:
    """Return one row per leg that a pilot works, with its duty period. Duplicate source rows fan out in the joins."""
    legs = _join_crew_duties(
        snapshot,
        _get_planned_trips(snapshot),
        snapshot.legs.where(is_not_deleted()),
        categories,
    )
    periods = _build_duty_periods(legs).select(*_PERSON_DUTY_KEYS, *UTC)
    return (
        join_groups(legs, periods, _PERSON_DUTY_KEYS)
        .select(*PAIRING_KEYS, "trip_id", "duty_seq", "leg_seq", *LEG_IDS, *UTC)
        .fillna(-1, list(LEG_IDS))
    )


def build_pairing_periods(snapshot: TripSnapshot, categories: DataFrame) -> DataFrame:
    """Return one period per pilot and pairing, from the first report to the last release.

    This gives the outer bounds of ``build_leg_periods`` without computing leg-level rows.
    """
    crew = (
        snapshot.legs.where(is_not_deleted()).select(*DUTY_KEYS, "person_id").distinct()
    )
    duties = _join_crew_duties(
        snapshot, _get_planned_trips(snapshot).distinct(), crew, categories
    )
    # Aggregate a duty's bounds across all of a pilot's tied categories, then explode to one row per category.
    category_set = F.collect_set(F.struct(*CATEGORY)).alias("categories")
    return (
        _build_duty_periods(duties, category_set)
        .select("*", F.inline("categories"))
        .groupBy(*PAIRING_KEYS)
        .agg(F.min("begin_utc").alias("begin_utc"), F.max("end_utc").alias("end_utc"))
    )


def trip_entries(snapshot: TripSnapshot, categories: DataFrame) -> DataFrame:
    """Return the schedule entries derived from trips: each whole pairing and its layovers.

    A pairing's layovers come from every trip with the same number and date on which the pilot flies any leg.
    """
    # Expand each pairing into two rows: one for the whole trip and one to join to its layovers.
    entry_types = F.stack(
        F.lit(2), F.lit(TRIP_CODE), F.lit(0), F.lit(LAYOVER_CODE), F.lit(1)
    ).alias("code", "rest")
    return (
        build_pairing_periods(snapshot, categories)
        .select("*", entry_types)
        .join(
            _build_layovers(snapshot),
            ["pairing_no", "trip_date", *PERSON_KEYS, "rest"],
            "left",
        )
        .where(f"rest = 0 OR {_LAYOVER.begin} IS NOT NULL")
        .withColumns(
            {
                bound: F.coalesce(layover_bound, bound)
                for bound, layover_bound in zip(UTC, _LAYOVER)
            }
        )
        .select(*PAIRING_KEYS, "code", "rest", *UTC)
    )


def _build_range_filter(df: DataFrame, column: str) -> Column:
    low, high = df.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(F.lit(low), F.lit(high)) | F.isnull(column)


def _build_layovers(snapshot: TripSnapshot) -> DataFrame:
    crew = snapshot.legs.where(is_operated()).select(*TRIP_KEYS, "person_id").distinct()
    release = times.truncate_to_second("actual_release_utc")
    # Join the crew here to avoid a later many-to-many join of pilots and trips on a common pairing number.
    return (
        crew.join(
            snapshot.duties.where(
                "layover_minutes > 0 AND actual_release_utc IS NOT NULL"
            ),
            TRIP_KEYS,
        )
        .join(snapshot.trips.where(is_operated()), TRIP_KEYS)
        .select(
            *PERSON_KEYS,
            "pairing_no",
            "trip_date",
            F.lit(1).alias("rest"),
            release.alias(_LAYOVER.begin),
            (release + F.expr("make_dt_interval(0, 0, layover_minutes)")).alias(
                _LAYOVER.end
            ),
        )
    )


def _get_planned_trips(snapshot: TripSnapshot) -> DataFrame:
    return snapshot.trips.where(snapshot.nearby & is_not_deleted()).select(
        *TRIP_KEYS, "bid_period", "pairing_no", "trip_date"
    )


def _join_crew_duties(
    snapshot: TripSnapshot, trips: DataFrame, crew: DataFrame, categories: DataFrame
) -> DataFrame:
    return (
        join_groups(
            crew.join(snapshot.duties, DUTY_KEYS).join(trips, TRIP_KEYS),
            categories,
            PERSON_KEYS,
        )
        .where("CAST(sched_report_local AS DATE) <= expiry_date")
        .where("CAST(sched_release_local AS DATE) >= effective_date")
    )


def _build_duty_periods(duties: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one period per pilot and duty. If a duty has two versions in one snapshot, its period spans both."""
    return with_duty_period(
        duties.groupBy(*_PERSON_DUTY_KEYS).agg(
            F.min("sched_report_utc").alias("sched_report_utc"),
            F.max("actual_release_utc").alias("actual_release_utc"),
            *extra_aggs,
        )
    )
