"""Define the DAG of stages in a daily run and which stages are materialized for reuse."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rosterspan.operators.groups import join_groups
from rosterspan.plans.activities import classify_codes
from rosterspan.plans.availability import (
    inputs,
    listing,
    rest,
    schedule,
    slots,
    statuses,
    trips,
)
from rosterspan.plans.availability.runs import PERSON_KEYS, BidCalendar, Runs
from rosterspan.rules import DEFAULT_RULES, Rules
from rosterspan.sources.tables import Tables
from rosterspan.storage import broadcast_if_small, checkpoint, checkpoint_lookup, stage

_SCHEDULE_SOURCES = (
    "activity_status",
    "activity_code",
    "person_category",
    "bid_period",
    *trips.TRIP_TABLES,
)


class AvailabilityPlan:
    """The stages of one or more daily runs over a set of source tables.

    Each stage is built on first access and has a ``run_date`` column. Stages with multiple consumers are
    materialized at that point in the shared checkpoint directory; the others stay lazy::

        categories -+- activities ---+- schedule -+- windows -+- availability -+- quota
                    +- trip_entries -+            +- rests ---+                +- preferences
        slots
    """

    def __init__(
        self,
        tables: Tables,
        runs: Runs,
        rules: Rules = DEFAULT_RULES,
        people: DataFrame | None = None,
    ):
        self.tables = tables
        self.runs = runs
        self.rules = rules
        self._people = people

    def for_people(self, people: DataFrame) -> "AvailabilityPlan":
        """Return a plan restricted to ``people``, keyed by ``person_id`` and optionally ``run_date``.

        Their rows are the same as in the full plan, since each person's result is independent.
        """
        return self._variant(self.tables, people)

    def fetched(self) -> "AvailabilityPlan":
        """Return a plan that fetches the required rows of each database table once instead of once per stage."""
        source_filters = inputs.build_source_filters(
            self.calendar, self.runs, self.rules
        )
        return self._variant(self.tables.fetched(source_filters), self._people)

    def on_reserve(self, days: int | None = None) -> "AvailabilityPlan":
        """Return a plan restricted to people who could have a reserve window up to ``days`` after the run date."""
        activity_status = self.tables["activity_status"]
        people = statuses.find_people_with_reserve(
            activity_status, self.codes, self.runs, self.rules, days
        )
        return self.for_people(self._narrowed(people))

    @cached_property
    def calendar(self) -> BidCalendar:
        """The bid periods around the run dates."""
        return BidCalendar(self.tables["bid_period"], self.runs, self.rules)

    @cached_property
    def codes(self) -> DataFrame:
        """The activity codes with their rest flags."""
        return classify_codes(self.tables["activity_code"], self.rules)

    @cached_property
    def category_rows(self) -> DataFrame:
        """The category rows in effect on the target day, including duplicates."""
        return self._narrowed(
            statuses.get_effective_categories(self.tables["person_category"], self.runs)
        )

    @cached_property
    def categories(self) -> DataFrame:
        """The distinct categories in effect on the target day. People without a category have no schedule."""
        return checkpoint_lookup(self.category_rows.distinct())

    @cached_property
    def activities(self) -> DataFrame:
        """The unmerged activities around the target day, materialized for schedule and rest if ``people`` is set.

        Multi-run plans materialize each status once instead of once per run.
        """
        activity_status = self.tables["activity_status"]
        if self._people is not None and len(self.runs.dates) > 1:
            return self.activities_from(activity_status, store_statuses=True)
        activities = self.activities_from(activity_status)
        return activities if self._people is None else checkpoint(activities)

    @cached_property
    def trip_snapshot(self) -> trips.TripSnapshot:
        """Trips, duties and legs as of the snapshot time."""
        people = None if self._people is None else self.categories
        return trips.TripSnapshot.read(
            self.tables, self.calendar, self.runs, self.rules, people
        )

    @cached_property
    def trip_entries(self) -> DataFrame:
        """Each pilot's whole trips and layovers."""
        return trips.trip_entries(self.trip_snapshot, self.categories)

    @cached_property
    def entries(self) -> DataFrame:
        """Each pilot's merged activities, trips and layovers."""
        self.tables.open(*_SCHEDULE_SOURCES)
        return schedule.build_schedule(
            self.activities, self.trip_entries, self.runs.variants
        )

    @cached_property
    def schedule(self) -> DataFrame:
        """The schedule entries, materialized once for downstream stages."""
        return stage(self.entries, "schedule")

    @cached_property
    def windows(self) -> DataFrame:
        """All future periods of free reserve time."""
        return schedule.find_free_reserve_windows(self.schedule, self.runs, self.rules)

    @cached_property
    def rests(self) -> DataFrame:
        """Each pilot's contiguous rest periods that were known in advance."""
        return rest.merge_prospective_rest(
            rest.build_rest_periods(self.activities, self.schedule, self.runs.variants),
            self.rules,
        )

    @cached_property
    def availability(self) -> DataFrame:
        """The pilots who can take standby on the target day."""
        candidate_plan = self._candidates
        return checkpoint(
            candidate_plan.list_available(
                candidate_plan.activities,
                candidate_plan.schedule,
                candidate_plan.windows,
            )
        )

    @cached_property
    def listed_windows(self) -> DataFrame:
        """The windows selected for the availability list, with their exact bounds in UTC."""
        candidate_plan = self._candidates
        selected_windows, _ = candidate_plan._choose(
            candidate_plan.activities, candidate_plan.schedule, candidate_plan.windows
        )
        return selected_windows

    @cached_property
    def quota(self) -> DataFrame:
        """The availability list with seniority numbers and remaining quota."""
        quotas, seniority = self.tables.open("monthly_quota", "seniority")
        return listing.with_quota(
            self.availability, quotas, seniority, self.calendar, self.runs
        )

    @cached_property
    def preferences(self) -> DataFrame:
        """The available pilots' offers for the target day."""
        requests, categories = self.tables.open("standby_request", "person_category")
        return listing.preferences(
            requests, categories, self.availability, self.runs, self.rules
        )

    @cached_property
    def slots(self) -> DataFrame:
        """The upcoming slots that are open or still assigned."""
        sources = self.tables.open("standby_slot", "activity_status", "activity_code")
        return slots.get_open_or_assigned_slots(*sources, self.runs, self.rules)

    def activities_from(
        self, activity_status: DataFrame, store_statuses: bool = False
    ) -> DataFrame:
        """Build ``activities`` from the given status rows, which need not come from the plan's tables."""
        return statuses.get_pilot_activities(
            activity_status,
            self.codes,
            self.categories,
            self.calendar,
            self.runs,
            self.rules,
            store_statuses,
        )

    def list_available(
        self, activities: DataFrame, entries: DataFrame, windows: DataFrame
    ) -> DataFrame:
        """Build the availability list from the given activities and their derived schedule entries and windows."""
        selected_windows, entries = self._choose(activities, entries, windows)
        standby_counts = schedule.count_standbys(
            entries, self.calendar, self.runs, self.rules
        )
        return listing.build_availability_list(
            selected_windows, standby_counts, self.runs, self.rules
        )

    @cached_property
    def _candidates(self) -> "AvailabilityPlan":
        self.tables.open(*_SCHEDULE_SOURCES, "person")
        return self.on_reserve(days=1)

    def _choose(
        self, activities: DataFrame, entries: DataFrame, windows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the selected windows and the schedule entries of people with a usable window.

        Rest is the most expensive stage, so it is computed only for those people.
        """
        usable_windows = checkpoint(
            listing.filter_usable_windows(windows, self.tables["person"], self.rules)
        )
        people = broadcast_if_small(usable_windows.select(*PERSON_KEYS))
        activities, entries = (
            join_groups(df, people, PERSON_KEYS, "left_semi")
            for df in (activities, entries)
        )
        rests = rest.merge_prospective_rest(
            rest.build_rest_periods(activities, entries, self.runs.variants), self.rules
        )
        flagged_windows = rest.flag_violations(
            usable_windows, rest.merge_valid_spans(rests)
        )
        return (
            listing.select_pilot_windows(
                flagged_windows, self.calendar, self.runs, self.rules
            ),
            entries,
        )

    def _variant(self, tables: Tables, people: DataFrame | None) -> "AvailabilityPlan":
        plan = AvailabilityPlan(tables, self.runs, self.rules, people)
        plan.calendar = self.calendar
        return plan

    def _narrowed(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._people is None
            else join_groups(df, self._people, self._people.columns, "left_semi")
        )


def build_plan(
    spark: SparkSession, location: str, run_date: date, rules: Rules = DEFAULT_RULES
) -> AvailabilityPlan:
    """Build the plan for a single run over the source tables under ``location``."""
    return AvailabilityPlan(
        Tables(spark, location), Runs.on(run_date, rules=rules), rules
    )
