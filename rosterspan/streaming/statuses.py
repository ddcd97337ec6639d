"""Streaming jobs that consume activity status versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rosterspan.functions import times
from rosterspan.operators.groups import join_groups
from rosterspan.operators.versions import is_current, latest
from rosterspan.plans.activities import classify_codes
from rosterspan.plans.availability import schedule
from rosterspan.plans.availability.plan import AvailabilityPlan
from rosterspan.plans.availability.runs import Run, Runs
from rosterspan.plans.availability.statuses import is_upcoming, is_in_run_scope
from rosterspan.rules import DEFAULT_RULES, Rules
from rosterspan.sinks.keyed import KeyedTable
from rosterspan.sources.tables import Tables
from rosterspan.storage import checkpoint, checkpoint_lookup
from rosterspan.streaming.job import StreamJob, foreach_batch


class LiveAvailability(StreamJob):
    """Maintain one run's availability list from the status rows received so far.

    Trips and activities are keyed by person, and the list is recomputed only for the people in each micro-batch.
    """

    streams = ("activity_status",)

    def __init__(
        self, tables: Tables, location: str, run: Run, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(tables, location, rules)
        self._run = run
        self._plan = AvailabilityPlan(tables, Runs([run]), rules)
        self._activities = self._keyed_table("activities", ["person_id"])
        self._trips = self._keyed_table("trips", ["person_id"])
        self._list = self._keyed_table("availability", ["person_id"])

    def result(self) -> DataFrame:
        return self._list.read().drop("run_date")

    def _writer(self, statuses: DataFrame) -> DataStreamWriter:
        # Building the trips also materializes the plan's categories, which must outlive any single micro-batch.
        self._trips.overwrite(0, self._plan.trip_entries)
        return foreach_batch(
            statuses.where(is_in_run_scope(self._run, self._plan.calendar, self.rules)),
            self._apply,
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._list.has_applied(batch_id):
            return
        self._activities.append(batch_id, self._plan.activities_from(batch))
        stored_activities = self._activities.rows_of(batch)
        # People with no reserve for the target day have never been listed, so they can be skipped.
        is_reserve = (F.col("code") == self.rules.reserve_code) & is_upcoming(
            self._run, self.rules, days=1
        )
        person_ids = checkpoint_lookup(
            stored_activities.where(is_reserve).select("person_id").distinct()
        )
        activities = checkpoint(
            join_groups(stored_activities, person_ids, ["person_id"], "left_semi")
        )
        entries = checkpoint(
            schedule.build_schedule(activities, self._trips.rows_of(person_ids))
        )
        windows = schedule.find_free_reserve_windows(
            entries, self._plan.runs, self.rules
        )
        self._list.replace(
            batch_id,
            person_ids,
            self._plan.list_available(activities, entries, windows),
        )


class StandbyCounts(StreamJob):
    """Maintain standby counts per person and bid period as statuses are edited, cancelled or deleted.

    The latest begin time cannot be recovered from the aggregate once a standby is retracted. The job therefore also
    stores each status's latest version and each group's standbys, and re-aggregates the groups a batch affects.
    """

    streams = ("activity_status",)
    _GROUP = ("person_id", "bid_period")

    def result(self) -> DataFrame:
        return self._counts.read()

    @property
    def _counts(self) -> KeyedTable:
        return self._keyed_table("counts", self._GROUP)

    def _writer(self, statuses: DataFrame) -> DataStreamWriter:
        is_standby = (
            is_current()
            & F.expr("active = 'Y' AND begin_utc < end_utc")
            & (F.col("code") == self.rules.standby_code)
        )
        versions = statuses.join(
            classify_codes(self.tables["activity_code"], self.rules), "code_id", "left"
        )
        return foreach_batch(
            versions.select(
                "status_id",
                "valid_from",
                *self._GROUP,
                "begin_utc",
                is_standby.alias("is_standby")
            ),
            self._apply,
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        statuses = self._keyed_table("statuses", ["status_id"])
        standbys = self._keyed_table("standbys", self._GROUP)
        # Read the pre-batch table state so that a retry is idempotent if the job stops between writes.
        versions = (
            checkpoint(batch.unionByName(statuses.rows_of(batch, before=batch_id)))
            if batch_id
            else batch
        )
        latest_versions = checkpoint(latest(versions, ["status_id"]))
        affected_groups = versions.where("is_standby")
        current_standbys = latest_versions.where("is_standby")
        if batch_id:
            unchanged = standbys.rows_of(affected_groups, before=batch_id).join(
                latest_versions, "status_id", "left_anti"
            )
            current_standbys = checkpoint(current_standbys.unionByName(unchanged))
        aggregates = F.count("*").alias("standbys"), F.max("begin_utc").alias(
            "last_begin_utc"
        )
        statuses.replace(batch_id, latest_versions, latest_versions)
        standbys.replace(batch_id, affected_groups, current_standbys)
        self._counts.replace(
            batch_id,
            affected_groups,
            current_standbys.groupBy(*self._GROUP).agg(*aggregates),
        )


class ChangeRates(StreamJob):
    """Count status versions per ``valid_from`` hour and activity code."""

    streams = ("activity_status",)

    def result(self) -> DataFrame:
        return self._rates.read()

    @property
    def _rates(self) -> KeyedTable:
        return self._keyed_table("rates", ["hour_utc", "code"])

    def _writer(self, statuses: DataFrame) -> DataStreamWriter:
        hour = times.grid_timestamp(
            times.grid_index("valid_from", times.HOUR), times.HOUR
        )
        totals = (
            statuses.join(
                classify_codes(self.tables["activity_code"], self.rules),
                "code_id",
                "left",
            )
            .groupBy(hour.alias("hour_utc"), "code")
            .agg(
                F.count("*").alias("changes"),
                F.expr("count_if(active = 'N') AS inactive"),
            )
        )
        return foreach_batch(
            totals,
            lambda updates, batch_id: self._rates.replace(batch_id, updates, updates),
        )
