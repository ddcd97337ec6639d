"""Run dates, their snapshot timestamps, and the surrounding bid periods."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.columns import any_of
from rosterspan.operators.periods import Variants
from rosterspan.operators.versions import visible_at
from rosterspan.rules import DEFAULT_RULES, Rules

# Composite key that identifies a person within a run.
PERSON_KEYS = ("run_date", "person_id")


def date_range(first: date, last: date) -> list[date]:
    """Return all dates from ``first`` to ``last``, inclusive."""
    if last < first:
        raise ValueError(f"the dates from {first} to {last} end before they begin")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def local_to_utc(local_time: datetime, zone: str) -> datetime:
    """Convert a local time in ``zone`` to a naive UTC datetime."""
    return (
        local_time.replace(tzinfo=ZoneInfo(zone)).astimezone(UTC).replace(tzinfo=None)
    )


def explode_by_date(
    df: DataFrame, column: str, predicates: Mapping[date, Column]
) -> DataFrame:
    """Emit each row once for every date whose predicate it satisfies, with that date in ``column``."""
    filtered = df.where(any_of(predicates.values()))
    if len(predicates) == 1:
        (only_date,) = predicates
        return filtered.withColumn(column, F.lit(only_date))
    dates = F.array(
        *(F.when(predicate, F.lit(day)) for day, predicate in predicates.items())
    )
    return filtered.withColumn(column, F.explode(dates)).where(F.isnotnull(column))


@dataclass(frozen=True, order=True)
class Run:
    """A daily run that plans the next day from a snapshot of the sources at ``as_of``, in UTC.

    If set, ``started`` is the last-updated timestamp of the results, which distinguishes a rerun from the first run.
    """

    run_date: date
    as_of: datetime
    started: datetime | None = field(default=None, compare=False)

    @classmethod
    def on(cls, run_date: date, rules: Rules = DEFAULT_RULES) -> "Run":
        """Create the run for a date at the configured snapshot time."""
        return cls(
            run_date,
            local_to_utc(
                datetime.combine(run_date, rules.snapshot_time), rules.snapshot_zone
            ),
        )

    @property
    def target_day(self) -> date:
        """The day being planned."""
        return self.run_date + timedelta(days=1)

    @property
    def updated(self) -> datetime:
        """The last-updated timestamp of the results: ``started`` if set, otherwise ``as_of``."""
        return self.started or self.as_of


class Runs:
    """A batch of runs computed by a single plan, at most one per date."""

    def __init__(self, runs: Iterable[Run]):
        self._runs = sorted(set(runs))
        self.dates = [run.run_date for run in self._runs]
        self.variants = Variants("run_date", self.dates)
        if not self._runs or len(set(self.dates)) < len(self.dates):
            raise ValueError(
                "expected at least one run, and only one snapshot instant per run date"
            )

    @classmethod
    def on(cls, *run_dates: date, rules: Rules = DEFAULT_RULES) -> "Runs":
        """Create the runs for the given dates at the configured snapshot time."""
        return cls(Run.on(run_date, rules) for run_date in run_dates)

    def __iter__(self) -> Iterator[Run]:
        return iter(self._runs)

    def select(self, df: DataFrame, predicate: Callable[[Run], Column]) -> DataFrame:
        """Emit each row once for every run for which it satisfies ``predicate``, tagged with ``run_date``."""
        return explode_by_date(
            df, "run_date", {run.run_date: predicate(run) for run in self}
        )

    def snapshot(
        self, versions: DataFrame, predicate: Callable[[Run], Column] | None = None
    ) -> DataFrame:
        """Apply ``select`` to a versioned table, restricting each run to its own snapshot."""
        if predicate is None:
            return self.select(versions, lambda run: visible_at(run.as_of))
        return self.select(versions, lambda run: visible_at(run.as_of) & predicate(run))

    def is_visible_to_any(self) -> Column:
        """Return whether a version is in the snapshot of at least one run."""
        return any_of(visible_at(run.as_of) for run in self)

    def value(self, build_expr: Callable[[Run], Column]) -> Column:
        """Return a column that evaluates to ``build_expr(run)`` for each row's run."""
        if len(self._runs) == 1:
            return build_expr(self._runs[0])
        return F.coalesce(
            *(
                F.when(F.col("run_date") == run.run_date, build_expr(run))
                for run in self
            )
        )

    def as_of(self) -> Column:
        """Return the snapshot timestamp of each row's run."""
        return self.value(lambda run: times.timestamp_ntz_lit(run.as_of))

    def updated(self) -> Column:
        """Return the last-updated timestamp of each row's run."""
        return self.value(lambda run: times.timestamp_ntz_lit(run.updated))


class BidPeriod(NamedTuple):
    """A scheduling month with inclusive start and end dates."""

    name: str
    start_date: date
    end_date: date


class BidCalendar:
    """The bid periods near the runs' target days.

    They are collected to the driver up front, so that predicates built from them use literals and can be
    pushed down to the Parquet scans. Their number depends on the date range of the runs, not on data volume.
    """

    def __init__(self, bid_period: DataFrame, runs: Runs, rules: Rules):
        margin = timedelta(days=max(rules.status_margin_days, rules.trip_margin_days))
        target_days = [run.target_day for run in runs]
        nearby = bid_period.where(
            (F.col("role") == rules.role)
            & (F.col("start_date") <= max(target_days) + margin)
            & (F.col("end_date") >= min(target_days) - margin)
        )
        self._periods = [
            BidPeriod(row.bid_period, row.start_date, row.end_date)
            for row in nearby.collect()
        ]

    def covering(self, day: date, margin_days: int = 0) -> list[BidPeriod]:
        """Pad each period by ``margin_days`` on both sides and return the padded periods that cover ``day``."""
        margin = timedelta(days=margin_days)
        padded_periods = (
            BidPeriod(
                name,
                max(start, date.min + margin) - margin,
                min(end, date.max - margin) + margin,
            )
            for name, start, end in self._periods
        )
        return [
            period
            for period in padded_periods
            if period.start_date <= day <= period.end_date
        ]

    def names(self, day: date, margin_days: int = 0) -> list[str]:
        """Return the sorted, distinct names of the periods found by ``covering``."""
        return sorted({period.name for period in self.covering(day, margin_days)})
