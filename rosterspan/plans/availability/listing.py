"""Build the published lists: next-day pilot availability, remaining quota and standby preferences."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.crew import (
    CATEGORY,
    split_category,
    is_in_force,
    is_offer,
    preference_type,
    get_base_timezone,
)
from rosterspan.operators.groups import join_groups
from rosterspan.operators.joins import point_join
from rosterspan.operators.periods import LOCAL, merge
from rosterspan.operators.versions import is_current
from rosterspan.plans.availability.runs import PERSON_KEYS, BidCalendar, Runs
from rosterspan.plans.categories import CATEGORY_GRID, EFFECTIVE_PERIOD
from rosterspan.rules import Rules

_LEADING_COLUMNS = (
    "run_date",
    "data_as_of",
    "bid_period",
    "person_id",
    "role",
    "seat",
    "base",
    "fleet",
    "seniority",
    "availability_date",
    "begin_local",
    "end_local",
    "last_standby_begin_local",
    "last_standby_end_local",
    "availability_days",
)
_STATE_COLUMNS = ("standby_count", "expire_count", "violation_30_168", "updated_utc")
_QUOTA_COLUMNS = (
    "standby_allowed",
    "pickup_limit_minutes",
    "guarantee_minutes",
    "standby_remaining",
)
_PREFERENCE_COLUMNS = (
    "run_date",
    "bid_period",
    "person_id",
    "availability_date",
    "role",
    "seat",
    "base",
    "fleet",
    *LOCAL,
    "preference_no",
    "preference_type",
    "expire_count",
    "updated_utc",
)


def begins_on_target_day(rules: Rules) -> Column:
    """Return whether a window begins on the target day in base local time; null if the base has no time zone."""
    return times.date_of(
        times.to_local("begin_utc", get_base_timezone("base", rules))
    ) == F.date_add("run_date", 1)


def is_long_enough(rules: Rules) -> Column:
    """Return whether a window meets the minimum duration for a standby."""
    return F.expr("end_utc - begin_utc") >= times.interval_lit(rules.shortest_window)


def filter_usable_windows(
    windows: DataFrame, person: DataFrame, rules: Rules
) -> DataFrame:
    """Keep known people's windows that can fit a standby on the target day, and add ``employed_since``."""
    people = person.select(
        "person_id", F.coalesce("seniority_date", "hire_date").alias("employed_since")
    )
    return windows.where(begins_on_target_day(rules) & is_long_enough(rules)).join(
        people, "person_id"
    )


def select_pilot_windows(
    flagged_windows: DataFrame, calendar: BidCalendar, runs: Runs, rules: Rules
) -> DataFrame:
    """Select each pilot's window from the flagged usable ones, adding ``zone`` and the target day's ``bid_period``.

    The window must have both the earliest end and the lowest violation flag. A pilot whose first window
    violates the rest rule while a later one does not is therefore not listed. Usable windows are long and
    begin on the same day, so there are only a few rows per pilot.
    """
    person_partition = Window.partitionBy(*PERSON_KEYS)
    is_selected = (F.col("end_utc") == F.min("end_utc").over(person_partition)) & (
        F.col("violation_30_168") == F.min("violation_30_168").over(person_partition)
    )
    bid_periods = runs.value(
        lambda run: F.lit(calendar.names(run.target_day)).cast("array<string>")
    )
    return (
        flagged_windows.withColumn("is_chosen", is_selected)
        .where("is_chosen")
        .drop("is_chosen")
        .withColumns(
            {
                "bid_period": F.explode(bid_periods),
                "zone": get_base_timezone("base", rules),
            }
        )
    )


def build_availability_list(
    selected_windows: DataFrame, standby_counts: DataFrame, runs: Runs, rules: Rules
) -> DataFrame:
    """Convert the selected windows to local time and add each pilot's standby count to date."""
    target_day = F.date_add("run_date", 1)
    local_end = times.to_local("end_utc", "zone")
    return (
        selected_windows.join(standby_counts, list(PERSON_KEYS), "left")
        .withColumns(
            {
                "data_as_of": runs.as_of(),
                "role": F.lit(rules.role),
                "seniority": F.datediff(times.date_of("begin_utc"), "employed_since"),
                "availability_date": target_day,
                "begin_local": times.to_local("begin_utc", "zone"),
                "end_local": times.to_display_end(local_end),
                "last_standby_begin_local": times.to_local("last_begin_utc", "zone"),
                "last_standby_end_local": times.to_display_end(
                    times.to_local("last_end_utc", "zone")
                ),
                "availability_days": F.greatest(
                    F.datediff(times.date_of(local_end), target_day), F.lit(1)
                ),
                "standby_allowed": F.lit(rules.default_standby_allowed),
                "standby_count": F.coalesce("standby_count", F.lit(0)),
                "expire_count": F.lit(None).cast("int"),
                "updated_utc": runs.updated(),
            }
        )
        .select(*_LEADING_COLUMNS, "standby_allowed", *_STATE_COLUMNS)
        .distinct()
    )


def with_quota(
    availability: DataFrame,
    monthly_quota: DataFrame,
    seniority: DataFrame,
    calendar: BidCalendar,
    runs: Runs,
) -> DataFrame:
    """Replace seniority and standby counts with the quota system's values, and add the remaining quota.

    A quota applies only if the pilot also has a seniority number in effect. Conflicting rows are all retained.
    """
    quotas = (
        runs.select(
            monthly_quota,
            lambda run: F.col("bid_period").isin(calendar.names(run.target_day)),
        )
        .distinct()
        .withColumn("has_quota", F.lit(True))
    )
    effective_seniority = runs.select(
        seniority, lambda run: is_in_force(run.target_day)
    )

    def null_if_unmatched(col_name: str) -> Column:
        return F.expr(f"IF(has_quota AND seniority_no IS NOT NULL, {col_name}, NULL)")

    return (
        availability.drop("standby_count", "standby_allowed")
        .join(quotas, [*PERSON_KEYS, "bid_period"], "left")
        .join(
            effective_seniority.select(*PERSON_KEYS, "seniority_no").distinct(),
            list(PERSON_KEYS),
            "left",
        )
        .withColumns(
            {
                "seniority": null_if_unmatched("seniority_no"),
                "standby_count": F.coalesce(
                    null_if_unmatched("standby_count"), F.lit(0)
                ).cast("long"),
                "standby_allowed": F.coalesce(
                    null_if_unmatched("standby_allowed"), F.lit(0)
                ),
                "pickup_limit_minutes": null_if_unmatched("pickup_limit_minutes"),
                "guarantee_minutes": null_if_unmatched("guarantee_minutes"),
            }
        )
        .withColumn("standby_remaining", F.expr("standby_allowed - standby_count"))
        .select(*_LEADING_COLUMNS, *_STATE_COLUMNS, *_QUOTA_COLUMNS)
        .distinct()
    )


def touches_day(day: date) -> Column:
    """Return whether a request overlaps ``day``: it begins before 23:59:59 and ends after 00:00:00."""
    last_second = times.start_of_day(day) + times.interval_lit(times.DAY - times.SECOND)
    return (F.col("begin_local") < last_second) & (
        F.col("end_local") > times.start_of_day(day)
    )


def preferences(
    standby_request: DataFrame,
    person_category: DataFrame,
    availability: DataFrame,
    runs: Runs,
    rules: Rules,
) -> DataFrame:
    """Return listed pilots' offers that overlap the target day, with one row per category in effect at the start."""
    offers = runs.select(
        standby_request.where(is_offer()), lambda run: touches_day(run.target_day)
    )
    requests = join_groups(offers, availability, PERSON_KEYS, "left_semi")
    # Request start times are compared with dates cast to midnight, so a category expires at the start of its last day.
    category_periods = (
        join_groups(
            person_category.where(is_current()),
            availability,
            ["person_id"],
            "left_semi",
        )
        .withColumns(split_category())
        .withColumn(EFFECTIVE_PERIOD.begin, times.start_of_day("effective_date"))
        .withColumn(
            EFFECTIVE_PERIOD.end,
            times.next_timestamp(times.start_of_day("expiry_date")),
        )
        .where(EFFECTIVE_PERIOD.is_proper())
    )
    category_periods = merge(
        category_periods, ["person_id", *CATEGORY], EFFECTIVE_PERIOD
    )
    return (
        point_join(
            requests,
            category_periods,
            ["person_id"],
            "begin_local",
            EFFECTIVE_PERIOD,
            grid=CATEGORY_GRID,
        )
        .withColumns(
            {
                "availability_date": times.date_of("begin_local"),
                "role": F.lit(rules.role),
                "preference_type": preference_type(),
                "updated_utc": runs.updated(),
            }
        )
        .select(*_PREFERENCE_COLUMNS)
        .distinct()
    )
