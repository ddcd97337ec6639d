"""Check booked standbys against the rules used to build the daily availability list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.functions.columns import flag
from rosterspan.functions.times import interval_lit, next_timestamp
from rosterspan.operators.joins import overlap_join
from rosterspan.operators.periods import UTC, Period, merge
from rosterspan.operators.sweeps import WindowFrame, RunningAggregate, sweep_at
from rosterspan.plans.timelines import fatigue, history
from rosterspan.rules import Rules
from rosterspan.storage import stage

FLAGS = ("short_notice", "in_buffer", "violation_30_168", "over_quota")

_QUOTA_KEY = ("person_id", "bid_period")
_ACTIVITY_KEYS = (*_QUOTA_KEY, "code", "rest")
_LOOKBACK = Period("run_up_begin_utc", "run_up_end_utc")


def audit_standbys(
    statuses: DataFrame, duties: DataFrame, monthly_quota: DataFrame, rules: Rules
) -> DataFrame:
    """Return each contiguous standby per person and bid period, with a 1 in ``FLAGS`` for each rule it violated.

    A standby's decision time is the earliest creation time of its statuses. It is checked against the final
    schedule, regardless of when the schedule's entries were recorded. Reads ``duties`` twice.
    """
    statuses = stage(statuses.select(*_ACTIVITY_KEYS, *UTC, "created_utc"), "statuses")
    standby_statuses = statuses.where(F.col("code") == rules.standby_code)
    standbys = stage(
        merge(standby_statuses, _QUOTA_KEY, totals={"created_utc": F.min}), "standbys"
    )
    lookbacks = stage(_build_lookback_periods(standbys, rules), "run_ups")

    def filter_to_lookbacks(df: DataFrame) -> DataFrame:
        # Rows that span several lookback periods are duplicated, which affects neither merging nor the max end time.
        return overlap_join(df, lookbacks, ["person_id"], UTC, _LOOKBACK).drop(
            *_LOOKBACK
        )

    activities = stage(
        merge(filter_to_lookbacks(statuses), _ACTIVITY_KEYS), "activities"
    )
    # A trip can span a lookback period without having a duty in it, so aggregate trips before filtering.
    trips = duties.groupBy("person_id", "trip_id").agg(
        F.min(UTC.begin).alias(UTC.begin), F.max(UTC.end).alias(UTC.end)
    )
    buffered_entries = history.build_bookings(
        activities.where(F.col("code") != rules.reserve_code),
        filter_to_lookbacks(trips),
    )

    audited = _flag_buffer_violations(standbys, buffered_entries, rules)
    audited = fatigue.audit_rest_rule(
        audited, history.build_bookings(activities, filter_to_lookbacks(duties)), rules
    )
    return (
        _flag_over_quota(audited, monthly_quota)
        .withColumn(
            "short_notice",
            flag(
                F.col("begin_utc") < F.col("created_utc") + interval_lit(rules.notice)
            ),
        )
        .select(*standbys.columns, *FLAGS)
    )


def _build_lookback_periods(standbys: DataFrame, rules: Rules) -> DataFrame:
    """Build merged lookback periods per person, up to and including each standby's start. Only these can affect a flag.

    They cover the rest rule's lookback, and enough of any rest whose buffer reaches the standby to classify it as long.
    """
    duration = max(
        rules.rest_lookback,
        max(rules.buffer, rules.short_buffer) + rules.short_buffer_rest,
    )
    begin = F.col("begin_utc")
    lookbacks = standbys.withColumns(
        {
            _LOOKBACK.begin: begin - interval_lit(duration),
            _LOOKBACK.end: next_timestamp(begin),
        }
    )
    return merge(lookbacks, ["person_id"], _LOOKBACK)


def _flag_buffer_violations(
    standbys: DataFrame, entries: DataFrame, rules: Rules
) -> DataFrame:
    """Flag standbys that begin during an entry that started earlier, or during the buffer after it.

    A long rest gets the short buffer only if it ended more than ``short_buffer_lead`` after the standby was decided.
    Three running maxima therefore avoid a pairwise join: the latest end of the long rests, of those that ended too
    early for the short buffer, and of all other entries.
    """
    begin, end = F.col("begin_utc"), F.col("end_utc")
    is_long_rest = (F.col("rest") == 1) & (
        end - begin >= interval_lit(rules.short_buffer_rest)
    )
    begin_events = entries.select(
        "person_id",
        begin.alias("at"),
        F.when(is_long_rest, end).alias("rest_end"),
        F.when(~is_long_rest, end).alias("other_end"),
    )
    rest_end_events = entries.where(is_long_rest).select(
        "person_id", end.alias("at"), end.alias("early_rest_end")
    )
    probes = {
        "begin_utc": {
            name: RunningAggregate(F.max, name, WindowFrame.BEFORE)
            for name in ("rest_end", "other_end")
        },
        "early_until": {"early_rest_end": RunningAggregate(F.max, "early_rest_end")},
    }
    early_rest_cutoff = F.least(
        begin, F.col("created_utc") + interval_lit(rules.short_buffer_lead)
    )
    blocked_until = F.greatest(
        F.col("rest_end") + interval_lit(rules.short_buffer),
        F.greatest("other_end", "early_rest_end") + interval_lit(rules.buffer),
    )
    events = begin_events.unionByName(rest_end_events, allowMissingColumns=True)
    with_latest_ends = sweep_at(
        standbys.withColumn("early_until", early_rest_cutoff),
        events,
        ["person_id"],
        "at",
        probes,
    )
    return with_latest_ends.select(
        *standbys.columns, flag(blocked_until > begin).alias("in_buffer")
    )


def _flag_over_quota(standbys: DataFrame, monthly_quota: DataFrame) -> DataFrame:
    """Flag standbys beyond the person's highest allowance for the bid period; a missing allowance counts as zero."""
    allowances = monthly_quota.groupBy(*_QUOTA_KEY).agg(
        F.max("standby_allowed").alias("allowed")
    )
    # Merged standbys are disjoint, so the length of the bid period bounds the window partition size.
    standby_number = F.row_number().over(
        Window.partitionBy(*_QUOTA_KEY).orderBy("begin_utc")
    )
    return standbys.join(allowances, list(_QUOTA_KEY), "left").withColumn(
        "over_quota", flag(standby_number > F.coalesce("allowed", F.lit(0)))
    )
