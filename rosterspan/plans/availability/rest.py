"""The rest rule: every lookback period must contain a minimum continuous rest that was known in advance."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.columns import flag
from rosterspan.operators.announced import find_announced_intervals
from rosterspan.operators.periods import UTC, Period, Variants, gaps, merge, subtract
from rosterspan.plans.availability.runs import PERSON_KEYS
from rosterspan.plans.availability.schedule import FREE_GAP
from rosterspan.plans.availability.trips import LAYOVER_CODE
from rosterspan.rules import Rules

# The code that downstream planners expect for unscheduled time.
IDLE_CODE = "OFLN"
# Sentinel creation time for rest that requires no advance notice.
ALWAYS_KNOWN = datetime(1900, 1, 1)

VALID = Period("valid_begin_utc", "valid_end_utc")


def find_idle_periods(
    schedule: DataFrame, variants: Variants | None = None
) -> DataFrame:
    """Return the unscheduled gaps between a pilot's entries. Reserve counts as scheduled time."""
    return gaps(schedule, PERSON_KEYS, variants=variants).select(
        *PERSON_KEYS,
        F.lit(IDLE_CODE).alias("code"),
        times.timestamp_ntz_lit(ALWAYS_KNOWN).alias("created_utc"),
        *UTC,
    )


def build_rest_periods(
    activities: DataFrame, schedule: DataFrame, variants: Variants | None = None
) -> DataFrame:
    """Return all rest periods with the time each became known. A period may be duplicated across sources."""
    merge_keys = [*PERSON_KEYS, "created_utc"]
    recorded = activities.where("rest = 1").select(
        *merge_keys, *UTC, F.lit(False).alias("is_layover")
    )
    layovers = schedule.where(F.col("code") == LAYOVER_CODE).select(
        *PERSON_KEYS,
        times.timestamp_ntz_lit(ALWAYS_KNOWN).alias("created_utc"),
        *UTC,
        F.lit(True).alias("is_layover"),
    )
    merged = merge(
        recorded.unionByName(layovers), [*merge_keys, "is_layover"], variants=variants
    ).drop("is_layover")
    return merged.unionByName(find_idle_periods(schedule, variants).drop("code"))


def merge_prospective_rest(rest_periods: DataFrame, rules: Rules) -> DataFrame:
    """Return the maximal continuous rest periods known to a pilot in advance, with their validity spans."""
    return find_announced_intervals(
        rest_periods, PERSON_KEYS, known="created_utc"
    ).withColumns(
        {
            "rest_hours": F.floor(UTC.seconds() / times.HOUR.seconds),
            **build_validity_columns(rules),
        }
    )


def build_validity_columns(rules: Rules) -> dict[str, Column]:
    """Build the bounds of the ``VALID`` span in which a rest satisfies the rule; null if the rest is too short.

    The span begins once the required hours have passed and ends when they start to leave the lookback window.
    """
    begin, end = F.col("begin_utc"), F.col("end_utc")
    rested_at = begin + times.interval_lit(rules.required_rest)
    return {
        VALID.begin: F.when(rested_at <= end, rested_at),
        VALID.end: F.when(
            rested_at <= end,
            end + times.interval_lit(rules.rest_lookback - rules.required_rest),
        ),
    }


def merge_valid_spans(rests: DataFrame) -> DataFrame:
    """Merge each pilot's ``VALID`` spans into continuous spans in which the rest rule is satisfied."""
    return merge(rests.where(VALID.is_proper()), PERSON_KEYS, VALID)


def flag_violations(windows: DataFrame, spans: DataFrame) -> DataFrame:
    """Check each window against every valid span that overlaps its free gap; unmatched windows are violations.

    Merged spans are disjoint and each lasts most of a lookback period, so there are at most a few
    dozen per person and a join keyed only on the person stays linear.
    """
    key_aliases = {key: f"rested_{key}" for key in PERSON_KEYS}
    same_person = F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    )
    return (
        windows.join(
            spans.withColumnsRenamed(key_aliases),
            same_person & FREE_GAP.overlaps(VALID),
            "left",
        )
        .withColumn("violation_30_168", 1 - flag(F.col(VALID.end) >= F.col("end_utc")))
        .drop(*key_aliases.values(), *VALID, *FREE_GAP)
    )


def subtract_valid_spans(windows: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the parts of each pilot's windows that no valid span covers."""
    rested_spans = spans.withColumnsRenamed(VALID.renamed_to(UTC)).withColumn(
        "is_rested", F.lit(True)
    )
    combined = windows.select(*PERSON_KEYS, *UTC).unionByName(
        rested_spans, allowMissingColumns=True
    )
    return subtract(combined, PERSON_KEYS, removes=F.col("is_rested"))
