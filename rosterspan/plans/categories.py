"""Bitemporal lookups of a person's category on a date: as currently recorded, and as known to schedulers at the time.

Category rows may overlap. Precedence goes to the latest effective date, then the most recently recorded
row, then the smallest category. When that row expires, an older row that still covers the date applies again.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.operators.groups import join_groups
from rosterspan.operators.joins import TimeGrid, point_join
from rosterspan.operators.periods import Period, merge_bounded
from rosterspan.operators.precedence import flatten
from rosterspan.operators.versions import VALIDITY, is_current
from rosterspan.storage import checkpoint

EFFECTIVE_PERIOD = Period("held_from", "held_until")
# Most categories are open-ended and span the whole grid, so keep the cell count low.
CATEGORY_GRID = TimeGrid(timedelta(days=16), cells=16)
# Date ranges change at most once a day and are often open-ended, so they are resolved in 45-year slices.
DATED_SLICE_WIDTH = timedelta(days=16_384)
SKEW_THRESHOLD = 64


def resolve_effective_periods(df: DataFrame, precedence: Column) -> DataFrame:
    """Return disjoint ``EFFECTIVE_PERIOD`` ranges per person; ``winner`` is the minimum ``precedence`` in effect."""
    return flatten(
        _with_effective_period(df),
        ["person_id"],
        precedence,
        EFFECTIVE_PERIOD,
        DATED_SLICE_WIDTH,
    )


def resolve_home_categories(person_category: DataFrame) -> DataFrame:
    """Resolve each person's current category rows by precedence into disjoint ``EFFECTIVE_PERIOD`` ranges."""
    resolved = resolve_effective_periods(
        person_category.where(is_current()), _precedence()
    )
    return resolved.select(
        "person_id", *EFFECTIVE_PERIOD, "winner.category", "winner.effective_date"
    )


def with_home_category(
    df: DataFrame, time_col: str, home_categories: DataFrame
) -> DataFrame:
    """Add the ``category`` in effect at ``time_col`` and its ``effective_date``, or nulls if there is none."""
    return point_join(
        df,
        home_categories,
        ["person_id"],
        time_col,
        EFFECTIVE_PERIOD,
        "left",
        CATEGORY_GRID,
    ).drop(*EFFECTIVE_PERIOD)


def build_category_dimension(home_categories: DataFrame) -> DataFrame:
    """Build a dimension with one row per person and maximal inclusive date range with the same category."""
    # Home categories are disjoint ranges of whole days, so the number of days bounds the row count per person.
    return merge_bounded(
        home_categories, ["person_id", "category"], EFFECTIVE_PERIOD
    ).select(
        "person_id",
        times.date_of(EFFECTIVE_PERIOD.begin).alias("first_date"),
        F.date_sub(times.date_of(EFFECTIVE_PERIOD.end), 1).alias("last_date"),
        "category",
    )


def with_known_category(
    df: DataFrame,
    time_col: str,
    as_of_col: str,
    person_category: DataFrame,
    skew_threshold: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Add the ``known_category`` in effect at ``time_col`` as recorded at ``as_of_col``, and ``known_since``.

    Most people have only a few versions, which are joined to their rows as one small array. Skewed keys (people
    with more than ``skew_threshold`` versions) use a flattened timeline for each lookup date instead.
    """
    versions = (
        _with_effective_period(person_category.distinct())
        .withColumn("valid_to", F.coalesce("valid_to", times.max_timestamp()))
        .where(VALIDITY.is_proper())
        .select(
            "person_id", _precedence().alias("winner"), *EFFECTIVE_PERIOD, *VALIDITY
        )
    )
    skewed_keys = checkpoint(
        versions.groupBy("person_id")
        .count()
        .where(F.col("count") > skew_threshold)
        .drop("count")
    )

    def join_skewed_keys(left: DataFrame, how: str) -> DataFrame:
        return join_groups(left, skewed_keys, ["person_id"], how)

    if skewed_keys.isEmpty():
        result = _lookup_by_version_array(df, time_col, as_of_col, versions)
    else:
        non_skewed_result = _lookup_by_version_array(
            join_skewed_keys(df, "left_anti"),
            time_col,
            as_of_col,
            join_skewed_keys(versions, "left_anti"),
        )
        skewed_rows = checkpoint(join_skewed_keys(df, "left_semi"))
        result = non_skewed_result.unionByName(
            _lookup_by_point_join(
                skewed_rows,
                time_col,
                as_of_col,
                join_skewed_keys(versions, "left_semi"),
            )
        )
    return result.withColumns(
        {
            "known_category": F.col("winner.category"),
            "known_since": F.col("winner.valid_from"),
        }
    ).drop("winner")


def _lookup_by_version_array(
    df: DataFrame, time_col: str, as_of_col: str, versions: DataFrame
) -> DataFrame:
    version_arrays = versions.groupBy("person_id").agg(
        F.collect_list(F.struct("winner", *EFFECTIVE_PERIOD, *VALIDITY)).alias(
            "versions"
        )
    )

    def is_applicable(version: Column) -> Column:
        is_effective = (version[EFFECTIVE_PERIOD.begin] <= F.col(time_col)) & (
            F.col(time_col) < version[EFFECTIVE_PERIOD.end]
        )
        return (
            is_effective
            & (version["valid_from"] <= F.col(as_of_col))
            & (F.col(as_of_col) < version["valid_to"])
        )

    return (
        join_groups(df, version_arrays, ["person_id"], "left")
        .withColumn(
            "winner", F.array_min(F.filter("versions", is_applicable)["winner"])
        )
        .drop("versions")
    )


def _lookup_by_point_join(
    df: DataFrame, time_col: str, as_of_col: str, versions: DataFrame
) -> DataFrame:
    person_day_keys = ["person_id", "asked_day"]
    df = df.withColumn("asked_day", times.start_of_day(times.date_of(time_col)))
    as_of_range = Period("asked_from", "asked_until")
    lookup_days = df.groupBy(*person_day_keys).agg(
        F.min(as_of_col).alias(as_of_range.begin),
        times.next_timestamp(F.max(as_of_col)).alias(as_of_range.end),
    )
    # Clipping to the as-of range gives all older versions the same bounds, so they collapse in one step.
    candidates = (
        point_join(
            lookup_days,
            versions,
            ["person_id"],
            "asked_day",
            EFFECTIVE_PERIOD,
            grid=CATEGORY_GRID,
        )
        .where(VALIDITY.overlaps(as_of_range))
        .withColumns(VALIDITY.clipped_to(as_of_range))
    )
    resolved = flatten(candidates, person_day_keys, F.col("winner"), VALIDITY)
    return point_join(df, resolved, person_day_keys, as_of_col, VALIDITY, "left").drop(
        "asked_day", *VALIDITY
    )


def _with_effective_period(df: DataFrame) -> DataFrame:
    return df.where("effective_date <= expiry_date").withColumns(
        {
            EFFECTIVE_PERIOD.begin: times.start_of_day("effective_date"),
            EFFECTIVE_PERIOD.end: times.start_of_day(F.date_add("expiry_date", 1)),
        }
    )


def _precedence() -> Column:
    return F.struct(
        (-F.unix_date("effective_date")).alias("effective_order"),
        times.descending_time_key("valid_from").alias("recorded_order"),
        "category",
        "effective_date",
        "valid_from",
    )
