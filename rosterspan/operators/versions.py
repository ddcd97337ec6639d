"""Operators for querying, compacting and validating versioned (SCD Type 2) tables.

A version is valid over ``[valid_from, valid_to)``; a null ``valid_to`` means it is open-ended.
Rows with the same record keys and ``valid_from`` are duplicates of one version.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.columns import case_when
from rosterspan.operators.groups import join_groups
from rosterspan.operators.joins import TimeGrid, overlap_join
from rosterspan.operators.periods import Period, merge

VALIDITY = Period("valid_from", "valid_to")


def is_current() -> Column:
    """Return whether a version is still open (``valid_to`` is null)."""
    return F.expr("valid_to IS NULL")


def visible_at(as_of: datetime) -> Column:
    """Return whether a version is in the snapshot at ``as_of``. Supports Parquet predicate pushdown."""
    as_of = times.timestamp_ntz_lit(as_of)
    return (F.col("valid_from") <= as_of) & (is_current() | (F.col("valid_to") > as_of))


def filter_changed_versions(
    versions: DataFrame, first_ts: datetime, second_ts: datetime
) -> DataFrame:
    """Return the versions that are visible at exactly one of two timestamps."""
    earlier, later = (
        times.timestamp_ntz_lit(ts) for ts in sorted((first_ts, second_ts))
    )
    # Redundant with the exact predicate below, but simple enough to enable row group pruning.
    has_bound_between = F.col("valid_from").between(earlier, later) | F.col(
        "valid_to"
    ).between(earlier, later)
    return versions.where(
        has_bound_between & (visible_at(first_ts) != visible_at(second_ts))
    )


def latest(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per key, keeping the version with the latest ``valid_from``.

    Spark also applies the top-1 limit on the map side, so a hot key shuffles only one row per task.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(F.desc("valid_from"))
    return (
        versions.withColumn("_place", F.row_number().over(latest_first_window))
        .where("_place = 1")
        .drop("_place")
    )


def get_current_records(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest version of each record, treating a closed latest version as a delete."""
    return latest(versions, keys).where(is_current()).drop(*VALIDITY)


def compact(versions: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent versions with equal content, counting them in the ``versions`` column."""
    content_cols = [name for name in versions.columns if name not in VALIDITY]
    spans = (
        versions.withColumn("valid_to", F.coalesce("valid_to", times.max_timestamp()))
        .where(VALIDITY.is_proper())
        .groupBy(*content_cols, "valid_from")
        .agg(F.max("valid_to").alias("valid_to"), F.lit(1).alias("versions"))
    )
    merged = merge(spans, content_cols, VALIDITY, totals={"versions": F.sum})
    return merged.withColumn("valid_to", F.nullif("valid_to", times.max_timestamp()))


def find_version_chain_errors(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find versions that do not end exactly where the record's next version begins.

    Returns the keys, the validity columns, ``next_valid_from`` and ``flaw`` (unclosed, overlap or gap).
    To avoid skew, successors are first found within each day. Only each day's first and last version
    are then compared across days, so a frequently updated record never overloads a single task.
    """
    daily_window = Window.partitionBy(*keys, "_day").orderBy("valid_from")
    with_daily_successor = (
        versions.select(*keys, *VALIDITY)
        .distinct()
        .withColumn("_day", times.date_of("valid_from"))
        .withColumn("next_valid_from", F.lead("valid_from").over(daily_window))
        .withColumn(
            "_is_inner",
            F.col("next_valid_from").isNotNull()
            & (F.row_number().over(daily_window) > 1),
        )
    )
    cross_day_window = Window.partitionBy(
        *keys, F.expr("IF(_is_inner, _day, NULL)")
    ).orderBy("valid_from")
    error_type = case_when(
        {
            "unclosed": is_current(),
            "overlap": F.expr("valid_to > next_valid_from"),
            "gap": F.expr("valid_to < next_valid_from"),
        }
    )
    return (
        with_daily_successor.withColumn(
            "next_valid_from",
            F.coalesce("next_valid_from", F.lead("valid_from").over(cross_day_window)),
        )
        .select(*keys, *VALIDITY, "next_valid_from", error_type.alias("flaw"))
        .dropna(subset=["next_valid_from", "flaw"])
    )


def snapshot_diff(
    versions: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    old_ts: datetime,
    new_ts: datetime,
) -> DataFrame:
    """Return the records added, removed or changed in any of ``compare_cols`` between two snapshots.

    Each snapshot uses the latest visible version of a record. Returns the keys, ``change``,
    ``changed_columns`` and the structs ``old`` and ``new``. Only records with a version visible in
    exactly one of the snapshots are aggregated.
    """
    changed_keys = (
        filter_changed_versions(versions, old_ts, new_ts).select(*keys).distinct()
    )
    content = F.struct("valid_from", *compare_cols)
    changed_cols = F.concat_ws(
        ",",
        *(
            F.when(F.expr(f"NOT old.`{name}` <=> new.`{name}`"), name)
            for name in compare_cols
        ),
    )
    change_type = case_when(
        {
            "added": F.isnull("old"),
            "removed": F.isnull("new"),
            "changed": changed_cols != "",
        }
    )
    return (
        join_groups(
            versions.where(visible_at(old_ts) | visible_at(new_ts)),
            changed_keys,
            keys,
            "left_semi",
        )
        .groupBy(*keys)
        .agg(
            F.max(F.when(visible_at(old_ts), content)).alias("old"),
            F.max(F.when(visible_at(new_ts), content)).alias("new"),
        )
        .withColumn("change", change_type)
        .withColumn(
            "changed_columns", F.when(F.col("change") == "changed", changed_cols)
        )
        .dropna(subset=["change"])
    )


def join_histories(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_validity: Period,
    right_validity: Period,
    grid: TimeGrid = TimeGrid(timedelta(weeks=2), cells=64),
) -> DataFrame:
    """Join two versioned tables on overlapping validity periods and add the intersection of those periods.

    The two sides must use different validity column names. Most versions are open-ended and would be
    replicated to every grid cell. No new overlap can begin after a key's last change, so replication
    stops there. Reads both inputs twice.
    """
    last_change = (
        left.select(*keys, F.col(left_validity.begin).alias("_changed"))
        .unionByName(right.select(*keys, F.col(right_validity.begin).alias("_changed")))
        .groupBy(*keys)
        .agg(times.next_timestamp(F.max("_changed")).alias("_horizon"))
    )

    def clip_to_horizon(
        versions: DataFrame, validity: Period
    ) -> tuple[DataFrame, Period]:
        clipped_period = Period(validity.begin, f"_{validity.end}")
        clipped = join_groups(versions, last_change, keys).withColumn(
            clipped_period.end, F.least(validity.end, "_horizon")
        )
        return clipped.drop("_horizon"), clipped_period

    left, left_join_period = clip_to_horizon(left, left_validity)
    right, right_join_period = clip_to_horizon(right, right_validity)
    return (
        overlap_join(left, right, keys, left_join_period, right_join_period, grid)
        .withColumns(dict(zip(VALIDITY, left_validity.common(right_validity))))
        .drop(left_join_period.end, right_join_period.end)
    )
