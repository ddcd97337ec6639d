"""Helpers for joining group aggregates back to their rows without moving a whole group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_groups(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a per-group summary or dimension table on ``keys``, using null-safe equality.

    The null-safe condition also enables skew handling, so it is used even for non-nullable keys.
    Adaptive query execution only splits a skewed partition if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Spark rewrites null-safe keys as derived expressions,
    so no upstream or downstream aggregation can reuse the join's shuffle and prevent the split.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return df.join(
        summary_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into ``spark.sql.shuffle.partitions`` partitions, preventing adaptive coalescing.

    Use this when the data grows substantially after the shuffle. Returns ``df`` unchanged if ``keys`` is empty.
    """
    if not keys:
        return df
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def with_hash_prefix(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add a ``_hash`` of ``keys`` and return the DataFrame along with the keys prefixed by that column.

    The prefixed keys form the same groups but sort faster. A sort only reads full rows when the first key ties,
    which is almost always the case for low-cardinality keys such as dates or codes.
    """
    if not keys:
        return df, []
    return df.withColumn("_hash", F.xxhash64(*keys)), ["_hash", *keys]


def filter_group_extremes(
    df: DataFrame, keys: Sequence[str], extremes: Mapping[str, Column]
) -> DataFrame:
    """Return the rows that equal their group's minimum or maximum in every given column, including ties.

    ``extremes`` maps a column to its aggregate, such as ``{"end_utc": F.min("end_utc")}``. Aggregates are
    computed independently, so a group returns no rows if no single row matches all of them. Null
    aggregates never match. Reads ``df`` twice.
    """
    extremes_df = df.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in extremes.items())
    )
    return join_groups(
        df, extremes_df.dropna(subset=list(extremes)), [*keys, *extremes], "left_semi"
    )
