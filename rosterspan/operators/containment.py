"""Count and rank enclosing periods without materialising the matching pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.operators.periods import Period
from rosterspan.operators.sweeps import WindowFrame, RunningAggregate, sweep_at
from rosterspan.storage import stage

# Enough bits to represent timestamps in seconds up to the year 9999.
_FENWICK_BITS = 39
_NODE_KEYS = ("_bit", "_prefix")
RANKS_PER_SLICE = 100_000


def enclosing(
    inner: DataFrame,
    outer: DataFrame,
    keys: Sequence[str],
    period: Period,
    rank: Column,
    top: int,
) -> DataFrame:
    """For each distinct key and period in ``inner``, aggregate the ``outer`` rows whose period contains it.

    Returns the keys, the period, ``enclosing`` (the number of matching rows) and ``best`` (their ``top``
    smallest ``rank`` values, ascending). Outer periods must begin on whole seconds.

    Containment consists of two inequalities. The one on start times is rewritten as an equality: a < b if and
    only if, after their common bit prefix, a has a 0 where b has a 1. Outer rows are therefore exploded to one
    tree node per 0 bit and inner rows to one per 1 bit, so each qualifying pair shares exactly one node.
    Within a node, a running aggregate ordered by descending end time handles the second inequality.
    """
    node_keys = [*keys, *_NODE_KEYS]
    begin_seconds = times.grid_index(period.begin, times.SECOND)
    candidates = _explode_to_nodes(
        outer.select(*keys, *period, rank.alias("_rank")), begin_seconds, bit=0
    ).drop(period.begin)
    queries = _explode_to_nodes(
        inner.select(*keys, *period).distinct(), begin_seconds + 1, bit=1
    )

    # The count and top-k both reduce map-side first, leaving each node only a few rows per distinct end time.
    counts = candidates.groupBy(*node_keys, period.end).agg(
        F.count("*").alias("_count")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*node_keys, period.end).orderBy("_rank")
    )
    top_candidates = (
        candidates.withColumn("_place", row_number)
        .where(F.col("_place") <= top)
        .drop("_place")
    )

    preceding_window = (
        Window.partitionBy(*node_keys)
        .orderBy(F.desc(period.end), F.asc_nulls_first(period.begin), "_rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    combined_df = (
        queries.unionByName(counts, allowMissingColumns=True)
        .unionByName(top_candidates, allowMissingColumns=True)
        .withColumn("_count", F.sum("_count").over(preceding_window))
    )
    # Running top-k: each pass carries the larger of a row's rank and the preceding minimum into the next pass.
    best_cols = [f"_best_{i}" for i in range(top)]
    for best_col in best_cols:
        carried_rank = F.expr(
            f"IF(_rank < {best_col}, {best_col}, IF({best_col} IS NULL, NULL, _rank))"
        )
        combined_df = combined_df.withColumn(
            best_col, F.min("_rank").over(preceding_window)
        ).withColumn("_rank", carried_rank)
    sorted_ranks = F.sort_array(
        F.flatten(F.collect_list(F.array_compact(F.array(*best_cols))))
    )
    return (
        combined_df.dropna(subset=[period.begin])
        .groupBy(*keys, *period)
        .agg(
            F.coalesce(F.sum("_count"), F.lit(0)).alias("enclosing"),
            F.slice(sorted_ranks, 1, top).alias("best"),
        )
    )


def find_higher_priority_enclosing(
    inner: DataFrame,
    outer: DataFrame,
    keys: Sequence[str],
    period: Period,
    rank: str,
    owner: str,
) -> DataFrame:
    """For each distinct key, period and ``rank`` in ``inner``, find owners with a smaller rank and an enclosing period.

    Returns those columns, ``ahead`` (the distinct owner count) and ``first`` (the first owner ordered by rank, then
    name). Ranks must be integers, and each owner must have a single rank per key. Rows containing nulls are dropped.
    Scans both inputs several times.

    Each period is coordinate-compressed to two counts per key: distinct inner starts at or after its start, and
    distinct inner ends at or before its end. It contains an inner period if and only if both counts are at least the
    inner period's. Both comparisons become equalities on Fenwick tree nodes, which replicates each row at most
    log(starts) x log(ends) times. A sweep in rank order then computes the result.
    """
    query_cols = [*keys, *period, rank]
    queries = inner.select(*query_cols).dropna().distinct()
    candidates = outer.select(*query_cols, owner).dropna()
    combined_df = queries.unionByName(candidates, allowMissingColumns=True)
    ranked_df = stage(
        _with_boundary_ranks(combined_df, queries, keys, period), "bounds"
    )

    candidates = _with_deduplication_weights(
        ranked_df.dropna(subset=[owner]), [*keys, owner, rank]
    )
    queries = ranked_df.where(F.isnull(owner))
    for count_col in ("_begins", "_ends"):
        candidates = candidates.withColumn(
            count_col, F.explode(_fenwick_query_nodes(count_col))
        )
        queries = queries.withColumn(
            count_col, F.explode(_fenwick_update_nodes(count_col, f"{count_col}_limit"))
        )
    aggregates = {
        "ahead": RunningAggregate(F.sum, "_weight", WindowFrame.BEFORE),
        "first": RunningAggregate(F.min, "_who", WindowFrame.BEFORE),
    }
    node_keys = [*keys, "_begins", "_ends"]
    events = candidates.withColumn("_who", F.struct(rank, owner))
    # Events are sparse: each owner appears in a node at a single rank, which few other owners share.
    return (
        sweep_at(
            queries,
            events,
            node_keys,
            rank,
            {rank: aggregates},
            RANKS_PER_SLICE,
            sparse=True,
        )
        .groupBy(*query_cols)
        .agg(
            F.coalesce(F.sum("ahead"), F.lit(0)).alias("ahead"),
            F.min("first")[owner].alias("first"),
        )
    )


def _with_boundary_ranks(
    df: DataFrame, inner: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Add ``_begins`` and ``_ends``, a row's ranks among distinct inner boundaries, each with an upper ``_limit``."""
    boundary = F.expr(f"stack(2, `{period.begin}`, 1, 0, `{period.end}`, 0, 1)").alias(
        "_at", "_is_begin", "_is_end"
    )
    probes = {
        period.begin: {
            "_begins": RunningAggregate(F.sum, "_is_begin", WindowFrame.AT_OR_AFTER),
            "_begins_limit": RunningAggregate(F.sum, "_is_begin"),
        },
        period.end: {
            "_ends": RunningAggregate(F.sum, "_is_end"),
            "_ends_limit": RunningAggregate(F.sum, "_is_end", WindowFrame.AT_OR_AFTER),
        },
    }
    return (
        sweep_at(df, inner.select(*keys, boundary).distinct(), keys, "_at", probes)
        .where("_begins > 0 AND _ends > 0")
        .withColumns(
            {
                f"{count_col}_limit": F.expr(f"{count_col} + {count_col}_limit - 1")
                for count_col in ("_begins", "_ends")
            }
        )
    )


def _with_deduplication_weights(
    candidates: DataFrame, owner: Sequence[str]
) -> DataFrame:
    """Add an inclusion-exclusion ``_weight`` so that each owner is counted once.

    Each of an owner's maximal periods gets weight 1, and its intersection with the previous one gets -1.
    """
    preceding_window = (
        Window.partitionBy(*owner)
        .orderBy(F.desc("_begins"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.groupBy(*owner, "_begins")
        .agg(F.max("_ends").alias("_ends"))
        .withColumn(
            "_shared", F.coalesce(F.max("_ends").over(preceding_window), F.lit(0))
        )
        .where("_ends > _shared")
        .select(
            *owner,
            "_begins",
            F.expr("stack(2, _ends, 1, _shared, -1)").alias("_ends", "_weight"),
        )
        .where("_ends > 0")
    )


def _fenwick_query_nodes(index_col: str) -> Column:
    """Return the Fenwick nodes that cover 1 to ``index_col``, found by successively clearing its low bits."""
    return _map_bit_positions(
        index_col, f"shiftleft(shiftright({index_col}, bit), bit)"
    )


def _fenwick_update_nodes(index_col: str, limit_col: str) -> Column:
    """Return the Fenwick nodes up to ``limit_col`` whose range contains ``index_col``.

    These are found by rounding the index up to a multiple of each power of two.
    """
    nodes = _map_bit_positions(
        limit_col, f"shiftleft(shiftright({index_col} - 1, bit) + 1, bit)"
    )
    return F.filter(nodes, lambda node: node <= F.col(limit_col))


def _map_bit_positions(value_col: str, transform_sql: str) -> Column:
    return F.expr(
        f"array_distinct(transform(sequence(0, length(bin({value_col})) - 1), bit -> {transform_sql}))"
    )


def _explode_to_nodes(df: DataFrame, value: Column, bit: int) -> DataFrame:
    return (
        df.withColumn("_number", value)
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(_FENWICK_BITS - 1))))
        .where(F.getbit("_number", "_bit") == bit)
        .withColumn("_prefix", F.expr("shiftright(_number, _bit + 1)"))
        .drop("_number")
    )
