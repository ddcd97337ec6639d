"""Greedy priority matching: in order, each taker is assigned the best available slot that fits one of their windows.

Each assignment depends on the previous ones, but no task may hold an entire pool. Both sides of a pool
are therefore split into ordered blocks of bounded size. Taker block ``i`` is matched against slot block ``j``
in iteration ``i + j``, after its takers have been tried against all better slots and its slots have been offered
to all earlier takers. All block pairs in an iteration run in parallel across all pools, and the result is
identical to sequential matching. Each iteration reads only its active blocks and writes only its own matches.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.operators.choosing import choose_in_turn
from rosterspan.operators.groups import join_groups
from rosterspan.operators.periods import Period
from rosterspan.session import run_concurrently
from rosterspan.shipping import ship_package
from rosterspan.storage import stage

BLOCK_ROWS = 250_000


class MatchSide(NamedTuple):
    """One side of a match (takers or slots), ranked by ascending ``order`` with ties broken by lowest ``identity``."""

    rows: DataFrame
    identity: str
    order: Column


class _BlockedSide(NamedTuple):
    """One side's rows with their ``block`` index within the pool, and the maximum block count of any pool."""

    rows: DataFrame
    count: int


def match_by_priority(
    takers: MatchSide,
    slots: MatchSide,
    pool: Sequence[str],
    period: Period,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Match takers to slots in priority order and return their IDs, one row per match.

    Pools are matched independently, and a taker gets at most one slot per pool. A slot fits a window if the window
    contains the slot's period. A taker may have several rows, one per window, all with the same order.
    """
    matches = _match_pools(
        *_assign_blocks_concurrently(takers, slots, pool, period, block_rows)
    )
    return matches.select("taker", "slot").toDF(takers.identity, slots.identity)


def match_across_pools(
    takers: MatchSide,
    slots: MatchSide,
    pool: Sequence[str],
    period: Period,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Match like ``match_by_priority``, but assign each taker only their best slot across all pools.

    Each pool is still matched independently. A taker with several slots keeps the best and rejects worse ones from
    then on, and only pools with a released slot are rematched. Releasing a slot can only improve the options of
    later takers. Once no taker has more than one slot, the result is identical to sequential matching.
    """
    taker_blocks, slot_blocks = _assign_blocks_concurrently(
        takers, slots, pool, period, block_rows
    )
    slot_ranks = slot_blocks.rows.select("pool", "slot", "slot_rank")
    matches = _match_pools(taker_blocks, slot_blocks)
    while not matches.groupBy("taker").count().where("count > 1").isEmpty():
        ranked_matches = matches.join(slot_ranks, ["pool", "slot"])
        ranked_matches = stage(
            ranked_matches.withColumn(
                "best", F.min("slot_rank").over(Window.partitionBy("taker"))
            ),
            "held-slots",
        )
        affected_pools = (
            ranked_matches.where("slot_rank != best").select("pool").distinct()
        )
        rank_limits = ranked_matches.select(
            "taker", F.col("best").alias("slot_rank")
        ).distinct()
        new_matches = _match_pools(
            taker_blocks._replace(
                rows=taker_blocks.rows.join(affected_pools, "pool", "left_semi").join(
                    rank_limits, "taker", "left"
                )
            ),
            slot_blocks._replace(
                rows=slot_blocks.rows.join(affected_pools, "pool", "left_semi")
            ),
        )
        matches = (
            ranked_matches.join(affected_pools, "pool", "left_anti")
            .select(*new_matches.columns)
            .union(new_matches)
        )
    return matches.select("taker", "slot").toDF(takers.identity, slots.identity)


def _assign_blocks_concurrently(
    takers: MatchSide,
    slots: MatchSide,
    pool: Sequence[str],
    period: Period,
    block_rows: int,
) -> list[_BlockedSide]:
    spark = takers.rows.sparkSession
    sides = {"taker": takers, "slot": slots}
    ship_package(spark)
    return run_concurrently(
        spark,
        [
            partial(_assign_blocks, *side, pool, period, block_rows)
            for side in sides.items()
        ],
    )


def _assign_blocks(
    role: str, side: MatchSide, pool: Sequence[str], period: Period, block_rows: int
) -> _BlockedSide:
    rows = stage(
        side.rows.where(period.is_proper()).select(
            F.to_json(F.struct(*pool)).alias("pool"),
            F.col(side.identity).alias(role),
            F.struct(side.order.alias("order"), F.col(side.identity).alias("id")).alias(
                f"{role}_rank"
            ),
            F.col(period.begin).alias("begin"),
            F.col(period.end).alias("end"),
        ),
        f"{role}s",
    )
    num_partitions = math.ceil(rows.count() / block_rows)
    if num_partitions <= 1:
        return _BlockedSide(rows.withColumn("block", F.lit(0)), 1)
    # Range boundaries are sampled, so materialize the rows to keep block IDs consistent across both reads.
    partitioned = rows.repartitionByRange(
        num_partitions, "pool", f"{role}_rank"
    ).withColumn("block", F.spark_partition_id())
    rows = stage(partitioned, f"{role}-ranges")
    block_offsets = rows.groupBy("pool").agg(F.min("block").alias("first"))
    blocks_df = (
        join_groups(rows, block_offsets, ["pool"])
        .withColumn("block", F.expr("block - first"))
        .drop("first")
    )
    # Sort by block before writing so that each iteration can skip reading inactive blocks.
    blocks_df = stage(blocks_df.sortWithinPartitions("block"), f"{role}-blocks")
    return _BlockedSide(blocks_df, blocks_df.agg(F.max("block")).first()[0] + 1)


def _match_pools(takers: _BlockedSide, slots: _BlockedSide) -> DataFrame:
    block, matches = F.col("block"), []
    for iteration in range(takers.count + slots.count - 1):
        active_takers = _exclude_matched(
            takers.rows.where(block.between(iteration - slots.count + 1, iteration)),
            "taker",
            matches,
        )
        active_slots = _exclude_matched(
            slots.rows.where(block.between(iteration - takers.count + 1, iteration)),
            "slot",
            matches,
        )
        matches.append(
            stage(
                _join_eligible_slots(
                    active_takers.withColumn("block", iteration - block), active_slots
                ),
                "matches",
            )
        )
    return reduce(DataFrame.union, matches)


def _exclude_matched(rows: DataFrame, role: str, matches: list[DataFrame]) -> DataFrame:
    return (
        rows.join(reduce(DataFrame.union, matches), ["pool", role], "left_anti")
        if matches
        else rows
    )


def _join_eligible_slots(takers: DataFrame, slots: DataFrame) -> DataFrame:
    """Match takers to slots per pool and block. A taker's ``slot_rank``, if set, is the worst rank they accept."""
    block_window = Window.partitionBy("pool", "block")
    rank_cols = {
        "turn": F.dense_rank().over(block_window.orderBy("taker_rank")),
        "place": F.count("slot").over(
            block_window.orderBy(F.asc_nulls_last("slot_rank"))
        ),
    }
    combined = (
        takers.unionByName(slots, allowMissingColumns=True)
        .withColumns(rank_cols)
        .drop("taker_rank", "slot_rank")
    )
    return combined.groupBy("pool", "block").applyInArrow(
        choose_in_turn, combined.select("pool", "taker", "slot").schema
    )
