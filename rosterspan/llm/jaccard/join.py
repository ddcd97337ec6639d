"""Group documents with similar shingle sets, and deduplicate to one document per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.llm.cluster import release_shuffles
from rosterspan.llm.expressions import text_hash, clean_text
from rosterspan.llm.jaccard.cliques import find_cliques
from rosterspan.llm.jaccard.homes import (
    compute_set_stats,
    find_common_shingles,
    assign_home_buckets,
)
from rosterspan.llm.jaccard.tiles import SETS_PER_BLOCK, compare_tiles, plan_tiles
from rosterspan.operators.components import connected_components
from rosterspan.operators.groups import join_groups
from rosterspan.storage import broadcast_if_small, stage

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
MAX_SINGLE_TASK_EDGES = 10_000

_ROW_KEYS = ["doc_id", "text_hash"]


def find_similarity_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Group rows of ``doc_id`` and ``text`` by linking those with at least ``percent`` Jaccard similarity.

    A document's set is its distinct ``width``-word shingles, with A to Z lowercased; a shorter text is one shingle.
    Null and blank texts have an empty set and are never linked. The result is exact, barring a collision of the 64-bit
    hashes that identify shingles and sets. Identical sets are deduplicated before comparison.

    Returns for every row ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component, null if all are null), ``n_links`` (the number of other rows directly linked to it, including duplicates)
    and ``is_first`` (whether it, or a row with the same id and text, is its group's representative). Texts are never
    truncated, and the ``percent`` threshold is inclusive. Other columns are ignored, and empty input produces empty
    output.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"), text_hash(), clean_text().alias("text")
    )
    common = find_common_shingles(texts, width)
    rows = stage(compute_set_stats(texts, width, common), "shingled-rows")
    sets = stage(_deduplicate_sets(rows), "shingle-sets")
    homes = stage(assign_home_buckets(texts, sets, width, percent, common), "set-homes")

    candidate_sets = sets.join(homes, "set_id", "left_semi")
    candidate_keys = candidate_sets.select(
        "first_row.doc_id", "first_row.text_hash", "set_id", "n_copies"
    )
    candidate_keys = broadcast_if_small(stage(candidate_keys, "candidate-rows"))
    release_shuffles(spark)
    candidates = stage(
        join_groups(texts, candidate_keys, _ROW_KEYS)
        .drop(*_ROW_KEYS)
        .dropDuplicates(["set_id"]),
        "candidate-texts",
    )
    cliques = stage(
        find_cliques(homes, candidates, width, percent, more_than=sets_per_block),
        "cliques",
    )
    release_shuffles(spark)

    tile_assignments = plan_tiles(
        homes.join(cliques.drop("n_links"), "set_id", "left"), percent, sets_per_block
    )
    tile_links = compare_tiles(
        candidates.join(tile_assignments, "set_id"), width, percent
    )
    links = stage(
        tile_links.unionByName(cliques.withColumnRenamed("clique", "peer")), "set-links"
    )

    representative = F.coalesce("leader", _rank())
    return join_groups(
        rows, _assign_set_components(sets, links), ["set_id"], "left"
    ).select(
        *_ROW_KEYS,
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (representative == _rank()).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_similarity_groups`` group, with all columns unchanged.

    Rows with the same id and text are duplicates even if the text is blank. An arbitrary one of them is kept.
    """
    representatives = (
        find_similarity_groups(docs, width, percent)
        .where("is_first")
        .groupBy(*_ROW_KEYS)
        .agg(F.count("*").alias("n_rows"))
    )
    representatives = stage(representatives, "group-firsts")
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long"), text_hash()
    )
    unique_rows = join_groups(
        rows, representatives.where("n_rows = 1"), _ROW_KEYS, "left_semi"
    )
    if representatives.where("n_rows > 1").isEmpty():
        return unique_rows.select("row.*")
    deduplicated_rows = join_groups(
        rows, representatives.where("n_rows > 1"), _ROW_KEYS, "left_semi"
    ).dropDuplicates(_ROW_KEYS)
    return unique_rows.unionByName(deduplicated_rows).select("row.*")


def _rank() -> Column:
    """Return a sort key that orders rows by id, nulls last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *_ROW_KEYS)


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    return (
        rows.where("n_shingles > 0")
        .groupBy("set_id", "n_shingles")
        .agg(
            F.count("*").alias("n_copies"),
            F.min(_rank()).alias("first_row"),
            F.first("tallies").alias("tallies"),
        )
    )


def _assign_set_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set's ``leader`` (the representative row of its connected component) and per-row ``n_links``."""
    edges = links.select(F.col("set_id").alias("node"), "peer")
    components = connected_components(
        edges, [], MAX_SINGLE_TASK_EDGES
    ).withColumnRenamed("node", "set_id")
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_outward"))
    representatives = (
        sets.join(components, "set_id")
        .groupBy("component")
        .agg(F.min("first_row").alias("leader"))
    )
    linked_sets = join_groups(components, representatives, ["component"]).join(
        link_counts, "set_id"
    )
    return sets.join(linked_sets, "set_id", "left").select(
        "set_id",
        F.coalesce("leader", "first_row").alias("leader"),
        (F.col("n_copies") - 1 + F.coalesce("n_outward", F.lit(0))).alias("n_links"),
    )
