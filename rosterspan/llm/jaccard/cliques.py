"""Link large clusters of near duplicates without pairwise comparison.

A template with a changing date can produce millions of distinct texts, all linked to each other. Each is compared once
with its bucket's *centre*, the shingles found in the majority of a small sample. By the triangle inequality, two sets
that each use at most half of the distance budget are guaranteed to be similar. Such sets form a clique whose link
counts follow from its size, so tiles only compare pairs with a set outside it. A poor centre increases runtime but
never loses a link.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspan.llm.batches import find_sorted_indexes, slice_batches
from rosterspan.llm.cluster import Batches, map_batches, map_groups
from rosterspan.llm.jaccard.shingles import build_shingle_sets
from rosterspan.operators.groups import join_groups
from rosterspan.storage import stage

CENTRE_SAMPLE_SIZE = 9


def find_cliques(
    homes: DataFrame, candidates: DataFrame, width: int, percent: int, more_than: int
) -> DataFrame:
    """Find cliques whose number of sets exceeds ``more_than``.

    Returns each member's ``set_id``, its ``clique`` (the smallest member id) and its ``n_links`` within the clique.
    ``candidates`` holds each set's ``n_copies`` and ``text``. A set is evaluated only in its largest home bucket.
    """
    large_buckets = homes.groupBy("home").count().where(F.col("count") > more_than)
    largest_home = F.max(F.struct("count", "home"))["home"].alias("home")
    assignments = stage(
        join_groups(homes, large_buckets, ["home"]).groupBy("set_id").agg(largest_home),
        "crowds",
    )
    sample_ids = assignments.groupBy(
        "home", F.pmod("set_id", F.lit(CENTRE_SAMPLE_SIZE))
    ).agg(F.min("set_id").alias("set_id"))
    sample_texts = candidates.join(sample_ids, "set_id").select("home", "text")
    centres = map_groups(
        sample_texts, "home", _centre, "home long, centre binary", width=width
    )

    members = join_groups(candidates.join(assignments, "set_id"), centres, ["home"])
    near_centre = map_batches(
        members,
        _keep_close,
        "set_id long, n_copies long, home long",
        width=width,
        percent=percent,
    )
    near_centre = stage(near_centre, "clique-members")
    aggregations = (
        F.count("*").alias("n_sets"),
        F.sum("n_copies").alias("n_rows"),
        F.min("set_id").alias("clique"),
    )
    cliques = (
        near_centre.groupBy("home")
        .agg(*aggregations)
        .where(F.col("n_sets") > more_than)
    )
    return join_groups(near_centre, cliques, ["home"]).selectExpr(
        "set_id", "clique", "n_rows - n_copies AS n_links"
    )


def _centre(batches: Batches, width: int) -> Batches:
    sample = pa.concat_batches(list(batches))
    shingles, counts = np.unique(
        build_shingle_sets(sample["text"], width).values, return_counts=True
    )
    yield pa.record_batch(
        {
            "home": sample["home"][:1],
            "centre": [shingles[2 * counts > len(sample)].tobytes()],
        }
    )


def _keep_close(batches: Batches, width: int, percent: int) -> Batches:
    """Keep the sets whose distance from their centre is at most half of the distance budget.

    The intersection of two sets is at least the centre minus the shingles each lacks, and their union is at most the
    centre plus the shingles each adds.
    """
    for batch in slice_batches(batches):
        sets = build_shingle_sets(batch["text"], width)
        centres = [
            np.frombuffer(buffer, np.int64) for buffer in batch["centre"].to_pylist()
        ]
        overlaps = np.array(
            [
                np.sum(find_sorted_indexes(centre, sets.row(row)) >= 0)
                for row, centre in enumerate(centres)
            ]
        )
        centre_sizes = np.array([len(centre) for centre in centres])
        distances = 100 * (centre_sizes - overlaps) + percent * (
            sets.lengths - overlaps
        )
        yield batch.select(["set_id", "n_copies", "home"]).filter(
            2 * distances <= (100 - percent) * centre_sizes
        )
