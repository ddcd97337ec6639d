"""Interpolated modified Kneser-Ney smoothing for a subset of the n-grams, using corpus-wide statistics."""

from typing import NamedTuple

import numpy as np

from rosterspan.llm.batches import Ragged

# Counts at or above this cap are treated identically for discounting.
COUNT_CAP = 5


class Contexts(NamedTuple):
    """Per-context sums of the n-gram counts (``totals``) and of the discounts subtracted from them (``taken``)."""

    totals: np.ndarray
    taken: np.ndarray

    @classmethod
    def of(cls, counts: Ragged, discounts: np.ndarray) -> "Contexts":
        totals = counts.totals()
        discount_totals = np.bincount(
            counts.rows, lookup_discounts(counts.values, discounts), len(totals)
        )
        return cls(totals, discount_totals.astype(np.float64))


class SmoothingStats(NamedTuple):
    """Corpus-wide discounts, and the bigram ``contexts`` of ``middles``, the sorted ids of words split across shards."""

    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray
    middles: np.ndarray
    contexts: Contexts


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, COUNT_CAP), minlength=COUNT_CAP + 1)


def estimate_discounts(count_histogram: np.ndarray) -> np.ndarray:
    """Estimate Chen and Goodman's discounts for counts of 1, 2 and 3+, clipped for stability on small samples."""
    smoothed = count_histogram + 1
    ratio = smoothed[1] / (smoothed[1] + 2 * smoothed[2])
    count = np.arange(1, 4)
    return np.clip(
        count - (count + 1) * ratio * smoothed[count + 1] / smoothed[count],
        0.3 * count,
        0.98 * count,
    )


def lookup_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts[np.minimum(counts, 3) - 1]


def interpolate(
    counts: Ragged, discounts: np.ndarray, contexts: Contexts, lower_order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interpolated probability of each word given its context, and each context's backoff weight."""
    backoff_weights = contexts.taken / contexts.totals
    context_indexes = counts.rows
    discounted_counts = counts.values - lookup_discounts(counts.values, discounts)
    return (
        discounted_counts / contexts.totals[context_indexes]
        + backoff_weights[context_indexes] * lower_order,
        backoff_weights,
    )
