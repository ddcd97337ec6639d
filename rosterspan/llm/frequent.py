"""Select the most frequent items from a large table of counts, for a broadcast of bounded size."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_most_frequent(counts: DataFrame, column: str, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest counts in ``column``, keeping or dropping tied rows together.

    Reads ``counts`` twice. A sort with a limit would send that many rows from every partition to a single task. The
    histogram collected instead is small: N occurrences have fewer than sqrt(2N) distinct counts.
    """
    histogram = sorted(counts.groupBy(column).count().collect(), reverse=True)
    running_totals = accumulate(n_items for _, n_items in histogram)
    cutoff = next(
        (
            count
            for (count, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        0,
    )
    return counts.where(F.col(column) > cutoff).toArrow()
