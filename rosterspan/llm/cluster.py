"""Running this package's Arrow code on the executors."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterspan.shipping import ship_package

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, work: Callable[..., Batches], schema: StructType | str, **arguments
) -> DataFrame:
    """``mapInArrow`` with a function of this package, which also gets ``arguments``."""
    ship_package(rows.sparkSession)

    def run(batches):
        # The worker's last task may have been of another kind, which leaves its freed memory behind.
        release_memory()
        yield from work(batches, **arguments)
        release_memory()

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame, key: str, work: Callable[..., Batches], schema: str, **arguments
) -> DataFrame:
    """Like ``map_batches``, but ``work`` is called once for each value of ``key``, with the batches of its rows."""
    ship_package(rows.sparkSession)

    def run(batches: Batches) -> Batches:
        return work(batches, **arguments)

    run.__name__ = work.__name__
    return rows.groupBy(key).applyInArrow(run, schema)


def bucket_count(spark: SparkSession, n_items: int, per_bucket: int) -> int:
    """Enough buckets that each fits into a task, and no fewer than the session wants partitions."""
    return max(
        n_items // per_bucket + 1, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def release_memory() -> None:
    """Return freed memory to the system. A worker outlives its task, and would hold its allocators' peaks for good."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk that finished shuffles hold. Spark does so on garbage collection, which can be 30 minutes away."""
    spark._jvm.System.gc()
