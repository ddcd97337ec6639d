"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterspan.rules import DEFAULT_RULES, Rules
from rosterspan.session import settings_changed
from rosterspan.sinks.keyed import KeyedTable
from rosterspan.sources.tables import Tables
from rosterspan.storage import checkpoint, scratch_scope


class StreamJob(ABC):
    """A job that streams the source tables named in ``streams`` and treats the other ``tables`` as static.

    Its output and checkpoint are both stored under ``location``. Restarting a job with the same
    location resumes from the checkpoint.
    """

    streams: ClassVar[tuple[str, ...]]

    def __init__(self, tables: Tables, location: str, rules: Rules = DEFAULT_RULES):
        self.tables = tables
        self.location = location
        self.rules = rules

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running with trigger interval ``every``, e.g. ``"1 minute"``.

        ``state_partitions`` cannot be changed after the first run. It defaults to the session's shuffle
        partition count, and each partition writes a few files per batch regardless of its size.
        """
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.location}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        overrides = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with settings_changed(self.tables.spark, overrides):
            return writer.start()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformation and sink."""

    def _keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.tables.spark, f"{self.location}/{name}", keys)


def foreach_batch(
    stream: DataFrame, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``batch_fn`` with each micro-batch's new or updated rows and its batch ID.

    The batch is fully materialized first, which lets ``batch_fn`` read it repeatedly and makes Spark commit its
    state. Anything that ``batch_fn`` stages or checkpoints is deleted when the batch completes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_fn(checkpoint(batch_df), batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)
