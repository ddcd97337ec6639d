"""Streaming jobs that process standby requests."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rosterspan.functions import times
from rosterspan.functions.crew import is_valid_offer, preference_type
from rosterspan.operators.periods import LOCAL, merge
from rosterspan.sinks.keyed import KeyedTable
from rosterspan.sources.schemas import SCHEMAS, TEXT, columns
from rosterspan.streaming.job import StreamJob, foreach_batch


class RequestIntake(StreamJob):
    """Deduplicate and append requests, accepting valid ones and quarantining the rest.

    Accepted and quarantined rows are partitions of one table, so each batch commits both atomically.
    """

    streams = ("standby_request",)

    def result(self) -> DataFrame:
        accepted_df = self._stored("accepted").withColumn(
            "request_type", preference_type()
        )
        return accepted_df.withColumnRenamed("request_type", "preference_type")

    def quarantine(self) -> DataFrame:
        """Return the invalid requests, unmodified."""
        return self._stored("quarantined")

    def _writer(self, requests: DataFrame) -> DataStreamWriter:
        verdict = F.when(is_valid_offer(), "accepted").otherwise("quarantined")
        tagged = requests.distinct().withColumn("verdict", verdict)
        return (
            tagged.writeStream.format("parquet")
            .partitionBy("verdict")
            .option("path", f"{self.location}/requests")
        )

    def _stored(self, verdict: str) -> DataFrame:
        schema = StructType([*SCHEMAS["standby_request"], *columns(verdict=TEXT)])
        requests = self.tables.spark.read.schema(schema).parquet(
            f"{self.location}/requests"
        )
        return requests.where(F.col("verdict") == verdict).drop("verdict")


class OfferedSpans(StreamJob):
    """Merge standby offers into contiguous spans for each person and request type.

    Merging new requests into existing spans is equivalent to merging all requests, so only the spans are stored.
    """

    streams = ("standby_request",)
    _KEYS = ("person_id", "request_type")

    def result(self) -> DataFrame:
        return self._spans.read()

    @property
    def _spans(self) -> KeyedTable:
        return self._keyed_table("spans", self._KEYS)

    def _writer(self, requests: DataFrame) -> DataStreamWriter:
        offers = requests.where(is_valid_offer()).withColumn(
            "end_local", times.to_exclusive_end("end_local")
        )
        merge_spans = partial(merge, keys=self._KEYS, period=LOCAL)
        return foreach_batch(
            offers.select(*self._KEYS, *LOCAL),
            lambda df, batch_id: self._spans.upsert(batch_id, df, merge_spans),
        )
