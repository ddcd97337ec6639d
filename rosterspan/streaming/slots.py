"""Streaming jobs that consume standby slot records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rosterspan.functions.crew import is_active_slot
from rosterspan.operators.joins import point_join
from rosterspan.operators.periods import LOCAL
from rosterspan.plans.availability.slots import (
    BAND,
    BAND_GRID,
    get_standby_starts,
    with_band,
)
from rosterspan.sinks.keyed import KeyedTable
from rosterspan.streaming.job import StreamJob, foreach_batch


class SlotBoard(StreamJob):
    """Maintain a table of slots whose latest record is open and active."""

    streams = ("standby_slot",)
    _DETAILS = ("category", *LOCAL, "priority")

    def result(self) -> DataFrame:
        return self._board.read()

    @property
    def _board(self) -> KeyedTable:
        return self._keyed_table("board", ["source_seq"])

    def _writer(self, slots: DataFrame) -> DataStreamWriter:
        record = F.struct(
            "recorded_utc", "slot_id", "state", "history_type", *self._DETAILS
        )
        latest_records = slots.groupBy("source_seq").agg(F.max(record).alias("record"))
        return foreach_batch(
            latest_records.select("source_seq", "record.*"), self._apply
        )

    def _apply(self, latest_records: DataFrame, batch_id: int) -> None:
        open_slots = latest_records.where(is_active_slot() & (F.col("state") == "O"))
        board_rows = open_slots.select(
            "source_seq", "slot_id", "recorded_utc", *self._DETAILS
        )
        self._board.replace(batch_id, latest_records, board_rows)


class SlotConfirmations(StreamJob):
    """Join each active slot to every standby version that confirms it, regardless of arrival order.

    The stream-stream join is keyed on person and time bucket, so each row is only compared with
    rows from the other stream that fall within the same few hours.
    """

    streams = ("standby_slot", "activity_status")

    def result(self) -> DataFrame:
        return self.tables.spark.read.parquet(f"{self.location}/confirmations")

    def _writer(self, slots: DataFrame, statuses: DataFrame) -> DataStreamWriter:
        awarded = slots.where(is_active_slot() & F.isnotnull("person_id"))
        bands = (
            with_band(awarded, self.rules)
            .select("slot_id", "person_id", *BAND)
            .distinct()
        )
        starts = get_standby_starts(
            statuses, self.tables["activity_code"], self.rules
        ).distinct()
        confirmations = point_join(
            starts, bands, ["person_id"], "status_begin_local", BAND, grid=BAND_GRID
        ).select(
            "slot_id", "status_id", "valid_from", "person_id", "status_begin_local"
        )
        return confirmations.writeStream.format("parquet").option(
            "path", f"{self.location}/confirmations"
        )
