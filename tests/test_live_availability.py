"""Tests for input filtering in the live availability streaming job."""

from rosterspan.plans.availability.runs import Run
from rosterspan.sources.tables import read_stream
from rosterspan.streaming.statuses import LiveAvailability
from tests.builders import RUN_DATE, RosterBuilder, to_multiset


def test_irrelevant_statuses_are_filtered_out_before_batch_processing(spark, tmp_path):
    roster, batch_sizes = RosterBuilder(), []
    roster.reserve_pilot("listed")
    roster.status("listed", "TRNG", 5000, 5008)
    roster.status("listed", "TRNG", 20, 28, role="F")
    tables = roster.write(spark, tmp_path / "tables")
    inbox = str(tmp_path / "inbox")
    tables["activity_status"].write.parquet(inbox)

    class LiveAvailabilitySpy(LiveAvailability):
        def _apply(self, batch_df, batch_id):
            batch_sizes.append(batch_df.count())
            super()._apply(batch_df, batch_id)

    job = LiveAvailabilitySpy(tables, str(tmp_path / "job"), Run.on(RUN_DATE))
    job.start(read_stream(spark, "activity_status", inbox)).awaitTermination()
    assert batch_sizes == [3]
    assert to_multiset(job.result().select("person_id")) == to_multiset([("listed",)])
