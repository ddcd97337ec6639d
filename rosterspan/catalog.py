"""Registry of queries and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rosterspan.plans.audits import queries as audits
from rosterspan.plans.availability import queries as availability
from rosterspan.plans.documents import queries as documents
from rosterspan.plans.flights import queries as flights
from rosterspan.plans.maintenance import queries as maintenance
from rosterspan.plans.models import queries as models
from rosterspan.plans.publishing import queries as publishing
from rosterspan.plans.staffing import queries as staffing
from rosterspan.plans.timelines import queries as timelines
from rosterspan.streaming.job import StreamJob
from rosterspan.streaming.requests import OfferedSpans, RequestIntake
from rosterspan.streaming.slots import SlotBoard, SlotConfirmations
from rosterspan.streaming.statuses import ChangeRates, LiveAvailability, StandbyCounts

# Every public function in a ``queries`` module is a query that takes a SparkSession and a data directory.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        availability,
        publishing,
        staffing,
        audits,
        timelines,
        maintenance,
        flights,
        models,
        documents,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "availability": LiveAvailability,
    "standby_counts": StandbyCounts,
    "change_rates": ChangeRates,
    "slot_board": SlotBoard,
    "slot_confirmations": SlotConfirmations,
    "request_intake": RequestIntake,
    "request_merge": OfferedSpans,
}
