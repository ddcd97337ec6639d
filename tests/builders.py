"""Builders for small handwritten and random test inputs. All people and records are synthetic."""

import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from io import StringIO
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterspan.sources.schemas import SCHEMAS
from rosterspan.sources.tables import Tables

RUN_DATE = date(2024, 1, 15)
AS_OF = datetime(2024, 1, 15, 16)
LONG_AGO = datetime(2023, 1, 1)
PERIODS = "key int, begin_utc timestamp_ntz, end_utc timestamp_ntz"


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after the run's snapshot time, ``AS_OF``."""
    return AS_OF + timedelta(hours=hours)


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_source_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named source table's schema; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def make_source_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_source_table(name, rows), SCHEMAS[name])


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, ignoring order and counting duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        rows.explain()
    return output.getvalue()


def count_shuffled_rows(rows: DataFrame) -> int:
    """Execute ``rows`` and return the number of shuffle records written. A reused exchange counts once."""

    def count_records_written(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        n_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return n_records + sum(
            count_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    rows.collect()
    return count_records_written(rows._jdf.queryExecution().executedPlan())


def make_random_periods(seed: int, keys: int = 40) -> list[tuple[int | None, int, int]]:
    """Generate (key, begin, end) in whole hours, with adjacent, nested and duplicate periods, and hot and null keys."""
    rng = random.Random(seed)
    rows = []
    for key in [None, *range(keys)]:
        horizon = 600 if key == 0 else rng.choice([12, 60, 600])
        for _ in range(150 if key == 0 else rng.randint(1, 14)):
            begin = rng.randrange(-horizon, horizon)
            rows += [
                (key, begin, begin + rng.choice([1, 1, 2, 3, 5, 8, 24, 24, 49, 200]))
            ] * rng.choice([1, 1, 1, 2])
    return rows


def hours_to_timestamps(rows: Iterable[tuple]) -> list[tuple]:
    """Convert the hour offsets in each row's second and third fields to timestamps."""
    return [(key, at(begin), at(end), *rest) for key, begin, end, *rest in rows]


def get_covered_hours(rows: Iterable[tuple]) -> dict[int | None, set[int]]:
    covered = defaultdict(set)
    for key, begin, end, *_ in rows:
        covered[key].update(range(begin, end))
    return covered


def merge_consecutive_hours(hours: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive hours into maximal half-open intervals."""
    runs = (
        [hour for _, hour in run]
        for _, run in groupby(enumerate(sorted(hours)), lambda pair: pair[1] - pair[0])
    )
    return [(run[0], run[-1] + 1) for run in runs]


class RosterBuilder:
    """Build a full set of source tables, one person at a time. Times are hour offsets from ``AS_OF``."""

    CODES = {"LC": 1, "SC": 2, "XX": 3, "TRNG": 4, "sc  ": 5}

    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}
        for code, code_id in self.CODES.items():
            self.add("activity_code", code_id=code_id, code=code)
        self.add(
            "bid_period",
            role="P",
            start_date=date(2024, 1, 1),
            end_date=date(2024, 1, 30),
        )

    def add(self, table: str, **values) -> None:
        defaults = {
            "bid_period": "2024-01",
            "valid_from": LONG_AGO,
            "effective_date": date(2020, 1, 1),
            "expiry_date": date(2099, 12, 31),
            "action": "ADD",
        }
        self.rows[table].append(defaults | values)

    def pilot(self, person: str, category: str = "NYCN10CA") -> None:
        self.add("person", person_id=person, hire_date=date(2023, 1, 16))
        self.add("person_category", person_id=person, category=category)

    def status(
        self, person: str, code: str, begin: float, end: float, **overrides
    ) -> None:
        values = {
            "status_id": len(self.rows["activity_status"]),
            "person_id": person,
            "code_id": self.CODES[code],
            "role": "P",
            "active": "Y",
            "begin_utc": at(begin),
            "end_utc": at(end),
            "begin_local": at(begin - 5),
            "created_utc": LONG_AGO,
        }
        self.add("activity_status", **values | overrides)

    def reserve_pilot(
        self, person: str, until: float = 85, category: str = "NYCN10CA"
    ) -> None:
        """Add a rested pilot on reserve from midnight New York time before the target day, followed by time off."""
        self.pilot(person, category)
        self.status(person, "XX", -59, -11)
        self.status(person, "LC", -11, until)
        self.status(person, "XX", until, until + 48)

    def quota(
        self, person: str, seniority: int, allowed: int = 6, count: int = 0
    ) -> None:
        self.add("seniority", person_id=person, seniority_no=seniority)
        self.add(
            "monthly_quota",
            person_id=person,
            standby_count=count,
            standby_allowed=allowed,
        )

    def trip(
        self, person: str, *duties: tuple[float, float, int], leg_action: str = "ADD"
    ) -> int:
        """Add a trip with duties given as (report, release, layover minutes) and return its ID."""
        trip_id = len(self.rows["trip"])
        self.add("trip", trip_id=trip_id, pairing_no=f"P{trip_id}", trip_date=RUN_DATE)
        for duty_seq, (report, release, layover) in enumerate(duties, 1):
            duty_key = {"trip_id": trip_id, "duty_seq": duty_seq}
            local = {
                "sched_report_local": at(report - 5),
                "sched_release_local": at(release - 5),
            }
            utc = {"sched_report_utc": at(report), "actual_release_utc": at(release)}
            self.add("trip_duty", **duty_key, **local, **utc, layover_minutes=layover)
            self.add(
                "trip_leg", **duty_key, leg_seq=1, person_id=person, action=leg_action
            )
        return trip_id

    def slot(self, slot_id: int, begin: float, end: float, **overrides) -> None:
        values = {
            "slot_id": slot_id,
            "source_seq": slot_id,
            "recorded_utc": LONG_AGO,
            "state": "O",
        }
        local = {
            "category": "NYCN10CA",
            "begin_local": at(begin - 5),
            "end_local": at(end - 5),
        }
        self.add("standby_slot", **values | local | overrides)

    def request(
        self, person: str, begin: float, end: float, request_type: str = "T"
    ) -> None:
        local = {"begin_local": at(begin - 5), "end_local": at(end - 5)}
        self.add(
            "standby_request", person_id=person, request_type=request_type, **local
        )

    def write(self, spark: SparkSession, output_dir: Path) -> Tables:
        output_dir.mkdir(exist_ok=True)
        for name, rows in self.rows.items():
            pq.write_table(
                make_source_table(name, rows), output_dir / f"{name}.parquet"
            )
        return Tables(spark, str(output_dir))
