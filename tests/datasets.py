"""Test datasets and their expected results, computed from the SQL specs."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterspan.sources.schemas import RECORD_KEYS, SCHEMAS
from rosterspan.specs import load_specs

NULLABLE_COLUMNS = {
    "activity_status": [
        "bid_period",
        "role",
        "active",
        "begin_utc",
        "end_utc",
        "begin_local",
    ],
    "person": ["seniority_date", "profile"],
    "monthly_quota": ["standby_count", "standby_allowed", "guarantee_minutes"],
    "trip": ["action"],
    "trip_duty": [
        "sched_report_utc",
        "actual_release_utc",
        "sched_report_local",
        "layover_minutes",
    ],
    "trip_leg": ["person_id", "action", "flight_leg_id"],
    "standby_request": ["begin_local", "end_local", "preference_no", "request_type"],
    "standby_slot": [
        "state",
        "category",
        "begin_local",
        "end_local",
        "priority",
        "posted_local",
    ],
    "events": ["ts", "event_type", "value", "props"],
    "documents": ["text", "lang", "source"],
}
TABLES_WITH_UNIQUE_IDS = (
    "activity_code",
    "bid_period",
    "person",
    "standby_slot",
    "documents",
    "labels",
)


def write_messy_copy(source: Path, target: Path) -> None:
    """Copy the tables, injecting nulls, duplicates and conflicting quotas, and assigning 20% of rows to one person."""
    connection = duckdb.connect()
    [(hot_person,)] = connection.sql(
        f"SELECT max(person_id) FROM '{source}/person.parquet'"
    ).fetchall()
    for name, schema in SCHEMAS.items():
        # Duplicates of a version must stay identical, so every mutation depends only on the row's values.
        exprs = {column: column for column in schema.names}
        if "person_id" in exprs and name != "person":
            record_key = RECORD_KEYS.get(name, ["original"])[0]
            exprs["person_id"] = (
                f"if(hash({record_key}) % 5 = 0, '{hot_person}', person_id)"
            )
        if name == "monthly_quota":
            exprs["standby_count"] = (
                "standby_count + (copy * (hash(original, 'conflict') % 2))::INTEGER"
            )
        for column in NULLABLE_COLUMNS.get(name, []):
            exprs[column] = (
                f"if(hash(original, '{column}') % 61 = 0, NULL, {exprs[column]})"
            )
        copies = (
            "1"
            if name in TABLES_WITH_UNIQUE_IDS
            else "if(hash(original) % 7 = 0, 2, 1)"
        )
        projection = ", ".join(f"{expr} AS {column}" for column, expr in exprs.items())
        sql = f"SELECT {projection} FROM '{source}/{name}.parquet' original, unnest(range({copies})) AS copies (copy)"
        connection.sql(f"COPY ({sql}) TO '{target}/{name}.parquet'")


class SpecRunner:
    """Run the library's SQL specs in DuckDB against the tables in one directory."""

    def __init__(self, data_dir: str, extra_spec_dirs: Iterable[Path] = ()):
        self._statements = load_specs(extra_spec_dirs)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.sql(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )

    def table(
        self, name: str, run_date: date | None = None, as_of: datetime | None = None
    ) -> pa.Table:
        """Return the named spec's result. ``run_date`` and ``as_of`` override the default run if given."""
        self._database.execute("SET VARIABLE run_date = ?", [run_date])
        self._database.execute("SET VARIABLE as_of = ?", [as_of])
        return pa.table(self._database.sql(self._statements[name]))

    def rows(self, name: str, **run_params) -> list[dict]:
        return self.table(name, **run_params).to_pylist()


def assert_same_table(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, counting duplicates and ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    actual_rows, expected_rows = (
        Counter(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"
