"""Read and write relational database tables over JDBC."""

import tomllib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The key used to range-partition each table for parallel reads. These keys are immutable, so a row
# cannot move between partitions during a read.
PARTITION_COLUMNS = {
    "activity_status": "status_id",
    "person": "person_id",
    "person_category": "person_id",
    "seniority": "person_id",
    "monthly_quota": "person_id",
    "trip": "trip_id",
    "trip_duty": "trip_id",
    "trip_leg": "trip_id",
    "standby_request": "person_id",
    "standby_slot": "slot_id",
}
_LARGE_TEXT_TYPES = ("CLOB", "NCLOB", "LONG VARCHAR")


@dataclass(frozen=True)
class Database:
    """Database connection settings. ``options`` are Spark's JDBC options, such as user and password.

    ``split_on`` maps each table to an integer or string partition column, which should be indexed.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    split_on: Mapping[str, str] = field(default_factory=PARTITION_COLUMNS.copy)
    identifier_quote: str = '"'

    @classmethod
    def from_file(cls, path: str) -> "Database":
        """Read the settings from a TOML file, which keeps passwords off the command line."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def read(
        self,
        spark: SparkSession,
        table: str,
        stored_as: str | None = None,
        pushdown_filter: Column | None = None,
    ) -> DataFrame:
        """Read a table, range-partitioned by its ``split_on`` column if any. ``stored_as`` overrides its physical name.

        The outer ranges are unbounded and the first includes nulls, so every row is read exactly once. The database
        evaluates ``pushdown_filter`` with its own collation, which may ignore case or padding and return extra rows.
        The filter must therefore compare strings only for equality. Downstream string filters are exact.
        """
        stored_as = stored_as or table
        partition_col = self.split_on.get(table)
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self._properties(),
        }
        df = spark.read.jdbc(self.url, stored_as, properties=properties)
        string_fields = [col for col in df.schema if col.dataType == StringType()]
        lob_cols = [
            col.name
            for col in string_fields
            if col.metadata.get("jdbcClientType") in _LARGE_TEXT_TYPES
        ]
        if partition_col and partition_col not in lob_cols:
            predicates = self._ranges(spark, stored_as, self.quoted(partition_col))
            df = spark.read.jdbc(
                self.url, stored_as, predicates=predicates, properties=properties
            )
        if pushdown_filter is not None:
            df = _prevent_filter_pushdown(df, lob_cols).where(pushdown_filter)
        return _prevent_filter_pushdown(df, [col.name for col in string_fields])

    def write(
        self,
        df: DataFrame,
        table: str,
        mode: Literal["error", "ignore", "append"] = "error",
        text_keys: Sequence[str] = (),
    ) -> None:
        """Write a table in parallel, with one transaction per connection. ``mode`` applies if the table exists.

        Some databases store strings as large objects (LOBs), which they cannot compare. ``text_keys`` are declared
        as VARCHAR instead, and must not be null.
        """
        options = {"url": self.url, "numPartitions": self.connections, **self.options}
        if column_types := [
            f"`{name}` VARCHAR(1000)" for name in text_keys if name in df.columns
        ]:
            options["createTableColumnTypes"] = ", ".join(column_types)
        df.write.save(format="jdbc", mode=mode, dbtable=table, **options)

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(self._properties())
        if driver := self.options.get("driver"):
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver
            )
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()

    def quoted(self, column: str) -> str:
        """Quote a column name for the database's SQL dialect."""
        return f"{self.identifier_quote}{column}{self.identifier_quote}"

    def _properties(self) -> dict[str, str]:
        return {name: str(value) for name, value in self.options.items()}

    def _ranges(self, spark: SparkSession, table: str, key: str) -> list[str] | None:
        """Build predicates for roughly equal partitions. Bounds come from the database to match its collation."""
        bounds = []
        with self.transaction(spark) as statement:
            offset = max(
                _fetch_scalar(statement, f"SELECT COUNT(*) FROM {table}")
                // self.connections
                - 1,
                0,
            )
            while len(bounds) < self.connections - 1:
                predicate = f"{key} > {bounds[-1]}" if bounds else f"{key} IS NOT NULL"
                query = f"SELECT {key} FROM {table} WHERE {predicate} ORDER BY {key}"
                bound = _fetch_scalar(
                    statement, f"{query} OFFSET {offset} ROWS FETCH FIRST 1 ROWS ONLY"
                )
                if bound is None:
                    break
                bounds.append(
                    "'{}'".format(bound.replace("'", "''"))
                    if isinstance(bound, str)
                    else bound
                )
        if not bounds:
            return None
        inner_predicates = (
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        )
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]


class DatabaseTable(NamedTuple):
    """A reference to a source table in a database. ``name`` defaults to the source table's logical name."""

    database: Database
    name: str | None = None


def _prevent_filter_pushdown(df: DataFrame, string_cols: Sequence[str]) -> DataFrame:
    """Wrap string columns in casts to block pushdown, since Spark only pushes down filters on plain columns."""
    return df.withColumns(
        {name: F.col(name).cast("binary").cast("string") for name in string_cols}
    )


def _fetch_scalar(statement, query: str):
    with closing(statement.executeQuery(query)) as result:
        return result.getObject(1) if result.next() else None
