"""Batch and streaming readers for source tables stored in Parquet files and databases."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from rosterspan.session import run_concurrently
from rosterspan.sources.database import Database, DatabaseTable
from rosterspan.sources.schemas import SCHEMAS, require_columns
from rosterspan.storage import stage


class Tables:
    """A catalog of source tables. ``location`` is a database, or a folder with one ``<name>.parquet`` per table.

    ``elsewhere`` overrides the source of individual tables with a Parquet path or a database table. Each table is
    loaded lazily and validated against its declared schema, because Parquet would otherwise read a missing column
    as nulls. Undeclared columns are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | Database,
        elsewhere: Mapping[str, str | DatabaseTable] | None = None,
    ):
        if unknown := set(elsewhere or ()) - SCHEMAS.keys():
            raise ValueError(
                f"there is no source table named {', '.join(sorted(unknown))}"
            )
        self.spark = spark
        self.location = location
        self._elsewhere = elsewhere or {}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def open(self, *names: str) -> list[DataFrame]:
        """Load and validate several tables concurrently, so that a job fails before doing any work."""
        run_concurrently(
            self.spark,
            [
                partial(self.__getitem__, name)
                for name in names
                if name not in self._opened
            ],
        )
        return [self[name] for name in names]

    def fetched(self, table_filters: Mapping[str, Column | None]) -> "Tables":
        """Return a copy with the database tables in ``table_filters`` eagerly staged in shared scratch space.

        Each filter is pushed down by ``Database.read`` and may return extra rows, so the job must still apply its own.
        """

        def fetch(name: str) -> tuple[str, DataFrame]:
            return name, stage(self._read(name, table_filters[name]), name)

        fetch_jobs = [
            partial(fetch, name)
            for name in table_filters
            if isinstance(self._source(name), DatabaseTable)
        ]
        result = Tables(self.spark, self.location, self._elsewhere)
        result._opened = self._opened | dict(run_concurrently(self.spark, fetch_jobs))
        return result

    def _source(self, name: str) -> str | DatabaseTable:
        if name in self._elsewhere:
            return self._elsewhere[name]
        if isinstance(self.location, Database):
            return DatabaseTable(self.location)
        return f"{self.location}/{name}.parquet"

    def _read(self, name: str, pushdown_filter: Column | None = None) -> DataFrame:
        source = self._source(name)
        expected_cols = SCHEMAS[name].names
        if isinstance(source, DatabaseTable):
            df = source.database.read(self.spark, name, source.name, pushdown_filter)
        else:
            df = self.spark.read.parquet(source)
        require_columns(name, df.schema)
        return df if df.columns == expected_cols else df.select(*expected_cols)


def read_stream(
    spark: SparkSession, name: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of source table ``name`` as they arrive in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
