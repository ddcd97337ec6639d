"""A versioned Parquet table that supports upserts by key."""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from rosterspan.operators.groups import join_groups
from rosterspan.storage import (
    checkpoint,
    checkpoint_lookup,
    list_names,
    read_bytes,
    write_bytes,
)

MIN_BUCKETS = 16
MAX_FILTER_KEYS = 200


class _Commit(NamedTuple):
    """The manifest of a table version, listing each bucket's base folder followed by its delta folders."""

    version: int
    schema: dict
    folders: list[list[str]]


class KeyedTable:
    """A versioned merge-on-read table, hash-bucketed and sorted by key.

    An update reads and writes only the affected buckets, appending a delta with the new rows and a tombstone for each
    replaced key. A bucket with ``max_partial_updates`` deltas is compacted on its next update to keep reads cheap.
    Updates are atomic and idempotent: a version becomes visible only once its file in ``_commits`` exists.
    Folders not referenced by the last two commits may be deleted.

    The first update fixes ``n_buckets``, which defaults to the larger of the core count and ``MIN_BUCKETS``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        max_partial_updates: int = 16,
        n_buckets: int | None = None,
    ):
        self._spark = spark
        self._location = location
        self._keys = list(keys)
        self._max_partial_updates = max_partial_updates
        self._n_buckets = n_buckets or max(
            spark.sparkContext.defaultParallelism, MIN_BUCKETS
        )

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if there are no commits."""
        latest = self._last_commit()
        return latest and latest.version

    def has_applied(self, version: int) -> bool:
        """Return whether ``version`` is the latest committed version. Raise ``ValueError`` if it is older."""
        return self._is_done(version, self._last_commit())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version of the table, or the latest version earlier than ``before``."""
        commit = self._required_commit(before)
        return self._read_buckets(commit, range(len(commit.folders)))

    def rows_of(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows matching ``keys_df``, scanning only their buckets. Small key sets avoid a shuffle."""
        return self._read_keys(self._required_commit(before), keys_df)

    def overwrite(self, version: int, rows: DataFrame) -> None:
        """Replace the whole table."""
        if not self.has_applied(version):
            self._update(None, version, rows.limit(0), rows)

    def append(self, version: int, rows: DataFrame) -> None:
        """Append ``rows``, keeping any existing rows with the same keys."""
        self.replace(version, rows.limit(0), rows)

    def replace(self, version: int, delete_keys: DataFrame, rows: DataFrame) -> None:
        """Delete all rows matching ``delete_keys`` and insert ``rows``."""
        latest = self._last_commit()
        if not self._is_done(version, latest):
            self._update(latest, version, delete_keys, rows)

    def upsert(
        self,
        version: int,
        incoming: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert the keys in ``incoming`` by applying ``merge_fn`` to the union of their existing and incoming rows."""
        latest = self._last_commit()
        if not self._is_done(version, latest):
            candidates = (
                incoming.unionByName(self._read_keys(latest, incoming))
                if latest
                else incoming
            )
            self._update(latest, version, incoming, merge_fn(candidates))

    def _update(
        self,
        latest: _Commit | None,
        version: int,
        delete_keys: DataFrame,
        rows: DataFrame,
    ) -> None:
        folders = [
            list(names)
            for names in (latest.folders if latest else [[]] * self._n_buckets)
        ]
        bucket = self._bucket(len(folders))
        df = rows.withColumn("_is_key", F.lit(False))
        if latest:
            tombstones = (
                delete_keys.select(*self._keys)
                .distinct()
                .withColumn("_is_key", F.lit(True))
            )
            df = checkpoint(df.unionByName(tombstones, allowMissingColumns=True))
            at_delta_limit = {
                i
                for i, names in enumerate(folders)
                if len(names) > self._max_partial_updates
            }
            if to_compact := at_delta_limit and at_delta_limit & self._buckets_of(
                df, latest
            ):
                live = join_groups(
                    self._read_buckets(latest, to_compact),
                    df.where("_is_key"),
                    self._keys,
                    "left_anti",
                )
                df = df.where(~(F.col("_is_key") & bucket.isin(to_compact)))
                df = df.unionByName(live.withColumn("_is_key", F.lit(False)))
                folders = [
                    [] if i in to_compact else names for i, names in enumerate(folders)
                ]

        # An interrupted write leaves an orphan folder that no commit references.
        folder = f"{version:020d}-{uuid.uuid4().hex[:8]}"
        bucketed_df = df.withColumns(
            {"_version": F.lit(version).cast("long"), "_bucket": bucket}
        )
        sorted_df = bucketed_df.hint("rebalance", "_bucket").sortWithinPartitions(
            "_bucket", *self._keys
        )
        sorted_df.write.partitionBy("_bucket").parquet(f"{self._location}/{folder}")
        for name in list_names(self._spark, f"{self._location}/{folder}"):
            if name.startswith("_bucket="):
                folders[int(name.removeprefix("_bucket="))].append(folder)
        commit = json.dumps(
            _Commit(version, rows.schema.jsonValue(), folders)._asdict()
        )
        write_bytes(
            self._spark,
            f"{self._location}/_commits/{version // 1000:017d}/{version:020d}",
            commit.encode(),
        )

    def _read_keys(self, commit: _Commit, keys_df: DataFrame) -> DataFrame:
        keys = checkpoint_lookup(keys_df.select(*self._keys).distinct())
        leading_key = F.col(self._keys[0])
        rows = self._read_buckets(commit, self._buckets_of(keys, commit))
        if isinstance(keys.schema[0].dataType, (IntegralType, StringType)):
            # Push small key sets down as literals so the scan can skip most pages of the sorted files.
            values = [
                value for (value,) in keys.select(leading_key).take(MAX_FILTER_KEYS + 1)
            ]
            if len(values) <= MAX_FILTER_KEYS and None not in values:
                rows = rows.where(leading_key.isin(values))
        return join_groups(rows, keys, self._keys, "left_semi")

    def _read_buckets(self, commit: _Commit, buckets: Iterable[int]) -> DataFrame:
        bucket_paths = [
            [f"{self._location}/{name}/_bucket={i}" for name in commit.folders[i]]
            for i in buckets
        ]
        schema = (
            StructType.fromJson(commit.schema)
            .add("_is_key", "boolean")
            .add("_version", "long")
        )

        def scan(start: int) -> DataFrame:
            return self._spark.read.schema(schema).parquet(
                *(path for paths in bucket_paths for path in paths[start:])
            )

        rows = scan(0).where("NOT _is_key")
        if any(paths[1:] for paths in bucket_paths):
            # Scan the deltas separately so the optimizer sees how small they are relative to the table.
            tombstones = (
                scan(1)
                .where("_is_key")
                .groupBy(*self._keys)
                .agg(F.max("_version").alias("_replaced"))
            )
            rows = join_groups(rows, tombstones, self._keys, "left").where(
                "_replaced IS NULL OR _replaced <= _version"
            )
        return rows.drop("_is_key", "_version", "_replaced")

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._keys), F.lit(n_buckets))

    def _buckets_of(self, rows: DataFrame, commit: _Commit) -> set[int]:
        return {
            bucket_id
            for (bucket_id,) in rows.select(self._bucket(len(commit.folders)))
            .distinct()
            .collect()
        }

    def _is_done(self, version: int, latest: _Commit | None) -> bool:
        if latest and version < latest.version:
            raise ValueError(
                f"{self._location} is at update {latest.version} and cannot go back to {version}"
            )
        return bool(latest) and version == latest.version

    def _required_commit(self, before: int | None) -> _Commit:
        if commit := self._last_commit(before):
            return commit
        raise FileNotFoundError(f"no table has been stored at {self._location}")

    def _last_commit(self, before: int | None = None) -> _Commit | None:
        """Find the latest commit. Commits are sharded into folders of 1,000 versions to avoid listing them all."""
        commits_dir = f"{self._location}/_commits"
        for shard in reversed(list_names(self._spark, commits_dir)):
            for name in reversed(list_names(self._spark, f"{commits_dir}/{shard}")):
                if name.isdigit() and (before is None or int(name) < before):
                    return _Commit(
                        **json.loads(
                            read_bytes(self._spark, f"{commits_dir}/{shard}/{name}")
                        )
                    )
        return None
