"""Helpers for materializing intermediate results in shared scratch space.

Results are written to the folder configured in ``spark.checkpoint.dir``, so they survive
executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

BROADCAST_ROWS = 500_000

_scoped_paths: ContextVar[list[str] | None] = ContextVar("kept_in_scope", default=None)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Faster than ``stage`` for moderately sized results."""
    _ensure_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (folders := _scoped_paths.get()) is not None:
        folders.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, checkpointed DataFrame if it has at most ``BROADCAST_ROWS`` rows.

    Spark does not know a checkpoint's size at planning time, and would otherwise shuffle the large side of
    a join first. Above the threshold, joins fall back to regular shuffle joins.
    """
    return df.hint("broadcast") if df.count() <= BROADCAST_ROWS else df


def checkpoint_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if it is small enough."""
    return broadcast_if_small(checkpoint(df))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a scratch Parquet table and read it back.

    Use this for results as large as the history: it provides compression, column pruning, predicate
    pushdown and accurate size statistics. Iterative jobs must use it for state carried between iterations,
    because a checkpoint inherits its plan's size estimate, whose digit count multiplies with each iteration's joins.
    """
    path = create_scratch_folder(df.sparkSession, label)
    if (folders := _scoped_paths.get()) is not None:
        folders.append(path)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's staged tables and checkpoints on exit, to keep storage use bounded in loops.

    DataFrames derived from them cannot be read after the block exits.
    """
    folders = []
    token = _scoped_paths.set(folders)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for folder in folders:
            file_system, path = _resolve(spark, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors. It is deleted when the application exits."""
    file_system, path = _resolve(
        spark, f"{_ensure_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return path.toString()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of ``location``, including its file system scheme."""
    return _resolve(spark, location)[1].toString()


def resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a ``qualify_path`` result to a PyArrow file system and path for use on executors."""
    # Hadoop paths are not URL-encoded, and use the s3a scheme for S3.
    return FileSystem.from_uri(
        quote(location, safe=":/@").replace("s3a://", "s3://", 1)
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    # Joining the paths in the JVM takes one Py4J call, while iterating over them would take two per name.
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    joined = spark._jvm.scala.Predef.genericWrapArray(children).mkString("\n")
    return sorted(child.rpartition("/")[2] for child in joined.splitlines())


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, path = _resolve(spark, location)
    file_system.createNewFile(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically write a small file. Raise ``FileExistsError`` if it already exists."""
    file_system, path = _resolve(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(content)
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read the contents of a small file."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def _ensure_shared_folder(spark: SparkSession) -> str:
    """Return the shared scratch folder, and set it as Spark's checkpoint directory if none is set."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="rosterspan-")
        file_system, path = _resolve(spark, folder)
        file_system.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)
