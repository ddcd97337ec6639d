"""Read a directory tree with one document per file.

Spark's built-in readers skip empty files and names that start with a dot or an underscore. To avoid dropping those
documents, the executors list and read the tree directly, one directory level at a time.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspan.shipping import ship_package
from rosterspan.storage import resolve_arrow_path, qualify_path, stage

BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 8 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
FILE_OPEN_COST_BYTES = 64 << 10

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "is_folder": pa.bool_(), "bytes": pa.int64()}
)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read each file under ``root`` as its relative ``path``, UTF-8 ``text`` and size in ``bytes``."""
    root = qualify_path(spark, root).rstrip("/")
    ship_package(spark)
    files = _list_files_recursively(spark, root)
    cost_bytes = files.agg(F.sum(F.col("bytes") + FILE_OPEN_COST_BYTES)).first()[0] or 0
    return (
        files.repartition(
            max(cost_bytes // BYTES_PER_TASK, spark.sparkContext.defaultParallelism),
            "path",
        )
        .mapInArrow(partial(_read_files, root), "path string, content binary")
        .select(
            "path",
            F.col("content").cast("string").alias("text"),
            F.length("content").cast("long").alias("bytes"),
        )
    )


def _list_files_recursively(spark: SparkSession, root: str) -> DataFrame:
    folders = spark.range(1).select(F.lit("").alias("path"))
    levels = []
    while not folders.isEmpty():
        repartitioned = folders.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        entries = repartitioned.mapInArrow(
            partial(_list_folders, root), "path string, is_folder boolean, bytes long"
        )
        levels.append(stage(entries, "listing"))
        folders = (
            levels[-1]
            .where("is_folder")
            .select(F.concat("path", F.lit("/")).alias("path"))
        )
    return reduce(DataFrame.union, levels).where("NOT is_folder")


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_arrow_path(root)
    for folder in _iter_paths(batches):
        entries = [
            {
                "path": folder + entry.base_name,
                "is_folder": entry.type == FileType.Directory,
                "bytes": entry.size,
            }
            for entry in file_system.get_file_info(
                FileSelector(f"{base_path}/{folder}")
            )
            if entry.type in (FileType.File, FileType.Directory)
        ]
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_arrow_path(root)
    files, batch_bytes = [], 0
    for path in _iter_paths(batches):
        with file_system.open_input_file(f"{base_path}/{path}") as file:
            files.append({"path": path, "content": file.read()})
        batch_bytes += len(path) + len(files[-1]["content"])
        if batch_bytes >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(files)
            files, batch_bytes = [], 0
    if files:
        yield pa.RecordBatch.from_pylist(files)


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())
