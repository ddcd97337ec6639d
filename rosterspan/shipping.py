"""Distribute this package to the executors for the few jobs that run Python code on them."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from rosterspan.storage import create_scratch_folder, write_bytes

_PACKAGE = Path(__file__).parent
_ARCHIVE = f"{_PACKAGE.name}-sources.zip"
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    This is a no-op if the package was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    with _ship_lock:
        if not _PACKAGE.is_dir() or any(
            path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
                )
        archive_path = f"{create_scratch_folder(spark, 'sources')}/{_ARCHIVE}"
        write_bytes(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)
