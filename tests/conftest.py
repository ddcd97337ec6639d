import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rosterspan.session import build_session
from tests.datasets import SpecRunner, write_messy_copy


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "rosterspan-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(data_root, tmp_path_factory) -> str:
    """Copy the sf0.01 tables with extra nulls, duplicate rows and skew toward one person, and return the path."""
    output_dir = tmp_path_factory.mktemp("messy")
    write_messy_copy(data_root / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def messy_specs(messy_dir) -> SpecRunner:
    return SpecRunner(messy_dir)


@pytest.fixture(scope="session")
def tiny_specs(tiny_dir) -> SpecRunner:
    return SpecRunner(tiny_dir)
