"""Shared fixtures for the Spark session and the fleet datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import SMALL_TREE, write_tables
from tests.odd_fleet import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session in a non-UTC time zone with DST, since results must be time zone independent."""
    temp_dir = tmp_path_factory.mktemp("session")
    # The tests run many short queries, for which the JVM's optimising JIT compiler costs more than it saves.
    # Artifact isolation is also disabled, as its per-session class loader would compile all generated code twice.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "3g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{java_options} -Dderby.system.home={temp_dir}",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_folder(scale_factor: str) -> str:
    """Return the directory of the sample tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}/",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_fleet() -> str:
    """Return the path to the smallest sample fleet dataset."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_fleet() -> str:
    """Return the path to a sample fleet dataset with enough training rows to evaluate a model."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small fleet dataset with nulls, duplicates, non-finite values and one skewed aircraft-day key."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a fleet dataset with a stored model and otherwise empty tables."""
    tables = {name: [] for name in make_edge_case_tables()} | {
        "stored_tree": SMALL_TREE.nodes.values()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)
