"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from larder.operators.search import tiles
from larder.session import build_session
from larder.sources.store import Store
from tests.making import edge_case_tables, write_store


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # When a test simulates losing all shuffle files, a stage may be retried once per shuffle that it reads.
        "spark.stage.maxConsecutiveAttempts": "20",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def largest_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_store(tmp_path_factory.mktemp("awkward"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_store(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def awkward(spark, awkward_dir) -> Store:
    return Store(spark, awkward_dir)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def pairs_scored(monkeypatch) -> list[int]:
    """Record the number of probe-item pairs scored by each search step in a test."""
    counts, original_in_tiles = [], tiles.in_tiles

    def in_tiles_spy(probes, items, *args):
        probe_counts, item_counts = (
            dict(df.groupBy("cell").count().collect()) for df in (probes, items)
        )
        counts.append(
            sum(
                count * item_counts.get(cell, 0) for cell, count in probe_counts.items()
            )
        )
        return original_in_tiles(probes, items, *args)

    monkeypatch.setattr(tiles, "in_tiles", in_tiles_spy)
    return counts
