"""Tests for releases, versioned tables and scratch space."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from larder.parallel import run_concurrently
from larder.sources import outputs
from larder.sources.outputs import Table, publish, read_output, list_superseded_paths
from larder.sources.scratch import materialize, scratch_scope
from tests.comparing import assert_rows_equal
from tests.making import stopped_before_commit


def rows(spark, *pairs):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, pairs))} AS pairs(key, value)"
    )


def test_failed_publish_keeps_previous_release(spark, output):
    def publish_value(value: int) -> None:
        with publish(spark, output) as release:
            release.write("pairs", rows(spark, ("a", value)))

    publish_value(1)
    with stopped_before_commit(output):
        publish_value(2)
    assert_rows_equal(read_output(spark, output, "pairs"), [("a", 1)])
    publish_value(3)
    assert_rows_equal(read_output(spark, output, "pairs"), [("a", 3)])


def test_append_is_idempotent_per_version(spark, output):
    table = Table(spark, output)
    with pytest.raises(FileNotFoundError):
        table.read()
    for version in (1, 2, 2):
        table.add(rows(spark, ("a", version)), version)
    assert_rows_equal(table.read(), [("a", 1), ("a", 2)])


def test_upserts_survive_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(outputs, "COMPACT_AFTER", 2)
    table = Table(spark, f"{output}/pairs", ["key"])
    table.replace(rows(spark, ("a", 0), ("b", 0)), 0)
    for version, key in enumerate("aacd", 1):
        table.add(rows(spark, (key, version)), version)

    assert_rows_equal(table.read(before=3), [("a", 2), ("b", 0)])
    assert_rows_equal(
        read_output(spark, output, "pairs"), [("a", 2), ("b", 0), ("c", 3), ("d", 4)]
    )
    assert [
        int(Path(path).name[:10]) for path in list_superseded_paths(spark, table.folder)
    ] == [0, 1, 2]


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_input_paths(df) -> list[Path]:
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_paths,) = run_concurrently(
            spark, lambda: get_input_paths(materialize(spark.range(3)))
        )
        assert scoped_paths and all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert outer_df.count() == 3
