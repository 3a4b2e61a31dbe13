"""Crash-safe job outputs with atomic commits.

Data is always written to a new directory and is committed by an empty marker file naming that directory. Nothing is
renamed, overwritten or deleted, so readers never see a partial write, even on object stores.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from larder.parallel import run_concurrently
from larder.sources import folders
from larder.sources.scratch import materialize

_log = logging.getLogger(__name__)

# A keyed table is compacted into a full snapshot after this many incremental versions.
COMPACT_AFTER = 32

# Records which version wrote each row. The column metadata stores the table key, so readers need not supply it.
_VERSION_COLUMN = "_version"


class _Version(NamedTuple):
    number: int
    is_full: bool
    path: str


def _list_committed_versions(spark: SparkSession, folder: str) -> list[_Version]:
    """List committed versions, oldest first, keeping one write attempt per version number."""
    by_number = {}
    for name in folders.list_child_names(spark, f"{folder}/_committed"):
        number, kind, _ = name.split("-")
        by_number[int(number)] = _Version(
            int(number), kind == "full", f"{folder}/{name}"
        )
    return sorted(by_number.values())


def _active_versions(versions: list[_Version]) -> list[_Version]:
    start = max(
        (index for index, version in enumerate(versions) if version.is_full), default=0
    )
    return versions[start:]


@contextmanager
def _new_version(
    spark: SparkSession, folder: str, is_full: bool, number: int | None
) -> Iterator[str]:
    if number is None:
        number = max(
            (version.number + 1 for version in _list_committed_versions(spark, folder)),
            default=0,
        )
    name = f"{number:010d}-{'full' if is_full else 'changes'}-{uuid.uuid4().hex}"
    yield f"{folder}/{name}"
    folders.create_marker(spark, f"{folder}/_committed/{name}")
    _log.info("committed version %d of %s", number, folder)


def list_superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the directories of an output's superseded versions, which a retention policy may delete."""
    versions = _list_committed_versions(spark, folder)
    # Replaying the latest version reads the preceding state, so the versions holding it must be retained.
    retained = _active_versions(versions[:-1]) + versions[-1:]
    return [version.path for version in versions if version not in retained]


@dataclass(frozen=True)
class Release:
    """The output tables of one batch job run, published together atomically."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        """Return the path of a table or model in this release."""
        return f"{self.path}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table from this release."""
        return self.spark.read.parquet(self.location(name))

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        return materialize(rows, self.location(name))

    def write_lists(self, name: str, ranked_df: DataFrame) -> DataFrame:
        """Write ranked lists with each file sorted by shopper, enabling data skipping on shopper lookups."""
        return self.write(name, ranked_df.sortWithinPartitions("user_id", "rank"))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return DataFrames backed by the written files."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))


@contextmanager
def publish(spark: SparkSession, folder: str) -> Iterator[Release]:
    """Yield a new release that replaces the current one only when the block completes successfully."""
    with _new_version(spark, folder, True, None) as path:
        yield Release(spark, path)


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether a job's output directory contains a committed release."""
    return bool(_list_committed_versions(spark, folder))


def current_release(spark: SparkSession, folder: str) -> Release:
    """Return the latest committed release in a job's output directory."""
    versions = _list_committed_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"nothing has been published to {folder}")
    return Release(spark, versions[-1].path)


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table that appends rows, or upserts them if a key is given.

    Writing an already committed version is a no-op, which makes batch replays idempotent.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str] = ()

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return [
            version.number
            for version in _list_committed_versions(self.spark, self.folder)
        ]

    def exists(self, before: int | None = None) -> bool:
        """Return whether there is a committed version to `read`."""
        return bool(self._visible(before))

    def replace(self, rows: DataFrame, version: int) -> None:
        """Replace the table's contents with a full snapshot."""
        self._write(rows, version, is_full=True)

    def add(self, rows: DataFrame, version: int) -> None:
        """Append the rows, or upsert them if the table has a key."""
        if self.key and len(self._visible(version)) > COMPACT_AFTER:
            self.replace(_upsert(self.read(before=version), rows, self.key), version)
        else:
            self._write(rows, version, is_full=False)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given version."""
        visible_versions = self._visible(before)
        if not visible_versions:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        base_df = self._scan(visible_versions[:1])
        change_versions = visible_versions[1:]
        if not change_versions:
            return base_df.drop(_VERSION_COLUMN)
        changes_df = self.spark.read.schema(base_df.schema).parquet(
            *(version.path for version in change_versions)
        )
        key = base_df.schema[_VERSION_COLUMN].metadata["key"]
        if key and len(change_versions) > 1:
            latest_row = max_by(struct(*changes_df.columns), _VERSION_COLUMN).alias(
                "row"
            )
            changes_df = changes_df.groupBy(*key).agg(latest_row).select("row.*")
        return _upsert(base_df, changes_df, key).drop(_VERSION_COLUMN)

    def read_version(self, version: int) -> DataFrame:
        """Read only the rows written by the given version."""
        matching_versions = [
            v
            for v in _list_committed_versions(self.spark, self.folder)
            if v.number == version
        ]
        return self._scan(matching_versions).drop(_VERSION_COLUMN)

    def _visible(self, before: int | None) -> list[_Version]:
        versions = _list_committed_versions(self.spark, self.folder)
        return _active_versions(
            [
                version
                for version in versions
                if before is None or version.number < before
            ]
        )

    def _scan(self, versions: list[_Version]) -> DataFrame:
        return self.spark.read.parquet(*(version.path for version in versions))

    def _write(self, rows: DataFrame, version: int, is_full: bool) -> None:
        if version not in self.versions():
            with _new_version(self.spark, self.folder, is_full, version) as path:
                version_col = (
                    lit(version)
                    .cast("bigint")
                    .alias(_VERSION_COLUMN, metadata={"key": list(self.key)})
                )
                rows.select("*", version_col).write.parquet(path)


def _upsert(rows: DataFrame, changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    unchanged_df = (
        rows.join(changes_df.select(*key), list(key), "left_anti") if key else rows
    )
    return unchanged_df.select(*rows.columns).unionByName(changes_df)


def _location(spark: SparkSession, output: str, name: str) -> str:
    return (
        current_release(spark, output).location(name)
        if is_published(spark, output)
        else f"{output}/{name}"
    )


def has_output(spark: SparkSession, output: str, name: str) -> bool:
    """Return whether a job has committed the named table to its output directory."""
    path = _location(spark, output, name)
    return is_published(spark, path) or any(
        entry.endswith(".parquet") for entry in folders.list_child_names(spark, path)
    )


def read_output(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the current state of a table in a job's output directory."""
    path = _location(spark, output, name)
    return (
        Table(spark, path).read()
        if is_published(spark, path)
        else spark.read.parquet(path)
    )
