"""The store's input tables, read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.sources import folders
from larder.sources.csv_tables import read_csv_table
from larder.sources.outputs import has_output, read_output
from larder.sources.schemas import TABLES, to_ddl, output_schema

FORMATS = ("parquet", "csv", "catalog")


def cast_to_output_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast columns to match the table's job output schema."""
    return df.select(
        *(
            col(column).cast(dtype)
            for column, dtype in output_schema(table_name).items()
        )
    )


@dataclass(frozen=True)
class Store:
    """Tables at `<location>/<name>.parquet` or `.csv`, or named `<location>.<name>` in a Spark catalog.

    The location may also be a job's output directory. Tables in `outputs` override it, with later outputs winning.
    Each table's files are listed once, so everything derived from one `Store` sees the same snapshot.
    """

    spark: SparkSession
    location: str
    format: str = "parquet"
    outputs: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"format must be one of {', '.join(FORMATS)}, not {self.format!r}"
            )

    def after(self, *outputs: str) -> Store:
        """Return a copy of the store with the given job output directories overlaid in order."""
        if missing := [
            output for output in outputs if not folders.exists(self.spark, output)
        ]:
            raise FileNotFoundError(f"no job has written to {', '.join(missing)}")
        return replace(self, outputs=(*self.outputs, *outputs))

    @cached_property
    def shoppers(self) -> DataFrame:
        """One row per customer account."""
        return self.table("shoppers")

    @cached_property
    def products(self) -> DataFrame:
        """One row per product lot in a store."""
        return self.table("products")

    @cached_property
    def purchases(self) -> DataFrame:
        """One row per sale."""
        return self.table("purchases")

    @cached_property
    def feedback_events(self) -> DataFrame:
        """Views, clicks and purchases in the app; an event may be delivered more than once."""
        return self.table("feedback_events")

    @cached_property
    def stop_words(self) -> DataFrame:
        """Words excluded from text features."""
        return self.table("stop_words")

    def has(self, name: str) -> bool:
        """Return whether the named table exists and has not been made stale by a later job's output."""
        if self.outputs:
            return has_output(self.spark, self.outputs[-1], name)
        if self.format == "catalog":
            return self.spark.catalog.tableExists(f"{self.location}.{name}")
        return folders.exists(self.spark, self._path(name))

    def table(self, name: str) -> DataFrame:
        """Read a table declared in `larder.sources.schemas`."""
        schema, outputs = TABLES[name], self.outputs[::-1]
        if self.format == "parquet" and not folders.exists(
            self.spark, self._path(name)
        ):
            outputs += (self.location,)
        for output in outputs:
            if has_output(self.spark, output, name):
                return cast_to_output_schema(
                    read_output(self.spark, output, name), name
                )
        if self.format == "catalog":
            df = self.spark.table(f"{self.location}.{name}")
            return df.select(
                *(col(column).cast(dtype) for column, dtype in schema.items())
            )
        if self.format == "csv":
            return read_csv_table(self.spark, self._path(name), name)
        return self.spark.read.schema(to_ddl(schema)).parquet(self._path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a Parquet table's files, oldest first. By default, each micro-batch reads all new files."""
        if self.format != "parquet":
            raise ValueError("only Parquet tables can be read as a stream")
        # By default Spark silently skips files that are a week older than the newest it has seen.
        reader = self.spark.readStream.schema(to_ddl(TABLES[name])).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so that the path can be either a single file or a directory.
        return reader.parquet(f"{self.location}/{{{name}.parquet}}")

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}.{self.format}"
