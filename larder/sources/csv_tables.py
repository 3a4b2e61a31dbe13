"""Readers and a writer for well-formed CSV files with headers, preserving values on a round trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from larder.functions.diet import normalize_diet
from larder.functions.lists import parse_list
from larder.sources.schemas import TABLES, STRING_ARRAY, Schema, csv_layout, to_ddl

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write the DataFrame as CSV to a new directory, with nulls as empty fields."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files written by `write_csv`, including multiline values."""
    return (
        spark.read.schema(to_ddl(schema))
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a store table from trusted CSV files with one record per line, failing on a malformed row or header.

    For files that may contain malformed rows, use `larder.plans.loading`, which quarantines those rows.
    """
    csv_schema = csv_layout(table)
    read_schema = {
        name: "string" if data_type == STRING_ARRAY else data_type
        for name, data_type in csv_schema.items()
    }
    reader = spark.read.schema(to_ddl(read_schema))
    raw_df = reader.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )

    def build_column(name: str, data_type: str) -> Column:
        if name == "transaction_id":
            return monotonically_increasing_id() + 1
        if name not in csv_schema:
            return lit(None).cast(data_type)
        if name.endswith("diet_type"):
            return normalize_diet(col(name))
        return parse_list(col(name)) if data_type == STRING_ARRAY else col(name)

    return raw_df.select(
        *(
            build_column(name, data_type).alias(name)
            for name, data_type in TABLES[table].items()
        )
    )
