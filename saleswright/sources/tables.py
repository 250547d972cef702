"""Parquet tables in a folder, one ``<name>.parquet`` per table.

Tables are read with their stored schema; Spark prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleswright.schemas import SOURCE_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A table's path for a stream, which takes a single file only by a pattern."""
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def table_bytes(spark: SparkSession, folder: str, name: str) -> int:
    """Size of a table's files; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(folder, name))
    return files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def feed_columns(feed: DataFrame) -> DataFrame:
    """The raw feed as the warehouse reads it: ordinal and the eight texts."""
    return feed.select(F.col("source_row_number").cast("long").alias("source_row_number"), *SOURCE_COLUMNS)


def feed_drift(feed: DataFrame) -> list[str]:
    """Problems with a feed table's columns; empty when it has the ordinal and the eight text columns."""
    types = dict(feed.dtypes)
    problems = []
    if "source_row_number" not in types:
        problems.append("missing column source_row_number")
    for name in SOURCE_COLUMNS:
        if name not in types:
            problems.append(f"missing column {name}")
        elif types[name] != "string":
            problems.append(f"column {name} is {types[name]}, expected string")
    return problems
