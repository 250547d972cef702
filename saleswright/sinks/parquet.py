"""Parquet tables: replace, append, read back and export."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType



def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` and return it read back from storage.

    The read uses the written schema (partition columns last, as stored),
    so an empty table reads back with its columns and types.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    parts = list(partition_by or [])
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    fields = [f for f in df.schema.fields if f.name not in parts] + [df.schema[p] for p in parts]
    return df.sparkSession.read.schema(StructType(fields)).parquet(path)


def replace_with_nothing(spark: SparkSession, path: str) -> None:
    """Free the space of tables that the caller itself wrote under ``path`` and no longer needs."""
    spark.createDataFrame([], "nothing int").write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").option("compression", "zstd").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str, files: str = "*") -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` if none exists yet."""
    try:
        return spark.read.schema(schema).option("pathGlobFilter", files).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return spark.createDataFrame([], schema)
        raise


def by_month(fact: DataFrame) -> DataFrame:
    """Bring each month's rows together before a write partitioned by month.

    Adaptive execution splits a large month over several tasks and merges
    small ones, without computing ``fact`` a second time to sample it.
    """
    return fact.hint("rebalance", F.col("partition_year"), F.col("partition_month"))


def partitioned_export(fact: DataFrame, export_root: str, version: str, run_id: str | None = None) -> str:
    """Write the fact table as ZSTD Parquet under sales/version=V/partition_year=Y/partition_month=M.

    With ``run_id`` the run has a folder of its own below the version, so that
    a run that breaks leaves earlier exports of the version whole. Nothing
    outside the folder written is touched; its path is returned.
    ``fact`` is stored by month already, so its files are copied month by month
    without a shuffle.
    """
    target = f"{export_root.rstrip('/')}/sales/version={version}" + (f"/run_id={run_id}" if run_id else "")
    (
        fact.write.mode("overwrite")
        .option("compression", "zstd")
        .partitionBy("partition_year", "partition_month")
        .parquet(target)
    )
    return target


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Order-insensitive fingerprint of a table: row count and two hash sums.

    One pass with map-side partial sums; equal tables give equal rows.
    """
    cols = [F.col(c) for c in sorted(df.columns)]
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("xxhash_sum"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("murmur_sum"),
    )


def table_fingerprints(tables: dict[str, DataFrame]) -> dict[str, tuple]:
    """Fingerprints of several tables, computed in one job."""
    rows = None
    for name, df in tables.items():
        row = table_fingerprint(df).select(F.lit(name).alias("table"), "*")
        rows = row if rows is None else rows.unionByName(row)
    if rows is None:
        return {}
    return {r["table"]: (r["rows"], r["xxhash_sum"], r["murmur_sum"]) for r in rows.collect()}
