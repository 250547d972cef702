"""Run history: the run ledger, dataset versions, check history and lineage.

History tables are append-only. A run appends a start event and an end
event instead of updating a row, and readers rebuild the latest state with
an aggregation, so concurrent readers never see a half-written update.
Identical repeated rows (a retried append) are dropped before use.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleswright.operators.ordering import dense_keys
from saleswright.schemas import (
    LINEAGE_SCHEMA,
    RUN_EVENT_SCHEMA,
    VERSION_ARRIVAL_SCHEMA,
)

STATUS_RUNNING = "RUNNING"
STATUS_SUCCESS = "SUCCESS"
STATUS_FAILED = "FAILED"

# The three lineage edges a successful run records: target, source, transformation.
LINEAGE_EDGES = [
    ("staging.valid_sales", "raw.retail_lines", "type conversion, validation, standardization, deduplication"),
    ("warehouse.fact_sales", "staging.valid_sales", "surrogate-key lookup and metric derivation"),
    ("data/exports/sales", "warehouse.fact_sales", "year/month partitioned Parquet export"),
]

_LEDGER_FIELDS = ["raw_rows", "clean_rows", "rejected_rows", "duplicate_rows", "error_message"]


def run_ledger(events: DataFrame) -> DataFrame:
    """Latest state of every run from its start and end events.

    The latest event is the one with the highest event_seq; a run with no
    end event stays RUNNING with no completion time.
    """
    latest = F.max_by(
        F.struct("event_seq", "event_at", "status", "source_hash", "source_path", *_LEDGER_FIELDS),
        F.col("event_seq"),
    )
    per_run = events.groupBy("run_id").agg(
        latest.alias("_last"),
        F.min(F.when(F.col("event_seq") == 1, F.col("event_at"))).alias("started_at"),
    )
    return per_run.select(
        "run_id",
        F.col("_last.source_hash").alias("source_hash"),
        F.col("_last.source_path").alias("source_path"),
        "started_at",
        F.when(F.col("_last.status") != STATUS_RUNNING, F.col("_last.event_at")).alias("completed_at"),
        F.col("_last.status").alias("status"),
        *[F.col(f"_last.{c}").alias(c) for c in _LEDGER_FIELDS],
    )


def run_freshness_and_volume(events: DataFrame) -> DataFrame:
    """Per successful run: time since the previous one, and changes in volume.

    Runs are numbered in order of completion over range partitions, and each
    one meets the run numbered before it.
    """
    runs = run_ledger(events).where((F.col("status") == STATUS_SUCCESS) & F.col("completed_at").isNotNull())
    seconds = lambda c: F.unix_micros(c) / 1e6
    percentage = lambda part, whole: F.when(whole != 0, 100.0 * part / whole)
    runs = runs.select("run_id", "completed_at", "raw_rows", "rejected_rows", F.struct("completed_at", "run_id").alias("place"))
    numbered = dense_keys(runs, "place", "number")
    earlier = numbered.select(
        (F.col("number") + 1).alias("number"), F.col("run_id").alias("previous_run_id"), F.col("completed_at").alias("_at"), F.col("raw_rows").alias("_rows")
    )
    before = numbered.join(earlier, "number", "left")
    rejected = F.when(F.col("rejected_rows").isNotNull() & (F.col("raw_rows") == 0), 100.0)
    return before.select(
        "run_id",
        "completed_at",
        "previous_run_id",
        ((seconds(F.col("completed_at")) - seconds(F.col("_at"))) / 3600).alias("hours_since_previous"),
        "raw_rows",
        percentage(F.col("raw_rows") - F.col("_rows"), F.col("_rows")).alias("raw_rows_change_percentage"),
        rejected.otherwise(percentage(F.col("rejected_rows"), F.col("raw_rows"))).alias("rejected_percentage"),
    )


def version_upsert(arrivals: DataFrame) -> DataFrame:
    """One row per source hash: first arrival's path and size, first and last seen.

    Merging new arrivals into the stored table is the same aggregation over
    the union of both, so it is idempotent.
    """
    first = F.min_by(F.struct("archived_path", "file_bytes"), F.struct("seen_at", "archived_path"))
    return arrivals.groupBy("source_hash").agg(
        first.alias("_first"),
        F.min("seen_at").alias("first_seen_at"),
        F.max("seen_at").alias("last_processed_at"),
    ).select(
        "source_hash",
        F.col("_first.archived_path").alias("archived_path"),
        F.col("_first.file_bytes").alias("file_bytes"),
        "first_seen_at",
        "last_processed_at",
    )


def _check_struct() -> F.Column:
    return F.struct(
        F.col("check_name").alias("name"),
        F.col("severity").alias("severity"),
        F.col("observed_value").alias("value"),
        F.col("threshold").alias("threshold"),
        F.col("passed").alias("passed"),
    )


def quality_report(results: DataFrame) -> DataFrame:
    """One document per run: its check time and all its checks, by name.

    A run has one result per check, so each collected set is bounded by
    the number of checks, whatever the size of the history.
    """
    return results.groupBy("run_id").agg(
        F.min("checked_at").alias("checked_at_utc"),
        F.sort_array(F.collect_set(_check_struct())).alias("checks"),
    )


def quality_alerts(results: DataFrame) -> DataFrame:
    """One alert row per run with a failed check, listing the failed checks."""
    per_run = results.groupBy("run_id").agg(
        F.sort_array(F.collect_set(F.when(~F.col("passed"), _check_struct()))).alias("alerts"),
        F.min("checked_at").alias("at"),
    )
    return per_run.where(F.size("alerts") > 0)


def run_starts(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("event_seq") == 1)
        .groupBy("run_id")
        .agg(F.min("event_at").alias("started_at"))
    )


def quality_trend(results: DataFrame, events: DataFrame) -> DataFrame:
    """Check history with each run's start time, newest run first."""
    return (
        results.dropDuplicates(["run_id", "check_name"])
        .join(run_starts(events), "run_id")
        .select("run_id", "started_at", "check_name", "observed_value", "threshold", "passed")
        .orderBy(F.desc("started_at"), F.asc("check_name"))
    )


def critical_failure_count(results: DataFrame) -> DataFrame:
    failed = results.where((F.col("severity") == "CRITICAL") & ~F.col("passed"))
    return failed.agg(F.count_distinct("run_id", "check_name").cast("long").alias("failures"))


# ----------------------------------------------------------- row builders


def start_event(spark: SparkSession, run_id: str, source_hash: str, source_path: str, at: datetime) -> DataFrame:
    return spark.createDataFrame(
        [(run_id, 1, at, STATUS_RUNNING, source_hash, source_path, None, None, None, None, None)],
        RUN_EVENT_SCHEMA,
    )


def end_event(
    spark: SparkSession,
    run_id: str,
    source_hash: str,
    source_path: str,
    at: datetime,
    status: str,
    counts: dict | None = None,
    error: str | None = None,
) -> DataFrame:
    c = counts or {}
    return spark.createDataFrame(
        [
            (
                run_id, 2, at, status, source_hash, source_path,
                c.get("raw_rows"), c.get("clean_rows"), c.get("rejected_rows"), c.get("duplicate_rows"),
                error,
            )
        ],
        RUN_EVENT_SCHEMA,
    )


def version_arrival(spark: SparkSession, source_hash: str, archived_path: str, file_bytes: int, at: datetime) -> DataFrame:
    return spark.createDataFrame([(source_hash, archived_path, file_bytes, at)], VERSION_ARRIVAL_SCHEMA)


def quality_history(suite: DataFrame, run_id: str, checked_at: datetime) -> DataFrame:
    """The suite's rows stamped with the run id and one check time."""
    return suite.select(
        F.lit(run_id).alias("run_id"),
        "check_name",
        "severity",
        "observed_value",
        "threshold",
        "passed",
        F.lit(checked_at).cast("timestamp").alias("checked_at"),
    )


def lineage_rows(spark: SparkSession, run_id: str, counts: dict[str, int], at: datetime) -> DataFrame:
    """The three lineage edges of a successful run with measured row counts.

    ``counts`` maps each object name to its row count.
    """
    rows = [
        (run_id, target, source, how, counts[source], counts[target], at)
        for target, source, how in LINEAGE_EDGES
    ]
    return spark.createDataFrame(rows, LINEAGE_SCHEMA)


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)

