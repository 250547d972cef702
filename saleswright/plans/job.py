"""The full-refresh job: feed in, checked warehouse and history out.

Order of a run:

 1. record the start event and merge the source version;
 2. check the feed's columns; drift fails the run before any table is written;
 3. build the layers and the star schema under the run's own folder;
 4. run the seven checks, store their results, the JSON report and an
    alert line when any check failed;
 5. stop with FAILED when a CRITICAL check failed (no export);
 6. export the fact table for the source version;
 7. record three lineage edges and the SUCCESS event with the layer counts.

The run id, source version and clock are parameters, so the same input and
parameters give the same tables and history. A run restarted with the same
run id and source version reuses the layers and star schema it had already
stored, and replaces the history it had recorded. Any error is recorded as a
FAILED run with its own text before the caller receives it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleswright.operators import history, quality
from saleswright.operators.quality import Thresholds
from saleswright.plans.store import Store
from saleswright.plans.warehouse import Warehouse, build_layers, build_star
from saleswright.sinks import partitioned_export
from saleswright.schemas import STORED_SCHEMAS
from saleswright.sources.tables import feed_columns, feed_drift

SUMMARY_SCHEMA = (
    "run_id string, status string, source_version string, raw_rows bigint, "
    "clean_rows bigint, rejected_rows bigint, duplicate_rows bigint"
)

COUNT_NAMES = ["raw_rows", "clean_rows", "rejected_rows", "duplicate_rows"]

# The steps of a run, in order; a run can be stopped after each to try a restart.
STEPS = ["started", "layers", "star", "quality", "export", "lineage"]


class StopRequested(RuntimeError):
    """Raised when a run is stopped after a named step."""


class SchemaDriftError(RuntimeError):
    """The feed's columns do not match the eight expected source columns."""


def new_run_id(clock: datetime) -> str:
    """UTC start time and eight random hex digits."""
    return clock.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%SZ") + "-" + uuid.uuid4().hex[:8]


@dataclass
class RunOutcome:
    run_id: str
    status: str
    source_version: str
    counts: dict = field(default_factory=dict)
    error: str | None = None
    warehouse: Warehouse | None = None
    export_path: str | None = None

    def summary(self, spark: SparkSession) -> DataFrame:
        c = self.counts
        return spark.createDataFrame(
            [(self.run_id, self.status, self.source_version, *[c.get(k) for k in COUNT_NAMES])],
            SUMMARY_SCHEMA,
        )


def _metrics_for(wh: Warehouse, raw: DataFrame) -> DataFrame:
    return quality.build_metrics(
        raw,
        wh.routed(),
        wh.table("fact_sales"),
        wh.table("dim_product"),
        wh.table("dim_date"),
        valid=wh.table("valid_sales"),
    )


def full_refresh(
    feed: DataFrame,
    store: Store,
    run_id: str,
    source_version: str,
    clock: datetime,
    source_path: str = "",
    source_hash: str | None = None,
    file_bytes: int = 0,
    archived_path: str | None = None,
    thresholds: Thresholds = Thresholds(),
    stop_after: str | None = None,
    raise_on_failure: bool = False,
    progress: Callable[[str], None] = lambda step: None,
) -> RunOutcome:
    """Run the whole job on ``feed`` (ordinal and eight text columns).

    A failed run is recorded and returned with status FAILED; with
    ``raise_on_failure`` it raises ``DataQualityError`` (failed checks) or
    ``SchemaDriftError`` (feed columns) after everything is recorded. Any
    other error is recorded as FAILED with its message and raised again.
    ``progress`` is called with a step's name while the step is under way;
    an error that it raises ends the run.
    """
    source_hash = source_hash or source_version
    outcome = RunOutcome(run_id, history.STATUS_RUNNING, source_version)
    try:
        return _refresh(
            feed, store, outcome, clock, source_path, source_hash, file_bytes,
            source_path if archived_path is None else archived_path, thresholds, stop_after, raise_on_failure, progress,
        )
    except (StopRequested, SchemaDriftError, quality.DataQualityError):
        raise
    except Exception as error:
        record_failure(store, outcome, clock, source_hash, source_path, error_text(error))
        raise


def _refresh(
    feed: DataFrame,
    store: Store,
    outcome: RunOutcome,
    clock: datetime,
    source_path: str,
    source_hash: str,
    file_bytes: int,
    archived_path: str,
    thresholds: Thresholds,
    stop_after: str | None,
    raise_on_failure: bool,
    progress: Callable[[str], None],
) -> RunOutcome:
    spark, run_id, source_version = feed.sparkSession, outcome.run_id, outcome.source_version

    def stop_if(step: str):
        if stop_after == step:
            raise StopRequested(step)

    store.record_event(history.start_event(spark, run_id, source_hash, source_path, clock))
    store.merge_version(history.version_arrival(spark, source_hash, archived_path, file_bytes, clock))
    stop_if("started")

    drift = feed_drift(feed)
    if drift:
        record_failure(store, outcome, clock, source_hash, source_path, "feed columns differ: " + "; ".join(drift))
        if raise_on_failure:
            raise SchemaDriftError(outcome.error)
        return outcome

    raw = feed_columns(feed)
    done = store.completed_steps(run_id, source_version)
    if "layers" in done:
        wh = Warehouse(spark, store.build_root(run_id))
    else:
        wh = build_layers(raw, store.build_root(run_id), progress)
        store.mark_step(run_id, "layers", source_version, clock)
    stop_if("layers")
    if "star" not in done:
        build_star(wh, progress)
        store.mark_step(run_id, "star", source_version, clock)
    outcome.warehouse = wh
    stop_if("star")

    # One metrics row feeds both the checks and the run's layer counts.
    metrics_row = _metrics_for(wh, raw).first()
    metrics = spark.createDataFrame([metrics_row])
    suite = quality.quality_suite(metrics, thresholds)
    results = history.quality_history(suite, run_id, clock)
    stored = store.record_checks(results, run_id)
    progress("quality")
    outcome.counts = {
        "raw_rows": int(metrics_row["raw_rows"]),
        "clean_rows": int(metrics_row["valid_rows"]),
        "rejected_rows": int(metrics_row["rejected_rows"]),
        "duplicate_rows": int(metrics_row["duplicate_rows"]),
    }
    failed = sorted(r["check_name"] for r in quality.quality_gate(stored).collect())
    stop_if("quality")
    if failed:
        record_failure(
            store, outcome, clock, source_hash, source_path,
            "failed CRITICAL checks: " + ", ".join(failed), keep_counts=True,
        )
        if raise_on_failure:
            raise quality.DataQualityError(outcome.error)
        return outcome

    fact = wh.table("fact_sales")
    outcome.export_path = partitioned_export(fact, store.exports_root, source_version, run_id)
    progress("export")
    stop_if("export")
    exported = export_read_back(outcome.export_path, spark).count()
    object_counts = {
        "raw.retail_lines": outcome.counts["raw_rows"],
        "staging.valid_sales": outcome.counts["clean_rows"],
        "warehouse.fact_sales": int(metrics_row["fact_rows"]),
        "data/exports/sales": exported,
    }
    store.record_lineage(history.lineage_rows(spark, run_id, object_counts, clock), run_id)
    progress("lineage")
    store.record_event(
        history.end_event(spark, run_id, source_hash, source_path, clock, history.STATUS_SUCCESS, outcome.counts)
    )
    outcome.status = history.STATUS_SUCCESS
    stop_if("lineage")
    return outcome


def error_text(error: Exception) -> str:
    """An error's own text, or its kind where it has none."""
    return str(error) or type(error).__name__


def record_failure(store, outcome, clock, source_hash, source_path, message, keep_counts=False) -> RunOutcome:
    """Record the run's FAILED end event with ``message`` and mark the outcome failed."""
    spark = store.spark
    store.record_event(
        history.end_event(spark, outcome.run_id, source_hash, source_path, clock, history.STATUS_FAILED, None, message)
    )
    outcome.status = history.STATUS_FAILED
    outcome.error = message
    if not keep_counts:
        outcome.counts = {}
    return outcome


def warehouse_health(wh: Warehouse, raw: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """The seven checks over stored tables, with PASS or FAIL; writes nothing."""
    return quality.health_status(quality.quality_suite(_metrics_for(wh, feed_columns(raw)), thresholds))


def export_read_back(path: str, spark: SparkSession) -> DataFrame:
    """The exported fact table read back with its declared schema."""
    return spark.read.schema(STORED_SCHEMAS["fact_sales"]).parquet(path)
