"""The warehouse store: run builds, append-only history and exports.

    runs/run_id=<id>/...            the tables of each run's build
    metadata/run_events             start and end events of every run
    metadata/version_arrivals       every sighting of a source version
    metadata/dataset_versions       merged view of the arrivals, rewritten per run
    metadata/data_lineage           three edges per successful run
    quality/check_results           seven rows per run that reached the checks
    quality/reports/run_id=<id>     one JSON document per run
    quality/alerts/run_id=<id>      one JSON line per run with a failed check
    archive/version=<v>/...         the exact bytes of every landed file version
    deliveries/version=<v>          the archived files of a source version, in delivery order
    exports/sales/version=<v>/...   the published fact table per source version and run

Builds and exports are written under their run id and readers take the latest
successful run, so a failed or half-finished run never replaces the tables
users read. Checks, lineage, reports and alerts have a folder per run, which a
restarted or repeated run replaces, so that a run records nothing twice.
Lineage counts once the run's success is in the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleswright.operators import history
from saleswright.plans.warehouse import Warehouse
from saleswright.schemas import (
    CHECK_RESULT_SCHEMA,
    LINEAGE_SCHEMA,
    RUN_EVENT_SCHEMA,
    VERSION_ARRIVAL_SCHEMA,
)
from saleswright.sinks import append_table, read_or_empty, replace_json_documents, write_table
from saleswright.sinks.json import REPORT_SCHEMA, read_json_or_empty


@dataclass
class Store:
    spark: SparkSession
    root: str

    def __post_init__(self):
        self.root = self.root.rstrip("/")

    # ---------------------------------------------------------- locations
    def build_root(self, run_id: str) -> str:
        return f"{self.root}/runs/run_id={run_id}"

    @property
    def events_path(self) -> str:
        return f"{self.root}/metadata/run_events"

    @property
    def arrivals_path(self) -> str:
        return f"{self.root}/metadata/version_arrivals"

    @property
    def versions_path(self) -> str:
        return f"{self.root}/metadata/dataset_versions"

    @property
    def lineage_path(self) -> str:
        return f"{self.root}/metadata/data_lineage"

    @property
    def checks_path(self) -> str:
        return f"{self.root}/quality/check_results"

    def report_path(self, run_id: str) -> str:
        return f"{self.root}/quality/reports/run_id={run_id}"

    @property
    def reports_path(self) -> str:
        return f"{self.root}/quality/reports"

    @property
    def alerts_path(self) -> str:
        return f"{self.root}/quality/alerts"

    @property
    def exports_root(self) -> str:
        return f"{self.root}/exports"

    @property
    def archive_root(self) -> str:
        return f"{self.root}/archive"

    def delivery_path(self, source_version: str) -> str:
        return f"{self.root}/deliveries/version={source_version}"

    # ------------------------------------------------------------ readers
    def run_events(self) -> DataFrame:
        return read_or_empty(self.spark, self.events_path, RUN_EVENT_SCHEMA)

    def version_arrivals(self) -> DataFrame:
        return read_or_empty(self.spark, self.arrivals_path, VERSION_ARRIVAL_SCHEMA)

    def check_results(self) -> DataFrame:
        return self._rows_of_runs(self.checks_path, CHECK_RESULT_SCHEMA)

    def lineage(self) -> DataFrame:
        """Lineage of successful runs; a run that broke while recording has none."""
        successful = self.run_ledger().where(F.col("status") == history.STATUS_SUCCESS)
        return self._rows_of_runs(self.lineage_path, LINEAGE_SCHEMA).join(successful, "run_id", "left_semi")

    def reports(self) -> DataFrame:
        return read_json_or_empty(self.spark, self.reports_path, REPORT_SCHEMA)

    def _rows_of_runs(self, path: str, schema) -> DataFrame:
        return read_or_empty(self.spark, path, schema).select(*schema.fieldNames())

    def run_ledger(self) -> DataFrame:
        return history.run_ledger(self.run_events())

    def dataset_versions(self) -> DataFrame:
        return history.version_upsert(self.version_arrivals())

    def latest_successful_run(self) -> str | None:
        row = (
            self.run_ledger()
            .where(F.col("status") == history.STATUS_SUCCESS)
            .orderBy(F.desc("completed_at"), F.desc("run_id"))
            .select("run_id")
            .first()
        )
        return row["run_id"] if row else None

    def warehouse(self, run_id: str | None = None) -> Warehouse:
        """The tables of ``run_id``, or of the latest successful run."""
        run_id = run_id or self.latest_successful_run()
        if run_id is None:
            raise LookupError(f"no successful run in {self.root}")
        return Warehouse(self.spark, self.build_root(run_id))

    # ------------------------------------------------------------ writers
    def append_once(self, rows: DataFrame, path: str, schema, keys: list[str]) -> None:
        """Append ``rows`` except those whose ``keys`` are already stored."""
        existing = read_or_empty(self.spark, path, schema).select(*keys).distinct()
        fresh = rows.join(existing, keys, "left_anti").select(*schema.fieldNames())
        append_table(fresh, path)

    def record_event(self, event: DataFrame) -> None:
        """Append a start or end event after the run's earlier ones.

        A run repeated after its end starts and ends anew; a restarted run that
        had already recorded this event adds nothing.
        """
        new = event.first()
        last = self.run_events().where(F.col("run_id") == new["run_id"]).orderBy(F.desc("event_seq")).first()
        if last and last["status"] == new["status"] == history.STATUS_RUNNING:
            return
        if last and last["event_at"] == new["event_at"]:
            again = new["status"] == history.STATUS_RUNNING and last["status"] == history.STATUS_SUCCESS
            if again or (last["status"], last["error_message"]) == (new["status"], new["error_message"]):
                return
        following = max(new["event_seq"], last["event_seq"] + 1 if last else 0)
        append_table(event.withColumn("event_seq", F.lit(following).cast("int")), self.events_path)

    def merge_version(self, arrival: DataFrame) -> DataFrame:
        """Record a sighting and rewrite the merged dataset-version table."""
        self.append_once(
            arrival, self.arrivals_path, VERSION_ARRIVAL_SCHEMA, ["source_hash", "archived_path", "seen_at"]
        )
        return write_table(self.dataset_versions(), self.versions_path)

    def record_checks(self, results: DataFrame, run_id: str) -> DataFrame:
        """Store a run's check results in place of any it had, with their report and alert."""
        write_table(results.drop("run_id"), f"{self.checks_path}/run_id={run_id}")
        stored = self.check_results().where(F.col("run_id") == run_id)
        replace_json_documents(history.quality_report(stored), self.report_path(run_id))
        replace_json_documents(history.quality_alerts(stored), f"{self.alerts_path}/run_id={run_id}")
        return stored

    def mark_step(self, run_id: str, step: str, source_version: str, at) -> None:
        """Record that ``step`` of the run's build is stored completely."""
        row = self.spark.createDataFrame(
            [(step, source_version, at)], "step string, source_version string, completed_at timestamp"
        )
        row.write.mode("overwrite").parquet(f"{self.build_root(run_id)}/_steps/{step}")

    def completed_steps(self, run_id: str, source_version: str) -> set[str]:
        """Build steps of the run already stored for this source version."""
        marks = read_or_empty(
            self.spark, f"{self.build_root(run_id)}/_steps/*",
            "step string, source_version string, completed_at timestamp",
        )
        return {r["step"] for r in marks.where(F.col("source_version") == source_version).collect()}

    def record_lineage(self, rows: DataFrame, run_id: str) -> None:
        """Store a run's lineage in place of any it had."""
        write_table(rows.drop("run_id"), f"{self.lineage_path}/run_id={run_id}")
