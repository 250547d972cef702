"""The seven data-quality checks of a warehouse build.

All counts are gathered into one metrics row; the seven result rows are
unpacked from it with ``inline``, so the suite is a single small job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CRITICAL = "CRITICAL"
WARNING = "WARNING"

CHECK_NAMES = [
    "source_has_rows",
    "valid_rows_exist",
    "rejected_row_percentage",
    "duplicate_row_percentage",
    "product_referential_integrity",
    "date_referential_integrity",
    "fact_row_reconciliation",
]


@dataclass(frozen=True)
class Thresholds:
    minimum_valid_rows: int = 1
    maximum_rejected_percentage: float = 1.0
    maximum_duplicate_percentage: float = 1.0


class DataQualityError(RuntimeError):
    """A CRITICAL data-quality check failed."""


def build_metrics(
    raw: DataFrame,
    routed: DataFrame,
    fact: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    valid: DataFrame | None = None,
) -> DataFrame:
    """One row: raw, valid, rejected, duplicate, fact and orphan counts.

    ``routed`` carries the ``layer`` of every typed line. When the stored
    clean table is given, its own count is used for the valid figure, so a
    row lost between layers shows up in the reconciliation.
    """

    raw_n = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    layers = routed.agg(
        F.count_if(F.col("layer") == "valid").alias("_valid_layer"),
        F.count_if(F.col("layer") == "invalid").alias("rejected_rows"),
        F.count_if(F.col("layer") == "duplicate").alias("duplicate_rows"),
    )
    fact_keys = fact.select("product_key", "date_key")
    product_keys = products.select("product_key").distinct().withColumn("_p", F.lit(True))
    date_keys = dates.select("date_key").distinct().withColumn("_d", F.lit(True))
    orphans = (
        fact_keys.join(product_keys, "product_key", "left")
        .join(date_keys, "date_key", "left")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_if(F.col("_p").isNull()).alias("orphan_products"),
            F.count_if(F.col("_d").isNull()).alias("orphan_dates"),
        )
    )
    metrics = raw_n.crossJoin(layers).crossJoin(orphans)
    if valid is not None:
        metrics = metrics.crossJoin(valid.agg(F.count(F.lit(1)).alias("valid_rows")))
    else:
        metrics = metrics.withColumn("valid_rows", F.col("_valid_layer"))
    return metrics.drop("_valid_layer")


def _percentage(part: str) -> F.Column:
    """100·part/raw as a double; 100 when the feed is empty."""
    return F.when(F.col("raw_rows") > 0, F.lit(100.0) * F.col(part) / F.col("raw_rows")).otherwise(
        F.lit(100.0)
    )


def quality_suite(metrics: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Seven rows of check_name, severity, observed_value, threshold, passed."""
    t = thresholds
    rejected = _percentage("rejected_rows")
    duplicates = _percentage("duplicate_rows")
    fact_gap = F.abs(F.col("fact_rows") - F.col("valid_rows"))
    checks = [
        ("source_has_rows", CRITICAL, F.col("raw_rows"), f">={t.minimum_valid_rows}",
         F.col("raw_rows") >= t.minimum_valid_rows),
        ("valid_rows_exist", CRITICAL, F.col("valid_rows"), f">={t.minimum_valid_rows}",
         F.col("valid_rows") >= t.minimum_valid_rows),
        ("rejected_row_percentage", WARNING, rejected, f"<={t.maximum_rejected_percentage}",
         rejected <= t.maximum_rejected_percentage),
        ("duplicate_row_percentage", WARNING, duplicates, f"<={t.maximum_duplicate_percentage}",
         duplicates <= t.maximum_duplicate_percentage),
        ("product_referential_integrity", CRITICAL, F.col("orphan_products"), "=0",
         F.col("orphan_products") == 0),
        ("date_referential_integrity", CRITICAL, F.col("orphan_dates"), "=0",
         F.col("orphan_dates") == 0),
        ("fact_row_reconciliation", CRITICAL, fact_gap, "=0", fact_gap == 0),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("check_name"),
                F.lit(severity).alias("severity"),
                value.cast("double").alias("observed_value"),
                F.lit(threshold).alias("threshold"),
                passed.alias("passed"),
            )
            for name, severity, value, threshold, passed in checks
        ]
    )
    return metrics.select(F.inline(rows))


def single_check(suite: DataFrame, name: str) -> DataFrame:
    return suite.where(F.col("check_name") == name)


def quality_gate(suite: DataFrame) -> DataFrame:
    """Failed CRITICAL checks; no rows means the run may go on."""
    return suite.where((F.col("severity") == CRITICAL) & ~F.col("passed")).select("check_name")


def enforce_gate(suite: DataFrame) -> None:
    """Raise ``DataQualityError`` naming every failed CRITICAL check.

    At most seven names reach the driver.
    """
    failed = sorted(r["check_name"] for r in quality_gate(suite).collect())
    if failed:
        raise DataQualityError("failed CRITICAL checks: " + ", ".join(failed))


def health_status(suite: DataFrame) -> DataFrame:
    """The suite with status 'PASS' when every CRITICAL check passed, else 'FAIL'."""
    status = suite.agg(
        F.when(F.bool_and(F.col("passed") | (F.col("severity") != CRITICAL)), F.lit("PASS"))
        .otherwise(F.lit("FAIL"))
        .alias("status")
    )
    return suite.crossJoin(status)
