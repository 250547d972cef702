"""Landed CSV files ingested continuously into the raw feed.

Each micro-batch of newly landed files (oldest first) is checked and read
exactly as the batch ingest does: header check, fingerprint, one read per
distinct content, CSV parsing, numbering in delivery order. State lives in
tables, one folder per batch id:

    <out>/feed/batch_id=N          the batch's feed rows
    <out>/seen/batch_id=N          contents (SHA-256) met in the batch, with a problem if rejected
    <out>/parsed/batch_id=N        the batch's parsed records, written once
    <out>/rejected/batch_id=N      files rejected in the batch, with the reason

A batch reads only the state of earlier batches and replaces its own
folders, so a batch replayed after a stop writes the same rows again
instead of adding them twice, and numbering continues from the records of
earlier batches. A copy of a content already seen, however late, is not
read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleswright.schemas import SOURCE_COLUMNS
from saleswright.sinks import read_or_empty
from saleswright.sources import landing

_SEEN_SCHEMA = "sha256 string, file_path string, records bigint, problem string, batch_id long"
_FEED_SCHEMA = (
    "source_row_number bigint, source_file string, "
    + ", ".join(f"{c} string" for c in SOURCE_COLUMNS)
    + ", batch_id long"
)
_REJECTED_SCHEMA = "file_path string, problem string, batch_id long"
LANDING_SCHEMA = "file_path string, landed_at timestamp, content binary"


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    return read_or_empty(spark, path, schema).where(F.col("batch_id") < batch_id)


def process_batch(files: DataFrame, batch_id: int, out: str) -> None:
    """Check, read and number one micro-batch of landed files."""
    spark = files.sparkSession
    checked = landing.checked_files(files)
    seen = _earlier(spark, f"{out}/seen", _SEEN_SCHEMA, batch_id)
    fresh = checked.where("ok").join(seen.select("sha256"), "sha256", "left_anti")
    # The earliest copy of each new content, chosen on metadata alone.
    firsts = landing.first_by_arrival(fresh)
    contents = files.select("file_path", "content").join(firsts.select("file_path"), "file_path", "left_semi")

    # Parsing runs in Python workers; its result is written once and read back.
    parsed_path = f"{out}/parsed/batch_id={batch_id}"
    landing.parse_files(contents).write.mode("overwrite").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    problems = parsed.where(F.col("problem").isNotNull()).select("file_path", "problem")
    records = parsed.where(F.col("problem").isNull()).drop("problem")

    per_file = (
        firsts.select("sha256", "file_path", "landed_at")
        .join(problems, "file_path", "left")
        .join(records.groupBy("file_path").agg(F.count(F.lit(1)).alias("records")), "file_path", "left")
        .withColumn("records", F.coalesce("records", F.lit(0)).cast("long"))
    )
    before = seen.where(F.col("problem").isNull()).agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("n")
    ).first()["n"]
    earlier_files = Window.orderBy("landed_at", "file_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.where(F.col("problem").isNull()).withColumn(
        "_offset", F.lit(before) + F.coalesce(F.sum("records").over(earlier_files), F.lit(0))
    )
    feed = records.join(offsets.select("file_path", "_offset"), "file_path").select(
        (F.col("_offset") + F.col("record_number")).cast("long").alias("source_row_number"),
        F.col("file_path").alias("source_file"),
        *SOURCE_COLUMNS,
    )
    feed.write.mode("overwrite").parquet(f"{out}/feed/batch_id={batch_id}")
    per_file.select("sha256", "file_path", "records", "problem").write.mode("overwrite").parquet(
        f"{out}/seen/batch_id={batch_id}"
    )

    bad_contents = per_file.where(F.col("problem").isNotNull()).select("sha256", "problem").unionByName(
        seen.where(F.col("problem").isNotNull()).select("sha256", "problem")
    )
    drifted = checked.where(~F.col("ok")).select("file_path", F.lit(landing.REJECT_HEADER).alias("problem"))
    unreadable = checked.where("ok").join(bad_contents, "sha256").select("file_path", "problem")
    drifted.unionByName(unreadable).write.mode("overwrite").parquet(f"{out}/rejected/batch_id={batch_id}")


def start(
    spark: SparkSession,
    source_dir: str,
    out: str,
    checkpoint_dir: str,
    file_pattern: str = "*.parquet",
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream landing-file tables (file_path, landed_at, content) from ``source_dir``."""
    stream = (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("pathGlobFilter", file_pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, out))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_feed(spark: SparkSession, out: str) -> DataFrame:
    feed = read_or_empty(spark, f"{out}/feed", _FEED_SCHEMA)
    return feed.select("source_row_number", "source_file", *SOURCE_COLUMNS)


def read_rejected(spark: SparkSession, out: str) -> DataFrame:
    return read_or_empty(spark, f"{out}/rejected", _REJECTED_SCHEMA)
