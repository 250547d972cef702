"""JSON documents and JSON-lines files for reports and alerts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CHECK = "struct<name:string,severity:string,value:double,threshold:string,passed:boolean>"
ALERT_SCHEMA = f"run_id string, alerts array<{_CHECK}>, at timestamp"
REPORT_SCHEMA = f"run_id string, checked_at_utc timestamp, checks array<{_CHECK}>"


def write_json_documents(df: DataFrame, path: str, *folders: str) -> None:
    """Append one JSON document per row under ``path``, in folders by the columns ``folders``."""
    df.write.mode("append").partitionBy(*folders).option("timestampFormat", _TIME_FORMAT).json(path)


def replace_json_documents(df: DataFrame, path: str) -> None:
    """Replace the documents at ``path`` by one JSON line per row."""
    df.write.mode("overwrite").option("timestampFormat", _TIME_FORMAT).json(path)


def read_json_or_empty(spark: SparkSession, path: str, schema: str, files: str = "*") -> DataFrame:
    """JSON rows at ``path`` with ``schema``, or none if nothing was written yet."""
    try:
        return spark.read.schema(schema).option("timestampFormat", _TIME_FORMAT).option("pathGlobFilter", files).json(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return spark.createDataFrame([], schema)
        raise
