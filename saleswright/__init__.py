"""saleswright: a Spark warehouse for retail invoice lines.

The package turns a raw invoice-line feed (text values as delivered in CSV
files) into a checked star schema: typed staging rows, quarantined invalid
and duplicate rows, outlier flags, four dimensions, a fact table, a daily
summary, seven data-quality checks, run history and a partitioned Parquet
export, plus the reports analysts run on it.

Every step is a DataFrame transformation; the job in ``saleswright.plans``
composes them and writes each layer as Parquet.
"""

__version__ = "0.1.0"
