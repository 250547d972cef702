"""Build every warehouse table from a raw feed and store it.

Layout of one build folder:

    staging/typed_sales                                 every typed line with its rejection reason
    staging/deduplicated/layer=valid|duplicate          valid lines marked first or later copy
    quarantine/invalid_sales                            lines breaking a rule, with reasons
    staging/valid_sales                                 first copies with outlier flags
    warehouse/dim_product, dim_customer, dim_date, dim_invoice
    warehouse/fact_sales/partition_year=Y/partition_month=M
    cache/daily_sales_summary

Each step reads the previous step's stored table, so no stage is computed
twice and a lost executor costs only the tasks of the current step. The
typed table is written first: parsing is the costliest per-row work, and
deduplication needs the typed lines twice (to find first copies and to
mark them), so both read the stored columns instead of parsing again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleswright.operators import cleaning, star
from saleswright.schemas import INVALID_COLUMNS, STORED_SCHEMAS, TYPED_COLUMNS, VALID_COLUMNS
from saleswright.sinks import write_table
from saleswright.sinks.parquet import by_month

TABLE_LAYERS = {
    "typed_sales": "staging",
    "deduplicated": "staging",
    "invalid_sales": "quarantine",
    "duplicate_sales": "staging",
    "valid_sales": "staging",
    "dim_product": "warehouse",
    "dim_customer": "warehouse",
    "dim_date": "warehouse",
    "dim_invoice": "warehouse",
    "fact_sales": "warehouse",
    "daily_sales_summary": "cache",
}

STAR_TABLES = ["dim_product", "dim_customer", "dim_date", "dim_invoice", "fact_sales", "daily_sales_summary"]


@dataclass
class Warehouse:
    """The stored tables of one build."""

    spark: SparkSession
    root: str
    thresholds: cleaning.OutlierThresholds | None = None

    def path(self, name: str) -> str:
        if name == "duplicate_sales":
            return f"{self.path('deduplicated')}/layer={cleaning.LAYER_DUPLICATE}"
        return f"{self.root}/{TABLE_LAYERS[name]}/{name}"

    def table(self, name: str) -> DataFrame:
        if name == "duplicate_sales":
            return self.table("deduplicated").where(F.col("layer") == cleaning.LAYER_DUPLICATE).select(*TYPED_COLUMNS)
        reader = self.spark.read
        if name in STORED_SCHEMAS:
            reader = reader.schema(STORED_SCHEMAS[name])
        return reader.parquet(self.path(name))

    def routed(self) -> DataFrame:
        """Every typed line with rejection_reason and layer."""
        invalid = self.table("invalid_sales").withColumn("layer", F.lit(cleaning.LAYER_INVALID))
        valid = self.table("deduplicated").withColumn("rejection_reason", F.lit(""))
        return invalid.unionByName(valid.select(*invalid.columns))

    def typed_sales(self) -> DataFrame:
        return self.table("typed_sales").select(*TYPED_COLUMNS)


def build_layers(feed: DataFrame, root: str, progress: Callable[[str], None] = lambda step: None) -> Warehouse:
    """Type, quarantine, deduplicate and flag outliers; store each layer.

    Calls ``progress`` with 'layers' once the first one is stored.
    """
    spark = feed.sparkSession
    wh = Warehouse(spark, root)
    reasoned = cleaning.with_rejection_reason(cleaning.typed_sales(feed))
    write_table(reasoned, wh.path("typed_sales"))
    progress("layers")
    typed = wh.table("typed_sales")
    write_table(typed.where(F.col("rejection_reason") != "").select(*INVALID_COLUMNS), wh.path("invalid_sales"))

    valid_lines = typed.where(F.col("rejection_reason") == "")
    marked = cleaning.mark_layers(valid_lines, cleaning.first_copies(valid_lines))
    write_table(marked.drop("rejection_reason"), wh.path("deduplicated"), partition_by=["layer"])
    deduplicated = wh.table("deduplicated")
    deduped = deduplicated.where(F.col("layer") == cleaning.LAYER_VALID).select(*TYPED_COLUMNS)
    thresholds = cleaning.outlier_thresholds(deduped)
    valid = cleaning.flag_outliers(deduped, thresholds).select(*VALID_COLUMNS)
    write_table(valid, wh.path("valid_sales"))
    wh.thresholds = thresholds
    return wh


def build_star(wh: Warehouse, progress: Callable[[str], None] = lambda step: None) -> Warehouse:
    """Dimensions, fact table and daily summary from the stored clean lines.

    Calls ``progress`` with 'star' once the first one is stored.
    """
    valid = wh.table("valid_sales")
    products = write_table(star.dim_product(valid), wh.path("dim_product"))
    progress("star")
    customers = write_table(star.dim_customer(valid), wh.path("dim_customer"))
    dates = write_table(star.dim_date(valid), wh.path("dim_date"))
    invoices = write_table(star.dim_invoice(valid), wh.path("dim_invoice"))
    write_table(
        star.fact_sales(valid, products, customers, invoices, by_month),
        wh.path("fact_sales"),
        partition_by=["partition_year", "partition_month"],
    )
    fact = wh.table("fact_sales")
    write_table(star.daily_sales_summary(fact, dates), wh.path("daily_sales_summary"))
    return wh


def build_warehouse(feed: DataFrame, root: str) -> Warehouse:
    """All layers and the star schema of ``feed``, stored under ``root``."""
    return build_star(build_layers(feed, root))
