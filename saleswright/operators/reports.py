"""Sales reports and warehouse inspections over the star schema.

Reports aggregate the fact table on its surrogate keys first and join the
(much smaller) per-key totals to a dimension afterwards, so no fact-sized
join is needed for a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleswright.schemas import MONEY_ROUNDED, MONEY_SUM


def _cents(total) -> F.Column:
    """Round a money sum once to two places, half away from zero."""
    return F.round(total, 2).cast(MONEY_ROUNDED)


def monthly_net_sales(daily: DataFrame) -> DataFrame:
    """Net sales per (year, month), rolled up from the daily summary."""
    return (
        daily.groupBy("year", "month")
        .agg(_cents(F.sum("net_sales")).alias("net_sales"))
        .orderBy("year", "month")
    )


def top_products(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest gross (SALE-only) sales."""
    per_product = (
        fact.where(F.col("transaction_type") == "SALE")
        .groupBy("product_key")
        .agg(_cents(F.sum("line_amount")).alias("gross_sales"))
    )
    return (
        per_product.join(products.select("product_key", "stock_code", "description"), "product_key")
        .select("stock_code", "description", "gross_sales")
        .orderBy(F.desc("gross_sales"), F.asc("stock_code"))
        .limit(k)
    )


def country_net_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Net sales by each customer's canonical country, highest first."""
    per_customer = fact.groupBy("customer_key").agg(F.sum("line_amount").alias("_net"))
    return (
        per_customer.join(customers.select("customer_key", "country"), "customer_key")
        .groupBy("country")
        .agg(_cents(F.sum("_net")).alias("net_sales"))
        .orderBy(F.desc("net_sales"), F.asc("country"))
    )


def year_net_sales(fact: DataFrame, dates: DataFrame, year: int = 2011) -> DataFrame:
    """One year's unrounded net sales per month, straight from the fact table.

    The year filter is also put on ``partition_year`` so a fact table
    stored partitioned by year and month is pruned to that year.
    """
    in_year = fact.where(F.col("partition_year") == year).select("date_key", "line_amount")
    # At most 366 rows: one per day of the year.
    days = dates.where(F.col("year") == year).select("date_key", "year", "month")
    return (
        in_year.join(F.broadcast(days), "date_key")
        .groupBy("year", "month")
        .agg(F.sum("line_amount").cast(MONEY_SUM).alias("net_sales"))
        .orderBy("month")
    )


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The text ``DataFrame.explain`` prints for ``df``."""
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode=mode)
    return buffer.getvalue()


def sales_date_range(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.min("invoice_ts").alias("first_invoice_ts"), F.max("invoice_ts").alias("last_invoice_ts")
    )


def dimension_counts(
    products: DataFrame, customers: DataFrame, invoices: DataFrame, dates: DataFrame
) -> DataFrame:
    """Row counts of the four dimensions as one row."""
    counts = [
        products.agg(F.count(F.lit(1)).alias("products")),
        customers.agg(F.count(F.lit(1)).alias("customers")),
        invoices.agg(F.count(F.lit(1)).alias("invoices")),
        dates.agg(F.count(F.lit(1)).alias("dates")),
    ]
    row = counts[0]
    for other in counts[1:]:
        row = row.crossJoin(other)
    return row.select(*[F.col(c).cast("long").alias(c) for c in ["products", "customers", "invoices", "dates"]])


def sales_and_returns(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("transaction_type")
        .agg(F.count(F.lit(1)).cast("long").alias("lines"), _cents(F.sum("line_amount")).alias("amount"))
        .orderBy("transaction_type")
    )


def unknown_customer_facts(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_if(F.col("customer_key") == 0).cast("long").alias("unknown_customer_lines"))


def outlier_counts(fact: DataFrame) -> DataFrame:
    """Flagged lines per flag; both NULL on an empty fact table."""
    return fact.agg(
        F.sum(F.col("quantity_outlier").cast("long")).alias("quantity_outliers"),
        F.sum(F.col("price_outlier").cast("long")).alias("price_outliers"),
    )


def key_uniqueness(fact: DataFrame) -> DataFrame:
    """The rows and the distinct sales keys, which are compared as the 32 bytes that their hex digits stand for."""
    return fact.agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.count_distinct(F.unhex("sales_key")).cast("long").alias("distinct_sales_keys"),
    )


def dimension_markers(
    fact: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    invoices: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Fact keys with one boolean per dimension: does the key find a row?

    Each lookup is a left join against the distinct keys of a dimension;
    one pass serves both the per-dimension and the any-dimension counts.
    """
    keys = fact.select("product_key", "customer_key", "invoice_key", "date_key")
    for name, dim, key in [
        ("product", products, "product_key"),
        ("customer", customers, "customer_key"),
        ("invoice", invoices, "invoice_key"),
        ("date", dates, "date_key"),
    ]:
        present = dim.select(key).distinct().withColumn(f"_has_{name}", F.lit(True))
        keys = keys.join(present, key, "left")
    return keys.select(
        *[
            F.coalesce(F.col(f"_has_{n}"), F.lit(False)).alias(f"has_{n}")
            for n in ["product", "customer", "invoice", "date"]
        ]
    )


def orphan_rows(markers: DataFrame) -> DataFrame:
    """Four rows: per dimension, the fact lines whose key finds no row."""
    names = ["product", "customer", "invoice", "date"]
    counts = markers.agg(*[F.count_if(~F.col(f"has_{n}")).alias(n) for n in names])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("dimension"), F.col(n).cast("long").alias("orphan_facts"))
                    for n in names
                ]
            )
        )
    )


def foreign_key_audit(markers: DataFrame) -> DataFrame:
    """Fact lines missing any dimension, each counted once."""
    missing = ~(F.col("has_product") & F.col("has_customer") & F.col("has_invoice") & F.col("has_date"))
    return markers.agg(F.count_if(missing).cast("long").alias("facts_with_missing_keys"))


def approx_daily_invoice_count(lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct invoices per date, estimated with HyperLogLog++ sketches.

    One pass with map-side sketches; no exact distinct set is shuffled.
    ``lines`` may be the fact table or the valid lines: duplicates and the
    dimension joins do not change which invoices occur on which date.
    """
    return lines.groupBy(F.to_date("invoice_ts").alias("full_date")).agg(
        F.greatest(F.approx_count_distinct("invoice_no", relative_error), F.lit(1))
        .cast("long")
        .alias("approx_invoice_count")
    )


def approx_outlier_thresholds(deduped: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """99th percentiles of |quantity| and unit_price from mergeable sketches.

    ``percentile_approx`` returns a value that occurs in the data with a
    rank error of at most n/accuracy, here 0.0001·n.
    """
    return deduped.agg(
        F.percentile_approx(F.abs(F.col("quantity").cast("long")), 0.99, accuracy)
        .cast("double")
        .alias("quantity_threshold"),
        F.percentile_approx(F.col("unit_price"), 0.99, accuracy).cast("decimal(18,4)").alias("price_threshold"),
    )
