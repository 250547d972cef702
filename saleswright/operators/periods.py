"""Exact distinct counts that add up over periods, countries and deliveries.

Distinct invoices of two months don't add up to those of their quarter, since an
invoice may have lines in both. The counts are therefore stored as bitmaps of
surrogate keys: per day, country and block of 32,768 keys, one bit for each
invoice (``kind`` invoice) or known customer (``kind`` customer) seen. Bitmaps of
any days, countries or deliveries join by OR, and the bits set are the exact count.
The amounts lie with the invoice rows and add up.

Keys must never change once counted: use the keys of one build, or those of a
warehouse that grows delivery by delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleswright.schemas import MONEY_SUM

_BLOCK = ["period_start", "country", "kind", "block"]


def day_counts(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """The bitmaps and amounts of fact lines, per day and country of the customer."""
    amount = lambda kind: F.sum(F.when(F.col("transaction_type") == kind, F.col("line_amount")).otherwise(F.lit(0))).cast(MONEY_SUM)
    # One row per invoice, customer and day meets the customers, not every line.
    visits = lines.groupBy(F.to_date("invoice_ts").alias("period_start"), "customer_key", "invoice_key").agg(
        amount("SALE").alias("gross_sales"), amount("RETURN").alias("returns")
    )
    nothing = F.lit(0).cast(MONEY_SUM)
    seen = F.array(
        F.struct(F.lit("invoice").alias("kind"), F.col("invoice_key").alias("key"), F.col("gross_sales"), F.col("returns")),
        F.struct(F.lit("customer").alias("kind"), F.col("customer_key").alias("key"), nothing.alias("gross_sales"), nothing.alias("returns")),
    )
    keys = visits.join(customers.select("customer_key", "country"), "customer_key").select("period_start", "country", F.inline(seen))
    return (
        keys.where("kind = 'invoice' or key <> 0")
        .groupBy("period_start", "country", "kind", F.bitmap_bucket_number("key").alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("key")).alias("members"), *_sums())
    )


def _sums() -> list:
    return [F.sum(name).cast(MONEY_SUM).alias(name) for name in ("gross_sales", "returns")]


def _joined(counts: DataFrame) -> DataFrame:
    """One row per period, country, kind and block."""
    return counts.groupBy(*_BLOCK).agg(F.bitmap_or_agg("members").alias("members"), *_sums())


def with_new_lines(counts: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored counts brought up to date from new fact lines alone."""
    return _joined(counts.unionByName(day_counts(lines, customers)))


def recounted(counts: DataFrame, countries: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored counts after customers moved between ``countries`` (column ``country``).

    A bit can't be taken out of a bitmap that others share, so both the countries
    left and those entered are counted again from the lines of their customers.
    """
    there = customers.join(countries, "country", "left_semi")
    kept = counts.join(countries, "country", "left_anti")
    return kept.unionByName(day_counts(lines.join(there, "customer_key", "left_semi"), there))


def sales_rollup(counts: DataFrame) -> DataFrame:
    """Sales per day, month, quarter, year and in all, by country and over all countries.

    Each level joins the bitmaps of the level below, so that only the first reads days.
    """
    day = F.col("period_start")
    level, levels = counts, counts.withColumn("period", F.lit("day"))
    for period, start in [
        ("month", F.trunc(day, "month").cast("date")),
        ("quarter", F.trunc(day, "quarter").cast("date")),
        ("year", F.trunc(day, "year").cast("date")),
        ("all", F.lit(None).cast("date")),
    ]:
        level = _joined(level.withColumn("period_start", start))
        levels = levels.unionByName(level.withColumn("period", F.lit(period)))
    everywhere = levels.groupBy("period", "period_start", "kind", "block").agg(F.bitmap_or_agg("members").alias("members"), *_sums())
    both = levels.unionByName(everywhere.withColumn("country", F.lit(None).cast("string")))
    count = lambda kind: F.sum(F.when(F.col("kind") == kind, F.bitmap_count("members")).otherwise(F.lit(0))).cast("long")
    return (
        both.groupBy("period", "period_start", "country")
        .agg(count("invoice").alias("invoice_count"), count("customer").alias("customer_count"), *_sums())
        .withColumn("net_sales", (F.col("gross_sales") + F.col("returns")).cast(MONEY_SUM))
    )
