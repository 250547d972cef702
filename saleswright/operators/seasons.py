"""Quantities and prices that are unusual for their product and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleswright.operators.cleaning import OUTLIER_PERCENTILE, OutlierThresholds, flag_outliers, outlier_values


def _limits(tallies: DataFrame, group: list[str], minimum_lines: int) -> DataFrame:
    """Per group with enough lines: the values that an outlier must exceed.

    ``tallies`` counts the lines of each value, so a window holds the distinct
    quantities or prices of one product, not its lines.
    """
    values = tallies.groupBy(*group, "measure", "v").agg(F.sum("lines").alias("lines"))
    one = Window.partitionBy(*group, "measure")
    ranked = values.withColumn("all_lines", F.sum("lines").over(one)).withColumn("upto", F.sum("lines").over(one.orderBy("v")))
    # No value lies between the one at this position and the next, so the
    # interpolated quantile is exceeded exactly where this value is.
    position = F.floor(F.lit(OUTLIER_PERCENTILE) * (F.col("all_lines") - 1) / 100)
    ranked = ranked.where((F.col("all_lines") >= minimum_lines) & (F.col("upto") > position))
    limit = lambda measure: F.min(F.when(F.col("measure") == measure, F.col("v")))
    return ranked.groupBy(*group).agg(F.struct(limit("quantity").alias("quantity"), limit("price").alias("price")).alias("limit"))


def seasonal_outliers(valid: DataFrame, overall: OutlierThresholds, minimum_lines: int = 100) -> DataFrame:
    """Per line: the group it is compared with and whether its quantity or price is above that group's 99th percentile.

    A season is a calendar quarter, all years together. A line is compared with
    its product in its season; where these are fewer than ``minimum_lines`` lines,
    with its product in all seasons; failing both, with all lines (``overall``).
    """
    lines = flag_outliers(valid, overall).withColumn("season", F.quarter("invoice_ts"))
    tallies = outlier_values(lines, "stock_code", "season").groupBy("stock_code", "season", "measure", "v").agg(F.count(F.lit(1)).alias("lines"))
    in_season = _limits(tallies, ["stock_code", "season"], minimum_lines).withColumnRenamed("limit", "season_limit")
    in_all = _limits(tallies, ["stock_code"], minimum_lines).withColumnRenamed("limit", "product_limit")
    # A season with enough lines has a product with enough, so products lead.
    chosen = (
        tallies.select("stock_code", "season").distinct()
        .join(in_all, "stock_code")
        .join(in_season, ["stock_code", "season"], "left")
        .select(
            "stock_code",
            "season",
            F.when(F.col("season_limit").isNotNull(), "product_season").otherwise("product").alias("group"),
            F.coalesce("season_limit", "product_limit").alias("limit"),
        )
    )
    above = lambda value, measure, flag: F.when(F.col("group").isNull(), F.col(flag)).otherwise(value > F.col(f"limit.{measure}"))
    return lines.join(chosen, ["stock_code", "season"], "left").select(
        "source_row_number",
        F.coalesce("group", F.lit("all")).alias("compared_with"),
        above(F.abs(F.col("quantity").cast("long")), "quantity", "quantity_outlier").alias("quantity_outlier"),
        above(F.col("unit_price"), "price", "price_outlier").alias("price_outlier"),
    )
