"""Star schema: four dimensions, the fact table and the daily summary.

Dimensions are built with grouped aggregations (map-side combined, so a
hot stock code or customer costs one partial row per task) and dense keys
assigned over range partitions. The fact table looks its keys up with
equi-joins: Spark broadcasts a dimension by its size in bytes, otherwise the
join shuffles and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleswright.functions.keys import date_key, line_amount, sales_key, transaction_type
from saleswright.operators.ordering import dense_keys
from saleswright.schemas import FACT_COLUMNS, MONEY_SUM

UNKNOWN_PRODUCT = "UNKNOWN PRODUCT"
UNKNOWN_COUNTRY = "Unknown"


def most_frequent(counts: DataFrame, key: str, value, count_col: str = "_n") -> DataFrame:
    """Per key, the value with the highest count; ties go to the smallest value.

    ``min`` over (−count, value) structs is an ordinary aggregate, so no
    window sorts a key's rows.
    """
    best = counts.groupBy(key).agg(
        F.min(F.struct((-F.col(count_col)).alias("neg_count"), value.alias("value"))).alias("_best")
    )
    return best.select(key, F.col("_best.value").alias("value"))


def dim_product(valid: DataFrame) -> DataFrame:
    """One row per stock code with its most frequent description.

    A NULL description is its own group (grouped before it is shown as
    'UNKNOWN PRODUCT'), so it can win the vote.
    """
    counts = valid.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("_n"))
    shown = F.coalesce(F.col("description"), F.lit(UNKNOWN_PRODUCT))
    best = most_frequent(counts, "stock_code", shown).withColumnRenamed("value", "description")
    return dense_keys(best, "stock_code", "product_key").select(
        "product_key", "stock_code", "description"
    )


def dim_customer(valid: DataFrame) -> DataFrame:
    """Known customers with their most frequent country, plus the Unknown member."""
    counts = (
        valid.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = most_frequent(counts, "customer_id", F.col("country")).withColumnRenamed(
        "value", "country"
    )
    keyed = dense_keys(best, "customer_id", "customer_key").select(
        "customer_key", "customer_id", "country"
    )
    return unknown_customer(valid.sparkSession).unionByName(keyed)


def unknown_customer(spark: SparkSession) -> DataFrame:
    """The Unknown member, to which anonymous sales belong."""
    return spark.range(1).select(
        F.lit(0).cast("long").alias("customer_key"),
        F.lit(None).cast("long").alias("customer_id"),
        F.lit(UNKNOWN_COUNTRY).alias("country"),
    )


def customer_country_conflicts(valid: DataFrame) -> DataFrame:
    """Known customers whose clean lines name more than one country.

    Per such customer: how many distinct countries and lines it has, and
    the country the customer dimension chose (most lines, ties to the
    smallest). Grouping on (customer, country) first keeps a customer with
    a large share of the lines to one partial row per task.
    """
    counts = (
        valid.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_customer = counts.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("countries"),
        F.sum("_n").cast("long").alias("lines"),
        F.min(F.struct((-F.col("_n")).alias("neg_count"), F.col("country").alias("value"))).alias("_best"),
    )
    return per_customer.where(F.col("countries") > 1).select(
        "customer_id", "countries", "lines", F.col("_best.value").alias("chosen_country")
    )


def date_attributes(full_date) -> list:
    """Calendar columns of a date; Sunday is day 0, names in English."""
    dow = (F.dayofweek(full_date) - 1).cast("long")
    return [
        date_key(full_date).alias("date_key"),
        full_date.alias("full_date"),
        F.year(full_date).cast("long").alias("year"),
        F.quarter(full_date).cast("long").alias("quarter"),
        F.month(full_date).cast("long").alias("month"),
        F.date_format(full_date, "MMMM").alias("month_name"),
        F.dayofmonth(full_date).cast("long").alias("day"),
        dow.alias("day_of_week"),
        F.date_format(full_date, "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
    ]


def dim_customer_history(valid: DataFrame) -> DataFrame:
    """Each known customer's country over time, one row per unbroken period.

    A customer's country on a date is the most frequent one among its lines
    of that date, ties to the smallest. The windows run over one row per
    customer and purchase date.
    """
    dated = valid.where("customer_id is not null").withColumn("day", F.struct("customer_id", F.to_date("invoice_ts").alias("date")))
    counts = dated.groupBy("day", "country").agg(F.count(F.lit(1)).alias("_n"))
    daily = most_frequent(counts, "day", F.col("country")).select("day.*", F.col("value").alias("country"))
    in_order = Window.partitionBy("customer_id").orderBy("date")
    before = F.lag("country").over(in_order)
    changes = daily.withColumn("_same", F.coalesce(before == F.col("country"), F.lit(False))).where("not _same")
    following = F.lead("date").over(in_order)
    return changes.select(
        "customer_id",
        "country",
        F.col("date").alias("valid_from"),
        F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def dim_date(valid: DataFrame) -> DataFrame:
    """One row per calendar date that occurs among clean lines."""
    dates = valid.select(F.to_date("invoice_ts").alias("full_date")).distinct()
    return dates.select(*date_attributes(F.col("full_date")))


def dim_invoice(valid: DataFrame) -> DataFrame:
    """One row per invoice: earliest time, largest customer id, first line's type and country."""
    invoices = valid.groupBy("invoice_no").agg(
        F.min("invoice_ts").alias("invoice_ts"),
        F.max("customer_id").alias("customer_id"),
        F.min_by(F.struct("transaction_type", "country"), F.col("source_row_number")).alias("_first"),
    )
    keyed = dense_keys(invoices, "invoice_no", "invoice_key")
    return keyed.select(
        "invoice_key",
        "invoice_no",
        "invoice_ts",
        F.col("_first.transaction_type").alias("transaction_type"),
        "customer_id",
        F.col("_first.country").alias("country"),
    )


def calendar_keys(valid: DataFrame) -> DataFrame:
    """date_key and the export partition year and month of each clean line."""
    return valid.select(
        "source_row_number",
        date_key(F.col("invoice_ts")).alias("date_key"),
        F.year("invoice_ts").cast("long").alias("partition_year"),
        F.month("invoice_ts").cast("long").alias("partition_month"),
    )


def sales_keys(valid: DataFrame) -> DataFrame:
    return valid.select(
        "source_row_number",
        sales_key(
            F.col("source_row_number"), F.col("invoice_no"), F.col("stock_code"), F.col("invoice_ts")
        ).alias("sales_key"),
    )


def fact_sales(
    valid: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    invoices: DataFrame,
    arranged: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """The sales fact at invoice-line grain.

    Anonymous lines (about a fifth of a typical feed) take customer key 0
    without entering the customer join, so NULL never becomes a hot join
    key. ``arranged`` may redistribute the lines before they are stored. All
    that follows from other columns, the long sales key above all, is computed
    after that, so that no shuffle carries it.
    """
    lines = valid.select(
        "source_row_number",
        "invoice_no",
        "stock_code",
        "customer_id",
        "invoice_ts",
        "quantity",
        "unit_price",
        "quantity_outlier",
        "price_outlier",
    )
    customer_keys = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "customer_key")
    known = lines.where(F.col("customer_id").isNotNull()).join(customer_keys, "customer_id", "left")
    anonymous = lines.where(F.col("customer_id").isNull()).withColumn(
        "customer_key", F.lit(0).cast("long")
    )
    with_customer = known.unionByName(anonymous).withColumn(
        "customer_key", F.coalesce(F.col("customer_key"), F.lit(0).cast("long"))
    )
    product_keys = products.select("stock_code", "product_key")
    invoice_keys = invoices.select("invoice_no", "invoice_key")
    keyed = with_customer.join(product_keys, "stock_code").join(invoice_keys, "invoice_no").drop("customer_id")
    key = sales_key(F.col("source_row_number"), F.col("invoice_no"), F.col("stock_code"), F.col("invoice_ts"))
    month = {"partition_year": F.year("invoice_ts").cast("long"), "partition_month": F.month("invoice_ts").cast("long")}
    derived = {
        "sales_key": key,
        "date_key": date_key(F.col("invoice_ts")),
        "transaction_type": transaction_type(F.col("invoice_no"), F.col("quantity")),
        "line_amount": line_amount(F.col("quantity"), F.col("unit_price")),
    }
    return arranged(keyed.withColumns(month)).withColumns(derived).select(*FACT_COLUMNS)


def daily_sales_summary(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Per date: distinct invoices, gross sales, signed returns and net sales.

    The fact table is aggregated on date_key first; only the per-day rows
    meet the date dimension. invoice_key stands for invoice_no one
    to one, so the distinct count needs no invoice join.
    """
    amount = F.col("line_amount")
    per_day = fact.groupBy("date_key").agg(
        F.count_distinct("invoice_key").alias("invoice_count"),
        F.sum(F.when(F.col("transaction_type") == "SALE", amount).otherwise(F.lit(0))).alias("gross_sales"),
        F.sum(F.when(F.col("transaction_type") == "RETURN", amount).otherwise(F.lit(0))).alias("returns"),
        F.sum(amount).alias("net_sales"),
    )
    days = dates.select("date_key", "full_date", "year", "month")
    return per_day.join(days, "date_key").select(
        "full_date",
        "year",
        "month",
        F.col("invoice_count").cast("long").alias("invoice_count"),
        F.coalesce(F.col("gross_sales"), F.lit(0)).cast(MONEY_SUM).alias("gross_sales"),
        F.coalesce(F.col("returns"), F.lit(0)).cast(MONEY_SUM).alias("returns"),
        F.coalesce(F.col("net_sales"), F.lit(0)).cast(MONEY_SUM).alias("net_sales"),
    )
