"""Which earlier sale each returned unit takes back."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleswright.schemas import MONEY_SUM

_MATCH = pa.schema([("return_row", pa.int64()), ("sale_row", pa.int64()), ("units", pa.int64()), ("unit_price", pa.decimal128(18, 4))])


def _take_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match lines sorted by product, customer and time; only one pair's open sales are held."""
    pair, open_sales = None, []
    for batch in batches:
        found = []
        for stock_code, customer_id, row, is_sale, units, price in zip(*(column.to_pylist() for column in batch.columns)):
            if (stock_code, customer_id) != pair:
                pair, open_sales = (stock_code, customer_id), []
            if is_sale:
                open_sales.append((row, units, price))
                continue
            while units and open_sales:
                sale_row, left, sale_price = open_sales.pop()
                taken = min(units, left)
                found.append((row, sale_row, taken, sale_price))
                units -= taken
                if left > taken:
                    open_sales.append((sale_row, left - taken, sale_price))
            if units:
                found.append((row, None, units, None))
        yield pa.RecordBatch.from_pylist([dict(zip(_MATCH.names, match)) for match in found], schema=_MATCH)


def match_returns(valid: DataFrame) -> DataFrame:
    """Returned units and the sales they take back, latest earlier sale first.

    Returns are served in order of time. Each takes units that the same customer
    bought of the same product strictly earlier and has not given back yet. Units
    without such a sale, and those of anonymous returns, have no ``sale_row``.
    Sales of products that their buyer never returned are left out before the
    shuffle's sort, so the work follows the returns, not all sales.
    """
    lines = valid.select(
        "stock_code",
        "customer_id",
        "source_row_number",
        (F.col("transaction_type") == "SALE").alias("is_sale"),
        F.abs(F.col("quantity").cast("long")).alias("units"),
        "unit_price",
        "invoice_ts",
    ).where("units > 0")
    known = lines.where("customer_id is not null")
    returned = known.where("not is_sale")
    pair = ["stock_code", "customer_id"]
    bought = known.where("is_sale").join(returned.select(*pair).distinct(), pair, "left_semi")
    # At equal times returns come first: a sale must be strictly earlier.
    in_order = bought.unionByName(returned).repartition(*pair).sortWithinPartitions(*pair, "invoice_ts", "is_sale", "source_row_number")
    matched = in_order.drop("invoice_ts").mapInArrow(_take_back, "return_row long, sale_row long, units long, unit_price decimal(18,4)")
    anonymous = lines.where("customer_id is null and not is_sale").select(
        F.col("source_row_number").alias("return_row"), F.lit(None).cast("long").alias("sale_row"), "units", F.lit(None).cast("decimal(18,4)").alias("unit_price")
    )
    amount = F.col("units").cast("decimal(10,0)") * F.col("unit_price")
    return matched.unionByName(anonymous).select("return_row", "sale_row", "units", amount.cast(MONEY_SUM).alias("sold_amount"))
