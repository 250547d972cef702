"""Derived measures and keys of a typed line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleswright.schemas import DUPLICATE_KEY, MONEY


def transaction_type(invoice_no: Column, quantity: Column) -> Column:
    """'RETURN' for a credit invoice (leading 'C') or a negative quantity.

    An unknown test (NULL invoice or quantity) falls through to 'SALE'.
    """
    return F.when(invoice_no.startswith("C") | (quantity < 0), "RETURN").otherwise(
        "SALE"
    )


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Signed quantity times price, exact, as ``decimal(18,4)``."""
    return (quantity * unit_price).try_cast(MONEY)


def sales_key(
    source_row_number: Column, invoice_no: Column, stock_code: Column, invoice_ts: Column
) -> Column:
    """SHA-256 of 'ordinal|invoice|stock code|yyyy-MM-dd HH:mm:ss' in hex."""
    return F.sha2(
        F.concat_ws(
            "|",
            source_row_number.cast("string"),
            invoice_no,
            stock_code,
            invoice_ts.cast("string"),
        ),
        256,
    )


def copy_key() -> Column:
    """128 bits that equal cleaned lines share; nulls count as values of their own."""
    nulls = [F.col(c).isNull() for c in DUPLICATE_KEY]
    return F.struct(F.xxhash64(F.lit(1), *DUPLICATE_KEY, *nulls).alias("x"), F.xxhash64(F.lit(2), *nulls, *DUPLICATE_KEY).alias("y"))


def date_key(ts: Column) -> Column:
    """The calendar date of a timestamp as the integer yyyymmdd."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")
