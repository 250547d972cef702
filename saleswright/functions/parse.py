"""Safe parsing of the numeric, date and customer text of a feed line.

Every parser returns NULL for text it does not accept instead of failing
the job; Spark runs in ANSI mode, so only ``try_cast`` is used. A regular
expression first fixes the accepted shape, which keeps forms such as
'12d', 'NaN' or '1_000' out regardless of what a cast would tolerate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleswright.functions.text import SPACE_SEPARATORS

# White space that may surround a number or a date: the space separators
# and the ASCII tab, line feed, vertical tab, form feed and carriage return.
_BLANKS = SPACE_SEPARATORS + "\t\n\u000b\u000c\r"

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# year-month-day hour:minute:second; any field may have one digit.
INVOICE_TIMESTAMP = r"^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"


def _strip(col: Column) -> Column:
    return F.trim(col, F.lit(_BLANKS))


def parse_quantity(col: Column) -> Column:
    """Units as a 32-bit integer, rounded half away from zero.

    The cast through ``decimal(38,0)`` rounds once, exactly; the second
    cast gives NULL outside the 32-bit range.
    """
    text = _strip(col)
    return F.when(
        text.rlike(DECIMAL_NUMBER),
        text.try_cast("decimal(38,0)").try_cast("int"),
    )


def parse_unit_price(col: Column) -> Column:
    """Price as ``decimal(18,4)``, rounded half away from zero in one step."""
    text = _strip(col)
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("decimal(18,4)"))


def parse_customer_id(col: Column) -> Column:
    """Customer number written as a float, rounded half to even."""
    text = _strip(col)
    return F.when(
        text.rlike(DECIMAL_NUMBER),
        F.rint(text.try_cast("double")).try_cast("bigint"),
    )


def parse_invoice_ts(col: Column) -> Column:
    """Invoice time without a zone; impossible dates and other layouts give NULL."""
    text = _strip(col)
    padded = F.concat(F.repeat(F.lit("0"), 5 - F.instr(text, "-")), text)
    return F.when(text.rlike(INVOICE_TIMESTAMP), padded.try_cast("timestamp_ntz"))
