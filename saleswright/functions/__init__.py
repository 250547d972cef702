"""Column expressions: cleaning, parsing and derived keys.

Each function takes and returns a ``Column`` built only from Spark's own
SQL functions, so whole-stage code generation keeps them on the JVM.
"""

from saleswright.functions.text import trim_spaces, upper_single, standardize_columns
from saleswright.functions.parse import (
    parse_quantity,
    parse_invoice_ts,
    parse_unit_price,
    parse_customer_id,
)
from saleswright.functions.keys import (
    sales_key,
    date_key,
    transaction_type,
    line_amount,
)

__all__ = [
    "trim_spaces",
    "upper_single",
    "standardize_columns",
    "parse_quantity",
    "parse_invoice_ts",
    "parse_unit_price",
    "parse_customer_id",
    "date_key",
    "transaction_type",
]
