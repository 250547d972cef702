"""Reports and audits over the golden lines, worked out by hand."""

import tempfile
from datetime import datetime, timezone

import pytest

from saleswright.operators import reports

from .feeds import golden_feed


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    golden_feed(spark).write.parquet(f"{path}/retail_lines.parquet")
    return path


def test_fact_lines_without_dimension_rows(spark):
    """The second line misses its product and its date, the third its customer."""
    keys = "product_key long, customer_key long, invoice_key long, date_key int"
    fact = spark.createDataFrame([(1, 0, 1, 1), (9, 0, 1, 9), (1, 9, 1, 1), (None, 0, 1, 1)], keys)
    one = {name: spark.createDataFrame([(value,)], f"{name} long") for name, value in [("product_key", 1), ("customer_key", 0), ("invoice_key", 1), ("date_key", 1)]}
    markers = reports.dimension_markers(fact, one["product_key"], one["customer_key"], one["invoice_key"], one["date_key"])
    assert dict(map(tuple, reports.orphan_rows(markers).collect())) == {"product": 2, "customer": 1, "invoice": 0, "date": 1}
    assert reports.foreign_key_audit(markers).first()[0] == 3


def test_repeated_sales_keys(spark):
    fact = spark.createDataFrame([("a",), ("a",), ("b",)], "sales_key string")
    assert tuple(reports.key_uniqueness(fact).first()) == (3, 2)
