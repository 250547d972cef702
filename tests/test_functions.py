"""Cleaning and parsing rules, one case per accepted or rejected form."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saleswright.functions import parse, text


def _apply(spark, fn, values, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r["out"] for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


QUANTITIES = [
    ("6.0", 6), ("2.5", 3), ("-2.5", -3), ("0.4", 0), ("1e2", 100), (" 3 ", 3), ("+4", 4),
    ("1,000", None), ("12 pcs", None), ("-", None), ("99999999999", None), ("abc", None),
    ("", None), (None, None), ("2147483647", 2147483647), ("2147483648", None),
    ("-2147483648", -2147483648), ("12d", None), ("NaN", None), ("1e400", None),
]


def test_parse_quantity(spark):
    got = _apply(spark, parse.parse_quantity, [v for v, _ in QUANTITIES])
    assert got == [e for _, e in QUANTITIES]


TIMESTAMPS = [
    ("2011-01-02 09:00:00", "2011-01-02 09:00:00"),
    ("2011-7-23 12:08:00", "2011-07-23 12:08:00"),
    ("2011-7-3 2:8:5", "2011-07-03 02:08:05"),
    (" 2011-01-02 09:00:00 ", "2011-01-02 09:00:00"),
    ("2011-12-12T09:10:00", None),
    ("2011-03-27 12:59:00.250", None),
    ("2011-11-15 09:08", None),
    ("3/28/2011 14:13", None),
    ("27.12.2010 13:13:00", None),
    ("2011-02-30 10:00:00", None),
    ("2011-02-28 24:00:00", None),
    ("2011-02-28 23:59:60", None),
    ("11-02-28 10:00:00", "0011-02-28 10:00:00"),
    ("02011-02-28 10:00:00", None),
    ("not a date", None),
    ("", None),
    (None, None),
]


def test_parse_invoice_ts(spark):
    got = _apply(spark, parse.parse_invoice_ts, [v for v, _ in TIMESTAMPS])
    assert [g.isoformat(" ") if g else None for g in got] == [e for _, e in TIMESTAMPS]


def test_parse_invoice_ts_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 2011-03-13 02:30 does not exist in New York; a zone-free time keeps it.
        got = _apply(spark, parse.parse_invoice_ts, ["2011-03-13 02:30:00"])
        assert got[0].strftime("%Y-%m-%d %H:%M:%S") == "2011-03-13 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


PRICES = [
    ("2.50", Decimal("2.5000")), ("2.5", Decimal("2.5000")), ("0.123456", Decimal("0.1235")),
    ("0.00005", Decimal("0.0001")), ("-0.00005", Decimal("-0.0001")), ("10", Decimal("10.0000")),
    ("0", Decimal("0.0000")), ("-1.00", Decimal("-1.0000")), ("1e2", Decimal("100.0000")),
    ("1,234.50", None), ("£2.10", None), ("free", None), ("n/a", None), ("", None), (None, None),
    ("1" * 15, None),
]


def test_parse_unit_price(spark):
    got = _apply(spark, parse.parse_unit_price, [v for v, _ in PRICES])
    assert got == [e for _, e in PRICES]


CUSTOMERS = [
    ("24680.0", 24680), ("2.468e4", 24680), ("24680", 24680), ("0", 0), ("2.5", 2), ("3.5", 4),
    ("abc", None), ("N/A", None), ("12d", None), ("", None), (None, None), ("Infinity", None),
]


def test_parse_customer_id(spark):
    got = _apply(spark, parse.parse_customer_id, [v for v, _ in CUSTOMERS])
    assert got == [e for _, e in CUSTOMERS]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("  red mug  ", "RED MUG"),
        (" red　", "RED"),
        ("\tred\t", "\tRED\t"),
        ("straße", "STRAẞE"),
        ("ﬀ café", "ﬀ CAFÉ"),
        ("ᾳ", "ᾼ"),
        ("ŉ x", "ŉ X"),
        ("red  mug", "RED  MUG"),
        ("", ""),
    ],
)
def test_clean_code_trims_space_separators_and_upper_cases_per_character(spark, raw, expected):
    assert _apply(spark, text.clean_code, [raw]) == [expected]


def test_description_and_country_defaults(spark):
    assert _apply(spark, text.clean_description, ["   ", "　", None, " lamp "]) == [None, None, None, "LAMP"]
    assert _apply(spark, text.clean_country, ["  ", None, " France ", "Unspecified", "france"]) == [
        "Unknown", "Unknown", "France", "Unspecified", "france"
    ]


def test_upper_single_matches_python_where_python_keeps_length(spark):
    sample = "abcxyzàéîõüçñÿāăąćĉċčďđēĕėęěĝğġģĥħĩīĭįıĳĵķĺļľŀłńņňŋōŏőœŕŗřśŝşšţťŧũūŭůűųŵŷźżžαβγδεζηθικλμνξοπρστυφχψωабвгдеёжзийклмнопрстуфхцчшщъыьэюя"
    expected = "".join(c.upper() if len(c.upper()) == 1 else c for c in sample)
    assert _apply(spark, text.upper_single, [sample]) == [expected]
