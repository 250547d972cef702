"""Typing, validation, routing and deduplication of feed lines.

Every line is typed and gets its rejection reason; valid lines get a
first-copy marker from a grouped minimum matched back on the ordinal.
Invalid, duplicate and clean lines are then filters of the routed lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_DOWN, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleswright.functions.keys import copy_key, line_amount, transaction_type
from saleswright.functions.parse import (
    parse_customer_id,
    parse_invoice_ts,
    parse_quantity,
    parse_unit_price,
)
from saleswright.functions.text import (
    clean_country,
    has_special,
    standardize_columns,
    trim_spaces,
    upper_common,
    upper_special,
)
from saleswright.operators.ordering import quantile_neighbours
from saleswright.schemas import MONEY, TYPED_COLUMNS

# Validation rules in the order their names appear in a rejection reason.
RULES = [
    ("missing_invoice", lambda: F.col("invoice_no").isNull() | (F.col("invoice_no") == "")),
    ("missing_stock_code", lambda: F.col("stock_code").isNull() | (F.col("stock_code") == "")),
    ("invalid_quantity", lambda: F.col("quantity").isNull()),
    ("zero_quantity", lambda: F.col("quantity") == 0),
    ("invalid_invoice_date", lambda: F.col("invoice_ts").isNull()),
    ("invalid_unit_price", lambda: F.col("unit_price").isNull()),
    ("negative_unit_price", lambda: F.col("unit_price") < 0),
]

LAYER_INVALID = "invalid"
LAYER_DUPLICATE = "duplicate"
LAYER_VALID = "valid"


def standardize_text(raw: DataFrame) -> DataFrame:
    """source_row_number and the four cleaned text columns."""
    cols = standardize_columns()
    return raw.select(
        "source_row_number",
        cols["invoice_no"].alias("invoice_no"),
        cols["stock_code"].alias("stock_code"),
        cols["description"].alias("description"),
        cols["country"].alias("country"),
    )


def safe_cast(raw: DataFrame) -> DataFrame:
    """source_row_number and the four parsed values; bad text gives NULL."""
    return raw.select(
        "source_row_number",
        parse_quantity(F.col("Quantity")).alias("quantity"),
        parse_invoice_ts(F.col("InvoiceDate")).alias("invoice_ts"),
        parse_unit_price(F.col("UnitPrice")).alias("unit_price"),
        parse_customer_id(F.col("CustomerID")).alias("customer_id"),
    )


def typed_sales(raw: DataFrame, *also: str) -> DataFrame:
    """Every feed line with cleaned text, parsed values, type and amount.

    Columns named in ``also`` are carried along.

    Two projections: the first trims, parses and flags the rare values
    holding a character with a multi-character upper case, and stays in
    generated code; the second upper-cases the three code columns, taking
    the slower exact path only for flagged values. Each raw column is
    parsed once. No row is dropped.
    """
    codes = {"invoice_no": "InvoiceNo", "stock_code": "StockCode", "description": "Description"}
    prepared = raw.select(
        F.col("source_row_number").cast("long").alias("source_row_number"),
        *[trim_spaces(F.col(src)).alias(f"_trim_{name}") for name, src in codes.items()],
        parse_quantity(F.col("Quantity")).alias("quantity"),
        parse_invoice_ts(F.col("InvoiceDate")).alias("invoice_ts"),
        parse_unit_price(F.col("UnitPrice")).alias("unit_price"),
        parse_customer_id(F.col("CustomerID")).alias("customer_id"),
        clean_country(F.col("Country")).alias("country"),
        *also,
    )
    prepared = prepared.withColumns(
        {f"_special_{name}": has_special(F.col(f"_trim_{name}")) for name in codes}
    )

    def upper(name):
        trimmed = F.col(f"_trim_{name}")
        return F.when(F.col(f"_special_{name}"), upper_special(trimmed)).otherwise(upper_common(trimmed))

    parsed = prepared.select(
        "source_row_number",
        upper("invoice_no").alias("invoice_no"),
        upper("stock_code").alias("stock_code"),
        F.nullif(upper("description"), F.lit("")).alias("description"),
        "quantity",
        "invoice_ts",
        "unit_price",
        "customer_id",
        "country",
        *also,
    )
    return parsed.select(
        *[c for c in parsed.columns if c not in also],
        transaction_type(F.col("invoice_no"), F.col("quantity")).alias("transaction_type"),
        line_amount(F.col("quantity"), F.col("unit_price")).alias("line_amount"),
        *also,
    )


def rejection_reason():
    """Names of all broken rules joined by ';', or '' when none is broken."""
    return F.concat_ws(";", *[F.when(test(), F.lit(name)) for name, test in RULES])


def with_rejection_reason(typed: DataFrame) -> DataFrame:
    return typed.withColumn("rejection_reason", rejection_reason())


#: So many neighbouring lines share one row that marks the first copies among them: the bits of a long.
_BLOCK_BITS = 6


def _block() -> Column:
    return F.shiftright("source_row_number", _BLOCK_BITS)


def _place() -> Column:
    return F.col("source_row_number").bitwiseAND(2**_BLOCK_BITS - 1).cast("int")


def first_copies(reasoned: DataFrame) -> DataFrame:
    """Per block of 64 ordinals, a bit for each that is the first copy of a group of valid lines.

    The minimum per group comes from a grouped aggregation, which combines
    map-side, so a group holding a large share of the feed does not land
    whole on one task (a window partitioned by the eight key columns
    would). Only the key columns are read, and only 128 bits that stand for
    them are shuffled.
    """
    firsts = (
        reasoned.where(F.col("rejection_reason") == "")
        .select("source_row_number", copy_key().alias("copy_key"))
        .groupBy("copy_key.x", "copy_key.y")
        .agg(F.min("source_row_number").alias("source_row_number"))
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _place())
    return firsts.groupBy(_block().alias("_block")).agg(F.bit_or(bit).alias("_firsts"))


#: So many sheets of 64 blocks, of half a kilobyte each, are sent to every executor at most.
MOST_SHEETS = 100_000


def _sheet() -> Column:
    return F.shiftright("source_row_number", 2 * _BLOCK_BITS)


def _sheets(firsts: DataFrame) -> DataFrame:
    """The marks of 64 neighbouring blocks in one row."""
    sheet, number = F.shiftright("_block", _BLOCK_BITS), F.col("_block").bitwiseAND(2**_BLOCK_BITS - 1).cast("int")
    marks = firsts.groupBy(sheet.alias("_sheet")).agg(F.map_from_entries(F.collect_list(F.struct(number, "_firsts"))).alias("_marks"))
    in_order = F.transform(F.sequence(F.lit(0), F.lit(2**_BLOCK_BITS - 1)), lambda i: F.coalesce(F.try_element_at("_marks", i), F.lit(0).cast("long")))
    return marks.select("_sheet", in_order.alias("_marks"))


def mark_layers(reasoned: DataFrame, firsts: DataFrame) -> DataFrame:
    """Add ``layer`` by matching the first copies back on source_row_number.

    One bit for each line is enough, so the marks of some hundred million lines
    are sent to every executor and the lines stay where they are. Where the
    ordinals need more room, the lines are shuffled. source_row_number is
    unique, so that join spreads evenly whatever the duplicate groups look
    like, and neighbouring lines move together: they are alike, and compress
    well. Invalid lines never take part, so they cannot hide a valid line.
    """
    if reasoned.select(_sheet()).distinct().count() <= MOST_SHEETS:
        marked = reasoned.withColumn("_sheet", _sheet()).join(F.broadcast(_sheets(firsts)), "_sheet", "left")
        marks = F.get("_marks", _block().bitwiseAND(2**_BLOCK_BITS - 1).cast("int"))
    else:
        marked = reasoned.withColumn("_block", _block()).join(firsts, "_block", "left")
        marks = F.col("_firsts")
    layer_col = (
        F.when(F.col("rejection_reason") != "", F.lit(LAYER_INVALID))
        .when(F.getbit(marks, _place()) == 1, F.lit(LAYER_VALID))
        .otherwise(F.lit(LAYER_DUPLICATE))
    )
    return marked.select(*reasoned.columns, layer_col.alias("layer"))


def route(typed: DataFrame) -> DataFrame:
    """Typed lines with ``rejection_reason`` and ``layer`` (invalid, duplicate, valid)."""
    reasoned = with_rejection_reason(typed)
    return mark_layers(reasoned, first_copies(reasoned))


def layer(routed: DataFrame, name: str) -> DataFrame:
    return routed.where(F.col("layer") == name)


def quarantine_invalid(routed: DataFrame) -> DataFrame:
    return layer(routed, LAYER_INVALID).select(*TYPED_COLUMNS, "rejection_reason")


def quarantine_duplicates(routed: DataFrame) -> DataFrame:
    return layer(routed, LAYER_DUPLICATE).select(*TYPED_COLUMNS)


def dedup_keep_first(routed: DataFrame) -> DataFrame:
    return layer(routed, LAYER_VALID).select(*TYPED_COLUMNS)


def layer_counts(raw: DataFrame, routed: DataFrame) -> DataFrame:
    """Row counts of the raw, clean, rejected and duplicate layers."""
    counts = routed.agg(
        F.count_if(F.col("layer") == LAYER_VALID).alias("clean_rows"),
        F.count_if(F.col("layer") == LAYER_INVALID).alias("rejected_rows"),
        F.count_if(F.col("layer") == LAYER_DUPLICATE).alias("duplicate_rows"),
    )
    raw_count = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    return raw_count.crossJoin(counts).select(
        *[F.col(c).cast("long").alias(c) for c in ["raw_rows", "clean_rows", "rejected_rows", "duplicate_rows"]]
    )


# ---------------------------------------------------------------- outliers

# Outliers lie strictly above this percentile of their column.
OUTLIER_PERCENTILE = 99


@dataclass(frozen=True)
class OutlierThresholds:
    """Exact interpolated 0.99 quantiles of |quantity| and unit_price.

    ``quantity_floor``/``price_floor`` are the sorted values at position
    floor(0.99·(n−1)); a value is an outlier exactly when it is strictly
    greater than that value, since no value lies strictly between it and
    the next one.
    """

    quantity_threshold: float | None
    price_threshold: object | None
    quantity_floor: int | None
    price_floor: object | None


def outlier_values(deduped: DataFrame, *keep: str) -> DataFrame:
    """The values whose quantiles decide the flags: ``measure`` (quantity or price) and ``v``, beside the columns to ``keep``."""
    return deduped.select(
        *keep,
        F.inline(
            F.array(
                F.struct(
                    F.lit("quantity").alias("measure"),
                    F.abs(F.col("quantity").cast("long")).cast("decimal(38,4)").alias("v"),
                ),
                F.struct(F.lit("price").alias("measure"), F.col("unit_price").cast("decimal(38,4)").alias("v")),
            )
        )
    )


def outlier_thresholds(deduped: DataFrame) -> OutlierThresholds:
    """Compute both thresholds exactly in one pass over the two columns."""
    return thresholds_of(outlier_values(deduped))


def thresholds_of(values: DataFrame, times: str | None = None) -> OutlierThresholds:
    """The thresholds of :func:`outlier_values`, where each row stands for as many lines as its column ``times`` says.

    Only two result rows (one per measure) reach the driver.
    """
    stats = {r["measure"]: r for r in quantile_neighbours(values, "measure", "v", OUTLIER_PERCENTILE, times).collect()}
    if "quantity" not in stats or "price" not in stats:
        return OutlierThresholds(None, None, None, None)
    q, p = stats["quantity"], stats["price"]
    quantity_threshold = float(q["low"]) + (float(q["high"]) - float(q["low"])) * (q["hundredths"] / 100.0)
    price_exact = p["low"] + (p["high"] - p["low"]) * Decimal(p["hundredths"]) / Decimal(100)
    # Prices keep four places, cut toward zero.
    price_threshold = price_exact.quantize(Decimal("0.0001"), rounding=ROUND_DOWN)
    return OutlierThresholds(
        quantity_threshold=quantity_threshold,
        price_threshold=price_threshold,
        quantity_floor=int(q["low"]),
        price_floor=p["low"],
    )


def flag_outliers(deduped: DataFrame, thresholds: OutlierThresholds) -> DataFrame:
    """Add quantity_outlier and price_outlier; flags are never NULL."""
    if thresholds.quantity_floor is None:
        q_flag = F.lit(False)
        p_flag = F.lit(False)
    else:
        q_flag = F.abs(F.col("quantity").cast("long")) > F.lit(thresholds.quantity_floor)
        p_flag = F.col("unit_price") > F.lit(thresholds.price_floor).cast(MONEY)
    return deduped.withColumn("quantity_outlier", F.coalesce(q_flag, F.lit(False))).withColumn(
        "price_outlier", F.coalesce(p_flag, F.lit(False))
    )


def thresholds_frame(spark, thresholds: OutlierThresholds) -> DataFrame:
    """The thresholds as a one-row DataFrame (quantity double, price decimal(18,4))."""
    return spark.createDataFrame(
        [(thresholds.quantity_threshold, thresholds.price_threshold)],
        "quantity_threshold double, price_threshold decimal(18,4)",
    )
