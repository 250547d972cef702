"""Products that are bought together more often than chance."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleswright.session import new_work_dir
from saleswright.sinks import write_table

_WHOLE = "decimal(19,0)"


def bought_together(valid: DataFrame, minimum_support: float = 0.001) -> DataFrame:
    """Pairs of products in at least ``minimum_support`` of all baskets, with a lift above 1.

    A basket is the set of products sold on one invoice. A pair can't be more
    frequent than either product, so rare products leave before any pair is made.
    What stays is at most the average basket size divided by ``minimum_support``
    products, however many are sold, which also bounds the pairs of the largest basket.
    Baskets are stored whole, so that lines are shuffled by invoice only.
    """
    sales = valid.where("transaction_type = 'SALE'").select("invoice_no", "stock_code")
    baskets = sales.repartition("invoice_no").groupBy("invoice_no").agg(F.collect_set("stock_code").alias("_codes"))
    baskets = write_table(baskets, new_work_dir(valid.sparkSession, "baskets"))
    total = baskets.agg(F.count(F.lit(1)).alias("_all"))
    sold = baskets.select("invoice_no", F.explode("_codes").alias("stock_code"))
    least = F.lit(Decimal(str(minimum_support))) * F.col("_all").cast(_WHOLE)
    products = sold.groupBy("stock_code").agg(F.count(F.lit(1)).alias("_with")).crossJoin(total).where(F.col("_with") >= least)

    kept = sold.join(F.broadcast(products.select("stock_code")), "stock_code", "left_semi")
    kept = kept.groupBy("invoice_no").agg(F.sort_array(F.collect_list("stock_code")).alias("_codes"))
    first = kept.select("_codes", F.posexplode("_codes").alias("_place", "stock_code_a"))
    later = F.slice("_codes", F.col("_place") + 2, F.size("_codes"))
    pairs = first.select("stock_code_a", F.explode(later).alias("stock_code_b"))
    pairs = pairs.groupBy("stock_code_a", "stock_code_b").agg(F.count(F.lit(1)).alias("baskets"))
    pairs = pairs.join(products.select(F.col("stock_code").alias("stock_code_a"), F.col("_with").alias("_a"), "_all"), "stock_code_a")
    pairs = pairs.join(products.select(F.col("stock_code").alias("stock_code_b"), F.col("_with").alias("_b")), "stock_code_b")
    whole = lambda name: F.col(name).cast(_WHOLE)
    return pairs.where((F.col("baskets") >= least) & (whole("baskets") * whole("_all") > whole("_a") * whole("_b"))).select(
        "stock_code_a",
        "stock_code_b",
        "baskets",
        (F.col("baskets") / F.col("_all")).alias("support"),
        (F.col("baskets") / F.col("_a")).alias("confidence_a_to_b"),
        (F.col("baskets") / F.col("_b")).alias("confidence_b_to_a"),
        ((F.col("baskets") / F.col("_a")) * (F.col("_all") / F.col("_b"))).alias("lift"),
    )
