"""Order-based operators that must not funnel a table into one partition.

Both dense surrogate keys and exact quantiles need the global position of
a row in a sort order. A window without ``partitionBy`` would move the
whole table to one task, so the table is range-partitioned instead, the
in-partition position is taken in the same stage, the result is written
once to shared storage (range bounds come from sampling and must not
change between evaluations) and each partition then gets the count of all
rows in earlier partitions as its offset. Only the per-partition totals,
one row per partition, are ever combined in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleswright.session import new_work_dir

_PART = "_range_part"
_POS = "_range_pos"


def _ranged(df: DataFrame, order: list[Column], purpose: str) -> DataFrame:
    """Range-partition, sort within partitions, tag partition and position, write."""
    spark = df.sparkSession
    # No explicit count: spark.sql.shuffle.partitions sets it and adaptive
    # execution may merge small neighbouring ranges, which keeps the order.
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    path = new_work_dir(spark, purpose)
    tagged.write.parquet(path)
    return spark.read.parquet(path)


def _partition_offsets(ranged: DataFrame, weight: Column) -> DataFrame:
    """Per range partition: total weight of all earlier partitions."""
    totals = ranged.groupBy(_PART).agg(
        F.sum(weight).alias("_total"), F.min(_POS).alias("_first_pos")
    )
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn(
        "_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).cast("long")
    )


def dense_keys(df: DataFrame, order_col: str, key_name: str) -> DataFrame:
    """Number rows from 1 by ascending ``order_col`` without gaps.

    ``order_col`` must be unique in ``df`` (a dimension's business key).
    Strings order by Unicode code point, which is the byte order of UTF-8.
    """
    ranged = _ranged(df, [F.col(order_col).asc_nulls_last()], f"keys-{key_name}")
    offsets = _partition_offsets(ranged, F.lit(1)).select(_PART, "_offset", "_first_pos")
    keyed = ranged.join(F.broadcast(offsets), _PART).withColumn(
        key_name, (F.col("_offset") + F.col(_POS) - F.col("_first_pos") + 1).cast("long")
    )
    return keyed.drop(_PART, _POS, "_offset", "_first_pos")


def quantile_neighbours(values: DataFrame, measure_col: str, value_col: str, q_percent: int, times: str | None = None) -> DataFrame:
    """Per measure, the two sorted values around position q·(n−1), exactly.

    ``values`` has a measure name and a value per row (NULL values are
    ignored), which counts as often as its column ``times`` says, or once. For each measure with n values, the position q·(n−1) with
    ``q = q_percent / 100`` is split with integer arithmetic into a floor
    position, the next position and the hundredths between them. Returns
    measure, n, low, high and hundredths; the interpolated quantile is
    low + (high − low) · hundredths / 100.

    All measures share one range-partitioned table of distinct values with
    counts, so every measure costs the same single pass.
    """
    counts = (
        values.where(F.col(value_col).isNotNull())
        .groupBy(measure_col, value_col)
        .agg(F.sum(F.col(times) if times else F.lit(1)).cast("long").alias("_n"))
    )
    ranged = _ranged(counts, [F.col(measure_col).asc(), F.col(value_col).asc()], f"quantiles-{value_col}")
    per_part = ranged.groupBy(measure_col, _PART).agg(F.sum("_n").alias("_total"))
    earlier = (
        Window.partitionBy(measure_col).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    )
    per_part = per_part.withColumn(
        "_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).cast("long")
    ).withColumn("_n_all", F.sum("_total").over(Window.partitionBy(measure_col)))
    scaled = F.lit(q_percent) * (F.col("_n_all") - 1)
    per_part = (
        per_part.withColumn("_low_pos", F.floor(scaled / 100).cast("long"))
        .withColumn("_hundredths", (scaled % 100).cast("long"))
        .withColumn(
            "_high_pos",
            F.col("_low_pos") + F.when(F.col("_hundredths") > 0, 1).otherwise(0),
        )
    )
    in_part = lambda pos: (F.col(pos) >= F.col("_offset")) & (F.col(pos) < F.col("_offset") + F.col("_total"))
    wanted = per_part.where(in_part("_low_pos") | in_part("_high_pos"))
    inside = ranged.join(
        F.broadcast(wanted.select(measure_col, _PART, "_offset", "_low_pos", "_high_pos", "_hundredths", "_n_all")),
        [measure_col, _PART],
    )
    running = (
        Window.partitionBy(measure_col, _PART)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    located = inside.withColumn("_upto", F.col("_offset") + F.sum("_n").over(running)).withColumn(
        "_from", F.col("_upto") - F.col("_n")
    )
    holds = lambda pos: (F.col(pos) >= F.col("_from")) & (F.col(pos) < F.col("_upto"))
    return located.groupBy(measure_col).agg(
        F.first("_n_all").alias("n"),
        F.max(F.when(holds("_low_pos"), F.col(value_col))).alias("low"),
        F.max(F.when(holds("_high_pos"), F.col(value_col))).alias("high"),
        F.first("_hundredths").alias("hundredths"),
    )
