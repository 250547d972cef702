"""The approximate estimators stay within their stated error bounds."""

from pyspark.sql import functions as F

from saleswright.operators import reports


def test_approx_thresholds_on_skewed_values(spark):
    df = spark.createDataFrame([(7, 1.5)] * 3000 + [(i, float(i)) for i in range(1, 2001)], "quantity int, unit_price double")
    df = df.withColumn("unit_price", F.col("unit_price").cast("decimal(18,4)"))
    row = reports.approx_outlier_thresholds(df).first()
    values = sorted([7] * 3000 + list(range(1, 2001)))
    n = len(values)
    assert abs(values.index(int(row["quantity_threshold"])) - 0.99 * (n - 1)) <= 0.001 * n + values.count(int(row["quantity_threshold"]))
