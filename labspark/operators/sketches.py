"""One-pass statistics with bounded error: distinct counts, quantiles, frequent codes.

All of them are partial aggregates: each task folds its rows into a small
sketch (HyperLogLog++ registers, a quantile summary, or a per-code counter)
and only sketches cross the shuffle, so a key holding a third of the rows is
merged from many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative standard deviation of the HyperLogLog++ distinct counts.  The
# promised bound is 5% on every row, i.e. five standard deviations at 1%.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000
SENTINEL_VALUE = 99999


def approx_distinct_services_per_client(lines: DataFrame) -> DataFrame:
    """Per line client: exact line count and approximate distinct services."""
    return lines.groupBy("client_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("order_service", rsd=DISTINCT_RSD).cast(T.LongType()).alias("approx_services"),
    )


def approx_result_percentiles(test_results: DataFrame) -> DataFrame:
    """Per test with numeric values: approximate median, 90th and 99th percentile."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        test_results.where(F.col("value").isNotNull())
        .groupBy("test_key")
        .agg(F.count("value").alias("n_values"), q.alias("_q"))
        .select(
            "test_key",
            "n_values",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def frequent_services(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Service codes that make up at least ``min_share`` of all non-NULL order lines.

    Counting per code is a partial aggregate over a small key space (the
    service codes), so every task emits one counter per code it saw; the
    counts are exact, which is within any error bound.  Their sum, over one
    row for each code, is the total, so the lines are read once.
    """
    counts = (
        lines.where(F.col("order_service").isNotNull())
        .groupBy("order_service")
        .agg(F.count(F.lit(1)).alias("est_lines"))
        .withColumn("_total", F.sum("est_lines").over(Window.partitionBy()))
    )
    return counts.where(F.col("est_lines") >= F.lit(min_share) * F.col("_total")).drop("_total")


def estimated_reference_intervals(test_results: DataFrame, min_values: int = 120) -> DataFrame:
    """Per test and sex: the 2.5th and 97.5th percentiles of adult values (18 to 65)."""
    used = test_results.where(
        F.col("value").isNotNull()
        & (F.col("value") != F.lit(SENTINEL_VALUE).cast(T.DecimalType(10, 4)))
        & F.col("age").between(18, 65)
        & F.col("sex").isin("mail", "femail")
    )
    q = F.percentile_approx("value", [0.025, 0.975], QUANTILE_ACCURACY)
    return (
        used.groupBy("test_key", "sex")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .where(F.col("n_values") >= min_values)
        .select("test_key", "sex", "n_values", F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("upper"))
    )


# --- reference SQL (DuckDB, tables registered as views under their names) ----

FREQUENT_SERVICES_SQL = """WITH coded AS (SELECT order_service FROM order_lines WHERE order_service IS NOT NULL)
SELECT order_service, count(*) AS est_lines FROM coded GROUP BY order_service
HAVING count(*) >= 0.01 * (SELECT count(*) FROM coded)"""
