"""Reference intervals by iterative outlier trimming.

For each test, each pass computes the mean ``m`` and population standard
deviation ``s`` of the values still kept and drops every value with
``|v - m| > 3s``; passes repeat until one drops nothing.

The kept set after ``k`` passes is exactly the values that satisfy all ``k``
conditions ``|v - m_j| <= 3 s_j``, so the whole state of a test is its short
list of ``(m_j, s_j)`` pairs.  Each pass is one aggregate over the values,
joined to that per-test state (one small row per test), and tests that have
converged drop out of later passes.  No test's values are ever gathered in
one task, however many it has, and the lineage stays one pass deep: each
pass's state is written as a small table in the shared folder and read
back.  The narrow ``(test_key, value)`` input is persisted for the passes; a
lost block is recomputed from the scan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labspark.session import shared_dir

MIN_VALUES = 20
Z_95 = 1.96
SENTINEL = Decimal("99999.0000")
CUTOFF_SD = 3.0

_COND = T.StructType([T.StructField("m", T.DoubleType()), T.StructField("s", T.DoubleType())])


def _stats() -> list[F.Column]:
    """Count, mean and spread; equal values have exactly their value as the mean and no spread."""
    equal = F.min("v") == F.max("v")
    return [
        F.count(F.lit(1)).alias("n"),
        F.when(equal, F.min("v")).otherwise(F.avg("v")).alias("m"),
        F.when(equal, F.lit(0.0)).otherwise(F.stddev_pop("v")).alias("s"),
    ]


def _stored(state: DataFrame, work: str, step: int) -> DataFrame:
    path = f"{work}/pass={step}"
    state.write.mode("errorifexists").parquet(path)
    return state.sparkSession.read.parquet(path)


def trimmed_reference_intervals(
    test_results: DataFrame, min_values: int = MIN_VALUES, work: str | None = None
) -> DataFrame:
    """Per test with at least ``min_values`` values: the trimmed mean, sd and mean +/- 1.96 sd.

    ``work`` is a folder for the per-pass state; by default a fresh folder
    below the session's shared checkpoint folder.
    """
    if work is None:
        work = shared_dir(test_results.sparkSession, "trimmed-intervals")
    values = (
        test_results.where(F.col("value").isNotNull())
        .select("test_key", F.col("value").cast(T.DoubleType()).alias("v"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    state = (
        values.groupBy("test_key")
        .agg(*_stats())
        .where(F.col("n") >= min_values)
        .select(
            "test_key",
            F.col("n").alias("n_start"),
            F.array().cast(T.ArrayType(_COND)).alias("conds"),
            "n",
            "m",
            "s",
            F.lit(0).alias("passes"),
            F.lit(False).alias("done"),
        )
    )
    step = 0
    state = _stored(state, work, step)
    while not state.where(~F.col("done")).isEmpty():
        active = state.where(~F.col("done")).select(
            "test_key", F.array_append("conds", F.struct(F.col("m").alias("m"), F.col("s").alias("s"))).alias("next_conds")
        )
        kept = values.join(F.broadcast(active), "test_key", "inner").where(
            F.forall("next_conds", lambda c: F.abs(F.col("v") - c["m"]) <= F.lit(CUTOFF_SD) * c["s"])
        )
        nxt = kept.groupBy("test_key").agg(*_stats()).toDF("test_key", "next_n", "next_m", "next_s")
        joined = state.join(F.broadcast(nxt), "test_key", "left").withColumn(
            "next_conds", F.array_append("conds", F.struct(F.col("m").alias("m"), F.col("s").alias("s")))
        )
        moving = ~F.col("done") & (F.coalesce(F.col("next_n"), F.lit(0)) != F.col("n"))
        state = joined.select(
            "test_key",
            "n_start",
            F.when(moving, F.col("next_conds")).otherwise(F.col("conds")).alias("conds"),
            F.when(moving, F.col("next_n")).otherwise(F.col("n")).alias("n"),
            F.when(moving, F.col("next_m")).otherwise(F.col("m")).alias("m"),
            F.when(moving, F.col("next_s")).otherwise(F.col("s")).alias("s"),
            F.when(moving, F.col("passes") + 1).otherwise(F.col("passes")).alias("passes"),
            (F.col("done") | ~moving).alias("done"),
        )
        step += 1
        state = _stored(state, work, step)
    values.unpersist()
    return state.select(
        "test_key",
        "n_start",
        F.col("n").alias("n_kept"),
        F.col("passes").cast(T.IntegerType()).alias("passes"),
        F.col("m").alias("mean"),
        F.col("s").alias("sd"),
        (F.col("m") - F.lit(Z_95) * F.col("s")).alias("lower"),
        (F.col("m") + F.lit(Z_95) * F.col("s")).alias("upper"),
    )


def provisional_ranges(
    lab_tests: DataFrame, ref_ranges: DataFrame, test_results: DataFrame, least_values: int = 40
) -> DataFrame:
    """The middle 95% of the reported values of every test that has no normal range at all.

    One row (``test_keycode``, ``value_from``, ``value_to``) for each such test
    with at least ``least_values`` values.  Both bounds are exact: the values of
    a test are counted per distinct value, and the bound is the first at which
    the running count reaches its share.
    """
    without = lab_tests.join(ref_ranges.select(F.col("test_keycode").alias("test_key")), "test_key", "left_anti")
    values = test_results.where(F.col("value").isNotNull() & (F.col("value") != F.lit(SENTINEL)))
    counts = values.join(without.select("test_key"), "test_key", "left_semi").groupBy("test_key", "value").agg(F.count("*").alias("n"))
    test = Window.partitionBy("test_key")
    running = counts.withColumn("upto", F.sum("n").over(test.orderBy("value"))).withColumn("total", F.sum("n").over(test))
    return (
        running.where(F.col("total") >= least_values)
        .groupBy(F.col("test_key").alias("test_keycode"))
        .agg(
            F.min(F.when(40 * F.col("upto") >= F.col("total"), F.col("value"))).alias("value_from"),
            F.min(F.when(40 * F.col("upto") >= 39 * F.col("total"), F.col("value"))).alias("value_to"),
        )
    )


# Reference SQL (DuckDB, tables registered as views under their names).
PROVISIONAL_RANGES_SQL = """WITH v AS (SELECT test_key, value FROM test_results
  WHERE value IS NOT NULL AND value <> 99999 AND test_key IN (SELECT test_key FROM lab_tests)
    AND test_key NOT IN (SELECT test_keycode FROM ref_ranges WHERE test_keycode IS NOT NULL)),
ranges AS (SELECT test_key, quantile_disc(value, 0.025) AS value_from, quantile_disc(value, 0.975) AS value_to
  FROM v GROUP BY 1 HAVING count(*) >= 40)
SELECT (SELECT max(id) FROM ref_ranges) + row_number() OVER (ORDER BY test_key) AS id, test_key AS test_keycode,
  CAST(NULL AS BIGINT) AS age_from, CAST(NULL AS BIGINT) AS age_to, 'joint' AS sex, value_from, value_to,
  CAST(NULL AS VARCHAR) AS text_referens, TIMESTAMP '2027-01-01 00:00:00' AS date_from, CAST(NULL AS DATE) AS date_to
FROM ranges"""
