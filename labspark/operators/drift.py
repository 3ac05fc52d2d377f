"""Periods in which the results of a test drift away from their usual level.

A test's results are numbered in the order of time and cut into blocks of
equal length, each with the few results before it that its first moving means
need.  Blocks are worked through side by side, however many results one test
has; only the periods that touch the edge of a block are then put together.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labspark.operators.intervals import SENTINEL

UNITS = 10_000  # values have four decimal places; sums of whole units are exact


def numbered(reported: DataFrame) -> DataFrame:
    """The results with their ``place`` (from 0) among those of their test.

    A result's place is its rank within its hour, after all results of earlier hours.
    """
    hour = F.date_diff(F.to_date("reported_at"), F.lit("1970-01-01")) * 24 + F.hour("reported_at")
    reported = reported.withColumn("hour", hour)
    earlier = Window.partitionBy("test_key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = reported.groupBy("test_key", "hour").agg(F.count("*").alias("n"))
    before = hours.select("test_key", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("test_key", "hour").orderBy("reported_at", "result_id", "units"))
    return reported.join(before, ["test_key", "hour"]).select(
        "test_key", "result_id", "reported_at", "units", (F.col("before") + rank - 1).alias("place")
    )


def result_drift_alarms(
    test_results: DataFrame, window: int = 50, max_drift: Decimal | str = "0.1", block: int = 100_000
) -> DataFrame:
    """The longest runs of results whose moving mean lies ``max_drift`` or more off the test's usual mean.

    The moving mean covers a result and the ``window - 1`` before it; the
    usual mean is that of all results of the test.  Results without a value or
    a time, and the sentinel value, are left out.  Both means are compared as
    exact fractions, so a moving mean right at the limit raises no alarm.
    ``block`` is how many results of a test one task takes at a time.
    """
    block = max(block, window)
    parts, whole = Decimal(max_drift).as_integer_ratio()
    reported = test_results.where(F.col("reported_at").isNotNull() & (F.col("value") != F.lit(SENTINEL))).select(
        "test_key", "result_id", "reported_at", (F.col("value") * UNITS).cast("long").alias("units")
    )
    total = F.sum(F.col("units").cast("decimal(18,0)"))
    usual = reported.groupBy("test_key").agg(F.count("*").alias("n_all"), total.alias("total"))

    own = F.floor(F.col("place") / block)
    lent = F.col("place") % block > block - window  # the next block's first means need these
    blocks = F.explode(F.when(lent, F.array(own, own + 1)).otherwise(F.array(own)))
    order = Window.partitionBy("test_key", "block").orderBy("place")
    moving = (
        numbered(reported)
        .withColumn("block", blocks)
        .withColumn("moving", F.sum("units").over(order.rowsBetween(1 - window, 0)))
        .where((own == F.col("block")) & (F.col("place") >= window - 1))
        .join(F.broadcast(usual), "test_key")  # one row for each test
    )
    # moving / window > total / n_all + max_drift * |total / n_all|, multiplied out.
    scaled = F.col("moving").cast("decimal(19,0)") * (F.col("n_all") * whole).cast("decimal(18,0)")
    level, margin = F.col("total") * F.lit(Decimal(window * whole)), F.abs("total") * F.lit(Decimal(window * parts))
    direction = F.when(scaled > level + margin, "high").when(scaled < level - margin, "low")
    ends = F.struct("place", "result_id", "reported_at")
    same = F.col("direction").eqNullSafe(F.lag("direction").over(order))
    runs = (
        moving.withColumn("direction", direction)
        .withColumn("run", F.sum(F.when(same, 0).otherwise(1)).over(order))
        .where(F.col("direction").isNotNull())
        .groupBy("test_key", "block", "run", "direction")
        .agg(
            F.min(ends).alias("first"),
            F.max(ends).alias("last"),
            F.min("moving").alias("least"),
            F.max("moving").alias("most"),
            F.first(F.col("total").cast("double") / F.col("n_all") / UNITS).alias("usual"),
        )
    )
    # Only runs at the edge of a block can go on in the next one: at most two for each block of a test.
    edge = (F.col("first.place") % block == 0) | ((F.col("last.place") + 1) % block == 0)
    near = Window.partitionBy("test_key", "part").orderBy("first.place")
    follows = (F.lag("last.place").over(near) == F.col("first.place") - 1) & (F.lag("direction").over(near) == F.col("direction"))
    peak = F.when(F.col("direction") == "high", F.max("most")).otherwise(F.min("least"))
    return (
        runs.withColumn("part", F.when(edge, -1).otherwise(F.col("block")))
        .withColumn("period", F.sum(F.when(follows, 0).otherwise(1)).over(near))
        .groupBy("test_key", "part", "period", "direction")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.first("usual").alias("usual"), peak.alias("peak"))
        .select(
            F.col("first.result_id").alias("first_result_id"),
            "test_key",
            "direction",
            F.col("last.result_id").alias("last_result_id"),
            F.col("first.reported_at").alias("started_at"),
            F.col("last.reported_at").alias("ended_at"),
            (F.col("last.place") - F.col("first.place") + 1).alias("n_results"),
            "usual",
            (F.col("peak") / window / UNITS).alias("peak_mean"),
        )
    )


# Reference SQL (DuckDB, tables registered as views under their names).
RESULT_DRIFT_ALARMS_SQL = """WITH r AS (SELECT *, CAST(value * 10000 AS HUGEINT) AS u FROM test_results
  WHERE value <> 99999 AND reported_at IS NOT NULL),
m AS (SELECT *, row_number() OVER o AS place, sum(u) OVER (o ROWS 49 PRECEDING) AS w,
    sum(u) OVER (PARTITION BY test_key) AS s, count(*) OVER (PARTITION BY test_key) AS n
  FROM r WINDOW o AS (PARTITION BY test_key ORDER BY reported_at, result_id)),
d AS (SELECT *, CASE WHEN 10 * w * n > 500 * s + 50 * abs(s) THEN 'high' WHEN 10 * w * n < 500 * s - 50 * abs(s) THEN 'low' END AS direction
  FROM m WHERE place >= 50),
g AS (SELECT *, place - row_number() OVER (PARTITION BY test_key, direction ORDER BY place) AS run FROM d WHERE direction IS NOT NULL)
SELECT arg_min(result_id, place) AS first_result_id, test_key, direction, arg_max(result_id, place) AS last_result_id,
  min(reported_at) AS started_at, max(reported_at) AS ended_at, count(*) AS n_results, any_value(s / n) / 10000 AS usual,
  CASE direction WHEN 'high' THEN max(w) ELSE min(w) END / 50 / 10000 AS peak_mean
FROM g GROUP BY test_key, direction, run"""
