"""Current orders kept as a stored table while their lines arrive.

The orders are stored in blocks of consecutive ids.  Each micro-batch reads
and writes again only the blocks whose orders have new lines, and then commits
their new versions together with the batch's number.  A batch that Spark
replays starts from the versions before it and replaces its own, so every line
is charged once; nothing is overwritten in place, so readers always see the
state after a whole batch.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labspark.operators.pricing import apply_line_totals, order_line_totals
from labspark.schema import SCHEMAS

COMMITS = "block long, batch_id long, committed_ns long, version string"
BLOCK_ORDERS = 1_000_000
BEFORE_ALL = -1


def _block(order_id: str, size: int) -> F.Column:
    return F.floor(F.col(order_id) / size).cast("long")


def _store(orders: DataFrame, out: str, batch_id: int, size: int) -> None:
    """Write whole blocks of orders as a new version and commit it."""
    spark, version = orders.sparkSession, f"v{batch_id}-{uuid.uuid4().hex[:12]}"
    blocks = orders.withColumn("block", _block("id", size)).repartition("block")
    blocks.write.partitionBy("block").parquet(f"{out}/{version}")
    written = spark.read.schema(blocks.schema).parquet(f"{out}/{version}").select("block").distinct()
    record = written.select("block", F.lit(batch_id).cast("long"), F.lit(time.time_ns()), F.lit(version))
    record.toDF("block", "batch_id", "committed_ns", "version").coalesce(1).write.mode("append").parquet(f"{out}/commits")


def start_orders(orders: DataFrame, out: str, block_orders: int = BLOCK_ORDERS) -> None:
    """Store ``orders`` at ``out`` as the state before any line, unless orders are stored there already."""
    try:
        orders.sparkSession.read.parquet(f"{out}/commits")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        _store(orders, out, BEFORE_ALL, block_orders)


def current_orders(spark: SparkSession, out: str, before: int | None = None, blocks: Iterable[int] | None = None) -> DataFrame:
    """The stored orders as they stand, or as they stood before a batch; optionally only some ``blocks``.

    The driver reads one small record for each block and opens only the newest version of each.
    """
    log = spark.read.schema(COMMITS).parquet(f"{out}/commits")
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    if blocks is not None:
        log = log.where(F.col("block").isin(list(blocks)))
    newest = log.groupBy("block").agg(F.max(F.struct("batch_id", "committed_ns", "version")).alias("last"))
    paths = [f"{out}/{r.version}/block={r.block}" for r in newest.select("block", "last.version").collect()]
    schema = SCHEMAS["lab_orders"]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def charge_lines(lines: DataFrame, batch_id: int, prices: DataFrame, out: str, block_orders: int = BLOCK_ORDERS) -> None:
    """Add the prices of one batch of lines to the stored costs of their orders."""
    totals = order_line_totals(lines, prices).persist()
    try:
        blocks = [r.block for r in totals.select(_block("order_id", block_orders).alias("block")).distinct().collect() if r.block is not None]
        stored = current_orders(lines.sparkSession, out, batch_id, blocks)
        _store(apply_line_totals(stored, totals).drop("n_lines"), out, batch_id, block_orders)
    finally:
        totals.unpersist()


def stream_order_cost(
    lines: DataFrame,
    orders: DataFrame,
    prices: Callable[[], DataFrame],
    out: str,
    checkpoint: str,
    available_now: bool = True,
    block_orders: int = BLOCK_ORDERS,
) -> StreamingQuery:
    """Charge arriving order lines to the orders stored at ``out``, which start as ``orders``.

    Each line is priced with the ``prices`` at hand when it arrives.  A restart
    continues with the stored orders and the stream's checkpoint.
    """
    start_orders(orders, out, block_orders)
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: charge_lines(batch, batch_id, prices(), out, block_orders))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
