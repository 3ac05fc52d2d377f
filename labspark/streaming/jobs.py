"""Streaming jobs over order lines, messages, orders and results.

Two exactly-once patterns are used:

* **Idempotent partials** (intake, spend, daily totals, quarantine).  Each
  micro-batch is reduced to small partial totals and written with overwrite
  to its own ``batch_id=N`` folder.  A batch that Spark replays after a
  failure rewrites the same folder, so it is counted once; the checkpoint
  makes a restart continue after the last completed batch.  The current
  state is the base table combined with the sum of all partials, because
  nothing ever closes an hour or a day to late arrivals.  Because partials
  are additive, :func:`compact_partials` can fold all completed batches into
  one base table at any time, keeping reads fast on a long-running stream.
* **File sink** (result flags).  Flags depend on one result only, so the
  flagged rows are appended to a Parquet sink whose commit log makes each
  batch visible exactly once.

Prices are read per batch from a callable, so every line is priced with the
prices in force when it arrives; a later price change never re-prices lines
already charged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labspark.functions import calendar_day
from labspark.operators.pricing import price_lines
from labspark.operators.results import FLAG_COLUMNS, judge_results
from labspark.schema import SCHEMAS
from labspark.sources.ingest import line_checks
from labspark.sources.sinks import publish, read_published

Source = DataFrame | Callable[[], DataFrame]
PARTIALS = "partials"
COMPACTED = "compacted"


def _current(source: Source) -> DataFrame:
    return source() if callable(source) else source


def table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving at ``path``, read with ``table``'s declared schema.

    ``path`` is normally a folder that new files land in.  When it is a
    single file, its folder is streamed with a filter on the file's name.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isFile():
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _write_partial(df: DataFrame, out: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out}/{PARTIALS}/batch_id={batch_id}")


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def partials(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All partial totals written below ``out`` with their ``batch_id`` (empty when none)."""
    names = [f.name for f in spark.createDataFrame([], schema).schema]
    path = f"{out}/{PARTIALS}"
    try:
        return spark.read.parquet(path).select(*names, "batch_id")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("int"))


def _merge(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(m).cast(df.schema[m].dataType).alias(m) for m in measures])


def merged_partials(spark: SparkSession, out: str, schema: str, keys: list[str]) -> DataFrame:
    """The partial totals below ``out`` merged per key: the compacted base plus every newer batch."""
    names = [f.name for f in spark.createDataFrame([], schema).schema]
    measures = [n for n in names if n not in keys]
    newer = partials(spark, out, schema)
    try:
        upto = read_published(spark, f"{out}/{COMPACTED}", "upto").first().upto
        base = read_published(spark, f"{out}/{COMPACTED}", "base").select(*names)
        newer = newer.where(F.col("batch_id") > upto).select(*names).unionByName(base)
    except (FileNotFoundError, AnalysisException):
        newer = newer.select(*names)
    return _merge(newer, keys, measures)


def compact_partials(spark: SparkSession, out: str, schema: str, keys: list[str]) -> int | None:
    """Fold every completed batch below ``out`` into one base table; returns the last batch folded.

    Readers keep working during compaction: the base and the batch number it
    covers are committed together, and until then readers use the previous
    base.  Batch folders are left in place; readers skip the folded ones.
    """
    last = partials(spark, out, schema).agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    base = merged_partials(spark, out, schema, keys)
    upto = spark.createDataFrame([(int(last),)], "upto bigint")
    publish({"base": base, "upto": upto}, f"{out}/{COMPACTED}")
    return int(last)


# --- hourly intake ---------------------------------------------------------------

INTAKE_PARTIAL = (
    "city string, hour timestamp_ntz, n_messages bigint, n_lines bigint, n_unpriced bigint, revenue decimal(20,2)"
)


def stream_hourly_intake(
    messages: DataFrame, clients: Source, prices: Source, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per client city and hour of sending: messages, lines and revenue, for :func:`current_hourly_intake`.

    A message that is sent again counts once, however much later the copy
    arrives: the ids seen so far are the stream's own state, kept by hash of the
    id in as many parts as the session has shuffle partitions and stored with
    the checkpoint.  Late messages add to their hour whenever they arrive.
    Messages without a time are left out.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        cities = _current(clients).select(F.col("code").alias("client_code"), F.col("citi").alias("city"))
        lines = batch.select(
            "client_code",
            F.date_trunc("hour", "sent_at").cast("timestamp_ntz").alias("hour"),
            F.posexplode_outer("services").alias("place", "order_service"),
        )
        is_line = F.col("place").isNotNull()
        intake = (
            price_lines(lines, _current(prices))
            .join(cities, "client_code", "left")
            .groupBy("city", "hour")
            .agg(
                F.count_if(~is_line | (F.col("place") == 0)).alias("n_messages"),
                F.count("place").alias("n_lines"),
                F.count_if(is_line & F.col("cost").isNull()).alias("n_unpriced"),
                F.sum(F.when(is_line, F.col("cost"))).cast("decimal(20,2)").alias("revenue"),
            )
        )
        _write_partial(intake, out, batch_id)

    once = messages.where(F.col("sent_at").isNotNull()).dropDuplicates(["message_id"])
    return _start(once, handle, checkpoint, available_now)


def current_hourly_intake(spark: SparkSession, out: str) -> DataFrame:
    """Per city and hour: messages, lines, unpriced lines and revenue so far."""
    return merged_partials(spark, out, INTAKE_PARTIAL, ["city", "hour"])


# --- client spend ----------------------------------------------------------------

SPEND_PARTIAL = "client_code string, n_lines bigint, n_unpriced bigint, spend decimal(20,2)"


def stream_client_spend(
    lines: DataFrame, prices: Source, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Price arriving lines and record per-client spend for :func:`current_client_spend`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spend = price_lines(batch.select("order_id", "client_code", "order_service"), _current(prices)).groupBy(
            "client_code"
        ).agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("cost").isNull()).alias("n_unpriced"),
            F.sum("cost").cast("decimal(20,2)").alias("spend"),
        )
        _write_partial(spend, out, batch_id)

    return _start(lines, handle, checkpoint, available_now)


def current_client_spend(spark: SparkSession, out: str) -> DataFrame:
    """Per line client: lines, unpriced lines and spend so far."""
    return merged_partials(spark, out, SPEND_PARTIAL, ["client_code"])


# --- daily client orders ---------------------------------------------------------

DAILY_PARTIAL = "client_code string, day date, n_orders bigint, total_cost decimal(20,2)"


def stream_daily_client_orders(
    orders: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per client and event day (the order's ``created_at``): orders and stored totals.

    There is no watermark: an order counts for its day however late it
    arrives, and the day's totals change when it does.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        daily = (
            batch.where(F.col("created_at").isNotNull())
            .groupBy("client_code", calendar_day("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("order_cost").cast("decimal(20,2)").alias("total_cost"))
        )
        _write_partial(daily, out, batch_id)

    return _start(orders, handle, checkpoint, available_now)


def current_daily_client_orders(spark: SparkSession, out: str) -> DataFrame:
    """Per client and day: orders and stored totals so far."""
    return merged_partials(spark, out, DAILY_PARTIAL, ["client_code", "day"])


# --- result flags ----------------------------------------------------------------


def stream_flag_results(
    results: DataFrame, ref_ranges: DataFrame, lab_tests: DataFrame, out: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Flag arriving results against the catalogue and append them to a Parquet sink at ``out``."""
    flagged = judge_results(results, ref_ranges, lab_tests).select(*FLAG_COLUMNS)
    writer = flagged.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out)


# --- line quarantine -------------------------------------------------------------


def stream_line_quarantine(
    lines: DataFrame, orders: Source, clients: Source, services: Source, out: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Check arriving lines; fault-free lines go to ``out/accepted``, faulty ones to ``out/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = line_checks(batch, _current(orders), _current(clients), _current(services)).persist()
        try:
            checked.where(F.size("faults") > 0).select(
                "order_id", "client_code", "order_service", F.explode("faults").alias("fault")
            ).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
            checked.where(F.size("faults") == 0).drop("faults").write.mode("overwrite").parquet(
                f"{out}/accepted/batch_id={batch_id}"
            )
        finally:
            checked.unpersist()

    return _start(lines, handle, checkpoint, available_now)


QUARANTINE_SCHEMA = "order_id bigint, client_code string, order_service string, fault string"
ACCEPTED_SCHEMA = "order_id bigint, client_code string, order_service string"


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine").select("order_id", "client_code", "order_service", "fault")


def read_accepted(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/accepted").select("order_id", "client_code", "order_service")


# --- reference SQL (DuckDB, tables registered as views under their names) ----
# After every row has arrived, each stream's output equals the batch result below.

CLIENT_SPEND_SQL = """WITH prices AS (SELECT DISTINCT client_code, service_code, cost FROM price_list)
SELECT l.client_code, count(*) AS n_lines, count(*) - count(p.cost) AS n_unpriced,
  CAST(sum(p.cost) AS DECIMAL(20,2)) AS spend
FROM order_lines l LEFT JOIN prices p ON p.client_code = l.client_code AND p.service_code = l.order_service
GROUP BY l.client_code"""

DAILY_CLIENT_ORDERS_SQL = """SELECT client_code, CAST(created_at AS DATE) AS day, count(*) AS n_orders,
  CAST(sum(order_cost) AS DECIMAL(20,2)) AS total_cost
FROM lab_orders WHERE created_at IS NOT NULL GROUP BY 1, 2"""

HOURLY_INTAKE_SQL = """WITH prices AS (SELECT DISTINCT client_code, service_code, cost FROM price_list),
messages AS (SELECT DISTINCT message_id, client_code, date_trunc('hour', sent_at) AS hour, services
  FROM line_messages WHERE sent_at IS NOT NULL),
lines AS (SELECT message_id, client_code, unnest(services) AS service FROM messages),
priced AS (SELECT l.message_id, count(*) AS n_lines, count(*) - count(p.cost) AS n_unpriced, sum(p.cost) AS revenue
  FROM lines l LEFT JOIN prices p ON p.client_code = l.client_code AND p.service_code = l.service GROUP BY 1)
SELECT c.citi AS city, m.hour, count(*) AS n_messages, CAST(coalesce(sum(n_lines), 0) AS BIGINT) AS n_lines,
  CAST(coalesce(sum(n_unpriced), 0) AS BIGINT) AS n_unpriced, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue
FROM messages m LEFT JOIN priced USING (message_id) LEFT JOIN lab_clients c ON c.code = m.client_code GROUP BY 1, 2"""
