"""Streams equal their batch counterparts however the input is split, stopped and replayed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from labspark.operators import pricing, results
from labspark.sources import ingest, read_table
from labspark.streaming import jobs as streams
from labspark.streaming import orders as stored
from labspark.testing.compare import differences, duckdb_over
from tests.conftest import table, ts


def _split_into_files(df, folder: str, parts: int) -> None:
    """Write ``df`` as ``parts`` separate files, each its own arrival."""
    keyed = df.withColumn("_part", F.abs(F.hash(*df.columns)) % parts)
    for p in range(parts):
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/batch-{p}")


def _arrivals(spark, folder: str, table: str, first: int, last: int, landing: str) -> None:
    for p in range(first, last):
        spark.read.parquet(f"{folder}/batch-{p}").coalesce(1).write.mode("append").parquet(landing)


def test_stored_orders_are_right_after_each_batch_and_a_restart(spark, small_root, scratch_dir):
    orders = read_table(spark, small_root, "lab_orders")
    prices = read_table(spark, small_root, "price_list")
    lines = read_table(spark, small_root, "order_lines")
    _split_into_files(lines, f"{scratch_dir}/parts", 4)
    landing, work, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/work", f"{scratch_dir}/ckpt"
    for first, last in ((0, 2), (2, 4)):
        _arrivals(spark, f"{scratch_dir}/parts", "order_lines", first, last, landing)
        stream = streams.table_stream(spark, landing, "order_lines", max_files_per_trigger=1)
        stored.stream_order_cost(stream, orders, lambda: prices, work, ckpt, block_orders=50).awaitTermination()
        arrived = spark.read.schema(lines.schema).parquet(landing)
        want = pricing.increment_order_cost(orders, arrived, prices)
        assert differences(stored.current_orders(spark, work).collect(), want.collect()) == ""


def test_a_batch_rewrites_only_its_blocks_and_is_charged_once_when_replayed(spark, scratch_dir):
    orders = table(spark, "lab_orders", [{"id": i, "client_code": "a", "order_cost": Decimal(i), "status": 0} for i in range(40)])
    prices = table(spark, "price_list", [{"client_code": "a", "service_code": "x", "cost": Decimal("2.50")}])

    def lines(*ids):
        return table(spark, "order_lines", [{"order_id": i, "client_code": "a", "order_service": "x"} for i in ids])

    stored.start_orders(orders, scratch_dir, block_orders=10)
    stored.charge_lines(lines(3, 3, 12), 0, prices, scratch_dir, block_orders=10)
    for _ in range(2):  # the second time as Spark does after a failure
        stored.charge_lines(lines(12, 99), 1, prices, scratch_dir, block_orders=10)
    costs = {r.id: r.order_cost for r in stored.current_orders(spark, scratch_dir).collect()}
    assert costs == {i: Decimal(i) + {3: Decimal(5), 12: Decimal(5)}.get(i, 0) for i in range(40)}
    log = spark.read.parquet(f"{scratch_dir}/commits")
    assert sorted((r.batch_id, r.block) for r in log.collect()) == [(-1, 0), (-1, 1), (-1, 2), (-1, 3), (0, 0), (0, 1), (1, 1), (1, 1)]


def test_a_copy_counts_once_however_late_and_after_a_restart(spark, scratch_dir):
    clients = table(spark, "lab_clients", [{"code": "a", "citi": "Tver"}])
    prices = table(spark, "price_list", [{"client_code": "a", "service_code": "x", "cost": Decimal(3)}])
    sent = {i: ts(f"2026-01-0{i % 3 + 1} 10:{i:02}:59") for i in range(9)}
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"

    def arrive(*ids):
        services = {3: [], 4: None, 5: ["x", "x", None, "y"]}
        rows = [{"message_id": i, "client_code": "b" if i == 6 else "a", "sent_at": sent[i], "services": services.get(i, ["x"])} for i in ids]
        table(spark, "line_messages", rows).coalesce(1).write.mode("append").parquet(landing)

    def run():
        stream = streams.table_stream(spark, landing, "line_messages", max_files_per_trigger=1)
        streams.stream_hourly_intake(stream, clients, prices, out, ckpt).awaitTermination()
        return {(r.city, r.hour.day): tuple(r)[2:] for r in streams.current_hourly_intake(spark, out).collect()}

    arrive(0, 1, 1, 3)
    arrive(4, 5)
    run()
    arrive(2, 0)
    arrive(6, 5, 1)
    assert run() == {
        ("Tver", 1): (2, 1, 0, Decimal(3)),
        ("Tver", 2): (2, 1, 0, Decimal(3)),
        ("Tver", 3): (2, 5, 2, Decimal(9)),
        (None, 1): (1, 1, 1, None),
    }


def test_daily_orders_and_quarantine_survive_a_restart(spark, small_root, scratch_dir):
    orders = read_table(spark, small_root, "lab_orders")
    _split_into_files(orders, f"{scratch_dir}/parts", 2)
    _split_into_files(read_table(spark, small_root, "order_lines"), f"{scratch_dir}/line-parts", 2)
    clients, services = (read_table(spark, small_root, t) for t in ("lab_clients", "services"))
    for part in range(2):
        _arrivals(spark, f"{scratch_dir}/parts", "lab_orders", part, part + 1, f"{scratch_dir}/orders")
        stream = streams.table_stream(spark, f"{scratch_dir}/orders", "lab_orders")
        streams.stream_daily_client_orders(stream, f"{scratch_dir}/daily", f"{scratch_dir}/daily-ckpt").awaitTermination()
        _arrivals(spark, f"{scratch_dir}/line-parts", "order_lines", part, part + 1, f"{scratch_dir}/lines")
        stream = streams.table_stream(spark, f"{scratch_dir}/lines", "order_lines")
        streams.stream_line_quarantine(
            stream, orders, clients, services, f"{scratch_dir}/checked", f"{scratch_dir}/checked-ckpt"
        ).awaitTermination()
    con = duckdb_over(small_root)
    assert differences(streams.current_daily_client_orders(spark, f"{scratch_dir}/daily").collect(),
                       con.execute(streams.DAILY_CLIENT_ORDERS_SQL).fetchall()) == ""
    assert differences(streams.read_quarantine(spark, f"{scratch_dir}/checked").collect(),
                       con.execute(ingest.LINE_FAULTS_SQL).fetchall()) == ""


def test_flag_stream_equals_batch_flags(spark, small_root, scratch_dir):
    res = read_table(spark, small_root, "test_results")
    ranges = read_table(spark, small_root, "ref_ranges")
    tests = read_table(spark, small_root, "lab_tests")
    _split_into_files(res, f"{scratch_dir}/parts", 3)
    landing = f"{scratch_dir}/landing"
    for first, last in ((0, 2), (2, 3)):  # stopped and started again in between
        _arrivals(spark, f"{scratch_dir}/parts", "test_results", first, last, landing)
        stream = streams.table_stream(spark, landing, "test_results", max_files_per_trigger=1)
        streams.stream_flag_results(stream, ranges, tests, f"{scratch_dir}/flags", f"{scratch_dir}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{scratch_dir}/flags").select(*results.FLAG_COLUMNS)
    assert got.count() == res.count()
    assert differences(got.collect(), results.flag_results(res, ranges, tests).collect()) == ""


def test_quarantine_keeps_good_lines_flowing(spark, small_root, scratch_dir):
    lines = read_table(spark, small_root, "order_lines")
    orders = read_table(spark, small_root, "lab_orders")
    clients = read_table(spark, small_root, "lab_clients")
    services = read_table(spark, small_root, "services")
    stream = streams.table_stream(spark, f"{small_root}/order_lines.parquet", "order_lines")
    work = f"{scratch_dir}/work"
    streams.stream_line_quarantine(stream, orders, clients, services, work, f"{scratch_dir}/ckpt").awaitTermination()
    faults = ingest.line_faults(lines, orders, clients, services)
    assert differences(streams.read_quarantine(spark, work).collect(), faults.collect()) == ""
    faulty_lines = ingest.line_checks(lines, orders, clients, services).where(F.size("faults") > 0).count()
    assert streams.read_accepted(spark, work).count() + faulty_lines == lines.count()


def test_compaction_keeps_totals_and_later_batches_add_on(spark, small_root, scratch_dir):
    prices = read_table(spark, small_root, "price_list")
    lines = read_table(spark, small_root, "order_lines")
    _split_into_files(lines, f"{scratch_dir}/parts", 3)
    landing, work, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/work", f"{scratch_dir}/ckpt"
    _arrivals(spark, f"{scratch_dir}/parts", "order_lines", 0, 2, landing)
    stream = streams.table_stream(spark, landing, "order_lines", max_files_per_trigger=1)
    streams.stream_client_spend(stream, prices, work, ckpt).awaitTermination()
    before = streams.current_client_spend(spark, work).collect()
    assert streams.compact_partials(spark, work, streams.SPEND_PARTIAL, ["client_code"]) == 1
    assert differences(streams.current_client_spend(spark, work).collect(), before) == ""
    _arrivals(spark, f"{scratch_dir}/parts", "order_lines", 2, 3, landing)
    stream = streams.table_stream(spark, landing, "order_lines", max_files_per_trigger=1)
    streams.stream_client_spend(stream, prices, work, ckpt).awaitTermination()
    want = pricing.price_lines(lines, prices).groupBy("client_code").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("cost").isNull()).alias("n_unpriced"),
        F.sum("cost").cast("decimal(20,2)").alias("spend"))
    assert differences(streams.current_client_spend(spark, work).collect(), want.collect()) == ""
