"""Defaults, consecutive ids, all-or-nothing batches and snapshot replacement."""

from __future__ import annotations

from decimal import Decimal

from labspark.schema import SCHEMAS
from labspark.sources import ingest, read_published, read_table, replace_table
from tests.conftest import table, ts


def test_omitted_columns_get_defaults_and_explicit_nulls_stay(spark):
    batch = spark.createDataFrame([(1, "A", None), (2, "B", 2)], "id bigint, client_code string, status tinyint")
    out = {r.id: r for r in ingest.apply_defaults(batch, "lab_orders", ingest.order_defaults(ts("2027-01-01"))).collect()}
    assert out[1].status is None and out[2].status == 2
    assert out[1].order_cost == Decimal("0.00") and out[1].created_at == ts("2027-01-01 00:00:00")


def test_ids_are_consecutive_in_creation_order(spark, small_root):
    orders = read_table(spark, small_root, "lab_orders")
    got = ingest.assign_order_ids(orders, start=10).toPandas()
    assert sorted(got.new_id) == list(range(10, 10 + orders.count()))
    pdf = orders.toPandas().sort_values(["created_at", "id"], na_position="last")
    assert list(got.set_index("old_id").loc[pdf.id, "new_id"]) == list(range(10, 10 + len(pdf)))


def test_faulty_batch_writes_nothing_and_clean_batch_appends(spark, scratch_dir):
    clients = table(spark, "lab_clients", [{"code": "A"}])
    services = table(spark, "services", [{"code": "s"}])
    prices = table(spark, "price_list", [{"client_code": "A", "service_code": "s", "cost": Decimal("10.00")}])
    orders = spark.createDataFrame([(1, "A")], "id bigint, client_code string")
    bad_lines = table(spark, "order_lines", [{"order_id": 1, "client_code": "A", "order_service": "s "},
                                             {"order_id": 2, "client_code": "Z", "order_service": None}])
    faults = ingest.ingest_order_batch(orders, bad_lines, clients, services, prices, scratch_dir)
    assert sorted(r.fault for r in faults.collect()) == ["null_service", "unknown_client", "unknown_order",
                                                          "unknown_service"]
    good_lines = table(spark, "order_lines", [{"order_id": 1, "client_code": "A", "order_service": "s"}])
    assert ingest.ingest_order_batch(orders, good_lines, clients, services, prices, scratch_dir).count() == 0
    stored = read_published(spark, scratch_dir, "lab_orders", SCHEMAS["lab_orders"]).collect()
    assert [(r.id, r.order_cost, r.status) for r in stored] == [(1, Decimal("10.00"), 0)]
    more = spark.createDataFrame([(2, "A")], "id bigint, client_code string")
    more_lines = table(spark, "order_lines", [{"order_id": 2, "client_code": "A", "order_service": "s"}])
    ingest.ingest_order_batch(more, more_lines, clients, services, prices, scratch_dir)
    assert read_published(spark, scratch_dir, "order_lines").count() == 2


def test_reload_replaces_in_full_and_repeats(spark, small_root, scratch_dir):
    services = read_table(spark, small_root, "services")
    first = replace_table(services.limit(3), scratch_dir, "services")
    assert first.count() == 3
    again = replace_table(services, scratch_dir, "services")
    twice = replace_table(services, scratch_dir, "services")
    assert again.count() == twice.count() == services.count()
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, services.collect()))


def test_typed_scan_rejects_a_file_with_other_types(spark, scratch_dir):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    # A made-up orders file whose creation time is stored as text.
    spark.createDataFrame([(1, "A", "2026-01-01 10:00:00")], "id bigint, client_code string, created_at string") \
        .write.parquet(f"{scratch_dir}/lab_orders.parquet")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_table(spark, scratch_dir, "lab_orders").collect()


def test_insert_checks_keys_over_stored_and_new_rows(spark, scratch_dir):
    stored = table(spark, "cities", [{"name": "X", "laboratory": 1}])
    tables = {"cities": stored}
    clash = spark.createDataFrame([("X",)], "name string")
    assert [r.name for r in ingest.insert_rows(clash, "cities", tables, scratch_dir).collect()] == ["X"]
    fresh = spark.createDataFrame([(0, "Y")], "laboratory tinyint, name string")
    assert ingest.insert_rows(fresh, "cities", tables, scratch_dir).count() == 0
    rows = read_published(spark, scratch_dir, "cities").collect()
    assert [(r.name, r.laboratory, r.date_from is not None) for r in rows] == [("Y", 0, True)]  # valid from now


def test_labels_survive_a_parquet_round_trip(spark, small_root, scratch_dir):
    from labspark.operators.labels import CLIENT_REPORT_LABELS, label_columns
    from labspark.plans import jobs

    labelled = label_columns(jobs.monthly_client_orders(spark, small_root), CLIENT_REPORT_LABELS)
    labelled.write.parquet(f"{scratch_dir}/report")
    assert spark.read.parquet(f"{scratch_dir}/report").columns == list(CLIENT_REPORT_LABELS.values())


def test_failed_publish_leaves_the_previous_snapshot(spark, scratch_dir):
    import pytest
    from pyspark.sql import functions as F

    from labspark.sources import publish

    good = spark.createDataFrame([(1,), (2,)], "x int")
    publish({"a": good, "b": good}, scratch_dir)
    # The second table fails while it is written (an overflowing cast under ANSI mode).
    failing = spark.createDataFrame([(10**12,)], "x bigint").select(F.col("x").cast("int").alias("x"))
    with pytest.raises(Exception):
        publish({"a": spark.createDataFrame([(3,)], "x int"), "b": failing}, scratch_dir)
    assert sorted(r.x for r in read_published(spark, scratch_dir, "a").collect()) == [1, 2]
    assert sorted(r.x for r in read_published(spark, scratch_dir, "b").collect()) == [1, 2]
