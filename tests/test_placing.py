"""Placing orders and inserting rows: numbering that continues, refusals with their reasons, repeated runs."""

from __future__ import annotations

from decimal import Decimal

from labspark.plans import jobs
from labspark.sources import ingest, read_published
from tests.conftest import table, ts


def shop(spark):
    clients = table(spark, "lab_clients", [{"code": "a"}, {"code": "b"}])
    services = table(spark, "services", [{"code": "x"}, {"code": "y"}, {"code": "z"}])
    prices = [("a", "x", "10.50"), ("a", "y", "1"), ("b", "x", "7"), ("b", "x", "7")]
    price_list = table(spark, "price_list", [dict(zip(("client_code", "service_code", "cost"), (*p[:2], Decimal(p[2])), strict=True)) for p in prices])
    return clients, services, price_list


def test_orders_are_numbered_on_and_refused_with_a_reason(spark, scratch_dir):
    clients, services, price_list = shop(spark)
    orders = table(spark, "lab_orders", [{"id": 41, "client_code": "a"}])

    def place(batch, lines):
        batch = spark.createDataFrame(batch, "source_id long, client_code string")
        lines = table(spark, "order_lines", [dict(zip(("order_id", "client_code", "order_service"), x, strict=True)) for x in lines])
        placed = ingest.place_orders(batch, lines, orders, clients, services, price_list, scratch_dir, as_of="2026-05-01")
        return {r.source_id: (r.id, r.order_cost, r.status, r.created_at) for r in placed.collect()}

    may = ts("2026-05-01")
    lines = [(3, "a", "x"), (3, "a", "x"), (3, "b", "x"), (5, "a", "z"), (7, "a", None), (8, "a", "q"), (8, "c", "x"), (99, "a", "x")]
    first = place([(9, "b"), (3, "a"), (5, "a"), (7, "a"), (8, "a"), (6, "c")], lines)
    assert first == {3: (42, Decimal("28.00"), 0, may), 5: (43, None, 0, may), 9: (44, Decimal("0.00"), 0, may)}
    assert place([(3, "b")], [(3, "b", "x")]) == {3: (45, Decimal("7.00"), 0, may)}
    stored = sorted((r.order_id, r.client_code, r.order_service) for r in read_published(spark, scratch_dir, "order_lines").collect())
    assert stored == [(42, "a", "x"), (42, "a", "x"), (42, "b", "x"), (43, "a", "z"), (45, "b", "x")]
    refused = {r.source_id: r.reasons for r in read_published(spark, scratch_dir, "refused_orders").collect()}
    assert refused == {6: ["unknown_client"], 7: ["null_service"], 8: ["unknown_client", "unknown_service"]}


def test_inserted_rows_continue_the_ids_and_meet_earlier_inserts(spark, scratch_dir):
    tests = table(spark, "lab_tests", [{"test_key": k} for k in "pqr"])
    stored = {"ref_ranges": table(spark, "ref_ranges", [{"id": 7, "test_keycode": "p", "date_from": ts("2026-01-01")}]), "lab_tests": tests}

    def insert(*keys, **more):
        batch = spark.createDataFrame([(k,) for k in keys], "test_keycode string")
        return ingest.insert_rows(batch, "ref_ranges", stored, scratch_dir, as_of="2026-05-01", **more).count()

    assert insert("r", "q") == 0 and insert("p") == 0
    assert insert("unknown") == 1
    rows = sorted((r.id, r.test_keycode, r.sex, r.date_from) for r in read_published(spark, scratch_dir, "ref_ranges").collect())
    assert rows == [(8, "q", "joint", ts("2026-05-01")), (9, "r", "joint", ts("2026-05-01")), (10, "p", "joint", ts("2026-05-01"))]
    again = table(spark, "ref_ranges", [{"id": 9, "test_keycode": "q", "date_from": ts("2026-01-01")}])
    assert ingest.insert_rows(again, "ref_ranges", stored, scratch_dir).count() == 1


def test_a_second_run_adds_no_provisional_range(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.01"
    first = sorted(map(tuple, jobs.provisional_ranges(spark, root, scratch_dir).collect()))
    assert first and first == sorted(map(tuple, jobs.provisional_ranges(spark, root, scratch_dir).collect()))
